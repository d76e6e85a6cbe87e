"""Language identification by unigram pieces, summed over every way to cut a word into pieces.

Each language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all its segmentations, which a forward
pass finds; expectation maximisation over the same lattice fits the
probabilities.  Words repeat, so each distinct word of a batch is scored once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelake.llm.words import LETTERS, Words, slices, split_words

#: Longer runs of letters are scored in parts of so many bytes.
WORD_BYTES = 48
#: Each byte's share of a word's probability is multiplied by this, to stay within the range of numbers.
SCALE = 32.0
#: Added to the count of every piece in every language.
SMOOTHING = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Hashes of the pieces in ascending order, their probabilities in each language, and the longest one's bytes."""

    languages: list[str] = field(default_factory=list)
    pieces: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    chances: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    longest: int = WORD_BYTES


def read_pieces(path: str | None = None) -> tuple[np.ndarray, int]:
    """Hashes of the vocabulary's pieces that are made of letters, without space and in lower case; and the longest one's bytes.

    ``path`` names a file with a base64 piece at the start of each line; by default
    the multilingual one in the folder TOKENIZER_DIR.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or set TOKENIZER_DIR to the folder of byte_bpe_multi_50k.tiktoken")
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        found = {base64.b64decode(line.split()[0]).strip().lower() for line in lines if line.strip()}
    pieces = sorted(p for p in found | {bytes([b]) for b in range(256)} if 0 < len(p) <= WORD_BYTES and LETTERS[list(p)].all())
    joined = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    array = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(pieces), [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(joined)]
    )
    return np.unique(split_words(array.view(pa.large_string()), LETTERS).hash), max(map(len, pieces))


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each distinct word (longest first), and for every occurrence its word and text."""
    parts = -(-(words.end - words.start) // WORD_BYTES)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(words.start, parts) + nth * WORD_BYTES
    end = np.minimum(np.repeat(words.end, parts), start + WORD_BYTES)
    _, first, which = np.unique(words.spans(start, end), return_index=True, return_inverse=True)
    length = (end - start)[first]
    order = np.argsort(-length, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return start[first][order], length[order], place[which], np.repeat(words.text, parts)


def lattice(words: Words, start: np.ndarray, length: np.ndarray, pieces: np.ndarray, longest: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each end and size of a piece: the words that have one there, and which. Words must come longest first."""
    for end in range(1, int(length.max(initial=0)) + 1):
        alive = int(np.searchsorted(-length, -end, side="right"))
        for size in range(1, min(end, longest) + 1):
            hashes = words.spans(start[:alive] + end - size, start[:alive] + end)
            near = np.minimum(np.searchsorted(pieces, hashes), len(pieces) - 1)
            rows = np.flatnonzero(pieces[near] == hashes)
            yield end, size, rows, near[rows]


def log_chances(words: Words, start: np.ndarray, length: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log probability of each word in each language, over all segmentations."""
    shape = (len(length), len(model.languages))
    sums, out = {0: np.ones(shape)}, np.zeros(shape)
    for end, size, rows, piece in lattice(words, start, length, model.pieces, model.longest):
        if size == 1:
            sums.pop(end - model.longest - 1, None)
            sums[end] = np.zeros((int(np.searchsorted(-length, -end, side="right")), shape[1]))
        sums[end][rows] += sums[end - size][rows] * model.chances[piece] * SCALE**size
        if size == min(end, model.longest):
            done = slice(int(np.searchsorted(-length, -end)), len(sums[end]))
            out[done] = np.log(sums[end][done]) - end * np.log(SCALE)
    return out


def fit_chances(texts: pa.Array, pieces: np.ndarray, longest: int = WORD_BYTES, rounds: int = 4) -> np.ndarray:
    """Piece probabilities that make the texts' words likely, by expectation maximisation."""
    words = split_words(texts, LETTERS)
    start, length, which, _ = distinct_words(words)
    times = np.bincount(which, minlength=len(length)).astype(float)
    arcs = list(lattice(words, start, length, pieces, longest))
    chances = np.full(len(pieces), 1.0 / len(pieces))
    alive = [int(np.searchsorted(-length, -end, side="right")) for end in range(int(length.max(initial=0)) + 1)]
    for _ in range(rounds):
        ahead = [np.zeros(n) for n in alive]
        ahead[0][:] = 1.0
        for end, size, rows, piece in arcs:
            ahead[end][rows] += ahead[end - size][rows] * chances[piece] * SCALE**size
        behind = [np.zeros(n) for n in alive]
        for end in range(1, len(alive)):
            done = slice(int(np.searchsorted(-length, -end)), alive[end])
            behind[end][done] = times[done] / ahead[end][done]
        counts = np.full(len(pieces), SMOOTHING)
        for end, size, rows, piece in reversed(arcs):
            share = chances[piece] * SCALE**size * behind[end][rows]
            counts += np.bincount(piece, share * ahead[end - size][rows], len(pieces))
            behind[end - size][rows] += share
        chances = counts / counts.sum()
    return chances


def fit_languages(docs: DataFrame, vocabulary: str | None = None, rows_per_language: int = 1000) -> LanguageModel:
    """Learn the languages in ``docs.lang`` from texts; ``vocabulary`` is as in :func:`read_pieces`.

    At most ``rows_per_language`` documents of each language are used, those
    whose ids have the lowest hashes; rows without id, text or language teach
    nothing.  Rows are counted first, so that only about half as many again as
    needed are ranked: no task meets a whole language.
    """
    pieces, longest = read_pieces(vocabulary)
    known = docs.where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    place = F.xxhash64("doc_id")
    share = (1.5 * rows_per_language + 50) / F.col("of_language")
    near = known.join(F.broadcast(known.groupBy("lang").agg(F.count("*").alias("of_language"))), "lang")
    near = near.where(place / F.lit(2.0**64) + 0.5 <= share)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id", "text"))
    rows = near.withColumn("nth", nth).where(F.col("nth") <= rows_per_language).select("doc_id", "lang", "text")

    def fit(table: pa.Table) -> pa.Table:
        texts = table.sort_by("doc_id")["text"].cast(pa.large_string()).combine_chunks()
        return pa.table({"lang": table["lang"][:1], "chances": pa.array([fit_chances(texts, pieces, longest)], pa.list_(pa.float64()))})

    found = rows.groupBy("lang").applyInArrow(fit, "lang string, chances array<double>").toArrow().sort_by("lang")
    if not len(found):
        return LanguageModel()
    return LanguageModel(found["lang"].to_pylist(), pieces, np.stack(found["chances"].to_numpy()).T.copy(), longest)


def identify(model: LanguageModel, text: str | Column) -> Column:
    """The likeliest language of each whole text, ``lang``, and its probability among those known, ``score``.

    Texts without a letter, null among them, are ``und`` with score 0.
    """
    text = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("struct<lang: string, score: double>")
    def best(texts: pa.Array) -> pa.Array:
        which, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for at, part in slices(texts, 4 << 20):
            words = split_words(part, LETTERS)
            start, length, word, row = distinct_words(words)
            chances = log_chances(words, start, length, model)
            sums = np.stack([np.bincount(row, c[word], len(part)) for c in chances.T], axis=1)
            odds = np.exp(sums - sums.max(axis=1, keepdims=True))
            here = slice(at, at + len(part))
            which[here], score[here] = sums.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(which)), pa.array(score)], names=["lang", "score"])

    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), best(text)).otherwise(none)
