"""Pack documents into training sequences of a fixed number of tokens.

Each task encodes its documents and packs them as they come, in bounded space:
it keeps a fixed number of windows open and places every document's rest, after
whole windows are cut off, where it fits best.  If it fits nowhere, the fullest
window is closed.  What is open at the end of the tasks is joined end to end and
cut anew, so that padding does not grow with the number of tasks.
"""

from __future__ import annotations

import os
import sys
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gamelake.llm.tables import stored
from gamelake.llm.words import Words, exact_sums, slices, text_buffer

#: Tokens of a sequence, and windows that a task keeps open.
SEQUENCE, WINDOWS = 1024, 64
#: The token that ends every document.
END = 0
#: Distinct words whose tokens a worker remembers.
REMEMBERED = 2 << 20
#: Bytes of token ids sent on at once.
BATCH_BYTES = 4 << 20
#: Sequences made of what tasks left over are numbered from here.
LEFTOVERS = 1 << 62

_BYTES = np.arange(256)
_PRINTED = (_BYTES > 32) & (_BYTES < 127)
#: Bytes that surely begin a character other than white space.
_SOLID = _PRINTED | (_BYTES >= 0xC3) & ~np.isin(_BYTES, (0xE1, 0xE2, 0xE3))


#: Letters and digits, and marks that never share a token with them.
_WORD = (_BYTES | 32 >= ord("a")) & (_BYTES | 32 <= ord("z")) & (_BYTES < 128) | (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_MARK = np.isin(_BYTES, list(b".,;:!?"))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where texts can be cut without changing their tokens: before the last space ahead of a
    word, before a mark behind one, and on both sides of a single line break between words."""
    n = len(data)
    starts = np.zeros(n + 1, bool)
    starts[offsets] = True
    after = np.append(_SOLID[data[1:]], False) & ~starts[1:]
    starts[:n] |= (data == 32) & after
    alone = np.flatnonzero((data == 10) & after & np.append(False, _PRINTED[data[:-1]]))
    starts[alone] = starts[alone + 1] = True
    starts[1:n] |= _MARK[data[1:]] & _WORD[data[:-1]]
    return np.flatnonzero(starts[:n])


class Encoder:
    """Token ids of whole texts. Each distinct word is encoded once and then remembered."""

    def __init__(self, model: str) -> None:
        from tokenizers import Tokenizer

        # Spark already runs a task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes of each token: its name has a letter for each.
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size[list(vocabulary.values())] = list(map(len, vocabulary))
        self.forget()

    def forget(self) -> None:
        self.words, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, words: np.ndarray, texts: list[bytes]) -> None:
        """Remember the tokens of new words, given by ascending hashes."""
        # Words behind a space can be encoded in one go; others might join with what stands before them.
        joins = np.array([len(x) > 1 and x[0] == 32 and bool(_SOLID[x[1]]) for x in texts])
        order = np.argsort(~joins, kind="stable")
        together = b"".join(texts[i] for i in order[: joins.sum()]).decode()
        single = [texts[i].decode() for i in order[joins.sum() :]]
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast([together, *single], add_special_tokens=False)]
        ends = np.cumsum(self.size[found[0]])
        cuts = np.searchsorted(ends, np.cumsum([len(texts[i]) for i in order[: joins.sum()]]), side="right")
        count = np.zeros(len(texts), np.int64)
        count[order] = np.append(np.diff(cuts, prepend=0), [len(x) for x in found[1:]])
        first = np.zeros(len(texts), np.int64)
        first[order] = len(self.ids) + np.cumsum(count[order]) - count[order]
        at = np.searchsorted(self.words, words)
        self.words, self.first, self.count = np.insert(self.words, at, words), np.insert(self.first, at, first), np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's begin, with the total at the end."""
        data, offsets = text_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        start = word_starts(data, offsets)
        end = np.append(start[1:], len(data))
        hashes = Words(start, start, start, start, end, exact_sums(data)).spans(start, end)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) > REMEMBERED:
            self.forget()
        near = np.searchsorted(self.words, distinct)
        new = np.flatnonzero(np.append(self.words, np.uint64(0))[near] != distinct)
        if len(new):
            joined = data.tobytes()
            self.learn(distinct[new], [joined[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)])
        at = np.searchsorted(self.words, distinct)[which]
        count = self.count[at]
        ends = np.append(0, np.cumsum(count))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[at] - ends[:-1], count)]
        return ids, ends[np.searchsorted(start, offsets)]


def own_encoder(model: str) -> Encoder:
    """The encoder of this worker process. Functions are sent anew with every task, but what a
    module of the process holds stays: the words of one task need not be learned by the next."""
    kept = vars(sys.modules.setdefault("gamelake_encoders", ModuleType("gamelake_encoders")))
    if kept.get("model") != model:
        kept.update(model=model, encoder=Encoder(model))
    return kept["encoder"]


class OpenWindows:
    """Windows that are still being filled: the room each has left, and the pieces in it."""

    def __init__(self, most: int, size: int) -> None:
        self.most, self.size = most, size
        self.room: list[tuple[int, int]] = []
        self.pieces: dict[int, list[tuple]] = {}
        self.opened = 0

    def place(self, piece: tuple, length: int) -> list[tuple] | None:
        """Put a piece into the window that it fills best. Returns the fullest window's pieces if that had to be closed."""
        closed = None
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            room, window = self.room.pop(at)
        else:
            if len(self.room) == self.most:
                closed = self.pieces.pop(self.room.pop(0)[1])
            room, window = self.size, self.opened
            self.opened += 1
            self.pieces[window] = []
        self.pieces[window].append((*piece, self.size - room))
        insort(self.room, (room - length, window))
        return closed


def _pack(model: str, schema: pa.Schema, size: int, windows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, open_ = own_encoder(model), OpenWindows(windows, size)
        part = TaskContext.get().partitionId()
        rows, held, closed = [], 0, 0

        def close(pieces: list[tuple]) -> None:
            nonlocal closed, held
            sequence = (part << 32) + closed
            rows.extend((*piece, part, sequence) for piece in pieces)
            closed += 1
            held += 4 * size

        def send() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

        for batch in batches:
            names = batch.column(0).to_pylist()
            for at, texts in slices(batch.column(1)):
                ids, ends = encoder.encode(texts)
                for i, name in enumerate(names[at : at + len(texts)]):
                    own = np.append(ids[ends[i] : ends[i + 1]], np.uint32(END)).astype("<u4")
                    whole = len(own) - len(own) % size
                    for start in range(0, whole, size):
                        close([(name, start, size, own[start : start + size].tobytes(), len(own), 0)])
                    if whole < len(own):
                        rest = len(own) - whole
                        if full := open_.place((name, whole, rest, own[whole:].tobytes(), len(own)), rest):
                            close(full)
                    if held >= BATCH_BYTES:
                        yield send()
                        rows, held = [], 0
        # Windows that are still open have negative numbers.
        for window, pieces in open_.pieces.items():
            rows.extend((*piece, part, -1 - window) for piece in pieces)
        if rows:
            yield send()

    return pack


def _join_leftovers(left: DataFrame, size: int) -> DataFrame:
    """Pieces of unfinished windows, laid end to end and cut into sequences.
    The last tokens fill sequences whose lengths are powers of two, which need no padding."""
    totals = left.groupBy("part").agg(F.sum("length").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    whole, rest = total - total % size, total % size
    # Where the last sequences begin: the total with fewer and fewer of its low bits cleared.
    tail = [whole + (rest >> b + 1 << b + 1) for b in reversed(range(size.bit_length())) if rest >> b & 1]
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("part").orderBy("sequence_id", "offset").rowsBetween(Window.unboundedPreceding, 0)
    place = F.col("before") + F.sum("length").over(inside) - F.col("length")
    edges = F.array(*(F.lit(x).cast("long") for x in [*tail, total]), (F.floor(F.col("place") / size) + 1) * size)
    cuts = F.filter(F.array_distinct(edges), lambda x: (x > F.col("place")) & (x < F.col("place") + F.col("length")))
    placed = left.join(before, "part").withColumn("place", place)
    placed = placed.withColumn("cuts", F.concat(F.array("place"), F.array_sort(cuts), F.array(F.col("place") + F.col("length"))))
    pieces = placed.select("*", F.posexplode(F.slice("cuts", 1, F.size("cuts") - 1)).alias("nth", "from"))
    to = F.element_at("cuts", F.col("nth") + 2)
    skipped = F.col("from") - F.col("place")
    ids = F.substring("ids", (4 * skipped + 1).cast("int"), (4 * (to - F.col("from"))).cast("int"))
    sequence, begins = F.floor(F.col("from") / size), F.floor(F.col("from") / size) * size
    for i, x in enumerate(tail):
        sequence = F.when(F.col("from") >= x, F.lit(whole // size + i)).otherwise(sequence)
        begins = F.when(F.col("from") >= x, F.lit(x)).otherwise(begins)
    return pieces.select(
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        (to - F.col("from")).alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        (F.lit(LEFTOVERS) + sequence).cast("long").alias("sequence_id"),
        (F.col("from") - begins).cast("long").alias("offset"),
    )


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE, windows: int = WINDOWS) -> DataFrame:
    """Pieces of the token sequences that hold every row of ``docs`` (doc_id, text).

    ``ids`` are a piece's ``length`` token ids as little-endian 32-bit numbers; ``start`` is its
    place among the ``doc_tokens`` of its document, ``offset`` that in the sequence
    ``sequence_id``.  A document's tokens end with token 0, also where the text is null
    or empty.  Rows with equal or null ids are documents of their own.  A sequence has
    at most ``size`` tokens, a power of two.

    ``tokenizer`` names a tokenizer file in JSON; by default that in the folder TOKENIZER_DIR.
    """
    if tokenizer is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json")
        tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    long = lambda name: StructField(name, LongType())
    columns = [docs.schema["doc_id"], long("start"), long("length"), StructField("ids", BinaryType()), long("doc_tokens"), long("offset"), long("part"), long("sequence_id")]
    schema = StructType([StructField(x.name, x.dataType) for x in columns])
    packed = docs.select("doc_id", "text").mapInArrow(_pack(Path(tokenizer).read_text(), to_arrow_schema(schema), size, windows), schema)
    packed = stored(packed, "packed")
    done = packed.where("sequence_id >= 0").select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    return done.unionByName(_join_leftovers(packed.where("sequence_id < 0"), size))
