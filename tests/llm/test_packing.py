"""Packed sequences against direct encoding. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gamelake.llm import packing

#: White space of all kinds beside words, a special token's name, and letters of several scripts.
TEXTS = [
    None,
    "",
    " ",
    "one two  three\n\nfour\nfive \n six\t seven\r\neight  ",
    "\n start, it's 12 345 <|endoftext|> and 50% more…",
    "non\u00a0breaking \u00a0 space\u3000 wide\n\u2003em\u2028line a \n b",
    "Été Übung 日本語 のテキスト 한국어 🙂 🙂🙂\n🙂",
    "word " * 9000,
    "x" * 5000,
    "One two three",
    "ONE TWO three",
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_by_distinct_words_equals_encoding_whole_texts(tokenizer):
    rng = random.Random(1)
    marks = [" ", " ", "  ", "\n", "\n\n", " \n", "\t", "\u00a0", "\u3000", "\r\n", ".", "'s", "é", "Ab", "ab", "7", "中", "-"]
    texts = TEXTS + ["".join(rng.choices(marks, k=rng.randrange(40))) for _ in range(3000)]
    encoder = packing.Encoder(tokenizer.to_str())
    for _ in range(2):  # with and without words that are known already
        ids, ends = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[ends[i] : ends[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("size, windows", [(1024, 64), (64, 2)])
def test_every_token_lies_in_one_place(spark, tokenizer, size, windows):
    rng = random.Random(2)
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 0), (None, "no id", "x", 0)]
    rows += [(100 + i, " ".join(rng.choices(["alpha", "beta", "gamma,"], k=rng.randrange(1, 900))), "x", 0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, length int").repartition(3)
    got = packing.pack(docs, size=size, windows=windows).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
        documents[r["doc_id"]].append((r["start"], r["doc_tokens"], ids))
    filled = 0
    for pieces in sequences.values():
        upto = 0
        for offset, n in sorted(pieces):
            assert offset == upto and n > 0
            upto += n
        assert upto <= size
        filled += upto if upto & (upto - 1) == 0 else size
    for name, text, *_ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        pieces = sorted(documents[name])
        if name is None:
            assert [x[2] for x in pieces] == [want, want]
            continue
        assert sum((x[2] for x in pieces), []) == want and {x[1] for x in pieces} == {len(want)}
        assert [x[0] for x in pieces] == np.cumsum([0, *(len(x[2]) for x in pieces[:-1])]).tolist()
    tokens = sum(n for pieces in sequences.values() for _, n in pieces)
    assert filled - tokens <= (0.03 if windows > 2 else 0.25) * filled


def test_empty_table_and_missing_tokenizer(spark, monkeypatch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs).count() == 0
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        packing.pack(docs)
