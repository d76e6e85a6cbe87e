"""Find passages of a test set in training texts, by suffix arrays over the training side.

Each task turns its share of the texts into a suffix array of words and
binary-searches every suffix of the test items in it.  The longest verbatim
matches come back with their places, and documents that hold any can be removed.

The test set goes to the tasks in blocks of bounded size, so it may be of any size.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.llm.tables import stored, text_blocks
from gamelake.llm.words import ALPHANUMERIC, Words, slices, split_words

#: Shortest match, in words; a shorter item must match as a whole.
WINDOW = 10
#: Bytes of test texts sent to the tasks at once.
BLOCK_BYTES = 2 << 20

MATCHES = "array<struct<item: string, item_place: int, place: int, words: int>>"


class TestSuffixes(NamedTuple):
    """Words of the test items as numbers from 1 in the order of ``vocabulary``, with a 0 around each item.
    A suffix begins at ``start`` and must match in its first ``width`` words."""

    vocabulary: np.ndarray
    words: np.ndarray
    start: np.ndarray
    width: np.ndarray
    item: np.ndarray
    first: np.ndarray
    names: list[str | None]


def test_suffixes(names: list[str | None], texts: list[str], window: int = WINDOW) -> TestSuffixes:
    """Number the words of the items and list the suffixes to search."""
    found = split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    vocabulary, numbers = np.unique(found.hash, return_inverse=True)
    counts = found.counts
    first = found.first[:-1] + np.arange(len(texts)) + 1
    words = np.zeros(len(numbers) + len(texts) + 1, np.int32)
    words[np.arange(len(numbers)) + found.text + 1] = numbers + 1
    width = np.minimum(window, counts)
    n = np.where(counts > 0, counts - width + 1, 0)
    item = np.repeat(np.arange(len(texts)), n)
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[item]
    return TestSuffixes(vocabulary, words, start, width[item], item, first, names)


def _suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``words`` in the order of what follows them, compared over ``depth`` words, by prefix doubling."""
    rank, size = words.astype(np.int64), 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[:-size] = rank[size:]
        distinct, rank = np.unique(rank * (rank.max() + 1) + ahead, return_inverse=True)
        size *= 2
        if size >= min(depth, len(words)) or len(distinct) == len(words):
            return np.argsort(rank, kind="stable")


def _bound(words: np.ndarray, order: np.ndarray, tests: TestSuffixes, after: bool) -> np.ndarray:
    """Where each test suffix's first words would stand in the suffix array: before or after what equals them."""
    steps = np.arange(tests.width.max())
    wanted = np.where(steps < tests.width[:, None], tests.words[np.minimum(tests.start[:, None] + steps, len(tests.words) - 1)], 0)
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        gap = words[order[middle][:, None] + steps] - wanted[open_]
        gap[steps >= tests.width[open_, None]] = 0
        sign = gap[np.arange(len(gap)), (gap != 0).argmax(axis=1)]
        below = sign <= 0 if after else sign < 0
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def _within(tests: TestSuffixes, words: np.ndarray) -> TestSuffixes:
    """Only the suffixes whose first words all occur among ``words``."""
    present = np.zeros(len(tests.vocabulary) + 1, bool)
    present[words] = True
    left = np.arange(len(tests.start))
    for i in range(int(tests.width.max(initial=0))):
        word = tests.words[np.minimum(tests.start[left] + i, len(tests.words) - 1)]
        left = left[present[word] | (tests.width[left] <= i)]
    return tests._replace(start=tests.start[left], width=tests.width[left], item=tests.item[left])


def _search(found: Words, texts: pa.Array, tests: TestSuffixes) -> tuple[np.ndarray, ...]:
    """Test item, place in it, text, place in that, and length of every longest match."""
    none = (np.zeros(0, np.int64),) * 5
    if not len(tests.start) or not len(found.hash):
        return none
    # Words that no item has are 0, as are the ends of texts: a match never crosses them.
    near = np.minimum(np.searchsorted(tests.vocabulary, found.hash), len(tests.vocabulary) - 1)
    known = np.zeros(len(near) + len(texts) + 1, np.int32)
    known[np.arange(len(near)) + found.text + 1] = np.where(tests.vocabulary[near] == found.hash, near + 1, 0)
    tests = _within(tests, known[known > 0])
    if not len(tests.start):
        return none
    ends = np.flatnonzero(known == 0)
    long = np.flatnonzero(np.diff(ends) > tests.width.min())
    if not long.size:
        return none
    # Only stretches of known words that can hold a match enter the suffix array.
    size = ends[long + 1] - ends[long]
    back = np.append(np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(ends[long], size), ends[-1])
    steps = int(tests.width.max())
    words = np.append(known[back], np.zeros(steps, np.int32))
    order = _suffix_array(words[: len(back)], int(np.diff(np.flatnonzero(tests.words == 0)).max()))
    low, high = _bound(words, order, tests, False), _bound(words, order, tests, True)
    n = high - low
    test = np.repeat(np.arange(len(n)), n)
    at = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
    start, length = tests.start[test], tests.width[test].astype(np.int64)
    # A match that can be extended to the left is part of one found from there.
    longest = (words[at - 1] != tests.words[start - 1]) | (words[at - 1] == 0)
    test, at, start, length = test[longest], at[longest], start[longest], length[longest]
    grows = np.arange(len(at))
    while grows.size:
        ahead = words[np.minimum(at[grows] + length[grows], len(words) - 1)]
        grows = grows[(ahead != 0) & (ahead == tests.words[start[grows] + length[grows]])]
        length[grows] += 1
    item, place = tests.item[test], back[at]
    text = np.searchsorted(found.first[1:] + np.arange(1, len(texts) + 1), place)
    return item, start - tests.first[item], text, place - 1 - found.first[text] - text, length


def _matches(tests: TestSuffixes) -> Column:
    @F.arrow_udf(f"struct<n_words: long, matches: {MATCHES}>")
    def matches(texts: pa.Array) -> pa.Array:
        counts, columns, sizes = [], [[] for _ in range(4)], []
        for _, part in slices(texts):
            words = split_words(part, ALPHANUMERIC)
            item, item_place, text, place, length = _search(words, part, tests)
            order = np.lexsort((item, place, text))
            counts.append(words.counts)
            sizes.append(np.bincount(text, minlength=len(part)))
            for column, x in zip(columns, (item, item_place, place, length), strict=True):
                column.append(x[order])
        item, *places = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in columns)
        rows = pa.StructArray.from_arrays(
            [pa.array(tests.names, pa.string()).take(pa.array(item)), *(pa.array(x, pa.int32()) for x in places)],
            names=["item", "item_place", "place", "words"],
        )
        ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        n_words = pa.array(np.concatenate(counts) if counts else [], pa.int64())
        return pa.StructArray.from_arrays([n_words, pa.ListArray.from_arrays(pa.array(ends), rows)], names=["n_words", "matches"])

    return matches


def find_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``n_words`` and ``matches``.

    A match is a longest run of at least ``window`` words that a text shares with
    an item (item_id, text), or a whole shorter item.  Words are runs of letters
    and digits; A-Z equal a-z.  Null texts have no words.  Items without an id
    match too, under a null name.
    """
    blocks = text_blocks(items, "item_id", block_bytes)
    search = lambda block: _matches(test_suffixes(*block, window))(F.col("row.text")).alias("found")
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return docs.select(F.struct("*").alias("row")).select("row", search(first)).select("row", "found.*")
    # Further blocks add the matches that they find, under a key of each row.
    keyed = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed")
    more = [keyed.select("key", search(block)).select("key", "found.matches").where(F.size("matches") > 0) for block in chain([second], blocks)]
    more = reduce(DataFrame.unionByName, more).groupBy("key").agg(F.flatten(F.collect_list("matches")).alias("more"))
    found = keyed.select("key", "row", search(first)).join(more, "key", "left")
    return found.select("row", "found.n_words", F.concat("found.matches", F.coalesce("more", F.array().cast(MATCHES))).alias("matches"))


def matched_words(matches: Column) -> Column:
    """How many words of a text lie inside any of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["place"].alias("from"), (m["place"] + m["words"]).alias("to"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["to"] - F.greatest(seen["end"], span["from"]))
        return F.struct(F.greatest(seen["end"], span["to"]).alias("end"), (seen["n"] + new).alias("n"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, unchanged, whose texts share no passage with the items."""
    return find_matches(docs, items, window).where(F.size("matches") == 0).select("row.*")
