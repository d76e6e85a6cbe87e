"""Rank the documents of a corpus for each of a set of items, by a document tree.

1. One pass over the texts counts, for every document, the terms that any item
   has.  These short vectors, not the texts, are stored.
2. Each task puts the vectors of its documents, rarest term first, into a tree:
   documents that begin alike share a path.  A node holds the largest term
   frequency and the smallest length factor of the documents below it, which
   together bound what its term can add to any score there.
3. For each item the tree is searched depth first.  Every step takes the item's next
   rarest term and goes on with the documents below that term's nodes, then
   with all others.  Branches that cannot reach the scores already found are left out.

A sample of the vectors is searched first.  Its scores are a floor for those
of the whole corpus, so that most tasks have nothing to return.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.llm.tables import stored, text_blocks
from gamelake.llm.words import ALPHANUMERIC, slices, split_words

#: Documents returned for each item.
BEST = 50
#: Bytes of item texts searched for in one pass over the corpus.
BLOCK_BYTES = 1 << 20
#: Term counts in one tree, and documents scored at once.
TREE_COUNTS, STEP = 2_000_000, 4096
#: One of so many documents is in the sample that is searched first.
SAMPLE = 64


def weight(documents: int, holding: int) -> int:
    """What a term counts for that so many of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term frequency adds for each unit of the term's weight; grows with ``tf`` and falls with ``m``."""
    return (1_000_000_000 * tf) // (1000 * tf + 20 * m)


class Vectors(NamedTuple):
    """Documents' length factors and term counts; those of document i are first[i] to first[i + 1]."""

    m: np.ndarray
    first: np.ndarray
    term: np.ndarray
    tf: np.ndarray


class Tree(NamedTuple):
    """Nodes by term: those of term t are ``nodes[t]`` to ``nodes[t + 1]``. Each has the documents from ``low``
    to ``high`` below it, and a bound, ``most``, on what the term adds there for each unit of weight.
    Documents are numbered in the order of the tree; ``order`` has their numbers in the input.
    ``gain`` is what each term count of ``vectors`` adds for each unit of weight."""

    order: np.ndarray
    vectors: Vectors
    gain: np.ndarray
    nodes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    most: np.ndarray


def spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` up to, but not including, its ``high``."""
    size = high - low
    return np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)


def build_tree(vectors: Vectors, terms: int) -> Tree:
    """Sort the documents by their terms, and find the paths that they share. Terms must ascend within a document."""
    counts = np.diff(vectors.first)
    # Big-endian numbers compare like their bytes.
    keys = vectors.term.astype(">u4").tobytes()
    order = np.array(sorted(range(len(counts)), key=lambda i: keys[4 * vectors.first[i] : 4 * vectors.first[i + 1]]), np.int64)
    at, counts = spread(vectors.first[order], vectors.first[order + 1]), counts[order]
    own = Vectors(vectors.m[order], np.append(0, np.cumsum(counts)), vectors.term[at], vectors.tf[at])
    nodes = [np.zeros((4, 0), np.int64)]
    docs, differs = np.arange(len(order)), np.zeros(len(order), bool)
    for depth in range(int(counts.max(initial=0))):
        deep = counts[docs] > depth
        docs, differs = docs[deep], differs[deep]
        term, tf = own.term[own.first[docs] + depth], own.tf[own.first[docs] + depth]
        # A node begins where a path differs from the one before. What ends in between differs from both.
        differs |= np.append(True, (term[1:] != term[:-1]) | (docs[1:] != docs[:-1] + 1))
        begins = np.flatnonzero(differs)
        most = gain(np.maximum.reduceat(tf, begins), np.minimum.reduceat(own.m[docs], begins))
        nodes.append(np.stack([term[begins], docs[begins], docs[np.append(begins[1:], len(docs)) - 1] + 1, most]))
    term, low, high, most = np.concatenate(nodes, axis=1)
    sort = np.lexsort((low, term))
    first = np.searchsorted(term[sort], np.arange(terms + 1))
    return Tree(order, own, gain(own.tf, np.repeat(own.m, counts)), first, low[sort], high[sort], most[sort])


def search_tree(tree: Tree, terms: np.ndarray, weights: np.ndarray, names: np.ndarray, floor: int, best: int = BEST) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of the ``best`` matches of an item whose ``terms`` ascend, rarest first.
    Of equal scores the smallest ``names`` win; scores below ``floor``, or of 0, are left out."""
    worth = np.zeros(len(tree.nodes) - 1, np.int64)
    worth[terms] = weights
    branches = [slice(tree.nodes[t], tree.nodes[t + 1]) for t in terms]
    # What each term and all commoner ones can add anywhere.
    rest = np.append(np.cumsum([tree.most[b].max(initial=0) * w for b, w in zip(branches, weights, strict=True)][::-1])[::-1], 0)
    floor = max(floor, 1)
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Ranges of documents, the most that terms taken so far add to each, and the next term.
    stack = [(np.zeros(1, np.int64), np.array([len(tree.order)]), np.zeros(1, np.int64), 0)]
    while stack:
        low, high, sofar, i = stack.pop()
        alive = (sofar + rest[i] >= floor) & (high > low)
        low, high, sofar = low[alive], high[alive], sofar[alive]
        if not len(low):
            continue
        if i < len(terms) and (high - low).sum() > STEP:
            nodes = branches[i]
            inside = np.searchsorted(low, tree.low[nodes], side="right") - 1
            found = np.flatnonzero((inside >= 0) & (tree.low[nodes] < high[inside]))
            begin, end, inside = tree.low[nodes][found], tree.high[nodes][found], inside[found]
            # The documents between the nodes do not have the term.
            others, upto = np.sort(np.append(low, end)), np.sort(np.append(high, begin))
            stack.append((others, upto, sofar[np.searchsorted(low, others, side="right") - 1], i + 1))
            stack.append((begin, end, sofar[inside] + tree.most[nodes][found] * weights[i], i + 1))
            continue
        below = spread(low, high)
        for some in np.split(below, np.arange(STEP, len(below), STEP)):
            first, last = tree.vectors.first[some], tree.vectors.first[some + 1]
            at = spread(first, last)
            sums = np.append(0, np.cumsum(worth[tree.vectors.term[at]] * tree.gain[at]))
            ends = np.cumsum(last - first)
            sums = sums[ends] - sums[ends - (last - first)]
            docs, scores = np.append(docs, some[sums >= floor]), np.append(scores, sums[sums >= floor])
            if len(docs) >= best:
                kept = np.lexsort((names[tree.order[docs]], -scores))[:best]
                docs, scores = docs[kept], scores[kept]
                floor = max(floor, int(scores[-1]))
    return tree.order[docs], scores


def _count(vocabulary: np.ndarray):
    """Vectors of the documents that have terms of the vocabulary, and for each part how many hold which."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "terms", "counts", "holding"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        holding = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                near = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
                known = vocabulary[near] == words.hash
                pairs, tf = np.unique(words.text[known].astype(np.int64) << 32 | near[known], return_counts=True)
                term = (pairs & 0xFFFFFFFF).astype(np.int32)
                holding += np.bincount(term, minlength=len(vocabulary))
                cuts = np.searchsorted(pairs >> 32, np.arange(1, len(texts)))
                packed = [pa.array([x.tobytes() for x in np.split(v, cuts)], pa.binary()) for v in (term, tf.astype(np.int32))]
                nothing = pa.nulls(len(texts), types[4])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(words.counts, pa.int64()), *packed, nothing], names=names)
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((None, None, None, None, holding), types, strict=True)], names=names)

    return count


def _search(rank: np.ndarray, items: list[tuple[np.ndarray, np.ndarray]], floors: list[int], documents: int, terms: int, best: int):
    """The best documents of each part for each item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["item", "doc_id", "score"]

        def answer(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            ids = table["doc_id"].combine_chunks()
            # Rows without an id come after all others.
            order = np.where(np.asarray(ids.is_valid()), np.asarray(ids.fill_null(0)), np.iinfo(np.int64).max)
            sizes = np.array([len(x) // 4 for x in table["terms"].to_pylist()])
            term, tf = (np.frombuffer(b"".join(table[c].to_pylist()), np.int32).astype(np.int64) for c in ("terms", "counts"))
            sort = np.lexsort((rank[term], np.repeat(np.arange(len(sizes)), sizes)))
            m = 50 + (50 * np.asarray(table["n"]) * documents) // terms
            tree = build_tree(Vectors(m, np.append(0, np.cumsum(sizes)), rank[term][sort], tf[sort]), len(rank))
            found = [search_tree(tree, *item, order, floor, best) for item, floor in zip(items, floors, strict=True)]
            item = np.repeat(np.arange(len(found), dtype=np.int32), [len(d) for d, _ in found])
            docs, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(item), ids.take(pa.array(docs)), pa.array(scores)], names=names)

        rows, held = [], 0
        for batch in batches:
            rows.append(batch)
            held += batch.column(2).nbytes // 4
            if held > TREE_COUNTS:
                yield answer(rows)
                rows, held = [], 0
        if rows:
            yield answer(rows)

    return search


def _best(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` rows of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text), with ``rank`` and ``score``.

    Terms are runs of letters and digits; A-Z equal a-z.  An item's terms count once each: rare ones
    more, and more in documents that repeat them or are short.  Only scores above 0 are returned.
    Of equal scores the smaller doc_id comes first, rows without an id last.  Null and empty texts
    match nothing.  Repeated rows are ranked one by one.  Item texts go to the tasks in blocks.
    """
    results = None
    for names, texts in text_blocks(items, "item_id", block_bytes):
        found = _ranked(docs, texts, best)
        named = docs.sparkSession.createDataFrame(list(enumerate(names)), "item int, item_id string")
        found = found.join(F.broadcast(named), "item").select(
            F.col("item_id").cast(items.schema["item_id"].dataType).alias("item_id"), F.col("rank").cast("int").alias("rank"), "doc_id", "score"
        )
        results = found if results is None else results.unionByName(found)
    return results


def _ranked(docs: DataFrame, texts: list[str], best: int) -> DataFrame:
    words = split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    vocabulary = np.unique(words.hash) if len(words.hash) else np.zeros(1, np.uint64)
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _count(vocabulary), "doc_id long, n long, terms binary, counts binary, holding array<long>"
    )
    counted = stored(counted, "vectors")
    documents, terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    sums = counted.where("holding IS NOT NULL").select(F.posexplode("holding").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n"))
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in sums.where("n > 0").collect():
        holding[term] = n
    # Terms by how many documents hold them, rarest first.
    order = np.argsort(holding, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    weights = np.array([weight(documents, int(n)) for n in holding[order]], np.int64)
    asked = []
    for a, b in zip(words.first, words.first[1:], strict=False):
        own = np.unique(rank[np.searchsorted(vocabulary, words.hash[a:b])])
        own = own[holding[order[own]] > 0]
        asked.append((own, weights[own]))

    vectors = counted.where("octet_length(terms) > 0").select("doc_id", "n", "terms", "counts")
    search = lambda rows, floors: rows.mapInArrow(_search(rank, asked, floors, documents, max(1, terms), best), "item int, doc_id long, score long")
    floors = [0] * len(texts)
    sample = vectors.where(F.pmod(F.xxhash64("doc_id", "n"), F.lit(SAMPLE)) == 0)
    for item, n, score in _best(search(sample, floors), best).groupBy("item").agg(F.count("*"), F.min("score")).collect():
        floors[item] = score if n == best else 0
    return _best(search(vectors, floors), best)
