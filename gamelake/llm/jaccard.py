"""Similar texts by a grouped prefix join on word shingles.

Two sets with a Jaccard similarity of at least t share one of the first
``n - ceil(t * n) + 1`` members of either, in any order that is the same for
all.  Here members come in the order of how many texts have them: a text with
enough shingles of its own has no partner, whatever passages it quotes.

The steps pass shingles as packed arrays, sorted by hash:

1. each part of the texts sends its shingles to the ranges of a hash, once each: which of
   its texts have a shingle that several have stays with the part;
2. each range counts them and sends those that several texts have back;
3. each part sorts what came back into its texts' prefixes;
4. texts with equal size and prefix form one group; groups that share a prefix
   member and whose sizes allow a link form clusters, large ones pair by pair where
   few texts have the member;
5. inside a cluster the groups expand into their members, and exact
   intersections decide, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from gamelake.llm.components import connected, local_components
from gamelake.llm.tables import stored
from gamelake.llm.words import NON_SPACE, PLACE, mix, slices, split_words

#: Words in a shingle, and the least similarity, in percent.
SHINGLE, PERCENT = 5, 75
#: Bytes of text in a part, and in what a range of shingles comes from.
PART_BYTES = 4 << 20
#: Sets compared with each other at once, from either side.
BLOCK_ROWS = 1024
#: Sizes are put into bands so wide that two that allow a link lie in the same or in neighbouring ones.
BAND = 1.001 * 100 / PERCENT
#: In large clusters, groups are paired one by one over shingles that at most so many sets have.
FEW = 8
#: Shingles are hashes of so many bits.
BITS = 48

PACKED = "range int, part long, docs array<struct<id: long, size: long, digest: long>>, shingles binary, owners binary, counts binary"
SETS = "id long, size long, digest long, known long, shingles binary"


def pack(values: np.ndarray) -> bytes:
    """Bytes of the numbers, most significant ones together: compression then removes what they have in common."""
    return np.ascontiguousarray(values).astype(np.uint64, copy=False).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def pack_codes(codes: np.ndarray) -> bytes:
    """Sorted hashes, as the steps between them."""
    return pack(np.diff(codes, prepend=np.uint64(0)))


def unpack_codes(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def shingles(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every shingle. Shorter texts are one shingle."""
    words = split_words(texts, NON_SPACE)
    counts = words.counts
    n = np.where(counts > 0, np.maximum(counts - words_each + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), n)
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + words.first[:-1][text]
    size = np.minimum(counts, words_each)[text]
    code = PLACE[32 + size]
    for i in range(words_each):
        inside = size > i
        code[inside] += words.hash[start[inside] + i] * PLACE[i]
    return text, mix(code) >> np.uint64(64 - BITS)


def shingle_sets(texts: pa.Array, words_each: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every distinct shingle, sorted by hash."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for at, part in slices(texts):
        text, code = shingles(part, words_each)
        found.append((text + at, code))
    text, code = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((text, code))
    text, code = text[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    return text[new], code[new]


def _send(ranges: int):
    """Step 1. A part's documents go with it under a range of their own, as do the shingles that several have.

    ``owners`` says which text has a shingle, or, below zero, how many texts do.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("range", pa.int32()), ("part", pa.int64()), ("docs", pa.list_(pa.struct([("id", pa.int64()), ("size", pa.int64()), ("digest", pa.int64())])))]
            + [(n, pa.binary()) for n in ("shingles", "owners", "counts")]
        )
        # A task that runs again numbers its parts as before.
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in slices(batch.column(1), PART_BYTES):
                ids = batch.column(0).slice(at, len(texts))
                text, code = shingle_sets(texts)
                size = np.bincount(text, minlength=len(texts))
                # Equal sets have equal sums; of those in one part, one sends its shingles.
                digest = np.zeros(len(texts), np.uint64)
                np.add.at(digest, text, mix(code))
                digest = mix(digest + size.astype(np.uint64)).view(np.int64)
                _, first = np.unique(digest, return_index=True)
                sends = np.zeros(len(texts), bool)
                sends[first] = True
                text, code = text[sends[text]], code[sends[text]]
                part += 1
                docs = pa.StructArray.from_arrays([ids, pa.array(size), pa.array(digest)], names=["id", "size", "digest"])
                first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[: len(code)])
                times = np.diff(first, append=len(code))
                several = np.repeat(times > 1, times)
                rows = [(part % ranges, part, docs.to_pylist(), pack_codes(code[several]), pack(text[several]), None)]
                code, owner = code[first], np.where(times > 1, -times, text[first])
                to = (code / ((1 << BITS) / ranges)).astype(np.int64)
                cuts = np.flatnonzero(to[1:] != to[:-1]) + 1
                for i, c, o in zip(to[np.append(0, cuts)] if len(to) else [], np.split(code, cuts), np.split(owner, cuts), strict=False):
                    rows.append((i, part, None, pack_codes(c), pack(o), None))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return send


def _count(rows: pa.Table) -> pa.Table:
    """Step 2, for one range: keep the shingles that two texts have, with their number of texts."""
    docs = rows.filter(rows["docs"].is_valid())
    sent = rows.filter(rows["docs"].is_null())
    if not len(sent):
        return docs
    codes = [unpack_codes(x.as_py()) for x in sent["shingles"]]
    owners = [unpack(x.as_py(), np.int64) for x in sent["owners"]]
    _, which = np.unique(np.concatenate(codes), return_inverse=True)
    counts = np.bincount(which, np.maximum(1, -np.concatenate(owners))).astype(np.int64)
    counts = np.split(counts[which], np.cumsum([len(c) for c in codes])[:-1])
    kept = [n > 1 for n in counts]
    for name, values, packed in ("shingles", codes, pack_codes), ("owners", owners, pack), ("counts", counts, pack):
        column = pa.array([packed(v[k]) for v, k in zip(values, kept, strict=True)], pa.binary())
        sent = sent.set_column(sent.schema.get_field_index(name), name, column)
    return pa.concat_tables([docs, sent.filter(pa.array([bool(k.any()) for k in kept]))])


def _prefixes(rows: pa.Table) -> pa.Table:
    """Step 3, for one part: each text with its shared shingles, rarest first, if its prefix reaches them."""
    docs = [d for x in rows["docs"].to_pylist() if x for d in x]
    own, sent = rows.filter(rows["docs"].is_valid()), rows.filter(rows["docs"].is_null())
    join = lambda table, name, read: np.concatenate([np.zeros(0, np.int64), *(read(x.as_py()).view(np.int64) for x in table[name])])
    code, owner, count = join(sent, "shingles", unpack_codes), join(sent, "owners", unpack), join(sent, "counts", unpack)
    # Shingles that several texts of this part have: their number came back, the texts stayed here.
    one, several = owner >= 0, np.flatnonzero(owner < 0)
    several = several[np.argsort(code[several])]
    repeated = join(own, "shingles", unpack_codes)
    count = np.append(count[one], count[several][np.searchsorted(code[several], repeated)])
    code, owner = np.append(code[one], repeated).view(np.uint64), np.append(owner[one], join(own, "owners", unpack))
    order = np.lexsort((code, count, owner))
    shared = np.split(code[order], np.cumsum(np.bincount(owner, minlength=len(docs)))[:-1])
    size = np.array([d["size"] for d in docs])
    known = np.array([len(s) for s in shared])
    # Shingles of its own fill the first places of a text's prefix.
    reaches = (known > 0) & (size - known < size - -(-size * PERCENT // 100) + 1)
    return pa.table(
        {
            "id": pa.array([d["id"] for d in docs], pa.int64()),
            "size": pa.array(size, pa.int64()),
            "digest": pa.array([d["digest"] for d in docs], pa.int64()),
            "known": pa.array(known, pa.int64()),
            "shingles": pa.array([pack(s) if r else None for s, r in zip(shared, reaches, strict=True)], pa.binary()),
        }
    )


@F.arrow_udf(ArrayType(LongType()))
def prefix(size: pa.Array, known: pa.Array, shingles: pa.Array) -> pa.Array:
    """The shared shingles in a set's prefix."""
    n = np.asarray(size)
    upto = np.asarray(known) - (-(-n * PERCENT // 100)) + 1
    return pa.array([unpack(s.as_py())[:k].astype(np.int64) for s, k in zip(shingles, upto, strict=True)], pa.list_(pa.int64()))


def _verify(rows: pa.Table) -> pa.Table:
    """Step 5, for two blocks of sets: links (a, b) that join every set to those similar to it."""
    ids, size, cluster, side = (np.asarray(rows[c]) for c in ("node", "size", "cluster", "side"))
    sets = [unpack(x.as_py()) for x in rows["shingles"]]
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, which = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(which, kind="stable")
    owners, first = owner[order], np.append(0, np.cumsum(np.bincount(which)))
    ends = np.cumsum(lengths)
    found = []
    for i in range(len(sets)):
        mine = which[ends[i] - lengths[i] : ends[i]]
        n = first[mine + 1] - first[mine]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[mine], n)
        both = np.bincount(owners[at], minlength=len(sets))
        close = (100 * both >= PERCENT * (size[i] + size - both)) & (cluster == cluster[i]) & ((side != side[i]) | (side == 2))
        close[: i + 1] = False
        b = np.flatnonzero(close)
        found.append(np.stack([np.full(len(b), i), b]))
    a, b = np.concatenate(found, axis=1)
    low = local_components(len(sets), a, b)
    # Name each group by one of its sets: a chain of few links says the same as all pairs.
    linked = low != np.arange(len(sets))
    return pa.table({"a": ids[linked], "b": ids[low[linked]]})


def chained(members: DataFrame) -> DataFrame:
    """``group`` and ``cluster`` for the groups in ``members`` (group, band, shingle) that have a partner.

    Groups that share a shingle, and whose sizes allow a link, get the same cluster.
    """
    # Of all pairs that sizes allow, a chain says which groups belong together: each group with the lowest of
    # its band, and that with the lowest of the next band.
    lowest = members.groupBy("shingle", "band").agg(F.min("group").alias("low"), F.count("*").alias("n"))
    near = Window.partitionBy("shingle").orderBy("band").rangeBetween(1, 1)
    next_band = lowest.withColumn("next", F.first("low").over(near)).where("next IS NOT NULL").select(F.col("low").alias("a"), F.col("next").alias("b"))
    same_band = members.join(lowest.where("n > 1"), ["shingle", "band"]).select(F.col("group").alias("a"), F.col("low").alias("b"))
    return connected(same_band.unionByName(next_band).where("a != b")).select(F.col("node").alias("group"), F.col("component").alias("cluster"))


def gathered(prefixes: DataFrame) -> DataFrame:
    """``node`` and ``cluster``: any two of the sets (node, size, prefix) that can be similar share a cluster.

    Small clusters hold all that a chain of shared prefix members connects.  In a
    large one, only members that many sets have make chains; of those that few
    have, each pair of groups is a cluster of its own.
    """
    # The group of all sets with this size and prefix.
    grouped = stored(prefixes.withColumn("group", F.xxhash64("size", "prefix")), "groups")
    band = F.floor(F.log(BAND, F.first("size"))).alias("band")
    members = grouped.groupBy("group").agg(band, F.first("prefix").alias("prefix"), F.count("*").alias("sets"))
    members = members.select("group", "band", "sets", F.explode("prefix").alias("shingle"))
    cluster = F.coalesce("cluster", "group").alias("cluster")
    placed = stored(grouped.select("node", "group").join(chained(members), "group", "left").select("node", "group", cluster), "chains")
    large = placed.groupBy("cluster").count().where(F.col("count") > BLOCK_ROWS)
    if large.isEmpty():
        return placed.select("node", "cluster")

    inside = stored(placed.join(large, "cluster", "left_semi").select("node", "group"), "large")
    members = members.join(inside.select("group").distinct(), "group")
    members = stored(members.join(members.groupBy("shingle").agg(F.sum("sets").alias("holders")), "shingle").where("holders > 1"), "members")
    cores = stored(inside.join(chained(members.where(F.col("holders") > FEW)), "group", "left").select("node", "group", cluster), "cores")
    few = members.where(F.col("holders") <= FEW).join(cores.select("group", "cluster").distinct(), "group")
    few = few.groupBy("shingle").agg(F.array_sort(F.collect_list(F.struct("group", "band", "cluster"))).alias("b")).select("b").distinct()
    pairs = few.select(F.explode("b").alias("a"), "b").select("a", F.explode("b").alias("b"))
    pairs = pairs.where("a.group < b.group AND a.cluster != b.cluster AND abs(a.band - b.band) <= 1").select("a.group", F.col("b.group").alias("other")).distinct()
    pairs = pairs.select(F.xxhash64("group", "other").alias("cluster"), F.explode(F.array("group", "other")).alias("group"))
    small = placed.join(large, "cluster", "left_anti").select("node", "cluster")
    return small.unionByName(cores.select("node", "cluster")).unionByName(inside.join(pairs, "group").select("node", "cluster"))


def similar_texts(docs: DataFrame) -> DataFrame:
    """``id``, ``size`` (distinct shingles) and ``component`` for each row of ``docs`` (doc_id, text).

    Shingles are runs of five words between white space, with A-Z in lower case;
    a shorter text is one shingle.  Texts whose sets are at least 75% alike are
    linked; ``component`` is the smallest id that links reach.  Texts without
    words link with nothing.  Rows that share an id are one node.  Rows without
    an id are counted and compared, but give no name to a component.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sent = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_send(total // PART_BYTES + 1), PACKED)
    shared = sent.groupBy("range").applyInArrow(_count, PACKED)
    sets = stored(shared.groupBy("part").applyInArrow(_prefixes, SETS), "sets")

    equal = ["size", "digest"]
    nodes = sets.where("size > 0").groupBy(*equal).agg(F.min("id").alias("node"))
    distinct = sets.where("shingles IS NOT NULL").groupBy(*equal).agg(F.max_by(F.struct("known", "shingles"), "known").alias("best"))
    distinct = stored(distinct.join(nodes, equal).where("node IS NOT NULL").select("node", "size", "best.*"), "distinct")
    prefixes = distinct.select("node", "size", prefix("size", "known", "shingles").alias("prefix"))
    placed = stored(gathered(prefixes), "clusters")
    sizes = placed.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1")

    # Small clusters share a comparison; a large one is cut into blocks, and each two of them meet.
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    many = placed.count() // BLOCK_ROWS + 1
    cut = placed.join(sizes, "cluster").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cut = cut.select(
        "node",
        "cluster",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(many))).otherwise(F.col("cluster")).alias("batch"),
        (F.col("blocks") > 1).alias("large"),
        F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j"),
        F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"),
    )
    met = cut.join(distinct.select("node", "size", "shingles"), "node")
    links = connected(met.groupBy("batch", "large", "i", "j").applyInArrow(_verify, "a long, b long"))
    named = nodes.join(links, "node", "left").select(*equal, F.coalesce("component", "node").alias("component"))
    return sets.join(named, equal, "left").select("id", "size", F.coalesce("component", "id").alias("component"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of similar texts, unchanged: that with the smallest id, rows without an id last."""
    # Ids can repeat or be missing: rows are told apart by a key of their own.
    keyed = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed")
    groups = similar_texts(keyed.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("id").alias("key"), "component")
    rank = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64("row.text"), "key").alias("rank")
    kept = keyed.select("key", rank).join(groups, "key").groupBy("component").agg(F.min("rank").alias("rank"))
    return keyed.join(kept.select("rank.key"), "key", "left_semi").select("row.*")
