"""Mix sources to target weights along a low-discrepancy schedule.

The mix is a row of slots.  Golden-ratio points, mapped through the sources'
cumulative shares, say which source fills each slot, so that every stretch of
the mix is close to the target weights.  A source's slots are numbered; its
documents, in shuffled order, are cut into blocks of a fixed number of words, and block
r goes to the source's slot r.  A source that gives more words than it has starts over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from gamelake.llm.tables import stored
from gamelake.llm.words import NON_SPACE, slices

#: Words of a block, which fills a slot; most documents fit into one whole.
BLOCK_WORDS = 2048
#: Slots that one task numbers.
BUCKET_SLOTS = 1 << 16
#: Golden-ratio multiplier modulo 2**31.
GOLDEN, MODULUS = 1_327_217_885, 1 << 31
#: Documents of a source that one task puts in order, about.
BUCKET_ROWS = 8192
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """``target`` words for each row of ``sizes`` (source, source_size).

    Sources in the order of their code points, null last, have the ``weights`` in
    turn and share ``total`` times all words.  None gets over ``most`` times its own
    size; what that leaves goes to the others by weight.  ``number`` counts the sources.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("number", F.row_number().over(order) - 1).withColumn("weight", weight)
    rows = rows.withColumn("cap", F.col("source_size") * most).withColumn("full_at", F.col("cap") / F.col("weight"))
    # From the source that is full first: what is left for it and those after it, per unit of weight.
    filling = Window.orderBy("full_at", "number")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "number", "level"))).over(everything)["level"]
    share = F.least("cap", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return rows.withColumn("target", share).select("source", "source_size", "number", "target")


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """Which source (``number``) fills each ``slot``, and the slot's ``rank`` among those of its source.

    Slots are counted by stretches of the mix and numbered within them, so that no task meets all slots of a source.
    """
    cells = 1024
    running = F.sum("target").over(Window.orderBy("number"))
    everything = F.sum("target").over(Window.partitionBy())
    shares = sources.select("number", (running / everything).alias("to"), ((running - F.col("target")) / everything).alias("from"))
    shares = shares.where(F.col("to") > F.col("from")).select(
        "*", F.explode(F.sequence(F.floor(F.col("from") * cells), F.floor(F.col("to") * cells))).alias("cell")
    )
    point = (F.col("id") % MODULUS * GOLDEN % MODULUS) / MODULUS
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    dealt = points.join(shares, "cell").where((F.col("from") <= F.col("point")) & (F.col("point") < F.col("to")))
    dealt = dealt.select("slot", "number", F.floor(F.col("slot") / BUCKET_SLOTS).alias("stretch"))
    before = F.sum("n").over(Window.partitionBy("number").orderBy("stretch")) - F.col("n")
    counts = dealt.groupBy("number", "stretch").agg(F.count("*").alias("n")).select("number", "stretch", before.alias("before"))
    nth = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot")) - 1
    return dealt.withColumn("nth", nth).join(counts, ["number", "stretch"]).select("slot", "number", (F.col("before") + F.col("nth")).alias("rank"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source).

    Adds to ``row``, which holds the row without its text: ``size`` in words,
    ``source_size``, the source's ``target``, the words ``taken``, repeats
    counted, and ``pieces``: at which slots, after how many words of the slot,
    from which word of the text and how many.
    Texts without words, null among them, give no piece.  The same rows give the same mix.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.struct(*rest).alias("row"), size.alias("size"), F.xxhash64("doc_id", "text").alias("order")), "sizes")
    totals = sized.groupBy(F.col("row.source").alias("source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    totals = stored(totals, "totals")
    sources = source_targets(totals, weights, total, most).join(totals.select(F.col("source").alias("same"), "n"), F.col("source").eqNullSafe(F.col("same")))
    sources = stored(sources.drop("same").withColumn("words", F.round("target").cast("long")), "sources")
    slots = -(-(sources.agg(F.sum("words")).first()[0] or 0) // block_words)
    slots_of = schedule(sources, slots)

    # Shuffled order within each source: buckets of hashes first, then the rows of a bucket.
    bucket = F.pmod("order", F.floor(F.col("n") / BUCKET_ROWS) + 1)
    rows = sized.join(sources, F.col("row.source").eqNullSafe(F.col("source"))).withColumn("bucket", bucket)
    rows = stored(rows.select("row", "size", "order", "source_size", "number", "target", "words", "bucket"), "rows")
    before = F.sum("size").over(Window.partitionBy("number").orderBy("bucket")) - F.col("size")
    buckets = rows.groupBy("number", "bucket").agg(F.sum("size").alias("size")).select("number", "bucket", before.alias("before"))
    inside = Window.partitionBy("number", "bucket").orderBy("order", "size")
    start = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = rows.withColumn("nth", F.row_number().over(inside)).withColumn("inside", start).join(buckets, ["number", "bucket"])

    # Each round over the source's words is one more interval of its stream, which blocks cut evenly.
    rounds = F.sequence(F.lit(0), F.lit(int(most)))
    streams = placed.withColumn("round", F.explode(rounds)).withColumn(
        "from", F.col("before") + F.col("inside") + F.col("round") * F.col("source_size")
    )
    streams = streams.withColumn("to", F.least(F.col("from") + F.col("size"), F.col("words"))).where("to > from")
    blocks = F.sequence(F.floor(F.col("from") / block_words), F.floor((F.col("to") - 1) / block_words))
    edge = F.col("rank") * block_words
    # The schedule may give a source a slot less than it has blocks: such blocks come at the end.
    last = F.lit(slots) + F.col("rank") * F.lit(sources.count()) + F.col("number")
    piece = F.struct(F.coalesce("slot", last).alias("slot"), (F.col("begin") - edge).alias("start"), (F.col("begin") - F.col("from")).alias("place"), F.col("count").alias("words"))
    pieces = (
        streams.withColumn("rank", F.explode(blocks))
        .withColumn("begin", F.greatest("from", edge))
        .withColumn("count", F.least("to", edge + block_words) - F.col("begin"))
        .join(slots_of, ["number", "rank"], "left")
        .groupBy("number", "bucket", "nth")
        .agg(F.sum("count").alias("taken"), F.array_sort(F.collect_list(piece)).alias("pieces"))
    )
    return placed.join(pieces, ["number", "bucket", "nth"], "left").select(
        "row", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"), "pieces"
    )


@F.arrow_udf(ArrayType(StringType()))
def cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
    """The pieces of each text, with the white space after their words."""

    def parts(text: bytes, places: list[dict]) -> list[bytes]:
        inside = NON_SPACE[np.frombuffer(text, np.uint8)]
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        # White space before the first word belongs to it.
        edges = np.append(starts, len(text))
        edges[0] = 0
        return [text[edges[p["place"]] : edges[p["place"] + p["words"]]] for p in places]

    found = [pa.array([], pa.list_(pa.string()))]
    for at, some in slices(texts):
        rows = zip(some.cast(pa.large_binary()), pieces.slice(at, len(some)), strict=True)
        found.append(pa.array([parts(t.as_py(), p.as_py()) for t, p in rows], pa.list_(pa.binary())).cast(pa.list_(pa.string())))
    return pa.concat_arrays(found)


def mixed_texts(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself, in its order: a row for each piece of a document.

    ``row`` is the document's row with the piece as its text; ``slot`` and
    ``start``, the words of the slot before it, say where in the mix it is.
    """
    # Rows can be alike: each gets a key that leads from the plan back to its text.
    keyed = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed")
    plan = mix(keyed.select("row.doc_id", "row.text", "row.source", "key"), weights, total, most, block_words)
    plan = plan.where("taken > 0").select("row.key", "pieces")
    texts = cut(F.col("row.text"), F.col("pieces"))
    # Whole texts end here, so that none is copied for each of its pieces.
    found = keyed.join(plan, "key").select(F.col("row").dropFields("text").alias("rest"), F.arrays_zip("pieces", texts.alias("texts")).alias("found"))
    found = found.select("rest", F.explode("found").alias("piece"))
    row = F.struct(*(F.col("piece.texts").alias(c) if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns))
    return found.select(row.alias("row"), "piece.pieces.slot", "piece.pieces.start").orderBy("slot", "start")
