"""Drop lines that many documents share, with DataFrame functions only.

Lines become hashes.  They are range-partitioned by hash and document, so that
the documents of one very common line spread over many tasks, and sorted by
position within them; a stream over the sorted rows counts each document once
for each line.  What comes back for a document is a sparse bitmap of the lines
to drop, never its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelake.llm.tables import identity, stored

SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lines in one number of a bitmap.
BITS = 63


def split_lines(text: Column) -> Column:
    """The text's lines; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without outer white space, with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    # Unicode lower-casing gives the same for ASCII lines, at a fraction of the time.
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``drops``: a bitmap of its lines found in ``min_docs`` documents.

    ``drops`` maps i to a number whose bit j stands for line ``63 * i + j``; it is
    null where no line goes.  Rows with equal id and text count as one document
    and lose the same lines.  Lines of fewer than ``min_chars`` code points stay.
    """
    doc = identity(F.col("doc_id"), F.col("text"))
    key = line_key(F.col("line"))
    lines = stored(
        docs.select(doc.alias("doc"), F.posexplode(split_lines(F.col("text"))).alias("place", "line"))
        .where(F.char_length(F.btrim("line", F.lit(SPACES))) >= min_chars)
        .select("doc", "place", identity(key).alias("key")),
        "lines",
    )
    ranged = lines.repartitionByRange("key", "doc")
    nth = F.row_number().over(Window.partitionBy("key", "doc").orderBy("place"))
    common = (
        ranged.withColumn("nth", nth).where("nth = 1").groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs)
    )
    drops = (
        lines.join(common.select("key"), "key", "left_semi")
        .groupBy("doc", F.floor(F.col("place") / BITS).cast("int").alias("part"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % BITS)).alias("bits"))
        .groupBy("doc")
        .agg(F.map_from_entries(F.collect_list(F.struct("part", "bits"))).alias("drops"))
    )
    return docs.select(F.struct("*").alias("row"), doc.alias("doc")).join(drops, "doc", "left").select("row", "drops")


def kept_text(text: Column, drops: Column) -> Column:
    """The text without the lines that a bitmap of :func:`common_lines` marks."""

    def stays(_: Column, place: Column) -> Column:
        bits = F.coalesce(drops[F.floor(place / BITS).cast("int")], F.lit(0).cast("long"))
        return F.getbit(bits, place % BITS) == 0

    return F.when(drops.isNull(), text).otherwise(F.array_join(F.filter(split_lines(text), stays), "\n"))


def dropped_lines(drops: Column) -> Column:
    """How many lines a bitmap of :func:`common_lines` marks."""
    bits = F.map_values(drops)
    return F.coalesce(F.aggregate(bits, F.lit(0).cast("long"), lambda n, b: n + F.bit_count(b)), F.lit(0).cast("long"))


#: Reference result in SQL, over a table ``documents``: rows of (doc_id, lines, dropped lines, SHA-256 of the rest).
COMMON_LINES_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS r, doc_id, text FROM documents
), lines AS (
    SELECT r, doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM numbered
), keys AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key FROM keys WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE common.key IS NULL), '')) AS kept_sha256
FROM keys LEFT JOIN common USING (key)
GROUP BY r, doc_id
"""
