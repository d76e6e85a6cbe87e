"""Ready-to-run corpus jobs: each reads tables under ``base`` and returns one row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.llm import decontaminate, jaccard, language, lines, maintext, mixing, packing, quality, search, toxicity, vectors, warc
from gamelake.llm.linear import score
from gamelake.llm.tables import small_batches


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A table of the corpus; its texts go to Python workers in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def held_out() -> Column:
    """A quarter of the documents, picked by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, by a classifier fitted to the labels that are not held out."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read(spark, base, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a classifier fitted to the labels that are not held out."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read(spark, base, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its words inside passages of ten or more words that it shares with benchmark items."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    found = decontaminate.find_matches(docs, read(spark, base, "benchmark"))
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item"]))))
    return found.select(
        "row.doc_id",
        "n_words",
        decontaminate.matched_words(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, by a model of the languages of those that are not held out."""
    docs = read(spark, base, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.identify(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many of its lines ten or more documents share, and a digest of the rest."""
    found = lines.common_lines(read(spark, base, "documents").select("doc_id", "text"))
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return found.select(
        "row.doc_id",
        F.size(lines.split_lines(text)).cast("long").alias("n_lines"),
        lines.dropped_lines(F.col("drops")).alias("n_dropped"),
        F.sha2(lines.kept_text(text, F.col("drops")), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    found = mixing.mix(read(spark, base, "documents").select("doc_id", "text", "source"))
    return found.select("row.doc_id", "size", "source_size", "target", "taken")


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Per vector, how many others of its label lie close to it, and the group that they form."""
    found = vectors.link_vectors(read(spark, base, "embeddings").select("vec_id", "embedding", "label"))
    kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return found.select("row.vec_id", "n_links", "component_id").withColumn("kept", kept)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    found = read(spark, base, "pages").select("page_id", "url", maintext.extract("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def archive_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives and read their records back."""
    pages = read(spark, base, "pages")
    records = warc.read_archives(warc.write_archives(pages), payloads=False).where("record_type <> 'gap'")
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def text_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    found = jaccard.similar_texts(read(spark, base, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    found = packing.pack(read(spark, base, "documents"))
    return found.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def ranked_search(spark: SparkSession, base: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search.ranked_documents(read(spark, base, "documents"), read(spark, base, "benchmark"))
