"""From raw documents to a training mix.

Five stages, each over all that the one before kept: drop poor texts, drop
lines that many documents share, keep one of each group of similar texts, drop
texts that quote benchmark items, and mix the sources.  The first four return
documents with their columns as they were; the last returns the texts of the
mix, cut from the documents, with their places in it.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/mix")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.llm import decontaminate, jaccard, lines, mixing, quality
from gamelake.llm.queries import read
from gamelake.llm.tables import stored


def good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier, fitted to ``labels``, takes for good."""
    return quality.keep_good(docs, quality.fit_quality(docs, read(spark, base, "labels")))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of their present texts, if they have a column for it."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def own_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the lines that ten or more of them have."""
    text = lines.kept_text(F.col("row.text"), F.col("drops"))
    return measured(lines.common_lines(docs).withColumn("row", F.col("row").withField("text", text)).select("row.*"))


def distinct_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of similar ones."""
    return jaccard.one_of_each(docs)


def unseen_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that share no passage with the items in ``benchmark``."""
    return decontaminate.drop_contaminated(docs, read(spark, base, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mix: pieces of the documents, in the order of ``slot`` and ``start``."""
    return measured(mixing.mixed_texts(docs).select("row.*", "slot", "start"))


STAGES = [
    ("quality classifier", good_texts),
    ("line dedup", own_lines),
    ("similar texts", distinct_texts),
    ("benchmark decontamination", unseen_texts),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The texts of the mix made from ``documents`` under ``base``."""
    docs = read(spark, base, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, base), f"stage{i}")
    return docs
