"""Small helpers for intermediate tables of corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.session import new_job_dir


#: Bytes of rows that go to a Python worker at once, and the setting for it with Spark's own default.
BATCH_BYTES, BATCH_CONF, BATCH_DEFAULT = 4 << 20, "spark.sql.execution.arrow.maxBytesPerBatch", 64 << 20


def small_batches(spark: SparkSession) -> None:
    """Send long texts to Python workers a few at a time, unless the session has a size of its own:
    a batch is held several times over, by Spark and by the worker."""
    if spark.conf.get(BATCH_CONF).rstrip("b") == str(BATCH_DEFAULT):
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps neither
    compute it again nor depend on the executors that made it."""
    path = f"{new_job_dir(df.sparkSession, name)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def identity(*parts: Column) -> Column:
    """128 bits that stand for the values; never null."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts[::-1]).alias("b"))


def text_blocks(items: DataFrame, key: str, size: int) -> Iterator[tuple[list[str | None], list[str]]]:
    """Keys and texts of a table, brought to the driver in parts of about ``size`` bytes; at least one part."""
    names, texts, held = [], [], 0
    for name, text in items.select(F.col(key).cast("string"), "text").toLocalIterator():
        names.append(name)
        texts.append(text or "")
        held += len(texts[-1])
        if held >= size:
            yield names, texts
            names, texts, held = [], [], 0
    yield names, texts
