"""Structured Streaming jobs: landed rows and stored games read as streams.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or double counting rows: the
stream's offsets and aggregation state live in the checkpoint, and each sink
write is keyed by the micro-batch id, so a replayed batch rewrites the same
output instead of adding to it.

* :func:`start_hourly_performance` keeps running outcome counts per UTC hour
  (a stateful aggregation, complete mode); every batch writes the whole
  (at most 24-row) table under ``batch=<id>``.
* :func:`start_daily_counts` counts distinct games per UTC day and class from
  raw landed rows arriving in any order and as late as they like: the state
  holds, per game URL, its first row by (fetch_id, position); batches append
  the URLs whose first row changed, and the final count reads the latest
  assignment per URL (:func:`compact_daily_counts` folds the batches so far
  into a snapshot that later reads start from).
* :func:`start_ingest` keeps the games table current: each batch flattens
  its rows and merges them into the month-partitioned table, newest landing
  winning regardless of arrival order.  Games that arrive before the record of
  their landing wait in a table beside the checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from gamelake import schemas
from gamelake.functions import columns as C
from gamelake.operators import flatten as FL
from gamelake.operators import landings as L
from gamelake.operators.merge import keep_first
from gamelake.session import FileSystem, new_job_dir
from gamelake.sources.store import Table

# The streaming games table keeps the landing time and position of each row,
# so a late-arriving older copy can never replace a newer one.
STREAM_GAMES = StructType(
    schemas.GAMES.fields
    + [StructField("landed_at", TimestampType()), StructField("position", IntegerType())]
)


#: Least bytes of files in a batch whose size follows the folder.
LEAST_BATCH = 256 * 1024 * 1024


def _stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """Parquet files under ``path`` (a folder, or a single file) as a stream.

    Each batch costs a merge, or a commit of the state, that grows with all rows
    so far.  With ``files_per_batch=None`` a batch therefore takes a quarter of the
    folder's bytes, so that a few batches do at any size and number of files.
    """
    fs = FileSystem(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", max(LEAST_BATCH, -(-fs.size(path) // 4)))
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not fs.is_dir(path):
        # The file source lists folders; a one-file glob makes it list the
        # parent folder and keep exactly that file.
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)


def _batch_folders(spark: SparkSession, path: str) -> list[str]:
    names = FileSystem(spark, path).list_names(path)
    return sorted((n for n in names if n.startswith("batch=")), key=lambda n: int(n.split("=", 1)[1]))


# ---- running hourly performance ------------------------------------------------
def start_hourly_performance(
    spark: SparkSession, games_path: str, out: str, checkpoint: str, files_per_batch: int | None = 1
) -> StreamingQuery:
    counts = (
        _stream(spark, games_path, schemas.GAMES, files_per_batch)
        .groupBy("hour_of_day")
        .agg(*C.outcome_counts())
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_performance(spark: SparkSession, out: str) -> DataFrame:
    """The latest complete table written by the hourly stream."""
    folders = _batch_folders(spark, out)
    if not folders:
        return spark.createDataFrame(
            [], "hour_of_day tinyint, n_games long, wins long, losses long, draws long, win_rate double"
        )
    latest = spark.read.parquet(f"{out}/{folders[-1]}")
    return latest.withColumn("win_rate", C.win_rate("wins", "n_games")).orderBy("hour_of_day")


# ---- late-arriving daily counts ------------------------------------------------
def start_daily_counts(
    spark: SparkSession,
    games_path: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Stream first rows per game URL into ``out``; see the module doc.

    ``compact_every=n`` folds the change batches into a snapshot after every
    n-th batch, so a long-running stream keeps reads short by itself.
    """
    url = F.regexp_replace(F.col("url"), r"/+\z", "")
    firsts = (
        _stream(spark, games_path, schemas.ARCHIVE_GAMES, files_per_batch)
        .where(F.col("url").isNotNull() & F.col("end_time").isNotNull())
        .select(
            url.alias("game_url"),
            F.struct("fetch_id", "position", "end_time", "time_class").alias("row"),
        )
        .groupBy("game_url")
        .agg(F.min("row").alias("first"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("game_url", "first.*").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_daily_counts(spark, out)

    return (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def _first_rows(spark: SparkSession, out: str) -> DataFrame | None:
    """Latest first row per URL: the newest compaction plus later batches."""
    snapshots = _committed_snapshots(spark, out)
    since = max(snapshots) if snapshots else -1
    paths = [f"{out}/{snapshots[since]}"] if snapshots else []
    paths += [f"{out}/{f}" for f in _batch_folders(spark, out) if int(f.split("=", 1)[1]) > since]
    if not paths:
        return None
    changes = spark.read.parquet(*paths)
    return keep_first(changes, ["game_url"], [F.col("fetch_id"), F.col("position")])


def _committed_snapshots(spark: SparkSession, out: str) -> dict[int, str]:
    """Last folded batch id -> snapshot folder, for snapshots whose write committed.

    A crash mid-write leaves a folder without the success marker; it is
    ignored, and a retry writes to a fresh ``compact=<id>_<suffix>`` folder.
    """
    fs = FileSystem(spark, out)
    found = {}
    for n in sorted(fs.list_names(out)):
        if n.startswith("compact=") and fs.exists(f"{out}/{n}/_SUCCESS"):
            found.setdefault(int(n.split("=", 1)[1].split("_", 1)[0]), n)
    return found


def compact_daily_counts(spark: SparkSession, out: str) -> None:
    """Fold the change batches written so far into one snapshot folder.

    Later reads start from the snapshot, so the change log a read scans stays
    proportional to what arrived since.  Earlier folders are left in place.
    """
    batches = _batch_folders(spark, out)
    rows = _first_rows(spark, out)
    if rows is None or not batches:
        return
    last = int(batches[-1].split("=", 1)[1])
    if last in _committed_snapshots(spark, out):
        return
    target = f"{out}/compact={last}"
    if FileSystem(spark, target).exists(target):
        target = f"{target}_{uuid.uuid4().hex[:12]}"
    rows.write.parquet(target)


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Distinct games per UTC day and class, each counted in its first row's day."""
    latest = _first_rows(spark, out)
    if latest is None:
        return spark.createDataFrame([], "day date, time_class string, n_games long")
    return (
        latest.groupBy(C.utc_date("end_time").alias("day"), "time_class")
        .agg(F.count(F.lit(1)).alias("n_games"))
    )


# ---- continuous ingest -----------------------------------------------------------
def start_ingest(
    spark: SparkSession,
    games_path: str,
    fetches,
    table_path: str,
    checkpoint: str,
    classes: Iterable[str] = FL.DEFAULT_CLASSES,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Flatten landed rows as they arrive and merge them into the games table.

    ``fetches`` is the landing table: a DataFrame, or a function returning a
    fresh one, called for every micro-batch so that landings recorded after
    the stream started are seen.  Rows of failed landings are skipped.  Rows whose
    landing is not recorded yet wait under ``checkpoint``; every later batch,
    and every start of the stream, tries them again.
    """
    from gamelake.plans.ingest import upsert_rows

    classes = list(classes)
    raw = _stream(spark, games_path, schemas.ARCHIVE_GAMES, files_per_batch)
    table = Table(spark, table_path, STREAM_GAMES, partitioned=True)
    priority = ["landed_at", "position", "username"]
    waiting = f"{checkpoint}/waiting"

    def waiting_rows(session: SparkSession, before: float) -> DataFrame | None:
        """Rows that had no landing after the last batch before this one."""
        folders = [f for f in _batch_folders(session, waiting) if int(f.split("=", 1)[1]) < before]
        return session.read.schema(schemas.ARCHIVE_GAMES).parquet(f"{waiting}/{folders[-1]}") if folders else None

    def apply(rows: DataFrame, landings: DataFrame) -> None:
        flat = FL.flatten(L.landed_rows(rows, landings), classes, carry=["landed_at", "position"])
        # The merge reads its rows several times: flatten them once.  It also drops older copies.
        staged = f"{new_job_dir(spark, 'stream_batch')}/rows"
        flat.write.parquet(staged)
        upsert_rows(table, spark.read.parquet(staged), ["game_id"], priority, current_priority={})
        FileSystem(spark, staged).delete(staged)

    def merge(batch: DataFrame, batch_id: int) -> None:
        landings = fetches() if callable(fetches) else fetches
        early = waiting_rows(batch.sparkSession, batch_id)
        rows = batch if early is None else batch.unionByName(early)
        unknown = rows.where("fetch_id IS NOT NULL").join(landings.select("fetch_id"), "fetch_id", "left_anti")
        unknown.select(*schemas.ARCHIVE_GAMES.names).write.mode("overwrite").parquet(f"{waiting}/batch={batch_id}")
        apply(rows, landings)

    early = waiting_rows(spark, float("inf"))
    if early is not None and not early.isEmpty():
        apply(early, fetches() if callable(fetches) else fetches)
    return (
        raw.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_games(spark: SparkSession, table_path: str) -> DataFrame:
    return Table(spark, table_path, STREAM_GAMES, partitioned=True).read()
