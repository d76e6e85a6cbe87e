"""Incremental ingest: landed archives -> games table and fetch log.

One run, for all players at once:

1. list each player's months from the latest archive index;
2. choose pending months (not yet logged, plus the month containing
   ``as_of``) with one anti-join;
3. take the games of successful landings of those months, flatten them and
   stage them under the store (this cuts lineage and makes a rerun cheap);
4. merge them into the games table, rewriting only the UTC months that gain
   or lose rows; newer landings win, and incoming rows beat stored ones;
5. only then log the months that loaded, stamped ``as_of``.  Failed months
   stay unlogged and are retried next run.  A crash between 4 and 5 is
   repaired by rerunning: the merge is idempotent.

Nothing is written when no month is pending.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gamelake import schemas
from gamelake.functions import columns as C
from gamelake.operators import flatten as FL
from gamelake.operators import landings as L
from gamelake.operators import months as M
from gamelake.operators.merge import keep_last
from gamelake.sources import landing
from gamelake.sources.store import GameStore, Table, partition_month

PRIORITY = ["_src", "landed_at", "position", "username"]


def epoch_seconds(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp())


def _distinct_values(df: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (months) to the driver."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


def upsert_rows(
    table: Table,
    incoming: DataFrame,
    key: Sequence[str] = ("game_id",),
    priority: Sequence[str] = PRIORITY,
    current_priority: dict[str, Column] | None = None,
) -> list[str]:
    """Merge ``incoming`` into a month-partitioned ``table``, keep-last per ``key``.

    Only months holding an incoming row, or an old row whose key comes back,
    are read and rewritten; a month left without rows leaves the table.
    ``current_priority`` gives the priority columns for rows already stored
    (by default: stored rows lose to incoming ones).  Returns touched months.
    Fails if another write changes the table meanwhile; running again merges with it.
    """
    base = table.version()
    key = list(key)
    cols = [f.name for f in table.schema.fields]
    if current_priority is None:
        current_priority = {
            "_src": F.lit(0),
            "landed_at": F.lit(None).cast("timestamp"),
            "position": F.lit(None).cast("int"),
        }
    inc = incoming.withColumn("_month", partition_month())
    # Months of incoming rows, and months of stored rows whose key comes back.
    # The Parquet scan skips what lies outside the incoming ids' ranges and reads only the key columns.
    old = table.read(version=base).where(_near_ids(inc, key)).select(*key, partition_month().alias("_month"))
    moved = old.join(inc.select(*key).distinct(), key, "left_semi").select("_month")
    touched = _distinct_values(inc.select("_month").unionByName(moved), "_month")
    if not touched:
        return []
    current = table.read(touched, version=base)
    current = current.select(*cols, *[v.alias(k) for k, v in current_priority.items() if k not in cols])
    inc_cols = inc
    if "_src" in priority and "_src" not in inc.columns:
        inc_cols = inc_cols.withColumn("_src", F.lit(1))
    inc_cols = inc_cols.select(*cols, *[c for c in priority if c not in cols])
    merged = keep_last(current.unionByName(inc_cols, allowMissingColumns=True), key, priority)
    table.replace_partitions(merged.select(*cols), touched, base)
    return touched


def _near_ids(incoming: DataFrame, key: Sequence[str]) -> Column:
    """Condition on ``game_id`` that holds for every stored row whose key may come back.

    Incoming ids are summarised as one smallest-to-largest span per incoming
    month.  Game ids grow with time, so a backfill of old months together with
    new ones reads the old months' ids and the recent ones, not everything in
    between.  The empty id of games without a URL is a case of its own.
    """
    if "game_id" not in key:
        return F.lit(True)
    game_id = F.col("game_id")
    spans = (
        incoming.where(game_id.isNotNull())
        .groupBy(partition_month().alias("_span_month"), (game_id == "").alias("_empty"))
        .agg(F.min("game_id").alias("lo"), F.max("game_id").alias("hi"))
        .collect()
    )
    near = F.lit(False)
    for lo, hi in sorted({(r["lo"], r["hi"]) for r in spans}):
        near = near | (game_id == lo if lo == hi else game_id.between(lo, hi))
    return near


def seed_games(store: GameStore, games: DataFrame, key: Sequence[str] = ("game_id",)) -> None:
    """Write an existing flat games table into the store, one row per key.

    Repeated keys (an early load kept them) are collapsed on the way in, so
    the table invariant holds from the first write.
    """
    deduped = keep_last(games, list(key), ["end_time", "username", "my_rating"])
    store.save_games(deduped.select(*schemas.GAME_COLUMNS))


@dataclass
class IngestRun:
    """What one run did: the per-month report and what it staged and wrote."""

    report: DataFrame
    pending: int
    incoming: DataFrame | None
    touched_months: list[str]


def pending_for_run(
    indexes: DataFrame, log: DataFrame, as_of: dt.datetime, closed_rule: bool, username: str | None = None
) -> DataFrame:
    if username is not None:
        indexes = indexes.where(F.col("username") == F.lit(username))
    if closed_rule:
        return M.pending_months_closed(indexes, log, as_of).select(*M.MONTH_KEY)
    return M.pending_months(indexes, log, as_of)


def month_report(
    pending: DataFrame,
    fetches: DataFrame,
    valid_rows: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Per pending month: 'loaded' or 'failed', and how many valid games its
    successful landings hold.

    ``valid_rows`` has ``fetch_id, position`` of valid rows of the chosen
    classes: the raw table filtered, or the rows an ingest run staged.
    """
    ok = L.successful_landings(fetches, as_of).join(pending, M.MONTH_KEY, "left_semi")
    loaded = ok.select(*M.MONTH_KEY).distinct().withColumn("_loaded", F.lit(True))
    rows = (
        valid_rows.select("fetch_id", "position")
        .join(ok.select("fetch_id", *M.MONTH_KEY), "fetch_id", "inner")
        .distinct()
        .groupBy(*M.MONTH_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pending.join(loaded, M.MONTH_KEY, "left")
        .join(rows, M.MONTH_KEY, "left")
        .select(
            *M.MONTH_KEY,
            F.when(F.col("_loaded"), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
            F.when(F.col("_loaded"), F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_games"),
        )
    )


def ingest(
    store: GameStore,
    indexes: DataFrame,
    fetches: DataFrame,
    games: DataFrame,
    as_of: dt.datetime,
    classes: Iterable[str] = FL.DEFAULT_CLASSES,
    key: Sequence[str] = ("game_id",),
    closed_rule: bool = False,
    write_log: bool = True,
    username: str | None = None,
) -> IngestRun:
    """Bring the store up to date with the landed archives (see module doc).

    With ``username`` (matched exactly) only that player's months are taken;
    those of others stay pending.
    ``closed_rule`` re-reads a month once if it was logged while still open.
    ``write_log=False`` stops after the games write (a crash at that point).
    """
    spark = store.spark
    classes = list(classes)
    log_version = store.fetch_log.version()
    log = store.fetch_log.read(version=log_version)
    pending = pending_for_run(indexes, log, as_of, closed_rule, username).persist()
    n_pending = pending.count()
    if n_pending == 0:
        pending.unpersist()
        empty = spark.createDataFrame([], "username string, year int, month int, status string, n_games long")
        return IngestRun(empty, 0, None, [])

    ok = L.successful_landings(fetches, as_of).join(pending, M.MONTH_KEY, "left_semi")
    # Matching the folder year and month too lets a month-partitioned raw
    # table be pruned to the pending months.
    landed = games.join(
        ok.select("fetch_id", "year", "month", F.col("fetched_at").alias("landed_at")),
        ["fetch_id", "year", "month"],
        "inner",
    )
    flat = FL.flatten(landed, classes, carry=["fetch_id", "position", "landed_at"])

    # Stage the incoming rows: the merge and the report read them back.
    staged_path = f"{store.root}/_incoming/{uuid.uuid4().hex[:16]}"
    flat.write.mode("errorifexists").parquet(staged_path)
    incoming = spark.read.parquet(staged_path)

    touched = upsert_rows(store.games, incoming, key)

    loaded = ok.select(*M.MONTH_KEY).distinct()
    report = month_report(pending, fetches, incoming, as_of)
    if write_log:
        # The old log version stays in place, so reading it while writing
        # the new version is safe.
        store.save_fetch_log(M.upsert_fetch_log(log, loaded, epoch_seconds(as_of)), log_version)
    pending.unpersist()
    return IngestRun(report, n_pending, incoming, touched)


def ingest_files(
    store: GameStore,
    path: str,
    as_of: dt.datetime,
    landed_at: dt.datetime | None = None,
    closed_rule: bool = False,
    username: str | None = None,
    **options,
) -> IngestRun:
    """As :func:`ingest`, from the JSON landings under ``path``; opens only files of pending months.

    ``landed_at`` is the time of landings whose folder names none (default: each
    file's modification time).  Landings that do not parse are added whole to ``quarantine`` under
    the store, once for each run that meets them.
    """
    indexes = landing.read_archive_indexes(store.spark, path, fetched_at=landed_at)
    pending = pending_for_run(indexes, store.load_fetch_log(), as_of, closed_rule, username)
    fetches, games = landing.read_monthly_archives(store.spark, path, fetched_at=landed_at, months=pending)
    fetches.where("corrupt_record IS NOT NULL").write.mode("append").parquet(f"{store.root}/quarantine")
    return ingest(store, indexes, fetches, games, as_of, closed_rule=closed_rule, username=username, **options)


def new_games(store: GameStore, incoming: DataFrame | None) -> DataFrame:
    """The rows of the games table that a run brought, added or in place of stored ones."""
    games = store.load_games()
    if incoming is None:
        return games.limit(0)
    return games.join(incoming.select("game_id").distinct(), "game_id", "left_semi")


def merge_sources(store: GameStore, incoming: DataFrame | None, key: Sequence[str] = ("game_id",)) -> DataFrame:
    """Final table rows with ``source``: 'new' if an incoming row holds the key."""
    final = store.load_games().select("game_id", "username", "end_time")
    if incoming is None:
        return final.withColumn("source", F.lit("stored"))
    keys = incoming.select(*key).distinct().withColumn("_new", F.lit(True))
    return final.join(keys, list(key), "left").select(
        "game_id",
        "username",
        "end_time",
        F.when(F.col("_new"), F.lit("new")).otherwise(F.lit("stored")).alias("source"),
    )


def full_reload(
    store: GameStore,
    fetches: DataFrame,
    games: DataFrame,
    classes: Iterable[str] = FL.DEFAULT_CLASSES,
) -> DataFrame:
    """Rebuild the games table and log from every successful landing.

    Returns ``game_id, username, end_time, n_copies`` per kept game.  The log
    stamps each month with its latest successful landing time.
    """
    flat = L.valid_landed_games(games, fetches, classes)
    best = L.latest_copies(flat)
    # Distinct rows per id from the three key columns only (a narrow shuffle).
    copies = (
        flat.select("game_id", "fetch_id", "position")
        .distinct()
        .groupBy("game_id")
        .agg(F.count(F.lit(1)).alias("n_copies"))
    )
    table = store.games
    table.overwrite(best.join(copies, "game_id", "inner"), keep=("n_copies",))
    with_copies = StructType(schemas.GAMES.fields + [StructField("n_copies", LongType())])
    written = table.read(schema=with_copies)
    ok = L.successful_landings(fetches)
    log = ok.groupBy(*M.MONTH_KEY).agg(F.max(F.unix_seconds("fetched_at")).alias("fetched_at"))
    store.save_fetch_log(log)
    return written.select("game_id", "username", "end_time", "n_copies")


def valid_class_rows(games: DataFrame, classes: Iterable[str] = FL.DEFAULT_CLASSES) -> DataFrame:
    """``fetch_id, position`` of valid raw rows of the chosen classes."""
    return FL.valid_games(FL.time_class_filter(games, classes)).select("fetch_id", "position")
