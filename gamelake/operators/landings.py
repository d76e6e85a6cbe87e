"""Landing bookkeeping: which monthly files landed, failed, or arrived late.

A landing is one attempt to fetch a player's monthly archive.  It is
*successful* when the HTTP status is 200 and the body parsed (no
``corrupt_record``).  Copies of one raw row (same fetch_id and position) are identical, so
de-duplication is a plain ``distinct()`` on the few columns a report needs:
a hash aggregate on keys only, pre-aggregated before the shuffle.  These
operators join the small per-landing table
``archive_fetches`` with the large per-game table ``archive_games`` on
``fetch_id``; Spark broadcasts the landing side only when its measured size
is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelake.functions import columns as C
from gamelake.operators import flatten as FL
from gamelake.operators.merge import keep_last

MONTH_KEY = ["username", "year", "month"]


def is_success():
    return (F.col("http_status") == 200) & F.col("corrupt_record").isNull()


def successful_landings(fetches: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Successful landings, optionally only those fetched at or before ``as_of``
    (a naive ``as_of`` is taken as UTC)."""
    ok = fetches.where(is_success())
    if as_of is not None:
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        ok = ok.where(F.col("fetched_at") <= F.lit(as_of))
    return ok


def landed_rows(games: DataFrame, fetches: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Raw rows of successful landings, with the landing's ``fetched_at``.

    The join also matches the folder year and month (equal for a landing and
    its rows), so a games table partitioned by landing month is pruned to
    the months that landed successfully (dynamic partition pruning).
    """
    ok = successful_landings(fetches, as_of).select(
        "fetch_id", "year", "month", F.col("fetched_at").alias("landed_at")
    )
    return games.join(ok, ["fetch_id", "year", "month"], "inner")


def latest_copies(landed: DataFrame) -> DataFrame:
    """Flattened rows -> one per game id: latest landing, then position, then username."""
    return keep_last(landed, ["game_id"], ["landed_at", "position", "username"])


def failed_months(fetches: DataFrame) -> DataFrame:
    """Player-months with attempts but no successful landing, with their history."""
    by_month = fetches.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(is_success()).alias("_n_ok"),
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
        F.max("fetched_at").alias("last_attempt"),
        F.bool_or(F.col("corrupt_record").isNotNull()).alias("had_corrupt_body"),
    )
    return by_month.where(F.col("_n_ok") == 0).drop("_n_ok")


def failed_attempts(fetches: DataFrame) -> DataFrame:
    """Every attempt of a failed month, with its body start, for quarantine."""
    failed = failed_months(fetches).select(*MONTH_KEY)
    return fetches.join(failed, MONTH_KEY, "left_semi")


def month_archive_scan(fetches: DataFrame, games: DataFrame) -> DataFrame:
    """Per landed player-month: landings, failures, games and distinct URLs."""
    per_month = fetches.groupBy(*MONTH_KEY).agg(
        F.count_if(is_success()).alias("n_landings"),
        F.count_if(~is_success() | is_success().isNull()).alias("n_failed"),
    )
    ok = successful_landings(fetches).select("fetch_id", *MONTH_KEY)
    rows = (
        games.select("fetch_id", "position", "url")
        .distinct()
        .join(ok, "fetch_id", "inner")
    )
    game_counts = rows.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_distinct("url").alias("n_distinct_urls"),
    )
    return (
        per_month.join(game_counts, MONTH_KEY, "left")
        .select(
            *MONTH_KEY,
            "n_landings",
            "n_failed",
            F.coalesce("n_games", F.lit(0)).alias("n_games"),
            F.coalesce("n_distinct_urls", F.lit(0)).alias("n_distinct_urls"),
        )
    )


def late_landings(fetches: DataFrame, games: DataFrame) -> DataFrame:
    """Raw games that landed late: re-landed after an earlier landing missed
    them, or ending outside their folder month.

    An earlier landing missed a game if fewer earlier landings hold its URL than
    the month has; both are running counts, so copies never meet each other.
    """
    upto = (Window.unboundedPreceding, Window.currentRow)
    peers = (Window.currentRow, Window.currentRow)

    def before(count, group) -> Column:
        """Sum of ``count`` over rows of the group with an earlier ``fetched_at``."""
        return F.sum(count).over(group.rangeBetween(*upto)) - F.sum(count).over(group.rangeBetween(*peers))

    good = F.coalesce(is_success() & F.col("fetched_at").isNotNull(), F.lit(False))
    landings = fetches.select("fetch_id", *MONTH_KEY, "fetched_at", good.cast("int").alias("good"))
    landings = landings.withColumn("n_earlier", before(F.col("good"), Window.partitionBy(*MONTH_KEY).orderBy("fetched_at")))
    rows = games.select("fetch_id", "position", "url", "end_time").distinct().join(landings, "fetch_id")
    # A game without URL is in no other landing: it stands alone.
    rows = rows.withColumn("alone", F.when(F.col("url").isNull(), F.struct("fetch_id", "position")))
    same_url = Window.partitionBy(*MONTH_KEY, "url", "alone")
    last = F.lag("fetch_id").over(same_url.orderBy("fetched_at", "fetch_id", "position"))
    rows = rows.withColumn("first_copy", F.when(last.eqNullSafe(F.col("fetch_id")), 0).otherwise(F.col("good")))
    rows = rows.withColumn("n_holding", before(F.col("first_copy"), same_url.orderBy("fetched_at")))
    inside = (F.col("end_time") >= C.month_start_epoch("year", "month")) & (F.col("end_time") < C.next_month_start_epoch("year", "month"))
    return (
        rows.where("end_time IS NOT NULL")
        .select(
            "fetch_id",
            "position",
            F.coalesce(~inside, F.lit(True)).alias("outside_month"),
            (F.col("n_earlier") > F.col("n_holding")).alias("relanded"),
            (F.unix_seconds("fetched_at") - F.col("end_time")).alias("lag_seconds"),
        )
        .where("outside_month OR relanded")
    )


def shared_games(games: DataFrame) -> DataFrame:
    """Game ids landed under two or more tracked players."""
    rows = (
        games.where(F.col("url").isNotNull())
        .select("fetch_id", "position", "username", C.game_id("url").alias("game_id"))
        .distinct()
    )
    return (
        rows.groupBy("game_id")
        .agg(
            F.sort_array(F.collect_set("username")).alias("players"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.size("players") >= 2)
    )


def valid_landed_games(games: DataFrame, fetches: DataFrame, classes=FL.DEFAULT_CLASSES, as_of=None) -> DataFrame:
    """Flattened games of successful landings, with provenance for keep-last.

    Copies of one (fetch_id, position) are identical and share a game id, so
    a keep-last merge on the game id collapses them in the same shuffle; no
    separate de-duplication pass is needed.
    """
    landed = landed_rows(games, fetches, as_of)
    return FL.flatten(landed, classes, carry=["fetch_id", "position", "year", "month", "landed_at"])
