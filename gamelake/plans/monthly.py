"""A stored report per player and month that follows the games table.

After an ingest only the months that gained or lost games are counted again; the
rows of all others are taken over from the report before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.functions import columns as C


def monthly_report(games: DataFrame) -> DataFrame:
    """Games and outcomes per player and UTC month."""
    counts = games.groupBy("username", C.utc_month("end_time").alias("month")).agg(*C.outcome_counts())
    return counts.withColumn("win_rate", C.win_rate("wins", "n_games"))


def changed_months(before: DataFrame, incoming: DataFrame, after: DataFrame) -> DataFrame:
    """Months that now hold an incoming game, or held a game that one replaced."""
    ids = incoming.select("game_id").distinct()
    rows = before.select("game_id", "end_time").unionByName(after.select("game_id", "end_time"))
    return rows.join(ids, "game_id", "left_semi").select(C.utc_month("end_time").alias("month")).distinct()


def refresh_report(report: DataFrame, games: DataFrame, months: DataFrame) -> DataFrame:
    """``report`` brought up to date with ``games`` by counting ``months`` again; ``refreshed`` marks their rows.

    A month without games is gone.  The same input gives the same report, so a stopped run can start over.
    """
    kept = report.join(months, "month", "left_anti").select(*report.columns, F.lit(False).alias("refreshed"))
    again = games.withColumn("month", C.utc_month("end_time")).join(F.broadcast(months), "month", "left_semi")
    return kept.unionByName(monthly_report(again).withColumn("refreshed", F.lit(True)))
