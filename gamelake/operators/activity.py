"""How many players were playing at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def busiest_moments(sessions: DataFrame) -> DataFrame:
    """Per UTC date, its players, the most that played in one second, and the first such second.

    ``sessions`` (username, start_time, end_time, both seconds included) of one player do not
    overlap.  Each counts on every date that it touches.  Arrivals and departures are added up
    for each second first, so a date has at most one row per second to go through.
    """
    first, last = (F.floor(F.col(c) / DAY) for c in ("start_time", "end_time"))
    days = sessions.select("username", "start_time", "end_time", F.explode(F.sequence(first, last)).alias("number"))
    begin, end = F.col("number") * DAY, (F.col("number") + 1) * DAY
    days = days.select(
        "username",
        "number",
        F.greatest("start_time", begin).alias("from"),
        F.least(F.col("end_time") + 1, end).alias("to"),
    )
    change = lambda second, n: F.struct(F.col(second).alias("second"), F.lit(n).alias("change"))
    changes = days.select("number", F.explode(F.array(change("from", 1), change("to", -1))).alias("x"))
    changes = changes.groupBy("number", "x.second").agg(F.sum("x.change").alias("change"))
    playing = F.sum("change").over(Window.partitionBy("number").orderBy("second"))
    peaks = changes.withColumn("playing", playing).groupBy("number").agg(F.max(F.struct("playing", (-F.col("second")).alias("before"))).alias("peak"))
    players = days.groupBy("number").agg(F.countDistinct("username").alias("n_players"))
    return peaks.join(players, "number").select(
        F.date_from_unix_date(F.col("number").cast("int")).alias("day"),
        "n_players",
        F.col("peak.playing").alias("peak_players"),
        (-F.col("peak.before")).alias("peak_at"),
    )
