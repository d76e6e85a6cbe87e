"""Reports over the flat games table.

All functions take the games DataFrame and return a lazy DataFrame.  Row
queries prune ``pgn`` unless asked for it and push their equality and range
filters into the Parquet scan.  Reports aggregate with a partial aggregate
before the shuffle, so a hot player or hour costs no more than any other.
Every sort has a tie-breaker, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, StringType, StructField, StructType

from gamelake import schemas
from gamelake.functions import columns as C

def _by_class(games: DataFrame, time_class) -> DataFrame:
    return games if time_class is None else games.where(F.col("time_class") == F.lit(time_class))


def search_games(
    games: DataFrame,
    *,
    username=None,
    time_class=None,
    color=None,
    result=None,
    start_date=None,
    end_date=None,
    include_pgn: bool = False,
) -> DataFrame:
    """Stored games matching every given filter, ordered by end time.

    Only ``None`` switches a filter off; ``''`` is a real value.  Dates compare
    as text against ``end_datetime``; ``Z`` is appended to the upper bound so
    ``'2024-12-31'`` or ``'2024-12'`` covers that whole day or month.
    """
    df = games
    for name, value in (("username", username), ("time_class", time_class), ("color", color), ("result", result)):
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    if start_date is not None:
        df = df.where(F.col("end_datetime") >= F.lit(start_date))
    if end_date is not None:
        df = df.where(F.col("end_datetime") <= F.lit(f"{end_date}Z"))
    cols = schemas.GAME_COLUMNS if include_pgn else schemas.GAME_COLUMNS_NO_PGN
    return df.select(*cols).orderBy("end_time", "game_id")


def games_date_range(games: DataFrame, start_date: str, end_date: str) -> DataFrame:
    return search_games(games, start_date=start_date, end_date=end_date).select(
        "game_id", "username", "end_datetime"
    )


def games_with_pgn(games: DataFrame, time_class: str) -> DataFrame:
    return search_games(games, time_class=time_class, include_pgn=True).select(
        "game_id", "username", "end_time", "pgn", "fen"
    )


def rating_history(games: DataFrame, time_class="rapid") -> DataFrame:
    """One row per game of one class in time order; a null class matches nothing."""
    return (
        games.where(F.col("time_class") == F.lit(time_class).cast(StringType()))
        .orderBy("end_time", "game_id")
        .select("end_datetime", "end_time", "my_rating", "color", "result")
    )


def performance_by(games: DataFrame, keys: list[str]) -> DataFrame:
    """Games, wins, losses, draws and win rate per ``keys``."""
    return games.groupBy(*keys).agg(*C.outcome_counts()).withColumn(
        "win_rate", C.win_rate("wins", "n_games")
    )


def performance_by_hour(games: DataFrame, time_class=None) -> DataFrame:
    return performance_by(_by_class(games, time_class), ["hour_of_day"]).orderBy("hour_of_day")


def performance_by_hour_and_class(games: DataFrame) -> DataFrame:
    return performance_by(games, ["time_class", "hour_of_day"]).orderBy("time_class", "hour_of_day")


def weekday_names(spark: SparkSession) -> DataFrame:
    """The seven-row weekday dimension (0 = Mon)."""
    schema = StructType([StructField("day_of_week", ByteType()), StructField("day_name", StringType())])
    return spark.createDataFrame(list(enumerate(C.DAY_NAMES)), schema)


def performance_by_day(games: DataFrame, time_class=None) -> DataFrame:
    """Per weekday, with its short name; the seven-row name table is broadcast."""
    agg = performance_by(_by_class(games, time_class), ["day_of_week"])
    names = weekday_names(games.sparkSession)
    return agg.join(F.broadcast(names), "day_of_week", "left").orderBy("day_of_week").select(
        "day_of_week", "n_games", "wins", "losses", "draws", "win_rate", "day_name"
    )


def activity_heatmap(games: DataFrame) -> DataFrame:
    return (
        performance_by(games, ["day_of_week", "hour_of_day"])
        .select("day_of_week", "hour_of_day", "n_games", "win_rate")
        .orderBy("day_of_week", "hour_of_day")
    )


def opening_stats(games: DataFrame, min_games: int = 5, time_class=None) -> DataFrame:
    """Per opening code played at least ``min_games`` times, most played first."""
    df = _by_class(games.where(F.col("eco_code").isNotNull()), time_class)
    return (
        df.groupBy("eco_code")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.count_if(F.col("result") == "win").alias("wins"),
            F.avg("my_accuracy").alias("avg_my_accuracy"),
            F.avg("num_moves").alias("avg_moves"),
        )
        .withColumn("win_rate", C.win_rate("wins", "n_games"))
        .where(F.col("n_games") >= min_games)
        .orderBy(F.desc("n_games"), "eco_code")
    )


def most_played_openings(games: DataFrame, min_games: int = 5, n: int = 10) -> DataFrame:
    return (
        opening_stats(games, min_games)
        .orderBy(F.desc("n_games"), "eco_code")
        .limit(n)
        .select("eco_code", "n_games", "wins", "win_rate")
    )


def best_openings(games: DataFrame, min_games: int = 10, n: int = 5) -> DataFrame:
    return (
        opening_stats(games, min_games)
        .orderBy(F.desc("win_rate"), "eco_code")
        .limit(n)
        .select("eco_code", "n_games", "win_rate")
    )


def worst_openings(games: DataFrame, min_games: int = 10, n: int = 5) -> DataFrame:
    return (
        opening_stats(games, min_games)
        .orderBy(F.asc("win_rate"), "eco_code")
        .limit(n)
        .select("eco_code", "n_games", "win_rate")
    )


def earliest_games(games: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` games by end time (top-k, no full sort)."""
    return (
        games.orderBy("end_time", "game_id", "username")
        .limit(n)
        .select("game_id", "username", "end_time", "end_datetime", "result")
    )


def games_by_type(games: DataFrame) -> DataFrame:
    return (
        games.groupBy("time_class")
        .agg(F.count(F.lit(1)).alias("n_games"))
        .orderBy(F.desc("n_games"), "time_class")
    )


def tracked_players(games: DataFrame) -> DataFrame:
    return games.select("username").distinct()


def first_last_game(games: DataFrame) -> DataFrame:
    """End timestamps of the earliest and latest game (no sort: min_by/max_by)."""
    return games.agg(
        F.min_by("end_datetime", F.struct("end_time", "game_id")).alias("first_game"),
        F.max_by("end_datetime", F.struct("end_time", "game_id")).alias("last_game"),
    )


def summary(games: DataFrame) -> DataFrame:
    """One-row overview; on an empty table only ``total_games`` (0) is set.

    Two aggregation steps and no join: per time class first (partial counts,
    first/last game and the set of players of that class), then one global
    row over the handful of class rows.
    """
    order = F.struct("end_time", "game_id")
    per_class = games.groupBy("time_class").agg(
        *C.outcome_counts(),
        F.min_by(F.struct("end_time", "game_id", "end_datetime"), order).alias("_first"),
        F.max_by(F.struct("end_time", "game_id", "end_datetime"), order).alias("_last"),
        F.sum("my_accuracy").alias("_acc_sum"),
        F.count("my_accuracy").alias("_acc_n"),
        F.collect_set("username").alias("_players"),
    )
    totals = per_class.agg(
        F.sum("n_games").alias("n_games"),
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        F.sum("draws").alias("draws"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_acc_sum").alias("_acc_sum"),
        F.sum("_acc_n").alias("_acc_n"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("_players")))).alias("usernames"),
        F.map_from_entries(F.collect_list(F.struct("time_class", "n_games"))).alias("games_by_type"),
    )
    has = F.coalesce(F.col("n_games"), F.lit(0)) > 0
    return totals.select(
        F.coalesce(F.col("n_games"), F.lit(0)).alias("total_games"),
        F.when(has, C.win_rate("wins", "n_games")).alias("win_rate"),
        F.when(has, F.col("wins")).alias("wins"),
        F.when(has, F.col("losses")).alias("losses"),
        F.when(has, F.col("draws")).alias("draws"),
        F.col("_first.end_datetime").alias("first_game"),
        F.col("_last.end_datetime").alias("last_game"),
        F.when(has, F.col("usernames")).alias("usernames"),
        F.when(has, F.col("games_by_type")).alias("games_by_type"),
        F.when(has, F.coalesce(F.try_divide("_acc_sum", "_acc_n"), F.lit(0.0))).alias("avg_my_accuracy"),
    )


def summary_dict(games: DataFrame) -> dict:
    """Dictionary view of the summary: rate to 3 places and accuracy to 1, rounded
    with Python's ``round`` (half to even on the binary value)."""
    row = summary(games).first()
    if row is None or row["total_games"] == 0:
        return {"total_games": 0}
    by_type = sorted((row["games_by_type"] or {}).items(), key=lambda kv: (-kv[1], kv[0]))
    return {
        "total_games": row["total_games"],
        "win_rate": round(row["win_rate"], 3),
        "wins": row["wins"],
        "losses": row["losses"],
        "draws": row["draws"],
        "first_game": row["first_game"],
        "last_game": row["last_game"],
        "usernames": list(row["usernames"]),
        "games_by_type": dict(by_type),
        "avg_my_accuracy": round(row["avg_my_accuracy"], 1),
    }
