"""Per-player analytics over the flat games table.

Group-bys use partial aggregation, so a player with a third of all games
only adds rows to map-side buffers.  Ordered steps (streaks, sessions,
rating changes, tilt) go through :mod:`gamelake.operators.sequences`, which
never puts a whole player into one task.  Top-k per player is either an
aggregate (``min_by``) or a ``row_number`` filter that Spark pre-limits
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.functions import columns as C
from gamelake.operators import reports as R
from gamelake.operators.merge import keep_first
from gamelake.operators.sequences import running_sum, with_previous
from gamelake.session import shared_dir

ORDER = ["end_time", "game_id"]


def one_row_per_game(games: DataFrame) -> DataFrame:
    """Rows with a non-empty id, one per (username, game_id): the largest
    ``end_time`` wins, then the smallest ``result``."""
    return keep_first(
        games.where(F.col("game_id") != ""),
        ["username", "game_id"],
        [F.col("end_time").desc(), F.col("result").asc_nulls_last()],
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Sequence reports use their deduplicated rows in several branches; a
    reliable checkpoint computes them once and cuts the lineage, so a lost
    executor does not recompute the whole chain.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def win_rate_by_color(games: DataFrame) -> DataFrame:
    return R.performance_by(games, ["username", "time_class", "color"]).withColumn(
        "score", C.score("wins", "draws", "n_games")
    )


def results_by_detail(games: DataFrame) -> DataFrame:
    counts = games.groupBy("time_class", "result_detail").agg(F.count(F.lit(1)).alias("n_games"))
    per_class = Window.partitionBy("time_class")
    return counts.withColumn("share", F.col("n_games") / F.sum("n_games").over(per_class))


def performance_by_rating_gap(games: DataFrame) -> DataFrame:
    rated = games.where((F.col("my_rating") != 0) & (F.col("opponent_rating") != 0))
    band = (F.floor((F.col("opponent_rating") - F.col("my_rating")) / 100) * 100).cast("int")
    return (
        rated.withColumn("band", band)
        .groupBy("time_class", "band")
        .agg(*C.outcome_counts())
        .select(
            "time_class",
            "band",
            "n_games",
            C.win_rate("wins", "n_games").alias("win_rate"),
            C.win_rate("draws", "n_games").alias("draw_rate"),
            C.win_rate("losses", "n_games").alias("loss_rate"),
        )
    )


def monthly_game_counts(games: DataFrame) -> DataFrame:
    return R.performance_by(
        games.withColumn("month", C.utc_month("end_time")), ["username", "month"]
    )


def accuracy_by_month(games: DataFrame) -> DataFrame:
    return (
        games.where(F.col("my_accuracy").isNotNull())
        .withColumn("month", C.utc_month("end_time"))
        .groupBy("username", "month")
        .agg(
            F.count(F.lit(1)).alias("n_reviewed"),
            F.avg("my_accuracy").alias("avg_my_accuracy"),
            F.avg("opponent_accuracy").alias("avg_opponent_accuracy"),
        )
    )


def monthly_rating_close(games: DataFrame) -> DataFrame:
    rated = F.col("my_rating") != 0
    return (
        games.withColumn("month", C.utc_month("end_time"))
        .groupBy("username", "time_class", "month")
        .agg(
            F.max_by(F.col("my_rating"), F.when(rated, F.struct(*ORDER))).alias("close_rating"),
            F.max(F.when(rated, F.col("my_rating"))).alias("high"),
            F.min(F.when(rated, F.col("my_rating"))).alias("low"),
            F.count(F.lit(1)).alias("n_games"),
        )
        .where(F.col("high").isNotNull())
    )


def peak_ratings(games: DataFrame) -> DataFrame:
    """Highest rating per player and class, when first reached, and the latest."""
    rated = games.where(F.col("my_rating") != 0)
    first_at_peak = F.struct((-F.col("my_rating")).alias("r"), "end_time", "game_id")
    return rated.groupBy("username", "time_class").agg(
        F.max("my_rating").alias("peak_rating"),
        F.min_by("end_datetime", first_at_peak).alias("peak_at"),
        F.max_by("my_rating", F.struct(*ORDER)).alias("latest_rating"),
    )


def game_length_stats(games: DataFrame) -> DataFrame:
    """Move counts per class and result; the median is the exact lower median."""
    return (
        games.where(F.col("num_moves") > 0)
        .groupBy("time_class", "result")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.avg("num_moves").alias("avg_moves"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY num_moves)").cast("int").alias("median_moves"),
            F.max("num_moves").alias("max_moves"),
        )
    )


def player_summary(games: DataFrame) -> DataFrame:
    order = F.struct(*ORDER)
    return (
        games.groupBy("username")
        .agg(
            F.count(F.lit(1)).alias("total_games"),
            F.count_if(F.col("result") == "win").alias("wins"),
            F.count_if(F.col("result") == "loss").alias("losses"),
            F.count_if(F.col("result") == "draw").alias("draws"),
            F.min_by("end_datetime", order).alias("first_game"),
            F.max_by("end_datetime", order).alias("last_game"),
            F.coalesce(F.avg("my_accuracy"), F.lit(0.0)).alias("avg_my_accuracy"),
            F.count_distinct("time_class").alias("n_classes"),
        )
        .select(
            "username",
            "total_games",
            "wins",
            "losses",
            "draws",
            C.win_rate("wins", "total_games").alias("win_rate"),
            "first_game",
            "last_game",
            "avg_my_accuracy",
            "n_classes",
        )
    )


def head_to_head(games: DataFrame) -> DataFrame:
    both = (F.col("my_rating") != 0) & (F.col("opponent_rating") != 0)
    return (
        games.where(F.col("opponent").isNotNull())
        .withColumn("opponent", F.lower("opponent"))
        .groupBy("username", "opponent")
        .agg(
            *C.outcome_counts(),
            F.avg(F.when(both, F.col("opponent_rating") - F.col("my_rating"))).alias("avg_rating_diff"),
            F.max("end_time").alias("last_played"),
        )
    )


def frequent_opponents(games: DataFrame, n: int = 3) -> DataFrame:
    per_pair = (
        games.where(F.col("opponent").isNotNull() & (F.col("opponent") != ""))
        .withColumn("opponent", F.lower("opponent"))
        .groupBy("username", "opponent")
        .agg(*C.outcome_counts())
    )
    w = Window.partitionBy("username").orderBy(F.desc("n_games"), "opponent")
    return (
        per_pair.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("username", "rank", "opponent", "n_games", "wins", "losses", "draws")
    )


def opening_repertoire(games: DataFrame) -> DataFrame:
    """Most played opening per player and colour, as an aggregate (no window)."""
    per_code = (
        games.where(F.col("eco_code").isNotNull())
        .groupBy("username", "color", "eco_code")
        .agg(F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("result") == "win").alias("wins"))
    )
    top = per_code.groupBy("username", "color").agg(
        F.min_by(
            F.struct("eco_code", "n_games", "wins"),
            F.struct((-F.col("n_games")).alias("n"), "eco_code"),
        ).alias("top"),
        F.sum("n_games").alias("total"),
    )
    return top.select(
        "username",
        "color",
        F.col("top.eco_code").alias("eco_code"),
        F.col("top.n_games").alias("n_games"),
        C.win_rate("top.wins", "top.n_games").alias("win_rate"),
        (F.col("top.n_games") / F.col("total")).alias("share"),
    )


def approx_distinct_opponents(games: DataFrame) -> DataFrame:
    """Distinct opponents (case-insensitive) per player, counted exactly: per opponent first, then per player."""
    name = F.when(F.col("opponent") != "", F.lower("opponent"))
    pairs = games.groupBy("username", name.alias("name")).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("username").agg(F.count("name").alias("n_opponents"), F.sum("n").alias("n_games"))


def rating_percentiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p10/p50/p90 of non-zero ratings per class (rank error <= 1/accuracy)."""
    pct = F.percentile_approx("my_rating", [0.1, 0.5, 0.9], accuracy)
    return (
        games.where(F.col("my_rating") != 0)
        .groupBy("time_class")
        .agg(F.count(F.lit(1)).alias("n_games"), pct.alias("p"))
        .select(
            "time_class",
            "n_games",
            F.col("p")[0].cast("int").alias("p10"),
            F.col("p")[1].cast("int").alias("p50"),
            F.col("p")[2].cast("int").alias("p90"),
        )
    )


def rating_deltas(games: DataFrame) -> DataFrame:
    """Rating change from the player's previous game of the same class."""
    rated = keep_first(
        games.where((F.col("game_id") != "") & (F.col("my_rating") != 0)),
        ["username", "game_id"],
        [F.col("my_rating").desc(), F.col("end_time").desc(), F.col("time_class")],
    ).select("username", "game_id", "time_class", "end_time", "my_rating")
    rated = materialize(rated)
    out = with_previous(rated, ["username", "time_class"], ORDER, ["my_rating"])
    return out.select(
        "username",
        "game_id",
        "time_class",
        "end_time",
        "my_rating",
        F.col("prev_my_rating").alias("prev_rating"),
        (F.col("my_rating") - F.col("prev_my_rating")).alias("delta"),
    )


def win_rate_after_result(games: DataFrame) -> DataFrame:
    """Win rate by the result of the player's previous game (any class)."""
    rows = materialize(one_row_per_game(games).select("username", "game_id", "time_class", "end_time", "result"))
    out = with_previous(rows, ["username"], ORDER, ["result"])
    return (
        out.where(F.col("prev_result").isNotNull())
        .groupBy("time_class", F.col("prev_result").alias("previous_result"))
        .agg(F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("result") == "win").alias("wins"))
        .select("time_class", "previous_result", "n_games", C.win_rate("wins", "n_games").alias("win_rate"))
    )


def longest_win_streaks(games: DataFrame) -> DataFrame:
    """Longest and current run of consecutive wins per player.

    Gaps and islands: the running count of non-wins labels each run of wins;
    the current run is the one labelled with the player's total non-wins.
    """
    rows = materialize(
        one_row_per_game(games).select(
            "username", "game_id", "end_time", (F.col("result") != "win").cast("int").alias("nonwin")
        )
    )
    labelled = running_sum(rows, ["username"], ORDER, "nonwin", name="island")
    runs = (
        labelled.where(F.col("nonwin") == 0)
        .groupBy("username", "island")
        .agg(F.count(F.lit(1)).alias("run"))
    )
    players = rows.groupBy("username").agg(F.sum("nonwin").alias("island"))
    return (
        players.join(runs.withColumnRenamed("island", "i"), "username", "left")
        .groupBy("username")
        .agg(
            F.coalesce(F.max("run"), F.lit(0)).cast("int").alias("longest"),
            F.coalesce(F.max(F.when(F.col("i") == F.col("island"), F.col("run"))), F.lit(0))
            .cast("int")
            .alias("current"),
        )
    )


def play_sessions(games: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each player's games into sessions at pauses over ``gap_seconds``."""
    rows = materialize(one_row_per_game(games).select("username", "game_id", "end_time", "result"))
    rows = with_previous(rows, ["username"], ORDER, ["end_time"])
    starts = (F.col("prev_end_time").isNull() | ((F.col("end_time") - F.col("prev_end_time")) > gap_seconds)).cast("int")
    rows = rows.withColumn("is_start", starts)
    rows = running_sum(rows, ["username"], ORDER, "is_start", name="session_no")
    return (
        rows.groupBy("username", "session_no")
        .agg(
            F.min("end_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *C.outcome_counts()[:1],
            F.count_if(F.col("result") == "win").alias("wins"),
            F.count_if(F.col("result") == "draw").alias("draws"),
        )
        .select(
            "username",
            F.col("session_no").cast("int").alias("session_no"),
            "start_time",
            "end_time",
            "n_games",
            C.score("wins", "draws", "n_games").alias("score"),
        )
    )


def time_control_breakdown(games: DataFrame) -> DataFrame:
    """Games and win rate per parsed time control: base seconds and increment.

    ``600`` is 600 s with no increment, ``180+2`` adds 2 s a move, and a
    daily control ``1/86400`` is one move per 86400 s (base null, per_move
    86400).  Controls that do not parse keep null parts.
    """
    tc = F.col("time_control")
    daily = tc.rlike(r"^[0-9]+/[0-9]+$")
    base = F.when(~daily, F.regexp_extract(tc, r"^([0-9]+)", 1).try_cast("int"))
    inc = F.when(~daily & tc.rlike(r"^[0-9]+\+[0-9]+$"), F.regexp_extract(tc, r"\+([0-9]+)$", 1).try_cast("int"))
    inc = F.when(~daily & tc.rlike(r"^[0-9]+$"), F.lit(0)).otherwise(inc)
    per_move = F.when(daily, F.regexp_extract(tc, r"/([0-9]+)$", 1).try_cast("int"))
    return (
        games.select(
            "time_class",
            "time_control",
            base.alias("base_seconds"),
            inc.alias("increment_seconds"),
            per_move.alias("seconds_per_move"),
            "result",
        )
        .groupBy("time_class", "time_control", "base_seconds", "increment_seconds", "seconds_per_move")
        .agg(*C.outcome_counts())
        .withColumn("win_rate", C.win_rate("wins", "n_games"))
    )


def rating_volatility(games: DataFrame) -> DataFrame:
    """Spread of game-to-game rating changes per player, class and UTC month.

    Built on :func:`rating_deltas`; a month's first game counts its change
    from the previous month's last game.
    """
    deltas = rating_deltas(games).where(F.col("delta").isNotNull())
    return (
        deltas.withColumn("month", C.utc_month("end_time"))
        .groupBy("username", "time_class", "month")
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.sum("delta").alias("net_change"),
            F.avg(F.abs("delta")).alias("mean_abs_change"),
            F.stddev_samp("delta").alias("stddev_change"),
            F.max(F.abs("delta")).alias("max_abs_change"),
        )
    )


def opening_by_rating_band(games: DataFrame, band_width: int = 200, min_games: int = 5) -> DataFrame:
    """Opening results split by the player's own rating band.

    Rows with a known own rating and an opening code; ``band`` is the lower
    edge of the ``band_width``-point band.  Keeps (band, opening) pairs with
    at least ``min_games`` games, so an opening's win rate can be followed as
    ratings rise.
    """
    band = (F.floor(F.col("my_rating") / band_width) * band_width).cast("int")
    return (
        games.where((F.col("my_rating") != 0) & F.col("eco_code").isNotNull())
        .groupBy(band.alias("band"), "eco_code")
        .agg(*C.outcome_counts())
        .where(F.col("n_games") >= min_games)
        .withColumn("win_rate", C.win_rate("wins", "n_games"))
        .withColumn("score", C.score("wins", "draws", "n_games"))
    )
