"""From raw archive rows to the flat games table.

Every step is one ``filter`` or ``select`` over the whole table: no row ever
reaches a Python worker.  A flattened game is seen from the tracked player's
side: white when white's name equals the folder's player ignoring case,
otherwise black (even when black names someone else).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.functions import columns as C
from gamelake.operators.merge import keep_first

DEFAULT_CLASSES = ("rapid", "blitz")
ALL_CLASSES = ("rapid", "blitz", "bullet", "daily")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per (fetch_id, position): rows equal on that key are copies.

    For wide rows (game texts) this keeps the first row per key with a
    pre-limited window, which hashes only the key; narrow projections use a
    plain ``distinct()`` instead.
    """
    return keep_first(rows, ["fetch_id", "position"], [F.col("fetch_id")])


def time_class_filter(raw: DataFrame, classes: Iterable[str] = DEFAULT_CLASSES) -> DataFrame:
    """Keep rows whose time class is in ``classes`` (exact match; null dropped)."""
    return raw.where(F.col("time_class").isin(*list(classes)))


def is_valid() -> Column:
    """Both sides present and an end time (0 is a valid end time)."""
    return C.side_present("white") & C.side_present("black") & F.col("end_time").isNotNull()


def valid_games(raw: DataFrame) -> DataFrame:
    """Keep raw games with both players and an end time."""
    return raw.where(is_valid())


def is_white() -> Column:
    """The tracked player played white: white's name equals the folder name, any case."""
    return F.coalesce(F.lower(F.col("white.username")) == F.lower(F.col("username")), F.lit(False))


def perspective(raw: DataFrame) -> DataFrame:
    """Add ``color``, own and opposing side structs, and own/opposing accuracy."""
    white = is_white()
    return raw.select(
        "*",
        F.when(white, F.lit("white")).otherwise(F.lit("black")).alias("color"),
        F.when(white, F.col("white")).otherwise(F.col("black")).alias("_me"),
        F.when(white, F.col("black")).otherwise(F.col("white")).alias("_opp"),
        F.when(white, F.col("accuracies.white")).otherwise(F.col("accuracies.black")).alias("_my_acc"),
        F.when(white, F.col("accuracies.black")).otherwise(F.col("accuracies.white")).alias("_opp_acc"),
    )


def flat_columns() -> list[Column]:
    """The twenty games columns, computed from a ``perspective`` frame."""
    own_code = F.col("_me.result")
    pgn = F.coalesce(F.col("pgn"), F.lit(""))
    return [
        C.game_id("url").alias("game_id"),
        F.col("username"),
        F.col("color"),
        F.coalesce(F.col("_opp.username"), F.lit("")).alias("opponent"),
        C.rating_value("_me.rating").alias("my_rating"),
        C.rating_value("_opp.rating").alias("opponent_rating"),
        C.result_class(own_code).alias("result"),
        F.coalesce(own_code, F.lit("")).alias("result_detail"),
        F.coalesce(F.col("time_class"), F.lit("")).alias("time_class"),
        F.coalesce(F.col("time_control"), F.lit("")).alias("time_control"),
        F.col("end_time"),
        C.utc_datetime_string("end_time").alias("end_datetime"),
        C.utc_hour("end_time").alias("hour_of_day"),
        C.utc_weekday("end_time").alias("day_of_week"),
        C.eco_code("eco").alias("eco_code"),
        C.move_count(pgn).alias("num_moves"),
        F.col("_my_acc").cast("float").alias("my_accuracy"),
        F.col("_opp_acc").cast("float").alias("opponent_accuracy"),
        pgn.alias("pgn"),
        F.coalesce(F.col("fen"), F.lit("")).alias("fen"),
    ]


def flatten(raw: DataFrame, classes: Iterable[str] | None = DEFAULT_CLASSES, carry: Iterable[str] = ()) -> DataFrame:
    """Raw archive rows -> flat games rows (twenty columns, plus ``carry``).

    Rows outside ``classes`` (None keeps all) and invalid rows are dropped.
    ``carry`` keeps provenance columns such as ``fetch_id`` and ``position``
    that a later keep-last merge orders by.
    """
    rows = raw if classes is None else time_class_filter(raw, classes)
    rows = perspective(valid_games(rows))
    return rows.select(*flat_columns(), *[F.col(c) for c in carry])


def eco_codes(raw: DataFrame) -> DataFrame:
    """``fetch_id, position, eco_code`` for every distinct raw row."""
    return raw.select("fetch_id", "position", C.eco_code("eco").alias("eco_code")).distinct()


def game_ids(raw: DataFrame) -> DataFrame:
    """``fetch_id, position, game_id`` for every distinct raw row."""
    return raw.select("fetch_id", "position", C.game_id("url").alias("game_id")).distinct()


def move_counts(raw: DataFrame) -> DataFrame:
    """``fetch_id, position, num_moves`` for every distinct raw row."""
    return raw.select("fetch_id", "position", C.move_count("pgn").alias("num_moves")).distinct()


def time_parts(raw: DataFrame) -> DataFrame:
    """UTC timestamp string, hour and Monday-based weekday per distinct row."""
    return (
        raw.where(F.col("end_time").isNotNull())
        .select(
            "fetch_id",
            "position",
            C.utc_datetime_string("end_time").alias("end_datetime"),
            C.utc_hour("end_time").alias("hour_of_day"),
            C.utc_weekday("end_time").alias("day_of_week"),
        )
        .distinct()
    )


def both_sides(raw: DataFrame) -> DataFrame:
    return raw.where(C.side_present("white") & C.side_present("black"))


def player_perspective(raw: DataFrame) -> DataFrame:
    """Own colour, opponent name and own raw result code per distinct row."""
    return (
        perspective(both_sides(raw))
        .select(
            "fetch_id",
            "position",
            "color",
            F.coalesce(F.col("_opp.username"), F.lit("")).alias("opponent"),
            F.coalesce(F.col("_me.result"), F.lit("")).alias("result_detail"),
        )
        .distinct()
    )


def rating_defaults(raw: DataFrame) -> DataFrame:
    """Own and opposing rating (0 when unknown) and accuracies per distinct row."""
    return (
        perspective(both_sides(raw))
        .select(
            "fetch_id",
            "position",
            C.rating_value("_me.rating").alias("my_rating"),
            C.rating_value("_opp.rating").alias("opponent_rating"),
            F.col("_my_acc").cast("float").alias("my_accuracy"),
            F.col("_opp_acc").cast("float").alias("opponent_accuracy"),
        )
        .distinct()
    )


def result_classes(raw: DataFrame) -> DataFrame:
    """Count of distinct rows per own raw result code, with its class."""
    own = perspective(both_sides(raw)).select(
        "fetch_id", "position", F.col("_me.result").alias("result_detail")
    ).distinct()
    return (
        own.groupBy("result_detail")
        .agg(F.count(F.lit(1)).alias("n_games"))
        .select("result_detail", C.result_class("result_detail").alias("result"), "n_games")
    )


def valid_game_keys(raw: DataFrame) -> DataFrame:
    """``fetch_id, position, username, end_time`` of distinct valid rows."""
    return valid_games(raw).select("fetch_id", "position", "username", "end_time").distinct()


def time_class_counts(raw: DataFrame, classes: Iterable[str] = DEFAULT_CLASSES) -> DataFrame:
    """Distinct rows per kept time class."""
    return (
        time_class_filter(raw, classes)
        .select("fetch_id", "position", "time_class")
        .distinct()
        .groupBy("time_class")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )

