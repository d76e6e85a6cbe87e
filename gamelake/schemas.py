"""Declared schemas of every table the library reads or writes.

Landed data is never schema-inferred: a declared schema keeps types stable
across files (a player called ``007`` stays a string) and lets Spark prune
columns at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SIDE = StructType(
    [
        StructField("username", StringType()),
        StructField("rating", StringType()),
        StructField("result", StringType()),
        StructField("uuid", StringType()),
    ]
)

ACCURACIES = StructType(
    [StructField("white", DoubleType()), StructField("black", DoubleType())]
)

# One row per entry of a landed monthly archive file.
ARCHIVE_GAMES = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("position", IntegerType()),
        StructField("username", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("url", StringType()),
        StructField("pgn", StringType()),
        StructField("fen", StringType()),
        StructField("eco", StringType()),
        StructField("time_class", StringType()),
        StructField("time_control", StringType()),
        StructField("rules", StringType()),
        StructField("rated", BooleanType()),
        StructField("start_time", LongType()),
        StructField("end_time", LongType()),
        StructField("white", SIDE),
        StructField("black", SIDE),
        StructField("accuracies", ACCURACIES),
    ]
)

# One row per attempt to land a monthly archive file.
ARCHIVE_FETCHES = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("username", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body_bytes", LongType()),
        StructField("corrupt_record", StringType()),
    ]
)

# One row per landing of a player's archive index.
PLAYER_ARCHIVES = StructType(
    [
        StructField("index_id", LongType()),
        StructField("username", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("archives", ArrayType(StringType())),
    ]
)

# The flat games table; its column order is fixed.
GAMES = StructType(
    [
        StructField("game_id", StringType()),
        StructField("username", StringType()),
        StructField("color", StringType()),
        StructField("opponent", StringType()),
        StructField("my_rating", IntegerType()),
        StructField("opponent_rating", IntegerType()),
        StructField("result", StringType()),
        StructField("result_detail", StringType()),
        StructField("time_class", StringType()),
        StructField("time_control", StringType()),
        StructField("end_time", LongType()),
        StructField("end_datetime", StringType()),
        StructField("hour_of_day", ByteType()),
        StructField("day_of_week", ByteType()),
        StructField("eco_code", StringType()),
        StructField("num_moves", IntegerType()),
        StructField("my_accuracy", FloatType()),
        StructField("opponent_accuracy", FloatType()),
        StructField("pgn", StringType()),
        StructField("fen", StringType()),
    ]
)

GAME_COLUMNS = [f.name for f in GAMES.fields]
GAME_COLUMNS_NO_PGN = [c for c in GAME_COLUMNS if c != "pgn"]

# Progress written by ingest runs: one row per (username, year, month).
FETCH_LOG = StructType(
    [
        StructField("username", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("fetched_at", LongType()),
    ]
)

DAILY_WELLNESS = StructType(
    [
        StructField("username", StringType()),
        StructField("day", DateType()),
        StructField("sleep_hours", DoubleType()),
        StructField("resting_hr", IntegerType()),
        StructField("steps", IntegerType()),
        StructField("source", StringType()),
        StructField("recorded_at", TimestampType()),
    ]
)

PLAYER_PROFILES = StructType(
    [
        StructField("player_id", LongType()),
        StructField("username", StringType()),
        StructField("country", StringType()),
        StructField("time_zone", StringType()),
        StructField("joined", TimestampType()),
        StructField("last_online", TimestampType()),
        StructField("status", StringType()),
    ]
)

# JSON landing layout: the two document shapes of the public archive API.
ARCHIVE_INDEX_JSON = StructType([StructField("archives", ArrayType(StringType()))])

RAW_GAME_JSON = StructType(
    [
        StructField("url", StringType()),
        StructField("pgn", StringType()),
        StructField("fen", StringType()),
        StructField("eco", StringType()),
        StructField("time_class", StringType()),
        StructField("time_control", StringType()),
        StructField("rules", StringType()),
        StructField("rated", BooleanType()),
        StructField("start_time", LongType()),
        StructField("end_time", LongType()),
        StructField("white", SIDE),
        StructField("black", SIDE),
        StructField("accuracies", ACCURACIES),
    ]
)

MONTHLY_ARCHIVE_JSON = StructType(
    [
        StructField("games", ArrayType(RAW_GAME_JSON)),
        StructField("_corrupt_record", StringType()),
    ]
)

TABLES = {
    "archive_games": ARCHIVE_GAMES,
    "archive_fetches": ARCHIVE_FETCHES,
    "player_archives": PLAYER_ARCHIVES,
    "fetch_log": FETCH_LOG,
    "stored_games": GAMES,
    "daily_wellness": DAILY_WELLNESS,
    "player_profiles": PLAYER_PROFILES,
}
