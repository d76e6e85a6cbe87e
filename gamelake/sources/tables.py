"""Readers for the landed tables, each with its declared schema.

``base`` is a folder holding one ``<name>.parquet`` per table.  Declared
schemas keep types fixed and let Spark prune unread columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelake import schemas


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``base``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def archive_games(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "archive_games")


def archive_fetches(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "archive_fetches")


def player_archives(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "player_archives")


def fetch_log(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "fetch_log")


def stored_games(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "stored_games")


def daily_wellness(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "daily_wellness")


def player_profiles(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "player_profiles")
