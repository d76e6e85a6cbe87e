"""Scalar column functions on small rows built here (made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gamelake.functions import columns as C


def _one(spark, expr, value, ddl="v string"):
    df = spark.createDataFrame([(value,)], ddl)
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "code, cls",
    [("win", "win"), ("agreed", "draw"), ("repetition", "draw"), ("stalemate", "draw"),
     ("insufficient", "draw"), ("50move", "draw"), ("timevsinsufficient", "draw"), ("draw", "draw"),
     ("checkmated", "loss"), ("timeout", "loss"), ("WIN", "loss"), ("", "loss"), (None, "loss")],
)
def test_result_class(spark, code, cls):
    assert _one(spark, C.result_class, code) == cls


@pytest.mark.parametrize(
    "url, code",
    [("x/openings/B20-Sic", "B20"), ("x/openings/A1234", "A1234"), ("x/openings/Sicilian-2.Nf3", None),
     ("x/openings/b20", None), ("x/openings/F10", None), ("", None), (None, None),
     ("x/openings/C٣٤-Line", "C٣٤")],
)
def test_eco_code(spark, url, code):
    assert _one(spark, C.eco_code, url) == code


@pytest.mark.parametrize(
    "pgn, n",
    [
        ('[Date "2024.01.01"]\n\n1. e4 e5 2. Nf3 Nc6 1-0', 2),
        ("1. e4 {[%clk 0:09:58.5]} 1... e5 {[%clk 0:09:57]} 2. Nf3 {[%clk 0:09:50]} 1-0", 3),
        ('[Note "a\n3. b"]\n1. d4 *', 1),
        ("1. e4 {eval 0.35} e5", 2),
        ("1. e4 (1. d4 d5) e5", 2),
        ('[Event "x"]', 0),
        ("", 0),
        (None, 0),
    ],
)
def test_move_count(spark, pgn, n):
    assert _one(spark, C.move_count, pgn) == n


@pytest.mark.parametrize(
    "url, gid",
    [("https://example.test/game/live/101", "101"), ("https://example.test/game/live/101//", "101"),
     (None, ""), ("", ""), ("plain", "plain"), ("a/0042", "0042")],
)
def test_game_id(spark, url, gid):
    assert _one(spark, C.game_id, url) == gid


@pytest.mark.parametrize(
    "text, value",
    [("1500", 1500), ("1500.7", 1500), ("-3.9", -3), ("", 0), ("abc", 0), (None, 0), (" 1499 ", 1499)],
)
def test_rating_value(spark, text, value):
    assert _one(spark, C.rating_value, text) == value


TIME_CASES = [
    (0, "1970-01-01T00:00:00+00:00", 0, 3),
    (1709251199, "2024-02-29T23:59:59+00:00", 23, 3),
    (1710037800, "2024-03-10T02:30:00+00:00", 2, 6),
    (1735689599, "2024-12-31T23:59:59+00:00", 23, 1),
    (4102444800, "2100-01-01T00:00:00+00:00", 0, 4),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
@pytest.mark.parametrize("seconds, text, hour, weekday", TIME_CASES)
def test_time_parts_ignore_session_zone(spark, zone, seconds, text, hour, weekday):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(seconds,)], "t long")
        row = df.select(
            C.utc_datetime_string("t").alias("s"), C.utc_hour("t").alias("h"),
            C.utc_weekday("t").alias("d"), C.utc_month("t").alias("m"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["s"], row["h"], row["d"]) == (text, hour, weekday)
    assert row["m"] == text[:7]


def test_win_rate_on_empty_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "w long, n long")
    assert df.select(C.win_rate("w", "n")).first()[0] is None


def test_out_of_range_end_times_give_null(spark):
    df = spark.createDataFrame([(10**15,), (-(10**15),)], "t long")
    rows = df.select(C.utc_datetime_string("t").alias("s"), C.utc_date("t").alias("d"), C.utc_hour("t").alias("h")).collect()
    assert all(r["s"] is None and r["d"] is None for r in rows)
    assert all(0 <= r["h"] <= 23 for r in rows)
