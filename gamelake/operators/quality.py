"""Data-quality checks: rule violations in the games table and drift between
the stored games and the latest landed copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.functions import columns as C
from gamelake.operators import flatten as FL
from gamelake.operators.landings import landed_rows, latest_copies
from gamelake.operators.players import materialize

#: Bits of the bitmap that tells which ids may be repeated: 8 MB.
FILTER_BITS = 1 << 26


def _ok(cond):
    """A rule check that null values never break."""
    return F.coalesce(cond, F.lit(False))


def _acc_bad(name: str):
    return _ok((F.col(name) < 0) | (F.col(name) > 100))


def _rule_checks(repeated_flag: str = "_repeated") -> list[tuple[str, object]]:
    ok = _ok
    acc_bad = _acc_bad
    return [
        ("empty_id", ok(F.col("game_id") == "")),
        ("bad_result", ok(~F.col("result").isin("win", "loss", "draw"))),
        ("bad_color", ok(~F.col("color").isin("white", "black"))),
        (
            "time_mismatch",
            ok(F.col("end_datetime") != C.utc_datetime_string("end_time"))
            | ok(F.col("hour_of_day") != C.utc_hour("end_time"))
            | ok(F.col("day_of_week") != C.utc_weekday("end_time")),
        ),
        ("zero_rating", ok((F.col("my_rating") == 0) | (F.col("opponent_rating") == 0))),
        ("repeated_id", ok(F.col(repeated_flag))),
        ("bad_accuracy", acc_bad("my_accuracy") | acc_bad("opponent_accuracy")),
    ]


def _maybe_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with ``_maybe``: true if ``ids`` has the row's game_id, and for few of the others.

    The ids become bits of a bitmap of fixed size, which every task gets whole.
    """
    slot = F.pmod(F.xxhash64("game_id"), F.lit(FILTER_BITS))
    place = F.bitmap_bit_position(slot)
    bitmaps = ids.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmaps), "_bucket", "left")
    return found.withColumn("_maybe", _ok(F.getbit(byte, (place % 8).cast("int")) == 1)).drop("_bucket", "_bits")


def quarantine_rows(games: DataFrame) -> DataFrame:
    """The rows breaking at least one rule, with the rule names in ``broken_rules``.

    Ids alone are counted.  Rows that break no rule of their own and whose id cannot be
    a repeated one are left out while they are read, so that no sound game's text is shuffled.
    The empty id, which many rows may share, is looked up apart, without a shuffle.
    """
    repeated = materialize(games.groupBy("game_id").agg(F.count("*").alias("_n")).where("_n > 1").select("game_id", F.lit(True).alias("_repeated")))
    own = reduce(Column.__or__, (cond for name, cond in _rule_checks() if name != "repeated_id"))
    rows = _maybe_among(games, repeated.where("game_id IS NOT NULL")).where(own | F.col("_maybe")).drop("_maybe")
    found = rows.where("game_id != ''").join(repeated.where("game_id != ''"), "game_id", "left")
    # Here the right side has one row at most.
    found = found.unionByName(rows.where("game_id = ''").join(F.broadcast(repeated.where("game_id = ''")), "game_id", "left"))
    found = found.unionByName(rows.where("game_id IS NULL").withColumn("_repeated", F.lit(False)))
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in _rule_checks()])
    return found.withColumn("broken_rules", F.filter(names, lambda x: x.isNotNull())).drop("_repeated").where(F.size("broken_rules") > 0)


def rule_counts(quarantined: DataFrame) -> DataFrame:
    """Rows breaking each rule (repeats counted); only rules some row breaks."""
    return quarantined.select(F.explode("broken_rules").alias("rule")).groupBy("rule").agg(F.count("*").alias("n_rows"))


def store_reconciliation(stored: DataFrame, games: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per game id: 'landed_only', 'stored_only', 'same' or 'changed'."""
    landed = landed_rows(games.where(F.col("url").isNotNull()), fetches)
    landed = FL.perspective(landed).select(
        C.game_id("url").alias("game_id"),
        "landed_at",
        "position",
        "username",
        "end_time",
        C.rating_value("_me.rating").alias("rating"),
    )
    latest = latest_copies(landed).select(
        "game_id", F.col("end_time").alias("l_end"), F.col("rating").alias("l_rating"), F.lit(True).alias("_l")
    )
    kept = stored.where(F.col("game_id") != "").select(
        "game_id", F.col("end_time").alias("s_end"), F.col("my_rating").alias("s_rating")
    )
    # Stored rows of one id collapse to one row before the full outer join.
    kept = kept.groupBy("game_id").agg(
        F.min("s_end").alias("s_end_min"),
        F.max("s_end").alias("s_end_max"),
        F.min("s_rating").alias("s_rating_min"),
        F.max("s_rating").alias("s_rating_max"),
        F.lit(True).alias("_s"),
    )
    both = latest.join(kept, "game_id", "full_outer")
    differs = (
        (F.col("s_end_min") != F.col("l_end"))
        | (F.col("s_end_max") != F.col("l_end"))
        | (~F.col("s_rating_min").eqNullSafe(F.col("l_rating")))
        | (~F.col("s_rating_max").eqNullSafe(F.col("l_rating")))
    )
    state = (
        F.when(F.col("_s").isNull(), F.lit("landed_only"))
        .when(F.col("_l").isNull(), F.lit("stored_only"))
        .when(F.coalesce(differs, F.lit(True)), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select("game_id", state.alias("state"))
