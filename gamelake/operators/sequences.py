"""Skew-safe sequence steps over ordered groups (previous row, running sum).

A plain ``Window.partitionBy(player).orderBy(time)`` puts every game of a
player into one task; a single very active player can hold a large share of
all rows.  These helpers split each group into slices that follow the sort
order, compute the step inside each slice, and then carry values across
slice borders with a second window over one row per slice.

The slice of a row is a function of the row alone, by default the UTC hour of
its ``end_time``: every branch of a plan, and every rerun of a task, cuts the
same slices.  The per-slice table has one row per (group, slice).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def hour_bucket(seconds: str = "end_time") -> Column:
    """Bucket rows by the UTC hour of an epoch-seconds column."""
    return F.floor(F.col(seconds) / 3600)


def _sliced(df: DataFrame, bucket: Column | None) -> DataFrame:
    """``df`` with a slice column that never decreases along the order of a group; rows without a time come first."""
    slice_ = hour_bucket() if bucket is None else bucket
    return df.withColumn(_B, F.coalesce(slice_.cast("long"), F.lit(-(1 << 62))))


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>``: the value of the previous row of the same group.

    ``order`` must be a total order within a group.  ``bucket`` must
    never decrease along ``order``; without one, ``end_time`` must come first in
    ``order``.  The first row of a group gets nulls.
    """
    by, order, values = list(by), list(order), list(values)
    rows = _sliced(df, bucket)
    w_in = Window.partitionBy(*by, _B).orderBy(*order)
    rows = rows.select(
        "*",
        F.row_number().over(w_in).alias("_rn"),
        *[F.lag(v).over(w_in).alias(f"_lag_{v}") for v in values],
    )
    last = rows.groupBy(*by, _B).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last")
    )
    w_b = Window.partitionBy(*by).orderBy(_B)
    carry = last.select(*by, _B, F.lag("_last").over(w_b).alias("_carry"))
    out = rows.join(carry, by + [_B], "left")
    prev = [
        F.when(F.col("_rn") == 1, F.col("_carry")[v]).otherwise(F.col(f"_lag_{v}")).alias(f"{prefix}{v}")
        for v in values
    ]
    return out.select(*df.columns, *prev)


def _running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column | None,
    name: str,
    total: Callable[[str], Column],
    join: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``name``: ``total`` of ``value`` over a group's rows up to this one, from sub-totals put together by ``join``."""
    by, order = list(by), list(order)
    rows = _sliced(df, bucket)
    w_in = Window.partitionBy(*by, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local", total(value).over(w_in))
    totals = rows.groupBy(*by, _B).agg(total(value).alias("_total"))
    w_b = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, _B, total("_total").over(w_b).alias("_offset"))
    out = rows.join(offsets, by + [_B], "left")
    return out.select(*df.columns, join(F.col("_offset"), F.col("_local")).alias(name))


def running_sum(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column | None = None,
    name: str = "running",
) -> DataFrame:
    """Add ``name``: the inclusive running sum of ``value`` along ``order``."""
    return _running(df, by, order, value, bucket, name, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + b)


def running_max(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column | None = None,
    name: str = "running",
) -> DataFrame:
    """Add ``name``: the largest ``value`` so far along ``order``, this row included; nulls do not count."""
    return _running(df, by, order, value, bucket, name, F.max, F.greatest)
