"""Keep-last merges: one row per key, the row with the highest priority wins.

Written as ``row_number() == 1`` over a window.  Spark turns that into a
``WindowGroupLimit``: each map task first keeps only its best row per key, so
a key repeated millions of times (for instance the empty game id of games
without a URL) is cut down before the shuffle instead of landing whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per ``keys``, the first row in ``order`` (give a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], priority: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row with the largest ``priority`` tuple (nulls lowest)."""
    return keep_first(df, keys, [F.col(c).desc_nulls_last() for c in priority])
