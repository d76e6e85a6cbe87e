"""Lasting shifts in a player's rating."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.functions import columns as C

#: What a further stretch costs, in squared rating points.
PENALTY = 50_000.0
#: Totals that differ by less count as equal.
EQUAL = 1e-6
STRETCHES = "username string, time_class string, stretch int, first_day date, last_day date, n_days long, mean_rating double, change double"


def stretches(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where each stretch of the best cut begins: least squared error from the stretches' means plus ``penalty`` each.

    Of equally good cuts that with the fewest stretches is taken, then that whose stretches begin earliest.
    Worked out from the end: the best cut of the values from i on tries every end of the stretch that begins at i.
    """
    n = len(values)
    # Numbers near zero keep the sums of squares exact.
    x = np.asarray(values, float) - round(float(np.mean(values)))
    sums, squares = (np.append(0.0, np.cumsum(v)) for v in (x, x * x))
    cost, count, after = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        size = np.arange(1, n - i + 1)
        error = squares[i + 1 :] - squares[i] - (sums[i + 1 :] - sums[i]) ** 2 / size
        total = error + penalty + cost[i + 1 :]
        near = np.flatnonzero(total <= total.min() + EQUAL)
        best = near[np.argmin(count[i + 1 :][near])]
        cost[i], count[i], after[i] = total[best], count[i + 1 + best] + 1, i + 1 + best
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def _split(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("day", ignore_index=True)
    starts = stretches(series["rating"].to_numpy())
    parts = [series.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(series)], strict=True)]
    means = [float(p["rating"].mean()) for p in parts]
    return pd.DataFrame(
        {
            "username": series["username"].iloc[0],
            "time_class": series["time_class"].iloc[0],
            "stretch": range(1, len(parts) + 1),
            "first_day": [p["day"].iloc[0] for p in parts],
            "last_day": [p["day"].iloc[-1] for p in parts],
            "n_days": [len(p) for p in parts],
            "mean_rating": means,
            "change": [None, *np.diff(means)],
        }
    )


def rating_turning_points(games: DataFrame) -> DataFrame:
    """Stretches of steady rating per player and time class, from each day's closing rating.

    Games are reduced to a row for each day first, so a series is as long as the
    player's history in days, however much they play.
    """
    rated = games.where("my_rating != 0").withColumn("day", C.utc_date("end_time"))
    closing = F.max(F.struct("end_time", "game_id", "my_rating"))["my_rating"]
    daily = rated.groupBy("username", "time_class", "day").agg(closing.alias("rating"))
    return daily.groupBy("username", "time_class").applyInPandas(_split, STRETCHES)
