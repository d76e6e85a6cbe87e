"""How much sleep, heart rate, steps, time of day and the opponent's rating weigh on the score.

A linear model with a small penalty is fitted to every game that has a full
health record for its day.  Its weights follow from sums of products, which one
aggregation over the games gives; only these sums reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.functions import columns as C
from gamelake.operators.wellness import clean_wellness

#: Added to the squared error for each unit of squared weight; the intercept is free.
PENALTY = 0.01
INTERCEPT = "intercept"
#: First and last hour of the parts of the day; the night is what they are compared with.
DAY_PARTS = {"morning": (6, 11), "afternoon": (12, 17), "evening": (18, 23)}


def factor_rows(games: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per game with both ratings and all health values of that day: the ``score`` and every factor."""
    health = clean_wellness(reports).where("sleep_hours IS NOT NULL AND resting_hr IS NOT NULL AND steps IS NOT NULL")
    rated = games.where("my_rating != 0 AND opponent_rating != 0").select(
        F.trim(F.lower("username")).alias("player"),
        C.utc_date("end_time").alias("day"),
        F.when(F.col("result") == "win", 1.0).when(F.col("result") == "draw", 0.5).otherwise(0.0).alias("score"),
        ((F.col("opponent_rating") - F.col("my_rating")) / 100).alias("rating_gap"),
        F.when(F.col("color") == "white", 1.0).otherwise(0.0).alias("is_white"),
        *(F.col("hour_of_day").between(*hours).cast("double").alias(name) for name, hours in DAY_PARTS.items()),
    )
    return rated.join(health, ["player", "day"]).select(
        "player",
        "day",
        "score",
        "rating_gap",
        "is_white",
        "sleep_hours",
        F.col("resting_hr").cast("double").alias("resting_hr"),
        (F.col("steps") / 1000).alias("steps"),
        *DAY_PARTS,
    )


def performance_factors(rows: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Weight of each factor in :func:`factor_rows`, and of the intercept. Without rows there are no weights."""
    factors = [c for c in rows.columns if c not in ("player", "day", "score")]
    columns = [F.col(c) for c in [*factors, "score"]]
    # Sums of differences from the means keep their precision whatever the scale.
    means = rows.agg(F.count("*"), *(F.avg(c) for c in columns)).first()
    n, middle = means[0], means[1:]
    schema = "factor string, weight double, n_games long"
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    centred = [c - F.lit(m) for c, m in zip(columns, middle, strict=True)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    sums = rows.agg(*(F.sum(centred[i] * centred[j]) for i, j in pairs)).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), x in zip(pairs, sums, strict=True):
        products[i, j] = products[j, i] = x
    weights = np.linalg.solve(products[:-1, :-1] + penalty * np.eye(len(factors)), products[:-1, -1])
    intercept = middle[-1] - float(np.dot(weights, middle[:-1]))
    found = [*zip(factors, weights.tolist(), strict=True), (INTERCEPT, intercept)]
    return rows.sparkSession.createDataFrame([(*x, n) for x in found], schema)
