"""Turning points in made-up rating series against every possible cut."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from gamelake import jobs
from gamelake.operators.trends import stretches


def _total(values, starts, penalty):
    ends = [*starts[1:], len(values)]
    return sum(((p := np.array(values[a:b], float)) - p.mean()).dot(p - p.mean()) + penalty for a, b in zip(starts, ends, strict=True))


def test_cuts_are_the_best_of_all():
    rng = random.Random(1)
    for _ in range(150):
        values = [rng.choice([1500, 1500, 1510, 1600]) for _ in range(rng.randrange(1, 9))]
        penalty = rng.choice([100.0, 5000.0, 0.5])
        cuts = [(0, *c) for k in range(len(values)) for c in combinations(range(1, len(values)), k)]
        assert tuple(stretches(np.array(values), penalty)) == min(cuts, key=lambda c: (round(_total(values, c, penalty), 6), len(c), c))


def test_stretches_cover_each_series(spark, sf001):
    rows = jobs.rating_turning_points(spark, sf001).orderBy("username", "time_class", "stretch").collect()
    games = spark.read.parquet(f"{sf001}/stored_games.parquet").where("my_rating != 0")
    days = games.selectExpr("username", "time_class", "floor(end_time / 86400) AS day").distinct().count()
    assert rows and sum(r["n_days"] for r in rows) == days
    for before, r in zip([None, *rows], rows):
        if r["stretch"] == 1:
            assert r["change"] is None
        else:
            assert before["last_day"] < r["first_day"] and abs(before["mean_rating"] + r["change"] - r["mean_rating"]) < 1e-9


def test_no_games_have_no_stretches(spark, sf001):
    from gamelake.operators.trends import rating_turning_points

    assert rating_turning_points(spark.read.parquet(f"{sf001}/stored_games.parquet").limit(0)).count() == 0
