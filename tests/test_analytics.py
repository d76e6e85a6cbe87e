"""Reports, skew-safe sequences, approximate aggregates, models and streams.

Small inputs are made up for the test; queries without reference SQL are
checked against brute-force Python or NumPy versions, or exact round trips.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gamelake import jobs, schemas
from gamelake.operators import models, players, reports as R
from gamelake.operators.sequences import hour_bucket, running_sum, with_previous
from gamelake.sources import tables as T
from gamelake.streaming import pipelines as S


def _games(spark, rows):
    return spark.createDataFrame(rows, schemas.GAMES)


def _g(gid, user, end_time, result="win", tc="rapid", dt_text=None, eco=None, acc=None, rating=1500, opp=None):
    return (gid, user, "white", opp if opp is not None else "opp", rating, 1400, result, result, tc, "600",
            end_time, dt_text or "2024-01-01T00:00:00+00:00", 0, 0, eco, 10, acc, None, "", "")


def test_date_bounds_compare_as_text(spark):
    rows = [_g("1", "a", 1, dt_text="2024-12-31T23:59:59+00:00"), _g("2", "a", 2, dt_text="2025-01-01T00:00:00+00:00"),
            _g("3", "a", 3, dt_text="2024-12-31T10:00:00+00:00")]
    games = _games(spark, rows)
    for bound in ("2024-12-31", "2024-12"):
        got = {r["game_id"] for r in R.search_games(games, end_date=bound).collect()}
        assert got == {"1", "3"}
    got = {r["game_id"] for r in R.search_games(games, start_date="2024-12-31T10:00:00Z").collect()}
    assert got == {"1", "2"}
    assert R.search_games(games, username="A").count() == 0
    assert "pgn" not in R.search_games(games).columns and "pgn" in R.search_games(games, include_pgn=True).columns


def test_openings_threshold_and_accuracy(spark):
    rows = [_g(f"a{i}", "x", i, eco="A00") for i in range(4)] + [
        _g(f"b{i}", "x", i, eco="B00", acc=float(i)) for i in range(5)]
    out = {r["eco_code"]: r for r in R.opening_stats(_games(spark, rows)).collect()}
    assert set(out) == {"B00"} and out["B00"]["avg_my_accuracy"] == 2.0
    none_acc = R.opening_stats(_games(spark, [_g(f"c{i}", "x", i, eco="C00") for i in range(5)])).first()
    assert none_acc["avg_my_accuracy"] is None


def test_empty_summary_and_python_rounding(spark):
    empty = _games(spark, [])
    row = R.summary(empty).first()
    assert row["total_games"] == 0 and row["wins"] is None and row["usernames"] is None
    assert R.summary_dict(empty) == {"total_games": 0}
    for wins, total, want in [(1, 16, 0.062), (1, 80, 0.013), (3, 80, 0.037)]:
        rows = [_g(str(i), "a", i, "win" if i < wins else "loss") for i in range(total)]
        assert R.summary_dict(_games(spark, rows))["win_rate"] == want


def test_sorted_outputs(spark, sf001):
    hours = [r["hour_of_day"] for r in jobs.performance_by_hour(spark, sf001).collect()]
    assert hours == sorted(hours)
    days = jobs.performance_by_day(spark, sf001).collect()
    assert [r["day_of_week"] for r in days] == sorted(r["day_of_week"] for r in days)
    assert all(r["day_name"] == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"][r["day_of_week"]] for r in days)
    hist = [(r["end_time"]) for r in jobs.rating_history(spark, sf001).collect()]
    assert hist == sorted(hist)
    total = T.stored_games(spark, sf001).count()
    assert sum(r["n_games"] for r in jobs.performance_by_hour(spark, sf001).collect()) == total
    assert sum(r["n_games"] for r in days) == total


def _random_rows(n, users=("hot", "cold", "mid"), seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = users[0] if rnd.random() < 0.6 else rnd.choice(users[1:])
        rows.append(_g(f"g{i:05d}", user, 1704067200 + rnd.randrange(0, 4 * 86400), rnd.choice(["win", "loss", "draw"]),
                       rnd.choice(["rapid", "blitz"]), rating=rnd.randrange(1000, 2000)))
    return rows


@pytest.mark.parametrize("spread_seconds, use_hours", [(4 * 86400, True), (4 * 86400, False), (1200, False)])
def test_sequences_match_plain_windows(spark, spread_seconds, use_hours):
    # The last case puts all games in one hour.
    rows = _random_rows(600)
    rows = [r[:10] + (1704067200 + (r[10] - 1704067200) % spread_seconds,) + r[11:] for r in rows]
    games = _games(spark, rows).select("username", "game_id", "time_class", "end_time", "my_rating", "result")
    order = ["end_time", "game_id"]
    bucket = hour_bucket() if use_hours else None
    w = Window.partitionBy("username").orderBy(*order)
    want = games.select("username", "game_id", F.lag("my_rating").over(w).alias("p"),
                        F.sum((F.col("result") == "win").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"))
    got = with_previous(games, ["username"], order, ["my_rating"], bucket)
    got = running_sum(got.withColumn("is_win", (F.col("result") == "win").cast("int")), ["username"], order, "is_win",
                      bucket, name="c")
    got = got.select("username", "game_id", F.col("prev_my_rating").alias("p"), "c")
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_sessions_are_the_same_in_every_run_of_a_larger_table(spark, reuse):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    games = players.one_row_per_game(T.stored_games(spark, base))
    gap = F.col("end_time") - F.lag("end_time").over(Window.partitionBy("username").orderBy("end_time", "game_id"))
    want = games.select(gap.alias("gap")).where("gap IS NULL OR gap > 1800").count()
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        for _ in range(2):
            rows = jobs.play_sessions(spark, base).collect()
            assert len(rows) == want
            after = jobs.win_rate_after_result(spark, base).collect()
            assert sum(r["n_games"] for r in after) == games.count() - games.select("username").distinct().count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_streaks_and_sessions_brute_force(spark):
    rows = _random_rows(400, seed=11)
    out = {r["username"]: (r["longest"], r["current"]) for r in players.longest_win_streaks(_games(spark, rows)).collect()}
    sessions = players.play_sessions(_games(spark, rows)).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append((r[10], r[0], r[6]))
    for user, games in by_user.items():
        games.sort()
        longest = run = 0
        for _, _, res in games:
            run = run + 1 if res == "win" else 0
            longest = max(longest, run)
        assert out[user] == (longest, run)
        n_sessions = 1 + sum(1 for a, b in zip(games, games[1:]) if b[0] - a[0] > 1800)
        assert len([s for s in sessions if s["username"] == user]) == n_sessions


def test_approx_distinct_and_percentiles_within_bounds(spark):
    rnd = random.Random(3)
    rows = [_g(str(i), "p", i, opp=f"Opp{rnd.randrange(0, 3000)}", rating=rnd.randrange(800, 2800)) for i in range(8000)]
    games = _games(spark, rows)
    est = players.approx_distinct_opponents(games).first()
    exact = len({r[3].lower() for r in rows})
    assert est["n_opponents"] == exact and est["n_games"] == len(rows)
    pct = players.rating_percentiles(games).first()
    ratings = sorted(r[4] for r in rows)
    n = len(ratings)
    for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
        rank = sum(1 for x in ratings if x <= pct[col])
        assert abs(rank - q * n) <= 0.01 * n


def test_strengths_match_newton(spark, sf001):
    got = {r["player"]: r["strength"] for r in jobs.strength_estimates(spark, sf001).collect()}
    pairs = models.paired_games(T.stored_games(spark, sf001)).collect()
    names = sorted({p["a"] for p in pairs} | {p["b"] for p in pairs})
    ix = {n: i for i, n in enumerate(names)}
    a = np.array([ix[p["a"]] for p in pairs])
    b = np.array([ix[p["b"]] for p in pairs])
    y = np.array([1.0 if p["result"] == "win" else 0.5 if p["result"] == "draw" else 0.0 for p in pairs])
    s = np.zeros(len(names))
    for _ in range(50):
        pr = 1 / (1 + np.exp(-(s[a] - s[b])))
        g = np.zeros_like(s)
        np.add.at(g, a, y - pr)
        np.add.at(g, b, pr - y)
        g -= 0.02 * s
        wgt = pr * (1 - pr)
        h = 0.02 * np.eye(len(s))
        np.add.at(h, (a, a), wgt)
        np.add.at(h, (b, b), wgt)
        np.add.at(h, (a, b), -wgt)
        np.add.at(h, (b, a), -wgt)
        step = np.linalg.solve(h, g)
        s += step
        if np.abs(step).max() < 1e-12:
            break
    scale = 400 / math.log(10)
    assert max(abs(got[n] - scale * s[i]) for n, i in ix.items()) < 0.001


def test_unfinished_fits_raise(spark, sf0001):
    games = T.stored_games(spark, sf0001)
    with pytest.raises(RuntimeError, match="after 2 passes"):
        models.strength_estimates(games, max_passes=2)
    with pytest.raises(RuntimeError, match="after 1 steps"):
        models.win_probability_model(games, max_iter=1)
    assert models.strength_estimates(games.limit(0)).collect() == []


def test_win_model_matches_irls(spark, sf001):
    got = {r["term"]: r["weight"] for r in jobs.win_probability_model(spark, sf001).collect()}
    rows = T.stored_games(spark, sf001).where("my_rating != 0 and opponent_rating != 0").collect()
    classes = sorted({r["time_class"] for r in rows})
    x = np.array([[1.0, (r["opponent_rating"] - r["my_rating"]) / 100, float(r["color"] == "white")]
                  + [float(r["time_class"] == c) for c in classes[1:]] for r in rows])
    y = np.array([float(r["result"] == "win") for r in rows])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    terms = ["intercept", "gap", "is_white"] + [f"class_{c}" for c in classes[1:]]
    assert set(got) == set(terms)
    for t, v in zip(terms, beta):
        assert got[t] == pytest.approx(v, abs=1e-4)


def test_hourly_stream_resumes_without_double_counting(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    games = T.stored_games(spark, sf001)
    halves = games.randomSplit([0.5, 0.5], seed=5)
    halves[0].write.parquet(os.path.join(scratch_dir, "h0"))
    halves[1].write.parquet(os.path.join(scratch_dir, "h1"))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for part in ("h0", "h1"):
        for f in os.listdir(os.path.join(scratch_dir, part)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(scratch_dir, part, f), os.path.join(src, f"{part}-{f}"))
        # A new run on the same checkpoint: earlier files are not counted again.
        S.start_hourly_performance(spark, src, out, ckpt).awaitTermination()
    got = {r["hour_of_day"]: r["n_games"] for r in S.read_hourly_performance(spark, out).collect()}
    want = {r["hour_of_day"]: r["n_games"] for r in R.performance_by_hour(games).collect()}
    assert got == want


def test_results_vs_strength_matches_python(spark, sf001):
    games = T.stored_games(spark, sf001)
    strengths = models.strength_estimates(games).persist()
    got = {r["band"]: r for r in models.results_vs_strength(games, strengths).collect()}
    s = {r["player"]: r["strength"] for r in strengths.collect()}
    want = {}
    for p in models.paired_games(games).collect():
        gap = s[p["b"]] - s[p["a"]]
        band = int(math.floor(gap / 100) * 100)
        score = 1.0 if p["result"] == "win" else 0.5 if p["result"] == "draw" else 0.0
        want.setdefault(band, []).append((score, 1 / (1 + 10 ** (gap / 400))))
    assert set(got) == set(want)
    for band, vals in want.items():
        assert got[band]["n_games"] == len(vals)
        assert got[band]["score"] == pytest.approx(sum(v[0] for v in vals) / len(vals))
        assert got[band]["expected_score"] == pytest.approx(sum(v[1] for v in vals) / len(vals))


@pytest.mark.parametrize("fit", [models.strength_estimates, models.results_vs_strength])
def test_strength_fit_broadcasts_nothing(spark, fit):
    # Games made up for the test.  A broadcast of any table would exceed this size and fail.
    games = _games(spark, [_g(f"{i}", f"p{i % 5}", i, result=("win", "loss", "draw")[i % 3], opp=f"p{(i + 1 + i % 2) % 5}") for i in range(30)])
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        found = fit(games).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sum(r["n_games"] for r in found) == (60 if fit is models.strength_estimates else 30)
