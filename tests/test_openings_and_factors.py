"""Opening tree on made-up game texts, and factor weights against a solver for the whole problem."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamelake import jobs
from gamelake.operators import factors, openings
from gamelake.sources import tables as T


def test_moves_of_odd_game_texts(spark):
    # Made-up game texts.
    texts = {
        '[Event "a (b"]\n1. e4 {[%clk 0:01]} 1... e5 2.Nf3 (2. f4 exf4 (2... d5 3. exd5) 3. Nf3) 2... Nc6 $14 1-0': ["e4", "e5", "Nf3", "Nc6"],
        "1. e4 {a comment (with brackets} e5! 2. Qh5+ *": ["e4", "e5!", "Qh5+"],
        "1.e4 ... e5 (never closed 2. d4": ["e4", "e5"],
        " \n": [],
        None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "pgn string").select("pgn", openings.moves("pgn").alias("m"))
    assert {r["pgn"]: r["m"] for r in rows.collect()} == texts


def test_tree_follows_long_shared_lines(spark):
    # Made-up games: two agree for 30 plies, a third leaves after 9, and one id is repeated.
    line = [f"m{i}" for i in range(30)]
    games = [("1", line + ["x"], "win"), ("2", line + ["y"], "draw"), ("3", line[:9] + ["z"], "loss"), ("3", line[:9] + ["z"], "win"), ("", line, "win")]
    table = spark.createDataFrame([("white", i, " ".join(m), r) for i, m, r in games], "color string, game_id string, pgn string, result string")
    got = {r["line"]: (r["ply"], r["n_games"], r["wins"], r["draws"]) for r in openings.opening_tree(table).collect()}
    assert got == {" ".join(line[:k]): (k, 3, 2, 1) if k <= 9 else (k, 2, 1, 1) for k in range(1, 31)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_factor_weights_solve_the_penalised_problem(spark, folder, request):
    base = request.getfixturevalue(folder)
    found = {r["factor"]: (r["weight"], r["n_games"]) for r in jobs.performance_factors(spark, base).collect()}
    health = {(r["player"], r["day"]): (r["sleep_hours"], r["resting_hr"], r["steps"]) for r in jobs.clean_wellness(spark, base).collect()}
    x, y = [], []
    for g in T.stored_games(spark, base).withColumn("day", F.expr("date_add(DATE'1970-01-01', CAST(floor(end_time / 86400) AS INT))")).collect():
        values = health.get((g["username"].lower().strip(), g["day"]), (None,))
        if g["my_rating"] and g["opponent_rating"] and None not in values:
            sleep, heart, steps = values
            part = [float(g["hour_of_day"] // 6 == k) for k in (1, 2, 3)]
            x.append([(g["opponent_rating"] - g["my_rating"]) / 100, float(g["color"] == "white"), sleep, heart, steps / 1000, *part, 1.0])
            y.append({"win": 1.0, "draw": 0.5}.get(g["result"], 0.0))
    names = ["rating_gap", "is_white", "sleep_hours", "resting_hr", "steps", "morning", "afternoon", "evening", "intercept"]
    # The penalty as further rows of a plain least-squares problem.
    penalty = np.diag([0.1] * 8 + [0.0])
    want = np.linalg.lstsq(np.vstack([x, penalty]), np.append(y, np.zeros(9)), rcond=None)[0]
    assert {k: v[0] for k, v in found.items()} == pytest.approx(dict(zip(names, want, strict=True)), abs=1e-8)
    assert {v[1] for v in found.values()} == {len(x)}
    empty = factors.factor_rows(T.stored_games(spark, base).limit(0), T.daily_wellness(spark, base))
    assert factors.performance_factors(empty).count() == 0
