"""Time pressure report against plain Python, and on made-up game texts."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from gamelake import jobs
from gamelake.operators.clocks import main_line_clocks


def _clocks(pgn):
    """Clocks outside variations, read one sign at a time."""
    found, depth, comment, at = [], 0, False, 0
    while at < len(pgn):
        sign = pgn[at]
        if sign == "[" and "]" in pgn[at:]:
            end = pgn.index("]", at)
            clock = re.fullmatch(r"%clk (\d+):(\d\d):(\d\d(?:\.\d+)?)", pgn[at + 1 : end], re.ASCII)
            if clock and not depth:
                found.append(int(clock[1]) * 3600 + int(clock[2]) * 60 + float(clock[3]))
            at = end
        elif sign in "{}":
            comment = sign == "{"
        elif sign in "()" and not comment:
            depth = max(0, depth + (1 if sign == "(" else -1))
        at += 1
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_time_pressure_matches_plain_python(spark, folder, request):
    base = request.getfixturevalue(folder)
    want = defaultdict(lambda: [0, 0, 0])
    for r in spark.read.parquet(f"{base}/stored_games.parquet").collect():
        own = _clocks(r["pgn"] or "")[0 if r["color"] == "white" else 1 :: 2]
        if own:
            row = want[r["time_class"], int(min(own) // 10) * 10]
            row[0] += 1
            row[1] += r["result"] == "win"
            row[2] += r["result_detail"] == "timeout"
    got = jobs.time_pressure(spark, base).collect()
    assert len(got) == len(want) > 0
    for r in got:
        assert [r["n_games"], r["wins"], r["lost_on_time"]] == want[r["time_class"], r["band"]]
        assert r["win_rate"] == pytest.approx(r["wins"] / r["n_games"])


def test_clocks_of_variations_are_left_out(spark):
    # Made-up game texts.
    texts = {
        '[Event "Cup (open"] 1. e4 {[%clk 0:01:00]} e5 {[%clk 0:00:09.9]}': [60.0, 9.9],
        "1. e4 {[%clk 0:01:00]} (1. d4 {[%clk 0:00:01]} (1. c4 {[%clk 0:00:02]}) {[%clk 0:00:03]}) e5 {[%clk 100:00:10]}": [60.0, 360010.0],
        "1. e4 { :-( [%clk 0:00:05]} e5 {[%clk bad]}": [5.0],
        "": [],
        None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "pgn string").select("pgn", main_line_clocks("pgn").alias("c"))
    assert {r["pgn"]: r["c"] for r in rows.collect()} == texts
