"""JSON landings -> flat games, on a landing folder built by the test.

Every game below is made up for the test; the base record is one rapid game
won by ``ann`` as white against ``Bob``.
"""

from __future__ import annotations

import copy
import json
import os

import pytest

from gamelake import schemas
from gamelake.operators import flatten as FL
from gamelake.sources import landing

BASE = {
    "url": "https://example.test/game/live/101",
    "pgn": '[Date "2024.01.01"]\n\n1. e4 c5 2. Nf3 d6 1-0',
    "fen": "8/8/8/8/8/8/8/K6k w - - 0 1",
    "eco": "https://example.test/openings/B20-Sicilian-Defense",
    "time_class": "rapid",
    "time_control": "600",
    "end_time": 1704067200,
    "white": {"username": "ann", "rating": 1500, "result": "win"},
    "black": {"username": "Bob", "rating": 1480, "result": "resigned"},
    "accuracies": {"white": 91.5, "black": 78.25},
    "rated": True,
}


def _write(root, user, year, month, body):
    d = os.path.join(root, "games", f"username={user}", f"year={year}", f"month={month}")
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, "games.json"), "w") as f:
        f.write(body if isinstance(body, str) else json.dumps(body))


def _flat(spark, root, classes=FL.DEFAULT_CLASSES):
    _, games = landing.read_monthly_archives(spark, root)
    return FL.flatten(games, classes, carry=["position"])


def _variant(**changes):
    g = copy.deepcopy(BASE)
    for k, v in changes.items():
        if v is _DROP:
            g.pop(k, None)
        else:
            g[k] = v
    return g


_DROP = object()


def test_base_record(spark, scratch_dir):
    _write(scratch_dir, "Ann", 2024, 1, {"games": [BASE]})
    row = _flat(spark, scratch_dir).first().asDict()
    assert row["game_id"] == "101"
    assert row["username"] == "Ann"
    assert (row["color"], row["opponent"], row["my_rating"], row["opponent_rating"]) == ("white", "Bob", 1500, 1480)
    assert (row["result"], row["result_detail"], row["time_class"], row["time_control"]) == ("win", "win", "rapid", "600")
    assert (row["end_time"], row["end_datetime"], row["hour_of_day"], row["day_of_week"]) == (
        1704067200, "2024-01-01T00:00:00+00:00", 0, 0)
    assert (row["eco_code"], row["num_moves"]) == ("B20", 2)
    assert row["my_accuracy"] == pytest.approx(91.5) and row["opponent_accuracy"] == pytest.approx(78.25)
    assert row["pgn"] == BASE["pgn"] and row["fen"] == BASE["fen"]
    out = _flat(spark, scratch_dir)
    assert [f.dataType for f in out.schema.fields[:20]] == [f.dataType for f in schemas.GAMES.fields]


def test_other_side_and_untracked(spark, scratch_dir):
    _write(scratch_dir, "BOB", 2024, 1, {"games": [BASE]})
    _write(scratch_dir, "Zed", 2024, 1, {"games": [BASE]})
    rows = {r["username"]: r for r in _flat(spark, scratch_dir).collect()}
    bob = rows["BOB"]
    assert (bob["color"], bob["opponent"], bob["result"], bob["result_detail"], bob["my_rating"]) == (
        "black", "ann", "loss", "resigned", 1480)
    assert bob["my_accuracy"] == pytest.approx(78.25)
    assert rows["Zed"]["color"] == "black"


@pytest.mark.parametrize(
    "game, kept",
    [
        (_variant(black=_DROP), False),
        (_variant(black=None), False),
        (_variant(black={}), False),
        (_variant(black={"uuid": "z"}), True),
        (_variant(end_time=_DROP), False),
        (_variant(end_time=None), False),
        (_variant(end_time=0), True),
        (_variant(time_class=_DROP), False),
        (_variant(time_class="bullet"), False),
    ],
)
def test_validity_and_class(spark, scratch_dir, game, kept):
    _write(scratch_dir, "Ann", 2024, 1, {"games": [game]})
    assert (_flat(spark, scratch_dir).count() == 1) is kept


def test_defaults(spark, scratch_dir):
    games = [
        _variant(url=_DROP, black={"uuid": "z"}),
        _variant(url="https://example.test/game/live/102//", white={"username": "ann", "rating": "1500.7"}),
        _variant(url="https://example.test/game/live/103", white={"username": "ann", "rating": None},
                 accuracies=_DROP, pgn=_DROP),
        _variant(url="https://example.test/game/live/104", accuracies={"white": 0.0, "black": 12.0}),
        _variant(url="https://example.test/game/live/105", accuracies=None,
                 white={"username": None, "rating": "1500", "result": "win"}),
    ]
    _write(scratch_dir, "Ann", 2024, 1, {"games": games})
    rows = {r["position"]: r for r in _flat(spark, scratch_dir).collect()}
    assert rows[0]["game_id"] == "" and rows[0]["opponent"] == "" and rows[0]["opponent_rating"] == 0
    assert rows[1]["game_id"] == "102" and rows[1]["my_rating"] == 1500 and rows[1]["result"] == "loss"
    assert rows[1]["result_detail"] == ""
    assert rows[2]["my_rating"] == 0 and rows[2]["my_accuracy"] is None and rows[2]["opponent_accuracy"] is None
    assert rows[2]["pgn"] == "" and rows[2]["num_moves"] == 0
    assert rows[3]["my_accuracy"] == 0.0
    # A null white name is treated as absent: the tracked player is black.
    assert rows[4]["color"] == "black" and rows[4]["my_accuracy"] is None


def test_corrupt_and_empty_months(spark, scratch_dir):
    _write(scratch_dir, "Ann", 2024, 1, {"games": [BASE]})
    _write(scratch_dir, "Ann", 2024, 2, {"games": []})
    _write(scratch_dir, "Ann", 2024, 3, '{"games": [ this is not json')
    fetches, games = landing.read_monthly_archives(spark, scratch_dir)
    status = {(r["month"]): r["corrupt_record"] is None for r in fetches.collect()}
    assert status == {1: True, 2: True, 3: False}
    assert games.count() == 1


def test_many_folders_take_few_tasks(spark, scratch_dir):
    n = 8 * spark.sparkContext.defaultParallelism + 33
    for i in range(n):
        _write(scratch_dir, f"player{i}", 2024, 1, {"games": [BASE]})
    months = spark.createDataFrame([(f"player{i}", 2024, 1) for i in range(0, n, 2)], "username string, year int, month int")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.sparkContext.setJobGroup(scratch_dir, "many folders")
    fetches, games = landing.read_monthly_archives(spark, scratch_dir, months=months)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert fetches.count() == games.count() == len(range(0, n, 2))
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(scratch_dir) for s in tracker.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before


def test_names_that_folders_encode(spark, scratch_dir):
    names = ["Bob K", "a/b=c", "50%", "x+y", "%41", "é?", "007"]
    rows = spark.createDataFrame([(n, [n]) for n in names], "username string, archives array<string>")
    rows.write.partitionBy("username").json(f"{scratch_dir}/index")
    assert {r["username"]: r["archives"] for r in landing.read_archive_indexes(spark, scratch_dir).collect()} == {n: [n] for n in names}
