"""End-to-end ingest from JSON landings, and properties of the reports.

The landing folder is built by the test; every game is made up for it.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamelake import jobs, schemas
from gamelake.operators import players as P
from gamelake.operators import reports as R
from gamelake.plans import ingest as I
from gamelake.sources import landing
from gamelake.sources import tables as T
from gamelake.sources.store import GameStore

AS_OF = dt.datetime(2024, 2, 20, tzinfo=dt.timezone.utc)


def _game(n, white, black, end_time, result="win", tc="rapid"):
    return {
        "url": f"https://example.test/game/live/{n}",
        "pgn": "1. e4 e5 2. Nf3 Nc6 *",
        "eco": "https://example.test/openings/C20-Kings-Pawn",
        "time_class": tc,
        "time_control": "600",
        "end_time": end_time,
        "white": {"username": white, "rating": "1500", "result": result},
        "black": {"username": black, "rating": "1450", "result": "resigned" if result == "win" else "win"},
    }


def _land(root, user, months, games_by_month):
    d = os.path.join(root, "index", f"username={user}")
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, "archives.json"), "w") as f:
        json.dump({"archives": [f"https://example.test/pub/player/{user}/games/{y}/{m:02d}" for y, m in months]}, f)
    for (y, m), games in games_by_month.items():
        d = os.path.join(root, "games", f"username={user}", f"year={y}", f"month={m}")
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, "games.json"), "w") as f:
            f.write(games if isinstance(games, str) else json.dumps({"games": games}))


def test_ingest_from_json_landings(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    jan, feb = 1704153600, 1706918400
    _land(root, "Ann", [(2024, 1), (2024, 2)], {
        (2024, 1): [_game(1, "ann", "bob", jan), _game(2, "bob", "Ann", jan + 60, "win")],
        (2024, 2): [_game(3, "Ann", "cy", feb, tc="bullet")],
    })
    _land(root, "Bob", [(2024, 1), (2024, 3)], {(2024, 1): '{"games": [ broken', (2024, 3): []})
    indexes = landing.read_archive_indexes(spark, root, fetched_at=AS_OF)
    fetches, games = landing.read_monthly_archives(spark, root, fetched_at=AS_OF)
    store = GameStore(spark, os.path.join(scratch_dir, "store"))
    run = I.ingest(store, indexes, fetches, games, AS_OF)
    report = {(r["username"], r["year"], r["month"]): (r["status"], r["n_games"]) for r in run.report.collect()}
    assert report == {
        ("Ann", 2024, 1): ("loaded", 2),
        ("Ann", 2024, 2): ("loaded", 0),
        ("Bob", 2024, 1): ("failed", 0),
        ("Bob", 2024, 3): ("loaded", 0),
    }
    rows = {r["game_id"]: r for r in store.load_games().collect()}
    assert set(rows) == {"1", "2"}
    assert rows["2"]["color"] == "black" and rows["2"]["result"] == "loss"
    logged = {(r["username"], r["year"], r["month"]) for r in store.load_fetch_log().collect()}
    assert logged == {("Ann", 2024, 1), ("Ann", 2024, 2), ("Bob", 2024, 3)}
    # A second run reads the current month (February) and the failed month only.
    again = I.ingest(store, indexes, fetches, games, AS_OF)
    assert {(r["username"], r["year"], r["month"]) for r in again.report.collect()} == {
        ("Ann", 2024, 2), ("Bob", 2024, 1)}
    assert store.load_games().count() == 2


def test_only_files_of_pending_months_are_opened(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    store = GameStore(spark, os.path.join(scratch_dir, "store"))
    time = 1704153600
    broken = '{"games": [ ' + "broken " * 200
    _land(root, "007", [(2024, 1), (2024, 2)], {(2024, 1): [_game(1, "007", "bob", time)], (2024, 2): broken})
    _land(root, "Bob K", [(2024, 1)], {(2024, 1): [_game(2, "Bob K", "cy", time)]})
    # One player first: the other's month stays pending.
    run = I.ingest_files(store, root, AS_OF, landed_at=AS_OF, username="007")
    assert {(r["month"], r["status"]) for r in run.report.collect()} == {(1, "loaded"), (2, "failed")}
    assert {r["game_id"] for r in store.load_games().collect()} == {"1"}
    kept = spark.read.parquet(f"{store.root}/quarantine").collect()
    assert [r["corrupt_record"] for r in kept] == [broken]
    # A logged month's file no longer matters, even if it breaks.
    _land(root, "007", [(2024, 1)], {(2024, 1): broken, (2024, 2): []})
    months = spark.createDataFrame([("Bob K", 2024, 1)], "username string, year int, month int")
    files = landing.month_files(spark, root, months)
    assert len(files) == 1 and "username=Bob K/" in files[0]
    run = I.ingest_files(store, root, AS_OF, landed_at=AS_OF)
    assert {(r["username"], r["month"], r["status"]) for r in run.report.collect()} == {("Bob K", 1, "loaded")}
    assert {r["game_id"] for r in store.load_games().collect()} == {"1", "2"}
    assert spark.read.parquet(f"{store.root}/quarantine").count() == 1
    # Nothing to read at all.
    fetches, games = landing.read_monthly_archives(spark, root, months=months.limit(0))
    assert fetches.count() == games.count() == 0


REPORTS = [
    R.performance_by_hour, R.performance_by_day, R.opening_stats, R.summary, R.games_by_type,
    P.win_rate_by_color, P.head_to_head, P.peak_ratings, P.longest_win_streaks, P.play_sessions,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_ignore_partitioning_and_zone(spark, sf0001, report):
    games = T.stored_games(spark, sf0001)
    base = sorted(map(tuple, report(games).collect()), key=repr)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = sorted(map(tuple, report(games.repartition(5, "end_time")).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert base == other


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["win", "loss", "draw"]),
                          st.integers(0, 23), st.sampled_from(["rapid", "blitz"])), min_size=0, max_size=40))
def test_outcome_counts_add_up(spark, rows):
    games = spark.createDataFrame(
        [(str(g), "p", "white", "o", 1500, 1500, res, res, tc, "600", 1704067200 + 3600 * h, "x",
          h, 0, None, 1, None, None, "", "") for g, res, h, tc in rows],
        schemas.GAMES,
    )
    by_hour = R.performance_by_hour(games).collect()
    assert sum(r["n_games"] for r in by_hour) == len(rows)
    assert all(r["wins"] + r["losses"] + r["draws"] == r["n_games"] for r in by_hour)
    by_class = R.performance_by_hour_and_class(games).collect()
    assert sum(r["n_games"] for r in by_class) == len(rows)
    summary = R.summary(games).first()
    assert summary["total_games"] == len(rows)


def test_upsert_job_is_idempotent(spark, sf0001):
    first = {tuple(r) for r in jobs.upsert_games(spark, sf0001).select("game_id", "username", "end_time").collect()}
    second = {tuple(r) for r in jobs.upsert_games(spark, sf0001).select("game_id", "username", "end_time").collect()}
    assert first == second


_TEXT = st.text(alphabet="0123456789-:TZ+ ", min_size=0, max_size=12)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="0123456789-:T+", min_size=7, max_size=25), min_size=1, max_size=20),
       st.one_of(st.none(), _TEXT), st.one_of(st.none(), _TEXT))
def test_month_pruning_never_drops_a_match(texts, start, end):
    from gamelake.sources.store import months_between

    months = sorted({t[:7] for t in texts})
    upper = None if end is None else end + "Z"
    kept = set(months_between(months, start, upper))
    for t in texts:
        if (start is None or t >= start) and (upper is None or t <= upper):
            assert t[:7] in kept


def test_command_line_run(spark, scratch_dir):
    from gamelake.plans import nightly

    root = os.path.join(scratch_dir, "landing")
    _land(root, "Ann", [(2024, 1)], {(2024, 1): [_game(1, "ann", "bob", 1704153600)]})
    args = nightly.parse_args(["--json", root, "--store", os.path.join(scratch_dir, "store"),
                               "--as-of", "2024-02-20T00:00:00+00:00"])
    assert nightly.run(spark, args) == [{"status": "loaded", "months": 1, "games": 1}]
    again = nightly.run(spark, args)
    assert again == []
