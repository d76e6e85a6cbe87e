"""Store round trips, partition-scoped merges and ingest scenarios.

Stores live in fresh temporary folders; small inputs are made up for the
test, the rest come from the sf0.001 tables.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import normalize_rows

from gamelake import jobs, schemas
from gamelake.gamedb import GameDB
from gamelake.operators import reports as R
from gamelake.plans import ingest as I
from gamelake.sources import tables as T
from gamelake.sources.store import GameStore, Table, read_parquet_or_empty

AS_OF = dt.datetime(2025, 2, 25, tzinfo=dt.timezone.utc)


def _game(gid, user, end_time, rating=1500):
    text = dt.datetime.fromtimestamp(end_time, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")
    return (gid, user, "white", "opp", rating, 1400, "win", "win", "rapid", "600", end_time,
            text, 0, 0, None, 1, None, None, "", "")


def test_missing_tables_read_empty(spark, scratch_dir):
    store = GameStore(spark, f"{scratch_dir}/store")
    assert store.load_games().count() == 0
    assert store.load_games().schema == schemas.GAMES
    assert store.load_fetch_log().schema == schemas.FETCH_LOG
    assert read_parquet_or_empty(spark, f"{scratch_dir}/nothing", schemas.GAMES).count() == 0


def test_roundtrip_keeps_types_values_and_repeats(spark, sf0001, scratch_dir):
    src = T.stored_games(spark, sf0001)
    table = Table(spark, f"{scratch_dir}/games", schemas.GAMES, partitioned=True)
    table.overwrite(src)
    back = table.read()
    assert back.schema == schemas.GAMES
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_overwrite_keeps_the_version_being_read(spark, scratch_dir):
    table = Table(spark, f"{scratch_dir}/games", schemas.GAMES, partitioned=True)
    table.overwrite(spark.createDataFrame([_game("1", "a", 1704067200)], schemas.GAMES))
    snapshot = table.read()
    # Write the next version from the snapshot of the current one.
    table.overwrite(snapshot.withColumn("my_rating", F.lit(1600)))
    assert table.version() == 2
    assert snapshot.first()["my_rating"] == 1500
    assert table.read().first()["my_rating"] == 1600


def test_replace_partitions_clears_emptied_month(spark, scratch_dir):
    table = Table(spark, f"{scratch_dir}/games", schemas.GAMES, partitioned=True)
    jan, feb, mar = 1704067200, 1706745600, 1709251200
    table.overwrite(spark.createDataFrame([_game("1", "a", jan), _game("2", "a", feb)], schemas.GAMES))
    # Game 1 comes back ending in March: January empties, February untouched.
    incoming = spark.createDataFrame([_game("1", "a", mar, 1700)], schemas.GAMES)
    touched = I.upsert_rows(table, incoming.withColumn("landed_at", F.current_timestamp()).withColumn("position", F.lit(0)))
    assert touched == ["2024-01", "2024-03"]
    assert sorted(table.parts()) == ["2024-02", "2024-03"]
    rows = {r["game_id"]: r for r in table.read().collect()}
    assert rows["1"]["end_time"] == mar and rows["1"]["my_rating"] == 1700 and len(rows) == 2


def test_reload_sees_new_version(spark, scratch_dir):
    store = GameStore(spark, f"{scratch_dir}/store")
    db = GameDB(store)
    assert db.summary().first()["total_games"] == 0
    store.save_games(spark.createDataFrame([_game("1", "a", 1704067200)], schemas.GAMES))
    assert db.summary().first()["total_games"] == 0
    assert db.reload().summary().first()["total_games"] == 1
    assert db.summary_dict()["usernames"] == ["a"]


def _seeded(spark, base, scratch_dir):
    store = GameStore(spark, f"{scratch_dir}/store")
    I.seed_games(store, T.stored_games(spark, base))
    store.save_fetch_log(T.fetch_log(spark, base))
    return store


def _ingest(spark, base, store, **kw):
    return I.ingest(store, T.player_archives(spark, base), T.archive_fetches(spark, base),
                    T.archive_games(spark, base), AS_OF, **kw)


def test_seed_has_one_row_per_id(spark, sf0001, scratch_dir):
    store = _seeded(spark, sf0001, scratch_dir)
    games = store.load_games()
    assert games.count() == games.select("game_id").distinct().count()


def test_repeat_run_changes_nothing_and_rereads_current_month(spark, sf0001, scratch_dir):
    store = _seeded(spark, sf0001, scratch_dir)
    first = _ingest(spark, sf0001, store)
    after_one = store.load_games().persist()
    log_one = store.load_fetch_log().persist()
    after_one.count(), log_one.count()
    failed_one = {(r["username"], r["year"], r["month"]) for r in first.report.collect() if r["status"] == "failed"}
    second = _ingest(spark, sf0001, store)
    pending_two = {(r["username"], r["year"], r["month"]) for r in second.report.collect()}
    # Only the current month and months that failed to land are read again.
    assert first.pending > 0
    for u, y, m in pending_two:
        assert (y, m) == (2025, 2) or (u, y, m) in failed_one
    assert store.load_games().exceptAll(after_one).count() == 0
    assert after_one.exceptAll(store.load_games()).count() == 0
    assert store.load_fetch_log().exceptAll(log_one).count() == 0


def test_crash_between_games_and_log_is_repaired(spark, sf0001, scratch_dir):
    once = _seeded(spark, sf0001, f"{scratch_dir}/a")
    _ingest(spark, sf0001, once)
    crashed = _seeded(spark, sf0001, f"{scratch_dir}/b")
    _ingest(spark, sf0001, crashed, write_log=False)
    assert crashed.load_fetch_log().exceptAll(T.fetch_log(spark, sf0001)).count() == 0
    _ingest(spark, sf0001, crashed)
    assert crashed.load_games().exceptAll(once.load_games()).count() == 0
    assert once.load_games().exceptAll(crashed.load_games()).count() == 0
    assert crashed.load_fetch_log().exceptAll(once.load_fetch_log()).count() == 0


def test_nothing_pending_writes_nothing(spark, scratch_dir):
    store = GameStore(spark, f"{scratch_dir}/store")
    empty_index = spark.createDataFrame([], schemas.PLAYER_ARCHIVES)
    empty = spark.createDataFrame([], schemas.ARCHIVE_FETCHES)
    run = I.ingest(store, empty_index, empty, spark.createDataFrame([], schemas.ARCHIVE_GAMES), AS_OF)
    assert run.pending == 0
    assert not os.path.exists(f"{scratch_dir}/store")


def test_later_landing_wins_within_a_batch(spark, scratch_dir):
    table = Table(spark, f"{scratch_dir}/games", schemas.GAMES, partitioned=True)
    t = dt.datetime(2024, 1, 2)
    rows = spark.createDataFrame([_game("7", "a", 1704067200, 1500), _game("7", "a", 1704067200, 1510)], schemas.GAMES)
    rows = rows.withColumn("landed_at", F.lit(t)).withColumn(
        "position", F.when(F.col("my_rating") == 1510, 3).otherwise(1))
    I.upsert_rows(table, rows)
    assert [r["my_rating"] for r in table.read().collect()] == [1510]
    # Idempotent: merging the same rows again changes nothing.
    I.upsert_rows(table, rows)
    assert [r["my_rating"] for r in table.read().collect()] == [1510]


def test_ingest_replay_marks_every_row_first_run(spark, sf0001):
    rows = jobs.ingest_replay(spark, sf0001).collect()
    assert rows and {r["last_changed_run"] for r in rows} == {1}


def test_player_key_option_keeps_both_sides(spark, scratch_dir):
    table = Table(spark, f"{scratch_dir}/games", schemas.GAMES, partitioned=True)
    rows = spark.createDataFrame([_game("9", "a", 1704067200), _game("9", "b", 1704067200)], schemas.GAMES)
    rows = rows.withColumn("landed_at", F.lit(dt.datetime(2024, 1, 2))).withColumn("position", F.lit(0))
    I.upsert_rows(table, rows, key=("username", "game_id"))
    assert table.read().count() == 2


def test_date_search_reads_only_matching_months(spark, sf001, scratch_dir):
    store = GameStore(spark, f"{scratch_dir}/store")
    store.save_games(T.stored_games(spark, sf001))
    db = GameDB(store)
    pruned = db.games(start_date="2024-02-01", end_date="2024-02-29")
    full = R.search_games(T.stored_games(spark, sf001), start_date="2024-02-01", end_date="2024-02-29")
    assert normalize_rows(pruned.collect()) == normalize_rows(full.collect())
    files = pruned.inputFiles()
    assert files and all("end_month=2024-02" in f for f in files)
    # Bounds that only share a prefix with month names still prune safely.
    assert normalize_rows(db.games(end_date="2024").collect()) == normalize_rows(
        R.search_games(T.stored_games(spark, sf001), end_date="2024").collect())


def test_rollback_restores_an_earlier_version(spark, scratch_dir):
    table = Table(spark, f"{scratch_dir}/games", schemas.GAMES, partitioned=True)
    table.overwrite(spark.createDataFrame([_game("1", "a", 1704067200)], schemas.GAMES))
    table.overwrite(spark.createDataFrame([_game("2", "a", 1706745600)], schemas.GAMES))
    assert [r["game_id"] for r in table.read().collect()] == ["2"]
    assert table.rollback(1) == 3
    assert [r["game_id"] for r in table.read().collect()] == ["1"]


def test_search_for_returning_ids_is_pushed_to_the_scan(spark, scratch_dir):
    table = Table(spark, f"{scratch_dir}/games", schemas.GAMES, partitioned=True)
    starts = {"1": 1704067200, "2": 1706745600, "3": 1709251200}
    rows = [_game(f"{m}{i:03d}", "a", t + i) for m, t in starts.items() for i in range(5)]
    table.overwrite(spark.createDataFrame(rows, schemas.GAMES))
    # Old ids coming back, and a game without a URL: ids in between and before are not searched.
    incoming = spark.createDataFrame(
        [_game("1002", "b", 1704067300), _game("3001", "b", 1709251300), _game("", "b", 1706745700)], schemas.GAMES)
    near = table.read().where(I._near_ids(incoming, ["game_id"]))
    assert sorted(r["game_id"] for r in near.collect()) == ["1002", "3001"]
    assert "PushedFilters: [Or(" in near._jdf.queryExecution().toString()
    assert table.read().where(I._near_ids(incoming, ["username"])).count() == 15
    touched = I.upsert_rows(table, _landed(incoming))
    assert touched == ["2024-01", "2024-02", "2024-03"] and table.read().count() == 16


def _landed(rows):
    return rows.withColumn("landed_at", F.current_timestamp()).withColumn("position", F.lit(0))


def test_games_without_a_usable_time_survive_merges(spark, scratch_dir):
    table = Table(spark, f"{scratch_dir}/games", schemas.GAMES, partitioned=True)
    table.overwrite(spark.createDataFrame([_game("1", "a", 1704067200)], schemas.GAMES))
    # Times in milliseconds lie beyond year 9999 and have no timestamp text.
    undated = lambda name: _landed(
        spark.createDataFrame([_game(name, "a", 1704067200)], schemas.GAMES)
        .withColumn("end_time", F.col("end_time") * 1000).withColumn("end_datetime", F.lit(None).cast("string")))
    assert I.upsert_rows(table, undated("2")) == ["undated"]
    assert I.upsert_rows(table, undated("3")) == ["undated"]
    assert sorted(r["game_id"] for r in table.read().collect()) == ["1", "2", "3"]


def test_a_merge_fails_if_another_write_came_in_between(spark, scratch_dir, monkeypatch):
    table = Table(spark, f"{scratch_dir}/games", schemas.GAMES, partitioned=True)
    table.overwrite(spark.createDataFrame([_game("1", "a", 1704067200)], schemas.GAMES))
    merge = I.keep_last

    def with_other_writer(*args):
        monkeypatch.setattr(I, "keep_last", merge)
        I.upsert_rows(table, _landed(spark.createDataFrame([_game("2", "b", 1704067300)], schemas.GAMES)))
        return merge(*args)

    monkeypatch.setattr(I, "keep_last", with_other_writer)
    incoming = _landed(spark.createDataFrame([_game("3", "c", 1704067400)], schemas.GAMES))
    with pytest.raises(RuntimeError, match="concurrent write"):
        I.upsert_rows(table, incoming)
    I.upsert_rows(table, incoming)
    assert sorted(r["game_id"] for r in table.read().collect()) == ["1", "2", "3"]


def test_month_logged_while_open_is_read_once_more(spark, scratch_dir):
    # Made-up landing: one player, January 2024, logged on Jan 20 while still open.
    as_of = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    indexes = spark.createDataFrame(
        [(1, "ann", dt.datetime(2024, 3, 1), ["https://example.test/p/ann/games/2024/01"])], schemas.PLAYER_ARCHIVES)
    fetches = spark.createDataFrame(
        [(10, "ann", 2024, 1, dt.datetime(2024, 2, 2), 200, 10, None)], schemas.ARCHIVE_FETCHES)

    def side(name, res):
        return (name, "1500", res, None)

    raw = spark.createDataFrame(
        [(10, 0, "ann", 2024, 1, "https://example.test/game/live/5", "1. e4 *", "", "", "rapid", "600", None, True,
          None, 1705000000, side("ann", "win"), side("bob", "resigned"), None),
         (10, 1, "ann", 2024, 1, "https://example.test/game/live/6", "1. d4 *", "", "", "rapid", "600", None, True,
          None, 1706000000, side("ann", "win"), side("cy", "resigned"), None)],
        schemas.ARCHIVE_GAMES)
    store = GameStore(spark, f"{scratch_dir}/store")
    store.save_fetch_log(spark.createDataFrame([("ann", 2024, 1, int(dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc).timestamp()))],
                                               schemas.FETCH_LOG))
    default = I.ingest(store, indexes, fetches, raw, as_of)
    assert default.pending == 0
    first = I.ingest(store, indexes, fetches, raw, as_of, closed_rule=True)
    assert first.pending == 1 and store.load_games().count() == 2
    again = I.ingest(store, indexes, fetches, raw, as_of, closed_rule=True)
    assert again.pending == 0


def test_failed_games_write_leaves_the_log_unchanged(spark, sf0001, scratch_dir, monkeypatch):
    store = _seeded(spark, sf0001, scratch_dir)
    log_before = store.load_fetch_log().collect()

    def fail(*args):
        raise OSError("disk full (made up for the test)")

    monkeypatch.setattr(Table, "replace_partitions", fail)
    with pytest.raises(OSError):
        _ingest(spark, sf0001, store)
    assert sorted(store.load_fetch_log().collect()) == sorted(log_before)
