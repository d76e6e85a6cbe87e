"""Physical plans: filters reach the scan, unread columns are pruned, merges
pre-limit before the shuffle and no game row is evaluated in Python."""

from __future__ import annotations

import contextlib
import io

from gamelake import jobs
from gamelake.operators import landings as L
from gamelake.sources import tables as T


def _plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_search_pushes_filters_and_prunes_pgn(spark, sf001):
    plan = _plan(jobs.games_filtered(spark, sf001))
    assert "EqualTo(username,queenside_castler)" in plan and "EqualTo(result,win)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("pgn" not in line for line in scan)


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.performance_by_hour(spark, sf001))
    assert "ReadSchema: struct<result:string,hour_of_day:tinyint>" in plan
    assert "partial_count" in _plan(jobs.performance_by_hour(spark, sf001), "extended")


def test_keep_last_prelimits_before_shuffle(spark, sf001):
    games = L.latest_copies(L.valid_landed_games(T.archive_games(spark, sf001), T.archive_fetches(spark, sf001)))
    plan = _plan(games, "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_flatten_and_reports_stay_in_the_jvm(spark, sf001):
    for name in ("flatten_games", "summary", "longest_win_streaks", "store_reconciliation"):
        plan = _plan(getattr(jobs, name)(spark, sf001), "simple")
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_month_partitioned_archives_are_pruned_at_runtime(spark, sf0001, scratch_dir):
    from gamelake import schemas

    T.archive_games(spark, sf0001).write.partitionBy("year", "month").parquet(f"{scratch_dir}/ag")
    games = spark.read.schema(schemas.ARCHIVE_GAMES).parquet(f"{scratch_dir}/ag")
    fetches = T.archive_fetches(spark, sf0001).where("year = 2024")
    plan = _plan(L.landed_rows(games, fetches), "simple")
    assert "dynamicpruningexpression" in plan
