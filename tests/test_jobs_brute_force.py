"""Every job runs on the odd tables; queries without SQL match plain Python."""

from __future__ import annotations

import datetime as dt
import inspect
import zoneinfo
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gamelake import jobs

JOB_NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]
)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_runs_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    rows = df.collect()
    assert df.columns and len(set(df.columns)) == len(df.columns)
    assert all(len(r) == len(df.columns) for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_local_hour_matches_python(spark, folder, request):
    base = request.getfixturevalue(folder)
    games = pq.read_table(f"{base}/stored_games.parquet", columns=["username", "end_time", "result"]).to_pylist()
    profiles = pq.read_table(f"{base}/player_profiles.parquet", columns=["player_id", "username", "time_zone"]).to_pylist()
    zones = zoneinfo.available_timezones()
    best = {}
    for p in profiles:
        key = p["username"].lower()
        if key not in best or p["player_id"] > best[key]["player_id"]:
            best[key] = p
    n, w = Counter(), Counter()
    for g in games:
        p = best.get(g["username"].lower())
        if p is None or p["time_zone"] not in zones:
            continue
        hour = dt.datetime.fromtimestamp(g["end_time"], zoneinfo.ZoneInfo(p["time_zone"])).hour
        n[hour] += 1
        w[hour] += g["result"] == "win"
    got = {r["local_hour"]: (r["n_games"], r["wins"]) for r in jobs.performance_by_local_hour(spark, base).collect()}
    assert got == {h: (n[h], w[h]) for h in n}
