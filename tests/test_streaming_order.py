"""Streams give the batch answer whatever the arrival order and chunking.

The landed rows are split into several files, fed one file per micro-batch
in a shuffled order, and the run is stopped and resumed half way.
"""

from __future__ import annotations

import os
import random
import re
import shutil

import pytest
from pyspark.sql import functions as F

from gamelake import jobs
from gamelake.oracle import ORACLE_SQL
from gamelake.sources import tables as T
from gamelake.streaming import pipelines as S

from compare import duckdb_rows, normalize_rows, spark_rows


def _chunks(spark, base, scratch_dir, n=4, seed=9):
    raw = T.archive_games(spark, base).withColumn("_chunk", F.pmod(F.xxhash64("fetch_id", "position"), F.lit(n)))
    parts = []
    for i in range(n):
        d = os.path.join(scratch_dir, f"chunk{i}")
        raw.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(d)
        parts.append(next(os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")))
    random.Random(seed).shuffle(parts)
    return parts


def _feed(parts, src, upto):
    for i, p in enumerate(parts[:upto]):
        target = os.path.join(src, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copy(p, target)


def test_daily_counts_any_order(spark, sf001, scratch_dir):
    parts = _chunks(spark, sf001, scratch_dir)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for upto in (2, len(parts)):
        _feed(parts, src, upto)
        S.start_daily_counts(spark, src, out, ckpt).awaitTermination()
        # Compact after the first run: the second run's batches add to it.
        if upto == 2:
            S.compact_daily_counts(spark, out)
    assert any(n.startswith("compact=") for n in os.listdir(out))
    got = [tuple(r) for r in S.read_daily_counts(spark, out).collect()]
    want = duckdb_rows(sf001, ORACLE_SQL["streaming_daily_counts"])
    assert normalize_rows(got) == normalize_rows(want)


def test_daily_counts_compact_as_they_stream(spark, sf001, scratch_dir):
    parts = _chunks(spark, sf001, scratch_dir, seed=7)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _feed(parts, src, len(parts))
    # A snapshot folder left without its success marker, as by a crash.
    os.makedirs(os.path.join(out, "compact=1"))
    S.start_daily_counts(spark, src, out, ckpt, compact_every=2).awaitTermination()
    names = os.listdir(out)
    committed = [n for n in names if n.startswith("compact=") and os.path.exists(os.path.join(out, n, "_SUCCESS"))]
    assert any(n.startswith("compact=1_") for n in committed)
    assert len(committed) == len(parts) // 2
    got = [tuple(r) for r in S.read_daily_counts(spark, out).collect()]
    want = duckdb_rows(sf001, ORACLE_SQL["streaming_daily_counts"])
    assert normalize_rows(got) == normalize_rows(want)


def test_stream_ingest_any_order(spark, sf001, scratch_dir):
    parts = _chunks(spark, sf001, scratch_dir, seed=4)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    table, ckpt = os.path.join(scratch_dir, "games"), os.path.join(scratch_dir, "ckpt")
    fetches = T.archive_fetches(spark, sf001)
    for upto in (1, len(parts)):
        _feed(parts, src, upto)
        S.start_ingest(spark, src, fetches, table, ckpt).awaitTermination()
    got = [tuple(r) for r in S.read_stream_games(spark, table).select("game_id", "username", "end_time").collect()]
    want = [tuple(r) for r in jobs.full_reload(spark, sf001).select("game_id", "username", "end_time").collect()]
    assert normalize_rows(got) == normalize_rows(want)


def test_games_wait_for_their_landing(spark, sf0001, scratch_dir):
    parts = _chunks(spark, sf0001, scratch_dir, seed=11)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    table, ckpt = os.path.join(scratch_dir, "games"), os.path.join(scratch_dir, "ckpt")
    fetches = T.archive_fetches(spark, sf0001)
    third = fetches.where("fetch_id % 3 = 0")
    _feed(parts, src, len(parts))
    # No landing is recorded at first, then some, then all; no file of games is new after the first run.
    for known in (fetches.limit(0), third, fetches):
        S.start_ingest(spark, src, known, table, ckpt, files_per_batch=2).awaitTermination()
    got = [tuple(r) for r in S.read_stream_games(spark, table).select("game_id", "username", "end_time").collect()]
    want = [tuple(r) for r in jobs.full_reload(spark, sf0001).select("game_id", "username", "end_time").collect()]
    assert normalize_rows(got) == normalize_rows(want)


@pytest.mark.parametrize("name", ["streaming_ingest", "streaming_daily_counts", "streaming_hourly_performance"])
def test_small_files_share_a_batch(spark, sf0001, scratch_dir, name):
    T.archive_fetches(spark, sf0001).write.parquet(f"{scratch_dir}/archive_fetches.parquet")
    for table in ("archive_games", "stored_games"):
        T.read(spark, sf0001, table).repartition(6).write.parquet(f"{scratch_dir}/{table}.parquet")
    got = getattr(jobs, name)(spark, scratch_dir)
    folder = re.match(rf"file:/*(/.*/{name}-[^/]+)/", got.inputFiles()[0])[1]
    commits = f"{folder}/checkpoint/commits"
    assert [n for n in os.listdir(commits) if n.isdigit()] == ["0"]
    want = getattr(jobs, name)(spark, sf0001)
    assert normalize_rows(spark_rows(got)) == normalize_rows(spark_rows(want))
