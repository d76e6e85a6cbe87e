"""Every query with reference SQL returns the same rows as DuckDB on that SQL."""

from __future__ import annotations

import pytest

from gamelake import jobs
from gamelake.oracle import ORACLE_SQL

from compare import duckdb_rows, normalize_rows, spark_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, name, folder, request):
    base = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, base)
    got = spark_rows(df)
    want = duckdb_rows(base, ORACLE_SQL[name])
    assert normalize_rows(got) == normalize_rows(want)
