"""Every job that SQL can state is compared, row for row as a multiset, with
its DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import Row

from repolens.plans import duckdb_sql, jobs

TABLES = (
    "collection_runs",
    "pr_records",
    "review_records",
    "commit_records",
    "code_frequency_responses",
    "legacy_pull_requests",
    "legacy_reviews",
)


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    duckdb = pytest.importorskip("duckdb")
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERIES))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    got = sorted(repr(_norm(r)) for r in df.collect())
    rel = con.sql(duckdb_sql.QUERIES[name])
    want = sorted(repr(_norm(r)) for r in rel.fetchall())
    assert df.columns == rel.columns
    assert got == want
