"""A lasting store grows by what each batch brings, in any order, and leaves stored files alone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from repolens.operators.states import combine_parts, EVERY_REVIEW
from repolens.plans import ingest, jobs
from repolens.sources.lasting_store import LastingStore
from repolens.streaming import refresh
from test_ingest import small_landing

TABLES = ("pull_requests", "commits", "reviews", "weekly_code_stats")


def rows_of(store) -> dict[str, list]:
    return {name: sorted(map(repr, table.collect())) for name, table in store.tables().items()}


def files_under(folder: str) -> dict[str, float]:
    return {p: os.stat(p).st_mtime_ns for p in (os.path.join(d, f) for d, _, names in os.walk(folder) for f in names)}


def test_runs_in_any_order_make_the_backfilled_store(spark, scratch):
    manifest, records = small_landing(spark)
    expected = rows_of(ingest.build_store(records, manifest, dedupe_reviews=True))
    for order in ((3, 1, 2), (2, 3, 1)):
        root = f"{scratch}/{order[0]}"
        for r in order:
            refresh.apply_new_runs(LastingStore(spark, root), manifest.where(F.col("run_id") == r), records)
        store = LastingStore(spark, root)
        assert rows_of(store.read()) == expected
        # All runs are known by now: nothing is applied and nothing is written.
        before = files_under(root)
        assert refresh.apply_new_runs(store, manifest, records).count() == 0
        assert files_under(root) == before


def test_a_small_run_leaves_the_files_of_a_large_store_untouched(spark, scratch, data_dir):
    from repolens.sources.records import Landing

    landing = Landing(spark, f"{data_dir}/sf0.001")
    records = ingest.LandedRecords.of(landing)
    newest = landing.runs.agg(F.max("run_id")).first()[0]
    store = LastingStore(spark, f"{scratch}/store", every_review=True)
    ingest.collect_into(store, records, landing.runs.where(F.col("run_id") < newest))
    before = files_under(f"{scratch}/store/segment-000000001")
    ingest.collect_run(landing, newest, store)
    assert len(store.segments()) == 2 and before
    assert files_under(f"{scratch}/store/segment-000000001") == before
    assert rows_of(store.read()) == rows_of(ingest.build_store(records, landing.runs))


def test_an_older_store_comes_before_all_runs(spark, scratch):
    manifest, records = small_landing(spark)
    current = ingest.build_store(records, manifest.where("run_id = 3"), dedupe_reviews=True)
    rest = manifest.where("run_id < 3")
    expected = ingest.build_store(records, rest, dedupe_reviews=True, current=current)
    store = LastingStore(spark, f"{scratch}/store")
    ingest.collect_into(store, records, rest)
    store.add(current.tables(), manifest.limit(0))
    assert rows_of(store.read()) == rows_of(expected)


def test_plain_appends_keep_every_row(spark):
    reviews = spark.createDataFrame([(1, "r")] * 2, "pr_number long, repo string")
    assert combine_parts([reviews, reviews], EVERY_REVIEW["reviews"]).count() == 4


def test_scheduled_calls_apply_each_run_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.refresh_lasting_store(spark, folder, f"{scratch}/store").collect()
    assert [(r["call"], r["table"]) for r in rows] == [(c, t) for c in (1, 2, 3) for t in TABLES]
    applied = {r["call"]: r["runs_applied"] for r in rows}
    assert applied[1] + applied[2] == spark.read.parquet(f"{folder}/collection_runs.parquet").count() and applied[3] == 0
    counts = {r["table"]: r["rows"] for r in jobs.incremental_refresh(spark, folder).collect()}
    assert {r["table"]: r["rows"] for r in rows if r["call"] == 3} == counts == {r["table"]: r["rows"] for r in rows if r["call"] == 2}
