"""Streams over landed files: split into triggers and restarted, they must
end where one batch over everything ends."""

from __future__ import annotations

from pyspark.sql import functions as F

from repolens.operators.metrics import weekly_commits
from repolens.plans import ingest
from repolens.streaming import commits as commit_stream
from repolens.streaming import refresh
from test_ingest import small_landing


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_in_many_triggers_with_a_restart_equals_the_backfill(spark, scratch):
    manifest, records = small_landing(spark)
    for r in (1, 2, 3):
        manifest.where(F.col("run_id") == r).coalesce(1).write.parquet(f"{scratch}/manifest/part-{r}")
    manifest_files = f"{scratch}/manifest/*"
    args = (manifest_files, records, f"{scratch}/store", f"{scratch}/checkpoint")
    query = refresh.start_refresh(spark, *args, max_files_per_trigger=1)
    query.awaitTermination()
    first_store = refresh.refreshed_store(spark, f"{scratch}/store")
    # A restart finds nothing new and leaves the store as it was.
    refresh.run_refresh(spark, *args, max_files_per_trigger=1)
    final = refresh.refreshed_store(spark, f"{scratch}/store")
    expected = ingest.build_store(records, manifest, dedupe_reviews=True)
    for name in ("pull_requests", "commits", "reviews", "weekly_code_stats"):
        assert same(getattr(final, name), getattr(expected, name)), name
        assert same(getattr(final, name), getattr(first_store, name)), name


def test_commit_stream_in_many_triggers_equals_first_landing(spark, scratch):
    manifest, records = small_landing(spark)
    # The later run arrives first: arrival order, not stream order, decides.
    for i, r in enumerate((2, 3, 1)):
        records.commit_records.where(F.col("run_id") == r).coalesce(1).write.parquet(
            f"{scratch}/commits/part-{i}"
        )
    args = (f"{scratch}/commits/*", f"{scratch}/state", f"{scratch}/checkpoint")
    commit_stream.run_commit_stream(spark, *args, max_files_per_trigger=1)
    commit_stream.run_commit_stream(spark, *args, max_files_per_trigger=1)
    got = commit_stream.streamed_commits(spark, f"{scratch}/state")
    expected = ingest.build_store(records, manifest).commits
    assert same(got, expected)
    assert same(
        commit_stream.streamed_weekly_commits(spark, f"{scratch}/state"), weekly_commits(expected)
    )


def test_refresh_gives_the_same_store_in_any_order_of_runs(spark, scratch):
    manifest, records = small_landing(spark)
    expected = ingest.build_store(records, manifest, dedupe_reviews=True)
    args = (f"{scratch}/manifest/*", records, f"{scratch}/store", f"{scratch}/checkpoint")
    for r in (2, 1, 3):
        manifest.where(F.col("run_id") == r).coalesce(1).write.parquet(f"{scratch}/manifest/part-{r}")
        refresh.run_refresh(spark, *args)
    final = refresh.refreshed_store(spark, f"{scratch}/store")
    for name in ("pull_requests", "commits", "reviews", "weekly_code_stats"):
        assert same(getattr(final, name), getattr(expected, name)), name


def test_stream_jobs_read_tables_of_several_part_files_and_keep_their_store(spark, scratch):
    from repolens.plans import jobs

    manifest, records = small_landing(spark)
    tables = {"collection_runs": manifest} | {
        name: getattr(records, name)
        for name in ("pr_records", "review_records", "commit_records", "code_frequency_responses")
    }
    for name, table in tables.items():
        table.repartition(3).write.parquet(f"{scratch}/landing/{name}.parquet")
    expected = ingest.build_store(records, manifest).commits
    for _ in range(2):  # the second call finds nothing new
        got = jobs.stream_commits(spark, f"{scratch}/landing", f"{scratch}/work")
        assert same(got, expected) and got.count() > 0
    counts = jobs.incremental_refresh(spark, f"{scratch}/landing", f"{scratch}/refresh")
    assert {r["table_name"] if "table_name" in counts.columns else r[0]: r[1] for r in counts.collect()}["commits"] == expected.count()
