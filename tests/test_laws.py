"""Laws the jobs must keep on the sample landing: sums that must agree
between reports, and results that must not depend on how input is split."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from repolens.plans import ingest, jobs
from repolens.sources.records import Landing


@pytest.fixture(scope="module")
def folder(data_dir):
    path = os.path.join(data_dir, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def total(df, col="count"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_heatmaps_and_buckets_sum_to_their_tables(spark, folder):
    commits = jobs.insert_new_commits(spark, folder).count()
    assert total(jobs.commit_heatmap(spark, folder)) == commits
    assert total(jobs.commit_heatmap_in_zone(spark, folder)) == commits
    assert total(jobs.dashboard_heatmap(spark, folder)) == commits
    assert total(jobs.weekly_commits(spark, folder)) == commits
    merged = jobs.pr_lead_times(spark, folder).count()
    assert total(jobs.lead_time_distribution(spark, folder)) == merged


def test_per_repository_figures_add_up(spark, folder):
    totals = jobs.activity_totals(spark, folder).first()
    by_repo = jobs.summary_by_repo(spark, folder)
    assert total(by_repo, "pr_count") == totals["pr_count"]
    assert total(by_repo, "commit_count") == totals["commit_count"]
    weekly = {r["week"]: r["count"] for r in jobs.weekly_commits(spark, folder).collect()}
    summed = jobs.weekly_commits_by_repo(spark, folder).groupBy("week").agg(F.sum("count").alias("n"))
    assert {r["week"]: r["n"] for r in summed.collect()} == weekly
    buckets = {r["bucket"]: r["count"] for r in jobs.lead_time_distribution(spark, folder).collect()}
    summed = jobs.lead_time_distribution_by_repo(spark, folder).groupBy("bucket").agg(F.sum("count").alias("n"))
    assert {r["bucket"]: r["n"] for r in summed.collect()} == buckets


def test_refreshed_counts_never_exceed_plain_counts(spark, folder):
    plain = {r["reviewer"]: r["count"] for r in jobs.reviewer_activity(spark, folder).collect()}
    refreshed = {r["reviewer"]: r["count"] for r in jobs.reviewer_activity_refreshed(spark, folder).collect()}
    assert set(refreshed) == set(plain)
    assert all(refreshed[k] <= plain[k] for k in plain)
    ranks = [r["rank"] for r in jobs.reviewer_activity(spark, folder).collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_qualified_store_splits_only_keyed_tables(spark, folder):
    bare = {r["table"]: r["rows"] for r in jobs.backfill_store(spark, folder).collect()}
    qualified = {r["table"]: r["rows"] for r in jobs.backfill_store_qualified(spark, folder).collect()}
    assert qualified["pull_requests"] >= bare["pull_requests"]
    assert qualified["weekly_code_stats"] >= bare["weekly_code_stats"]
    assert qualified["commits"] == bare["commits"]
    assert qualified["reviews"] == bare["reviews"]


def test_repartitioned_and_shuffled_input_gives_the_same_store(spark, folder):
    landing = Landing(spark, folder)
    records = ingest.LandedRecords.of(landing)
    shuffled = ingest.LandedRecords(
        *[
            t.repartition(5).orderBy(F.rand(seed=11))
            for t in (
                records.pr_records,
                records.review_records,
                records.commit_records,
                records.code_frequency_responses,
            )
        ]
    )
    a = ingest.build_store(records, landing.runs)
    b = ingest.build_store(shuffled, landing.runs.repartition(3))
    for name in ("pull_requests", "commits", "reviews", "weekly_code_stats"):
        x, y = getattr(a, name), getattr(b, name)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name


def test_turnaround_overall_is_the_unweighted_mean(spark, folder):
    by_repo = [r["avg_hours"] for r in jobs.review_turnaround_by_repo(spark, folder).collect()]
    overall = jobs.review_turnaround_overall(spark, folder).first()["avg_hours"]

    expected = math.floor(sum(round(v * 10) for v in by_repo) / len(by_repo) + 0.5) / 10 if by_repo else 0.0
    assert overall == expected


def test_pre_aggregated_first_review_equals_the_row_form(spark, folder):
    from repolens.operators import joins

    store = ingest.build_store(ingest.LandedRecords.of(Landing(spark, folder)), Landing(spark, folder).runs)
    rows = joins.first_review_per_pr(joins.eligible_reviews(store.reviews, store.pull_requests))
    fast = joins.first_eligible_reviews(store.reviews, store.pull_requests)
    assert rows.count() > 0
    assert rows.exceptAll(fast).count() == 0 and fast.exceptAll(rows).count() == 0
