"""Merges into the stored tables: the reference's storage cases, the
decisions on arrival order, and the laws that make batches and replays safe."""

from __future__ import annotations

from helpers import make_store, ts
from pyspark.sql import functions as F

from repolens.operators import merge
from repolens.schemas import STORE_SCHEMAS

PR_CAND = (
    "repo string, number long, title string, author string, created_at timestamp, "
    "merged_at timestamp, review_count long, run_id long, page int, position int"
)
COMMIT_CAND = "sha string, repo string, author string, committed_at timestamp, run_id long, page int, position int"
REVIEW_CAND = (
    "pr_number long, repo string, reviewer string, submitted_at timestamp, state string, "
    "run_id long, page int, position int"
)
WEEKLY_CAND = "week_ts long, repo string, additions long, deletions long, run_id long, position int"


def empty(spark, table):
    return spark.createDataFrame([], STORE_SCHEMAS[table])


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


T0 = ts("2026-01-01 00:00:00")


def test_pull_request_review_count_takes_the_latest_load(spark):
    first = spark.createDataFrame([("r", 1, "t", "a", T0, None, 1, 1, 1, 0)], PR_CAND)
    second = spark.createDataFrame([("r", 1, "t", "a", T0, None, 5, 2, 1, 0)], PR_CAND)
    once = merge.upsert_pull_requests(empty(spark, "pull_requests"), first)
    twice = merge.upsert_pull_requests(once, second)
    assert rows(twice.select("number", "review_count")) == [(1, 5)]


def test_pull_request_keeps_first_title_and_takes_latest_null_merge(spark):
    merged = ts("2026-01-02 00:00:00")
    cands = spark.createDataFrame(
        [("r", 1, "old", "a", T0, merged, 1, 1, 1, 0), ("r", 1, "new", "b", T0, None, 2, 2, 1, 0)],
        PR_CAND,
    )
    got = merge.upsert_pull_requests(empty(spark, "pull_requests"), cands)
    assert rows(got) == [(1, "r", "old", "b", T0, None, 2)]


def test_pull_request_arrival_order_beats_input_order(spark):
    late_first = spark.createDataFrame(
        [("r", 1, "later", "b", T0, None, 2, 9, 1, 0), ("r", 1, "earlier", "a", T0, None, 1, 3, 2, 5)],
        PR_CAND,
    )
    got = merge.upsert_pull_requests(empty(spark, "pull_requests"), late_first)
    assert rows(got.select("title", "author")) == [("earlier", "b")]


def test_commit_first_landing_wins_across_repositories(spark):
    a = spark.createDataFrame([("s1", "a", "x", T0, 1, 1, 0)], COMMIT_CAND)
    b = spark.createDataFrame([("s1", "b", "y", T0, 2, 1, 0)], COMMIT_CAND)
    once = merge.insert_new_commits(empty(spark, "commits"), a)
    assert rows(merge.insert_new_commits(once, b)) == [("s1", "a", "x", T0)]
    assert rows(merge.insert_new_commits(once, a)) == [("s1", "a", "x", T0)]
    both = merge.insert_new_commits(empty(spark, "commits"), b.unionByName(a))
    assert rows(both) == [("s1", "a", "x", T0)]


def test_reviews_append_and_deduplicate(spark):
    review = spark.createDataFrame(
        [(1, "r", "alice", T0, "APPROVED", 1, 1, 0), (1, "r", "alice", T0, "COMMENTED", 2, 1, 0)],
        REVIEW_CAND,
    )
    assert len(rows(merge.append_reviews(empty(spark, "reviews"), review))) == 2
    deduped = merge.append_reviews_deduplicated(empty(spark, "reviews"), review)
    assert rows(deduped) == [(1, "r", "alice", T0, "APPROVED")]
    again = merge.append_reviews_deduplicated(deduped, review)
    assert rows(again) == [(1, "r", "alice", T0, "APPROVED")]


def test_deduplication_treats_missing_times_as_equal(spark):
    pending = spark.createDataFrame(
        [(1, "r", "bob", None, "PENDING", 1, 1, 0), (1, "r", "bob", None, "PENDING", 2, 1, 0)],
        REVIEW_CAND,
    )
    once = merge.append_reviews_deduplicated(empty(spark, "reviews"), pending)
    assert len(rows(once)) == 1
    assert len(rows(merge.append_reviews_deduplicated(once, pending))) == 1


def test_weekly_stats_replace_instead_of_adding(spark):
    first = spark.createDataFrame(
        [(1700000000, "r", 100, 50, 1, 0), (1700604800, "r", 200, 80, 1, 1)], WEEKLY_CAND
    )
    second = spark.createDataFrame([(1700000000, "r", 999, 1, 2, 0)], WEEKLY_CAND)
    once = merge.upsert_weekly_stats(empty(spark, "weekly_code_stats"), first)
    twice = merge.upsert_weekly_stats(once, second)
    assert rows(twice, "week_ts") == [(1700000000, "r", 999, 1), (1700604800, "r", 200, 80)]


def test_batches_equal_their_concatenation(spark):
    cands = spark.createDataFrame(
        [("r", n, f"t{n}-{run}", f"a{run}", T0, None, run, run, 1, n) for run in (1, 2, 3) for n in (1, 2, 3) if (n + run) % 2 or run == 1],
        PR_CAND,
    )
    all_at_once = merge.upsert_pull_requests(empty(spark, "pull_requests"), cands)
    stepwise = empty(spark, "pull_requests")
    for run in (1, 2, 3):
        stepwise = merge.upsert_pull_requests(stepwise, cands.where(F.col("run_id") == run))
    assert rows(all_at_once, "number") == rows(stepwise, "number")


def test_stored_rows_sort_before_all_candidates(spark):
    store = make_store(spark, prs=[(1, "r", "legacy title", "", T0, None, 7)])
    cands = spark.createDataFrame([("r", 1, "run title", "bob", T0, None, 2, 1, 1, 0)], PR_CAND)
    got = merge.upsert_pull_requests(store.pull_requests, cands)
    assert rows(got) == [(1, "r", "legacy title", "bob", T0, None, 2)]
