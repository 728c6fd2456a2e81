"""The set-based merges against a brute-force fold: rows applied one at a
time in arrival order, exactly as a row-at-a-time store would. Inputs are
random small candidate sets with repeated keys, nulls and shuffled order."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repolens.operators import merge
from test_merge import COMMIT_CAND, PR_CAND, REVIEW_CAND, WEEKLY_CAND

T0 = datetime(2026, 1, 1)
SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

seqs = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 2), st.integers(0, 3)), min_size=1, max_size=14, unique=True
)
maybe_time = st.one_of(st.none(), st.integers(0, 400).map(lambda h: T0 + timedelta(hours=h)))


def same(df, expected):
    got = sorted(map(repr, (tuple(r) for r in df.collect())))
    return got == sorted(map(repr, expected))


@SETTINGS
@given(data=st.data(), seq=seqs)
def test_pull_request_upsert_equals_a_fold(spark, data, seq):
    rows = [
        (
            data.draw(st.sampled_from(["a", "b"])),
            data.draw(st.integers(1, 3)),
            data.draw(st.sampled_from(["t1", "t2", ""])),
            data.draw(st.sampled_from(["x", "y", ""])),
            T0 + timedelta(hours=data.draw(st.integers(0, 5))),
            data.draw(maybe_time),
            data.draw(st.integers(0, 4)),
            r, p, q,
        )
        for r, p, q in seq
    ]
    store = {}
    for row in sorted(rows, key=lambda x: x[7:]):
        key = (row[0], row[1])
        first = store.get(key, row)
        store[key] = (row[1], row[0], first[2], row[3], first[4], row[5], row[6])
    cands = spark.createDataFrame(rows, PR_CAND)
    assert same(merge.upsert_pull_requests(None, cands), store.values())
    split = data.draw(st.integers(1, 4))
    stepwise = merge.upsert_pull_requests(None, cands.where(F.col("run_id") <= split))
    stepwise = merge.upsert_pull_requests(stepwise, cands.where(F.col("run_id") > split))
    assert same(stepwise, store.values())


@SETTINGS
@given(data=st.data(), seq=seqs)
def test_commit_insert_equals_a_fold(spark, data, seq):
    rows = [
        (data.draw(st.sampled_from(["s1", "s2", "s3"])), data.draw(st.sampled_from(["a", "b"])),
         data.draw(st.sampled_from(["Ana", "ana", "Ana "])), T0 + timedelta(hours=data.draw(st.integers(0, 9))),
         r, p, q)
        for r, p, q in seq
    ]
    store = {}
    for row in sorted(rows, key=lambda x: x[4:]):
        store.setdefault(row[0], row[:4])
    cands = spark.createDataFrame(rows, COMMIT_CAND)
    assert same(merge.insert_new_commits(None, cands), store.values())
    split = data.draw(st.integers(1, 4))
    stepwise = merge.insert_new_commits(None, cands.where(F.col("run_id") <= split))
    stepwise = merge.insert_new_commits(stepwise, cands.where(F.col("run_id") > split))
    assert same(stepwise, store.values())


@SETTINGS
@given(data=st.data(), seq=seqs)
def test_weekly_upsert_equals_a_fold(spark, data, seq):
    rows = [
        (data.draw(st.sampled_from([100, 200])), data.draw(st.sampled_from(["a", "b"])),
         data.draw(st.integers(0, 9)), data.draw(st.integers(0, 9)), r, p * 4 + q)
        for r, p, q in seq
    ]
    store = {}
    for row in sorted(rows, key=lambda x: x[4:]):
        store[(row[1], row[0])] = row[:4]
    cands = spark.createDataFrame(rows, WEEKLY_CAND)
    assert same(merge.upsert_weekly_stats(None, cands), store.values())
    split = data.draw(st.integers(1, 4))
    stepwise = merge.upsert_weekly_stats(None, cands.where(F.col("run_id") <= split))
    stepwise = merge.upsert_weekly_stats(stepwise, cands.where(F.col("run_id") > split))
    assert same(stepwise, store.values())


@SETTINGS
@given(data=st.data(), seq=seqs)
def test_review_dedupe_equals_a_fold(spark, data, seq):
    rows = [
        (data.draw(st.integers(1, 2)), "r", data.draw(st.sampled_from(["bob", "carol"])),
         data.draw(st.sampled_from([None, T0, T0 + timedelta(hours=1)])),
         data.draw(st.sampled_from(["APPROVED", "PENDING", ""])), r, p, q)
        for r, p, q in seq
    ]
    store = {}
    for row in sorted(rows, key=lambda x: (x[5], x[0], x[6], x[7])):
        store.setdefault((row[1], row[0], row[2], row[3]), (row[1], row[0], row[2], row[3], row[4]))
    cands = spark.createDataFrame(rows, REVIEW_CAND)
    cols = ["repo", "pr_number", "reviewer", "submitted_at", "state"]
    assert same(merge.append_reviews_deduplicated(None, cands).select(*cols), store.values())
    split = data.draw(st.integers(1, 4))
    stepwise = merge.append_reviews_deduplicated(None, cands.where(F.col("run_id") <= split))
    stepwise = merge.append_reviews_deduplicated(stepwise, cands.where(F.col("run_id") > split))
    assert same(stepwise.select(*cols), store.values())
