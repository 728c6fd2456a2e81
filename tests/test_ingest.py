"""Collection from landed records: normalizing, lookback, review counts and
the store, on small made-up landings with the dirt real landings carry."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from repolens.operators.lookback import lookback_pull_requests
from repolens.operators.normalize import (
    normalize_code_frequency,
    normalize_commits,
    normalize_pull_requests,
    normalize_reviews,
)
from repolens.plans import ingest
from repolens.schemas import (
    CODE_FREQUENCY_RESPONSES,
    COLLECTION_RUNS,
    COMMIT_RECORDS,
    PR_RECORDS,
    REVIEW_RECORDS,
)
from repolens.sources.store import read_store, table_row_counts, write_store

UTC = timezone.utc
AS_OF = datetime(2026, 3, 1, 12, 0, 0, 500000, tzinfo=UTC)  # cut-off with 30 days: 2026-01-30 12:00:00


def runs(spark, *rows):
    return spark.createDataFrame(list(rows), COLLECTION_RUNS)


def run(run_id, org="o", repo="r", days=30):
    return (run_id, org, repo, AS_OF, days, AS_OF)


def pr(run_id, page, position, number, created, merged=None, login="alice", org="o", repo="r", title="t"):
    user = None if login is None else (login,)
    return (org, repo, run_id, page, position, number, title, user, "open", created, merged)


def review(run_id, pr_number, page, position, rid, login="bob", submitted="2026-02-01T00:00:00Z", state="APPROVED", org="o", repo="r"):
    user = None if login is None else (login,)
    return (org, repo, run_id, pr_number, page, position, rid, user, submitted, state)


def commit(run_id, page, position, sha, name="Ana", date="2026-02-01T00:00:00Z", org="o", repo="r"):
    author = None if name is None and date is None else (name, date)
    return (org, repo, run_id, page, position, sha, (author, (name, date), "msg\nline"))


def test_pull_request_normalizing_defaults_and_drops(spark):
    records = spark.createDataFrame(
        [
            pr(1, 1, 0, 1, "2026-02-01T00:00:00Z", login=None),
            pr(1, 1, 1, 2, None),
            pr(1, 1, 2, 3, "2026-02-01T00:00:00+05:30", merged="garbage"),  # made-up broken time
        ],
        PR_RECORDS,
    )
    got = normalize_pull_requests(records).orderBy("number").collect()
    assert [(r["number"], r["author"]) for r in got] == [(1, ""), (3, "alice")]
    assert got[1]["merged_at"] is None
    assert got[1]["created_at"] == datetime(2026, 1, 31, 18, 30)


def test_review_and_commit_normalizing(spark):
    reviews = spark.createDataFrame(
        [review(1, 5, 1, 0, 10, login=None, submitted=None, state=None)], REVIEW_RECORDS
    )
    got = normalize_reviews(reviews).first()
    assert (got["reviewer"], got["submitted_at"], got["state"]) == ("unknown", None, "")
    commits = spark.createDataFrame(
        [
            commit(1, 1, 0, "a"),
            commit(1, 1, 1, "b", name=None),
            commit(1, 1, 2, "c", date="not-a-date"),
            commit(1, 1, 3, "d", name=None, date=None),
        ],
        COMMIT_RECORDS,
    )
    assert [r["sha"] for r in normalize_commits(commits).collect()] == ["a"]


def test_lookback_keeps_the_cut_off_and_drops_a_second_earlier(spark):
    records = spark.createDataFrame(
        [pr(1, 1, 0, 1, "2026-01-30T12:00:00Z"), pr(1, 1, 1, 2, "2026-01-30T11:59:59Z")], PR_RECORDS
    )
    kept = lookback_pull_requests(normalize_pull_requests(records), runs(spark, run(1)))
    assert [r["number"] for r in kept.collect()] == [1]


def test_code_frequency_takes_the_first_usable_attempt(spark):
    responses = spark.createDataFrame(
        [
            ("o", "r", 1, 1, 202, None),
            ("o", "r", 1, 2, 200, [[1700000000, 5, -3], [1700604800, 0, 0]]),
            ("o", "r", 1, 3, 200, [[1700000000, 9, -9]]),
            ("o", "r", 2, 1, 200, []),
        ],
        CODE_FREQUENCY_RESPONSES,
    )
    got = [tuple(r) for r in normalize_code_frequency(responses).orderBy("position").collect()]
    assert got == [(1, 0, "r", 1700000000, 5, 3), (1, 1, "r", 1700604800, 0, 0)]


def small_landing(spark):
    manifest = runs(spark, run(1), run(2), run(3, org="p"))
    prs = spark.createDataFrame(
        [
            pr(1, 1, 0, 1, "2026-02-01T00:00:00Z", title="first"),
            pr(1, 1, 0, 1, "2026-02-01T00:00:00Z", title="first"),  # page landed twice
            pr(1, 1, 1, 2, "2026-01-01T00:00:00Z"),  # before the cut-off
            pr(2, 1, 0, 1, "2026-02-01T00:00:00Z", merged="2026-02-02T00:00:00Z", title="edited", login="carol"),
            pr(3, 1, 0, 1, "2026-02-05T00:00:00Z", org="p", title="other org"),
        ],
        PR_RECORDS,
    )
    reviews = spark.createDataFrame(
        [
            review(1, 1, 1, 0, 100),
            review(1, 1, 1, 0, 100),  # page landed twice
            review(1, 1, 1, 1, 101, login="ci[bot]"),
            review(1, 2, 1, 0, 102),  # PR outside the window
            review(2, 1, 1, 0, 100),
        ],
        REVIEW_RECORDS,
    )
    commits = spark.createDataFrame(
        [commit(1, 1, 0, "s1"), commit(2, 1, 0, "s1", name="Later"), commit(2, 1, 1, "s2"),
         commit(3, 1, 0, "s3", org="p")],
        COMMIT_RECORDS,
    )
    responses = spark.createDataFrame(
        [("o", "r", 1, 1, 200, [[100, 1, -1]]), ("o", "r", 2, 1, 200, [[100, 2, -2], [200, 3, -3]]),
         ("p", "r", 3, 1, 200, [[100, 7, -7]])],
        CODE_FREQUENCY_RESPONSES,
    )
    return manifest, ingest.LandedRecords(prs, reviews, commits, responses)


def test_store_from_a_small_landing(spark):
    manifest, records = small_landing(spark)
    store = ingest.build_store(records, manifest)
    prs = [tuple(r) for r in store.pull_requests.orderBy("number").collect()]
    assert prs == [(1, "r", "first", "alice", datetime(2026, 2, 1), None, 0)]
    commits = sorted((r["sha"], r["author"]) for r in store.commits.collect())
    assert commits == [("s1", "Ana"), ("s2", "Ana"), ("s3", "Ana")]
    assert store.reviews.count() == 3
    weekly = sorted(tuple(r) for r in store.weekly_code_stats.collect())
    assert weekly == [(100, "r", 7, 7), (200, "r", 3, 3)]
    qualified = ingest.build_store(records, manifest, qualify=True)
    assert qualified.pull_requests.count() == 2
    assert qualified.weekly_code_stats.count() == 3
    assert ingest.build_store(records, manifest, dedupe_reviews=True).reviews.count() == 2


def test_review_counts_come_from_the_same_run(spark):
    manifest, records = small_landing(spark)
    batch = ingest.collect_batch(records, manifest.where("run_id = 1"))
    counts = [(r["number"], r["review_count"]) for r in batch.prs.collect()]
    assert counts == [(1, 2), (1, 2)]


def test_collecting_runs_one_by_one_equals_a_backfill(spark, scratch):
    manifest, records = small_landing(spark)
    whole = ingest.build_store(records, manifest)
    folder = f"{scratch}/v0"
    write_store(ingest.build_store(records, manifest.where("run_id < 2")), folder)
    for r in (2, 3):
        current = read_store(spark, folder)
        nxt = f"{scratch}/v{r}"
        write_store(
            ingest.build_store(records, manifest.where(F.col("run_id") == r), current=current),
            nxt,
        )
        folder = nxt
    stepwise = read_store(spark, folder)
    for name in ("pull_requests", "commits", "reviews", "weekly_code_stats"):
        a = getattr(whole, name)
        b = getattr(stepwise, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_replaying_a_run_changes_nothing_but_reviews(spark, scratch):
    manifest, records = small_landing(spark)
    write_store(ingest.build_store(records, manifest), f"{scratch}/a")
    current = read_store(spark, f"{scratch}/a")
    last = manifest.where("run_id = 3")
    write_store(ingest.build_store(records, last, current=current), f"{scratch}/b")
    replayed = read_store(spark, f"{scratch}/b")
    for name in ("pull_requests", "commits", "weekly_code_stats"):
        a, b = getattr(current, name), getattr(replayed, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    counts = {r["table"]: r["rows"] for r in table_row_counts(replayed).collect()}
    assert counts == {"pull_requests": 1, "commits": 3, "reviews": 3, "weekly_code_stats": 2}


def test_legacy_tables_conform_idempotently(spark, scratch):
    from repolens.schemas import LEGACY_PULL_REQUESTS, LEGACY_REVIEWS

    old_prs = spark.createDataFrame(
        [(1, 7, "r", "t", None, "2020-01-01T00:00:00Z", None, 2)], LEGACY_PULL_REQUESTS
    ).drop("author")
    old_reviews = spark.createDataFrame(
        [(1, 7, "r", "bob", "", None), (2, 7, "r", "bob", "", None)], LEGACY_REVIEWS
    ).drop("state")
    once = ingest.conform_legacy_pull_requests(old_prs)
    assert [tuple(r) for r in once.collect()] == [("r", 7, "t", "", datetime(2020, 1, 1), None, 2)]
    twice = ingest.conform_legacy_pull_requests(once)
    assert once.exceptAll(twice).count() == 0
    reviews = ingest.conform_legacy_reviews(old_reviews)
    assert [tuple(r) for r in reviews.collect()] == [(7, "r", "bob", None, "")] * 2
    counts = ingest.migrate_legacy_store(spark, old_prs, old_reviews, f"{scratch}/store")
    assert [tuple(r) for r in counts.collect()] == [
        ("pull_requests", 1), ("commits", 0), ("reviews", 2), ("weekly_code_stats", 0)
    ]


def test_migrating_a_migrated_store_changes_nothing(spark, scratch):
    from repolens.schemas import LEGACY_PULL_REQUESTS, LEGACY_REVIEWS

    old_prs = spark.createDataFrame(
        [(1, 7, "r", "t", None, "2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z", 2),
         (2, 8, "007", "u", None, "2020-02-01T00:00:00Z", None, 0)],
        LEGACY_PULL_REQUESTS,
    ).drop("author")
    old_reviews = spark.createDataFrame(
        [(1, 7, "r", "bob", "2020-01-01T05:00:00Z", None), (2, 7, "r", "unknown", "", None)],
        LEGACY_REVIEWS,
    ).drop("state")
    ingest.migrate_legacy_store(spark, old_prs, old_reviews, f"{scratch}/once")
    once = read_store(spark, f"{scratch}/once")
    ingest.migrate_legacy_store(spark, once.pull_requests, once.reviews, f"{scratch}/twice")
    twice = read_store(spark, f"{scratch}/twice")
    for name in ("pull_requests", "commits", "reviews", "weekly_code_stats"):
        a, b = getattr(once, name), getattr(twice, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert once.pull_requests.where("repo = '007'").count() == 1


def test_open_pull_requests_count_as_last_listed(spark):
    from repolens.operators.metrics import open_pull_requests

    manifest = runs(spark, run(1), run(2), run(3, org="p"))
    # Run 3 landed late: it read the remote service before run 1 and 2 did.
    manifest = manifest.unionByName(
        manifest.where("run_id = 1").withColumns(
            {"run_id": F.lit(4).cast("long"), "as_of": F.col("as_of") - F.expr("INTERVAL 10 DAYS")}
        )
    )
    records = spark.createDataFrame(
        [
            pr(1, 1, 0, 9, "2025-02-01T00:00:00Z"),  # stale: run 2 doesn't list it
            pr(2, 1, 0, 5, "2026-02-28T12:00:00Z"),
            pr(2, 2, 0, 5, "2026-02-28T12:00:00Z"),  # listed twice in the run
            pr(2, 1, 1, 6, "2026-02-01T00:00:00Z", merged="2026-02-02T00:00:00Z"),
            pr(4, 1, 0, 6, "2026-02-01T00:00:00Z"),  # the older state, landed later
            pr(3, 1, 0, 5, "2026-03-01T00:00:00Z", org="p"),
        ],
        PR_RECORDS,
    )
    got = [(r["org"], r["number"], r["open_hours"]) for r in open_pull_requests(records, manifest).collect()]
    assert [x[:2] for x in got] == [("o", 9), ("o", 5), ("p", 5)]
    assert [x[2] for x in got[1:]] == [24.0, 12.0]
