"""Fork families, coverage gaps, missed merges, change lead times, identities, faulty records, the monthly report
and the change feed, on small inputs worked out by hand and by their laws on the sample tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from repolens.operators import changes, coverage, forks, identities, metrics, quarantine
from repolens.operators.normalize import normalize_commits, normalize_pull_requests
from repolens.plans import feed, ingest, jobs
from repolens.schemas import COLLECTION_RUNS, COMMIT_RECORDS, PR_RECORDS, REVIEW_RECORDS, STORE_TABLES
from repolens.sources.records import Landing
from helpers import make_store, ts
from test_ingest import commit, pr, review

DAY = datetime(2026, 3, 1, tzinfo=timezone.utc)


def day(n: float) -> datetime:
    return DAY + timedelta(days=n)


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    return Landing(spark, f"{data_dir}/sf0.001")


def rows_of(store) -> dict[str, list]:
    return {name: sorted(map(repr, table.collect())) for name, table in store.tables().items()}


def test_a_chain_of_shared_commits_is_one_family(spark):
    # r00 shares a commit with r01, that one another with r02, and so on; "hub" is in all of the t repositories.
    chain = [commit(1, 1, i, f"c{i + j}", repo=f"r{i:02}") for i in range(12) for j in (0, 1)]
    star = [commit(2, 1, i, "hub", repo=f"t{i:02}") for i in range(30)] * 2
    alone = [commit(3, 1, 0, "HUB", repo="alone"), commit(3, 1, 1, "x", repo="alone")]
    found = {r["repo"]: tuple(r)[1:] for r in forks.fork_families(spark.createDataFrame(chain + star + alone, COMMIT_RECORDS)).collect()}
    assert {found[f"o/r{i:02}"][:3] for i in range(12)} == {("o/r00", 12, 2)}
    assert found["o/r00"][3] == 1 and found["o/r05"][3] == 2
    assert {found[f"o/t{i:02}"] for i in range(30)} == {("o/t00", 30, 1, 1)}
    assert found["o/alone"] == ("o/alone", 1, 2, 0) and len(found) == 43


def test_gaps_lie_between_covered_times(spark):
    windows = {
        "nested": [(0, 20), (5, 8), (10, 12)], "touching": [(0, 5), (5, 9)], "gap": [(20, 25), (0, 5), (1, 3), (24, 30), (40, 41)],
        "backwards": [(0, 1), (9, 8)],
    }
    rows = [(i * 100 + j, "o", repo, day(end), end - start, DAY) for i, (repo, ws) in enumerate(windows.items()) for j, (start, end) in enumerate(ws)]
    runs = spark.createDataFrame(rows, COLLECTION_RUNS)
    weeks = [(int(day(d).timestamp()), f"o/{repo}", 10 * d, 1) for repo in windows for d in (4, 5, 19, 20, 33)]
    weekly = spark.createDataFrame(weeks, "week_ts long, repo string, additions long, deletions long")
    found = [(r["rank"], r["repo"], r["gap_start"], r["gap_end"], r["lines_changed"]) for r in coverage.plan_recollection(runs, weekly).collect()]
    local = lambda d: day(d).astimezone().replace(tzinfo=None)
    assert sorted(found) == [(1, "o/gap", local(30), local(40), 331), (2, "o/gap", local(5), local(20), 242)]
    closed = runs.unionByName(spark.createDataFrame([(900, "o", "gap", day(20), 15, DAY)], COLLECTION_RUNS))
    assert coverage.coverage_gaps(closed).count() == 1


def test_a_missed_merge_is_found_once(spark):
    runs = spark.createDataFrame([(1, "o", "r", day(9), 1, DAY), (2, "o", "r", day(5), 1, DAY)], COLLECTION_RUNS)
    listed = [
        pr(1, 1, 0, 7, "2026-02-01T00:00:00Z", "2026-02-03T00:00:00Z"), pr(2, 1, 0, 7, "2026-02-01T00:00:00Z", "2026-02-02T00:00:00Z"),
        pr(1, 1, 1, 8, "2026-02-01T00:00:00Z", None), pr(1, 1, 2, 9, "2026-02-01T00:00:00Z", "2026-02-04T00:00:00Z"),
    ]
    stored = [(n, "o/r", "t", "alice", ts("2026-02-01T00:00:00+00:00"), m, 0) for n, m in ((7, None), (8, None), (9, ts("2026-02-05T00:00:00+00:00")))]
    store, records = make_store(spark, prs=stored).pull_requests, spark.createDataFrame(listed, PR_RECORDS)
    found = changes.find_missed_merges(store, records, runs)
    assert [(r["number"], r["lead_seconds"]) for r in changes.missed_merges(found).collect()] == [(7, 2 * 86_400)]
    repaired = changes.with_found_merges(found)
    assert repaired.where("number = 9").join(store, ["number", "merged_at"]).count() == 1
    assert changes.missed_merges(changes.find_missed_merges(repaired, records, runs)).count() == 0


@pytest.mark.parametrize("message, number", [
    ("Merge pull request #12 from fork/main\n\n(#5)", 12), ("Merge pull request #12", 12), ("Fix it (#34) \t\r\nmore (#5)", 34),
    ("Merge pull request #12x (#3)", 3), ("merge pull request #12 from x", None), ("Fix (#034)", None), ("Fix (#34) again", None), ("text\n(#5)", None), (None, None),
    ("Too long (#99999999999999999999)", None),
])
def test_pull_requests_named_by_messages(spark, message, number):
    found = spark.createDataFrame([(message,)], "m string").select(changes.named_pull_request(F.col("m"))).first()[0]
    assert found == number


def test_change_lead_time_starts_with_the_first_commit(spark):
    def named(run_id, position, sha, date, message, repo="r"):
        return ("o", repo, run_id, 1, position, sha, (("Ana", date), ("Ana", date), message))

    commits = [
        named(1, 0, "a", "2026-02-03T00:00:00Z", "Fix (#1)"), named(1, 1, "b", "2026-02-01T00:00:00Z", "Merge pull request #1 from x"),
        named(2, 0, "a", "2026-01-01T00:00:00Z", "Fix (#1)"),  # landed before with another date
        named(1, 2, "c", "2026-01-01T00:00:00Z", "Fix (#1)", repo="other"), named(1, 3, "d", "2026-01-01T00:00:00Z", "Fix (#3)"),
    ]
    at = lambda d: ts(f"2026-02-{d:02}T00:00:00+00:00")
    prs = [(1, "o/r", "t", "a", at(2), at(5), 0), (2, "o/r", "t", "a", at(2), at(1), 0), (3, "o/r", "t", "a", at(2), None, 0)]
    found = changes.change_lead_times(make_store(spark, prs=prs).pull_requests, spark.createDataFrame(commits, COMMIT_RECORDS)).collect()
    assert sorted((r["number"], r["commits"], r["lead_seconds"] / 86_400) for r in found) == [(1, 2, 4), (2, 0, -1)]


def test_spellings_of_one_person_are_merged(spark):
    names = ["Léo  Roy", "Léo Roy", " LÉO ROY ", "Leo Roy", "Léo-Roy", "", " ", "Léo  Roy"]  # made-up names
    commits = [(f"s{i}", "o/r", name, day(i)) for i, name in enumerate(names)]
    found = identities.commit_author_identities(make_store(spark, commits=commits).commits).collect()
    assert {(r["author"], r["spellings"], r["commits"]) for r in found} == {("Léo  Roy", 3, 4), ("Leo Roy", 1, 1), ("Léo-Roy", 1, 1), ("", 2, 2)}


@pytest.mark.parametrize("counts, key_authors", [([5, 3, 2], 1), ([4, 3, 3], 2), ([2, 2, 2, 2], 2), ([1] * 7, 4), ([3, 1, 1, 1, 1], 2), ([1], 1)])
def test_exactly_half_of_the_commits_suffices(spark, counts, key_authors):
    names = [f"p{i}" for i, n in enumerate(counts) for _ in range(n)] + ["Helper[BOT]"] * 50
    found = identities.key_authors_by_repo(make_store(spark, commits=[(f"s{i}", "o/r", n, DAY) for i, n in enumerate(names)]).commits).first()
    assert tuple(found) == ("o/r", sum(counts), len(counts), key_authors, max(counts) / sum(counts))


def test_records_are_either_dropped_or_normalized(spark, landing):
    found = quarantine.faulty_records(landing.pr_records, landing.review_records, landing.commit_records)
    key = ["run_id", "page", "position"]
    dropped = quarantine.list_faults(found).where("dropped").select("kind", *key).distinct()
    for kind, records, normalized in (
        ("pull_request", landing.pr_records, normalize_pull_requests(landing.pr_records)), ("commit", landing.commit_records, normalize_commits(landing.commit_records)),
    ):
        own = dropped.where(F.col("kind") == kind).drop("kind")
        assert own.unionByName(normalized.select(*key).distinct()).exceptAll(records.select(*key).distinct()).count() == 0
        assert own.count() + normalized.select(*key).distinct().count() == records.select(*key).distinct().count()


def test_faults_name_field_and_value(spark):
    # Times made up to be broken.
    prs = spark.createDataFrame([pr(1, 1, 0, 1, "soon"), pr(1, 1, 0, 1, "soon"), pr(1, 1, 1, 2, "2026-02-01T00:00:00Z", "never"), pr(1, 1, 2, 3, "2026-02-01T00:00:00Z", "")], PR_RECORDS)
    reviews = spark.createDataFrame([review(1, 2, 1, 0, 1, submitted="late"), review(1, 2, 1, 1, 2, submitted=None)], REVIEW_RECORDS)
    commits = spark.createDataFrame([commit(1, 1, 0, "a", None, None), commit(1, 1, 1, "b", "", "2026-02-01T00:00:00Z")], COMMIT_RECORDS)
    found = quarantine.list_faults(quarantine.faulty_records(prs, reviews, commits)).collect()
    assert sorted((r["kind"], r["pr_number"], r["field"], r["value"] or "", r["dropped"]) for r in found) == [
        ("commit", 0, "date", "", True), ("commit", 0, "name", "", True), ("pull_request", 1, "created_at", "soon", True),
        ("pull_request", 2, "merged_at", "never", False), ("review", 2, "submitted_at", "late", False),
    ]


def test_months_of_one_repository(spark):
    at = lambda text: ts(f"2026-{text}:00+00:00")
    store = make_store(
        spark,
        prs=[(1, "r", "t", "a", at("01-31T20:00"), at("02-01T00:00"), 1), (2, "r", "t", "a", at("01-01T00:00"), None, 0)],
        reviews=[(1, "r", "b", at("02-01T06:30"), "APPROVED"), (2, "r", "b", None, "PENDING")],
        commits=[("x", "r", "Ana", at("02-02T00:00")), ("y", "r", "Ana", at("02-03T00:00")), ("z", "r", "ana", at("02-03T00:00"))],
        weekly=[(int(at("03-01T00:00").timestamp()), "r", 0, 0)],
    )
    assert sorted(map(tuple, metrics.monthly_activity(store).collect())) == [
        ("r", "2026-01", 2, 0, 0.0, 10.5, 0, 0, 0, 0, 0), ("r", "2026-02", 0, 1, 4.0, 0.0, 1, 3, 2, 0, 0), ("r", "2026-03", 0, 0, 0.0, 0.0, 0, 0, 0, 0, 0),
    ]


def test_monthly_counts_sum_to_the_stored_rows(spark, landing):
    report = jobs.monthly_repository_report(spark, landing.folder)
    store = ingest.build_store(ingest.LandedRecords.of(landing), landing.runs, qualify=True, dedupe_reviews=True)
    sums = report.agg(*[F.sum(c) for c in ("prs_opened", "prs_merged", "reviews", "commits")]).first()
    prs = store.pull_requests
    assert tuple(sums) == (prs.count(), prs.where("merged_at IS NOT NULL").count(), store.reviews.where("submitted_at IS NOT NULL").count(), store.commits.count())


def test_the_feed_rebuilds_the_store_after_any_run(spark, landing, scratch):
    records = ingest.LandedRecords.of(landing)
    feed.write_feed(ingest.collect_batch(records, landing.runs), scratch + "/feed")
    rows = feed.read_feed(spark, scratch + "/feed")
    ids = sorted(r["run_id"] for r in landing.runs.collect())
    for run_id in (ids[len(ids) // 2], ids[-1]):
        expected = ingest.build_store(records, landing.runs.where(F.col("run_id") <= run_id), dedupe_reviews=True)
        assert rows_of(feed.store_after(rows, F.lit(run_id))) == rows_of(expected)
    counts = feed.count_changes(rows, landing.runs)
    assert counts.count() == 4 * len(ids)
    added = {r["table"]: (r["added"], r["changed"]) for r in counts.groupBy("table").agg(F.sum("added").alias("added"), F.sum("changed").alias("changed")).collect()}
    assert {name: added[name][0] for name in STORE_TABLES} == {name: len(x) for name, x in rows_of(expected).items()}
    assert added["commits"][1] == added["reviews"][1] == 0 < added["pull_requests"][1]
