"""Reports over small stores: the reference's own fixture values, empty
stores, and the edge cases the decisions in the docs pin down."""

from __future__ import annotations

from helpers import make_store, ts

from repolens.operators import joins, metrics
from repolens.plans import reports


def fixture_store(spark):
    repo = "org/repo"
    return make_store(
        spark,
        prs=[
            (1, repo, "First", "alice", ts("2026-01-01 00:00:00"), ts("2026-01-02 12:00:00"), 2),
            (2, repo, "Second", "alice", ts("2026-01-03 00:00:00"), None, 0),
        ],
        commits=[
            ("abc123", repo, "alice", ts("2026-01-10 10:00:00")),
            ("def456", repo, "alice", ts("2026-01-17 11:00:00")),
        ],
        reviews=[
            (1, repo, "bob", ts("2026-01-01 06:00:00"), "APPROVED"),
            (1, repo, "carol", ts("2026-01-01 08:00:00"), "COMMENTED"),
        ],
        weekly=[(1735689600, repo, 500, 200), (1736294400, repo, 300, 100)],
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_summary_of_the_fixture(spark):
    assert rows(reports.summary_report(fixture_store(spark))) == [(2, 2, 36.0)]


def test_timeseries_of_the_fixture(spark):
    row = reports.timeseries_report(fixture_store(spark)).first()
    assert [tuple(x) for x in row["weekly_commits"]] == [("2026-W01", 1), ("2026-W02", 1)]
    assert [tuple(x) for x in row["reviewer_activity"]] == [("bob", 1), ("carol", 1)]


def test_heatmap_distribution_churn_turnaround_contributors(spark):
    store = fixture_store(spark)
    assert sorted(rows(metrics.commit_heatmap(store.commits))) == [(6, 10, 1), (6, 11, 1)]
    assert rows(metrics.lead_time_distribution(store.pull_requests)) == [("1-3d", 1)]
    assert rows(metrics.code_churn(store.weekly_code_stats)) == [
        ("2025-01-01", 500, 200),
        ("2025-01-08", 300, 100),
    ]
    turnaround = reports.review_turnaround_report(store).first()
    assert turnaround["avg_hours"] == 6.0
    assert [tuple(x) for x in turnaround["by_repo"]] == [("org/repo", 6.0)]
    contributors = reports.contributors_report(store).first()
    assert [tuple(x) for x in contributors["commits"]] == [("alice", 2)]
    assert [tuple(x) for x in contributors["prs"]] == [("alice", 2)]
    assert [tuple(x) for x in contributors["reviews"]] == [("bob", 1), ("carol", 1)]


def test_empty_store_gives_zeros_and_empty_lists(spark):
    store = make_store(spark)
    assert rows(reports.summary_report(store)) == [(0, 0, 0.0)]
    ts_row = reports.timeseries_report(store).first()
    assert ts_row["weekly_commits"] == [] and ts_row["reviewer_activity"] == []
    assert rows(reports.review_turnaround_report(store)) == [(0.0, [])]
    c = reports.contributors_report(store).first()
    assert (c["commits"], c["prs"], c["reviews"]) == ([], [], [])
    assert rows(metrics.commit_heatmap(store.commits)) == []
    assert rows(metrics.lead_time_distribution(store.pull_requests)) == []
    assert rows(metrics.weekly_commits(store.commits)) == []
    assert rows(metrics.reviewer_activity(store.reviews)) == []


def test_avg_lead_time_unit_cases(spark):
    def avg(prs):
        return metrics.avg_lead_time(make_store(spark, prs=prs).pull_requests).first()[0]

    t0 = ts("2026-01-01 00:00:00")
    assert avg([(1, "r", "", "a", t0, ts("2026-01-01 02:00:00"), 0),
                (2, "r", "", "a", t0, ts("2026-01-01 06:00:00"), 0)]) == 4.0
    assert avg([(1, "r", "", "a", t0, None, 0)]) == 0.0
    assert avg([]) == 0.0
    assert avg([(1, "r", "", "a", t0, ts("2026-01-01 00:15:00"), 0)]) == 0.3
    assert avg([(1, "r", "", "a", ts("2026-01-01 00:15:00"), t0, 0)]) == -0.2


def test_lead_time_buckets_one_each_in_order(spark):
    t0 = ts("2026-01-01 00:00:00")
    from datetime import timedelta

    prs = [(i, "r", "", "a", t0, t0 + timedelta(hours=h), 0)
           for i, h in enumerate([-1, 4, 12, 24, 72, 168])]
    got = rows(metrics.lead_time_distribution(make_store(spark, prs=prs).pull_requests))
    assert got == [(b, 1) for b in ["0-4h", "4-12h", "12-24h", "1-3d", "3-7d", "7d+"]]


def test_weekly_commits_and_reviewer_activity_unit_cases(spark):
    commits = [("a", "r", "x", ts("2026-01-05 10:00:00")),
               ("b", "r", "x", ts("2026-01-06 10:00:00")),
               ("c", "r", "x", ts("2026-01-12 10:00:00"))]
    got = rows(metrics.weekly_commits(make_store(spark, commits=commits).commits))
    assert got == [("2026-W01", 2), ("2026-W02", 1)]
    reviews = [(1, "r", n, None, "") for n in ["alice", "alice", "bob"]]
    got = rows(metrics.reviewer_activity(make_store(spark, reviews=reviews).reviews))
    assert got == [(1, "alice", 2), (2, "bob", 1)]


def test_turnaround_weighs_repositories_equally(spark):
    t0 = ts("2026-01-01 00:00:00")
    from datetime import timedelta

    prs = [(n, "a", "", "x", t0, None, 0) for n in (1, 2, 3)] + [(1, "b", "", "x", t0, None, 0)]
    reviews = [(n, "a", "rev", t0 + timedelta(hours=1), "APPROVED") for n in (1, 2, 3)]
    reviews.append((1, "b", "rev", t0 + timedelta(hours=9), "APPROVED"))
    store = make_store(spark, prs=prs, reviews=reviews)
    by_repo = metrics.review_turnaround_by_repo(store.pull_requests, store.reviews)
    assert rows(by_repo) == [("a", 1.0), ("b", 9.0)]
    assert rows(metrics.review_turnaround_overall(by_repo)) == [(5.0,)]


def test_eligible_reviews_drop_bots_self_reviews_states_and_orphans(spark):
    t0 = ts("2026-01-01 00:00:00")
    prs = [(1, "r", "", "author", t0, None, 0)]
    reviews = [
        (1, "r", "ci[bot]", t0, "APPROVED"),
        (1, "r", "Lint[BOT]", t0, "APPROVED"),
        (1, "r", "author", t0, "APPROVED"),
        (1, "r", "carol", t0, "PENDING"),
        (1, "r", "dave", t0, "DISMISSED"),
        (2, "r", "erin", t0, "APPROVED"),
        (1, "r", "abbot", t0, "APPROVED"),
    ]
    store = make_store(spark, prs=prs, reviews=reviews)
    got = rows(joins.eligible_reviews(store.reviews, store.pull_requests).select("reviewer"))
    assert got == [("abbot",)]


def test_first_review_is_null_when_an_eligible_review_has_no_time(spark):
    t0 = ts("2026-01-01 00:00:00")
    prs = [(1, "r", "", "x", t0, None, 0), (1, "s", "", "x", t0, None, 0)]
    reviews = [
        (1, "r", "bob", ts("2026-01-01 02:00:00"), "APPROVED"),
        (1, "r", "carol", None, "COMMENTED"),
        (1, "s", "bob", ts("2026-01-01 03:00:00"), "APPROVED"),
    ]
    store = make_store(spark, prs=prs, reviews=reviews)
    waits = sorted(rows(metrics.review_waits(store.pull_requests, store.reviews)))
    assert waits == [("r", 1, None, None), ("s", 1, ts("2026-01-01 03:00:00"), 10800)]
    by_repo = rows(metrics.review_turnaround_by_repo(store.pull_requests, store.reviews))
    assert by_repo == [("s", 3.0)]


def test_top_lists_break_ties_by_name_and_keep_bots_apart(spark):
    commits = [(f"sha{i}", "r", f"dev-{i:02d}", ts("2026-01-01 00:00:00")) for i in range(21)]
    store = make_store(spark, commits=commits)
    top = rows(metrics.top_commit_authors(store.commits, 20))
    assert [r[1] for r in top] == [f"dev-{i:02d}" for i in range(20)]
    reviews = [(1, "r", "build[bot]", None, "")] * 3 + [(1, "r", "bob", None, "")]
    store = make_store(spark, reviews=reviews)
    assert rows(metrics.top_reviewers(store.reviews, 10)) == [(1, "build[bot]", 3), (2, "bob", 1)]
    assert rows(metrics.top_human_reviewers(store.reviews, 20)) == [(1, "bob", 1)]


def test_top_pr_authors_leave_out_the_unknown_author(spark):
    t0 = ts("2026-01-01 00:00:00")
    prs = [(1, "r", "", "", t0, None, 0), (2, "r", "", "", t0, None, 0), (3, "r", "", "dep[bot]", t0, None, 0)]
    store = make_store(spark, prs=prs)
    assert rows(metrics.top_pr_authors(store.pull_requests, 20)) == [(1, "dep[bot]", 1)]


def test_dense_heatmap_without_commits(spark):
    cells = metrics.commit_heatmap(make_store(spark).commits)
    grid = rows(joins.dense_heatmap(spark, cells))
    assert len(grid) == 168
    assert {(r[3], r[4]) for r in grid} == {(0, 0.05)}
    assert grid[0][:3] == (0, "Sun", 0) and grid[-1][:3] == (6, "Sat", 23)


def test_dense_heatmap_intensity(spark):
    commits = [("a", "r", "x", ts("2026-01-04 10:00:00")), ("b", "r", "x", ts("2026-01-04 10:30:00")),
               ("c", "r", "x", ts("2026-01-05 11:00:00"))]
    cells = metrics.commit_heatmap(make_store(spark, commits=commits).commits)
    grid = {(r[0], r[2]): (r[3], r[4]) for r in joins.dense_heatmap(spark, cells).collect()}
    assert grid[(0, 10)] == (2, 1.0)
    assert grid[(1, 11)] == (1, 0.15 + 0.85 * 1 / 2)
    assert grid[(3, 3)] == (0, 0.05)


def test_recent_weeks_are_the_latest_three_with_commits(spark):
    commits = [(s, "r", "x", ts(t)) for s, t in [
        ("a", "2026-01-05 00:00:00"), ("b", "2026-02-02 00:00:00"),
        ("c", "2026-03-02 00:00:00"), ("d", "2027-01-04 00:00:00"), ("e", "2027-01-05 00:00:00")]]
    got = rows(metrics.recent_weekly_commits(make_store(spark, commits=commits).commits))
    assert got == [("2026-W05", 1), ("2026-W09", 1), ("2027-W01", 2)]


def test_review_turnaround_by_week_groups_by_creation_week(spark):
    from datetime import timedelta

    prs = [(1, "r", "", "x", ts("2026-01-05 00:00:00"), None, 0),
           (2, "r", "", "x", ts("2026-01-06 00:00:00"), None, 0),
           (3, "r", "", "x", ts("2026-01-12 00:00:00"), None, 0),
           (4, "r", "", "x", ts("2026-01-12 00:00:00"), None, 0)]
    reviews = [(1, "r", "bob", ts("2026-01-05 00:00:00") + timedelta(hours=1), "APPROVED"),
               (2, "r", "bob", ts("2026-01-06 00:00:00") + timedelta(hours=2), "APPROVED"),
               (3, "r", "bob", ts("2026-01-12 00:00:00") + timedelta(minutes=15), "APPROVED"),
               (4, "r", "bob", None, "COMMENTED")]
    store = make_store(spark, prs=prs, reviews=reviews)
    got = rows(metrics.review_turnaround_by_week(store.pull_requests, store.reviews))
    assert got == [("r", "2026-W01", 2, 1.5), ("r", "2026-W02", 1, 0.3)]


def test_lead_time_percentiles_match_nearest_rank(spark):
    import math
    import random
    from datetime import timedelta

    rng = random.Random(7)
    t0 = ts("2026-01-01 00:00:00")
    leads = {"a": [rng.randint(-3600, 900_000) for _ in range(301)], "b": [7200]}
    prs = [(i, repo, "", "x", t0, t0 + timedelta(seconds=s), 0)
           for repo, values in leads.items() for i, s in enumerate(values)]
    prs.append((999, "a", "", "x", t0, None, 0))
    got = {r["repo"]: r for r in metrics.lead_time_percentiles_by_repo(
        make_store(spark, prs=prs).pull_requests).collect()}
    for repo, values in leads.items():
        ordered = sorted(values)
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            want = ordered[max(0, math.ceil(q * len(ordered)) - 1)] / 3600.0
            assert got[repo][col] == want
        assert got[repo]["merged"] == len(values)
