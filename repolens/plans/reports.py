"""Composite reports: one row each, lists as arrays of structs.

Each report is a single global aggregation over tagged rows, so it needs no
join between one-row results. Lists are empty, never null, without data. The
weekly series, top-k lists and buckets are bounded by time span or by k; the
per-repository list of the turnaround report grows with the number of
repositories, and ``review_turnaround_by_repo`` is its row form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.operators.metrics import (
    avg_lead_time,
    recent_weekly_commits,
    review_turnaround_by_repo,
    review_turnaround_overall,
    summary,
    top_commit_authors,
    top_human_reviewers,
    top_pr_authors,
    top_reviewers,
    weekly_commits,
)
from repolens.operators.normalize import drop_landing_copies
from repolens.sources.store import Store


def _sorted_list(tag: str, sort_key: Column, fields: list[str]) -> Column:
    """Aggregate expression: the struct of ``fields`` for rows tagged ``tag``,
    in ``sort_key`` order."""
    item = F.struct(sort_key.alias("k"), F.struct(*fields).alias("v"))
    collected = F.array_sort(F.collect_list(F.when(F.col("_tag") == tag, item)))
    return F.transform(collected, lambda x: x["v"])


def _tagged(tag: str, df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.select(F.lit(tag).alias("_tag"), *[c.alias(n) for n, c in columns.items()])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def summary_report(store: Store) -> DataFrame:
    """``pr_count``, ``commit_count`` and ``avg_lead_time_hours``."""
    return summary(store.pull_requests, store.commits)


def timeseries_report(store: Store, k: int = 10) -> DataFrame:
    """The whole weekly commit series and the ``k`` busiest reviewers."""
    weeks = weekly_commits(store.commits, ordered=False)
    reviewers = top_reviewers(store.reviews, k, ordered=False)
    rows = _union(
        [
            _tagged("w", weeks, {"week": F.col("week"), "count": F.col("count")}),
            _tagged(
                "r",
                reviewers,
                {"reviewer": F.col("reviewer"), "count": F.col("count"), "rank": F.col("rank")},
            ),
        ]
    )
    return rows.agg(
        _sorted_list("w", F.col("week"), ["week", "count"]).alias("weekly_commits"),
        _sorted_list("r", F.col("rank"), ["reviewer", "count"]).alias("reviewer_activity"),
    )


def review_turnaround_report(store: Store) -> DataFrame:
    """Overall turnaround and the per-repository figures, by repository name."""
    by_repo = review_turnaround_by_repo(store.pull_requests, store.reviews, ordered=False)
    overall = review_turnaround_overall(by_repo)
    rows = _union(
        [
            _tagged("o", overall, {"overall": F.col("avg_hours")}),
            _tagged("r", by_repo, {"repo": F.col("repo"), "avg_hours": F.col("avg_hours")}),
        ]
    )
    return rows.agg(
        F.max("overall").alias("avg_hours"),
        _sorted_list("r", F.col("repo"), ["repo", "avg_hours"]).alias("by_repo"),
    )


def contributors_report(store: Store, k: int = 20) -> DataFrame:
    """Top commit authors, top PR authors and top human reviewers. Commit
    authors are display names and the others logins; the lists are not joined."""
    rows = _union(
        [
            _tagged("c", top_commit_authors(store.commits, k, ordered=False), {"author": F.col("author"), "count": F.col("count"), "rank": F.col("rank")}),
            _tagged("p", top_pr_authors(store.pull_requests, k, ordered=False), {"author": F.col("author"), "count": F.col("count"), "rank": F.col("rank")}),
            _tagged("r", top_human_reviewers(store.reviews, k, ordered=False), {"reviewer": F.col("reviewer"), "count": F.col("count"), "rank": F.col("rank")}),
        ]
    )
    return rows.agg(
        _sorted_list("c", F.col("rank"), ["author", "count"]).alias("commits"),
        _sorted_list("p", F.col("rank"), ["author", "count"]).alias("prs"),
        _sorted_list("r", F.col("rank"), ["reviewer", "count"]).alias("reviews"),
    )


def run_summary(
    store: Store,
    run_prs_in_window: DataFrame,
    run_commit_records: DataFrame,
    k_reviewers: int = 3,
    k_weeks: int = 3,
) -> DataFrame:
    """What one run collected and figures over the whole store after it.

    ``prs_collected`` counts the run's windowed PR records (a PR listed twice
    counts twice, a page landed twice once); ``commits_collected`` counts its
    distinct commit records, whatever their content."""
    prs = drop_landing_copies(run_prs_in_window.select("run_id", "page", "position"))
    commits = drop_landing_copies(run_commit_records.select("run_id", "page", "position"))
    lead = avg_lead_time(store.pull_requests)
    reviewers = top_reviewers(store.reviews, k_reviewers, ordered=False)
    weeks = recent_weekly_commits(store.commits, k_weeks, ordered=False)
    rows = _union(
        [
            _tagged("p", prs, {}),
            _tagged("c", commits, {}),
            _tagged("l", lead, {"avg": F.col("avg_lead_time_hours")}),
            _tagged("r", reviewers, {"reviewer": F.col("reviewer"), "count": F.col("count"), "rank": F.col("rank")}),
            _tagged("w", weeks, {"week": F.col("week"), "count": F.col("count")}),
        ]
    )
    return rows.agg(
        F.count_if(F.col("_tag") == "p").cast("long").alias("prs_collected"),
        F.count_if(F.col("_tag") == "c").cast("long").alias("commits_collected"),
        F.max("avg").alias("avg_lead_time_hours"),
        _sorted_list("r", F.col("rank"), ["reviewer", "count"]).alias("top_reviewers"),
        _sorted_list("w", F.col("week"), ["week", "count"]).alias("recent_weeks"),
    )


def collection_counts_by_run(
    runs: DataFrame,
    prs_in_window: DataFrame,
    commit_records: DataFrame,
    reviews_kept: DataFrame,
    weeks: DataFrame,
) -> DataFrame:
    """Per run: PRs kept by its window, distinct commit records, reviews of
    kept PRs and weeks of its line-count answer; zeros for runs that landed
    nothing. All four counts come from one aggregation over tagged keys, so a
    big run adds partial counts, not a hot task."""
    keyed = _union(
        [
            _tagged("p", drop_landing_copies(prs_in_window.select("run_id", "page", "position")), {"run_id": F.col("run_id")}),
            _tagged("c", drop_landing_copies(commit_records.select("run_id", "page", "position")), {"run_id": F.col("run_id")}),
            _tagged("r", reviews_kept.select("run_id"), {"run_id": F.col("run_id")}),
            _tagged("w", weeks.select("run_id"), {"run_id": F.col("run_id")}),
        ]
    )
    counts = keyed.groupBy("run_id").agg(
        *[
            F.count_if(F.col("_tag") == t).cast("long").alias(name)
            for t, name in (
                ("p", "prs_collected"),
                ("c", "commits_collected"),
                ("r", "reviews_collected"),
                ("w", "weeks_collected"),
            )
        ]
    )
    out = runs.select("run_id", "org", "repo").join(counts, "run_id", "left")
    filled = [
        F.coalesce(c, F.lit(0)).cast("long").alias(c)
        for c in ("prs_collected", "commits_collected", "reviews_collected", "weeks_collected")
    ]
    return out.select("run_id", "org", "repo", *filled).orderBy("run_id")
