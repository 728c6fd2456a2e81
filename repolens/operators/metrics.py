"""Aggregations over the stored tables.

All counts and sums aggregate partially before the shuffle, so a busy bot, a
hot repository or a crowded week costs one partial row per task. Means are
formed from exact integer sums and rounded in integer arithmetic
(``repolens.functions.numbers``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions import (
    epoch_day_label,
    is_bot,
    lead_bucket_label,
    lead_bucket_order,
    local_hour,
    local_weekday,
    parse_instant,
    round_half_up_tenths,
    seconds_between,
    tenths_of_mean,
    tenths_of_ratio,
    week_label,
)
from repolens.operators.joins import first_eligible_reviews
from repolens.operators.ranking import rank_all, top_k, top_k_per_group
from repolens.sources.store import Store

# ---------------------------------------------------------------- lead time


def pr_lead_times(prs: DataFrame) -> DataFrame:
    """Merged PRs with whole seconds and hours from creation to merge.
    Negative lead times (merge before creation) are kept."""
    lead = seconds_between("created_at", "merged_at")
    return prs.where(F.col("merged_at").isNotNull()).select(
        "repo",
        "number",
        lead.alias("lead_seconds"),
        (lead / F.lit(3600.0)).alias("lead_hours"),
    )


def _mean_hours(total, n):
    """Mean hours to one decimal, halves up; 0.0 when there is nothing."""
    return F.coalesce(
        round_half_up_tenths(F.when(n > 0, tenths_of_mean(total, n))), F.lit(0.0)
    )


def avg_lead_time(prs: DataFrame) -> DataFrame:
    """Mean lead time over all merged PRs, one decimal; 0.0 when none merged."""
    lead = pr_lead_times(prs)
    agg = lead.agg(
        F.sum("lead_seconds").alias("total"), F.count("lead_seconds").alias("n")
    )
    return agg.select(_mean_hours(F.col("total"), F.col("n")).alias("avg_lead_time_hours"))


def lead_time_distribution(prs: DataFrame) -> DataFrame:
    """Merged PRs per lead-time bucket, non-empty buckets in range order."""
    lead = pr_lead_times(prs).select(lead_bucket_order("lead_seconds").alias("ord"))
    counts = lead.groupBy("ord").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy("ord").select(
        lead_bucket_label(F.col("ord")).alias("bucket"), "count"
    )


def lead_time_distribution_by_repo(prs: DataFrame) -> DataFrame:
    """The lead-time buckets per repository, non-empty cells only."""
    lead = pr_lead_times(prs).select(
        "repo", lead_bucket_order("lead_seconds").alias("ord")
    )
    counts = lead.groupBy("repo", "ord").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy("repo", "ord").select(
        "repo", lead_bucket_label(F.col("ord")).alias("bucket"), "count"
    )


# ---------------------------------------------------------------- totals


def activity_totals(prs: DataFrame, commits: DataFrame) -> DataFrame:
    """Stored PRs of any state and stored commits, in one aggregation."""
    rows = prs.select(F.lit(1).alias("is_pr")).unionAll(
        commits.select(F.lit(0).alias("is_pr"))
    )
    return rows.agg(
        F.count_if(F.col("is_pr") == 1).cast("long").alias("pr_count"),
        F.count_if(F.col("is_pr") == 0).cast("long").alias("commit_count"),
    )


def _summary_rows(prs: DataFrame, commits: DataFrame) -> DataFrame:
    lead = seconds_between("created_at", "merged_at")
    return prs.select(
        "repo", F.lit(1).alias("is_pr"), lead.alias("lead_seconds")
    ).unionAll(
        commits.select(
            "repo", F.lit(0).alias("is_pr"), F.lit(None).cast("long").alias("lead_seconds")
        )
    )


def _summary_columns():
    return (
        F.count_if(F.col("is_pr") == 1).cast("long").alias("pr_count"),
        F.count_if(F.col("is_pr") == 0).cast("long").alias("commit_count"),
        _mean_hours(F.sum("lead_seconds"), F.count("lead_seconds")).alias("avg_lead_time_hours"),
    )


def summary(prs: DataFrame, commits: DataFrame) -> DataFrame:
    """PRs, commits and mean lead time over all repositories; each table is read once."""
    return _summary_rows(prs, commits).agg(*_summary_columns())


def summary_by_repo(prs: DataFrame, commits: DataFrame) -> DataFrame:
    """Per repository present in either table: PRs, commits, mean lead time."""
    return _summary_rows(prs, commits).groupBy("repo").agg(*_summary_columns()).orderBy("repo")


def stock_by_repo(store: Store) -> DataFrame:
    """What the store holds for each repository in any of its tables: rows, merged PRs and summed line counts."""
    columns = ("pull_requests", "merged", "reviews", "commits", "additions", "deletions")
    one = F.lit(1)
    parts = [
        store.pull_requests.select("repo", one.alias("pull_requests"), F.col("merged_at").isNotNull().cast("int").alias("merged")),
        store.reviews.select("repo", one.alias("reviews")),
        store.commits.select("repo", one.alias("commits")),
        store.weekly_code_stats.select("repo", "additions", "deletions"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("repo").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])


def monthly_activity(store: Store) -> DataFrame:
    """One row for each repository and UTC month in which a PR was opened or merged, a review submitted, a commit
    written or a week of line counts began. Counts are 0 and means 0.0 where nothing of their kind happened.

    Authors are counted from one row for each author, so a busy month moves no more than its people."""
    def month(time):
        return F.date_format(time, "yyyy-MM").alias("month")

    def count(rows: DataFrame, time: str, name: str) -> DataFrame:
        return rows.where(F.col(time).isNotNull()).groupBy("repo", month(time)).agg(F.count("*").alias(name))

    prs = store.pull_requests
    merged = pr_lead_times(prs.withColumn("repo", F.struct("repo", month("merged_at"))))
    # A wait runs from the PR's creation, which gives its month without another join.
    waits = first_eligible_reviews(store.reviews, prs).where("wait_seconds IS NOT NULL")
    opened = F.timestamp_seconds(F.unix_seconds("first_review_at") - F.col("wait_seconds"))
    people = store.commits.where("committed_at IS NOT NULL").groupBy("repo", month("committed_at"), "author").agg(F.count("*").alias("n"))
    weeks = store.weekly_code_stats.groupBy("repo", month(F.timestamp_seconds("week_ts")))
    parts = [
        count(prs, "created_at", "prs_opened"),
        merged.groupBy("repo.repo", "repo.month").agg(F.count("*").alias("prs_merged"), F.sum("lead_seconds").alias("lead")),
        waits.groupBy("repo", month(opened)).agg(F.count("*").alias("waits"), F.sum("wait_seconds").alias("wait")),
        count(store.reviews, "submitted_at", "reviews"),
        people.groupBy("repo", "month").agg(F.sum("n").alias("commits"), F.count("*").alias("authors")),
        weeks.agg(F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    numbers = [c for c in rows.columns if c not in ("repo", "month")]
    sums = rows.groupBy("repo", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in numbers])
    return sums.select(
        "repo", "month", "prs_opened", "prs_merged",
        _mean_hours(F.col("lead"), F.col("prs_merged")).alias("avg_lead_time_hours"),
        _mean_hours(F.col("wait"), F.col("waits")).alias("avg_review_wait_hours"),
        "reviews", "commits", "authors", "additions", "deletions",
    )


# ---------------------------------------------------------------- commits over time


def weekly_commits(commits: DataFrame, ordered: bool = True) -> DataFrame:
    """Commits per Monday-based calendar-year week label, ascending unless
    ``ordered`` is False (for callers that sort anyway)."""
    timed = commits.where(F.col("committed_at").isNotNull())
    counts = timed.groupBy(week_label("committed_at").alias("week")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.orderBy("week") if ordered else counts


def weekly_commits_by_repo(commits: DataFrame) -> DataFrame:
    """Commits per repository and week label."""
    timed = commits.where(F.col("committed_at").isNotNull())
    counts = timed.groupBy("repo", week_label("committed_at").alias("week")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.orderBy("repo", "week")


def recent_weekly_commits(commits: DataFrame, k: int = 3, ordered: bool = True) -> DataFrame:
    """The ``k`` latest week labels that have commits, oldest first."""
    latest = weekly_commits(commits, ordered=False).orderBy(F.col("week").desc()).limit(k)
    return latest.orderBy("week") if ordered else latest


def commit_heatmap(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Commits per local weekday (0 = Sunday) and hour in zone ``tz``; only
    cells with commits are listed."""
    timed = commits.where(F.col("committed_at").isNotNull())
    cells = timed.groupBy(
        local_weekday("committed_at", tz).alias("dow"),
        local_hour("committed_at", tz).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("count"))
    return cells


def code_churn(stats: DataFrame) -> DataFrame:
    """Additions and deletions summed over repositories per exact ``week_ts``,
    ascending, labelled with the UTC date."""
    sums = stats.groupBy("week_ts").agg(
        F.sum("additions").cast("long").alias("additions"),
        F.sum("deletions").cast("long").alias("deletions"),
    )
    return sums.orderBy("week_ts").select(
        epoch_day_label("week_ts").alias("week"), "additions", "deletions"
    )


# ---------------------------------------------------------------- people


def _count_by(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Reviews per reviewer, busiest first, bots and ``unknown`` included,
    every reviewer ranked."""
    return rank_all(_count_by(reviews, "reviewer"), "reviewer")


def top_reviewers(reviews: DataFrame, k: int = 10, ordered: bool = True) -> DataFrame:
    """The ``k`` busiest reviewers, bots included."""
    return top_k(_count_by(reviews, "reviewer"), "reviewer", k, ordered=ordered)


def top_human_reviewers(reviews: DataFrame, k: int = 20, ordered: bool = True) -> DataFrame:
    """The ``k`` busiest reviewers whose login does not mark a bot."""
    humans = reviews.where(~is_bot("reviewer"))
    return top_k(_count_by(humans, "reviewer"), "reviewer", k, ordered=ordered)


def top_commit_authors(commits: DataFrame, k: int = 20, ordered: bool = True) -> DataFrame:
    """The ``k`` commit author names with the most commits, unfiltered;
    names compare exactly."""
    return top_k(_count_by(commits, "author"), "author", k, ordered=ordered)


def top_commit_authors_by_repo(commits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` commit author names with the most commits in each repository."""
    counts = commits.groupBy("repo", "author").agg(F.count(F.lit(1)).alias("count"))
    return top_k_per_group(counts, "repo", "author", k)


def top_pr_authors(prs: DataFrame, k: int = 20, ordered: bool = True) -> DataFrame:
    """The ``k`` PR authors with the most PRs; the unknown author ``''`` is
    left out, bots stay."""
    known = prs.where(F.col("author") != F.lit(""))
    return top_k(_count_by(known, "author"), "author", k, ordered=ordered)


# ---------------------------------------------------------------- review turnaround


def review_waits(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """First eligible review of every stored PR and the wait since creation."""
    return first_eligible_reviews(reviews, prs)


def review_turnaround_by_repo(
    prs: DataFrame, reviews: DataFrame, ordered: bool = True
) -> DataFrame:
    """Mean wait to the first eligible review per repository, hours to one
    decimal; repositories without a timed wait are absent. Sorted by
    repository unless ``ordered`` is False."""
    waits = review_waits(prs, reviews)
    agg = waits.groupBy("repo").agg(
        F.sum("wait_seconds").alias("total"), F.count("wait_seconds").alias("n")
    )
    out = agg.where(F.col("n") > 0).select(
        "repo",
        round_half_up_tenths(tenths_of_mean(F.col("total"), F.col("n"))).alias("avg_hours"),
    )
    return out.orderBy("repo") if ordered else out


def review_turnaround_overall(by_repo: DataFrame) -> DataFrame:
    """Unweighted mean of the per-repository figures, rounded again; 0.0 when
    there are none. The figures are summed as integer tenths."""
    tenths = F.round(F.col("avg_hours") * 10).cast("long")
    agg = by_repo.agg(F.sum(tenths).alias("t"), F.count(F.lit(1)).alias("n"))
    overall = F.when(F.col("n") > 0, tenths_of_ratio(F.col("t"), F.col("n") * 10))
    return agg.select(
        F.coalesce(round_half_up_tenths(overall), F.lit(0.0)).alias("avg_hours")
    )


def review_turnaround_by_week(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean wait to the first eligible review per repository and week label of
    PR creation, hours to one decimal, with the number of PRs behind each
    figure: the trend behind ``review_turnaround_by_repo``."""
    waits = review_waits(prs, reviews).where(F.col("wait_seconds").isNotNull())
    created = prs.select("repo", "number", week_label("created_at").alias("week"))
    per_pr = waits.join(created, ["repo", "number"])
    agg = per_pr.groupBy("repo", "week").agg(
        F.sum("wait_seconds").alias("total"), F.count(F.lit(1)).alias("prs")
    )
    return agg.select(
        "repo",
        "week",
        "prs",
        round_half_up_tenths(tenths_of_mean(F.col("total"), F.col("prs"))).alias("avg_hours"),
    ).orderBy("repo", "week")


def lead_time_percentiles_by_repo(prs: DataFrame, percentiles=(0.5, 0.9)) -> DataFrame:
    """Median and 90th-percentile lead time per repository, in hours: the
    exact nearest-rank values.

    PRs are counted per lead time first, so a running count finds the ranks
    among distinct lead times, however many PRs a repository has."""
    counts = pr_lead_times(prs).groupBy("repo", "lead_seconds").agg(F.count("*").alias("n"))
    so_far = Window.partitionBy("repo").orderBy("lead_seconds")
    ranked = counts.withColumns(
        {"rank": F.sum("n").over(so_far), "merged": F.sum("n").over(Window.partitionBy("repo"))}
    )
    return (
        ranked.groupBy("repo")
        .agg(
            F.first("merged").alias("merged"),
            *[
                F.min(F.when(F.col("rank") >= F.ceil(F.col("merged") * q), F.col("lead_seconds") / 3600.0)).alias(
                    f"p{round(q * 100)}_hours"
                )
                for q in percentiles
            ],
        )
        .orderBy("repo")
    )


def open_pull_requests(pr_records: DataFrame, runs: DataFrame) -> DataFrame:
    """PRs that were open when last listed, with that time and how long they had
    been open at their repository's newest ``as_of``, longest first.

    A run lists little beyond its lookback window, so a stale PR is found only in
    older runs: its last listing over all runs counts, by ``as_of``, whenever
    those runs landed. Times are parsed as in the normalizers."""
    newest = runs.groupBy("org", "repo").agg(F.max("as_of").alias("newest"))
    rows = pr_records.join(runs.select("run_id", "as_of"), "run_id").select(
        "org",
        "repo",
        "number",
        F.struct("as_of", "run_id", -F.col("page"), -F.col("position")).alias("at"),
        F.struct(
            "title",
            F.coalesce(F.col("user.login"), F.lit("")).alias("author"),
            parse_instant("created_at").alias("created_at"),
            F.col("as_of").alias("last_seen"),
            ((F.col("state") == "open") & parse_instant("merged_at").isNull()).alias("open"),
        ).alias("pr"),
    )
    last = rows.groupBy("org", "repo", "number").agg(F.max_by("pr", "at").alias("pr"))
    return (
        last.where("pr.open AND pr.created_at IS NOT NULL")
        .join(newest, ["org", "repo"])
        .select(
            "org",
            "repo",
            "number",
            "pr.title",
            "pr.author",
            "pr.created_at",
            "pr.last_seen",
            (seconds_between("pr.created_at", "newest") / F.lit(3600.0)).alias("open_hours"),
        )
        .orderBy(F.col("open_hours").desc(), "org", "repo", "number")
    )
