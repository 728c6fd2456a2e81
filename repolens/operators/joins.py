"""Equi-joins between PRs and reviews, and the dense heatmap grid.

PR numbers repeat across repositories, so ``repo`` (or ``run_id``, which names
one repository) is always part of a PR key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.functions import is_bot, seconds_between

ELIGIBLE_STATES = ("APPROVED", "CHANGES_REQUESTED", "COMMENTED")

# Weekday names for dow 0 (Sunday) to 6 (Saturday), as the dashboard shows them.
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def review_counts(reviews: DataFrame) -> DataFrame:
    """Review rows per ``(run_id, pr_number)``; pass rows without copies."""
    return reviews.groupBy("run_id", "pr_number").agg(
        F.count(F.lit(1)).alias("review_count")
    )


def with_review_counts(prs_in_window: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each windowed PR row with the number of reviews its run landed for it,
    0 if none. Counts are aggregated before the join, so the join sees one row
    per reviewed PR."""
    counts = review_counts(reviews).withColumnRenamed("pr_number", "number")
    joined = prs_in_window.join(counts, ["run_id", "number"], "left")
    return joined.withColumn("review_count", F.coalesce("review_count", F.lit(0)).cast("long"))


def attach_review_counts(prs_in_window: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per distinct ``(run_id, number)`` a run kept, with its repo and
    the count of review records that run landed for it. Every review counts:
    bots, self-reviews, pending and dismissed ones."""
    keys = prs_in_window.select("run_id", "repo", "number").distinct()
    return with_review_counts(keys, reviews).select("run_id", "repo", "number", "review_count")


def reviews_of_collected_prs(reviews: DataFrame, prs_in_window: DataFrame) -> DataFrame:
    """Reviews whose PR the same run kept inside its window, whatever the
    review's own time."""
    kept = prs_in_window.select("run_id", F.col("number").alias("pr_number"))
    return reviews.join(kept, ["run_id", "pr_number"], "left_semi")


def _eligible(reviews: DataFrame) -> DataFrame:
    return reviews.where(~is_bot("reviewer") & F.col("state").isin(*ELIGIBLE_STATES))


def _not_self_review() -> Column:
    return (F.col("author") == F.lit("")) | (F.col("reviewer") != F.col("author"))


def eligible_reviews(reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """Stored reviews that count for turnaround, with their PR's ``created_at``:
    human reviewer, a real review state, not by the PR's author, and attached to
    a stored PR. Filters run before the join; the author test is the join's
    residual condition. Rows keep their multiplicity."""
    pr_side = prs.select(
        "repo", F.col("number").alias("pr_number"), "author", "created_at"
    )
    joined = _eligible(reviews).join(pr_side, ["repo", "pr_number"])
    return joined.where(_not_self_review()).select(
        "repo", "pr_number", "reviewer", "submitted_at", "state", "created_at"
    )


def first_review_per_pr(eligible: DataFrame) -> DataFrame:
    """Earliest eligible review per PR and the wait since creation.

    ``first_review_at`` is null when any eligible review of the PR lacks a time:
    such a review sorts first, so the PR leaves the averages."""
    grouped = eligible.groupBy("repo", "pr_number", "created_at").agg(
        F.min("submitted_at").alias("earliest"),
        F.count(F.lit(1)).alias("n"),
        F.count("submitted_at").alias("n_timed"),
    )
    return _first_review(grouped)


def _first_review(grouped: DataFrame) -> DataFrame:
    first = F.when(F.col("n") == F.col("n_timed"), F.col("earliest"))
    return grouped.select(
        "repo",
        F.col("pr_number").alias("number"),
        first.alias("first_review_at"),
        seconds_between("created_at", first).alias("wait_seconds"),
    )


def first_eligible_reviews(reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """``first_review_per_pr`` over the eligible reviews of stored PRs, with
    reviews pre-aggregated per ``(repo, pr_number, reviewer)`` before the join.

    The join then sees at most one row per reviewer of a PR, however many
    times reviews were collected, so a PR with a flood of reviews neither
    ships them all nor lands them in one task; the partial aggregation
    collapses them map-side."""
    per_reviewer = _eligible(reviews).groupBy("repo", "pr_number", "reviewer").agg(
        F.min("submitted_at").alias("earliest"),
        F.count(F.lit(1)).alias("n"),
        F.count("submitted_at").alias("n_timed"),
    )
    pr_side = prs.select("repo", F.col("number").alias("pr_number"), "author", "created_at")
    joined = per_reviewer.join(pr_side, ["repo", "pr_number"]).where(_not_self_review())
    grouped = joined.groupBy("repo", "pr_number", "created_at").agg(
        F.min("earliest").alias("earliest"),
        F.sum("n").alias("n"),
        F.sum("n_timed").alias("n_timed"),
    )
    return _first_review(grouped)


def dense_heatmap(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Zero-fill weekday-by-hour counts to all 168 cells with display intensity.

    ``intensity`` is 0.05 for an empty cell, else ``0.15 + 0.85 * count / peak``
    with ``peak`` the greatest count, at least 1. The grid always has 168 rows,
    so the peak is a window over a fixed, small frame."""
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("dow"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    filled = grid.join(cells, ["dow", "hour"], "left").select(
        "dow", "hour", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )
    peak = F.greatest(F.max("count").over(Window.partitionBy()), F.lit(1))
    intensity = F.when(F.col("count") == 0, F.lit(0.05)).otherwise(
        F.lit(0.15) + F.lit(0.85) * F.col("count") / peak
    )
    days = F.array(*[F.lit(d) for d in DAY_NAMES])
    return filled.select(
        "dow",
        F.get(days, F.col("dow")).alias("day"),
        "hour",
        "count",
        intensity.cast("double").alias("intensity"),
    ).orderBy("dow", "hour")
