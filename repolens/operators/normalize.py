"""Flatten landed records into typed rows of the stored tables.

Each normalizer keeps the landing key (``run_id``, ``page``, ``position`` and,
for reviews, ``pr_number``), which is the arrival order the merges use. They do
not remove pages that landed twice: the merges are immune to such copies, and
``drop_landing_copies`` removes them where a count would see them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions import parse_instant

PR_KEY = ["run_id", "page", "position"]
REVIEW_KEY = ["run_id", "pr_number", "page", "position"]
COMMIT_KEY = ["run_id", "page", "position"]


def repo_name(qualify: bool = False) -> Column:
    """The stored repository name: the bare name as landed, or ``org/repo``
    when ``qualify`` is set, so same-named repositories of two orgs stay apart."""
    if qualify:
        return F.concat_ws("/", F.col("org"), F.col("repo")).alias("repo")
    return F.col("repo")


def drop_landing_copies(df: DataFrame) -> DataFrame:
    """Remove rows repeated exactly, such as a page that landed twice.

    Rows that share a landing key are copies, so after projecting only the
    needed columns a plain ``distinct`` equals deduplication by the key, and it
    runs as a hash aggregation with map-side combining."""
    return df.distinct()


def normalize_pull_requests(pr_records: DataFrame, qualify: bool = False) -> DataFrame:
    """PR rows: author is ``user.login`` or ``''``; times parsed to instants;
    records without a parseable creation time are dropped. No lookback here."""
    rows = pr_records.select(
        *PR_KEY,
        repo_name(qualify),
        "number",
        "title",
        F.coalesce(F.col("user.login"), F.lit("")).alias("author"),
        parse_instant("created_at").alias("created_at"),
        parse_instant("merged_at").alias("merged_at"),
    )
    return rows.where(F.col("created_at").isNotNull())


def normalize_commits(commit_records: DataFrame, qualify: bool = False, extra: list[Column] | None = None) -> DataFrame:
    """Commit rows: the author's display name as landed and the author time
    (not the committer time). Records without author, name or a parseable date
    are dropped; message and committer are only read when ``extra`` columns ask for them."""
    rows = commit_records.select(
        *COMMIT_KEY,
        "sha",
        repo_name(qualify),
        F.col("commit.author.name").alias("author"),
        parse_instant(F.col("commit.author.date")).alias("committed_at"),
        *(extra or []),
    )
    return rows.where(F.col("author").isNotNull() & F.col("committed_at").isNotNull())


def normalize_reviews(review_records: DataFrame, qualify: bool = False) -> DataFrame:
    """Review rows: reviewer is ``user.login`` or ``'unknown'``; state as landed
    or ``''``; submission time parsed. Nothing is dropped."""
    return review_records.select(
        *REVIEW_KEY,
        "id",
        repo_name(qualify),
        F.coalesce(F.col("user.login"), F.lit("unknown")).alias("reviewer"),
        parse_instant("submitted_at").alias("submitted_at"),
        F.coalesce(F.col("state"), F.lit("")).alias("state"),
    )


def normalize_code_frequency(responses: DataFrame, qualify: bool = False) -> DataFrame:
    """One row per week of each run's first usable answer.

    A run's answer is its lowest attempt whose ``weeks`` list is non-null and
    non-empty. Each ``[week, additions, -deletions]`` triple becomes
    ``week_ts``, ``additions`` and ``abs(deletions)``; ``week_ts`` is kept as
    sent and additions are not made absolute.

    The first attempt per run is found on the small ``(run_id, attempt)``
    projection, so the week arrays themselves are never aggregated.
    """
    usable = responses.where(F.size("weeks") > 0).select(
        "run_id", "attempt", repo_name(qualify), "weeks"
    )
    first = usable.groupBy("run_id").agg(F.min("attempt").alias("attempt"))
    chosen = usable.join(first, ["run_id", "attempt"], "left_semi")
    exploded = chosen.select(
        "run_id", "repo", F.posexplode("weeks").alias("position", "t")
    )
    return exploded.select(
        "run_id",
        F.col("position").cast("int").alias("position"),
        "repo",
        F.get("t", 0).alias("week_ts"),
        F.get("t", 1).alias("additions"),
        F.abs(F.get("t", 2)).alias("deletions"),
    )
