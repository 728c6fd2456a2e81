"""Merged changes: merges that a store missed, and the way from the first commit to the merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions import seconds_between
from repolens.operators.normalize import COMMIT_KEY, normalize_commits, normalize_pull_requests


def find_missed_merges(prs: DataFrame, pr_records: DataFrame, runs: DataFrame) -> DataFrame:
    """The stored PRs with ``found_at``: the merge time that a PR without one has in the latest listing (by ``as_of``)
    that shows a merge; null for all others. Listings count whether or not their run's window holds the PR."""
    merged = normalize_pull_requests(pr_records, qualify=True).where("merged_at IS NOT NULL").join(runs.select("run_id", "as_of"), "run_id")
    latest = merged.groupBy("repo", "number").agg(F.max_by("merged_at", F.struct("as_of", "run_id", "page", "position")).alias("found_at"))
    found = F.when(F.col("merged_at").isNull(), F.col("found_at"))
    return prs.join(latest, ["repo", "number"], "left").withColumn("found_at", found)


def with_found_merges(found: DataFrame) -> DataFrame:
    """The repaired PR table: as stored, but for the merge times that were found."""
    return found.withColumn("merged_at", F.coalesce("merged_at", "found_at")).drop("found_at")


def missed_merges(found: DataFrame) -> DataFrame:
    """The PRs whose merge was missed, with the merge time found and the lead time."""
    return found.where("found_at IS NOT NULL").select(
        "repo", "number", "created_at", F.col("found_at").alias("merged_at"), seconds_between("created_at", "found_at").alias("lead_seconds")
    )


def named_pull_request(message: Column) -> Column:
    """The number of the PR that a commit message names in its first line: ``Merge pull request #12 from ...``, or else
    ``... (#12)`` at the end. Null when there is none."""
    line = F.regexp_replace(F.substring_index(message, "\n", 1), r"(?U)\s+$", "")
    merge = F.regexp_extract(line, r"^Merge pull request #([1-9][0-9]*)(?: |$)", 1)
    squash = F.regexp_extract(line, r"\(#([1-9][0-9]*)\)$", 1)
    return F.coalesce(F.nullif(merge, F.lit("")), F.nullif(squash, F.lit(""))).try_cast("long")


def change_lead_times(prs: DataFrame, commit_records: DataFrame) -> DataFrame:
    """Each merged PR with the ``commits`` that name it, the earliest one's time, and the whole seconds to the merge
    from there or from the PR's creation, whichever is earlier.

    Both sides are named ``org/repo``. A commit that landed repeatedly counts as it first did. Messages are read
    where they lie; only the number they name is shuffled."""
    message = F.col("commit.message").alias("message")
    named = normalize_commits(commit_records, qualify=True, extra=[message]).withColumn("number", named_pull_request(F.col("message")))
    first = named.groupBy("repo", "sha").agg(F.min_by(F.struct("number", "committed_at"), F.struct(*COMMIT_KEY)).alias("c"))
    linked = first.where("c.number IS NOT NULL").groupBy("repo", F.col("c.number").alias("number")).agg(
        F.count("*").alias("commits"), F.min("c.committed_at").alias("first_commit_at")
    )
    start = F.least("created_at", "first_commit_at")  # skips a null
    return prs.where("merged_at IS NOT NULL").join(linked, ["repo", "number"], "left").select(
        "repo", "number", F.coalesce("commits", F.lit(0)).cast("long").alias("commits"), "first_commit_at", seconds_between(start, "merged_at").alias("lead_seconds")
    )
