"""Fork families: repositories that share commits, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.components import contract
from repolens.operators.normalize import repo_name
from repolens.session import stored


def fork_families(commit_records: DataFrame) -> DataFrame:
    """Every repository (``org/repo``) with its ``family``, the family's smallest name, its number of ``members``, and the
    distinct ``commits`` and ``shared_commits`` landed for it.

    Each shared commit links the repositories that have it to the first of them, so a commit that very many
    share makes one link for each, never one for each pair."""
    landed = commit_records.select("sha", repo_name(qualify=True)).distinct()
    # A sha is at most once in a repository, so its rows count its repositories.
    shared = landed.groupBy("sha").agg(F.count("*").alias("repos"), F.min("repo").alias("first")).where("repos > 1")
    marked = stored(landed.join(shared, "sha", "left").groupBy("repo", "first").agg(F.count("*").alias("commits")))
    counts = marked.groupBy("repo").agg(
        F.sum("commits").alias("commits"),
        F.coalesce(F.sum(F.when(F.col("first").isNotNull(), F.col("commits"))), F.lit(0)).alias("shared_commits"),
    )
    links = marked.where("first IS NOT NULL").select(F.col("first").alias("a"), F.col("repo").alias("b"))
    families = contract(counts.select(F.col("repo").alias("id"), F.col("repo").alias("label")), links)
    members = families.groupBy("label").agg(F.count("*").alias("members"))
    return (
        counts.join(families, F.col("repo") == F.col("id"))
        .join(members, "label")
        .select("repo", F.col("label").alias("family"), "members", "commits", "shared_commits")
    )
