"""People behind the spellings of commit author names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from repolens.functions import is_bot

#: The characters that Unicode counts as white space.
WHITE_SPACE = r"\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """A name in composed Unicode form and lower case, without white space at its ends and with single spaces inside.
    Accents, hyphens and punctuation stay. Spark has no function for the composed form."""
    lower = names.map(lambda name: unicodedata.normalize("NFC", name).lower(), na_action="ignore")
    return lower.str.replace(f"[{WHITE_SPACE}]+", " ", regex=True).str.strip(" ")


def commit_author_identities(commits: DataFrame) -> DataFrame:
    """One row for each person: the spelling with the most commits, how many ``spellings`` there are, and all their
    ``commits`` with the first and last time. Each spelling is folded once, after its commits are counted."""
    spellings = commits.groupBy("author").agg(
        F.count("*").alias("n"), F.min("committed_at").alias("first"), F.max("committed_at").alias("last")
    )
    people = spellings.withColumn("person", folded_name("author")).groupBy("person").agg(
        F.min_by("author", F.struct(-F.col("n"), "author")).alias("author"),
        F.count("*").alias("spellings"),
        F.sum("n").alias("commits"),
        F.min("first").alias("first_commit_at"),
        F.max("last").alias("last_commit_at"),
    )
    return people.drop("person")


def key_authors_by_repo(commits: DataFrame) -> DataFrame:
    """For each repository the fewest people who together wrote at least half of its commits, bots left out.

    People are first counted by their number of commits. A running sum over these few numbers, greatest first, finds
    where half is reached, however many people a repository has."""
    by_name = commits.where(~is_bot("author")).groupBy("repo", "author").agg(F.count("*").alias("n"))
    people = by_name.groupBy("repo", folded_name("author").alias("person")).agg(F.sum("n").alias("n"))
    levels = people.groupBy("repo", "n").agg(F.count("*").alias("people"))
    whole = Window.partitionBy("repo")
    above = whole.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    written = F.col("n") * F.col("people")
    levels = levels.withColumns({
        "commits": F.sum(written).over(whole),
        "before": F.coalesce(F.sum(written).over(above), F.lit(0)),
        "people_before": F.coalesce(F.sum("people").over(above), F.lit(0)),
    })
    # Twice the commits still lacking, over twice the commits of each person of this level, rounded up.
    lacking = F.col("commits") - 2 * F.col("before")
    needed = F.col("people_before") + F.expr("(commits - 2 * before + 2 * n - 1) div (2 * n)")
    return levels.groupBy("repo").agg(
        F.first("commits").alias("commits"),
        F.sum("people").alias("authors"),
        F.min(F.when((lacking > 0) & (lacking <= 2 * written), needed)).alias("key_authors"),
        (F.max("n") / F.first("commits")).alias("top_share"),
    )
