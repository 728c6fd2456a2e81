"""Set-based merges of newly collected rows into the stored tables.

Each merge takes ``(current, candidates)`` and returns the new table. Current
rows always sort before candidates; candidates sort among themselves by their
arrival order ``seq``: run id, then (for reviews) PR number, then page, then
position. Because first-wins and last-wins only compare ``seq``, merging many
runs at once equals merging them one after another in run-id order, and pages
that landed twice change nothing.

Merging a batch onto a large stored table never shuffles the stored table:
the batch's keys split it, by a semi and an anti join, into the rows the batch
touches and the rows it leaves alone. Spark broadcasts the keys when their
measured size allows, so the stored table is only scanned, and only the
touched rows are aggregated with the batch. ``current`` may be None for a
store built from nothing, which leaves those joins out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

PR_SEQ = (("run_id", LongType()), ("page", IntegerType()), ("position", IntegerType()))
COMMIT_SEQ = PR_SEQ
REVIEW_SEQ = (
    ("run_id", LongType()),
    ("pr_number", LongType()),
    ("page", IntegerType()),
    ("position", IntegerType()),
)
WEEKLY_SEQ = (("run_id", LongType()), ("position", IntegerType()))

REVIEW_DEDUPE_KEY = ["repo", "pr_number", "reviewer", "submitted_at"]
PR_COLUMNS = ["number", "repo", "title", "author", "created_at", "merged_at", "review_count"]


# At most this many batch keys are shipped to every task of a merge. Above it
# the merge joins by shuffling both sides instead.
BROADCAST_KEY_ROWS = 500_000


def batch_keys(keys: DataFrame) -> DataFrame:
    """The keys a batch touches, marked for broadcast when a count proves there
    are at most ``BROADCAST_KEY_ROWS``; otherwise left to a shuffled join. The
    count stops as soon as the bound is passed."""
    n = keys.limit(BROADCAST_KEY_ROWS + 1).count()
    return F.broadcast(keys) if n <= BROADCAST_KEY_ROWS else keys


def arrival_seq(fields) -> Column:
    """Arrival order of a candidate row; sorts after every stored row."""
    return F.struct(
        F.lit(1).alias("tier"), *[F.col(n).cast(t).alias(n) for n, t in fields]
    ).alias("seq")


def stored_seq(fields) -> Column:
    """Order of a stored row: before every candidate."""
    return F.struct(
        F.lit(0).alias("tier"), *[F.lit(None).cast(t).alias(n) for n, t in fields]
    ).alias("seq")


def _first_and_last_pr(rows: DataFrame) -> DataFrame:
    # One aggregate per column: ``seq`` is unique within a key, so each picks
    # the same row, and a report that does not read a column (review_count,
    # say) lets Spark prune that aggregate and everything that feeds it.
    merged = rows.groupBy("repo", "number").agg(
        *[F.min_by(c, "seq").alias(c) for c in ("title", "created_at")],
        *[F.max_by(c, "seq").alias(c) for c in ("author", "merged_at", "review_count")],
    )
    return merged.select(
        "number",
        "repo",
        "title",
        "author",
        "created_at",
        "merged_at",
        F.col("review_count").cast("long").alias("review_count"),
    )


def upsert_pull_requests(current: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """One row per ``(repo, number)``: ``title`` and ``created_at`` from the
    earliest row, ``author``, ``merged_at`` and ``review_count`` from the
    latest, even when its ``merged_at`` is null."""
    values = ["repo", "number", "title", "author", "created_at", "merged_at", "review_count"]
    new = candidates.select(*values, arrival_seq(PR_SEQ))
    if current is None:
        return _first_and_last_pr(new)
    key = ["repo", "number"]
    keys = batch_keys(candidates.select(*key).distinct())
    touched = current.join(keys, key, "left_semi").select(*values, stored_seq(PR_SEQ))
    untouched = current.join(keys, key, "left_anti")
    merged = _first_and_last_pr(touched.unionByName(new))
    return untouched.select(*PR_COLUMNS).unionByName(merged)


def insert_new_commits(current: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """One row per ``sha``; the first landing wins and a stored commit is never
    changed. A commit shared by a fork belongs to the repository landed first."""
    seq = arrival_seq(COMMIT_SEQ)
    first = candidates.groupBy("sha").agg(
        *[F.min_by(c, seq).alias(c) for c in ("repo", "author", "committed_at")]
    )
    if current is None:
        return first
    stored = current.select("sha").join(batch_keys(first.select("sha")), "sha", "left_semi")
    new = first.join(stored, "sha", "left_anti")
    return current.select("sha", "repo", "author", "committed_at").unionByName(new)


def append_reviews(current: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Plain append: the stored reviews have no key, so a review collected by
    several runs is stored once per run."""
    cols = ["pr_number", "repo", "reviewer", "submitted_at", "state"]
    new = candidates.select(*cols)
    return new if current is None else current.select(*cols).unionByName(new)


def append_reviews_deduplicated(current: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Append only the first candidate per ``(repo, pr_number, reviewer,
    submitted_at)``, nulls equal, and only when that key is not stored yet; the
    first candidate supplies ``state``."""
    cols = ["pr_number", "repo", "reviewer", "submitted_at", "state"]
    first = candidates.groupBy(*REVIEW_DEDUPE_KEY).agg(
        F.min_by("state", arrival_seq(REVIEW_SEQ)).alias("state")
    )
    if current is None:
        return first.select(*cols)
    keys = batch_keys(first.select(*REVIEW_DEDUPE_KEY))
    stored_keys = current.select(*REVIEW_DEDUPE_KEY)
    touched = stored_keys.join(
        keys, [stored_keys[k].eqNullSafe(keys[k]) for k in REVIEW_DEDUPE_KEY], "left_semi"
    )
    new = first.join(
        touched, [first[k].eqNullSafe(touched[k]) for k in REVIEW_DEDUPE_KEY], "left_anti"
    )
    return current.select(*cols).unionByName(new.select(*cols))


def upsert_weekly_stats(current: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """One row per ``(repo, week_ts)``; the latest values replace earlier ones
    and are never summed."""
    seq = arrival_seq(WEEKLY_SEQ)
    last = candidates.groupBy("repo", "week_ts").agg(
        *[F.max_by(c, seq).alias(c) for c in ("additions", "deletions")]
    ).select("week_ts", "repo", "additions", "deletions")
    if current is None:
        return last
    keys = batch_keys(last.select("repo", "week_ts"))
    kept = current.join(keys, ["repo", "week_ts"], "left_anti")
    return kept.select("week_ts", "repo", "additions", "deletions").unionByName(last)
