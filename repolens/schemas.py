"""Declared schemas for landed records, landed JSON pages and the stored tables.

Every read in the library uses one of these; nothing is inferred, so a
repository called ``007`` stays the text ``'007'`` and a column that an older
store lacks comes back as null instead of failing the read.
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER = _struct(("login", StringType()))
PERSON_TIME = _struct(("name", StringType()), ("date", StringType()))
COMMIT_PAYLOAD = _struct(
    ("author", PERSON_TIME),
    ("committer", PERSON_TIME),
    ("message", StringType()),
)
WEEK_TRIPLES = ArrayType(ArrayType(LongType()))

# ---------------------------------------------------------------- landed records
# One row per record of a fetched page, tagged with where it landed.

COLLECTION_RUNS = _struct(
    ("run_id", LongType()),
    ("org", StringType()),
    ("repo", StringType()),
    ("as_of", TimestampType()),
    ("lookback_days", IntegerType()),
    ("landed_at", TimestampType()),
)

PR_RECORDS = _struct(
    ("org", StringType()),
    ("repo", StringType()),
    ("run_id", LongType()),
    ("page", IntegerType()),
    ("position", IntegerType()),
    ("number", LongType()),
    ("title", StringType()),
    ("user", USER),
    ("state", StringType()),
    ("created_at", StringType()),
    ("merged_at", StringType()),
)

REVIEW_RECORDS = _struct(
    ("org", StringType()),
    ("repo", StringType()),
    ("run_id", LongType()),
    ("pr_number", LongType()),
    ("page", IntegerType()),
    ("position", IntegerType()),
    ("id", LongType()),
    ("user", USER),
    ("submitted_at", StringType()),
    ("state", StringType()),
)

COMMIT_RECORDS = _struct(
    ("org", StringType()),
    ("repo", StringType()),
    ("run_id", LongType()),
    ("page", IntegerType()),
    ("position", IntegerType()),
    ("sha", StringType()),
    ("commit", COMMIT_PAYLOAD),
)

CODE_FREQUENCY_RESPONSES = _struct(
    ("org", StringType()),
    ("repo", StringType()),
    ("run_id", LongType()),
    ("attempt", IntegerType()),
    ("status", IntegerType()),
    ("weeks", WEEK_TRIPLES),
)

# The older store, before landing began. Read with the current columns included
# (author, state) so that old and already-conformed tables load alike.
LEGACY_PULL_REQUESTS = _struct(
    ("id", LongType()),
    ("number", LongType()),
    ("repo", StringType()),
    ("title", StringType()),
    ("author", StringType()),
    ("created_at", StringType()),
    ("merged_at", StringType()),
    ("review_count", LongType()),
)

LEGACY_REVIEWS = _struct(
    ("id", LongType()),
    ("pr_number", LongType()),
    ("repo", StringType()),
    ("reviewer", StringType()),
    ("submitted_at", StringType()),
    ("state", StringType()),
)

RECORD_SCHEMAS = {
    "collection_runs": COLLECTION_RUNS,
    "pr_records": PR_RECORDS,
    "review_records": REVIEW_RECORDS,
    "commit_records": COMMIT_RECORDS,
    "code_frequency_responses": CODE_FREQUENCY_RESPONSES,
    "legacy_pull_requests": LEGACY_PULL_REQUESTS,
    "legacy_reviews": LEGACY_REVIEWS,
}

# ---------------------------------------------------------------- landed JSON pages
# Each page file is one JSON array of these elements.

PR_PAGE_ITEM = _struct(
    ("number", LongType()),
    ("title", StringType()),
    ("user", USER),
    ("state", StringType()),
    ("created_at", StringType()),
    ("merged_at", StringType()),
)

REVIEW_PAGE_ITEM = _struct(
    ("id", LongType()),
    ("user", USER),
    ("submitted_at", StringType()),
    ("state", StringType()),
)

COMMIT_PAGE_ITEM = _struct(("sha", StringType()), ("commit", COMMIT_PAYLOAD))

# ---------------------------------------------------------------- stored tables

PULL_REQUESTS = _struct(
    ("number", LongType()),
    ("repo", StringType()),
    ("title", StringType()),
    ("author", StringType()),
    ("created_at", TimestampType()),
    ("merged_at", TimestampType()),
    ("review_count", LongType()),
)

COMMITS = _struct(
    ("sha", StringType()),
    ("repo", StringType()),
    ("author", StringType()),
    ("committed_at", TimestampType()),
)

REVIEWS = _struct(
    ("pr_number", LongType()),
    ("repo", StringType()),
    ("reviewer", StringType()),
    ("submitted_at", TimestampType()),
    ("state", StringType()),
)

WEEKLY_CODE_STATS = _struct(
    ("week_ts", LongType()),
    ("repo", StringType()),
    ("additions", LongType()),
    ("deletions", LongType()),
)

STORE_SCHEMAS = {
    "pull_requests": PULL_REQUESTS,
    "commits": COMMITS,
    "reviews": REVIEWS,
    "weekly_code_stats": WEEKLY_CODE_STATS,
}

STORE_TABLES = tuple(STORE_SCHEMAS)
