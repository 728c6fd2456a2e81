"""Mergeable rows of the stored tables.

A stored row combines the first and the last landing of its key: a PR keeps its first title and takes its latest merge
time. Kept together with the arrival order of both landings, rows can be combined in any order and grouping with the same
result. A batch of runs therefore never needs the stored table to be added to it, and a run that lands
late finds its place among newer ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from repolens.operators.merge import REVIEW_DEDUPE_KEY
from repolens.schemas import STORE_SCHEMAS

ARRIVAL = StructType(
    [StructField("run_id", LongType()), StructField("pr_number", LongType())]
    + [StructField(name, IntegerType()) for name in ("page", "position")]
)
BEFORE_ALL_RUNS = -1


@dataclass(frozen=True)
class Rule:
    """A table's key, and which columns the first and the last landing of a key supply. Without a key, rows are
    only ever appended."""

    table: str
    key: list[str]
    first: list[str]
    last: list[str]


RULES = {
    "pull_requests": Rule("pull_requests", ["repo", "number"], ["title", "created_at"], ["author", "merged_at", "review_count"]),
    "commits": Rule("commits", ["sha"], ["repo", "author", "committed_at"], []),
    "reviews": Rule("reviews", REVIEW_DEDUPE_KEY, ["state"], []),
    "weekly_code_stats": Rule("weekly_code_stats", ["repo", "week_ts"], [], ["additions", "deletions"]),
}
EVERY_REVIEW = RULES | {"reviews": Rule("reviews", [], [], [])}


def state_schema(table: str) -> StructType:
    return StructType(STORE_SCHEMAS[table].fields + [StructField("first_seen", ARRIVAL), StructField("last_seen", ARRIVAL)])


def _arrival(rows: DataFrame) -> Column:
    known = {"run_id": F.lit(BEFORE_ALL_RUNS), "pr_number": F.lit(0), "page": F.lit(0), "position": F.lit(0)}
    known |= {name: F.col(name) for name in known if name in rows.columns}
    return F.struct(*[known[f.name].cast(f.dataType).alias(f.name) for f in ARRIVAL])


def as_states(rows: DataFrame, rule: Rule, keep: list[str] | None = None) -> DataFrame:
    """Collected rows, or rows of an older store that come before all runs, as states: one for each key. ``keep`` names
    columns of a wider key than the table's own."""
    columns = [*(keep or []), *state_schema(rule.table).fieldNames()]
    return combine(rows.withColumns({"first_seen": _arrival(rows), "last_seen": _arrival(rows)}).select(*columns), rule)


def combine(states: DataFrame, rule: Rule) -> DataFrame:
    """One state for each key. Copies of a key collapse before the shuffle."""
    if not rule.key:
        return states
    merged = states.groupBy(*rule.key).agg(
        *[F.min_by(c, "first_seen").alias(c) for c in rule.first],
        *[F.max_by(c, "last_seen").alias(c) for c in rule.last],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select(*states.columns)


def combine_parts(parts: list[DataFrame], rule: Rule) -> DataFrame:
    """One state for each key of several tables that each have a key once, the largest table first.

    Rows of the first table whose keys the others lack stay where they are. Spark sends the others' keys to
    all tasks when their measured size allows."""
    if not rule.key or len(parts) < 2:
        return reduce(DataFrame.unionByName, parts)
    largest, newer = parts[0], reduce(DataFrame.unionByName, parts[1:])
    if len(parts) > 2:
        newer = combine(newer, rule)
    keys = newer.select(*[F.col(c).alias(f"_{c}") for c in rule.key])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rule.key])
    touched = largest.join(keys, same, "left_semi").unionByName(newer)
    return largest.join(keys, same, "left_anti").unionByName(combine(touched, rule))
