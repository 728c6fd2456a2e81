"""Landed records that collection drops or can't fully read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions import parse_instant

FAULTS = "array<struct<field:string,value:string,dropped:boolean>>"


def _fault(field: str, value: Column, dropped: bool, faulty: Column) -> Column:
    return F.when(faulty, F.struct(F.lit(field).alias("field"), value.alias("value"), F.lit(dropped).alias("dropped")))


def _unusable(field: str, value: Column) -> Column:
    """A time that the record needs: null, empty and other text drop it."""
    return _fault(field, value, True, parse_instant(value).isNull())


def _garbled(field: str, value: Column) -> Column:
    """A time that the record can do without: only text that isn't a time is a fault."""
    return _fault(field, value, False, (value != "") & parse_instant(value).isNull())


def faulty_records(pr_records: DataFrame, review_records: DataFrame, commit_records: DataFrame) -> dict[str, DataFrame]:
    """The faulty records of each kind, complete as landed and once each, with their ``faults``: field, value and
    whether the record is dropped for it."""
    author = F.col("commit.author")
    checks = {
        "pull_request": (pr_records, [_unusable("created_at", F.col("created_at")), _garbled("merged_at", F.col("merged_at"))]),
        "review": (review_records, [_garbled("submitted_at", F.col("submitted_at"))]),
        "commit": (commit_records, [_fault("name", author["name"], True, author["name"].isNull()), _unusable("date", author["date"])]),
    }
    return {
        kind: records.withColumn("faults", F.array_compact(F.array(*faults)).cast(FAULTS)).where(F.size("faults") > 0).distinct()
        for kind, (records, faults) in checks.items()
    }


def list_faults(records: dict[str, DataFrame]) -> DataFrame:
    """One row for each fault of the records that ``faulty_records`` gives."""
    number = {"pull_request": F.col("number"), "review": F.col("pr_number"), "commit": F.lit(0).cast("long")}
    rows = [
        found.select(F.lit(kind).alias("kind"), "org", "repo", "run_id", number[kind].alias("pr_number"), "page", "position", F.inline("faults"))
        for kind, found in records.items()
    ]
    return reduce(DataFrame.unionByName, rows)
