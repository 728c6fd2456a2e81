"""The change feed of a store: for each run the rows that it added or changed, as they stood after it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.operators.states import RULES, Rule, as_states
from repolens.plans.ingest import RunBatch
from repolens.schemas import STORE_SCHEMAS, STORE_TABLES
from repolens.sources.store import Store


def changes(rows: DataFrame, rule: Rule) -> DataFrame:
    """What each run changes in a table: ``run_id``, ``added`` (else changed) and the row after the run.

    A key keeps the values of its first landing and takes the others from each later run. A later run changes a
    row when those differ from what the run before it brought, so all runs are compared in one pass."""
    by_run = as_states(rows, Rule(rule.table, ["run_id", *rule.key], rule.first, rule.last), keep=["run_id"])
    runs = Window.partitionBy(*rule.key).orderBy("run_id")
    values = F.struct(F.lit(0), *rule.last)
    seen = by_run.withColumns({"before": F.lag(values).over(runs), **{f"first_{c}": F.first(c).over(runs) for c in rule.first}})
    changed = seen.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(values))
    columns = [F.col(f"first_{c}" if c in rule.first else c).alias(c) for c in STORE_SCHEMAS[rule.table].fieldNames()]
    return changed.select("run_id", F.col("before").isNull().alias("added"), *columns)


def write_feed(batch: RunBatch, folder: str) -> None:
    """Write the changes of all runs of a batch, one folder for each table. Rows that no run touches are not written."""
    tables = {"pull_requests": batch.prs, "commits": batch.commits, "reviews": batch.reviews, "weekly_code_stats": batch.weekly}
    for name, rows in tables.items():
        changes(rows, RULES[name]).write.parquet(f"{folder}/{name}")


def read_feed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{folder}/{name}") for name in STORE_TABLES}


def store_after(feed: dict[str, DataFrame], run_id: Column) -> Store:
    """The four tables as they stood after a run: the latest row of each key."""
    def table(name: str) -> DataFrame:
        columns = STORE_SCHEMAS[name].fieldNames()
        row = F.max_by(F.struct(*columns), "run_id").alias("row")
        return feed[name].where(F.col("run_id") <= run_id).groupBy(*RULES[name].key).agg(row).select("row.*")

    return Store(**{name: table(name) for name in STORE_TABLES})


def count_changes(feed: dict[str, DataFrame], runs: DataFrame) -> DataFrame:
    """Added and changed rows for each run and table, 0 where a run did nothing."""
    tagged = [rows.select("run_id", F.lit(name).alias("table"), "added") for name, rows in feed.items()]
    every = runs.select("run_id", F.explode(F.array(*map(F.lit, STORE_TABLES))).alias("table"), F.lit(None).cast("boolean").alias("added"))
    rows = reduce(DataFrame.unionByName, tagged, every)
    return rows.groupBy("run_id", "table").agg(F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("changed"))
