"""The store: four Parquet tables with fixed schemas under one folder.

``<store>/pull_requests``, ``<store>/commits``, ``<store>/reviews`` and
``<store>/weekly_code_stats``. A store is written whole into a new folder and
never overwritten while it is read; a refresh writes the next version beside it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.schemas import STORE_SCHEMAS, STORE_TABLES


@dataclass(frozen=True)
class Store:
    """The four stored tables as DataFrames."""

    pull_requests: DataFrame
    commits: DataFrame
    reviews: DataFrame
    weekly_code_stats: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STORE_TABLES}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns in schema order, cast to the fixed types."""
    schema = STORE_SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def write_store(store: Store, folder: str, mode: str = "overwrite") -> None:
    """Write the four tables under ``folder`` with their fixed schemas.

    The four writes are independent jobs, so they are submitted together and
    share the cluster instead of waiting for one another."""

    def write(item):
        name, df = item
        conform(df, name).write.mode(mode).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=len(STORE_TABLES)) as pool:
        list(pool.map(write, store.tables().items()))


def read_store(spark: SparkSession, folder: str) -> Store:
    """Scan the four tables with declared schemas. A missing folder or table is
    an error, never an empty result."""
    return Store(
        **{
            name: spark.read.schema(STORE_SCHEMAS[name]).parquet(f"{folder}/{name}")
            for name in STORE_TABLES
        }
    )


def scan_weekly_code_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stored weekly line counts ordered by week, then repository."""
    return read_store(spark, folder).weekly_code_stats.orderBy("week_ts", "repo")


def table_row_counts(store: Store) -> DataFrame:
    """One row per stored table: its name and row count.

    The four counts are tagged and unioned into one aggregation, so each table
    is scanned once and only partial counts move."""
    parts = [
        df.select(F.lit(name).alias("table")) for name, df in store.tables().items()
    ]
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionAll(part)
    spark = store.pull_requests.sparkSession
    names = spark.createDataFrame([(n, i) for i, n in enumerate(STORE_TABLES)], "table string, ord int")
    counts = tagged.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))
    return (
        names.join(counts, "table", "left")
        .select("table", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "ord")
        .orderBy("ord")
        .drop("ord")
    )
