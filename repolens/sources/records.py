"""Landed records kept as Parquet tables, one folder of tables per landing.

A landing folder holds ``<table>.parquet`` for each table in
``repolens.schemas.RECORD_SCHEMAS``. Every read declares its schema, so column
pruning and filter pushdown reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.schemas import RECORD_SCHEMAS


def read_records(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One landed table, read with its declared schema."""
    return spark.read.schema(RECORD_SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


class Landing:
    """The landed tables of one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_records(self.spark, self.folder, name)

    @property
    def runs(self) -> DataFrame:
        return self.table("collection_runs")

    @property
    def pr_records(self) -> DataFrame:
        return self.table("pr_records")

    @property
    def review_records(self) -> DataFrame:
        return self.table("review_records")

    @property
    def commit_records(self) -> DataFrame:
        return self.table("commit_records")

    @property
    def code_frequency_responses(self) -> DataFrame:
        return self.table("code_frequency_responses")

    @property
    def legacy_pull_requests(self) -> DataFrame:
        return self.table("legacy_pull_requests")

    @property
    def legacy_reviews(self) -> DataFrame:
        return self.table("legacy_reviews")
