"""Export the seven reports as JSON documents, one file per report.

Field names are those the reporting API serves: ``summary``, ``timeseries``,
``heatmap``, ``pr-distribution``, ``review-turnaround``, ``code-churn`` and
``contributors``. Documents are built with ``to_json`` inside Spark and written
as text partitioned by report, so nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from repolens.functions import epoch_day_label, lead_bucket_label, lead_bucket_order
from repolens.operators.metrics import commit_heatmap, pr_lead_times
from repolens.plans.reports import (
    contributors_report,
    review_turnaround_report,
    summary_report,
    timeseries_report,
)
from repolens.sources.store import Store

REPORT_NAMES = (
    "summary",
    "timeseries",
    "heatmap",
    "pr-distribution",
    "review-turnaround",
    "code-churn",
    "contributors",
)

_JSON = {"ignoreNullFields": "false"}


def _object(name: str, df: DataFrame) -> DataFrame:
    """A one-row report as a JSON object of its columns."""
    return df.select(
        F.lit(name).alias("report"),
        F.to_json(F.struct(*df.columns), _JSON).alias("document"),
    )


def _array(name: str, df: DataFrame, order: list[str], fields: list[str]) -> DataFrame:
    """A report whose rows form a JSON array of ``fields``, sorted by ``order``."""
    keyed = F.struct(F.struct(*order).alias("k"), F.struct(*fields).alias("v"))
    items = F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["v"])
    return df.agg(F.to_json(items, _JSON).alias("document")).select(
        F.lit(name).alias("report"), "document"
    )


def report_documents(store: Store, tz: str = "UTC") -> DataFrame:
    """One row per report: its name and JSON document."""
    buckets = (
        pr_lead_times(store.pull_requests)
        .groupBy(lead_bucket_order("lead_seconds").alias("ord"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("bucket", lead_bucket_label(F.col("ord")))
    )
    churn = (
        store.weekly_code_stats.groupBy("week_ts")
        .agg(
            F.sum("additions").cast("long").alias("additions"),
            F.sum("deletions").cast("long").alias("deletions"),
        )
        .withColumn("week", epoch_day_label("week_ts"))
    )
    parts = [
        _object("summary", summary_report(store)),
        _object("timeseries", timeseries_report(store)),
        _array("heatmap", commit_heatmap(store.commits, tz), ["dow", "hour"], ["dow", "hour", "count"]),
        _array("pr-distribution", buckets, ["ord"], ["bucket", "count"]),
        _object("review-turnaround", review_turnaround_report(store)),
        _array("code-churn", churn, ["week_ts"], ["week", "additions", "deletions"]),
        _object("contributors", contributors_report(store)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def export_reports(store: Store, folder: str, tz: str = "UTC") -> None:
    """Write each report's JSON document to ``<folder>/report=<name>/``."""
    docs = report_documents(store, tz).repartition(len(REPORT_NAMES), "report")
    docs.write.mode("overwrite").partitionBy("report").text(folder)


def read_exported_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported documents back: one row per report."""
    schema = StructType(
        [StructField("value", StringType()), StructField("report", StringType())]
    )
    docs = spark.read.schema(schema).option("wholetext", "true").text(folder)
    return docs.select("report", F.trim("value").alias("document")).orderBy("report")
