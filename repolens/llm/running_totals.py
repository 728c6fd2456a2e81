"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repolens.session import stored


def running_totals(rows: DataFrame, group: str, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Adds columns with the sums of long values over a group's rows, in order, up to each row.

    All rows are dealt over the tasks in order, so a group may span many tasks. Each adds up its own part; what
    the parts before it hold is sent to all tasks: at most one row for each task, since only its first group can have begun before.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = stored(rows.repartitionByRange(tasks, F.col(group), *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(group, "_part").agg(*(F.sum(value).alias(f"_{name}") for name, value in totals.items()))
    begun = sums.select(group, "_part", *(F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in totals))
    begun = begun.where(F.col(f"_{next(iter(totals))}").isNotNull())
    here = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    added = {name: F.sum(value).over(here) + F.coalesce(f"_{name}", F.lit(0)) for name, value in totals.items()}
    return parts.join(F.broadcast(begun), [group, "_part"], "left").withColumns(added).drop("_part", *(f"_{name}" for name in totals))
