"""Ranked lists: top-k and a full distributed ranking.

Order is count descending, then name ascending in code-point order (Spark
compares strings by their UTF-8 bytes, which is code-point order), so ties
never leave the set of rows open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.session import ensure_checkpoint_dir


def rank_order(name: str, count: str = "count") -> list[Column]:
    return [F.col(count).desc(), F.col(name).asc()]


def top_k(
    counts: DataFrame, name: str, k: int, count: str = "count", ordered: bool = True
) -> DataFrame:
    """The first ``k`` rows by count, ties by name, with a 1-based ``rank``,
    sorted by rank unless ``ordered`` is False (for callers that sort anyway).

    The limit runs as a distributed top-k (each task keeps k rows), so the
    single-partition window only ever sees k rows."""
    order = rank_order(name, count)
    best = counts.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    ranked = ranked.select("rank", name, count)
    return ranked.orderBy("rank") if ordered else ranked


def top_k_per_group(
    counts: DataFrame, group: str, name: str, k: int, count: str = "count"
) -> DataFrame:
    """The first ``k`` rows of every group. The ``rank <= k`` filter is planned
    as a group limit before the shuffle, so a hot group ships only k rows per
    task."""
    w = Window.partitionBy(group).orderBy(*rank_order(name, count))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", name, count)


def rank_all(counts: DataFrame, name: str, count: str = "count") -> DataFrame:
    """Every row with its 1-based ``rank``, sorted by it."""
    return rank_rows(counts, rank_order(name, count)).select("rank", name, count).orderBy("rank")


def rank_rows(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Adds the 1-based ``rank`` of every row in ``order``, without moving all rows to one task.

    Rows are range-partitioned on the order, numbered within each partition,
    and shifted by the sizes of the partitions before them. The partitioned
    rows are checkpointed first so that both uses see the same partitions; the
    offsets table has one row per partition and is broadcast."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = rows.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = parts.withColumn("_row", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    rank = (F.col("_offset") + F.col("_row")).cast("long")
    return local.join(F.broadcast(offsets), "_part").withColumn("rank", rank).drop("_part", "_row", "_offset")
