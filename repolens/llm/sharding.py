"""Splits a table into shards of near equal size by sampled splitters.

A size-weighted sample of the keys gives quantile boundaries, and the records are
range-partitioned by them into several ranges a shard. The exact size of every
range then says where the shard boundaries fall, and the ranges that are too full
for one shard are divided inside, row by row. No shard differs from the mean by more
than one record, however uneven the keys are.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.ranges import long_table, range_of

#: Ranges for each shard or shuffle partition, and sampled keys for each range.
RANGES_EACH, SAMPLES_EACH = 4, 24


def text_key(text: Column, row_id: Column) -> Column:
    """A sort key that puts equal texts beside each other, in 40 bits, and orders
    them by their id's hash, in 24 bits, so that a very large group can be divided."""
    group = F.shiftleft(F.shiftright(F.xxhash64(text), 24), 24)
    return group.bitwiseOR(F.pmod(F.xxhash64(row_id), F.lit(1 << 24)))


def shard_by_size(docs: DataFrame, key: Column, size: Column, shards: int) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in each shard).

    Rows are laid out by ``key`` (a long; null sorts first) and cut into shards of
    equal total ``size`` (a long of at least 1; null counts as 1). Rows that are equal
    in key and size are interchangeable. Columns of the same names are replaced. An
    empty table gives an empty result.

    What reaches Spark's driver is bounded by the number of ranges, not by the rows.
    """
    spark = docs.sparkSession
    ranges = RANGES_EACH * max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.drop("shard", "slot").withColumns(
        {"_key": F.coalesce(key, F.lit(-(1 << 63))), "_size": F.coalesce(size, F.lit(1)).cast("long")}
    )
    total, count = rows.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    if not count:
        return rows.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")).drop("_key", "_size")

    # The mean size is added to each weight: neither bytes nor rows can crowd a range.
    weight = F.col("_size") + total / count
    chance = weight * (ranges * SAMPLES_EACH / (2 * total))
    drawn = F.pmod(F.xxhash64("_key", F.lit("draw")), F.lit(1 << 30)) / (1 << 30) < chance
    sample = sorted(r[0] for r in rows.where(drawn).select("_key").collect())
    splitters = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)} if sample else ())
    rows = rows.withColumn("_range", range_of(F.col("_key"), splitters))

    held = {r[0]: (r[1], r[2]) for r in rows.groupBy("_range").agg(F.sum("_size"), F.count("*")).collect()}
    sizes, counts = zip(*(held.get(i, (0, 0)) for i in range(len(splitters) + 1)), strict=True)
    size_before, rows_before = ([0, *accumulate(x)] for x in (sizes, counts))

    in_range = Window.partitionBy("_range").orderBy("_key", "_size")
    before = F.element_at(long_table(size_before), F.col("_range") + 1) + F.sum("_size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    place = F.element_at(long_table(rows_before), F.col("_range") + 1) + F.row_number().over(in_range) - 1
    placed = rows.withColumns({"_before": before, "_place": place}).withColumn(
        "shard", F.floor(F.col("_before") * shards / F.lit(total).cast("decimal(38,0)")).cast("int")
    )

    # A shard's first row: all rows before the range its boundary falls in, and those before it there.
    cut = {s: max(i for i, x in enumerate(size_before[:-1]) if x * shards <= s * total and sizes[i]) for s in range(1, shards)}
    inside = placed.where(F.col("_range").isin(sorted(set(cut.values())))).groupBy("_range", "shard").count().collect()
    starts = [0, *(rows_before[r] + sum(x["count"] for x in inside if x["_range"] == r and x["shard"] < s) for s, r in cut.items())]
    slot = F.col("_place") - F.element_at(long_table(starts), F.col("shard") + 1)
    return placed.withColumn("slot", slot).drop("_key", "_size", "_range", "_before", "_place")
