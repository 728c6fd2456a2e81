"""What the runs' lookback windows cover, and what they leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions import cut_off
from repolens.operators.normalize import repo_name
from repolens.operators.ranking import rank_rows


def coverage_gaps(runs: DataFrame) -> DataFrame:
    """``repo`` (``org/repo``), ``gap_start`` and ``gap_end`` of each span between covered times that no run covers.

    A run covers the time from its cut-off to its ``as_of``. In order of their start, a window opens a gap when it
    starts after every earlier one has ended."""
    windows = runs.select(repo_name(qualify=True), cut_off().alias("gap_end"), "as_of").where("gap_end <= as_of")
    earlier = Window.partitionBy("repo").orderBy("gap_end", "as_of").rowsBetween(Window.unboundedPreceding, -1)
    ends = windows.withColumn("gap_start", F.max("as_of").over(earlier))
    return ends.where("gap_start < gap_end").select("repo", "gap_start", "gap_end")


def plan_recollection(runs: DataFrame, weekly: DataFrame) -> DataFrame:
    """The gaps, ranked by the lines that changed in the weeks which start in them: the most missed activity first.

    Gaps of a repository don't overlap, so each week belongs to the latest gap that starts before it, if it isn't over by
    then. One pass over both in order of time finds it, however many gaps and weeks there are."""
    gaps = coverage_gaps(runs)
    weeks = weekly.select(
        "repo", F.timestamp_seconds("week_ts").alias("at"), F.lit(1).alias("is_week"), (F.col("additions") + F.col("deletions")).alias("lines")
    )
    both = gaps.select("repo", F.col("gap_start").alias("at"), F.lit(0).alias("is_week"), F.lit(0).cast("long").alias("lines"), F.struct("gap_start", "gap_end").alias("gap"))
    both = both.unionByName(weeks, allowMissingColumns=True)
    so_far = Window.partitionBy("repo").orderBy("at", "is_week").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("gap", F.last("gap", ignorenulls=True).over(so_far)).where("at < gap.gap_end")
    sums = placed.groupBy("repo", "gap").agg(F.sum("lines").alias("lines_changed"))
    order = [F.col("lines_changed").desc(), F.col("repo"), F.col("gap_start")]
    ranked = rank_rows(sums.select("repo", "gap.gap_start", "gap.gap_end", "lines_changed"), order)
    return ranked.select("rank", "repo", "gap_start", "gap_end", "lines_changed")
