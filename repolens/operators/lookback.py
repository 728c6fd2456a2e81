"""Lookback windows: each run keeps what falls at or after its own cut-off.

The cut-off comes from the run manifest (``as_of`` and ``lookback_days``), so
the records' order on the pages never matters. The manifest has one small row
per run; the join is an equi-join on ``run_id`` that Spark broadcasts when its
measured size allows and otherwise runs as a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions import cut_off


def run_cut_offs(runs: DataFrame) -> DataFrame:
    """``run_id`` and its ``cut_off`` instant."""
    return runs.select("run_id", cut_off("as_of", "lookback_days").alias("cut_off"))


def within_lookback(rows: DataFrame, runs: DataFrame, time_column: str) -> DataFrame:
    """Rows whose ``time_column`` is at or after their run's cut-off. Rows of
    runs missing from ``runs`` drop out."""
    joined = rows.join(run_cut_offs(runs), "run_id")
    return joined.where(F.col(time_column) >= F.col("cut_off")).drop("cut_off")


def lookback_pull_requests(prs: DataFrame, runs: DataFrame) -> DataFrame:
    """Normalized PR rows created inside their run's window, cut-off included."""
    return within_lookback(prs, runs, "created_at")


def lookback_commits(commits: DataFrame, runs: DataFrame) -> DataFrame:
    """Normalized commit rows whose author time is inside their run's window.

    This only approximates the remote filter, which used the committer time."""
    return within_lookback(commits, runs, "committed_at")
