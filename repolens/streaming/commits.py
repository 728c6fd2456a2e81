"""Keep the stored commits, and weekly commit counts, current from a stream
of landed commit records.

The state between micro-batches is a versioned table of stored commits that
also keeps each commit's arrival order ``seq``, so a record arriving late but
earlier in arrival order still wins, as in a batch merge. Weekly counts are
updated from the change alone: a new commit adds one to its week, a replaced
one moves one from its old week to its new week. Only the batch's commits are
compared with the state, by an equi-join on ``sha``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from repolens.functions import week_label
from repolens.operators.merge import COMMIT_SEQ, arrival_seq, batch_keys
from repolens.operators.normalize import normalize_commits
from repolens.schemas import COMMIT_RECORDS, COMMITS
from repolens.streaming.versions import VersionLog

WEEKLY = StructType(
    [StructField("week", StringType()), StructField("count", LongType())]
)


def _seq_schema() -> StructType:
    return StructType(
        [StructField("tier", IntegerType(), False)]
        + [StructField(n, t) for n, t in COMMIT_SEQ]
    )


def state_schema() -> StructType:
    return StructType(COMMITS.fields + [StructField("seq", _seq_schema())])


def merge_commit_batch(state: DataFrame, weekly: DataFrame, best: DataFrame):
    """New ``(state, weekly)`` after a batch whose earliest record per sha is
    ``best`` (``sha``, ``c`` = repo, author, committed_at, and ``seq``).

    The batch's shas split the state into the rows it touches and the rest,
    with the keys broadcast behind a count check, so the state is scanned but
    never shuffled; only touched rows are compared."""
    keys = batch_keys(best.select("sha"))
    touched = state.join(keys, "sha", "left_semi")
    untouched = state.join(keys, "sha", "left_anti")
    old = touched.select(
        "sha", F.col("seq").alias("old_seq"), F.col("committed_at").alias("old_time")
    )
    changed = best.join(old, "sha", "left").where(
        F.col("old_seq").isNull() | (F.col("seq") < F.col("old_seq"))
    )
    replaced = changed.select("sha", "c.repo", "c.author", "c.committed_at", "seq")
    kept = touched.join(changed.select("sha"), "sha", "left_anti")
    new_state = untouched.unionByName(kept).unionByName(replaced)
    added = changed.select(week_label("c.committed_at").alias("week"), F.lit(1).alias("d"))
    removed = changed.where(F.col("old_seq").isNotNull()).select(
        week_label("old_time").alias("week"), F.lit(-1).alias("d")
    )
    new_weekly = (
        weekly.select("week", F.col("count").alias("d"))
        .unionAll(added)
        .unionAll(removed)
        .groupBy("week")
        .agg(F.sum("d").cast("long").alias("count"))
        .where(F.col("count") != 0)
    )
    return new_state, new_weekly


def earliest_per_sha(records: DataFrame) -> DataFrame:
    """Each sha's earliest normalized record of a batch, with its ``seq``."""
    rows = normalize_commits(records).select(
        "sha", F.struct("repo", "author", "committed_at").alias("c"), arrival_seq(COMMIT_SEQ)
    )
    return rows.groupBy("sha").agg(F.min_by("c", "seq").alias("c"), F.min("seq").alias("seq"))


def start_commit_stream(
    spark: SparkSession,
    records_folder: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start the stream over the commit record files in ``records_folder``
    (a folder or a path pattern), with the ``availableNow`` trigger; each
    batch writes ``commits`` and ``weekly`` under a new version of
    ``state_root``."""
    versions = VersionLog(spark, state_root)

    def apply(batch: DataFrame, epoch: int) -> None:
        previous = versions.latest(before=epoch)
        if previous is None:
            state = spark.createDataFrame([], state_schema())
            weekly = spark.createDataFrame([], WEEKLY)
        else:
            state = spark.read.schema(state_schema()).parquet(f"{previous}/commits")
            weekly = spark.read.schema(WEEKLY).parquet(f"{previous}/weekly")
        # The batch's earliest records feed both outputs: computed once.
        best = earliest_per_sha(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new_state, new_weekly = merge_commit_batch(state, weekly, best)
            out = versions.folder(epoch)
            new_state.write.mode("overwrite").parquet(f"{out}/commits")
            new_weekly.write.mode("overwrite").parquet(f"{out}/weekly")
        finally:
            best.unpersist()
        versions.record(epoch)

    reader = spark.readStream.schema(COMMIT_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(records_folder)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_commit_stream(spark: SparkSession, *args, **kwargs) -> None:
    query = start_commit_stream(spark, *args, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streamed_commits(spark: SparkSession, state_root: str) -> DataFrame:
    """The commits table the stream keeps: one row per sha."""
    latest = VersionLog(spark, state_root).latest()
    if latest is None:
        return spark.createDataFrame([], COMMITS)
    state = spark.read.schema(state_schema()).parquet(f"{latest}/commits")
    return state.select(*COMMITS.fieldNames())


def streamed_weekly_commits(spark: SparkSession, state_root: str) -> DataFrame:
    """Weekly commit counts the stream keeps, ascending by week."""
    latest = VersionLog(spark, state_root).latest()
    if latest is None:
        return spark.createDataFrame([], WEEKLY)
    return spark.read.schema(WEEKLY).parquet(f"{latest}/weekly").orderBy("week")
