"""Incremental refresh: apply each newly landed run to a lasting store exactly once.

The store itself lists the runs in it, so a refresh applies those manifest rows that it lacks, in one call after
another or in the micro-batches of a stream over the manifest. A batch that is replayed after a stop finds its runs
applied. Reviews are kept once because consecutive runs always overlap.

A run may land after newer ones. Stored rows keep their arrival order (``repolens.operators.states``), so it is
added like any other and takes its place before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.plans.ingest import LandedRecords, collect_into
from repolens.schemas import COLLECTION_RUNS
from repolens.session import stored
from repolens.sources.lasting_store import LastingStore
from repolens.sources.store import Store, table_row_counts


def apply_new_runs(store: LastingStore, runs: DataFrame, records: LandedRecords, qualify: bool = False) -> DataFrame:
    """Apply the manifest rows that the store lacks, and return those."""
    known = store.applied_runs().select("run_id")
    # Kept as a table of its own: once applied, the runs would no longer be new.
    new = stored(runs.select(*COLLECTION_RUNS.fieldNames()).join(known, "run_id", "left_anti"))
    collect_into(store, records, new, qualify)
    return new


def start_refresh(
    spark: SparkSession,
    manifest_folder: str,
    records: LandedRecords,
    store_root: str,
    checkpoint: str,
    qualify: bool = False,
    max_files_per_trigger: int | None = None,
):
    """Start the refresh stream over the manifest files in ``manifest_folder``
    (a folder or a path pattern), with the ``availableNow`` trigger, and
    return the running query."""
    store = LastingStore(spark, store_root)

    def apply_runs(batch: DataFrame, epoch: int) -> None:
        apply_new_runs(store, batch, records, qualify)

    reader = spark.readStream.schema(COLLECTION_RUNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    manifest = reader.parquet(manifest_folder)
    return (
        manifest.writeStream.foreachBatch(apply_runs)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_refresh(spark: SparkSession, *args, **kwargs) -> None:
    """Run the refresh until every landed manifest row is applied."""
    query = start_refresh(spark, *args, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def refreshed_store(spark: SparkSession, store_root: str) -> Store:
    """The four tables as the refresh keeps them."""
    return LastingStore(spark, store_root).read()


def refreshed_row_counts(spark: SparkSession, store_root: str) -> DataFrame:
    return table_row_counts(refreshed_store(spark, store_root))


def refresh_in_steps(spark: SparkSession, runs: DataFrame, records: LandedRecords, store_root: str) -> DataFrame:
    """The scheduled refresh as three separate calls on one store: on the runs landed before the latest landing's
    day, on all runs, and again on all. One row for each call and table: ``call``, ``table``, ``runs_applied`` and ``rows``."""
    last_day = F.date_trunc("day", F.lit(runs.agg(F.max("landed_at")).first()[0]))
    calls = []
    for call, seen in enumerate((runs.where(F.col("landed_at") < last_day), runs, runs), 1):
        # Each call opens the store anew, as a scheduled job does.
        applied = apply_new_runs(LastingStore(spark, store_root), seen, records).count()
        counts = refreshed_row_counts(spark, store_root)
        calls += [(call, row["table"], applied, row["rows"]) for row in counts.collect()]
    return spark.createDataFrame(calls, "call int, table string, runs_applied long, rows long")
