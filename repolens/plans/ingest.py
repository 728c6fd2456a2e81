"""Collection: turn landed runs into stored tables.

``collect_batch`` builds, for any set of runs, the rows each stored table
receives: PRs kept by their run's lookback with that run's review counts,
reviews of those PRs, every commit the runs landed, and each run's weekly
line counts. ``merge_batch`` folds them onto a current store. Because the
merges order rows by arrival (``repolens.operators.merge``), collecting many
runs at once equals collecting them one by one in run-id order, which is what
a backfill, a single run and the streaming refresh all rely on.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions import parse_instant
from repolens.operators.joins import reviews_of_collected_prs, with_review_counts
from repolens.operators.lookback import lookback_pull_requests
from repolens.operators.merge import (
    append_reviews,
    append_reviews_deduplicated,
    insert_new_commits,
    upsert_pull_requests,
    upsert_weekly_stats,
)
from repolens.operators.normalize import (
    drop_landing_copies,
    normalize_code_frequency,
    normalize_commits,
    normalize_pull_requests,
    normalize_reviews,
)
from repolens.schemas import COLLECTION_RUNS, STORE_SCHEMAS
from repolens.sources.lasting_store import LastingStore
from repolens.sources.pages import landed_pages
from repolens.sources.records import Landing, read_records
from repolens.sources.store import Store, read_store, table_row_counts, write_store


@dataclass(frozen=True)
class RunBatch:
    """What a set of runs adds to each stored table, with arrival keys.

    ``shared`` lists the intermediate results that several tables read; a
    caller that writes the tables as separate jobs persists them first."""

    prs: DataFrame
    commits: DataFrame
    reviews: DataFrame
    weekly: DataFrame
    shared: tuple[DataFrame, ...] = ()


@dataclass(frozen=True)
class LandedRecords:
    """The landed record tables a collection reads."""

    pr_records: DataFrame
    review_records: DataFrame
    commit_records: DataFrame
    code_frequency_responses: DataFrame

    @classmethod
    def of(cls, landing: Landing) -> "LandedRecords":
        return cls(
            landing.pr_records,
            landing.review_records,
            landing.commit_records,
            landing.code_frequency_responses,
        )

    @classmethod
    def of_pages(cls, spark: SparkSession, root: str, run_ids: list[int] | None = None) -> "LandedRecords":
        """The records of landed JSON page files, of the named runs or of all."""
        return cls(**landed_pages(spark, root, run_ids))


def _of_runs(records: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Records of the given runs only: a run still landing has no manifest row
    yet, so its pages are not collected."""
    return records.join(run_ids, "run_id", "left_semi")


def windowed_pull_requests(pr_records: DataFrame, runs: DataFrame, qualify: bool = False) -> DataFrame:
    """PR rows each run kept inside its own lookback window."""
    return lookback_pull_requests(normalize_pull_requests(pr_records, qualify), runs)


def collected_reviews(review_records: DataFrame, runs: DataFrame, qualify: bool = False) -> DataFrame:
    """The runs' review rows without landing copies.

    Copies are dropped on the whole row, with map-side combining, so a PR
    with very many reviews still spreads over many tasks."""
    rows = normalize_reviews(_of_runs(review_records, runs.select("run_id")), qualify)
    return drop_landing_copies(rows)


def collect_batch(records: LandedRecords, runs: DataFrame, qualify: bool = False) -> RunBatch:
    """Everything the given manifest rows collect, ready to merge."""
    run_ids = runs.select("run_id")
    prs = windowed_pull_requests(records.pr_records, runs, qualify)
    reviews = collected_reviews(records.review_records, runs, qualify)
    return RunBatch(
        prs=with_review_counts(prs, reviews),
        reviews=reviews_of_collected_prs(reviews, prs),
        commits=normalize_commits(_of_runs(records.commit_records, run_ids), qualify),
        weekly=normalize_code_frequency(
            _of_runs(records.code_frequency_responses, run_ids), qualify
        ),
        shared=(prs, reviews),
    )


def merge_batch(current: Store | None, batch: RunBatch, dedupe_reviews: bool = False) -> Store:
    """The store after merging a batch onto ``current``, or the store the batch
    alone builds when ``current`` is None. Nothing is ever deleted."""
    append = append_reviews_deduplicated if dedupe_reviews else append_reviews

    def cur(name):
        return None if current is None else getattr(current, name)

    return Store(
        pull_requests=upsert_pull_requests(cur("pull_requests"), batch.prs),
        commits=insert_new_commits(cur("commits"), batch.commits),
        reviews=append(cur("reviews"), batch.reviews),
        weekly_code_stats=upsert_weekly_stats(cur("weekly_code_stats"), batch.weekly),
    )


def build_store(
    records: LandedRecords,
    runs: DataFrame,
    qualify: bool = False,
    dedupe_reviews: bool = False,
    current: Store | None = None,
) -> Store:
    """The store after collecting every given run, in run-id order, onto
    ``current`` (nothing by default). Built from nothing it is lazy; merging
    onto a current store first counts the batch's keys to choose its joins."""
    return merge_batch(current, collect_batch(records, runs, qualify), dedupe_reviews)


def write_collected_store(
    records: LandedRecords,
    runs: DataFrame,
    folder: str,
    current: Store | None = None,
    qualify: bool = False,
    dedupe_reviews: bool = False,
) -> None:
    """Collect ``runs`` onto ``current`` and write the four tables to ``folder``.

    The windowed PRs and the deduplicated reviews feed both the PR table (as
    review counts) and the review table; they are persisted, memory first and
    spilling to disk, so the four table writes do not shuffle them twice. A
    lost executor's blocks are recomputed from the lineage."""
    batch = collect_batch(records, runs, qualify)
    # Merging onto a stored table counts the batch's keys before joining, so
    # the batch's commits and weeks are read twice too; keep them as well.
    kept = batch.shared + ((batch.commits, batch.weekly) if current is not None else ())
    for df in kept:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_store(merge_batch(current, batch, dedupe_reviews), folder)
    finally:
        for df in kept:
            df.unpersist()


def backfill(
    spark: SparkSession,
    landing: Landing,
    store_folder: str,
    qualify: bool = False,
    dedupe_reviews: bool = False,
) -> DataFrame:
    """Build the store from every landed run, write it to ``store_folder`` and
    return one row per table with its row count."""
    write_collected_store(
        LandedRecords.of(landing), landing.runs, store_folder, None, qualify, dedupe_reviews
    )
    return table_row_counts(read_store(spark, store_folder))


def collect_into(store: LastingStore, records: LandedRecords, runs: DataFrame, qualify: bool = False) -> None:
    """Collect ``runs`` and add what they bring to a lasting store; the data already stored is left alone.

    The filter on the range of run ids reaches the Parquet scans, so a run reads little more than its own records.
    Nothing happens when there are no runs."""
    low, high = runs.agg(F.min("run_id"), F.max("run_id")).first()
    if low is None:
        return
    within = F.col("run_id").between(F.lit(low), F.lit(high))
    batch = collect_batch(LandedRecords(*[getattr(records, f.name).where(within) for f in fields(LandedRecords)]), runs, qualify)
    for df in batch.shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {"pull_requests": batch.prs, "commits": batch.commits, "reviews": batch.reviews, "weekly_code_stats": batch.weekly}
        store.add(tables, runs.select(*COLLECTION_RUNS.fieldNames()))
    finally:
        for df in batch.shared:
            df.unpersist()


def collect_run(landing: Landing, run_id: int, store: LastingStore, qualify: bool = False) -> DataFrame:
    """Collect one landed run into a lasting store and return row counts per table.

    A PR created before the run's cut-off is not refreshed, so a late merge is
    missed, as with any single collection."""
    run = landing.runs.where(F.col("run_id") == F.lit(run_id))
    collect_into(store, LandedRecords.of(landing), run, qualify)
    return table_row_counts(store.read())


# ---------------------------------------------------------------- older store


def conform_legacy_pull_requests(df: DataFrame) -> DataFrame:
    """The older PR table in the current schema: ``author`` defaults to ``''``,
    times are parsed, the old ``id`` is dropped. Conforming twice changes
    nothing: an existing author stays and parsed times stay as they are."""
    def _time(name):
        dtype = df.schema[name].dataType.simpleString()
        return F.col(name) if dtype.startswith("timestamp") else parse_instant(name)

    author = F.col("author") if "author" in df.columns else F.lit(None).cast("string")
    return df.select(
        "repo",
        "number",
        "title",
        F.coalesce(author, F.lit("")).alias("author"),
        _time("created_at").alias("created_at"),
        _time("merged_at").alias("merged_at"),
        F.col("review_count").cast("long").alias("review_count"),
    )


def conform_legacy_reviews(df: DataFrame) -> DataFrame:
    """The older review table in the current schema: ``state`` defaults to
    ``''`` and ``submitted_at`` is parsed, so ``''`` becomes null. Rows stored
    twice stay twice."""
    dtype = df.schema["submitted_at"].dataType.simpleString()
    submitted = (
        F.col("submitted_at") if dtype.startswith("timestamp") else parse_instant("submitted_at")
    )
    state = F.col("state") if "state" in df.columns else F.lit(None).cast("string")
    return df.select(
        "pr_number",
        "repo",
        "reviewer",
        submitted.alias("submitted_at"),
        F.coalesce(state, F.lit("")).alias("state"),
    )


def migrate_legacy_store(
    spark: SparkSession, legacy_prs: DataFrame, legacy_reviews: DataFrame, store_folder: str
) -> DataFrame:
    """Write the conformed older tables as a store with empty commits and
    weekly stats; returns row counts per table."""
    store = Store(
        pull_requests=conform_legacy_pull_requests(legacy_prs),
        commits=spark.createDataFrame([], STORE_SCHEMAS["commits"]),
        reviews=conform_legacy_reviews(legacy_reviews),
        weekly_code_stats=spark.createDataFrame([], STORE_SCHEMAS["weekly_code_stats"]),
    )
    write_store(store, store_folder)
    return table_row_counts(read_store(spark, store_folder))


def collect_pages(
    spark: SparkSession, root: str | Iterable[str], runs: DataFrame, store_folder: str, run_ids: list[int] | None = None
) -> Store:
    """Collect runs from their landed page files, write the four tables and return them.

    ``runs`` is the manifest, of which ``run_ids`` may name a part; other runs' files are not opened. The pages are
    parsed once, into tables beside the store, since several stored tables read them. The pages may lie under several
    roots; each is read before the next is asked for, so an iterator may clear away what has been read."""
    chosen = runs if run_ids is None else runs.where(F.col("run_id").isin(run_ids))
    for place in [root] if isinstance(root, str) else root:
        landed = LandedRecords.of_pages(spark, place, run_ids)
        for f in fields(LandedRecords):
            getattr(landed, f.name).write.mode("append").parquet(f"{store_folder}/records/{f.name}.parquet")
    parsed = {f.name: read_records(spark, f"{store_folder}/records", f.name) for f in fields(LandedRecords)}
    write_collected_store(LandedRecords(**parsed), chosen, store_folder)
    return read_store(spark, store_folder)
