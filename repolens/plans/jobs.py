"""Job entry points: each takes a session and a landing folder of record
tables (``<folder>/<table>.parquet``) and returns the job's result DataFrame.

Report jobs build the store lazily from every landed run, so Spark prunes the
tables a report does not read and each job is one plan over the whole
landing. Jobs that must persist tables (backfills, a single collection, the
migration, export and the streams) write them into a fresh folder under the
cluster's shared ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import changes, coverage, forks, identities, joins, metrics, quarantine
from repolens.operators.lookback import lookback_commits as _lookback_commits
from repolens.operators.lookback import lookback_pull_requests as _lookback_prs
from repolens.operators.normalize import drop_landing_copies
from repolens.operators.normalize import (
    normalize_code_frequency as _normalize_code_frequency,
)
from repolens.operators.normalize import normalize_commits as _normalize_commits
from repolens.operators.normalize import normalize_pull_requests as _normalize_prs
from repolens.operators.normalize import normalize_reviews as _normalize_reviews
from repolens.plans import feed, ingest, reports
from repolens.schemas import PULL_REQUESTS
from repolens.session import fresh_work_folder, use_utc
from repolens.sources.export import export_reports as _export, read_exported_reports
from repolens.sources.lasting_store import LastingStore
from repolens.sources.records import Landing
from repolens.sources.store import Store, read_store, scan_weekly_code_stats
from repolens.streaming import commits as commit_stream
from repolens.streaming import refresh

HEATMAP_ZONE = "America/New_York"


def _landing(spark: SparkSession, folder: str) -> Landing:
    use_utc(spark)
    return Landing(spark, folder)


def _store(spark: SparkSession, folder: str, qualify: bool = False, dedupe: bool = False) -> Store:
    landing = _landing(spark, folder)
    records = ingest.LandedRecords.of(landing)
    return ingest.build_store(records, landing.runs, qualify, dedupe)


def _windowed_prs(landing: Landing) -> DataFrame:
    return ingest.windowed_pull_requests(landing.pr_records, landing.runs)


def _latest_run_id(landing: Landing) -> int:
    return landing.runs.agg(F.max("run_id")).first()[0]


# ---------------------------------------------------------------- normalize and lookback


def normalize_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Typed PR rows, one per distinct landed record."""
    rows = _normalize_prs(_landing(spark, folder).pr_records)
    cols = ["run_id", "page", "position", "repo", "number", "title", "author", "created_at", "merged_at"]
    return drop_landing_copies(rows.select(*cols))


def normalize_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Flat commit rows, one per distinct landed record with author and date."""
    rows = _normalize_commits(_landing(spark, folder).commit_records)
    return drop_landing_copies(
        rows.select("run_id", "page", "position", "sha", "repo", "author", "committed_at")
    )


def normalize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Flat review rows, one per distinct landed record; nothing dropped."""
    return drop_landing_copies(_normalize_reviews(_landing(spark, folder).review_records))


def normalize_code_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """One row per week of each run's first usable line-count answer."""
    return _normalize_code_frequency(_landing(spark, folder).code_frequency_responses)


def lookback_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """PR rows each run kept inside its own lookback window."""
    landing = _landing(spark, folder)
    rows = _lookback_prs(_normalize_prs(landing.pr_records), landing.runs)
    return drop_landing_copies(
        rows.select("run_id", "page", "position", "repo", "number", "created_at")
    )


def lookback_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Commit rows whose author time is inside their run's lookback window."""
    landing = _landing(spark, folder)
    rows = _lookback_commits(_normalize_commits(landing.commit_records), landing.runs)
    return drop_landing_copies(rows.select("run_id", "page", "position", "sha", "committed_at"))


# ---------------------------------------------------------------- joins at collection


def attach_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Review records each run landed per PR it kept."""
    landing = _landing(spark, folder)
    reviews = ingest.collected_reviews(landing.review_records, landing.runs)
    return joins.attach_review_counts(_windowed_prs(landing), reviews)


def reviews_of_collected_prs(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows of PRs the same run kept."""
    landing = _landing(spark, folder)
    reviews = ingest.collected_reviews(landing.review_records, landing.runs)
    kept = joins.reviews_of_collected_prs(reviews, _windowed_prs(landing))
    return kept.select("run_id", "pr_number", "page", "position", "id")


# ---------------------------------------------------------------- stored tables


def upsert_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The stored PR table over all runs."""
    prs = _store(spark, folder).pull_requests
    return prs.select("repo", "number", "title", "author", "created_at", "merged_at", "review_count")


def insert_new_commits(spark: SparkSession, folder: str) -> DataFrame:
    """The stored commits table: one row per sha, first landing wins."""
    return _store(spark, folder).commits


def append_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The stored reviews: every collected review of every run."""
    return _store(spark, folder).reviews


def append_reviews_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reviews with one row per repo, PR, reviewer and time."""
    reviews = _store(spark, folder, dedupe=True).reviews
    return reviews.select("repo", "pr_number", "reviewer", "submitted_at", "state")


def upsert_weekly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The stored weekly line counts: the latest values per repo and week."""
    return _store(spark, folder).weekly_code_stats


def eligible_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reviews that count for turnaround, with their PR's creation time."""
    store = _store(spark, folder)
    return joins.eligible_reviews(store.reviews, store.pull_requests)


def first_review_per_pr(spark: SparkSession, folder: str) -> DataFrame:
    """First eligible review of each stored PR and the wait since creation."""
    store = _store(spark, folder)
    return metrics.review_waits(store.pull_requests, store.reviews)


def conform_legacy_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The older store's PRs in the current schema."""
    return ingest.conform_legacy_pull_requests(_landing(spark, folder).legacy_pull_requests)


def conform_legacy_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The older store's reviews in the current schema."""
    return ingest.conform_legacy_reviews(_landing(spark, folder).legacy_reviews)


# ---------------------------------------------------------------- metrics


def pr_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Stored merged PRs with their lead time in seconds and hours."""
    return metrics.pr_lead_times(_store(spark, folder).pull_requests)


def activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored PR and commit counts."""
    store = _store(spark, folder)
    return metrics.activity_totals(store.pull_requests, store.commits)


def avg_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lead time to merge, hours to one decimal."""
    return metrics.avg_lead_time(_store(spark, folder).pull_requests)


def weekly_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Stored commits per Monday-based week label."""
    return metrics.weekly_commits(_store(spark, folder).commits)


def weekly_commits_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Stored commits per repository and week label."""
    return metrics.weekly_commits_by_repo(_store(spark, folder).commits)


def recent_weekly_commits(spark: SparkSession, folder: str) -> DataFrame:
    """The three latest weeks with commits."""
    return metrics.recent_weekly_commits(_store(spark, folder).commits)


def commit_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Commits per weekday and hour in UTC."""
    return metrics.commit_heatmap(_store(spark, folder).commits, "UTC")


def commit_heatmap_in_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Commits per local weekday and hour in New York time."""
    return metrics.commit_heatmap(_store(spark, folder).commits, HEATMAP_ZONE)


def dashboard_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """All 168 weekday-by-hour cells with counts and display intensity."""
    cells = metrics.commit_heatmap(_store(spark, folder).commits, "UTC")
    return joins.dense_heatmap(spark, cells)


def lead_time_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Merged PRs per lead-time bucket."""
    return metrics.lead_time_distribution(_store(spark, folder).pull_requests)


def lead_time_distribution_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Merged PRs per repository and lead-time bucket."""
    return metrics.lead_time_distribution_by_repo(_store(spark, folder).pull_requests)


def code_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly additions and deletions over all repositories."""
    return metrics.code_churn(_store(spark, folder).weekly_code_stats)


def summary_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """PRs, commits and mean lead time per repository."""
    store = _store(spark, folder)
    return metrics.summary_by_repo(store.pull_requests, store.commits)


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every reviewer ranked by stored reviews."""
    return metrics.reviewer_activity(_store(spark, folder).reviews)


def reviewer_activity_refreshed(spark: SparkSession, folder: str) -> DataFrame:
    """Every reviewer ranked over the deduplicated reviews the refresh keeps."""
    return metrics.reviewer_activity(_store(spark, folder, dedupe=True).reviews)


def top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest reviewers, bots included."""
    return metrics.top_reviewers(_store(spark, folder).reviews, 10)


def top_human_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest reviewers that are not bots."""
    return metrics.top_human_reviewers(_store(spark, folder).reviews, 20)


def top_commit_authors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty commit author names with the most commits."""
    return metrics.top_commit_authors(_store(spark, folder).commits, 20)


def top_commit_authors_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest commit author names of each repository."""
    return metrics.top_commit_authors_by_repo(_store(spark, folder).commits, 20)


def top_pr_authors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty PR authors with the most PRs, unknown author excluded."""
    return metrics.top_pr_authors(_store(spark, folder).pull_requests, 20)


def review_turnaround_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Mean wait to first eligible review per repository."""
    store = _store(spark, folder)
    return metrics.review_turnaround_by_repo(store.pull_requests, store.reviews)


def review_turnaround_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of the per-repository turnaround."""
    store = _store(spark, folder)
    by_repo = metrics.review_turnaround_by_repo(store.pull_requests, store.reviews)
    return metrics.review_turnaround_overall(by_repo)


def review_turnaround_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Mean wait to first eligible review per repository and creation week."""
    store = _store(spark, folder)
    return metrics.review_turnaround_by_week(store.pull_requests, store.reviews)


def lead_time_percentiles_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th-percentile lead time to merge per repository."""
    return metrics.lead_time_percentiles_by_repo(_store(spark, folder).pull_requests)


def open_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """PRs open when last listed, when that was, and how long they have been open."""
    landing = _landing(spark, folder)
    return metrics.open_pull_requests(landing.pr_records, landing.runs)


# ---------------------------------------------------------------- repositories, people and changes


def fork_families(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories grouped by the commits they share, to count one code base's activity once."""
    return forks.fork_families(_landing(spark, folder).commit_records)


def plan_recollection(spark: SparkSession, folder: str) -> DataFrame:
    """Time spans that no run covered, those with the most changed lines first, to collect them again."""
    weekly = _store(spark, folder, qualify=True).weekly_code_stats
    return coverage.plan_recollection(_landing(spark, folder).runs, weekly)


def repair_missed_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored PRs with the merges that the store missed, and return the PRs that were repaired."""
    landing = _landing(spark, folder)
    work = fresh_work_folder(spark, "repair")
    prs = _store(spark, folder, qualify=True).pull_requests
    changes.find_missed_merges(prs, landing.pr_records, landing.runs).write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")
    changes.with_found_merges(found).select(*PULL_REQUESTS.fieldNames()).write.parquet(f"{work}/pull_requests")
    return changes.missed_merges(found)


def change_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long each merged change took from its first commit, by the PRs that commit messages name."""
    prs = _store(spark, folder, qualify=True).pull_requests
    return changes.change_lead_times(prs, _landing(spark, folder).commit_records)


def commit_author_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The people behind the stored commits, with all spellings of a name merged."""
    return identities.commit_author_identities(_store(spark, folder).commits)


def key_authors_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """How few people wrote half of each repository's commits."""
    return identities.key_authors_by_repo(_store(spark, folder, qualify=True).commits)


def quarantine_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write faulty records aside, complete as landed, and return each fault with the value that caused it."""
    landing = _landing(spark, folder)
    target = fresh_work_folder(spark, "quarantine")
    found = quarantine.faulty_records(landing.pr_records, landing.review_records, landing.commit_records)
    for kind, records in found.items():
        records.write.parquet(f"{target}/{kind}")
    return quarantine.list_faults({kind: spark.read.parquet(f"{target}/{kind}") for kind in found})


def monthly_repository_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly activity of every repository as a dataset with a folder for each month, and return it."""
    target = fresh_work_folder(spark, "monthly-report")
    report = metrics.monthly_activity(_store(spark, folder, qualify=True, dedupe=True))
    report.repartition("month").write.partitionBy("month").parquet(target)
    return spark.read.schema(report.schema).parquet(target).select(*report.columns)


def store_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write what each run added to the store or changed in it, for readers that follow the store, and count both."""
    landing = _landing(spark, folder)
    target = fresh_work_folder(spark, "change-feed")
    feed.write_feed(ingest.collect_batch(ingest.LandedRecords.of(landing), landing.runs), target)
    return feed.count_changes(feed.read_feed(spark, target), landing.runs)


# ---------------------------------------------------------------- reports


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.summary_report(_store(spark, folder))


def timeseries_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.timeseries_report(_store(spark, folder))


def review_turnaround_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.review_turnaround_report(_store(spark, folder))


def contributors_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contributors_report(_store(spark, folder))


def run_summary(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Figures printed after collecting run ``run_id`` (default: the latest
    landed run), over the store of all runs up to it."""
    landing = _landing(spark, folder)
    r = run_id if run_id is not None else _latest_run_id(landing)
    upto = landing.runs.where(F.col("run_id") <= F.lit(r))
    store = ingest.build_store(ingest.LandedRecords.of(landing), upto)
    this_run = landing.runs.where(F.col("run_id") == F.lit(r))
    prs = ingest.windowed_pull_requests(
        landing.pr_records.where(F.col("run_id") == F.lit(r)), this_run
    )
    commits = landing.commit_records.where(F.col("run_id") == F.lit(r))
    return reports.run_summary(store, prs, commits)


def collection_counts_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """What every landed run collected."""
    landing = _landing(spark, folder)
    prs = _windowed_prs(landing)
    reviews = ingest.collected_reviews(landing.review_records, landing.runs)
    kept = joins.reviews_of_collected_prs(reviews, prs)
    weeks = _normalize_code_frequency(landing.code_frequency_responses)
    return reports.collection_counts_by_run(
        landing.runs, prs, landing.commit_records, kept, weeks
    )


# ---------------------------------------------------------------- jobs that write


def backfill_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the store from every landed run; row counts per table."""
    landing = _landing(spark, folder)
    return ingest.backfill(spark, landing, fresh_work_folder(spark, "store"))


def backfill_store_qualified(spark: SparkSession, folder: str) -> DataFrame:
    """As ``backfill_store`` with ``org/repo`` repository names."""
    landing = _landing(spark, folder)
    return ingest.backfill(spark, landing, fresh_work_folder(spark, "store"), qualify=True)


def write_and_scan_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store, scan it back and return weekly stats by week."""
    landing = _landing(spark, folder)
    target = fresh_work_folder(spark, "store")
    ingest.write_collected_store(ingest.LandedRecords.of(landing), landing.runs, target)
    return scan_weekly_code_stats(spark, target)


def collect_run(spark: SparkSession, folder: str, run_id: int | None = None, store: str | None = None) -> DataFrame:
    """Collect run ``run_id`` (default: the latest landed run) into the lasting store in the folder ``store``; row
    counts per table after the run. Without a folder the run comes onto a new store of all earlier runs."""
    landing = _landing(spark, folder)
    r = run_id if run_id is not None else _latest_run_id(landing)
    target = LastingStore(spark, store or fresh_work_folder(spark, "store"), every_review=True)
    if store is None:
        ingest.collect_into(target, ingest.LandedRecords.of(landing), landing.runs.where(F.col("run_id") < F.lit(r)))
    return ingest.collect_run(landing, r, target)


def migrate_legacy_store(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the older store and write it as the starting store."""
    landing = _landing(spark, folder)
    return ingest.migrate_legacy_store(
        spark,
        landing.legacy_pull_requests,
        landing.legacy_reviews,
        fresh_work_folder(spark, "store"),
    )


def backfill_onto_legacy_store(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the older store, collect every landed run onto it, write all four
    tables and return the merged PR table."""
    landing = _landing(spark, folder)
    legacy = fresh_work_folder(spark, "store")
    ingest.migrate_legacy_store(spark, landing.legacy_pull_requests, landing.legacy_reviews, legacy)
    current = read_store(spark, legacy)
    target = fresh_work_folder(spark, "store")
    ingest.write_collected_store(ingest.LandedRecords.of(landing), landing.runs, target, current)
    prs = read_store(spark, target).pull_requests
    return prs.select("repo", "number", "title", "author", "created_at", "merged_at", "review_count")


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven report documents and return them as written."""
    # The seven reports share one store: write it once and read it back, so
    # the collection work runs once instead of once per report.
    landing = _landing(spark, folder)
    store_folder = fresh_work_folder(spark, "store")
    ingest.write_collected_store(ingest.LandedRecords.of(landing), landing.runs, store_folder)
    target = fresh_work_folder(spark, "reports")
    _export(read_store(spark, store_folder), target)
    return read_exported_reports(spark, target)


def _table_files(folder: str, table: str) -> str:
    """A path pattern that a file stream can watch, whether the table is one
    file or a folder of part files: a stream takes no plain file name."""
    return f"{folder}/{table}.parque[t]"


def incremental_refresh(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the run manifest through the refresh; row counts of the final store.

    ``work`` is a lasting shared folder for the store and the progress: a later
    call with it applies only the runs landed since. Without it the job starts anew."""
    landing = _landing(spark, folder)
    work = work or fresh_work_folder(spark, "refresh")
    refresh.run_refresh(
        spark,
        _table_files(folder, "collection_runs"),
        ingest.LandedRecords.of(landing),
        f"{work}/store",
        f"{work}/checkpoint",
    )
    return refresh.refreshed_row_counts(spark, f"{work}/store")


def refresh_lasting_store(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The refresh as a scheduler runs it: separate calls on one store, each of which applies only the runs landed
    since the call before. What each call applied, and the rows of each table after it."""
    landing = _landing(spark, folder)
    records = ingest.LandedRecords.of(landing)
    return refresh.refresh_in_steps(spark, landing.runs, records, work or fresh_work_folder(spark, "store"))


def stream_commits(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream commit records into the commits table; the final table. A later
    call with the same ``work`` folder reads only what has landed since."""
    use_utc(spark)
    work = work or fresh_work_folder(spark, "commit-stream")
    commit_stream.run_commit_stream(
        spark, _table_files(folder, "commit_records"), f"{work}/state", f"{work}/checkpoint"
    )
    return commit_stream.streamed_commits(spark, f"{work}/state")


def stream_weekly_commits(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream commit records and keep weekly counts; the final counts. A later
    call with the same ``work`` folder reads only what has landed since."""
    use_utc(spark)
    work = work or fresh_work_folder(spark, "commit-stream")
    commit_stream.run_commit_stream(
        spark, _table_files(folder, "commit_records"), f"{work}/state", f"{work}/checkpoint"
    )
    return commit_stream.streamed_weekly_commits(spark, f"{work}/state")

