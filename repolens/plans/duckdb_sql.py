"""The jobs restated as DuckDB SQL over the landed tables, registered as views
under their table names. Tests run both and compare.

The SQL is written independently of the Spark plans: windows with
``row_number`` instead of ``min_by``/``max_by``, ``strftime('%W')`` for week
labels, and floating-point rounding ``floor(10 x + 0.5) / 10``. Timestamps are
naive UTC ``TIMESTAMP`` values.
"""

from __future__ import annotations


def _ts(expr: str) -> str:
    return f"timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ))"


def _store_ctes(qualify: bool = False, dedupe: bool = False, legacy: bool = False) -> str:
    """CTEs building the store from every run in ``collection_runs``."""
    repo = "org || '/' || repo" if qualify else "repo"
    legacy_prs = (
        f""",
legacy_prs AS (
  SELECT number, repo, title, '' AS author, {_ts('created_at')} AS created_at,
         {_ts('merged_at')} AS merged_at, review_count
  FROM legacy_pull_requests)"""
        if legacy
        else ""
    )
    pr_candidates = (
        """
  SELECT repo, number, title, author, created_at, merged_at, review_count,
         0 AS tier, 0 AS run_id, 0 AS page, 0 AS position FROM legacy_prs
  UNION ALL
  SELECT repo, number, title, author, created_at, merged_at, review_count,
         1, run_id, page, position FROM pr_cand"""
        if legacy
        else """
  SELECT repo, number, title, author, created_at, merged_at, review_count,
         1 AS tier, run_id, page, position FROM pr_cand"""
    )
    reviews = (
        """
  SELECT pr_number, repo, reviewer, submitted_at, state FROM rev_kept
  QUALIFY row_number() OVER (PARTITION BY repo, pr_number, reviewer, submitted_at
                             ORDER BY run_id, pr_number, page, position) = 1"""
        if dedupe
        else """
  SELECT pr_number, repo, reviewer, submitted_at, state FROM rev_kept"""
    )
    if legacy:
        reviews += f"""
  UNION ALL
  SELECT pr_number, repo, reviewer, {_ts("nullif(submitted_at, '')")}, '' FROM legacy_reviews"""
    return f"""
runs_c AS (
  SELECT run_id, CAST(floor(epoch(as_of)) AS BIGINT) - lookback_days * 86400 AS cut_s
  FROM collection_runs),
pr_norm AS (
  SELECT DISTINCT run_id, page, position, {repo} AS repo, number, title,
         coalesce("user".login, '') AS author,
         {_ts('created_at')} AS created_at, {_ts('merged_at')} AS merged_at
  FROM pr_records WHERE {_ts('created_at')} IS NOT NULL),
pr_win AS (
  SELECT p.* FROM pr_norm p JOIN runs_c r USING (run_id)
  WHERE epoch(p.created_at) >= r.cut_s),
rev_norm AS (
  SELECT DISTINCT run_id, pr_number, page, position, id, {repo} AS repo,
         coalesce("user".login, 'unknown') AS reviewer,
         {_ts('submitted_at')} AS submitted_at, coalesce(state, '') AS state
  FROM review_records WHERE run_id IN (SELECT run_id FROM collection_runs)),
rev_counts AS (
  SELECT run_id, pr_number, count(*) AS n FROM rev_norm GROUP BY run_id, pr_number),
pr_cand AS (
  SELECT w.*, coalesce(c.n, 0) AS review_count
  FROM pr_win w LEFT JOIN rev_counts c ON c.run_id = w.run_id AND c.pr_number = w.number){legacy_prs},
pr_all AS ({pr_candidates}),
store_prs AS (
  SELECT f.number, f.repo, f.title, l.author, f.created_at, l.merged_at,
         CAST(l.review_count AS BIGINT) AS review_count
  FROM (SELECT * FROM pr_all QUALIFY row_number() OVER (
          PARTITION BY repo, number ORDER BY tier, run_id, page, position) = 1) f
  JOIN (SELECT * FROM pr_all QUALIFY row_number() OVER (
          PARTITION BY repo, number ORDER BY tier DESC, run_id DESC, page DESC, position DESC) = 1) l
    ON f.repo = l.repo AND f.number = l.number),
com_norm AS (
  SELECT DISTINCT run_id, page, position, sha, {repo} AS repo,
         "commit".author.name AS author, {_ts('"commit".author.date')} AS committed_at
  FROM commit_records
  WHERE run_id IN (SELECT run_id FROM collection_runs)
    AND "commit".author.name IS NOT NULL AND {_ts('"commit".author.date')} IS NOT NULL),
store_commits AS (
  SELECT sha, repo, author, committed_at FROM com_norm
  QUALIFY row_number() OVER (PARTITION BY sha ORDER BY run_id, page, position) = 1),
rev_kept AS (
  SELECT r.* FROM rev_norm r
  WHERE EXISTS (SELECT 1 FROM pr_win w WHERE w.run_id = r.run_id AND w.number = r.pr_number)),
store_reviews AS ({reviews}),
cf_first AS (
  SELECT run_id, min(attempt) AS attempt FROM code_frequency_responses
  WHERE len(weeks) > 0 AND run_id IN (SELECT run_id FROM collection_runs) GROUP BY run_id),
cf_norm AS (
  SELECT run_id, CAST(position AS INTEGER) AS position, repo,
         t[1] AS week_ts, t[2] AS additions, abs(t[3]) AS deletions
  FROM (SELECT c.run_id, {repo} AS repo, unnest(c.weeks) AS t, unnest(range(len(c.weeks))) AS position
        FROM code_frequency_responses c JOIN cf_first f USING (run_id, attempt))),
store_weekly AS (
  SELECT week_ts, repo, additions, deletions FROM cf_norm
  QUALIFY row_number() OVER (PARTITION BY repo, week_ts ORDER BY run_id DESC, position DESC) = 1),
lead AS (
  SELECT repo, number, CAST(epoch(merged_at) - epoch(created_at) AS BIGINT) AS lead_seconds
  FROM store_prs WHERE merged_at IS NOT NULL),
eligible AS (
  SELECT r.repo, r.pr_number, r.reviewer, r.submitted_at, r.state, p.created_at
  FROM store_reviews r JOIN store_prs p ON p.repo = r.repo AND p.number = r.pr_number
  WHERE NOT contains(lower(r.reviewer), '[bot]')
    AND r.state IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED')
    AND (p.author = '' OR r.reviewer <> p.author)),
first_review AS (
  SELECT repo, pr_number AS number,
         CASE WHEN count(*) = count(submitted_at) THEN min(submitted_at) END AS first_review_at,
         CAST(epoch(CASE WHEN count(*) = count(submitted_at) THEN min(submitted_at) END)
              - epoch(min(created_at)) AS BIGINT) AS wait_seconds
  FROM eligible GROUP BY repo, pr_number),
turnaround AS (
  SELECT repo, floor(avg(wait_seconds) / 3600 * 10 + 0.5) / 10 AS avg_hours
  FROM first_review GROUP BY repo HAVING count(wait_seconds) > 0),
weekly AS (
  SELECT strftime(committed_at, '%Y-W%W') AS week, count(*) AS count
  FROM store_commits WHERE committed_at IS NOT NULL GROUP BY 1)
"""


def _with(body: str, **store) -> str:
    return f"WITH {_store_ctes(**store)}\n{body}"


def _ranked(source: str, name: str, k: int | None) -> str:
    limit = f"WHERE rank <= {k}" if k else ""
    return f"""SELECT rank, {name}, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, {name}) AS rank, {name}, count
  FROM ({source})) {limit} ORDER BY rank"""


def _counts() -> str:
    return f"""SELECT 'pull_requests' AS "table", count(*) AS "rows" FROM store_prs
UNION ALL SELECT 'commits', count(*) FROM store_commits
UNION ALL SELECT 'reviews', count(*) FROM store_reviews
UNION ALL SELECT 'weekly_code_stats', count(*) FROM store_weekly"""


_BUCKET = """CASE WHEN lead_seconds < 14400 THEN 0 WHEN lead_seconds < 43200 THEN 1
  WHEN lead_seconds < 86400 THEN 2 WHEN lead_seconds < 259200 THEN 3
  WHEN lead_seconds < 604800 THEN 4 ELSE 5 END"""
_LABEL = "['0-4h', '4-12h', '12-24h', '1-3d', '3-7d', '7d+'][ord + 1]"

NORMALIZE_PULL_REQUESTS_SQL = _with(
    "SELECT run_id, page, position, repo, number, title, author, created_at, merged_at FROM pr_norm"
)
NORMALIZE_COMMITS_SQL = f"""SELECT DISTINCT run_id, page, position, sha, repo,
  "commit".author.name AS author, {_ts('"commit".author.date')} AS committed_at
FROM commit_records
WHERE "commit".author.name IS NOT NULL AND {_ts('"commit".author.date')} IS NOT NULL"""
NORMALIZE_REVIEWS_SQL = f"""SELECT DISTINCT run_id, pr_number, page, position, id, repo,
  coalesce("user".login, 'unknown') AS reviewer, {_ts('submitted_at')} AS submitted_at,
  coalesce(state, '') AS state
FROM review_records"""
NORMALIZE_CODE_FREQUENCY_SQL = """WITH f AS (
  SELECT run_id, min(attempt) AS attempt FROM code_frequency_responses
  WHERE len(weeks) > 0 GROUP BY run_id)
SELECT run_id, CAST(position AS INTEGER) AS position, repo, t[1] AS week_ts,
       t[2] AS additions, abs(t[3]) AS deletions
FROM (SELECT c.run_id, c.repo, unnest(c.weeks) AS t, unnest(range(len(c.weeks))) AS position
      FROM code_frequency_responses c JOIN f USING (run_id, attempt))"""
LOOKBACK_PULL_REQUESTS_SQL = _with(
    "SELECT run_id, page, position, repo, number, created_at FROM pr_win"
)
LOOKBACK_COMMITS_SQL = f"""WITH c AS ({NORMALIZE_COMMITS_SQL})
SELECT c.run_id, c.page, c.position, c.sha, c.committed_at
FROM c JOIN collection_runs r USING (run_id)
WHERE epoch(c.committed_at) >= floor(epoch(r.as_of)) - r.lookback_days * 86400"""
ATTACH_REVIEW_COUNTS_SQL = _with(
    """SELECT DISTINCT w.run_id, w.repo, w.number, CAST(coalesce(c.n, 0) AS BIGINT) AS review_count
FROM pr_win w LEFT JOIN rev_counts c ON c.run_id = w.run_id AND c.pr_number = w.number"""
)
REVIEWS_OF_COLLECTED_PRS_SQL = _with("SELECT run_id, pr_number, page, position, id FROM rev_kept")
UPSERT_PULL_REQUESTS_SQL = _with(
    "SELECT repo, number, title, author, created_at, merged_at, review_count FROM store_prs"
)
INSERT_NEW_COMMITS_SQL = _with("SELECT sha, repo, author, committed_at FROM store_commits")
APPEND_REVIEWS_SQL = _with("SELECT pr_number, repo, reviewer, submitted_at, state FROM store_reviews")
APPEND_REVIEWS_DEDUPLICATED_SQL = _with(
    "SELECT repo, pr_number, reviewer, submitted_at, state FROM store_reviews", dedupe=True
)
UPSERT_WEEKLY_STATS_SQL = _with("SELECT week_ts, repo, additions, deletions FROM store_weekly")
ELIGIBLE_REVIEWS_SQL = _with(
    "SELECT repo, pr_number, reviewer, submitted_at, state, created_at FROM eligible"
)
FIRST_REVIEW_PER_PR_SQL = _with(
    "SELECT repo, number, first_review_at, wait_seconds FROM first_review"
)
CONFORM_LEGACY_PULL_REQUESTS_SQL = f"""SELECT repo, number, title, '' AS author,
  {_ts('created_at')} AS created_at, {_ts('merged_at')} AS merged_at, review_count
FROM legacy_pull_requests"""
CONFORM_LEGACY_REVIEWS_SQL = f"""SELECT pr_number, repo, reviewer,
  {_ts("nullif(submitted_at, '')")} AS submitted_at, '' AS state
FROM legacy_reviews"""
PR_LEAD_TIMES_SQL = _with(
    "SELECT repo, number, lead_seconds, lead_seconds / 3600.0 AS lead_hours FROM lead"
)
ACTIVITY_TOTALS_SQL = _with(
    """SELECT (SELECT count(*) FROM store_prs) AS pr_count,
       (SELECT count(*) FROM store_commits) AS commit_count"""
)
AVG_LEAD_TIME_SQL = _with(
    """SELECT coalesce(floor(avg(lead_seconds) / 3600 * 10 + 0.5) / 10, 0.0) AS avg_lead_time_hours
FROM lead"""
)
WEEKLY_COMMITS_SQL = _with("SELECT week, count FROM weekly ORDER BY week")
WEEKLY_COMMITS_BY_REPO_SQL = _with(
    """SELECT repo, strftime(committed_at, '%Y-W%W') AS week, count(*) AS count
FROM store_commits WHERE committed_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
)
RECENT_WEEKLY_COMMITS_SQL = _with(
    "SELECT week, count FROM (SELECT * FROM weekly ORDER BY week DESC LIMIT 3) ORDER BY week"
)
COMMIT_HEATMAP_SQL = _with(
    """SELECT CAST(dayofweek(committed_at) AS INTEGER) AS dow, CAST(hour(committed_at) AS INTEGER) AS hour,
       count(*) AS count
FROM store_commits WHERE committed_at IS NOT NULL GROUP BY 1, 2"""
)
COMMIT_HEATMAP_IN_ZONE_SQL = _with(
    """SELECT CAST(dayofweek(l) AS INTEGER) AS dow, CAST(hour(l) AS INTEGER) AS hour, count(*) AS count
FROM (SELECT timezone('America/New_York', timezone('UTC', committed_at)) AS l
      FROM store_commits WHERE committed_at IS NOT NULL) GROUP BY 1, 2"""
)
DASHBOARD_HEATMAP_SQL = _with(
    """, cells AS (
  SELECT CAST(dayofweek(committed_at) AS INTEGER) AS dow, CAST(hour(committed_at) AS INTEGER) AS hour,
         count(*) AS n FROM store_commits WHERE committed_at IS NOT NULL GROUP BY 1, 2),
grid AS (
  SELECT CAST(d AS INTEGER) AS dow, CAST(h AS INTEGER) AS hour
  FROM range(7) t1(d), range(24) t2(h)),
filled AS (
  SELECT g.dow, g.hour, coalesce(c.n, 0) AS count FROM grid g LEFT JOIN cells c USING (dow, hour))
SELECT dow, ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][dow + 1] AS day, hour, count,
       CASE WHEN count = 0 THEN 0.05
            ELSE 0.15 + 0.85 * count / greatest((SELECT max(count) FROM filled), 1) END AS intensity
FROM filled ORDER BY dow, hour"""
)
LEAD_TIME_DISTRIBUTION_SQL = _with(
    f"""SELECT {_LABEL} AS bucket, count FROM (
  SELECT {_BUCKET} AS ord, count(*) AS count FROM lead GROUP BY 1) ORDER BY ord"""
)
LEAD_TIME_DISTRIBUTION_BY_REPO_SQL = _with(
    f"""SELECT repo, {_LABEL} AS bucket, count FROM (
  SELECT repo, {_BUCKET} AS ord, count(*) AS count FROM lead GROUP BY 1, 2) ORDER BY repo, ord"""
)
CODE_CHURN_SQL = _with(
    """SELECT CAST(DATE '1970-01-01' + CAST(floor(week_ts / 86400) AS INTEGER) AS VARCHAR) AS week,
       CAST(sum(additions) AS BIGINT) AS additions, CAST(sum(deletions) AS BIGINT) AS deletions
FROM store_weekly GROUP BY week_ts ORDER BY week_ts"""
)
SUMMARY_BY_REPO_SQL = _with(
    """, repos AS (SELECT repo FROM store_prs UNION SELECT repo FROM store_commits)
SELECT r.repo,
  (SELECT count(*) FROM store_prs p WHERE p.repo = r.repo) AS pr_count,
  (SELECT count(*) FROM store_commits c WHERE c.repo = r.repo) AS commit_count,
  coalesce((SELECT floor(avg(lead_seconds) / 3600 * 10 + 0.5) / 10 FROM lead l WHERE l.repo = r.repo), 0.0)
    AS avg_lead_time_hours
FROM repos r ORDER BY r.repo"""
)
REVIEWER_ACTIVITY_SQL = _with(
    _ranked("SELECT reviewer, count(*) AS count FROM store_reviews GROUP BY 1", "reviewer", None)
)
REVIEWER_ACTIVITY_REFRESHED_SQL = _with(
    _ranked("SELECT reviewer, count(*) AS count FROM store_reviews GROUP BY 1", "reviewer", None),
    dedupe=True,
)
TOP_REVIEWERS_SQL = _with(
    _ranked("SELECT reviewer, count(*) AS count FROM store_reviews GROUP BY 1", "reviewer", 10)
)
TOP_HUMAN_REVIEWERS_SQL = _with(
    _ranked(
        """SELECT reviewer, count(*) AS count FROM store_reviews
WHERE NOT contains(lower(reviewer), '[bot]') GROUP BY 1""",
        "reviewer",
        20,
    )
)
TOP_COMMIT_AUTHORS_SQL = _with(
    _ranked("SELECT author, count(*) AS count FROM store_commits GROUP BY 1", "author", 20)
)
TOP_PR_AUTHORS_SQL = _with(
    _ranked(
        "SELECT author, count(*) AS count FROM store_prs WHERE author <> '' GROUP BY 1", "author", 20
    )
)
TOP_COMMIT_AUTHORS_BY_REPO_SQL = _with(
    """SELECT repo, rank, author, count FROM (
  SELECT repo, author, count,
         row_number() OVER (PARTITION BY repo ORDER BY count DESC, author) AS rank
  FROM (SELECT repo, author, count(*) AS count FROM store_commits GROUP BY 1, 2))
WHERE rank <= 20 ORDER BY repo, rank"""
)
REVIEW_TURNAROUND_BY_REPO_SQL = _with("SELECT repo, avg_hours FROM turnaround ORDER BY repo")
REVIEW_TURNAROUND_OVERALL_SQL = _with(
    "SELECT coalesce(floor(avg(avg_hours) * 10 + 0.5) / 10, 0.0) AS avg_hours FROM turnaround"
)
REVIEW_TURNAROUND_BY_WEEK_SQL = _with(
    """SELECT f.repo, strftime(p.created_at, '%Y-W%W') AS week, count(*) AS prs,
       floor(avg(f.wait_seconds) / 3600 * 10 + 0.5) / 10 AS avg_hours
FROM first_review f JOIN store_prs p ON p.repo = f.repo AND p.number = f.number
WHERE f.wait_seconds IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
)
OPEN_PULL_REQUESTS_SQL = f"""WITH newest AS (
  SELECT org, repo, max(as_of) AS newest FROM collection_runs GROUP BY org, repo),
rows AS (
  SELECT p.org, p.repo, p.number, p.title, coalesce(p."user".login, '') AS author, p.state,
         {_ts('p.created_at')} AS created_at, {_ts('p.merged_at')} AS merged_at, r.as_of AS last_seen
  FROM pr_records p JOIN collection_runs r ON r.run_id = p.run_id
  QUALIFY row_number() OVER (PARTITION BY p.org, p.repo, p.number
                             ORDER BY r.as_of DESC, r.run_id DESC, p.page, p.position) = 1)
SELECT org, repo, number, title, author, created_at, last_seen,
       CAST(floor(epoch(newest)) - epoch(created_at) AS BIGINT) / 3600.0 AS open_hours
FROM rows JOIN newest USING (org, repo)
WHERE state = 'open' AND merged_at IS NULL AND created_at IS NOT NULL
ORDER BY open_hours DESC, org, repo, number"""
SUMMARY_REPORT_SQL = _with(
    """SELECT (SELECT count(*) FROM store_prs) AS pr_count,
       (SELECT count(*) FROM store_commits) AS commit_count,
       (SELECT coalesce(floor(avg(lead_seconds) / 3600 * 10 + 0.5) / 10, 0.0) FROM lead)
         AS avg_lead_time_hours"""
)
TIMESERIES_REPORT_SQL = _with(
    """SELECT
  coalesce((SELECT list({'week': week, 'count': count} ORDER BY week) FROM weekly), []) AS weekly_commits,
  coalesce((SELECT list({'reviewer': reviewer, 'count': count} ORDER BY count DESC, reviewer)
            FROM (SELECT reviewer, count(*) AS count FROM store_reviews GROUP BY 1
                  ORDER BY count DESC, reviewer LIMIT 10)), []) AS reviewer_activity"""
)
REVIEW_TURNAROUND_REPORT_SQL = _with(
    """SELECT (SELECT coalesce(floor(avg(avg_hours) * 10 + 0.5) / 10, 0.0) FROM turnaround) AS avg_hours,
  coalesce((SELECT list({'repo': repo, 'avg_hours': avg_hours} ORDER BY repo) FROM turnaround), [])
    AS by_repo"""
)
CONTRIBUTORS_REPORT_SQL = _with(
    """SELECT
  coalesce((SELECT list({'author': author, 'count': count} ORDER BY count DESC, author)
     FROM (SELECT author, count(*) AS count FROM store_commits GROUP BY 1
           ORDER BY count DESC, author LIMIT 20)), []) AS commits,
  coalesce((SELECT list({'author': author, 'count': count} ORDER BY count DESC, author)
     FROM (SELECT author, count(*) AS count FROM store_prs WHERE author <> '' GROUP BY 1
           ORDER BY count DESC, author LIMIT 20)), []) AS prs,
  coalesce((SELECT list({'reviewer': reviewer, 'count': count} ORDER BY count DESC, reviewer)
     FROM (SELECT reviewer, count(*) AS count FROM store_reviews
           WHERE NOT contains(lower(reviewer), '[bot]') GROUP BY 1
           ORDER BY count DESC, reviewer LIMIT 20)), []) AS reviews"""
)
BACKFILL_STORE_SQL = _with(_counts())
BACKFILL_STORE_QUALIFIED_SQL = _with(_counts(), qualify=True)
INCREMENTAL_REFRESH_SQL = _with(_counts(), dedupe=True)
COLLECT_RUN_SQL = BACKFILL_STORE_SQL
WRITE_AND_SCAN_STORE_SQL = _with(
    "SELECT week_ts, repo, additions, deletions FROM store_weekly ORDER BY week_ts, repo"
)
MIGRATE_LEGACY_STORE_SQL = """SELECT 'pull_requests' AS "table", count(*) AS "rows" FROM legacy_pull_requests
UNION ALL SELECT 'commits', 0
UNION ALL SELECT 'reviews', count(*) FROM legacy_reviews
UNION ALL SELECT 'weekly_code_stats', 0"""
BACKFILL_ONTO_LEGACY_STORE_SQL = _with(
    "SELECT repo, number, title, author, created_at, merged_at, review_count FROM store_prs",
    legacy=True,
)
STREAM_COMMITS_SQL = INSERT_NEW_COMMITS_SQL
STREAM_WEEKLY_COMMITS_SQL = WEEKLY_COMMITS_SQL
COLLECTION_COUNTS_BY_RUN_SQL = _with(
    """SELECT r.run_id, r.org, r.repo,
  (SELECT count(*) FROM pr_win w WHERE w.run_id = r.run_id) AS prs_collected,
  (SELECT count(*) FROM (SELECT DISTINCT run_id, page, position FROM commit_records) c
     WHERE c.run_id = r.run_id) AS commits_collected,
  (SELECT count(*) FROM rev_kept k WHERE k.run_id = r.run_id) AS reviews_collected,
  (SELECT count(*) FROM cf_norm n WHERE n.run_id = r.run_id) AS weeks_collected
FROM collection_runs r ORDER BY r.run_id"""
)
RUN_SUMMARY_SQL = _with(
    """, latest AS (SELECT max(run_id) AS r FROM collection_runs)
SELECT
  (SELECT count(*) FROM pr_win WHERE run_id = (SELECT r FROM latest)) AS prs_collected,
  (SELECT count(*) FROM (SELECT DISTINCT run_id, page, position FROM commit_records)
     WHERE run_id = (SELECT r FROM latest)) AS commits_collected,
  (SELECT coalesce(floor(avg(lead_seconds) / 3600 * 10 + 0.5) / 10, 0.0) FROM lead) AS avg_lead_time_hours,
  coalesce((SELECT list({'reviewer': reviewer, 'count': count} ORDER BY count DESC, reviewer)
     FROM (SELECT reviewer, count(*) AS count FROM store_reviews GROUP BY 1
           ORDER BY count DESC, reviewer LIMIT 3)), []) AS top_reviewers,
  coalesce((SELECT list({'week': week, 'count': count} ORDER BY week)
     FROM (SELECT * FROM weekly ORDER BY week DESC LIMIT 3)), []) AS recent_weeks"""
)

# Query name to its SQL, for every job that SQL states exactly.
QUERIES = {
    "normalize_pull_requests": NORMALIZE_PULL_REQUESTS_SQL,
    "normalize_commits": NORMALIZE_COMMITS_SQL,
    "normalize_reviews": NORMALIZE_REVIEWS_SQL,
    "normalize_code_frequency": NORMALIZE_CODE_FREQUENCY_SQL,
    "lookback_pull_requests": LOOKBACK_PULL_REQUESTS_SQL,
    "lookback_commits": LOOKBACK_COMMITS_SQL,
    "backfill_store": BACKFILL_STORE_SQL,
    "backfill_store_qualified": BACKFILL_STORE_QUALIFIED_SQL,
    "collect_run": COLLECT_RUN_SQL,
    "incremental_refresh": INCREMENTAL_REFRESH_SQL,
    "migrate_legacy_store": MIGRATE_LEGACY_STORE_SQL,
    "backfill_onto_legacy_store": BACKFILL_ONTO_LEGACY_STORE_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "collection_counts_by_run": COLLECTION_COUNTS_BY_RUN_SQL,
    "dashboard_heatmap": DASHBOARD_HEATMAP_SQL,
    "write_and_scan_store": WRITE_AND_SCAN_STORE_SQL,
    "upsert_pull_requests": UPSERT_PULL_REQUESTS_SQL,
    "insert_new_commits": INSERT_NEW_COMMITS_SQL,
    "append_reviews": APPEND_REVIEWS_SQL,
    "append_reviews_deduplicated": APPEND_REVIEWS_DEDUPLICATED_SQL,
    "upsert_weekly_stats": UPSERT_WEEKLY_STATS_SQL,
    "attach_review_counts": ATTACH_REVIEW_COUNTS_SQL,
    "reviews_of_collected_prs": REVIEWS_OF_COLLECTED_PRS_SQL,
    "eligible_reviews": ELIGIBLE_REVIEWS_SQL,
    "conform_legacy_pull_requests": CONFORM_LEGACY_PULL_REQUESTS_SQL,
    "conform_legacy_reviews": CONFORM_LEGACY_REVIEWS_SQL,
    "reviewer_activity": REVIEWER_ACTIVITY_SQL,
    "reviewer_activity_refreshed": REVIEWER_ACTIVITY_REFRESHED_SQL,
    "top_reviewers": TOP_REVIEWERS_SQL,
    "top_commit_authors": TOP_COMMIT_AUTHORS_SQL,
    "top_pr_authors": TOP_PR_AUTHORS_SQL,
    "top_human_reviewers": TOP_HUMAN_REVIEWERS_SQL,
    "top_commit_authors_by_repo": TOP_COMMIT_AUTHORS_BY_REPO_SQL,
    "recent_weekly_commits": RECENT_WEEKLY_COMMITS_SQL,
    "summary_report": SUMMARY_REPORT_SQL,
    "timeseries_report": TIMESERIES_REPORT_SQL,
    "review_turnaround_report": REVIEW_TURNAROUND_REPORT_SQL,
    "contributors_report": CONTRIBUTORS_REPORT_SQL,
    "commit_heatmap": COMMIT_HEATMAP_SQL,
    "commit_heatmap_in_zone": COMMIT_HEATMAP_IN_ZONE_SQL,
    "summary_by_repo": SUMMARY_BY_REPO_SQL,
    "lead_time_distribution": LEAD_TIME_DISTRIBUTION_SQL,
    "lead_time_distribution_by_repo": LEAD_TIME_DISTRIBUTION_BY_REPO_SQL,
    "weekly_commits": WEEKLY_COMMITS_SQL,
    "weekly_commits_by_repo": WEEKLY_COMMITS_BY_REPO_SQL,
    "stream_commits": STREAM_COMMITS_SQL,
    "stream_weekly_commits": STREAM_WEEKLY_COMMITS_SQL,
    "code_churn": CODE_CHURN_SQL,
    "pr_lead_times": PR_LEAD_TIMES_SQL,
    "activity_totals": ACTIVITY_TOTALS_SQL,
    "avg_lead_time": AVG_LEAD_TIME_SQL,
    "first_review_per_pr": FIRST_REVIEW_PER_PR_SQL,
    "review_turnaround_by_repo": REVIEW_TURNAROUND_BY_REPO_SQL,
    "review_turnaround_overall": REVIEW_TURNAROUND_OVERALL_SQL,
    "review_turnaround_by_week": REVIEW_TURNAROUND_BY_WEEK_SQL,
    "open_pull_requests": OPEN_PULL_REQUESTS_SQL,
}
