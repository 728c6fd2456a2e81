"""Exported report documents round-trip to the reports they were built from."""

from __future__ import annotations

import json
import os

import pytest

from repolens.operators import metrics
from repolens.plans import ingest, jobs, reports
from repolens.sources.export import REPORT_NAMES, export_reports, read_exported_reports
from repolens.sources.records import Landing
from helpers import make_store, ts


def as_json(row) -> dict:
    return json.loads(json.dumps(row.asDict(recursive=True), default=str))


def list_of(df) -> list:
    return [json.loads(json.dumps(r.asDict(recursive=True), default=str)) for r in df.collect()]


def check_documents(spark, store, folder):
    export_reports(store, folder)
    docs = {r["report"]: json.loads(r["document"]) for r in read_exported_reports(spark, folder).collect()}
    assert sorted(docs) == sorted(REPORT_NAMES)
    assert docs["summary"] == as_json(reports.summary_report(store).first())
    assert docs["timeseries"] == as_json(reports.timeseries_report(store).first())
    assert docs["review-turnaround"] == as_json(reports.review_turnaround_report(store).first())
    assert docs["contributors"] == as_json(reports.contributors_report(store).first())
    assert docs["code-churn"] == list_of(metrics.code_churn(store.weekly_code_stats))
    assert docs["pr-distribution"] == list_of(metrics.lead_time_distribution(store.pull_requests))
    heat = sorted(map(json.dumps, docs["heatmap"]))
    assert heat == sorted(map(json.dumps, list_of(metrics.commit_heatmap(store.commits))))
    return docs


def test_export_of_a_small_store(spark, scratch):
    store = make_store(
        spark,
        prs=[(1, "r", "t", "alice", ts("2026-01-01 00:00:00"), ts("2026-01-02 12:00:00"), 2)],
        commits=[("abc", "r", "alice", ts("2026-01-10 10:00:00"))],
        reviews=[(1, "r", "bob", ts("2026-01-01 06:00:00"), "APPROVED")],
        weekly=[(1735689600, "r", 500, 200)],
    )
    docs = check_documents(spark, store, f"{scratch}/reports")
    assert docs["summary"] == {"pr_count": 1, "commit_count": 1, "avg_lead_time_hours": 36.0}
    assert docs["heatmap"] == [{"dow": 6, "hour": 10, "count": 1}]
    assert docs["review-turnaround"] == {"avg_hours": 6.0, "by_repo": [{"repo": "r", "avg_hours": 6.0}]}


def test_export_of_an_empty_store(spark, scratch):
    docs = check_documents(spark, make_store(spark), f"{scratch}/reports")
    assert docs["timeseries"] == {"weekly_commits": [], "reviewer_activity": []}
    assert docs["heatmap"] == [] and docs["code-churn"] == []


def test_export_job_on_the_sample_landing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    got = {r["report"]: json.loads(r["document"]) for r in jobs.export_reports(spark, folder).collect()}
    landing = Landing(spark, folder)
    store = ingest.build_store(ingest.LandedRecords.of(landing), landing.runs)
    assert got["summary"] == as_json(reports.summary_report(store).first())
    assert got["contributors"] == as_json(reports.contributors_report(store).first())
