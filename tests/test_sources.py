"""Landed JSON pages and the store on disk. The pages are made up for the
tests: invented logins, titles and commit messages in the landing layout."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException

from repolens.sources import pages
from repolens.sources.store import read_store, scan_weekly_code_stats, write_store
from helpers import make_store, ts


def put(root, rel, value):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(value, fh, ensure_ascii=False)


def test_pull_request_pages_keep_text_partitions_and_positions(spark, scratch):
    put(scratch, "prs/org=acme/repo=007/run=12/page-1.json", [
        {"number": 5, "title": "Fix 🚀", "user": {"login": "ana"}, "state": "open",
         "created_at": "2026-01-01T00:00:00Z", "merged_at": None},
        {"number": 4, "title": "", "user": None, "state": "closed",
         "created_at": "2026-01-01T00:00:00Z", "merged_at": "2026-01-02T00:00:00Z"},
    ])
    put(scratch, "prs/org=acme/repo=007/run=12/page-2.json", [])
    got = pages.read_pull_request_pages(spark, scratch).orderBy("page", "position").collect()
    assert [(r["org"], r["repo"], r["run_id"], r["page"], r["position"], r["number"]) for r in got] == [
        ("acme", "007", 12, 1, 0, 5),
        ("acme", "007", 12, 1, 1, 4),
    ]
    assert got[0]["title"] == "Fix 🚀" and got[1]["user"] is None and got[0]["merged_at"] is None


def test_review_pages_take_the_pr_number_from_the_path_and_read_all_pages(spark, scratch):
    for page in (1, 2):
        put(scratch, f"reviews/org=a/repo=r/run=3/pr_number=77/page-{page}.json", [
            {"id": page, "user": {"login": "bob"}, "submitted_at": None, "state": "PENDING"}
        ])
    got = pages.read_review_pages(spark, scratch).orderBy("page").collect()
    assert [(r["pr_number"], r["page"], r["id"]) for r in got] == [(77, 1, 1), (77, 2, 2)]


def test_commit_pages_keep_nested_payload(spark, scratch):
    message = "Subject\n\nBody with ünïcode"
    put(scratch, "commits/org=a/repo=r/run=3/page-1.json", [
        {"sha": "abc", "commit": {"author": {"name": "Ana", "date": "2026-01-01T00:00:00+05:30"},
                                  "committer": {"name": "Bo", "date": None}, "message": message}},
        {"sha": "def", "commit": {"author": None, "committer": None, "message": None}},
    ])
    got = pages.read_commit_pages(spark, scratch).orderBy("position").collect()
    assert got[0]["commit"]["message"] == message
    assert got[1]["commit"]["author"] is None


def test_code_frequency_pages_give_one_row_per_triple(spark, scratch):
    put(scratch, "code_frequency/org=a/repo=r/run=3/attempt-2.json", [[100, 5, -3], [200, 0, 0]])
    put(scratch, "code_frequency/org=a/repo=r/run=4/attempt-1.json", [])
    got = [tuple(r) for r in pages.read_code_frequency_pages(spark, scratch).orderBy("position").collect()]
    assert got == [("a", "r", 3, 2, 0, 100, 5, -3), ("a", "r", 3, 2, 1, 200, 0, 0)]


def test_store_round_trip_and_missing_folder(spark, scratch):
    store = make_store(
        spark,
        prs=[(1, "007", "t", "", ts("2026-01-01 00:00:00"), None, 0)],
        weekly=[(200, "007", 1, 1), (100, "b", 2, 2)],
    )
    write_store(store, f"{scratch}/store")
    back = read_store(spark, f"{scratch}/store")
    assert back.pull_requests.first()["repo"] == "007"
    assert [r["week_ts"] for r in scan_weekly_code_stats(spark, f"{scratch}/store").collect()] == [100, 200]
    with pytest.raises(AnalysisException):
        read_store(spark, f"{scratch}/missing").pull_requests.count()


def test_landed_code_frequency_feeds_the_normalizer(spark, scratch):
    from repolens.operators.normalize import normalize_code_frequency

    put(scratch, "code_frequency/org=a/repo=r/run=3/attempt-2.json", [[100, 5, -3]])
    put(scratch, "code_frequency/org=a/repo=r/run=3/attempt-3.json", [[100, 9, -9]])
    put(scratch, "code_frequency/org=a/repo=r/run=4/attempt-1.json", [])
    responses = pages.landed_code_frequency_responses(spark, scratch)
    got = [tuple(r) for r in normalize_code_frequency(responses).collect()]
    assert got == [(3, 0, "r", 100, 5, 3)]


def test_page_files_are_listed_by_tasks_and_each_is_opened_once(spark, scratch, capsys):
    for number in (1, 2):
        put(scratch, f"reviews/org=a/repo=r/run=3/pr_number={number}/page-1.json", [{"id": number}, None])
    got = pages.read_review_pages(spark, scratch)
    got.explain()
    assert capsys.readouterr().out.count("BatchEvalPython") == 1
    assert got.inputFiles() == [] and sorted(r["pr_number"] for r in got.collect()) == [1, 1, 2, 2]


@pytest.mark.parametrize("spark_only", [False, True])
def test_folder_names_are_decoded_and_unfinished_files_left_out(spark, scratch, spark_only):
    put(scratch, "in/prs/org=a%2Fb/repo=c+d/run=12/page-1.json", [{"number": 5}])
    put(scratch, "in/prs/org=a%2Fb/repo=c+d/run=12/.page-1.json.crc", [{"number": 6}])
    put(scratch, "in/prs/org=a%2Fb/repo=c+d/run=12/_page-2.json", [{"number": 7}])
    root = f"{scratch}/in"
    if spark_only:  # a store that Python has no client for
        spark.conf.set("fs.viewfs.mounttable.pages.link./in", f"file://{root}")
        root = "viewfs://pages/in"
    got = pages.read_pull_request_pages(spark, root).select("org", "repo", "run_id", "page", "number").collect()
    assert [tuple(r) for r in got] == [("a/b", "c+d", 12, 1, 5)]


def test_a_missing_landing_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        pages.read_review_pages(spark, f"{scratch}/missing")
