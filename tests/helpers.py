"""Helpers that build small inputs for the tests."""

from __future__ import annotations

from datetime import datetime

from repolens.schemas import STORE_SCHEMAS
from repolens.sources.store import Store


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_store(spark, prs=(), commits=(), reviews=(), weekly=()) -> Store:
    """A store from plain tuples in the stored column order."""
    return Store(
        pull_requests=spark.createDataFrame(list(prs), STORE_SCHEMAS["pull_requests"]),
        commits=spark.createDataFrame(list(commits), STORE_SCHEMAS["commits"]),
        reviews=spark.createDataFrame(list(reviews), STORE_SCHEMAS["reviews"]),
        weekly_code_stats=spark.createDataFrame(list(weekly), STORE_SCHEMAS["weekly_code_stats"]),
    )
