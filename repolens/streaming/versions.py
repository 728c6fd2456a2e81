"""Versioned table folders for ``foreachBatch`` sinks.

Micro-batch ``e`` reads the latest version written by an earlier batch and
writes ``<root>/v<e>/``, then appends ``(e, path)`` to ``<root>/_versions``.
A batch that is replayed after a failure reads the same earlier version and
overwrites its own folder with the same result, so applying it twice changes
nothing; the stream's checkpoint records which batches are done.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "epoch long, path string"


class VersionLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_versions"

    def folder(self, epoch: int) -> str:
        return f"{self.root}/v{epoch:012d}"

    def latest(self, before: int | None = None) -> str | None:
        """Path of the newest completed version, optionally before ``before``."""
        try:
            entries = self.spark.read.schema(_LOG_SCHEMA).json(self.log)
        except AnalysisException:
            return None
        if before is not None:
            entries = entries.where(F.col("epoch") < F.lit(before))
        row = entries.agg(F.max_by("path", "epoch").alias("path")).first()
        return row["path"] if row else None

    def record(self, epoch: int) -> None:
        entry = self.spark.createDataFrame([(epoch, self.folder(epoch))], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.log)
