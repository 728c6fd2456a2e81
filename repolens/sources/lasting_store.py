"""A store that outlasts the jobs that write it, and grows by what each of them brings.

The folder holds segments and a log. Adding a batch of runs writes one new segment with the batch's own rows;
the data already stored isn't read, let alone written. A segment is folded into the one before it once it is
half as large, so few segments exist at any time, and a row is rewritten a few dozen times in the life of the store
however many batches follow. The log names the segments of each version. It is written last: a
job that stops midway leaves the previous version in force, and its segment is written over by the next.

One job at a time may add to a store. Superseded segments stay until the store's owner removes them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators.states import EVERY_REVIEW, RULES, as_states, combine_parts, state_schema
from repolens.schemas import COLLECTION_RUNS, STORE_SCHEMAS, STORE_TABLES
from repolens.sources.store import Store

_LOG = "version long, segments array<struct<folder:string,rows:long>>"


class LastingStore:
    """The four tables under ``root``. A review that several runs collect is kept once, or with ``every_review``
    once for each run, as a plain append does."""

    def __init__(self, spark: SparkSession, root: str, every_review: bool = False):
        self.spark = spark
        self.rules = EVERY_REVIEW if every_review else RULES
        self.root = root.rstrip("/")

    def _latest(self) -> tuple[int, list[tuple[str, int]]]:
        try:
            log = self.spark.read.schema(_LOG).json(f"{self.root}/log")
        except AnalysisException:  # nothing was ever added
            return 0, []
        row = log.agg(F.max("version").alias("version"), F.max_by("segments", "version").alias("segments")).first()
        return row["version"] or 0, [tuple(s) for s in row["segments"] or []]

    def _states(self, folder: str, table: str) -> DataFrame:
        return self.spark.read.schema(state_schema(table)).parquet(f"{self.root}/{folder}/{table}")

    def _write(self, folder: str, tables: dict[str, DataFrame], runs: DataFrame) -> int:
        def write(item):
            name, rows = item
            rows.write.mode("overwrite").parquet(f"{self.root}/{folder}/{name}")

        with ThreadPoolExecutor(max_workers=len(tables) + 1) as pool:
            list(pool.map(write, [*tables.items(), ("applied_runs", runs)]))
        return sum(self._states(folder, name).count() for name in tables)

    def segments(self) -> list[str]:
        """The folders that the current version consists of, largest first."""
        return [f"{self.root}/{folder}" for folder, _ in self._latest()[1]]

    def applied_runs(self) -> DataFrame:
        """The manifest rows of all runs in the store."""
        folders = [f"{folder}/applied_runs" for folder in self.segments()]
        if not folders:
            return self.spark.createDataFrame([], COLLECTION_RUNS)
        return self.spark.read.schema(COLLECTION_RUNS).parquet(*folders)

    def add(self, tables: dict[str, DataFrame], runs: DataFrame) -> None:
        """Adds collected rows of the four tables and the manifest rows they come from. Rows without a run come
        before all runs, as those of an older store do."""
        version, segments = self._latest()
        version += 1
        folder = f"segment-{version:09d}"
        rows = self._write(folder, {name: as_states(tables[name], self.rules[name]) for name in STORE_TABLES}, runs)
        segments.append((folder, rows))
        folded = len(segments) - 1
        while folded and segments[folded - 1][1] <= 2 * sum(n for _, n in segments[folded:]):
            folded -= 1
        if folded < len(segments) - 1:
            parts = [part for part, _ in segments[folded:]]
            tables = {name: combine_parts([self._states(part, name) for part in parts], self.rules[name]) for name in STORE_TABLES}
            runs = self.spark.read.schema(COLLECTION_RUNS).parquet(*[f"{self.root}/{part}/applied_runs" for part in parts])
            segments[folded:] = [(f"{folder}-folded", self._write(f"{folder}-folded", tables, runs))]
        entry = self.spark.createDataFrame([(version, segments)], _LOG)
        entry.coalesce(1).write.mode("append").json(f"{self.root}/log")

    def read(self) -> Store:
        """The four tables as they stand; empty ones before anything was added."""
        segments = self._latest()[1]

        def table(name: str) -> DataFrame:
            if not segments:
                return self.spark.createDataFrame([], STORE_SCHEMAS[name])
            states = combine_parts([self._states(folder, name) for folder, _ in segments], self.rules[name])
            return states.select(*STORE_SCHEMAS[name].fieldNames())

        return Store(**{name: table(name) for name in STORE_TABLES})
