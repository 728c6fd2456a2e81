"""Readers for responses landed as JSON page files.

Layout under a landing root, one JSON array per file::

    prs/org=<o>/repo=<r>/run=<n>/page-<p>.json
    reviews/org=<o>/repo=<r>/run=<n>/pr_number=<k>/page-<p>.json
    commits/org=<o>/repo=<r>/run=<n>/page-<p>.json
    code_frequency/org=<o>/repo=<r>/run=<n>/attempt-<a>.json

Each file is read whole as one text value, parsed with a declared schema and
exploded with its array index as ``position``. Directory values have declared
types, so ``org`` and ``repo`` stay text, and a filter on ``org``, ``repo`` or
``run_id`` applies before any file is opened.
"""

from __future__ import annotations

import re

import pandas as pd
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from repolens.schemas import (
    COMMIT_PAGE_ITEM,
    PR_PAGE_ITEM,
    RECORD_SCHEMAS,
    REVIEW_PAGE_ITEM,
    WEEK_TRIPLES,
)

PR_DIR, REVIEW_DIR, COMMIT_DIR, CODE_FREQUENCY_DIR = (
    "prs",
    "reviews",
    "commits",
    "code_frequency",
)

_RUN_PARTITIONS = [
    StructField("org", StringType()),
    StructField("repo", StringType()),
    StructField("run", LongType()),
]


def _read_files(spark: SparkSession, root: str, extra_partitions=()) -> DataFrame:
    """Whole page files with their directory values. A filter on ``run_id`` skips other runs' files."""
    partitions = _RUN_PARTITIONS + list(extra_partitions)
    files = _list_and_read_in_tasks if _is_open_to_python(root) else _read_by_driver_listing
    return files(spark, root, partitions).withColumnRenamed("run", "run_id")


def _is_open_to_python(root: str) -> bool:
    """Whether Python tasks can list this folder; some stores are open to Spark's readers only."""
    try:
        system, place = fs.FileSystem.from_uri(root)
        return system.get_file_info(place).type == fs.FileType.Directory
    except (OSError, ValueError, ImportError):
        return False


def _read_by_driver_listing(spark: SparkSession, root: str, partitions: list[StructField]) -> DataFrame:
    schema = StructType([StructField("value", StringType())] + partitions)
    files = spark.read.schema(schema).option("wholetext", "true").option("basePath", root).text(root)
    return files.withColumn("file_name", F.col("_metadata.file_name"))


def _list_and_read_in_tasks(spark: SparkSession, root: str, partitions: list[StructField]) -> DataFrame:
    """Every PR of every run has a folder of its own, so a landing holds millions of folders and files. Spark's file
    sources keep the list of them in the driver; here tasks list one level of folders after the other."""

    def entries(batches):
        system, _ = fs.FileSystem.from_uri(root)
        paths = []
        for pdf in batches:
            for folder in pdf["path"]:
                found = system.get_file_info(fs.FileSelector(folder))
                # Names that Spark's file sources pass over too, such as checksums and unfinished files.
                paths += [x.path for x in found if not re.match(r"\.|_[^=]*$", x.base_name)]
                if len(paths) >= 10_000:
                    yield pd.DataFrame({"path": paths})
                    paths = []
        yield pd.DataFrame({"path": paths}, dtype=object)

    opened = []

    def text(path):
        if not opened:
            opened.append(fs.FileSystem.from_uri(root)[0])
        with opened[0].open_input_stream(path, compression=None) as page:
            return page.read().decode("utf-8", "replace")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = spark.createDataFrame([(fs.FileSystem.from_uri(root)[1],)], "path string")
    for _ in [*partitions, "file"]:
        paths = paths.mapInPandas(entries, "path string").repartition(tasks)
    layout = "".join(f"/{p.name}=([^/]*)" for p in partitions) + "/([^/]*)$"

    def part(i):
        # url_decode would turn a plus sign into a space.
        value = F.url_decode(F.replace(F.regexp_extract("path", layout, i), F.lit("+"), F.lit("%2B")))
        return F.nullif(value, F.lit("__HIVE_DEFAULT_PARTITION__"))

    return paths.select(
        # Not by Arrow, whose batches would hold thousands of pages at once.
        F.udf(text, "string", useArrow=False)("path").alias("value"),
        *[part(i).cast(p.dataType).alias(p.name) for i, p in enumerate(partitions, 1)],
        F.regexp_extract("path", layout, len(partitions) + 1).alias("file_name"),
    )


def _file_number(prefix: str):
    pattern = rf"^{prefix}-([0-9]+)\.json$"
    return F.regexp_extract("file_name", pattern, 1).cast("int")


def _explode(files: DataFrame, keys: list[str], array: str, element: str) -> DataFrame:
    """One row per array element. An inner explode has Spark drop empty arrays beforehand, and for that it would open
    and parse every file twice."""
    rows = files.select(*keys, F.posexplode_outer(array).alias("position", element))
    return rows.where(F.col("position").isNotNull())


def _explode_items(files: DataFrame, keys: list[str], item_schema) -> DataFrame:
    parsed = files.select(
        *keys, F.from_json("value", ArrayType(item_schema)).alias("items")
    )
    exploded = _explode(parsed, keys, "items", "item")
    return exploded.select(
        *keys,
        F.col("position").cast("int").alias("position"),
        *[F.col("item")[f.name].alias(f.name) for f in item_schema.fields],
    )


def read_pull_request_pages(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every landed PR list page, one row per record, payload unchanged."""
    files = _read_files(spark, f"{landing_root}/{PR_DIR}").withColumn(
        "page", _file_number("page")
    )
    return _explode_items(files, ["org", "repo", "run_id", "page"], PR_PAGE_ITEM)


def read_review_pages(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every landed review page of every PR; the PR number comes from the path.
    All pages are read, not only the first."""
    files = _read_files(
        spark,
        f"{landing_root}/{REVIEW_DIR}",
        [StructField("pr_number", LongType())],
    ).withColumn("page", _file_number("page"))
    return _explode_items(
        files, ["org", "repo", "run_id", "pr_number", "page"], REVIEW_PAGE_ITEM
    )


def read_commit_pages(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every landed commit page, one row per record, nested payload unchanged."""
    files = _read_files(spark, f"{landing_root}/{COMMIT_DIR}").withColumn(
        "page", _file_number("page")
    )
    return _explode_items(files, ["org", "repo", "run_id", "page"], COMMIT_PAGE_ITEM)


def read_code_frequency_pages(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every landed weekly line-count answer, one row per ``[week, additions,
    deletions]`` triple, values unchanged (deletions stay negative). An empty
    answer gives no rows."""
    files = _read_files(spark, f"{landing_root}/{CODE_FREQUENCY_DIR}").withColumn(
        "attempt", _file_number("attempt")
    )
    keys = ["org", "repo", "run_id", "attempt"]
    triples = files.select(*keys, F.from_json("value", WEEK_TRIPLES).alias("weeks"))
    exploded = _explode(triples, keys, "weeks", "t")
    return exploded.select(
        *keys,
        F.col("position").cast("int").alias("position"),
        F.get("t", 0).alias("week"),
        F.get("t", 1).alias("additions"),
        F.get("t", 2).alias("deletions"),
    )


def landed_code_frequency_responses(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed weekly line-count answers in record form, one row per file with
    the whole ``weeks`` array, for the normalizer. Only answers that landed as
    files exist here, so every row counts as status 200."""
    files = _read_files(spark, f"{landing_root}/{CODE_FREQUENCY_DIR}").withColumn(
        "attempt", _file_number("attempt")
    )
    return files.select(
        "org",
        "repo",
        "run_id",
        "attempt",
        F.lit(200).alias("status"),
        F.from_json("value", WEEK_TRIPLES).alias("weeks"),
    )


def landed_pages(spark: SparkSession, landing_root: str, run_ids: list[int] | None = None) -> dict[str, DataFrame]:
    """The landed pages as the four record tables that a collection reads. With ``run_ids`` only those runs' files are
    opened. A kind of which no run has landed a file gives an empty table."""
    readers = {
        "pr_records": read_pull_request_pages,
        "review_records": read_review_pages,
        "commit_records": read_commit_pages,
        "code_frequency_responses": landed_code_frequency_responses,
    }
    tables = {}
    for name, read in readers.items():
        try:
            table = read(spark, landing_root)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            table = spark.createDataFrame([], RECORD_SCHEMAS[name])
        tables[name] = table if run_ids is None else table.where(F.col("run_id").isin(run_ids))
    return tables
