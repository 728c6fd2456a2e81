"""Session settings and work folders used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC. Week labels, weekdays, hours and the
    timestamps that results carry are all defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables or keep streaming progress put them here, so every
    executor sees them and they survive a lost executor. Only a local-mode
    session without the setting gets a fresh local folder of its own."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="repolens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context
    has no checkpoint directory yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))


def fresh_work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/repolens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """The DataFrame written as a table to the shared folder and read back.

    This cuts the lineage as a checkpoint does, but computes the rows once and compresses them, and Spark knows
    the table's size when it plans the joins that follow."""
    folder = fresh_work_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
