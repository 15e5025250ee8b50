"""Session settings and shared output locations.

All calendar logic (hour and day buckets, ISO text) is defined in UTC, so
jobs pin the session time zone to UTC.  Tables a job must write go under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach.  Only a local master, which has a single machine, gets a
scratch folder when none is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: writing job output to a folder that
    only one machine sees would lose it when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A location under the shared root for the table ``name``.

    With ``fresh`` each call gets its own sub-folder, so concurrent or
    repeated runs over different inputs never merge into each other.
    """
    base = f"{shared_root(spark)}/marketlens/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/marketlens/rdd")


def write_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None,
                   sort_by: list[str] | None = None) -> DataFrame:
    """Write a result table under the shared root and return it read back.

    Reading back cuts the lineage, so later actions on the result reuse the
    written files instead of recomputing the plan.  ``sort_by`` sorts rows
    within each task's output (no shuffle), so Parquet min/max statistics let
    readers that filter on those columns skip row groups.
    """
    path = output_path(spark, name)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
