"""Session settings and the shared work folder.

Jobs that write intermediate tables, checkpoints or streaming state put
them under the folder the cluster names in ``spark.checkpoint.dir``; that
folder must be on shared storage so that any executor can read it back
after a loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE for runtime re-planning (coalescing,
# skew-join splitting, broadcast of sides measured small at runtime) and
# ANSI mode so that malformed input raises instead of turning into nulls.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a machine-local fallback would lose data
    when an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to a fresh folder on shared storage and read them back.

    What follows then starts from the written table, whatever executors are lost.
    """
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt out by key over all shuffle partitions.

    Without a number, adaptive execution would join partitions by their
    compressed size, and well compressed ones hold millions of rows.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
