"""Continuous landing of monthly files: a stream of fetch attempts keeps bronze at each file's newest version.

A register holds the version of every (month, region) that bronze has. Each
micro-batch lands only files that are newer than their registered version,
replacing all rows of the older one, and registers them afterwards. So a
version that arrives late changes nothing, and a batch that stopped anywhere
lands the same files again when the stream is restarted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spotmarket.sources import bronze, landing
from spotmarket.sources.partitioned import path_exists, remove_own_staging
from spotmarket.sources.remote import ATTEMPT_SCHEMA

VERSION_SCHEMA = "requested_at timestamp, fetch_id bigint, url string, yyyymm string, region string"


def read_attempts(spark: SparkSession, source_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Stored fetch attempts as a stream, a bounded number of their files per micro-batch.

    With None a micro-batch takes every file stored since the last one.
    """
    reader = spark.readStream.schema(ATTEMPT_SCHEMA)
    return (reader if files_per_trigger is None else reader.option("maxFilesPerTrigger", files_per_trigger)).parquet(source_dir)


def newer_versions(attempts: DataFrame, register_path: str) -> DataFrame:
    """The newest successful attempt of each file, where it is newer than the registered version."""
    versions = attempts.select("requested_at", "fetch_id", "url", *landing.ATTEMPT_KEY)
    newest = landing.current_attempts(attempts).select("fetch_id").join(versions, "fetch_id")
    if not path_exists(attempts.sparkSession, register_path):
        return newest
    held = attempts.sparkSession.read.schema(VERSION_SCHEMA).parquet(register_path)
    held = held.select(*landing.ATTEMPT_KEY, F.struct("requested_at", "fetch_id").alias("held"))
    known = newest.join(held, landing.ATTEMPT_KEY, "left")
    return known.where(F.col("held").isNull() | (F.struct("requested_at", "fetch_id") > F.col("held"))).drop("held")


def register(versions: DataFrame, register_path: str) -> None:
    """Make these the registered versions of their files; those of other files stay."""
    by_file = versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_file.partitionBy(*landing.ATTEMPT_KEY).parquet(register_path)


def land_newer_files(attempts: DataFrame, bronze_path: str, quarantine_path: str, register_path: str) -> None:
    """Land the files among the attempts that are newer than what bronze holds; invalid lines go to quarantine."""
    spark = attempts.sparkSession
    # Stored first: the register can't be read while it is written.
    staging = f"{register_path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    try:
        newer_versions(attempts, register_path).write.parquet(staging)
        newer = spark.read.schema(VERSION_SCHEMA).parquet(staging)
        if newer.isEmpty():
            return
        bodies = attempts.join(newer.select("fetch_id"), "fetch_id", "left_semi")
        bronze.land_files(bodies, newer.select("yyyymm", "region", "url"), bronze_path, quarantine_path)
        register(newer, register_path)
    finally:
        remove_own_staging(spark, staging)


def file_landing(attempts: DataFrame, bronze_path: str, quarantine_path: str, register_path: str, checkpoint: str) -> DataStreamWriter:
    """Keep bronze at the newest fetched version of every monthly file, in whatever order attempts arrive."""
    return attempts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _id: land_newer_files(batch, bronze_path, quarantine_path, register_path)
    )
