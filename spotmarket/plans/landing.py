"""Landing jobs: fetch log, CSV parsing, bronze ingest and refresh, end to end to the fact.

Jobs that write take their output folder from the session's shared work
root (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotmarket.config import DEFAULT_CONFIG, MarketConfig
from spotmarket.schemas import FACT_SCHEMA
from spotmarket.operators import fact, silver
from spotmarket.session import new_work_dir
from spotmarket.sources import bronze, landing, tables
from spotmarket.sources.partitioned import path_exists as partitioned_path_exists


def latest_file_day(attempts: DataFrame) -> dt.date:
    """Last day of the newest requested file month: the default 'as of' day of a landing run."""
    newest = attempts.agg(F.max("yyyymm")).first()[0]
    return attempts.sparkSession.range(1).select(
        F.last_day(F.to_date(F.lit(newest), "yyyyMM"))
    ).first()[0]


def requested_regions(attempts: DataFrame) -> list[str]:
    """The distinct regions that fetch attempts were made for (a short list)."""
    return sorted(r[0] for r in attempts.select("region").distinct().collect())


def fetch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested file: attempts, failures, chosen attempt, outcome and last failure."""
    return landing.fetch_status(tables.fetched_files(spark, folder))


def landed_csv_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid line of every successfully fetched body, bound by header name."""
    return landing.landed_csv_parse(tables.fetched_files(spark, folder))


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines of successful bodies with their reason, written beside a bronze folder."""
    out = new_work_dir(spark, "quarantine")
    landing.csv_quarantine(tables.fetched_files(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.schema(landing.QUARANTINE_SCHEMA).parquet(out)


def parse_and_quarantine(attempts: DataFrame, out: str, extra: Sequence[str] = ()) -> DataFrame:
    """Write the valid records of all fetched bodies, and the others with their reason, below the new folder ``out``.

    Returns the valid ones, with the text columns ``extra``, read back.
    """
    classified = landing.classify_lines(landing.split_lines(attempts, extra), extra).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = landing.parse_lines(classified, extra)
        valid.write.parquet(f"{out}/valid")
        landing.quarantine_lines(classified).write.parquet(f"{out}/quarantine")
    finally:
        classified.unpersist()
    return attempts.sparkSession.read.schema(valid.schema).parquet(f"{out}/valid")


def ingest(
    spark: SparkSession,
    attempts: DataFrame,
    bronze_path: str,
    as_of: dt.date,
    lookback_days: int,
    regions: Sequence[str],
    base_url: str = "",
    cfg: MarketConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Land each region's file of every lookback month into bronze; return the fetch log."""
    months = [r[0] for r in bronze.lookback_months(spark, as_of, lookback_days).collect()]
    manifest = bronze.file_manifest(spark, months, regions, base_url, cfg)
    quarantine_path = bronze_path.rstrip("/") + "_quarantine"
    return bronze.land_files(attempts, manifest, bronze_path, quarantine_path)


def bronze_ingest(
    spark: SparkSession,
    folder: str,
    as_of: dt.date | None = None,
    lookback_days: int = DEFAULT_CONFIG.default_lookback_days,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Land the lookback months' files into a fresh bronze dataset and read it back."""
    attempts = tables.fetched_files(spark, folder)
    as_of = as_of or latest_file_day(attempts)
    regions = list(regions) if regions is not None else requested_regions(attempts)
    path = new_work_dir(spark, "bronze")
    log = ingest(spark, attempts, path, as_of, lookback_days, regions)
    log.write.mode("overwrite").parquet(path + "_fetch_log")
    return bronze.read_bronze(spark, path)


def incremental_refresh(
    spark: SparkSession,
    folder: str,
    as_of: dt.date | None = None,
    lookback_days: int = DEFAULT_CONFIG.refresh_lookback_days,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Daily refresh of a bronze dataset holding the landed table; returns bronze afterwards.

    The existing landing table is first stored as partitioned bronze;
    the refresh then re-lands every file of the months touched by the
    last ``lookback_days`` days, replacing just those partitions.
    """
    attempts = tables.fetched_files(spark, folder)
    as_of = as_of or latest_file_day(attempts)
    regions = list(regions) if regions is not None else requested_regions(attempts)
    path = new_work_dir(spark, "bronze")
    bronze.write_bronze(tables.price_demand(spark, folder), path, replace_all=True)
    ingest(spark, attempts, path, as_of, lookback_days, regions)
    return bronze.read_bronze(spark, path)


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Store the landed table as bronze, compact it to each file's newest landing and read it back."""
    root = new_work_dir(spark, "compaction")
    bronze.write_bronze(tables.price_demand(spark, folder), f"{root}/bronze", replace_all=True)
    bronze.compact(spark, f"{root}/bronze", f"{root}/kept")
    return bronze.read_bronze(spark, f"{root}/bronze")


def landing_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Land the current version of every fetched file, type it and build the daily cost fact."""
    attempts = tables.fetched_files(spark, folder)
    manifest = attempts.select("yyyymm", "region", "url").groupBy("yyyymm", "region").agg(F.max("url").alias("url"))
    root = new_work_dir(spark, "landing")
    bronze.land_files(attempts, manifest, f"{root}/bronze", f"{root}/quarantine")
    daily = fact.daily_cost_fact(silver.to_silver(bronze.read_bronze(spark, f"{root}/bronze")))
    daily.write.mode("overwrite").parquet(f"{root}/fct_energy_cost")
    return spark.read.schema(FACT_SCHEMA).parquet(f"{root}/fct_energy_cost")


def warehouse_publish(
    spark: SparkSession,
    bronze_uri: str,
    url: str,
    properties: dict[str, str],
    tables_by_name: dict[str, str],
) -> DataFrame:
    """Read all bronze under a prefix, build silver, the mean-interval fact and the dimension, and publish them.

    ``tables_by_name`` maps 'silver', 'fact' and 'dimension' to warehouse table names.
    """
    from spotmarket.operators import dimension
    from spotmarket.sources import warehouse

    silver_df = silver.to_silver(bronze.scan_prefix(spark, bronze_uri))
    targets = [
        ("silver", tables_by_name["silver"], silver_df, 1000),
        ("fact", tables_by_name["fact"], fact.daily_cost_fact_mean_interval(silver_df), 1000),
        ("dimension", tables_by_name["dimension"], dimension.region_dimension(spark), 100),
    ]
    return warehouse.publish(spark, targets, url, properties)


def remote_ingest(
    spark: SparkSession,
    base_url: str,
    months: Sequence[str],
    regions: Sequence[str],
    bronze_path: str,
    fetch_log_path: str,
    timeout: float = 30.0,
) -> DataFrame:
    """Fetch each region's file of each month from ``base_url`` and land them into bronze.

    The attempts are appended to ``fetch_log_path`` first, under ids that no
    earlier run used, so each file is downloaded once a run; landing then
    reads this run's attempts from the log.  Returns the run's fetch status per file.
    """
    from spotmarket.sources import remote

    manifest = bronze.file_manifest(spark, months, regions, base_url)
    first_id = 0
    if partitioned_path_exists(spark, fetch_log_path):
        newest = spark.read.parquet(fetch_log_path).agg(F.max("fetch_id")).first()[0]
        first_id = 0 if newest is None else newest + 1
    remote.fetch_manifest(manifest, timeout=timeout, first_fetch_id=first_id).write.mode("append").parquet(
        fetch_log_path
    )
    attempts = spark.read.schema(remote.ATTEMPT_SCHEMA).parquet(fetch_log_path).where(F.col("fetch_id") >= first_id)
    return bronze.land_files(attempts, manifest, bronze_path, bronze_path.rstrip("/") + "_quarantine")


def lookback_months(spark: SparkSession, folder: str, lookback_days: int = DEFAULT_CONFIG.default_lookback_days) -> DataFrame:
    """The file months a landing run as of the newest requested month would fetch."""
    as_of = latest_file_day(tables.fetched_files(spark, folder))
    return bronze.lookback_months(spark, as_of, lookback_days)


def file_manifest(spark: SparkSession, folder: str, lookback_days: int = DEFAULT_CONFIG.default_lookback_days) -> DataFrame:
    """Every (month, region, url) such a run would fetch, for the regions fetch attempts were made for."""
    attempts = tables.fetched_files(spark, folder)
    months = [r[0] for r in lookback_months(spark, folder, lookback_days).collect()]
    base = attempts.select(F.regexp_extract("url", r"^(.*)/[^/]*$", 1).alias("base")).first()["base"]
    return bronze.file_manifest(spark, months, requested_regions(attempts), base)


def csv_ingest(spark: SparkSession, paths: str | list[str], bronze_path: str) -> DataFrame:
    """Land stored monthly region CSV files into bronze (header-bound, invalid lines quarantined).

    Returns the landing log of the files found.
    """
    attempts = landing.csv_files_as_attempts(spark, paths)
    manifest = attempts.select("yyyymm", "region", "url")
    return bronze.land_files(attempts, manifest, bronze_path, bronze_path.rstrip("/") + "_quarantine")
