"""Incremental maintenance of stored silver and the stored daily cost fact.

Stored tables are partitioned by ``settlement_date``.  New landings
touch a few days; each update reads and rewrites only those days'
partitions, plus, for the fact, the days whose day-over-day change
moves because an earlier day changed.  Results equal a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampNTZType

from spotmarket.functions.timeparse import ingested_instant, parse_settlement
from spotmarket.operators import fact, silver
from spotmarket.schemas import FACT_COLUMNS, FACT_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from spotmarket.session import new_work_dir
from spotmarket.sources import partitioned, tables
from spotmarket.sources.partitioned import in_dates

DATE = "settlement_date"
VERSIONS_SCHEMA = StructType(
    [
        StructField("region_id", StringType()),
        StructField("settlement_ts", TimestampNTZType()),
        StructField(
            "v",
            StructType(
                [
                    StructField("landed", TimestampNTZType()),
                    StructField("rrp", DoubleType()),
                    StructField("demand", DoubleType()),
                    StructField("period_type", StringType()),
                    StructField("ingested_at", StringType()),
                ]
            ),
        ),
        StructField(DATE, DateType()),
    ]
)
# Landing time that splits "already stored" from "newly landed" rows in the stored-table jobs.
DEFAULT_CUTOFF = "2024-04-15T00:00:00"


# ---- stored silver, newest landing wins ---------------------------------


def interval_versions(bronze: DataFrame) -> DataFrame:
    """Newest landed version of every (REGION, interval), measures possibly missing.

    Keeping versions that lack a measure (as hidden rows) lets a later
    merge know that a key's newest landing removed it.
    """
    keyed = bronze.where(F.col("REGION").isNotNull() & F.col("SETTLEMENTDATE").isNotNull()).select(
        F.col("REGION").alias("region_id"),
        parse_settlement(F.col("SETTLEMENTDATE")).alias("settlement_ts"),
        F.struct(
            ingested_instant(F.col("_ingested_at")).alias("landed"),
            F.col("RRP").alias("rrp"),
            F.col("TOTALDEMAND").alias("demand"),
            F.col("PERIODTYPE").alias("period_type"),
            F.col("_ingested_at").alias("ingested_at"),
        ).alias("v"),
    )
    return _newest(keyed)


def _newest(versions: DataFrame) -> DataFrame:
    best = versions.groupBy("region_id", "settlement_ts").agg(F.max("v").alias("v"))
    return best.withColumn(DATE, F.col("settlement_ts").cast("date"))


def stored_silver(versions: DataFrame) -> DataFrame:
    """Silver rows of a stored version table: keys whose newest version has both measures."""
    present = versions.where(silver.has_price_and_demand(F.col("v.rrp"), F.col("v.demand")))
    typed = present.select(
        "region_id",
        "settlement_ts",
        F.col("v.rrp").alias("rrp_aud_mwh"),
        F.col("v.demand").alias("total_demand_mw"),
        F.col("v.period_type").alias("period_type"),
        F.col("v.ingested_at").alias("ingested_at"),
    )
    return silver.label_intervals(typed).select(*SILVER_COLUMNS)


def load_versions(spark: SparkSession, bronze: DataFrame, path: str) -> None:
    """Write the initial version table from a bronze frame."""
    interval_versions(bronze).hint("rebalance", DATE).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        DATE
    ).parquet(path)


def merge_versions(spark: SparkSession, new_bronze: DataFrame, path: str) -> list[dt.date]:
    """Merge newly landed bronze rows into the stored version table; newest landing wins.

    Only the days the new rows touch are read and rewritten.  Merging
    the same rows again changes nothing.  Returns the touched days.
    """
    incoming = interval_versions(new_bronze)
    days = partitioned.distinct_dates(incoming, DATE)
    if not days:
        return days
    current = partitioned.read_dates(spark, path, DATE, days, VERSIONS_SCHEMA)
    pool = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    partitioned.replace_partitions(spark, _newest(pool.select("region_id", "settlement_ts", "v")), path, DATE)
    return days


def silver_upsert(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Load stored silver from rows landed before ``cutoff``, merge the later landings, read it back."""
    bronze = tables.price_demand(spark, folder)
    landed = ingested_instant(F.col("_ingested_at"))
    cut = F.to_timestamp_ntz(F.lit(cutoff))
    path = new_work_dir(spark, "silver_versions")
    load_versions(spark, bronze.where(landed < cut), path)
    merge_versions(spark, bronze.where(landed >= cut), path)
    return stored_silver(partitioned.read_table(spark, path, VERSIONS_SCHEMA))


# ---- stored fact ---------------------------------------------------------


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` where null equals null (fact groups may have a null region or date)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_r_{k}" for k in keys])


def refresh_fact(spark: SparkSession, fact_path: str, stats: DataFrame, days: list[dt.date]) -> None:
    """Replace the fact rows of ``days`` with ``stats`` and repair the day-over-day chain.

    ``stats`` holds the fact's per-group columns for every group of the
    touched days.  The change column is recomputed over the stored rows
    of the affected (region, band) series only; days whose change moved
    are rewritten too.
    """
    if not days:
        return
    existing = partitioned.read_table(spark, fact_path, FACT_SCHEMA) if partitioned.path_exists(spark, fact_path) else None
    fresh = stats.withColumn("price_change_dod", F.lit(None).cast("double")).select(*FACT_COLUMNS)
    if existing is None:
        partitioned.replace_partitions(spark, fact.with_day_over_day(fresh.drop("price_change_dod")), fact_path, DATE)
        return
    existing = existing.select(*FACT_COLUMNS)
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    series = fresh.select("region_id", "time_of_use_band").union(
        existing.where(in_dates(DATE, days)).select("region_id", "time_of_use_band")
    ).distinct()
    keep = existing.where(~in_dates(DATE, days))
    touched_series = _join_null_safe(keep, series, ["region_id", "time_of_use_band"], "left_semi").unionByName(fresh)
    # Finding the days to rewrite and writing them both need these rows, a few for each region and day.
    recomputed = fact.with_day_over_day(touched_series.drop("price_change_dod")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        old_change = existing.select(*fact.GROUP_KEYS, F.col("price_change_dod").alias("old_change"))
        moved = _join_null_safe(recomputed, old_change, fact.GROUP_KEYS, "left").where(
            in_dates(DATE, days) | ~F.col("price_change_dod").eqNullSafe(F.col("old_change"))
        )
        rewrite_days = list(set(days) | set(partitioned.distinct_dates(moved, DATE)))
        untouched = _join_null_safe(
            existing.where(in_dates(DATE, rewrite_days)), recomputed.select(*fact.GROUP_KEYS), fact.GROUP_KEYS, "left_anti"
        )
        new_rows = recomputed.where(in_dates(DATE, rewrite_days)).unionByName(untouched)
        partitioned.replace_partitions(spark, new_rows, fact_path, DATE)
    finally:
        recomputed.unpersist()
        fresh.unpersist()


def store_silver_rows(spark: SparkSession, silver_rows: DataFrame, path: str, append: bool) -> list[dt.date]:
    """Write silver rows to a date-partitioned silver store; return the days an append touched.

    A first load (``append`` false) replaces the store and returns no
    days.  For an append the rows are persisted for the two passes
    (days, write) so bronze is parsed once; a lost block is recomputed
    from its lineage.
    """
    if not append:
        silver_rows.hint("rebalance", DATE).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(DATE).parquet(path)
        return []
    rows = silver_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = partitioned.distinct_dates(rows, DATE)
        rows.hint("rebalance", DATE).write.mode("append").partitionBy(DATE).parquet(path)
    finally:
        rows.unpersist()
    return days


def update_fact_from_silver(spark: SparkSession, silver_path: str, fact_path: str, days: list[dt.date]) -> None:
    """Recompute the fact groups of ``days`` from the stored silver partitions of those days."""
    if not days:
        return
    day_rows = partitioned.read_table(spark, silver_path, SILVER_SCHEMA).where(in_dates(DATE, days))
    refresh_fact(spark, fact_path, fact.daily_stats(day_rows.select(*SILVER_COLUMNS)), days)


def daily_cost_fact_incremental(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the fact from rows landed before ``cutoff``, then apply the later landings day by day."""
    bronze = tables.price_demand(spark, folder)
    landed = ingested_instant(F.col("_ingested_at"))
    cut = F.to_timestamp_ntz(F.lit(cutoff))
    root = new_work_dir(spark, "fact_incremental")
    silver_path, fact_path = f"{root}/silver", f"{root}/fct_energy_cost"

    before = silver.to_silver(bronze.where(landed < cut))
    store_silver_rows(spark, before, silver_path, append=False)
    fact.daily_cost_fact(before).hint("rebalance", DATE).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        DATE
    ).parquet(fact_path)

    after = silver.to_silver(bronze.where(landed >= cut))
    days = store_silver_rows(spark, after, silver_path, append=True)
    update_fact_from_silver(spark, silver_path, fact_path, days)
    return partitioned.read_table(spark, fact_path, FACT_SCHEMA).select(*FACT_COLUMNS)
