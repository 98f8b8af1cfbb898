"""Silver, fact, dimension and check jobs over a folder of landed tables.

Each function takes a session and the folder holding the tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotmarket.operators import dimension, fact, quality, silver
from spotmarket.session import dealt
from spotmarket.sources import tables

SILVER_VIEW = "stg_price_and_demand"


def silver_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Silver over every bronze row, also exposed as a temporary view."""
    df = silver.to_silver(tables.price_demand(spark, folder))
    df.createOrReplaceTempView(SILVER_VIEW)
    return df


def silver_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row with price and demand, typed and labelled."""
    return silver_frame(spark, folder)


def daily_cost_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cost fact per region, day and band over all silver rows."""
    return fact.daily_cost_fact(silver_frame(spark, folder))


def daily_cost_fact_mean_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-interval, half-to-even variant of the daily cost fact."""
    return fact.daily_cost_fact_mean_interval(silver_frame(spark, folder))


def region_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The five market regions with name, zone and market."""
    return dimension.region_dimension(spark)


def fact_with_region(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cost fact with region attributes; unknown regions keep nulls."""
    return dimension.fact_with_region(daily_cost_fact(spark, folder), dimension.region_dimension(spark))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten data checks over silver, fact and dimension."""
    s = silver_frame(spark, folder)
    return quality.quality_report(s, fact.daily_cost_fact(s), dimension.region_dimension(spark))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows violating not-null on region, settlement time or price."""
    return quality.not_null_violations(
        silver_frame(spark, folder),
        ["region_id", "settlement_ts", "rrp_aud_mwh"],
        ["region_id", "settlement_ts", "rrp_aud_mwh", "total_demand_mw", "ingested_at"],
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Silver region and band values outside their accepted lists, with row counts."""
    checks = {c.column_name: c.values for c in quality.SILVER_CHECKS if c.check_name == "accepted_values"}
    return quality.accepted_values_violations(silver_frame(spark, folder), checks)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Silver (region, interval) keys present more than once.

    Most keys are distinct, so rows are dealt out by key before they are counted.
    """
    keyed = silver.keyed_silver(silver_frame(spark, folder)).select("region_id", "settlement_ts", "rrp_aud_mwh")
    return quality.unique_violations(
        dealt(keyed, "region_id", "settlement_ts"),
        ["region_id", "settlement_ts"],
        [F.count_distinct("rrp_aud_mwh").alias("n_distinct_prices")],
    )


def latest_interval_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Newest landed version of every region and interval, typed as silver."""
    return silver.latest_versions(tables.price_demand(spark, folder))
