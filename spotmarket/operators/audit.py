"""Audits of the append-only bronze landing and of the dispatch feed against it.

Bronze keeps every landing of every file, so one (region, interval) can
appear many times.  These jobs measure that redundancy, find revised
prices and compare bronze with the live feed.  Each is a chain of
grouped aggregates.  Where nearly every row is a group of its own, rows are
dealt out by interval first, so that no task holds the groups of a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmarket.config import DEFAULT_CONFIG, MarketConfig
from spotmarket.functions.timegrid import interval_month
from spotmarket.functions.timeparse import ingested_instant, parse_settlement, try_parse_settlement
from spotmarket.session import dealt


def _keyed_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a region and a settlement time, with the time parsed."""
    return bronze.where(F.col("REGION").isNotNull() & F.col("SETTLEMENTDATE").isNotNull()).withColumn(
        "settlement_ts", parse_settlement(F.col("SETTLEMENTDATE"))
    )


def bronze_file_audit(bronze: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per landing (file and ingestion time): rows, missing values, time span and misfiled rows.

    Rows are first counted by month and region too: the greatest of either
    is a string, for which Spark would sort all rows instead of the few counts.
    """
    ts = try_parse_settlement(F.col("SETTLEMENTDATE"))
    rows = bronze.withColumn("ts", ts)
    counted = rows.groupBy("_source_url", "_ingested_at", "source_month", "region_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("RRP").isNull()).alias("null_price"),
        F.count_if(F.col("TOTALDEMAND").isNull()).alias("null_demand"),
        F.count_if(F.col("SETTLEMENTDATE").isNull()).alias("null_time"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(interval_month(F.col("ts"), cfg.interval_minutes) != F.col("source_month")).alias("outside_month"),
        F.count_if(F.col("REGION").isNull() | (F.col("REGION") != F.col("region_id"))).alias("region_mismatch"),
    )
    return counted.groupBy("_source_url", "_ingested_at").agg(
        F.max("source_month").alias("source_month"),
        F.max("region_id").alias("region_id"),
        *[F.sum(c).alias(c) for c in ("rows", "null_price", "null_demand", "null_time")],
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *[F.sum(c).alias(c) for c in ("outside_month", "region_mismatch")],
    )


def duplicate_landings(bronze: DataFrame) -> DataFrame:
    """Per region and file month: how many times bronze holds each interval."""
    keyed = _keyed_bronze(bronze)
    whole = dealt(keyed, "REGION", "source_month", "settlement_ts").groupBy(*bronze.columns, "settlement_ts").agg(F.count(F.lit(1)).alias("copies"))
    per_key = whole.groupBy("REGION", "source_month", "settlement_ts").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
    )
    per_month = per_key.groupBy("REGION", "source_month").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_intervals"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        F.max("copies").cast("long").alias("max_copies"),
    )
    landings = (
        keyed.select("REGION", "source_month", "_ingested_at")
        .distinct()
        .groupBy("REGION", "source_month")
        .agg(F.count(F.lit(1)).alias("landings"))
    )
    return per_month.join(landings, on=["REGION", "source_month"]).select(
        F.col("REGION").alias("region_id"),
        "source_month",
        "rows",
        "distinct_intervals",
        "landings",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "max_copies",
        (F.col("rows") - F.col("distinct_intervals")).alias("redundant_rows"),
    )


def revised_intervals(bronze: DataFrame) -> DataFrame:
    """Intervals whose price differs between landings, with the first and latest price."""
    keyed = _keyed_bronze(bronze).where(F.col("RRP").isNotNull())
    versions = (
        dealt(keyed.select("REGION", "settlement_ts", "_ingested_at", "RRP"), "REGION", "settlement_ts")
        .distinct()
        .withColumn("landed", ingested_instant(F.col("_ingested_at")))
    )
    version = F.struct("landed", "RRP", "_ingested_at")
    # By price first: two distinct counts at once would triple the rows and shuffle them again.
    per_price = versions.groupBy("REGION", "settlement_ts", "RRP").agg(
        F.collect_set("_ingested_at").alias("landings"), F.min(version).alias("first"), F.max(version).alias("latest")
    )
    per_key = per_price.groupBy("REGION", "settlement_ts").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("landings")))).cast("long").alias("versions"),
        F.count(F.lit(1)).alias("distinct_prices"),
        F.min("first").alias("first"),
        F.max("latest").alias("latest"),
    )
    return per_key.where(F.col("distinct_prices") >= 2).select(
        F.col("REGION").alias("region_id"),
        "settlement_ts",
        "versions",
        "distinct_prices",
        F.col("first.RRP").alias("first_price"),
        F.col("latest.RRP").alias("latest_price"),
        F.col("first._ingested_at").alias("first_ingested_at"),
        F.col("latest._ingested_at").alias("latest_ingested_at"),
    )


def monthly_completeness(bronze: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Present versus calendar intervals per region and interval month."""
    keyed = _keyed_bronze(bronze).withColumn(
        "month_start", F.trunc(F.timestamp_add("MINUTE", F.lit(-cfg.interval_minutes), F.col("settlement_ts")).cast("date"), "month")
    )
    per_ts = keyed.groupBy("REGION", "month_start", "settlement_ts").agg(F.count(F.lit(1)).alias("n"))
    per_month = per_ts.groupBy("REGION", "month_start").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("present")
    )
    per_day = 24 * 60 // cfg.interval_minutes
    expected = (F.dayofmonth(F.last_day(F.col("month_start"))) * F.lit(per_day)).cast("long")
    return per_month.select(
        F.col("REGION").alias("region_id"),
        F.format_string("%04d%02d", F.year("month_start"), F.month("month_start")).alias("yyyymm"),
        "rows",
        "present",
        expected.alias("expected"),
        (F.col("present") / expected).alias("completeness"),
    )


def approx_distinct_intervals(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct intervals and landings per region."""
    agg = (
        bronze.where(F.col("REGION").isNotNull())
        .groupBy(F.col("REGION").alias("region_id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("SETTLEMENTDATE", rsd).alias("i"),
            F.approx_count_distinct("_ingested_at", rsd).alias("l"),
        )
    )
    return agg.select(
        "region_id",
        "rows",
        F.least(F.col("i"), F.col("rows")).alias("approx_intervals"),
        F.least(F.col("l"), F.col("rows")).alias("approx_landings"),
    )


def latest_feed_prices(feed: DataFrame) -> DataFrame:
    """Latest published price per (region, interval) of the dispatch feed."""
    priced = feed.where(F.col("region_id").isNotNull() & F.col("rrp").isNotNull())
    return priced.groupBy("region_id", "settlement_ts").agg(
        F.max(F.struct("published_at", "msg_id", "rrp")).getField("rrp").alias("feed_price")
    )


def feed_bronze_reconciliation(feed: DataFrame, intervals: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare the feed's latest prices with bronze's latest versions over the feed's time range.

    The range is two scalars read from the feed first, so the bronze
    side is filtered before its shuffle.
    """
    bounds = feed.agg(F.min("settlement_ts").alias("lo"), F.max("settlement_ts").alias("hi")).first()
    lo = F.to_timestamp_ntz(F.lit(bounds["lo"].isoformat(sep=" ")))
    hi = F.to_timestamp_ntz(F.lit(bounds["hi"].isoformat(sep=" ")))
    feed_side = latest_feed_prices(feed).where(F.col("settlement_ts").between(lo, hi))
    bronze_side = intervals.where(F.col("settlement_ts").between(lo, hi)).select(
        "region_id", "settlement_ts", F.col("rrp_aud_mwh").alias("bronze_price")
    )
    both = feed_side.join(bronze_side, on=["region_id", "settlement_ts"], how="full_outer")
    status = (
        F.when(F.col("bronze_price").isNull(), "feed_only")
        .when(F.col("feed_price").isNull(), "bronze_only")
        .when(F.abs(F.col("feed_price") - F.col("bronze_price")) <= F.lit(tolerance), "match")
        .otherwise("differs")
    )
    return both.select("region_id", "settlement_ts", "feed_price", "bronze_price", status.alias("status"))
