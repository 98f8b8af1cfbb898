"""Silver: typed, labelled five-minute intervals.

Silver is a narrow transformation of bronze (filter and project, no
shuffle).  Repeated bronze rows stay repeated; :func:`latest_versions`
is the deduplicating alternative that keeps the newest landing of each
region and interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotmarket.config import DEFAULT_CONFIG, MarketConfig
from spotmarket.functions.timeparse import (
    hour_of_day,
    ingested_instant,
    parse_settlement,
    settlement_day,
    settlement_month,
    time_of_use_band,
)
from spotmarket.schemas import SILVER_COLUMNS
from spotmarket.session import dealt


def has_price_and_demand(price: Column, demand: Column) -> Column:
    """Keep rows with both measures; NaN counts as missing."""
    return price.isNotNull() & demand.isNotNull() & ~F.isnan(price) & ~F.isnan(demand)


def to_silver(bronze: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type and label every bronze row that has both price and demand.

    ``region_id`` is the region written in the file (``REGION``), kept as
    is; the requested-region column is not used.  The filter comes
    first so that a row dropped for a missing measure is never parsed.
    """
    price, demand = F.col("RRP"), F.col("TOTALDEMAND")
    kept = bronze.where(has_price_and_demand(price, demand))
    ts = parse_settlement(F.col("SETTLEMENTDATE"))
    typed = kept.select(
        F.col("REGION").alias("region_id"),
        ts.alias("settlement_ts"),
        price.alias("rrp_aud_mwh"),
        demand.alias("total_demand_mw"),
        F.col("PERIODTYPE").alias("period_type"),
        F.col("_ingested_at").alias("ingested_at"),
    )
    return label_intervals(typed, cfg)


def label_intervals(typed: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Derive day, month, hour, band and spike flag from a typed interval frame."""
    ts, price = F.col("settlement_ts"), F.col("rrp_aud_mwh")
    hour = hour_of_day(ts)
    return typed.select(
        "region_id",
        "settlement_ts",
        settlement_day(ts).alias("settlement_date"),
        settlement_month(ts).alias("settlement_month"),
        hour.alias("hour_of_day"),
        time_of_use_band(hour, cfg).alias("time_of_use_band"),
        "rrp_aud_mwh",
        "total_demand_mw",
        "period_type",
        F.coalesce(price > F.lit(cfg.spike_threshold), F.lit(False)).alias("is_price_spike"),
        "ingested_at",
    )


def keyed_silver(silver: DataFrame) -> DataFrame:
    """Silver rows usable as region-interval facts: region and time both present."""
    return silver.where(F.col("region_id").isNotNull() & F.col("settlement_ts").isNotNull())


def latest_versions(
    bronze: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG, deal_by: Sequence[str] = ("REGION", "settlement_ts")
) -> DataFrame:
    """Newest landed version of each (REGION, interval), typed as silver.

    Per key the row with the latest ``_ingested_at`` wins; ties go to the
    greater RRP, then TOTALDEMAND, then PERIODTYPE, nulls lowest.  The
    versions are dealt out by key before they are compared: a ``max`` over a
    struct sorts its input, and a file that is small on disk can hold more
    rows than one task can sort in memory.  Pass only ``settlement_ts`` as
    ``deal_by`` to keep all regions of an interval in one partition, for
    analyses that compare them.  Kept rows missing price or demand then drop
    out, as in :func:`to_silver`.
    """
    keyed = bronze.where(F.col("REGION").isNotNull() & F.col("SETTLEMENTDATE").isNotNull()).select(
        F.col("REGION"),
        parse_settlement(F.col("SETTLEMENTDATE")).alias("settlement_ts"),
        F.struct(
            ingested_instant(F.col("_ingested_at")).alias("landed"),
            F.col("RRP"),
            F.col("TOTALDEMAND"),
            F.col("PERIODTYPE"),
            F.col("_ingested_at"),
        ).alias("version"),
    )
    newest = dealt(keyed, *deal_by).groupBy("REGION", "settlement_ts").agg(F.max("version").alias("v"))
    price, demand = F.col("v.RRP"), F.col("v.TOTALDEMAND")
    typed = newest.where(has_price_and_demand(price, demand)).select(
        F.col("REGION").alias("region_id"),
        "settlement_ts",
        price.alias("rrp_aud_mwh"),
        demand.alias("total_demand_mw"),
        F.col("v.PERIODTYPE").alias("period_type"),
        F.col("v._ingested_at").alias("ingested_at"),
    )
    return label_intervals(typed, cfg).select(*SILVER_COLUMNS)
