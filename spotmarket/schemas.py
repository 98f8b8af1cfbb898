"""Fixed schemas of each layer; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BRONZE_SCHEMA = StructType(
    [
        StructField("REGION", StringType()),
        StructField("SETTLEMENTDATE", StringType()),
        StructField("TOTALDEMAND", DoubleType()),
        StructField("RRP", DoubleType()),
        StructField("PERIODTYPE", StringType()),
        StructField("region_id", StringType()),
        StructField("_source_url", StringType()),
        StructField("_ingested_at", StringType()),
        StructField("source_month", StringType()),
    ]
)

BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

SILVER_SCHEMA = StructType(
    [
        StructField("region_id", StringType()),
        StructField("settlement_ts", TimestampNTZType()),
        StructField("settlement_date", DateType()),
        StructField("settlement_month", DateType()),
        StructField("hour_of_day", LongType()),
        StructField("time_of_use_band", StringType()),
        StructField("rrp_aud_mwh", DoubleType()),
        StructField("total_demand_mw", DoubleType()),
        StructField("period_type", StringType()),
        StructField("is_price_spike", BooleanType()),
        StructField("ingested_at", StringType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

FACT_SCHEMA = StructType(
    [
        StructField("region_id", StringType()),
        StructField("settlement_date", DateType()),
        StructField("settlement_month", DateType()),
        StructField("time_of_use_band", StringType()),
        StructField("avg_price_aud_mwh", DoubleType()),
        StructField("min_price_aud_mwh", DoubleType()),
        StructField("max_price_aud_mwh", DoubleType()),
        StructField("median_price_aud_mwh", DoubleType()),
        StructField("avg_demand_mw", DoubleType()),
        StructField("peak_demand_mw", DoubleType()),
        StructField("spike_intervals", LongType()),
        StructField("total_intervals", LongType()),
        StructField("est_market_cost_aud", DoubleType()),
        StructField("spike_pct", DoubleType()),
        StructField("price_change_dod", DoubleType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FACT_KEY = ["region_id", "settlement_date", "time_of_use_band"]

DIMENSION_SCHEMA = StructType(
    [
        StructField("region_id", StringType()),
        StructField("region_name", StringType()),
        StructField("interconnect_zone", StringType()),
        StructField("market", StringType()),
    ]
)
