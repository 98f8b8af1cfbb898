"""Repaired intervals: usable bronze rows under cleaned region codes, each interval once.

Bronze holds region codes in several spellings, rows that can't be priced
and every re-landing of a month. The facts built from these intervals count
each five minutes of a region once, whatever was landed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotmarket.config import DEFAULT_CONFIG, MarketConfig
from spotmarket.functions.timeparse import ingested_instant, try_parse_settlement
from spotmarket.operators.silver import label_intervals
from spotmarket.schemas import BRONZE_COLUMNS
from spotmarket.session import dealt


def clean_region(code: Column) -> Column:
    """A region code in upper case without surrounding spaces."""
    return F.upper(F.trim(code))


def _missing(measure: Column) -> Column:
    return measure.isNull() | F.isnan(measure)


def unusable_reason() -> Column:
    """Why a bronze row can't be priced: bad_time, no_price or no_demand; null for a usable row."""
    return (
        F.when(try_parse_settlement(F.col("SETTLEMENTDATE")).isNull(), "bad_time")
        .when(_missing(F.col("RRP")), "no_price")
        .when(_missing(F.col("TOTALDEMAND")), "no_demand")
    )


def unusable_rows(bronze: DataFrame) -> DataFrame:
    """The bronze rows that can't be priced, as landed, with the first reason that holds."""
    return bronze.select(*BRONZE_COLUMNS, unusable_reason().alias("reason")).where(F.col("reason").isNotNull())


def repaired_intervals(bronze: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per region and interval, typed as silver.

    A row without a region code takes the region its file was requested
    for. The newest landing of an interval counts, then the greater price,
    then the greater demand. Rows are dealt out by interval before they are
    compared, so that no task has to sort all rows of a file.
    """
    written = clean_region(F.col("REGION"))
    usable = bronze.where(~_missing(F.col("RRP")) & ~_missing(F.col("TOTALDEMAND"))).select(
        F.coalesce(F.when(written != "", written), clean_region(F.col("region_id"))).alias("region_id"),
        try_parse_settlement(F.col("SETTLEMENTDATE")).alias("settlement_ts"),
        F.struct(
            ingested_instant(F.col("_ingested_at")).alias("landed"),
            F.col("RRP").alias("rrp_aud_mwh"),
            F.col("TOTALDEMAND").alias("total_demand_mw"),
            F.col("PERIODTYPE").alias("period_type"),
            F.col("_ingested_at").alias("ingested_at"),
        ).alias("version"),
    )
    timed = usable.where(F.col("settlement_ts").isNotNull())
    newest = dealt(timed, "region_id", "settlement_ts").groupBy("region_id", "settlement_ts").agg(F.max("version").alias("version"))
    return label_intervals(newest.select("region_id", "settlement_ts", "version.*"), cfg)


def battery_arbitrage(
    intervals: DataFrame, power_mw: float = 1.0, storage_mwh: float = 2.0, cfg: MarketConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The most a battery could have earned per region and day, had it known all prices.

    It starts the day empty and loses nothing; what it holds at the end is
    worth nothing. Some best schedule always moves either nothing or a full
    interval's energy, so it is enough to carry the best profit for each
    number of intervals' energy held, from one interval of the day to the
    next. The storage must be a multiple of one interval's energy.
    """
    moved = power_mw * cfg.interval_minutes / 60
    levels = round(storage_mwh / moved)
    if levels < 1 or abs(levels * moved - storage_mwh) > 1e-9 * storage_mwh:
        raise ValueError("storage_mwh must be a multiple of the energy moved in one interval")

    def trade(best: Column, price: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(levels)),
            lambda held: F.greatest(
                F.get(best, held),
                F.get(best, held - 1) - price * F.lit(moved),
                F.get(best, held + 1) + price * F.lit(moved),
            ),
        )

    start = F.array(F.lit(0.0), *[F.lit(float("-inf"))] * levels)
    days = intervals.groupBy("region_id", "settlement_date").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.array_sort(F.collect_list(F.struct("settlement_ts", "rrp_aud_mwh"))).alias("prices"),
    )
    return days.select(
        "region_id",
        "settlement_date",
        "intervals",
        F.array_max(F.aggregate("prices.rrp_aud_mwh", start, trade)).alias("best_profit_aud"),
    )
