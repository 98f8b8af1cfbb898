"""Jobs over repaired intervals: dirty region codes cleaned, unusable rows set aside, each interval once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotmarket.operators import fact, procurement, repaired
from spotmarket.schemas import FACT_SCHEMA
from spotmarket.session import new_work_dir
from spotmarket.sources import tables


def repaired_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the daily cost fact from repaired intervals; rows that can't be priced go to a quarantine table."""
    bronze = tables.price_demand(spark, folder)
    root = new_work_dir(spark, "repaired_build")
    repaired.unusable_rows(bronze).write.parquet(f"{root}/quarantine")
    fact.daily_cost_fact(repaired.repaired_intervals(bronze)).write.parquet(f"{root}/fct_energy_cost")
    return spark.read.schema(FACT_SCHEMA).parquet(f"{root}/fct_energy_cost")


def battery_arbitrage(spark: SparkSession, folder: str, power_mw: float = 1.0, storage_mwh: float = 2.0) -> DataFrame:
    """The most a battery could have earned per region and day."""
    return repaired.battery_arbitrage(
        repaired.repaired_intervals(tables.price_demand(spark, folder)), power_mw, storage_mwh
    )


def procurement_cost_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The spread of each portfolio's total cost over all past days' prices."""
    intervals = repaired.repaired_intervals(tables.price_demand(spark, folder))
    return procurement.cost_at_risk(intervals, tables.planned_load(spark, folder))
