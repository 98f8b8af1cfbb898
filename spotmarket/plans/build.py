"""The checked build: dimension, silver and fact in order, gated by the data checks.

Order: the dimension table and its two checks, the silver view and its
five checks, then - only when every silver check passed - the fact
table and its three checks.  A failed silver check skips the fact, so a
previously written fact stays as it was.  Check summaries are a few
rows each; the gate decision collects them to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from spotmarket.operators import dimension, fact, quality, silver
from spotmarket.plans.core import SILVER_VIEW
from spotmarket.schemas import FACT_SCHEMA
from spotmarket.session import new_work_dir
from spotmarket.sources import tables

BUILD_SCHEMA = StructType(quality.SUMMARY_SCHEMA.fields + [StructField("status", StringType())])


def _with_status(rows: list) -> list[tuple]:
    return [tuple(r) + ("pass" if r["failures"] == 0 else "fail",) for r in rows]


def checked_build(spark: SparkSession, bronze: DataFrame, out_root: str) -> DataFrame:
    """Run the gated build over ``bronze`` writing tables under ``out_root``; one row per check."""
    dim = dimension.region_dimension(spark)
    dim.write.mode("overwrite").parquet(f"{out_root}/dim_region")
    dim = spark.read.parquet(f"{out_root}/dim_region")
    report = _with_status(quality.summarize_checks(dim, quality.DIMENSION_CHECKS).collect())

    silver_df = silver.to_silver(bronze)
    silver_df.createOrReplaceTempView(SILVER_VIEW)
    silver_rows = _with_status(quality.summarize_checks(silver_df, quality.SILVER_CHECKS).collect())
    report += silver_rows

    if any(r[-1] == "fail" for r in silver_rows):
        report += [(c.table_name, c.column_name, c.check_name, None, None, None, "skipped") for c in quality.FACT_CHECKS]
    else:
        fact.daily_cost_fact(silver_df).write.mode("overwrite").parquet(f"{out_root}/fct_energy_cost")
        written = spark.read.schema(FACT_SCHEMA).parquet(f"{out_root}/fct_energy_cost")
        report += _with_status(quality.summarize_checks(written, quality.FACT_CHECKS).collect())
    return spark.createDataFrame(report, BUILD_SCHEMA)


def checked_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """The gated build over the landed table, writing into a fresh folder of the work root."""
    return checked_build(spark, tables.price_demand(spark, folder), new_work_dir(spark, "checked_build"))
