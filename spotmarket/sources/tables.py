"""Readers for the landed market tables in a folder of Parquet files.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.
Readers only declare the scan; Catalyst prunes columns and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRICE_DEMAND = "price_demand"
FETCHED_FILES = "fetched_files"
DISPATCH_FEED = "dispatch_feed"
PLANNED_LOAD = "planned_load"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def price_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze landing: one row per landed CSV line, append-only."""
    return read_table(spark, folder, PRICE_DEMAND)


def fetched_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per HTTP fetch attempt of a monthly region file."""
    return read_table(spark, folder, FETCHED_FILES)


def dispatch_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Published price messages, in publication order."""
    return read_table(spark, folder, DISPATCH_FEED)


def planned_load(spark: SparkSession, folder: str) -> DataFrame:
    """Procurement plans per portfolio, region and band."""
    return read_table(spark, folder, PLANNED_LOAD)
