"""Date-partitioned Parquet tables updated partition by partition.

An update reads only the partitions it touches (partition pruning),
computes their new content and swaps it in with dynamic partition
overwrite.  Spark writes that content beside the table and replaces the
partitions when every task is done, so a job may read what it replaces,
and a run that dies before the swap leaves the table as it was;
repeating an update with the same input gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def remove_own_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def in_dates(col: str, dates: list[dt.date | None]) -> Column:
    """Rows whose ``col`` is one of ``dates``; a None entry selects the null partition."""
    known = [d for d in dates if d is not None]
    # isin is null for a null date; callers also negate the condition.
    cond = F.coalesce(F.col(col).isin(known), F.lit(False)) if known else F.lit(False)
    return cond | F.col(col).isNull() if None in dates else cond


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; with its schema given, an empty table reads as zero rows."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_dates(
    spark: SparkSession, path: str, date_col: str, dates: list[dt.date | None], schema: StructType | None = None
) -> DataFrame | None:
    """The table's rows in the given date partitions, or None when the table does not exist yet."""
    if not path_exists(spark, path):
        return None
    return read_table(spark, path, schema).where(in_dates(date_col, dates))


def distinct_dates(df: DataFrame, date_col: str) -> list[dt.date | None]:
    """The distinct partition dates an update touches (one value per day, a short list)."""
    values = {r[0] for r in df.select(date_col).distinct().collect()}
    return sorted(values, key=lambda d: (d is None, d or dt.date.min))


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, date_col: str, gathered: bool = False) -> None:
    """Replace the date partitions present in ``rows`` with exactly those rows, which may be read from them.

    Unless the rows of a day are ``gathered`` in few tasks already, they are
    rebalanced: small days then go to few files and busy ones to several tasks.
    """
    (
        (rows if gathered else rows.hint("rebalance", date_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 5_000_000)
        .partitionBy(date_col)
        .parquet(path)
    )
