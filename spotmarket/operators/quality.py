"""Data checks: not null, accepted values and unique.

Each check has two forms: a *violations* frame listing what failed, and
a one-row *summary* with the failure count and the warn/error flags.
The summaries of one table are computed in a single aggregate pass, so
running all ten checks scans silver once instead of once per check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from spotmarket.config import MARKET_REGIONS, TIME_OF_USE_BANDS

SUMMARY_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("check_name", StringType()),
        StructField("failures", LongType()),
        StructField("should_warn", BooleanType()),
        StructField("should_error", BooleanType()),
    ]
)


@dataclass(frozen=True)
class Check:
    table_name: str
    column_name: str
    check_name: str  # not_null | accepted_values | unique
    values: tuple[str, ...] = ()


SILVER_CHECKS = (
    Check("silver", "region_id", "not_null"),
    Check("silver", "region_id", "accepted_values", MARKET_REGIONS),
    Check("silver", "settlement_ts", "not_null"),
    Check("silver", "rrp_aud_mwh", "not_null"),
    Check("silver", "time_of_use_band", "accepted_values", TIME_OF_USE_BANDS),
)
FACT_CHECKS = (
    Check("fact", "region_id", "not_null"),
    Check("fact", "settlement_date", "not_null"),
    Check("fact", "avg_price_aud_mwh", "not_null"),
)
DIMENSION_CHECKS = (
    Check("dimension", "region_id", "not_null"),
    Check("dimension", "region_id", "unique"),
)
DEFAULT_CHECKS = DIMENSION_CHECKS + SILVER_CHECKS + FACT_CHECKS


# ---- violations ---------------------------------------------------------


def not_null_violations(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per (row, checked column) where the column is null, in one pass over the rows."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(missing.alias("missing"), *keep).select(F.explode("missing").alias("column_name"), *keep)


def accepted_values_violations(df: DataFrame, accepted: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row per (column, value) outside its accepted list, with its row count.

    Comparison is exact and case-sensitive; nulls pass.  The columns are
    stacked first, so one aggregate covers every checked column.
    """
    names = list(accepted)
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value_field")) for c in names])
        ).alias("kv")
    ).select("kv.*")
    bad = None
    for c in names:
        cond = (F.col("column_name") == c) & ~F.col("value_field").isin(list(accepted[c]))
        bad = cond if bad is None else bad | cond
    return (
        stacked.where(F.col("value_field").isNotNull() & bad)
        .groupBy("column_name", "value_field")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def unique_violations(df: DataFrame, key: list[str], extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per non-null key occurring more than once, with its row count."""
    present = df
    for c in key:
        present = present.where(F.col(c).isNotNull())
    return (
        present.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_records"), *(extra_aggs or []))
        .where(F.col("n_records") > 1)
    )


# ---- summaries ----------------------------------------------------------


def _failure_expr(check: Check) -> Column:
    col = F.col(check.column_name)
    if check.check_name == "not_null":
        return F.count_if(col.isNull())
    if check.check_name == "accepted_values":
        return F.count_distinct(F.when(~col.cast("string").isin(list(check.values)), col))
    raise ValueError(check.check_name)


def summarize_checks(df: DataFrame, checks: tuple[Check, ...]) -> DataFrame:
    """Failure counts and flags for the checks on one table, in check order.

    Not-null and accepted-value checks share one aggregate pass; each
    unique check is a grouped count of duplicated keys.
    """
    spark = df.sparkSession
    pieces: list[DataFrame] = []
    flat = [c for c in checks if c.check_name != "unique"]
    if flat:
        agg = df.agg(*[_failure_expr(c).alias(f"f{i}") for i, c in enumerate(flat)])
        stacked = agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(i).alias("pos"),
                            F.lit(c.table_name).alias("table_name"),
                            F.lit(c.column_name).alias("column_name"),
                            F.lit(c.check_name).alias("check_name"),
                            F.col(f"f{i}").cast("long").alias("failures"),
                        )
                        for i, c in enumerate(flat)
                    ]
                )
            ).alias("r")
        ).select("r.*")
        pieces.append(stacked)
    for check in checks:
        if check.check_name != "unique":
            continue
        dupes = unique_violations(df, [check.column_name]).agg(F.count(F.lit(1)).alias("failures"))
        pieces.append(
            dupes.select(
                F.lit(checks.index(check)).alias("pos"),
                F.lit(check.table_name).alias("table_name"),
                F.lit(check.column_name).alias("column_name"),
                F.lit(check.check_name).alias("check_name"),
                F.col("failures").cast("long"),
            )
        )
    if not pieces:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    failed = F.col("failures") != F.lit(0)
    return out.select(
        "table_name",
        "column_name",
        "check_name",
        "failures",
        failed.alias("should_warn"),
        failed.alias("should_error"),
    )


def quality_report(silver: DataFrame, fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """The ten default checks over silver, fact and dimension, ten rows, no gating."""
    return (
        summarize_checks(dimension, DIMENSION_CHECKS)
        .unionByName(summarize_checks(silver, SILVER_CHECKS))
        .unionByName(summarize_checks(fact, FACT_CHECKS))
    )
