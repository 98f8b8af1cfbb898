"""Silver, fact and check jobs against their reference SQL on the shared tables."""

from __future__ import annotations

import pytest

from spotmarket.operators import core_sql
from spotmarket.plans import build, core, incremental
from tests.oracle import assert_matches

CASES = [
    ("silver_intervals", core.silver_intervals, core_sql.SILVER_INTERVALS_SQL),
    ("daily_cost_fact", core.daily_cost_fact, core_sql.DAILY_COST_FACT_SQL),
    ("daily_cost_fact_mean_interval", core.daily_cost_fact_mean_interval, core_sql.DAILY_COST_FACT_MEAN_INTERVAL_SQL),
    ("fact_with_region", core.fact_with_region, core_sql.FACT_WITH_REGION_SQL),
    ("quality_report", core.quality_report, core_sql.QUALITY_REPORT_SQL),
    ("check_not_null", core.check_not_null, core_sql.CHECK_NOT_NULL_SQL),
    ("check_accepted_values", core.check_accepted_values, core_sql.CHECK_ACCEPTED_VALUES_SQL),
    ("check_unique", core.check_unique, core_sql.CHECK_UNIQUE_SQL),
    ("latest_interval_versions", core.latest_interval_versions, core_sql.LATEST_INTERVAL_VERSIONS_SQL),
    ("checked_build", build.checked_build_job, core_sql.CHECKED_BUILD_SQL),
    ("silver_upsert", incremental.silver_upsert, core_sql.LATEST_INTERVAL_VERSIONS_SQL),
    ("daily_cost_fact_incremental", incremental.daily_cost_fact_incremental, core_sql.DAILY_COST_FACT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)


def test_merging_the_same_landings_twice_changes_nothing(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F

    from spotmarket.functions.timeparse import ingested_instant
    from spotmarket.sources import tables

    bronze = tables.price_demand(spark, sf_dir)
    late = ingested_instant(F.col("_ingested_at")) >= F.to_timestamp_ntz(F.lit(incremental.DEFAULT_CUTOFF))
    path = str(tmp_path / "versions")
    incremental.load_versions(spark, bronze.where(~late), path)
    incremental.merge_versions(spark, bronze.where(late), path)
    once = sorted(map(tuple, incremental.stored_silver(spark.read.parquet(path)).collect()), key=str)
    incremental.merge_versions(spark, bronze.where(late), path)
    twice = sorted(map(tuple, incremental.stored_silver(spark.read.parquet(path)).collect()), key=str)
    assert once == twice
