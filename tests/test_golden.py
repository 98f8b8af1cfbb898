"""Hand-checked results on the small golden bronze rows."""

from __future__ import annotations

import datetime as dt

import pytest

from spotmarket.operators import quality, silver
from tests.golden import golden_bronze

D = dt.date


@pytest.fixture(scope="module")
def golden_silver(spark):
    return silver.to_silver(golden_bronze(spark)).cache()


def _by_key(df, *cols):
    return {tuple(r[c] for c in cols): r for r in df.collect()}


def test_silver_filters_and_labels(golden_silver):
    rows = golden_silver.collect()
    assert len(rows) == 10
    assert sum(r.is_price_spike for r in rows) == 2
    bands = {r.settlement_ts.strftime("%H:%M"): r.time_of_use_band for r in rows if r.region_id == "NSW1"}
    assert bands["06:55"] == "off_peak" and bands["07:00"] == "peak"
    assert bands["21:55"] == "peak" and bands["22:00"] == "off_peak"
    midnight = [r for r in rows if r.settlement_ts == dt.datetime(2024, 2, 1, 0, 0)][0]
    assert midnight.settlement_date == D(2024, 2, 1) and midnight.settlement_month == D(2024, 2, 1)


def test_silver_rejects_text_that_is_not_a_time(spark):
    # Made up for the test: an impossible date.
    bad = spark.createDataFrame(
        [("NSW1", "2024/02/30 00:00:00", 1.0, 1.0, "TRADE", "NSW1", "u", "2024-03-01T00:00:00.000000", "202402")],
        golden_bronze(spark).schema,
    )
    with pytest.raises(Exception):
        silver.to_silver(bad).collect()


def test_checks_on_failing_rows(spark):
    # Made up for the test: rows that break each silver check.
    rows = spark.createDataFrame(
        [
            ("NSW1", dt.datetime(2024, 1, 30, 12), 10.0, "peak"),
            (None, dt.datetime(2024, 1, 30, 12), 10.0, "peak"),
            ("WA1", dt.datetime(2024, 1, 30, 12), 10.0, "peak"),
            ("WA1", None, 10.0, "off_peak"),
            ("nsw1", dt.datetime(2024, 1, 30, 12), None, "shoulder"),
        ],
        "region_id string, settlement_ts timestamp_ntz, rrp_aud_mwh double, time_of_use_band string",
    )
    summary = _by_key(quality.summarize_checks(rows, quality.SILVER_CHECKS), "column_name", "check_name")
    assert summary[("region_id", "not_null")].failures == 1
    assert summary[("settlement_ts", "not_null")].failures == 1
    assert summary[("rrp_aud_mwh", "not_null")].failures == 1
    assert summary[("region_id", "accepted_values")].failures == 2
    assert summary[("time_of_use_band", "accepted_values")].failures == 1
    values = _by_key(
        quality.accepted_values_violations(rows, {"region_id": ("NSW1", "VIC1", "QLD1", "SA1", "TAS1")}), "value_field"
    )
    assert {k[0]: v.n_records for k, v in values.items()} == {"WA1": 2, "nsw1": 1}
    keys = spark.createDataFrame([("NSW1",), ("NSW1",), ("NSW1",), ("VIC1",), (None,), (None,)], "region_id string")
    dims = _by_key(quality.summarize_checks(keys, quality.DIMENSION_CHECKS), "check_name")
    assert dims[("unique",)].failures == 1 and dims[("not_null",)].failures == 2


def test_gate_writes_fact_when_checks_pass_and_keeps_it_when_they_fail(spark, tmp_path):
    from spotmarket.plans import build

    out = str(tmp_path / "build")
    report = {(r.table_name, r.column_name, r.check_name): r for r in build.checked_build(spark, golden_bronze(spark), out).collect()}
    assert len(report) == 10 and all(r.status == "pass" for r in report.values())
    written = sorted(map(tuple, spark.read.parquet(f"{out}/fct_energy_cost").collect()), key=str)
    assert len(written) == 6
    # Made up for the test: a row without a region makes the silver not-null check fail.
    dirty = golden_bronze(spark).unionByName(
        spark.createDataFrame(
            [(None, "2024/01/30 12:00:00", 1.0, 1.0, "TRADE", "NSW1", "u", "2024-02-15T00:00:00.000000", "202401")],
            golden_bronze(spark).schema,
        )
    )
    second = {(r.table_name, r.column_name, r.check_name): r for r in build.checked_build(spark, dirty, out).collect()}
    assert second[("silver", "region_id", "not_null")].status == "fail"
    assert [r.status for k, r in second.items() if k[0] == "fact"] == ["skipped"] * 3
    assert all(r.failures is None for k, r in second.items() if k[0] == "fact")
    assert sorted(map(tuple, spark.read.parquet(f"{out}/fct_energy_cost").collect()), key=str) == written
