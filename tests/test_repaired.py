"""Jobs over repaired intervals, against reference SQL and worked examples."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from spotmarket.operators import analytics_sql, repaired, repaired_sql
from spotmarket.plans import analyses, landing
from spotmarket.plans import repaired as jobs
from spotmarket.schemas import BRONZE_SCHEMA
from tests.oracle import assert_matches

CASES = [
    ("repaired_build", jobs.repaired_build, repaired_sql.REPAIRED_BUILD_SQL),
    ("procurement_cost_at_risk", jobs.procurement_cost_at_risk, repaired_sql.PROCUREMENT_COST_AT_RISK_SQL),
    ("bronze_compaction", landing.bronze_compaction, repaired_sql.BRONZE_COMPACTION_SQL),
    ("region_cost_share", analyses.region_cost_share, analytics_sql.REGION_COST_SHARE_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, query):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, query, rel=1e-9, abs_tol=1e-6)


def _bronze(spark, rows):
    """Bronze rows from (REGION, time, demand, price, requested region, landing day)."""
    full = [(r, t, d, p, "TRADE", asked, "u", f"2024-04-{day:02d}T00:00:00.000000", "202404") for r, t, d, p, asked, day in rows]
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_rows_are_repaired_set_aside_or_replaced(spark):
    bronze = _bronze(
        spark,
        [
            (" nsw1 ", "2024/04/01 00:05:00", 10.0, 1.0, "NSW1", 1),
            ("NSW1", "2024/4/1 0:05:00", 10.0, 2.0, "NSW1", 2),
            (None, "2024/04/01 00:10:00", 10.0, 3.0, "vic1", 1),
            ("  ", "2024/04/01 00:15:00", 10.0, 4.0, "VIC1", 1),
            ("NSW1", "2024/02/30 00:05:00", 10.0, None, "NSW1", 1),
            ("NSW1", None, 10.0, 5.0, "NSW1", 1),
            ("NSW1", "2024/04/01 00:20:00", None, None, "NSW1", 1),
            ("NSW1", "2024/04/01 00:20:00", None, 5.0, "NSW1", 1),
        ],
    )
    kept = {(r.region_id, r.settlement_ts.minute, r.rrp_aud_mwh) for r in repaired.repaired_intervals(bronze).collect()}
    assert kept == {("NSW1", 5, 2.0), ("VIC1", 10, 3.0), ("VIC1", 15, 4.0)}
    assert sorted(r.reason for r in repaired.unusable_rows(bronze).collect()) == ["bad_time", "bad_time", "no_demand", "no_price"]


def _best_by_trying_all(prices, levels, moved):
    best = 0.0
    for moves in itertools.product((-1, 0, 1), repeat=len(prices)):
        held, profit = 0, 0.0
        for move, price in zip(moves, prices):
            held += move
            profit -= move * price * moved
            if not 0 <= held <= levels:
                break
        else:
            best = max(best, profit)
    return best


def test_battery_earns_what_the_best_of_all_schedules_earns(spark):
    days = {
        1: [50.0, 20.0, 80.0, 80.0, 10.0, 300.0, 5.0, 90.0],
        2: [90.0, 80.0, 70.0, 70.0],
        3: [-10.0, -20.0, -5.0, 0.0, -40.0, 10.0],
        4: [100.0],
    }
    rows = [
        ("NSW1", dt.date(2024, 4, day), dt.datetime(2024, 4, day, 0, 5 * i), price)
        for day, prices in days.items()
        for i, price in enumerate(prices)
    ]
    frame = spark.createDataFrame(rows, "region_id string, settlement_date date, settlement_ts timestamp_ntz, rrp_aud_mwh double")
    found = {r.settlement_date.day: r for r in repaired.battery_arbitrage(frame, 12.0, 2.0).collect()}
    for day, prices in days.items():
        assert found[day].intervals == len(prices)
        assert found[day].best_profit_aud == pytest.approx(_best_by_trying_all(prices, 2, 1.0))
    assert found[2].best_profit_aud == 0
    doubled = {r.settlement_date.day: r.best_profit_aud for r in repaired.battery_arbitrage(frame, 24.0, 4.0).collect()}
    assert all(doubled[day] == pytest.approx(2 * found[day].best_profit_aud) for day in days)
    with pytest.raises(ValueError):
        repaired.battery_arbitrage(frame, 1.0, 0.1)
