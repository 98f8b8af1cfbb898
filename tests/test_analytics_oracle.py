"""Market analyses against their reference SQL on the shared tables."""

from __future__ import annotations

import pytest

from spotmarket.operators import analytics_sql as sql
from spotmarket.plans import analyses
from tests.oracle import assert_matches

CASES = [
    ("price_overview", analyses.price_overview, sql.PRICE_OVERVIEW_SQL),
    ("peak_spread", analyses.peak_spread, sql.PEAK_SPREAD_SQL),
    ("spike_risk", analyses.spike_risk, sql.SPIKE_RISK_SQL),
    ("procurement_cost", analyses.procurement_cost, sql.PROCUREMENT_COST_SQL),
    ("portfolio_cost", analyses.portfolio_cost, sql.PORTFOLIO_COST_SQL),
    ("plan_validation", analyses.plan_validation, sql.PLAN_VALIDATION_SQL),
    ("half_hour_prices", analyses.half_hour_prices, sql.HALF_HOUR_PRICES_SQL),
    ("demand_weighted_price", analyses.demand_weighted_price, sql.DEMAND_WEIGHTED_PRICE_SQL),
    ("rolling_week_price", analyses.rolling_week_price, sql.ROLLING_WEEK_PRICE_SQL),
    ("monthly_cost_change", analyses.monthly_cost_change, sql.MONTHLY_COST_CHANGE_SQL),
    ("monthly_cost_rank", analyses.monthly_cost_rank, sql.MONTHLY_COST_RANK_SQL),
    ("cost_rollup", analyses.cost_rollup, sql.COST_ROLLUP_SQL),
    ("negative_price_profile", analyses.negative_price_profile, sql.NEGATIVE_PRICE_PROFILE_SQL),
    ("hourly_price_profile", analyses.hourly_price_profile, sql.HOURLY_PRICE_PROFILE_SQL),
    ("price_percentiles", analyses.price_percentiles, sql.PRICE_PERCENTILES_SQL),
    ("daily_volatility", analyses.daily_volatility, sql.DAILY_VOLATILITY_SQL),
    ("spike_threshold_sensitivity", analyses.spike_threshold_sensitivity, sql.SPIKE_THRESHOLD_SENSITIVITY_SQL),
    ("price_demand_slope", analyses.price_demand_slope, sql.PRICE_DEMAND_SLOPE_SQL),
    ("top_spike_days", analyses.top_spike_days, sql.TOP_SPIKE_DAYS_SQL),
    ("spike_episodes", analyses.spike_episodes, sql.SPIKE_EPISODES_SQL),
    ("interval_gaps", analyses.interval_gaps, sql.INTERVAL_GAPS_SQL),
    ("price_ramps", analyses.price_ramps, sql.PRICE_RAMPS_SQL),
    ("region_price_separation", analyses.region_price_separation, sql.REGION_PRICE_SEPARATION_SQL),
    ("region_price_correlation", analyses.region_price_correlation, sql.REGION_PRICE_CORRELATION_SQL),
    ("top_demand_intervals", analyses.top_demand_intervals, sql.TOP_DEMAND_INTERVALS_SQL),
    ("price_outliers", analyses.price_outliers, sql.PRICE_OUTLIERS_SQL),
    ("revised_intervals", analyses.revised_intervals, sql.REVISED_INTERVALS_SQL),
    ("duplicate_landings", analyses.duplicate_landings, sql.DUPLICATE_LANDINGS_SQL),
    ("monthly_completeness", analyses.monthly_completeness, sql.MONTHLY_COMPLETENESS_SQL),
    ("bronze_file_audit", analyses.bronze_file_audit, sql.BRONZE_FILE_AUDIT_SQL),
    ("feed_bronze_reconciliation", analyses.feed_bronze_reconciliation, sql.FEED_BRONZE_RECONCILIATION_SQL),
    ("half_hour_cost_fact", analyses.half_hour_cost_fact, sql.HALF_HOUR_COST_FACT_SQL),
    ("price_duration_curve", analyses.price_duration_curve, sql.PRICE_DURATION_CURVE_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, query):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, query, rel=1e-9, abs_tol=1e-7)
