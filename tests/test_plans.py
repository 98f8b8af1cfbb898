"""Physical plan shape and invariants of the core jobs."""

from __future__ import annotations

from spotmarket.operators import audit, repaired, sequences, silver
from spotmarket.plans import analyses, core
from spotmarket.plans import repaired as repaired_jobs
from spotmarket.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_fact_run_without_python_and_prune_the_scan(spark, sf_dir):
    daily = core.daily_cost_fact(spark, sf_dir)
    plan = _plan(daily)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "IsNotNull(RRP)" in plan and "IsNotNull(TOTALDEMAND)" in plan
    assert "_source_url" not in plan.split("ReadSchema")[1].split("\n")[0]
    # One exchange for the grouped statistics, one for the day-over-day window.
    assert plan.count("Exchange hashpartitioning") == 2


def test_top_k_keeps_k_rows_per_task_before_the_shuffle(spark, sf_dir):
    latest = silver.latest_versions(tables.price_demand(spark, sf_dir))
    assert "WindowGroupLimit" in _plan(sequences.top_demand_intervals(latest))


def _before_first_exchange(df) -> str:
    """What the tasks that read the input do."""
    return _plan(df).rsplit("Exchange", 1)[1]


def test_latest_versions_are_compared_after_dealing_rows_by_key(spark, sf_dir):
    assert "Aggregate" not in _before_first_exchange(silver.latest_versions(tables.price_demand(spark, sf_dir)))


def test_repaired_intervals_are_compared_after_dealing_rows_by_key(spark, sf_dir):
    assert "Aggregate" not in _before_first_exchange(repaired.repaired_intervals(tables.price_demand(spark, sf_dir)))


def test_repeated_keys_are_counted_after_dealing_rows_by_key(spark, sf_dir):
    assert "Aggregate" not in _before_first_exchange(core.check_unique(spark, sf_dir))


def test_revised_prices_need_one_shuffle(spark, sf_dir):
    plan = _plan(audit.revised_intervals(tables.price_demand(spark, sf_dir)))
    assert plan.count("Exchange") == 1 and "Expand" not in plan


def test_repeated_landings_are_counted_after_dealing_rows_by_key(spark, sf_dir):
    plan = _plan(audit.duplicate_landings(tables.price_demand(spark, sf_dir)))
    assert "Exchange hashpartitioning(REGION" in plan and "settlement_ts" in plan.split("REPARTITION_BY_NUM")[0].rsplit("Exchange", 1)[1]


def test_landings_are_audited_without_sorting_their_rows(spark, sf_dir):
    assert "Sort" not in _before_first_exchange(audit.bronze_file_audit(tables.price_demand(spark, sf_dir)))


def test_outlier_medians_share_one_shuffle_of_the_rows(spark, sf_dir):
    plan = _plan(sequences.price_outliers(silver.to_silver(tables.price_demand(spark, sf_dir))))
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_COL")


def test_spike_episodes_deal_intervals_over_all_partitions(spark, sf_dir):
    assert "REPARTITION_BY_NUM" in _plan(analyses.spike_episodes(spark, sf_dir))


def test_price_correlation_deals_intervals_over_all_partitions(spark, sf_dir):
    assert "REPARTITION_BY_NUM" in _plan(analyses.region_price_correlation(spark, sf_dir))


def test_price_correlation_needs_one_shuffle_of_the_rows(spark, sf_dir):
    assert _plan(analyses.region_price_correlation(spark, sf_dir)).count("Exchange hashpartitioning") == 1


def test_battery_profits_deal_intervals_over_all_partitions(spark, sf_dir):
    assert "REPARTITION_BY_NUM" in _plan(repaired_jobs.battery_arbitrage(spark, sf_dir))
