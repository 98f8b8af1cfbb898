"""Market analyses as jobs over a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotmarket.operators import analytics, approximate, audit, dimension, fact, models, procurement, sequences, silver
from spotmarket.plans.core import silver_frame
from spotmarket.session import new_work_dir
from spotmarket.sources import tables


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return fact.daily_cost_fact(silver_frame(spark, folder))


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return silver.latest_versions(tables.price_demand(spark, folder))


def latest_price_date(silver_df: DataFrame) -> dt.date:
    """The last settlement day with prices: the default 'as of' day of the pricing jobs."""
    return silver.keyed_silver(silver_df).agg(F.max("settlement_date")).first()[0]


def price_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Average, minimum, maximum and median price per region and month, from every interval."""
    return analytics.price_overview(silver_frame(spark, folder))


def peak_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Peak minus off-peak average price per region and day, and its change from the previous day."""
    return analytics.peak_spread(_fact(spark, folder))


def spike_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Regions ranked by spike count, with their share of spike intervals."""
    return analytics.spike_risk(_fact(spark, folder))


def procurement_cost(spark: SparkSession, folder: str, as_of: dt.date | None = None, days: int = 7) -> DataFrame:
    """Planned energy per region and band priced at the demand-weighted price of the last ``days`` days."""
    s = silver_frame(spark, folder)
    as_of = as_of or latest_price_date(s)
    return procurement.procurement_cost(s, tables.planned_load(spark, folder), as_of, days)


def portfolio_cost(spark: SparkSession, folder: str, as_of: dt.date | None = None, days: int = 7) -> DataFrame:
    """Each current plan row priced at the demand-weighted price of the last ``days`` days."""
    s = silver_frame(spark, folder)
    as_of = as_of or latest_price_date(s)
    return procurement.portfolio_cost(s, tables.planned_load(spark, folder), as_of, days)


def plan_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Plan rows that cannot be priced, with the first failing reason."""
    return procurement.plan_validation(tables.planned_load(spark, folder), tables.price_demand(spark, folder))


def price_duration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the price exceeded in k percent of intervals, k = 0..100."""
    return analytics.price_duration_curve(silver_frame(spark, folder))


def half_hour_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and demand per region and half-hour bucket."""
    return analytics.half_hour_prices(silver_frame(spark, folder))


def half_hour_cost_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The daily cost fact computed from half-hour buckets, each costed as thirty minutes."""
    return analytics.half_hour_cost_fact(analytics.half_hour_prices(silver_frame(spark, folder)))


def demand_weighted_price(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy, cost, demand-weighted and simple average price per region."""
    return analytics.demand_weighted_price(silver_frame(spark, folder))


def rolling_week_price(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day demand-weighted price per region and day."""
    return analytics.rolling_week_price(silver_frame(spark, folder))


def monthly_cost_change(spark: SparkSession, folder: str) -> DataFrame:
    """Market cost per region and month, with the change from the previous month."""
    return analytics.monthly_cost_change(silver_frame(spark, folder))


def monthly_cost_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Regions ranked by market cost within each month, with their share."""
    return analytics.monthly_cost_rank(silver_frame(spark, folder))


def region_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's share of its month's market cost, with the region's name."""
    return analytics.region_cost_share(silver_frame(spark, folder), dimension.region_dimension(spark))


def cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Market cost and intervals by region, month and band, with subtotals and a grand total."""
    return analytics.cost_rollup(silver_frame(spark, folder))


def negative_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Negative-price intervals per region and hour of day, with their share."""
    return analytics.negative_price_profile(silver_frame(spark, folder))


def hourly_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median and maximum price per region, month and hour of day."""
    return analytics.hourly_price_profile(silver_frame(spark, folder))


def price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated price percentiles per region."""
    return analytics.price_percentiles(silver_frame(spark, folder))


def daily_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price standard deviation, range and load factor per region."""
    return analytics.daily_volatility(silver_frame(spark, folder))


def spike_threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals, share and energy above each spike threshold per region."""
    return analytics.spike_threshold_sensitivity(silver_frame(spark, folder))


def price_demand_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of price on demand per region, with r²."""
    return analytics.price_demand_slope(silver_frame(spark, folder))


def top_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty region-days with the most spike intervals."""
    return analytics.top_spike_days(_fact(spark, folder))


def spike_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive spike intervals per region, with length, peak and energy."""
    return sequences.spike_episodes(_latest(spark, folder))


def interval_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing five-minute intervals per region."""
    return sequences.interval_gaps(silver_frame(spark, folder))


def price_ramps(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals whose price moved sharply from the interval five minutes earlier."""
    return sequences.price_ramps(_latest(spark, folder))


def region_price_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the spread between the dearest and cheapest region per interval."""
    return sequences.region_price_separation(_latest(spark, folder))


def region_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of prices for each pair of market regions."""
    latest = silver.latest_versions(tables.price_demand(spark, folder), deal_by=["settlement_ts"])
    return sequences.region_price_correlation(latest)


def top_demand_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-demand intervals of each region."""
    return sequences.top_demand_intervals(_latest(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Prices far from their region-hour median by a median-absolute-deviation rule."""
    return sequences.price_outliers(silver_frame(spark, folder))


def bronze_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing: rows, missing values, time span, misfiled rows and region mismatches."""
    return audit.bronze_file_audit(tables.price_demand(spark, folder))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and file month: how often bronze holds each interval."""
    return audit.duplicate_landings(tables.price_demand(spark, folder))


def revised_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals whose price changed between landings, with first and latest price."""
    return audit.revised_intervals(tables.price_demand(spark, folder))


def monthly_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Present versus calendar intervals per region and month."""
    return audit.monthly_completeness(tables.price_demand(spark, folder))


def approx_distinct_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and approximate distinct intervals and landings per region."""
    return audit.approx_distinct_intervals(tables.price_demand(spark, folder))


def feed_bronze_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The dispatch feed's latest prices against bronze's latest versions, per interval."""
    return audit.feed_bronze_reconciliation(tables.dispatch_feed(spark, folder), _latest(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles and tails per region and month (1% rank error)."""
    return approximate.approx_price_quantiles(silver_frame(spark, folder))


def approx_spike_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Regions holding at least 2% of all price spikes."""
    return approximate.approx_spike_heavy_hitters(silver_frame(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Demand forecast for the last two days, trained on earlier days; the model is saved."""
    return models.demand_forecast(_latest(spark, folder), new_work_dir(spark, "demand_model"))


def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day price forecast per region with spike probability; the model is saved."""
    return models.price_forecast(_latest(spark, folder), new_work_dir(spark, "price_model"))


def spike_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Spike probability of each interval of the latest quarter of days, from a model trained on earlier ones."""
    return models.spike_classifier(_latest(spark, folder), new_work_dir(spark, "spike_model"))


def price_regime_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Price regime of every region-day from k-means over 24-hour price profiles."""
    return models.price_regime_clusters(_latest(spark, folder), new_work_dir(spark, "regime_model"))
