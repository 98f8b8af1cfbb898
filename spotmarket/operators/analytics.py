"""Market analyses over silver and the daily cost fact.

All of them are grouped aggregates with map-side partial aggregation;
windows run only over already aggregated rows (one per region and day
or month), whose count is bounded by the calendar, not by the volume of
landed data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spotmarket.config import DEFAULT_CONFIG, MarketConfig
from spotmarket.functions.numeric import (
    exact_demand,
    exact_mean,
    exact_median,
    exact_price,
    exact_ratio,
    per_hour,
    round_half_away,
)
from spotmarket.functions.timegrid import floor_to_minutes
from spotmarket.operators.fact import daily_cost_fact
from spotmarket.operators.dimension import fact_with_region
from spotmarket.operators.silver import keyed_silver, label_intervals


def _price() -> Column:
    return F.col("rrp_aud_mwh")


def _demand() -> Column:
    return F.col("total_demand_mw")


def _cost_sum() -> Column:
    return F.sum(exact_price(_price()) * exact_demand(_demand()))


def price_overview(silver: DataFrame) -> DataFrame:
    """Average, minimum, maximum and median price per region and month.

    Computed from every interval of the month (never from daily
    figures), rounded half away from zero on exact values.
    """
    keyed = keyed_silver(silver)
    stats = keyed.groupBy("region_id", "settlement_month").agg(
        F.sum(exact_price(_price())).alias("s"),
        F.min(_price()).alias("lo"),
        F.max(_price()).alias("hi"),
        exact_median("rrp_aud_mwh").alias("med"),
        F.count(F.lit(1)).alias("intervals"),
        F.count_if(F.col("is_price_spike")).alias("spike_intervals"),
    )
    return stats.select(
        "region_id",
        "settlement_month",
        round_half_away(exact_mean(F.col("s"), F.col("intervals")), 2).alias("avg_price"),
        round_half_away(exact_price(F.col("lo")), 2).alias("min_price"),
        round_half_away(exact_price(F.col("hi")), 2).alias("max_price"),
        round_half_away(F.col("med"), 2).alias("median_price"),
        "intervals",
        "spike_intervals",
    )


def peak_spread(fact: DataFrame) -> DataFrame:
    """Peak minus off-peak average price per region and day, and its day-to-day change."""
    days = (
        fact.where(F.col("region_id").isNotNull() & F.col("settlement_date").isNotNull())
        .groupBy("region_id", "settlement_date")
        .agg(
            F.max(F.when(F.col("time_of_use_band") == "peak", F.col("avg_price_aud_mwh"))).alias("peak_avg"),
            F.max(F.when(F.col("time_of_use_band") == "off_peak", F.col("avg_price_aud_mwh"))).alias("off_peak_avg"),
        )
    )
    spread = exact_price(F.col("peak_avg")) - exact_price(F.col("off_peak_avg"))
    with_spread = days.withColumn("spread", round_half_away(spread, 2))
    previous = F.lag("spread").over(Window.partitionBy("region_id").orderBy("settlement_date"))
    change = exact_price(F.col("spread")) - exact_price(previous)
    return with_spread.withColumn("spread_change", round_half_away(change, 2)).select(
        "region_id", "settlement_date", "peak_avg", "off_peak_avg", "spread", "spread_change"
    )


def spike_risk(fact: DataFrame) -> DataFrame:
    """Regions ranked by spike count (dense rank), with their spike share."""
    per_region = (
        fact.where(F.col("region_id").isNotNull())
        .groupBy("region_id")
        .agg(
            F.sum("spike_intervals").cast("long").alias("spike_intervals"),
            F.sum("total_intervals").cast("long").alias("total_intervals"),
        )
    )
    pct = round_half_away(
        exact_mean(F.col("spike_intervals").cast("decimal(20,0)") * F.lit(100), F.col("total_intervals")), 2
    )
    # One row per region: the global ordering window runs over a handful of rows.
    rank = F.dense_rank().over(Window.orderBy(F.col("spike_intervals").desc()))
    return per_region.select(
        "region_id",
        "spike_intervals",
        "total_intervals",
        F.when(F.col("total_intervals") != 0, pct).alias("spike_pct"),
        rank.cast("int").alias("spike_rank"),
    )


def half_hour_prices(silver: DataFrame, bucket_minutes: int = 30) -> DataFrame:
    """Mean price and demand per region and half-open half-hour bucket."""
    keyed = keyed_silver(silver)
    return (
        keyed.withColumn("bucket_start", floor_to_minutes(F.col("settlement_ts"), bucket_minutes))
        .groupBy("region_id", "bucket_start")
        .agg(
            exact_mean(F.sum(exact_price(_price())), F.count(F.lit(1))).cast("double").alias("avg_price"),
            exact_mean(F.sum(exact_demand(_demand())), F.count(F.lit(1))).cast("double").alias("avg_demand"),
            F.max(_price()).alias("max_price"),
            F.count(F.lit(1)).alias("intervals"),
        )
    )


def half_hour_cost_fact(half_hours: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG, bucket_minutes: int = 30) -> DataFrame:
    """Daily cost fact over half-hour buckets, each costed as one bucket-long interval."""
    as_silver = half_hours.select(
        "region_id",
        F.col("bucket_start").alias("settlement_ts"),
        F.col("avg_price").alias("rrp_aud_mwh"),
        F.col("avg_demand").alias("total_demand_mw"),
        F.lit(None).cast("string").alias("period_type"),
        F.lit(None).cast("string").alias("ingested_at"),
    )
    bucket_cfg = MarketConfig(
        regions=cfg.regions,
        peak_first_hour=cfg.peak_first_hour,
        peak_last_hour=cfg.peak_last_hour,
        spike_threshold=cfg.spike_threshold,
        interval_minutes=bucket_minutes,
    )
    return daily_cost_fact(
        label_intervals(as_silver, bucket_cfg),
        bucket_cfg,
        price_decimal=DecimalType(24, 12),
        demand_decimal=DecimalType(24, 12),
    )


def demand_weighted_price(silver: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily energy, cost, demand-weighted and simple average price per region (unrounded)."""
    keyed = keyed_silver(silver)
    daily = keyed.groupBy("region_id", "settlement_date").agg(
        F.sum(exact_demand(_demand())).alias("d"),
        _cost_sum().alias("pd"),
        F.sum(exact_price(_price())).alias("p"),
        F.count(F.lit(1)).alias("intervals"),
    )
    return daily.select(
        "region_id",
        "settlement_date",
        per_hour(F.col("d"), cfg.interval_minutes).cast("double").alias("energy_mwh"),
        per_hour(F.col("pd"), cfg.interval_minutes).cast("double").alias("cost_aud"),
        exact_ratio(F.col("pd"), F.col("d")).cast("double").alias("weighted_price"),
        exact_mean(F.col("p"), F.col("intervals")).cast("double").alias("simple_avg_price"),
        "intervals",
    )


def rolling_week_price(silver: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day demand-weighted price per region and present day.

    Daily sums are computed first; the calendar-range window then runs
    over one row per region and day.
    """
    keyed = keyed_silver(silver)
    daily = keyed.groupBy("region_id", "settlement_date").agg(
        F.sum(exact_demand(_demand())).alias("d"),
        _cost_sum().alias("pd"),
        F.count(F.lit(1)).alias("n"),
    )
    day_no = F.unix_date(F.col("settlement_date"))
    w = Window.partitionBy("region_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    d7, pd7 = F.sum("d").over(w), F.sum("pd").over(w)
    return daily.select(
        "region_id",
        "settlement_date",
        exact_ratio(pd7, d7).cast("double").alias("price_7d"),
        F.sum("n").over(w).cast("long").alias("intervals_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )


def monthly_cost(silver: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact Σ price × demand and Σ demand per region and month."""
    return (
        keyed_silver(silver)
        .groupBy("region_id", "settlement_month")
        .agg(_cost_sum().alias("pd"), F.sum(exact_demand(_demand())).alias("d"))
        .select(
            "region_id",
            "settlement_month",
            F.round(per_hour(F.col("pd"), cfg.interval_minutes), 0).alias("cost"),
            F.round(per_hour(F.col("d"), cfg.interval_minutes), 3).alias("energy"),
        )
    )


def monthly_cost_change(silver: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Market cost per region and month, with the change from the previous present month."""
    months = monthly_cost(silver, cfg)
    prev = F.lag("cost").over(Window.partitionBy("region_id").orderBy("settlement_month"))
    with_prev = months.withColumn("prev", prev)
    change = F.col("cost") - F.col("prev")
    pct = exact_ratio(change * F.lit(100), F.abs(F.col("prev")))
    return with_prev.select(
        "region_id",
        "settlement_month",
        F.col("cost").cast("double").alias("cost_aud"),
        F.col("energy").cast("double").alias("energy_mwh"),
        change.cast("double").alias("change_aud"),
        round_half_away(pct, 2).alias("change_pct"),
    )


def monthly_cost_rank(silver: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Regions ranked by market cost within each month, with their share of the month."""
    months = monthly_cost(silver, cfg)
    by_month = Window.partitionBy("settlement_month")
    total = F.sum("cost").over(by_month)
    return months.select(
        "settlement_month",
        "region_id",
        F.col("cost").cast("double").alias("cost_aud"),
        F.rank().over(by_month.orderBy(F.col("cost").desc())).cast("int").alias("cost_rank"),
        F.when(total != 0, F.col("cost").cast("double") * F.lit(100.0) / total.cast("double")).alias("share_pct"),
    )


def region_cost_share(silver: DataFrame, regions: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each region's share of its month's market cost, with the name of regions that the dimension holds."""
    named = fact_with_region(monthly_cost_rank(silver, cfg), regions)
    return named.select("settlement_month", "region_id", "region_name", "cost_aud", "share_pct")


def cost_rollup(silver: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cost and intervals by region, month and band, with rollup subtotals and a grand total.

    ``level`` is the number of grouping columns that are set (3 down to 0).
    """
    keys = ["region_id", "settlement_month", "time_of_use_band"]
    # Subtotals are sums of the finest groups, so only these few rows are expanded for the rollup.
    finest = keyed_silver(silver).groupBy(*keys).agg(_cost_sum().alias("pd"), F.count(F.lit(1)).alias("n"))
    rolled = finest.rollup(*keys).agg(
        F.sum("pd").alias("pd"),
        F.sum("n").alias("intervals"),
        F.grouping_id().alias("gid"),
    )
    level = F.lit(3) - (
        F.col("gid").bitwiseAND(1) + F.shiftright(F.col("gid"), 1).bitwiseAND(1) + F.shiftright(F.col("gid"), 2)
    )
    return rolled.select(
        level.cast("int").alias("level"),
        "region_id",
        "settlement_month",
        "time_of_use_band",
        per_hour(F.col("pd"), cfg.interval_minutes).cast("double").alias("cost_aud"),
        "intervals",
    )


def negative_price_profile(silver: DataFrame) -> DataFrame:
    """Negative-price intervals per region and hour of day, with their share."""
    return (
        keyed_silver(silver)
        .groupBy("region_id", "hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.count_if(_price() < 0).alias("negative_intervals"),
            F.min(_price()).alias("min_price"),
        )
        .select(
            "region_id",
            "hour_of_day",
            "intervals",
            "negative_intervals",
            (F.col("negative_intervals") / F.col("intervals")).alias("negative_share"),
            "min_price",
        )
    )


def hourly_price_profile(silver: DataFrame) -> DataFrame:
    """Mean, median and maximum price per region, month and hour of day (unrounded)."""
    return (
        keyed_silver(silver)
        .groupBy("region_id", "settlement_month", "hour_of_day")
        .agg(
            exact_mean(F.sum(exact_price(_price())), F.count(F.lit(1))).cast("double").alias("avg_price"),
            exact_median("rrp_aud_mwh").cast("double").alias("median_price"),
            F.max(_price()).alias("max_price"),
            exact_mean(F.sum(exact_demand(_demand())), F.count(F.lit(1))).cast("double").alias("avg_demand"),
            F.count(F.lit(1)).alias("intervals"),
        )
    )


PERCENTILES = (("p01", 0.01), ("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99))


def price_percentiles(silver: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """Exact price percentiles per region by linear interpolation at q × (n − 1).

    Spark's ``percentile`` keeps a value-to-count map per group, so the
    partial aggregate shrinks repeated prices before the shuffle.
    """
    qs = [q for _, q in percentiles]
    agg = (
        keyed_silver(silver)
        .groupBy("region_id")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile(_price(), qs).alias("ps"))
    )
    return agg.select("region_id", "n", *[F.col("ps")[i].alias(name) for i, (name, _) in enumerate(percentiles)])


def daily_volatility(silver: DataFrame) -> DataFrame:
    """Sample standard deviation and range of price, and load factor, per region and day."""
    return (
        keyed_silver(silver)
        .groupBy("region_id", "settlement_date")
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.stddev_samp(_price()).alias("sd"),
            (F.max(_price()) - F.min(_price())).alias("price_range"),
            exact_mean(F.sum(exact_demand(_demand())), F.count(F.lit(1))).cast("double").alias("mean_d"),
            F.max(_demand()).alias("max_d"),
        )
        .select(
            "region_id",
            "settlement_date",
            "intervals",
            F.when(F.col("intervals") > 1, F.col("sd")).alias("price_stddev"),
            "price_range",
            F.when(F.col("max_d") != 0, F.col("mean_d") / F.col("max_d")).alias("load_factor"),
        )
    )


def spike_threshold_sensitivity(
    silver: DataFrame, thresholds: Sequence[float] = (100.0, 300.0, 1000.0, 5000.0), cfg: MarketConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Intervals and energy above each threshold per region.

    One aggregate pass computes every threshold's counts side by side;
    the result is then unpivoted, so no row is joined or repeated.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, t in enumerate(thresholds):
        above = _price() > F.lit(float(t))
        aggs.append(F.count_if(above).alias(f"n{i}"))
        aggs.append(F.sum(F.when(above, exact_demand(_demand()))).alias(f"d{i}"))
    per_region = keyed_silver(silver).groupBy("region_id").agg(*aggs)
    stacked = per_region.select(
        "region_id",
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(float(t)).alias("threshold"),
                        F.col(f"n{i}").alias("intervals_above"),
                        F.col(f"d{i}").alias("demand_above"),
                    )
                    for i, t in enumerate(thresholds)
                ]
            )
        ).alias("t"),
    )
    return stacked.select(
        "region_id",
        F.col("t.threshold").alias("threshold"),
        F.col("t.intervals_above").alias("intervals_above"),
        (F.col("t.intervals_above") / F.col("rows")).alias("share"),
        F.coalesce(per_hour(F.col("t.demand_above"), cfg.interval_minutes).cast("double"), F.lit(0.0)).alias(
            "energy_mwh_above"
        ),
    )


def price_demand_slope(silver: DataFrame) -> DataFrame:
    """Ordinary least-squares line of price on demand per region, with r²."""
    p, d = _price(), _demand()
    agg = (
        keyed_silver(silver)
        .groupBy("region_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope(p, d).alias("slope"),
            F.regr_intercept(p, d).alias("intercept"),
            F.corr(p, d).alias("r"),
            F.var_pop(d).alias("vd"),
            F.var_pop(p).alias("vp"),
        )
    )
    fit = (F.col("n") >= 2) & (F.col("vd") > 0)
    return agg.select(
        "region_id",
        "n",
        F.when(fit, F.col("slope")).alias("slope"),
        F.when(fit, F.col("intercept")).alias("intercept"),
        F.when(fit & (F.col("vp") > 0), F.col("r") * F.col("r")).alias("r2"),
    )


def top_spike_days(fact: DataFrame, top: int = 20) -> DataFrame:
    """The region-days with the most spike intervals (a top-k report)."""
    days = (
        fact.where(F.col("region_id").isNotNull() & F.col("settlement_date").isNotNull())
        .groupBy("region_id", "settlement_date")
        .agg(
            F.sum("spike_intervals").cast("long").alias("spike_intervals"),
            F.sum("total_intervals").cast("long").alias("total_intervals"),
            F.max("max_price_aud_mwh").alias("max_price"),
        )
    )
    order = [F.col("spike_intervals").desc(), F.col("region_id").asc(), F.col("settlement_date").asc()]
    # orderBy + limit plans as a per-partition top-k followed by one small merge.
    best = days.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("day_rank"),
        "region_id",
        "settlement_date",
        "spike_intervals",
        "total_intervals",
        "max_price",
    )


def price_duration_curve(silver: DataFrame, steps: int = 100) -> DataFrame:
    """Price duration curve per region: the price exceeded in ``k`` percent of intervals, k = 0..steps.

    A duration curve sorts a region's interval prices from dearest to
    cheapest; the value at k percent is the exact (interpolated)
    percentile at 1 - k/steps, so k = 0 is the maximum and k = steps the
    minimum.  One percentile aggregate per region (a value-to-count map)
    gives every point; the points are then unpivoted.
    """
    qs = [1.0 - k / steps for k in range(steps + 1)]
    per_region = (
        keyed_silver(silver)
        .groupBy("region_id")
        .agg(F.count(F.lit(1)).alias("intervals"), F.percentile(_price(), qs).alias("ps"))
    )
    points = per_region.select(
        "region_id", "intervals", F.posexplode(F.col("ps")).alias("k", "price_aud_mwh")
    )
    return points.select(
        "region_id",
        F.col("k").cast("int").alias("exceedance_pct"),
        "price_aud_mwh",
        "intervals",
    )
