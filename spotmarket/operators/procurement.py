"""Procurement plans priced at recent demand-weighted market prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotmarket.config import TIME_OF_USE_BANDS
from spotmarket.functions.numeric import exact_demand, exact_price, exact_product, exact_ratio, round_half_away
from spotmarket.operators.silver import keyed_silver


def recent_weighted_prices(silver: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Σ price × demand / Σ demand per (region, band) over the ``days`` days ending ``as_of``.

    The date filter is applied before the aggregate; the price is an
    exact decimal, null when the window's Σ demand is 0.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    first = as_of - dt.timedelta(days=days - 1)
    window = keyed_silver(silver).where(F.col("settlement_date").between(F.lit(first), F.lit(as_of)))
    sums = window.groupBy("region_id", "time_of_use_band").agg(
        F.sum(exact_price(F.col("rrp_aud_mwh")) * exact_demand(F.col("total_demand_mw"))).alias("pd"),
        F.sum(exact_demand(F.col("total_demand_mw"))).alias("d"),
    )
    return sums.select("region_id", "time_of_use_band", exact_ratio(F.col("pd"), F.col("d")).alias("price"))


def current_plans(plans: DataFrame) -> DataFrame:
    """Priceable plan rows, keeping the latest revision of each (portfolio, region, band).

    A revision replaces the earlier row (latest ``updated_at``, then the
    larger ``plan_id``); it is a partial aggregate, not a window.
    """
    valid = plans.where(
        F.col("region_id").isNotNull()
        & F.col("time_of_use_band").isin(list(TIME_OF_USE_BANDS))
        & F.col("load_mwh").isNotNull()
    )
    latest = valid.groupBy("portfolio", "region_id", "time_of_use_band").agg(
        F.max(F.struct("updated_at", "plan_id", "load_mwh")).alias("v")
    )
    return latest.select(
        "portfolio",
        "region_id",
        "time_of_use_band",
        F.col("v.plan_id").alias("plan_id"),
        F.col("v.load_mwh").alias("load_mwh"),
    )


def procurement_cost(silver: DataFrame, plans: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Planned energy per region and band, priced at the recent demand-weighted price."""
    load = current_plans(plans).groupBy("region_id", "time_of_use_band").agg(
        F.sum(exact_demand(F.col("load_mwh"))).alias("load")
    )
    priced = load.join(recent_weighted_prices(silver, as_of, days), on=["region_id", "time_of_use_band"], how="left")
    return priced.select(
        "region_id",
        "time_of_use_band",
        F.col("load").cast("double").alias("load_mwh"),
        round_half_away(F.col("price"), 2).alias("price_aud_mwh"),
        round_half_away(exact_product(F.col("load"), F.col("price")), 2).alias("est_cost_aud"),
    )


def portfolio_cost(silver: DataFrame, plans: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Each current plan row priced at the recent demand-weighted price of its region and band."""
    priced = current_plans(plans).join(
        recent_weighted_prices(silver, as_of, days), on=["region_id", "time_of_use_band"], how="left"
    )
    return priced.select(
        "portfolio",
        "region_id",
        "time_of_use_band",
        "plan_id",
        "load_mwh",
        round_half_away(F.col("price"), 2).alias("price_aud_mwh"),
        round_half_away(exact_product(F.col("load_mwh"), F.col("price")), 2).alias("est_cost_aud"),
    )


def cost_at_risk(intervals: DataFrame, plans: DataFrame) -> DataFrame:
    """Spread of each portfolio's total planned cost over all days' demand-weighted prices.

    Regions of plans are compared in upper case without surrounding spaces.
    A plan whose region and band never had a price counts as unpriced and
    adds nothing; a day counts if it has a price for every other plan of
    the portfolio. Prices are a row for each region and band, holding its days.
    """
    daily = intervals.groupBy("region_id", "time_of_use_band", "settlement_date").agg(
        F.sum(exact_price("rrp_aud_mwh") * exact_demand("total_demand_mw")).alias("pd"),
        F.sum(exact_demand("total_demand_mw")).alias("d"),
    )
    priced_days = daily.where(F.col("d") != 0).select(
        "region_id", "time_of_use_band", F.struct("settlement_date", exact_ratio(F.col("pd"), F.col("d")).alias("price")).alias("day")
    )
    prices = priced_days.groupBy("region_id", "time_of_use_band").agg(F.collect_list("day").alias("days"))
    current = current_plans(plans.withColumn("region_id", F.upper(F.trim("region_id"))))
    of_portfolio = Window.partitionBy("portfolio")
    held = current.join(prices, ["region_id", "time_of_use_band"], "left").select(
        "portfolio",
        "load_mwh",
        "days",
        F.count("days").over(of_portfolio).alias("priced_plans"),
        F.count_if(F.col("days").isNull()).over(of_portfolio).alias("unpriced_plans"),
    )
    portfolio = ["portfolio", "priced_plans", "unpriced_plans"]
    costs = (
        held.select(*portfolio, "load_mwh", F.explode_outer("days").alias("day"))
        .groupBy(*portfolio, "day.settlement_date")
        .agg(F.sum(exact_product(F.col("load_mwh"), F.col("day.price"))).alias("cost"), F.count("day").alias("plans"))
        .withColumn("cost", F.when(F.col("settlement_date").isNotNull() & (F.col("plans") == F.col("priced_plans")), F.col("cost")))
    )
    # The greatest cost, on its earliest day.
    worst = F.max(F.when(F.col("cost").isNotNull(), F.struct("cost", (-F.unix_date("settlement_date")).alias("day"))))
    cost = F.col("cost").cast("double")
    spread = costs.groupBy(*portfolio).agg(
        F.count("cost").alias("days"),
        F.avg(cost).alias("mean_cost_aud"),
        F.percentile(cost, 0.5).alias("median_cost_aud"),
        F.percentile(cost, 0.95).alias("p95_cost_aud"),
        worst.alias("worst"),
    )
    return spread.select(
        *portfolio,
        "days",
        "mean_cost_aud",
        "median_cost_aud",
        "p95_cost_aud",
        F.col("worst.cost").cast("double").alias("worst_cost_aud"),
        F.date_from_unix_date(-F.col("worst.day")).alias("worst_date"),
    )


def plan_validation(plans: DataFrame, bronze: DataFrame) -> DataFrame:
    """Plan rows that cannot be priced, with the first failing reason.

    Known regions are the distinct ``REGION`` codes of bronze, an
    aggregate of a few rows joined back to the plans.
    """
    known = bronze.where(F.col("REGION").isNotNull()).select(F.col("REGION").alias("region_id")).distinct()
    known = known.withColumn("known", F.lit(True))
    checked = plans.join(known, on="region_id", how="left")
    reason = (
        F.when(F.col("region_id").isNull(), "null_region")
        .when(~F.coalesce(F.col("time_of_use_band").isin(list(TIME_OF_USE_BANDS)), F.lit(False)), "bad_band")
        .when(F.col("load_mwh").isNull() | (F.col("load_mwh") < 0), "bad_load")
        .when(F.col("known").isNull(), "unknown_region")
    )
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("plan_id", "portfolio", "region_id", "time_of_use_band", "load_mwh", "reason")
    )
