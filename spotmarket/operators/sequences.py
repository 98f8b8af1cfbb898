"""Analyses over the ordered interval series of each region.

They read deduplicated intervals (one row per region and settlement
time), whose count per region is bounded by the calendar (288 a day),
so a per-region window stays small however often files were re-landed.
Neighbour lookups that only need "the interval exactly five minutes
earlier" are equi-joins on (region, time), which hash-partition on a
unique key and never concentrate a region in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotmarket.config import DEFAULT_CONFIG, MARKET_REGIONS, MarketConfig
from spotmarket.functions.numeric import exact_demand, exact_median_of, per_hour
from spotmarket.functions.timegrid import MICROS_PER_MINUTE, from_micros, micros_since_epoch, shift_minutes
from spotmarket.operators.silver import keyed_silver
from pyspark.sql.types import DecimalType


def spike_episodes(intervals: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Maximal runs of spike intervals, each one interval after the previous.

    A run starts at a spike interval whose predecessor (exactly one
    interval earlier) is not a spike; consecutive starts then split the
    ordered spike rows of a region into runs with a running count.
    """
    step = cfg.interval_minutes
    spikes = intervals.where(F.col("is_price_spike") & F.col("region_id").isNotNull() & F.col("settlement_ts").isNotNull())
    w = Window.partitionBy("region_id").orderBy("settlement_ts")
    prev_ts = F.lag("settlement_ts").over(w)
    starts = spikes.withColumn(
        "new_run", F.when(prev_ts == shift_minutes(F.col("settlement_ts"), -step), 0).otherwise(1)
    ).withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (
        starts.groupBy("region_id", "run")
        .agg(
            F.min("settlement_ts").alias("episode_start"),
            F.max("settlement_ts").alias("episode_end"),
            F.count(F.lit(1)).alias("intervals"),
            F.max("rrp_aud_mwh").alias("max_price"),
            F.avg("rrp_aud_mwh").alias("avg_price"),
            per_hour(F.sum(exact_demand(F.col("total_demand_mw"))), step).cast("double").alias("energy_mwh"),
        )
        .drop("run")
    )


def interval_gaps(silver: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs of missing interval steps between each region's first and last interval.

    Steps stand on the grid that starts at midnight. Timestamps off that
    grid bound a region's range but fill no step. Distinct timestamps are
    taken first (an aggregate), so the window sees one row per present
    time, and one for the steps just outside the range.
    """
    step_us = cfg.interval_minutes * MICROS_PER_MINUTE
    step = F.lit(step_us)
    present = keyed_silver(silver).select("region_id", "settlement_ts").distinct()
    times = present.select("region_id", micros_since_epoch(F.col("settlement_ts")).alias("t"))
    ends = times.groupBy("region_id").agg(F.min("t").alias("t0"), F.max("t").alias("t1"))
    before = -F.floor(-F.col("t0") / step) * step - step
    after = F.floor(F.col("t1") / step) * step + step
    outside = ends.select("region_id", F.explode(F.array(before, after)).alias("t"))
    steps = times.where(F.pmod(F.col("t"), step) == 0).unionByName(outside)
    following = steps.withColumn("next_t", F.lead("t").over(Window.partitionBy("region_id").orderBy("t")))
    gaps = following.where(F.col("next_t") - F.col("t") > F.lit(step_us))
    return gaps.select(
        "region_id",
        from_micros(F.col("t") + F.lit(step_us)).alias("gap_start"),
        from_micros(F.col("next_t") - F.lit(step_us)).alias("gap_end"),
        ((F.col("next_t") - F.col("t")) / F.lit(step_us) - 1).cast("long").alias("missing_intervals"),
    )


def price_ramps(intervals: DataFrame, threshold: float = 100.0, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Intervals whose price moved by at least ``threshold`` from exactly one interval earlier."""
    cur = intervals.where(F.col("region_id").isNotNull() & F.col("settlement_ts").isNotNull()).select(
        "region_id", "settlement_ts", "rrp_aud_mwh"
    )
    prev = cur.select(
        "region_id",
        shift_minutes(F.col("settlement_ts"), cfg.interval_minutes).alias("settlement_ts"),
        F.col("rrp_aud_mwh").alias("prev_price"),
    )
    joined = cur.join(prev, on=["region_id", "settlement_ts"], how="inner")
    change = F.col("rrp_aud_mwh") - F.col("prev_price")
    return (
        joined.withColumn("change", change)
        .where(F.abs(F.col("change")) >= F.lit(float(threshold)))
        .select(
            "region_id",
            "settlement_ts",
            "prev_price",
            "rrp_aud_mwh",
            "change",
            F.when(F.col("change") > 0, "up").otherwise("down").alias("direction"),
        )
    )


def region_price_separation(intervals: DataFrame) -> DataFrame:
    """Per day: how far apart the dearest and cheapest regions were, interval by interval."""
    per_ts = (
        intervals.where(F.col("region_id").isNotNull() & F.col("settlement_ts").isNotNull())
        .groupBy("settlement_ts")
        .agg(
            F.count(F.lit(1)).alias("regions"),
            (F.max("rrp_aud_mwh") - F.min("rrp_aud_mwh")).alias("sep"),
        )
        .where(F.col("regions") >= 2)
    )
    best = F.max(F.struct(F.col("sep"), (-micros_since_epoch(F.col("settlement_ts"))).alias("neg_t"), "settlement_ts"))
    return (
        per_ts.groupBy(F.col("settlement_ts").cast("date").alias("settlement_date"))
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.avg("sep").alias("avg_separation"),
            best.alias("best"),
        )
        .select(
            "settlement_date",
            "intervals",
            "avg_separation",
            F.col("best.sep").alias("max_separation"),
            F.col("best.settlement_ts").alias("max_separation_ts"),
        )
    )


def region_price_correlation(intervals: DataFrame, regions: Sequence[str] = MARKET_REGIONS) -> DataFrame:
    """Pearson correlation of prices for each unordered pair of listed regions.

    Prices are gathered to one row per settlement time with a column per
    listed region; every pair's statistics are then aggregates over that
    one wide row set, so no pairs of rows are ever generated.  Each region
    has one price at a time, so its maximum is that price; unlike a pivot,
    this groups by time alone and holds no entry per region and time.
    """
    listed = sorted(set(regions))
    pairs = [(a, b) for i, a in enumerate(listed) for b in listed[i + 1 :]]
    if not pairs:
        return intervals.sparkSession.createDataFrame(
            [], "region_a string, region_b string, common_intervals bigint, corr double"
        )
    wide = (
        intervals.where(F.col("region_id").isin(listed) & F.col("settlement_ts").isNotNull())
        .groupBy("settlement_ts")
        .agg(*[F.max(F.when(F.col("region_id") == r, F.col("rrp_aud_mwh"))).alias(f"price{i}") for i, r in enumerate(listed)])
    )
    price = {region: F.col(f"price{i}") for i, region in enumerate(listed)}
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = price[a].isNotNull() & price[b].isNotNull()
        xa, xb = F.when(both, price[a]), F.when(both, price[b])
        aggs += [
            F.count_if(both).alias(f"n{k}"),
            F.corr(xa, xb).alias(f"c{k}"),
            F.var_pop(xa).alias(f"va{k}"),
            F.var_pop(xb).alias(f"vb{k}"),
        ]
    stats = wide.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("region_a"),
                    F.lit(b).alias("region_b"),
                    F.col(f"n{k}").alias("common_intervals"),
                    F.when(
                        (F.col(f"n{k}") >= 2) & (F.col(f"va{k}") > 0) & (F.col(f"vb{k}") > 0), F.col(f"c{k}")
                    ).alias("corr"),
                )
                for k, (a, b) in enumerate(pairs)
            ]
        )
    )
    return stats.select(rows.alias("p")).select("p.*").where(F.col("common_intervals") >= 1)


def top_demand_intervals(intervals: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-demand intervals of each region (a top-k report).

    ``row_number() <= k`` is planned with a group limit that keeps only
    k rows per region in each task before the shuffle.
    """
    w = Window.partitionBy("region_id").orderBy(F.col("total_demand_mw").desc(), F.col("settlement_ts").asc())
    return (
        intervals.where(F.col("region_id").isNotNull())
        .withColumn("demand_rank", F.row_number().over(w))
        .where(F.col("demand_rank") <= top)
        .select(
            "region_id",
            F.col("demand_rank").cast("int").alias("demand_rank"),
            "settlement_ts",
            "total_demand_mw",
            "rrp_aud_mwh",
        )
    )


def price_outliers(silver: DataFrame, k: float = 5.0) -> DataFrame:
    """Silver prices more than ``k`` median absolute deviations from their region-hour median.

    Both medians are exact.  Rows are dealt out by region and hour once;
    the medians are taken and joined back where the rows then are.
    """
    dev_type = DecimalType(20, 6)
    keyed = keyed_silver(silver).select("region_id", "settlement_ts", "hour_of_day", "rrp_aud_mwh").repartition("region_id", "hour_of_day")
    med = keyed.groupBy("region_id", "hour_of_day").agg(exact_median_of("rrp_aud_mwh", dev_type).alias("med"))
    with_med = keyed.join(med, on=["region_id", "hour_of_day"]).withColumn(
        "dev", F.abs(F.col("rrp_aud_mwh").cast(dev_type) - F.col("med"))
    )
    mad = with_med.groupBy("region_id", "hour_of_day").agg(exact_median_of("dev", dev_type).alias("mad"))
    flagged = with_med.join(mad.where(F.col("mad") > 0), on=["region_id", "hour_of_day"]).where(
        F.col("dev") > F.col("mad") * F.lit(k)
    )
    return flagged.select(
        "region_id",
        "settlement_ts",
        "rrp_aud_mwh",
        F.col("med").cast("double").alias("median_price"),
        F.col("mad").cast("double").alias("mad"),
        ((F.col("rrp_aud_mwh").cast(dev_type) - F.col("med")) / F.col("mad")).cast("double").alias("score"),
    )
