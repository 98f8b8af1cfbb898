"""Approximate statistics with stated error bounds, for cheap monitoring at scale.

* price quartiles and tails per region and month with Greenwald-Khanna
  sketches (``percentile_approx``): each returned value is a price of
  the group whose rank is within ``1 / accuracy`` of the target;
* spike heavy hitters: per-region spike counts are one partial aggregate
  (a count per region and task), so they are exact and well inside the
  stated error, and the share test is applied to those counts.

Distinct intervals and landings use HyperLogLog++
(:func:`spotmarket.operators.audit.approx_distinct_intervals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotmarket.operators.silver import keyed_silver

QUANTILES = (("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95))


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10_000, quantiles=QUANTILES) -> DataFrame:
    """Approximate price quantiles per region and month; rank error at most n / accuracy."""
    qs = [q for _, q in quantiles]
    agg = (
        keyed_silver(silver)
        .groupBy("region_id", "settlement_month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("rrp_aud_mwh", qs, accuracy).alias("qs"),
        )
    )
    return agg.select(
        "region_id", "settlement_month", "n", *[F.col("qs")[i].alias(name) for i, (name, _) in enumerate(quantiles)]
    )


def approx_spike_heavy_hitters(silver: DataFrame, share: float = 0.02) -> DataFrame:
    """Regions holding at least ``share`` of all price spikes, with their spike counts."""
    spikes = silver.where(F.col("is_price_spike") & F.col("region_id").isNotNull())
    per_region = spikes.groupBy("region_id").agg(F.count(F.lit(1)).alias("approx_spikes"))
    # The total runs over one row per region, so a single window partition stays small.
    with_total = per_region.withColumn("spike_total", F.sum("approx_spikes").over(Window.partitionBy()))
    return with_total.where(F.col("approx_spikes") >= F.col("spike_total") * F.lit(share)).select(
        "region_id", "approx_spikes", F.col("spike_total").cast("long").alias("spike_total")
    )
