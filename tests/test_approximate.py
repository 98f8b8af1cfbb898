"""Approximate statistics checked against exact brute-force answers within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spotmarket.plans import analyses, core


def test_price_quantiles_within_one_percent_rank_error(spark, sf_dir):
    approx = {(r.region_id, r.settlement_month): r for r in analyses.approx_price_quantiles(spark, sf_dir).collect()}
    prices = core.silver_intervals(spark, sf_dir).where(
        F.col("region_id").isNotNull() & F.col("settlement_ts").isNotNull()
    )
    groups = prices.groupBy("region_id", "settlement_month").agg(F.sort_array(F.collect_list("rrp_aud_mwh")).alias("v"))
    for g in groups.collect():
        row, values, n = approx[(g.region_id, g.settlement_month)], g.v, len(g.v)
        assert row.n == n
        for name, q in (("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            v = row[name]
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= math.ceil((q + 0.01) * n) and at_most >= math.floor((q - 0.01) * n), (name, g.region_id)


def test_distinct_counts_within_five_percent(spark, sf_dir):
    from spotmarket.sources import tables

    approx = {r.region_id: r for r in analyses.approx_distinct_intervals(spark, sf_dir).collect()}
    exact = (
        tables.price_demand(spark, sf_dir)
        .where(F.col("REGION").isNotNull())
        .groupBy("REGION")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("SETTLEMENTDATE").alias("i"), F.count_distinct("_ingested_at").alias("l"))
        .collect()
    )
    for e in exact:
        a = approx[e.REGION]
        assert a.rows == e.rows
        assert abs(a.approx_intervals - e.i) <= 0.05 * e.i and a.approx_intervals <= e.rows
        assert abs(a.approx_landings - e.l) <= 0.05 * e.l and a.approx_landings <= e.rows


def test_spike_heavy_hitters(spark, sf_dir):
    hitters = {r.region_id: r for r in analyses.approx_spike_heavy_hitters(spark, sf_dir).collect()}
    spikes = core.silver_intervals(spark, sf_dir).where(F.col("is_price_spike") & F.col("region_id").isNotNull())
    counts = {r.region_id: r["count"] for r in spikes.groupBy("region_id").count().collect()}
    total = sum(counts.values())
    for region, c in counts.items():
        if c >= 0.02 * total:
            assert region in hitters and abs(hitters[region].approx_spikes - c) <= 0.005 * total
        if c < 0.01 * total:
            assert region not in hitters
    assert all(h.spike_total == total for h in hitters.values())
