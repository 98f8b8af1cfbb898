"""Reference SQL (DuckDB dialect) stating what the market analyses return.

Self-contained queries over views named after the landed tables; used
as test oracles for the Spark jobs in :mod:`spotmarket.operators.analytics`,
:mod:`spotmarket.operators.sequences`, :mod:`spotmarket.operators.procurement`
and :mod:`spotmarket.operators.audit`.
"""

from __future__ import annotations

from spotmarket.operators.core_sql import FACT_CTE, KEYED_CTE, LATEST_CTE, SILVER_CTE, half_away

_SILVER = f"WITH {SILVER_CTE}, {KEYED_CTE}"
_FACT = f"WITH {SILVER_CTE}, {FACT_CTE}"

PRICE_OVERVIEW_SQL = f"""
{_SILVER}
SELECT region_id, settlement_month,
    {half_away('sum(p5)', 'count(*) * 1000')} / 100.0 AS avg_price,
    round(CAST(min(rrp_aud_mwh) AS DECIMAL(18,5)), 2)::DOUBLE AS min_price,
    round(CAST(max(rrp_aud_mwh) AS DECIMAL(18,5)), 2)::DOUBLE AS max_price,
    round(median(CAST(rrp_aud_mwh AS DECIMAL(18,6))), 2)::DOUBLE AS median_price,
    CAST(count(*) AS BIGINT) AS intervals,
    CAST(count(*) FILTER (WHERE is_price_spike) AS BIGINT) AS spike_intervals
FROM ks GROUP BY ALL
"""

PEAK_SPREAD_SQL = f"""
{_FACT},
days AS (
    SELECT region_id, settlement_date,
        max(avg_price_aud_mwh) FILTER (WHERE time_of_use_band = 'peak') AS peak_avg,
        max(avg_price_aud_mwh) FILTER (WHERE time_of_use_band = 'off_peak') AS off_peak_avg
    FROM fact WHERE region_id IS NOT NULL AND settlement_date IS NOT NULL GROUP BY ALL
),
s AS (SELECT *, round(peak_avg - off_peak_avg, 2) + 0.0 AS spread FROM days)
SELECT region_id, settlement_date, peak_avg, off_peak_avg, spread,
    round(spread - lag(spread) OVER (PARTITION BY region_id ORDER BY settlement_date), 2) + 0.0 AS spread_change
FROM s
"""

SPIKE_RISK_SQL = f"""
{_FACT},
r AS (
    SELECT region_id, CAST(sum(spike_intervals) AS BIGINT) AS s, CAST(sum(total_intervals) AS BIGINT) AS t
    FROM fact WHERE region_id IS NOT NULL GROUP BY 1
)
SELECT region_id, s AS spike_intervals, t AS total_intervals,
    {half_away('CAST(s AS HUGEINT) * 10000', 't')} / 100.0 AS spike_pct,
    CAST(dense_rank() OVER (ORDER BY s DESC) AS INTEGER) AS spike_rank
FROM r
"""

_PLANS_CTE = """
plans AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY portfolio, region_id, time_of_use_band ORDER BY updated_at DESC, plan_id DESC) AS rn
        FROM planned_load
        WHERE region_id IS NOT NULL AND time_of_use_band IN ('peak', 'off_peak') AND load_mwh IS NOT NULL
    ) WHERE rn = 1
)
"""

_RECENT_PRICE_CTE = """
as_of_day AS (SELECT max(settlement_date) AS d FROM ks),
px AS (
    SELECT region_id, time_of_use_band, sum(p5 * d5) AS spd, sum(d5) AS sd
    FROM ks, as_of_day WHERE settlement_date BETWEEN as_of_day.d - INTERVAL 6 DAY AND as_of_day.d
    GROUP BY ALL
)
"""

PROCUREMENT_COST_SQL = f"""
{_SILVER}, {_PLANS_CTE}, {_RECENT_PRICE_CTE},
load AS (
    SELECT region_id, time_of_use_band, sum(CAST(round(load_mwh * 100000) AS HUGEINT)) AS l5
    FROM plans GROUP BY ALL
)
SELECT l.region_id, l.time_of_use_band, l5 / 100000.0 AS load_mwh,
    CASE WHEN sd <> 0 THEN {half_away('spd', 'sd * 1000')} / 100.0 END AS price_aud_mwh,
    CASE WHEN sd <> 0 THEN {half_away('l5 * spd', 'sd * 100000000')} / 100.0 END AS est_cost_aud
FROM load l LEFT JOIN px ON l.region_id = px.region_id AND l.time_of_use_band = px.time_of_use_band
"""

PORTFOLIO_COST_SQL = f"""
{_SILVER}, {_PLANS_CTE}, {_RECENT_PRICE_CTE}
SELECT p.portfolio, p.region_id, p.time_of_use_band, p.plan_id, p.load_mwh,
    CASE WHEN sd <> 0 THEN {half_away('spd', 'sd * 1000')} / 100.0 END AS price_aud_mwh,
    CASE WHEN sd <> 0 THEN {half_away('CAST(round(p.load_mwh * 100000) AS HUGEINT) * spd', 'sd * 100000000')} / 100.0
    END AS est_cost_aud
FROM plans p LEFT JOIN px ON p.region_id = px.region_id AND p.time_of_use_band = px.time_of_use_band
"""

PLAN_VALIDATION_SQL = """
WITH known AS (SELECT DISTINCT REGION AS r FROM price_demand WHERE REGION IS NOT NULL),
checked AS (
    SELECT plan_id, portfolio, region_id, time_of_use_band, load_mwh,
        CASE WHEN region_id IS NULL THEN 'null_region'
             WHEN time_of_use_band IS NULL OR time_of_use_band NOT IN ('peak', 'off_peak') THEN 'bad_band'
             WHEN load_mwh IS NULL OR load_mwh < 0 THEN 'bad_load'
             WHEN region_id NOT IN (SELECT r FROM known) THEN 'unknown_region' END AS reason
    FROM planned_load
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

HALF_HOUR_PRICES_SQL = f"""
{_SILVER}
SELECT region_id, time_bucket(INTERVAL 30 MINUTE, settlement_ts) AS bucket_start,
    CAST(sum(p5) AS DOUBLE) / 100000 / count(*) AS avg_price,
    CAST(sum(d5) AS DOUBLE) / 100000 / count(*) AS avg_demand,
    max(rrp_aud_mwh) AS max_price, CAST(count(*) AS BIGINT) AS intervals
FROM ks GROUP BY ALL
"""

DEMAND_WEIGHTED_PRICE_SQL = f"""
{_SILVER}
SELECT region_id, settlement_date,
    CAST(sum(d5) AS DOUBLE) / 100000 / 12 AS energy_mwh,
    CAST(sum(p5 * d5) AS DOUBLE) / 10000000000 / 12 AS cost_aud,
    CASE WHEN sum(d5) <> 0 THEN CAST(sum(p5 * d5) AS DOUBLE) / CAST(sum(d5) AS DOUBLE) / 100000 END AS weighted_price,
    CAST(sum(p5) AS DOUBLE) / 100000 / count(*) AS simple_avg_price,
    CAST(count(*) AS BIGINT) AS intervals
FROM ks GROUP BY ALL
"""

ROLLING_WEEK_PRICE_SQL = f"""
{_SILVER},
daily AS (SELECT region_id, settlement_date, sum(p5 * d5) AS spd, sum(d5) AS sd, count(*) AS n FROM ks GROUP BY ALL)
SELECT region_id, settlement_date,
    CASE WHEN sum(sd) OVER w <> 0 THEN CAST(sum(spd) OVER w AS DOUBLE) / CAST(sum(sd) OVER w AS DOUBLE) / 100000 END
        AS price_7d,
    CAST(sum(n) OVER w AS BIGINT) AS intervals_7d,
    CAST(count(*) OVER w AS INTEGER) AS days_7d
FROM daily
WINDOW w AS (PARTITION BY region_id ORDER BY settlement_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

_MONTHLY_CTE = f"""
m AS (
    SELECT region_id, settlement_month,
        {half_away('sum(p5 * d5)', '12 * CAST(10000000000 AS HUGEINT)')} AS cost,
        {half_away('sum(d5)', '1200')} AS e3
    FROM ks GROUP BY ALL
)
"""

MONTHLY_COST_CHANGE_SQL = f"""
{_SILVER}, {_MONTHLY_CTE},
c AS (SELECT *, lag(cost) OVER (PARTITION BY region_id ORDER BY settlement_month) AS prev FROM m)
SELECT region_id, settlement_month, CAST(cost AS DOUBLE) AS cost_aud, e3 / 1000.0 AS energy_mwh,
    CAST(cost - prev AS DOUBLE) AS change_aud,
    CASE WHEN prev <> 0 THEN {half_away('(cost - prev) * 10000', 'abs(prev)')} / 100.0 END AS change_pct
FROM c
"""

MONTHLY_COST_RANK_SQL = f"""
{_SILVER}, {_MONTHLY_CTE}
SELECT settlement_month, region_id, CAST(cost AS DOUBLE) AS cost_aud,
    CAST(rank() OVER (PARTITION BY settlement_month ORDER BY cost DESC) AS INTEGER) AS cost_rank,
    CASE WHEN sum(cost) OVER (PARTITION BY settlement_month) <> 0
         THEN CAST(cost AS DOUBLE) * 100 / CAST(sum(cost) OVER (PARTITION BY settlement_month) AS DOUBLE) END
        AS share_pct
FROM m
"""

REGION_COST_SHARE_SQL = f"""
WITH ranked AS ({MONTHLY_COST_RANK_SQL})
SELECT settlement_month, region_id,
    CASE region_id WHEN 'NSW1' THEN 'New South Wales' WHEN 'VIC1' THEN 'Victoria' WHEN 'QLD1' THEN 'Queensland'
        WHEN 'SA1' THEN 'South Australia' WHEN 'TAS1' THEN 'Tasmania' END AS region_name,
    cost_aud, share_pct
FROM ranked
"""

COST_ROLLUP_SQL = f"""
{_SILVER}
SELECT CAST(3 - (grouping(region_id) + grouping(settlement_month) + grouping(time_of_use_band)) AS INTEGER) AS level,
    region_id, settlement_month, time_of_use_band,
    CAST(sum(p5 * d5) AS DOUBLE) / 10000000000 / 12 AS cost_aud,
    CAST(count(*) AS BIGINT) AS intervals
FROM ks GROUP BY ROLLUP (region_id, settlement_month, time_of_use_band)
"""

NEGATIVE_PRICE_PROFILE_SQL = f"""
{_SILVER}
SELECT region_id, hour_of_day, CAST(count(*) AS BIGINT) AS intervals,
    CAST(count(*) FILTER (WHERE rrp_aud_mwh < 0) AS BIGINT) AS negative_intervals,
    count(*) FILTER (WHERE rrp_aud_mwh < 0) / count(*) AS negative_share,
    min(rrp_aud_mwh) AS min_price
FROM ks GROUP BY ALL
"""

HOURLY_PRICE_PROFILE_SQL = f"""
{_SILVER}
SELECT region_id, settlement_month, hour_of_day,
    CAST(sum(p5) AS DOUBLE) / 100000 / count(*) AS avg_price,
    median(rrp_aud_mwh) AS median_price,
    max(rrp_aud_mwh) AS max_price,
    CAST(sum(d5) AS DOUBLE) / 100000 / count(*) AS avg_demand,
    CAST(count(*) AS BIGINT) AS intervals
FROM ks GROUP BY ALL
"""

PRICE_PERCENTILES_SQL = f"""
{_SILVER},
q AS (
    SELECT region_id, CAST(count(*) AS BIGINT) AS n,
        quantile_cont(rrp_aud_mwh, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS v
    FROM ks GROUP BY 1
)
SELECT region_id, n, v[1] AS p01, v[2] AS p05, v[3] AS p25, v[4] AS p50, v[5] AS p75, v[6] AS p95, v[7] AS p99
FROM q
"""

DAILY_VOLATILITY_SQL = f"""
{_SILVER}
SELECT region_id, settlement_date, CAST(count(*) AS BIGINT) AS intervals,
    stddev_samp(rrp_aud_mwh) AS price_stddev,
    max(rrp_aud_mwh) - min(rrp_aud_mwh) AS price_range,
    CASE WHEN max(total_demand_mw) <> 0
         THEN (CAST(sum(d5) AS DOUBLE) / 100000 / count(*)) / max(total_demand_mw) END AS load_factor
FROM ks GROUP BY ALL
"""

SPIKE_THRESHOLD_SENSITIVITY_SQL = f"""
{_SILVER},
t(threshold) AS (VALUES (100.0), (300.0), (1000.0), (5000.0))
SELECT region_id, CAST(threshold AS DOUBLE) AS threshold,
    CAST(count(*) FILTER (WHERE rrp_aud_mwh > threshold) AS BIGINT) AS intervals_above,
    count(*) FILTER (WHERE rrp_aud_mwh > threshold) / count(*) AS share,
    coalesce(CAST(sum(d5) FILTER (WHERE rrp_aud_mwh > threshold) AS DOUBLE) / 100000 / 12, 0.0) AS energy_mwh_above
FROM ks, t GROUP BY region_id, threshold
"""

PRICE_DEMAND_SLOPE_SQL = f"""
{_SILVER}
SELECT region_id, CAST(count(*) AS BIGINT) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(total_demand_mw) > 0 THEN regr_slope(rrp_aud_mwh, total_demand_mw) END AS slope,
    CASE WHEN count(*) >= 2 AND var_pop(total_demand_mw) > 0
         THEN regr_intercept(rrp_aud_mwh, total_demand_mw) END AS intercept,
    CASE WHEN count(*) >= 2 AND var_pop(total_demand_mw) > 0 AND var_pop(rrp_aud_mwh) > 0
         THEN power(corr(rrp_aud_mwh, total_demand_mw), 2) END AS r2
FROM ks GROUP BY 1
"""

TOP_SPIKE_DAYS_SQL = f"""
{_FACT},
d AS (
    SELECT region_id, settlement_date, CAST(sum(spike_intervals) AS BIGINT) AS s,
        CAST(sum(total_intervals) AS BIGINT) AS t, max(max_price_aud_mwh) AS mp
    FROM fact WHERE region_id IS NOT NULL AND settlement_date IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY s DESC, region_id, settlement_date) AS INTEGER) AS day_rank,
    region_id, settlement_date, s AS spike_intervals, t AS total_intervals, mp AS max_price
FROM d ORDER BY day_rank LIMIT 20
"""

SPIKE_EPISODES_SQL = f"""
WITH {LATEST_CTE},
s AS (
    SELECT *, CASE WHEN lag(settlement_ts) OVER (PARTITION BY region_id ORDER BY settlement_ts)
                        = settlement_ts - INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS nr
    FROM latest WHERE is_price_spike
),
r AS (SELECT *, sum(nr) OVER (PARTITION BY region_id ORDER BY settlement_ts ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT region_id, min(settlement_ts) AS episode_start, max(settlement_ts) AS episode_end,
    CAST(count(*) AS BIGINT) AS intervals, max(rrp_aud_mwh) AS max_price, avg(rrp_aud_mwh) AS avg_price,
    CAST(sum(d5) AS DOUBLE) / 100000 / 12 AS energy_mwh
FROM r GROUP BY region_id, run
"""

INTERVAL_GAPS_SQL = f"""
{_SILVER},
p AS (SELECT DISTINCT region_id, epoch_us(settlement_ts) AS t FROM ks),
b AS (SELECT region_id, min(t) AS t0, max(t) AS t1 FROM p GROUP BY region_id),
g AS (
    SELECT region_id, t FROM p WHERE t % 300000000 = 0
    UNION ALL SELECT region_id, (t0 + 299999999) // 300000000 * 300000000 - 300000000 FROM b
    UNION ALL SELECT region_id, t1 // 300000000 * 300000000 + 300000000 FROM b
),
n AS (SELECT *, lead(t) OVER (PARTITION BY region_id ORDER BY t) AS nt FROM g)
SELECT region_id, make_timestamp(t + 300000000) AS gap_start, make_timestamp(nt - 300000000) AS gap_end,
    CAST((nt - t) // 300000000 - 1 AS BIGINT) AS missing_intervals
FROM n WHERE nt - t > 300000000
"""

PRICE_RAMPS_SQL = f"""
WITH {LATEST_CTE}
SELECT c.region_id, c.settlement_ts, p.rrp_aud_mwh AS prev_price, c.rrp_aud_mwh,
    c.rrp_aud_mwh - p.rrp_aud_mwh AS change,
    CASE WHEN c.rrp_aud_mwh - p.rrp_aud_mwh > 0 THEN 'up' ELSE 'down' END AS direction
FROM latest c JOIN latest p
  ON c.region_id = p.region_id AND p.settlement_ts = c.settlement_ts - INTERVAL 5 MINUTE
WHERE abs(c.rrp_aud_mwh - p.rrp_aud_mwh) >= 100
"""

REGION_PRICE_SEPARATION_SQL = f"""
WITH {LATEST_CTE},
t AS (
    SELECT settlement_ts, max(rrp_aud_mwh) - min(rrp_aud_mwh) AS sep
    FROM latest GROUP BY 1 HAVING count(*) >= 2
),
t2 AS (SELECT *, CAST(settlement_ts AS DATE) AS d, max(sep) OVER (PARTITION BY CAST(settlement_ts AS DATE)) AS ms FROM t)
SELECT d AS settlement_date, CAST(count(*) AS BIGINT) AS intervals, avg(sep) AS avg_separation,
    max(sep) AS max_separation, min(settlement_ts) FILTER (WHERE sep = ms) AS max_separation_ts
FROM t2 GROUP BY d
"""

REGION_PRICE_CORRELATION_SQL = f"""
WITH {LATEST_CTE},
l AS (SELECT * FROM latest WHERE region_id IN ('NSW1', 'VIC1', 'QLD1', 'SA1', 'TAS1'))
SELECT a.region_id AS region_a, b.region_id AS region_b, CAST(count(*) AS BIGINT) AS common_intervals,
    CASE WHEN count(*) >= 2 AND var_pop(a.rrp_aud_mwh) > 0 AND var_pop(b.rrp_aud_mwh) > 0
         THEN corr(a.rrp_aud_mwh, b.rrp_aud_mwh) END AS corr
FROM l a JOIN l b ON a.settlement_ts = b.settlement_ts AND a.region_id < b.region_id
GROUP BY 1, 2
"""

TOP_DEMAND_INTERVALS_SQL = f"""
WITH {LATEST_CTE}
SELECT region_id, CAST(rn AS INTEGER) AS demand_rank, settlement_ts, total_demand_mw, rrp_aud_mwh
FROM (
    SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY total_demand_mw DESC, settlement_ts) AS rn
    FROM latest
) WHERE rn <= 10
"""

PRICE_OUTLIERS_SQL = f"""
{_SILVER},
m AS (SELECT region_id, hour_of_day, median(CAST(rrp_aud_mwh AS DECIMAL(18,8))) AS med FROM ks GROUP BY ALL),
x AS (
    SELECT k.region_id, k.hour_of_day, k.settlement_ts, k.rrp_aud_mwh, m.med,
        abs(CAST(k.rrp_aud_mwh AS DECIMAL(18,8)) - m.med) AS dev
    FROM ks k JOIN m ON k.region_id = m.region_id AND k.hour_of_day = m.hour_of_day
),
md AS (SELECT region_id, hour_of_day, median(dev) AS mad FROM x GROUP BY ALL)
SELECT x.region_id, x.settlement_ts, x.rrp_aud_mwh, CAST(x.med AS DOUBLE) AS median_price,
    CAST(md.mad AS DOUBLE) AS mad,
    CAST(CAST(x.rrp_aud_mwh AS DECIMAL(18,8)) - x.med AS DOUBLE) / CAST(md.mad AS DOUBLE) AS score
FROM x JOIN md ON x.region_id = md.region_id AND x.hour_of_day = md.hour_of_day
WHERE md.mad > 0 AND x.dev > 5 * md.mad
"""

_KEYED_BRONZE = """
k AS (
    SELECT *, strptime(SETTLEMENTDATE, '%Y/%m/%d %H:%M:%S') AS ts
    FROM price_demand WHERE REGION IS NOT NULL AND SETTLEMENTDATE IS NOT NULL
)
"""

REVISED_INTERVALS_SQL = f"""
WITH {_KEYED_BRONZE},
r AS (
    SELECT *,
        row_number() OVER (PARTITION BY REGION, ts ORDER BY CAST(_ingested_at AS TIMESTAMP), RRP, _ingested_at) AS f,
        row_number() OVER (PARTITION BY REGION, ts
                           ORDER BY CAST(_ingested_at AS TIMESTAMP) DESC, RRP DESC, _ingested_at DESC) AS l
    FROM k WHERE RRP IS NOT NULL
)
SELECT REGION AS region_id, ts AS settlement_ts,
    CAST(count(DISTINCT _ingested_at) AS BIGINT) AS versions,
    CAST(count(DISTINCT RRP) AS BIGINT) AS distinct_prices,
    max(RRP) FILTER (WHERE f = 1) AS first_price,
    max(RRP) FILTER (WHERE l = 1) AS latest_price,
    max(_ingested_at) FILTER (WHERE f = 1) AS first_ingested_at,
    max(_ingested_at) FILTER (WHERE l = 1) AS latest_ingested_at
FROM r GROUP BY 1, 2 HAVING count(DISTINCT RRP) >= 2
"""

DUPLICATE_LANDINGS_SQL = f"""
WITH {_KEYED_BRONZE},
a AS (SELECT REGION, source_month, count(*) AS n, count(DISTINCT _ingested_at) AS landings FROM k GROUP BY ALL),
per_key AS (SELECT REGION, source_month, ts, count(*) AS c FROM k GROUP BY ALL),
b AS (SELECT REGION, source_month, count(*) AS di, max(c) AS mc FROM per_key GROUP BY ALL),
c AS (
    SELECT REGION, source_month, count(*) AS dr FROM (
        SELECT DISTINCT REGION, SETTLEMENTDATE, TOTALDEMAND, RRP, PERIODTYPE, region_id, _source_url,
            _ingested_at, source_month FROM k
    ) GROUP BY ALL
)
SELECT REGION AS region_id, source_month, CAST(n AS BIGINT) AS rows, CAST(di AS BIGINT) AS distinct_intervals,
    CAST(landings AS BIGINT) AS landings, CAST(n - dr AS BIGINT) AS exact_repeats, CAST(mc AS BIGINT) AS max_copies,
    CAST(n - di AS BIGINT) AS redundant_rows
FROM a JOIN b USING (REGION, source_month) JOIN c USING (REGION, source_month)
"""

MONTHLY_COMPLETENESS_SQL = f"""
WITH {_KEYED_BRONZE},
m AS (SELECT REGION, CAST(date_trunc('month', ts - INTERVAL 5 MINUTE) AS DATE) AS ms, ts FROM k)
SELECT REGION AS region_id, strftime(ms, '%Y%m') AS yyyymm, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT ts) AS BIGINT) AS present, CAST(day(last_day(ms)) * 288 AS BIGINT) AS expected,
    count(DISTINCT ts) / (day(last_day(ms)) * 288) AS completeness
FROM m GROUP BY REGION, ms
"""

BRONZE_FILE_AUDIT_SQL = """
WITH b AS (
    SELECT *, CASE WHEN regexp_full_match(SETTLEMENTDATE, '\\d{4}/\\d{1,2}/\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}')
                   THEN try_strptime(SETTLEMENTDATE, '%Y/%m/%d %H:%M:%S') END AS ts
    FROM price_demand
)
SELECT _source_url, _ingested_at, max(source_month) AS source_month, max(region_id) AS region_id,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE RRP IS NULL) AS BIGINT) AS null_price,
    CAST(count(*) FILTER (WHERE TOTALDEMAND IS NULL) AS BIGINT) AS null_demand,
    CAST(count(*) FILTER (WHERE SETTLEMENTDATE IS NULL) AS BIGINT) AS null_time,
    min(ts) AS first_ts, max(ts) AS last_ts,
    CAST(count(*) FILTER (WHERE strftime(ts - INTERVAL 5 MINUTE, '%Y%m') <> source_month) AS BIGINT) AS outside_month,
    CAST(count(*) FILTER (WHERE REGION IS NULL OR REGION <> region_id) AS BIGINT) AS region_mismatch
FROM b GROUP BY 1, 2
"""

FEED_BRONZE_RECONCILIATION_SQL = f"""
WITH {LATEST_CTE},
fr AS (SELECT min(settlement_ts) AS lo, max(settlement_ts) AS hi FROM dispatch_feed),
f AS (
    SELECT region_id, settlement_ts, rrp AS feed_price FROM (
        SELECT *, row_number() OVER (PARTITION BY region_id, settlement_ts ORDER BY published_at DESC, msg_id DESC) AS rn
        FROM dispatch_feed WHERE region_id IS NOT NULL AND rrp IS NOT NULL
    ) WHERE rn = 1
),
fs AS (SELECT f.* FROM f, fr WHERE settlement_ts BETWEEN fr.lo AND fr.hi),
bs AS (SELECT region_id, settlement_ts, rrp_aud_mwh AS bronze_price FROM latest, fr WHERE settlement_ts BETWEEN fr.lo AND fr.hi)
SELECT coalesce(fs.region_id, bs.region_id) AS region_id, coalesce(fs.settlement_ts, bs.settlement_ts) AS settlement_ts,
    feed_price, bronze_price,
    CASE WHEN bronze_price IS NULL THEN 'feed_only' WHEN feed_price IS NULL THEN 'bronze_only'
         WHEN abs(feed_price - bronze_price) <= 0.005 THEN 'match' ELSE 'differs' END AS status
FROM fs FULL OUTER JOIN bs ON fs.region_id = bs.region_id AND fs.settlement_ts = bs.settlement_ts
"""

# Half-hour buckets act as silver rows.  Bucket means are exact decimals, kept here as
# integers in 1e-12 units (rounded half up), so every later rounding is integer arithmetic.
_E12 = "CAST(1000000000000 AS HUGEINT)"
_E10 = "CAST(10000000000 AS HUGEINT)"
HALF_HOUR_COST_FACT_SQL = f"""
{_SILVER},
hh AS (
    SELECT region_id, time_bucket(INTERVAL 30 MINUTE, settlement_ts) AS ts,
        {half_away('sum(p5) * 10000000', 'count(*)')} AS pm,
        {half_away('sum(d5) * 10000000', 'count(*)')} AS dm
    FROM ks GROUP BY ALL
),
b AS (
    SELECT region_id, CAST(ts AS DATE) AS settlement_date, CAST(date_trunc('month', ts) AS DATE) AS settlement_month,
        CASE WHEN hour(ts) BETWEEN 7 AND 21 THEN 'peak' ELSE 'off_peak' END AS time_of_use_band, pm, dm
    FROM hh
),
g AS (
    SELECT region_id, settlement_date, settlement_month, time_of_use_band,
        sum(pm) AS sp, min(pm) AS mn, max(pm) AS mx,
        percentile_disc(0.5) WITHIN GROUP (ORDER BY pm) + percentile_disc(0.5) WITHIN GROUP (ORDER BY pm DESC) AS mid2,
        sum(dm) AS sd, max(dm) AS md,
        CAST(count(*) FILTER (WHERE pm > 300 * {_E12}) AS BIGINT) AS spikes, CAST(count(*) AS BIGINT) AS n,
        sum(pm * dm) AS spd
    FROM b GROUP BY ALL
),
f AS (
    SELECT region_id, settlement_date, settlement_month, time_of_use_band,
        {half_away('sp', f'n * {_E10}')} / 100.0 AS avg_price_aud_mwh,
        {half_away('mn', _E10)} / 100.0 AS min_price_aud_mwh,
        {half_away('mx', _E10)} / 100.0 AS max_price_aud_mwh,
        {half_away('mid2', f'2 * {_E10}')} / 100.0 AS median_price_aud_mwh,
        {half_away('sd', f'n * {_E10}')} / 100.0 AS avg_demand_mw,
        {half_away('md', _E10)} / 100.0 AS peak_demand_mw,
        spikes AS spike_intervals, n AS total_intervals,
        CAST({half_away('spd', f'2 * {_E12} * {_E12}')} AS DOUBLE) AS est_market_cost_aud,
        {half_away('spikes * 10000', 'n')} / 100.0 AS spike_pct
    FROM g
)
SELECT *, round(avg_price_aud_mwh - lag(avg_price_aud_mwh) OVER (
    PARTITION BY region_id, time_of_use_band ORDER BY settlement_date NULLS LAST), 2) + 0.0 AS price_change_dod
FROM f
"""

PRICE_DURATION_CURVE_SQL = f"""
{_SILVER},
q AS (
    SELECT region_id, CAST(count(*) AS BIGINT) AS intervals,
        quantile_cont(rrp_aud_mwh, [1 - k / 100 for k in range(0, 101)]) AS v
    FROM ks GROUP BY 1
)
SELECT region_id, CAST(k AS INTEGER) AS exceedance_pct, v[k + 1] AS price_aud_mwh, intervals
FROM q, range(0, 101) t(k)
"""
