"""Reference SQL (DuckDB dialect) for the final state of the dispatch-stream jobs.

Each query states, over the whole ``dispatch_feed`` table, what the
corresponding streaming job's output must be once every message has
been processed, whatever the micro-batch boundaries or restarts.
"""

from __future__ import annotations

from spotmarket.operators.core_sql import FACT_CTE

# Lateness in microseconds: publication instant minus the interval end in UTC (market time is UTC+10).
_LATENESS = "(epoch_us(published_at) - epoch_us(settlement_ts - INTERVAL 10 HOUR))"

_LATEST_CTE = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY region_id, settlement_ts ORDER BY published_at DESC, msg_id DESC) AS rn,
            count(DISTINCT msg_id) OVER (PARTITION BY region_id, settlement_ts) AS versions
        FROM dispatch_feed WHERE region_id IS NOT NULL
    ) WHERE rn = 1
)
"""

STREAM_BRONZE_SINK_SQL = """
SELECT msg_id, region_id, settlement_ts, rrp, total_demand, published_at FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY published_at) AS rn FROM dispatch_feed
) WHERE rn = 1
"""

STREAM_INTERVAL_UPSERT_SQL = f"""
WITH {_LATEST_CTE}
SELECT msg_id, region_id, settlement_ts, rrp, total_demand, published_at, CAST(versions AS BIGINT) AS versions
FROM latest
"""

STREAM_LATEST_PRICE_SQL = f"""
WITH {_LATEST_CTE}
SELECT region_id, settlement_ts, rrp, total_demand, published_at FROM (
    SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY settlement_ts DESC) AS r FROM latest WHERE rrp IS NOT NULL
) WHERE r = 1
"""

STREAM_SPIKE_ALERTS_SQL = f"""
SELECT msg_id, region_id, settlement_ts, rrp, published_at,
    CAST(floor({_LATENESS} / 1000000) AS BIGINT) AS delay_seconds
FROM (
    SELECT *, row_number() OVER (PARTITION BY region_id, settlement_ts ORDER BY published_at, msg_id) AS rn
    FROM dispatch_feed WHERE region_id IS NOT NULL AND rrp IS NOT NULL AND rrp > 300
) WHERE rn = 1
"""

STREAM_HALF_HOUR_PRICES_SQL = f"""
WITH counted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY region_id, settlement_ts ORDER BY published_at DESC, msg_id DESC) AS rn
        FROM dispatch_feed
        WHERE region_id IS NOT NULL AND rrp IS NOT NULL AND {_LATENESS} <= CAST(7200000000 AS BIGINT)
    ) WHERE rn = 1
)
SELECT region_id, time_bucket(INTERVAL 30 MINUTE, settlement_ts) AS window_start,
    avg(rrp) AS avg_price, max(rrp) AS max_price, CAST(count(*) AS BIGINT) AS intervals
FROM counted GROUP BY ALL
"""

STREAM_DAILY_FACT_SQL = f"""
WITH usable AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY region_id, settlement_ts ORDER BY published_at DESC, msg_id DESC) AS rn
        FROM dispatch_feed WHERE region_id IS NOT NULL AND rrp IS NOT NULL AND total_demand IS NOT NULL
    ) WHERE rn = 1
),
silver AS (
    SELECT region_id, settlement_ts,
        CAST(settlement_ts AS DATE) AS settlement_date,
        CAST(date_trunc('month', settlement_ts) AS DATE) AS settlement_month,
        CASE WHEN hour(settlement_ts) BETWEEN 7 AND 21 THEN 'peak' ELSE 'off_peak' END AS time_of_use_band,
        rrp AS rrp_aud_mwh, total_demand AS total_demand_mw, rrp > 300 AS is_price_spike,
        CAST(round(rrp * 100000) AS HUGEINT) AS p5, CAST(round(total_demand * 100000) AS HUGEINT) AS d5
    FROM usable
), {FACT_CTE}
SELECT * FROM fact
"""

STREAM_LATE_MESSAGES_SQL = f"""
WITH firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY published_at) AS rn FROM dispatch_feed)
    WHERE rn = 1
)
SELECT region_id, CAST(settlement_ts AS DATE) AS settlement_date, CAST(count(*) AS BIGINT) AS messages,
    CAST(count(*) FILTER (WHERE {_LATENESS} > 600 * 1000000) AS BIGINT) AS late_messages,
    CAST(count(*) - count(DISTINCT settlement_ts) AS BIGINT) AS corrections,
    CAST(floor(max({_LATENESS}) / 1000000) AS BIGINT) AS max_delay_seconds
FROM firsts GROUP BY ALL
"""
