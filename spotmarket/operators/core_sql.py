"""Reference SQL (DuckDB dialect) stating what the silver, fact and check jobs return.

Each constant is one self-contained query over views named after the
landed tables (``price_demand``, ...).  They restate the jobs'
definitions independently of Spark and serve as test oracles; exact
half-away-from-zero rounding is done in integer arithmetic on
hundred-thousandths so that it does not depend on floating point.
"""

from __future__ import annotations



def silver_cte(source: str = "price_demand") -> str:
    """Silver rows of a bronze relation: rows with both measures, typed and labelled."""
    return f"""
silver AS (
    SELECT
        REGION AS region_id,
        ts AS settlement_ts,
        CAST(ts AS DATE) AS settlement_date,
        CAST(date_trunc('month', ts) AS DATE) AS settlement_month,
        CAST(hour(ts) AS BIGINT) AS hour_of_day,
        CASE WHEN hour(ts) BETWEEN 7 AND 21 THEN 'peak' ELSE 'off_peak' END AS time_of_use_band,
        RRP AS rrp_aud_mwh,
        TOTALDEMAND AS total_demand_mw,
        PERIODTYPE AS period_type,
        RRP > 300 AS is_price_spike,
        _ingested_at AS ingested_at,
        CAST(round(RRP * 100000) AS HUGEINT) AS p5,
        CAST(round(TOTALDEMAND * 100000) AS HUGEINT) AS d5
    FROM (
        SELECT *, strptime(SETTLEMENTDATE, '%Y/%m/%d %H:%M:%S') AS ts
        FROM {source}
        WHERE RRP IS NOT NULL AND TOTALDEMAND IS NOT NULL AND NOT isnan(RRP) AND NOT isnan(TOTALDEMAND)
    )
)
"""


SILVER_CTE = silver_cte()
KEYED_CTE = "ks AS (SELECT * FROM silver WHERE region_id IS NOT NULL AND settlement_ts IS NOT NULL)"

# Latest landed version per (REGION, interval), typed as silver.
LATEST_CTE = """
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY REGION, ts
        ORDER BY CAST(_ingested_at AS TIMESTAMP) DESC, RRP DESC NULLS LAST,
                 TOTALDEMAND DESC NULLS LAST, PERIODTYPE DESC NULLS LAST) AS rn
    FROM (
        SELECT *, strptime(SETTLEMENTDATE, '%Y/%m/%d %H:%M:%S') AS ts
        FROM price_demand WHERE REGION IS NOT NULL AND SETTLEMENTDATE IS NOT NULL
    )
),
latest AS (
    SELECT
        REGION AS region_id,
        ts AS settlement_ts,
        CAST(ts AS DATE) AS settlement_date,
        CAST(date_trunc('month', ts) AS DATE) AS settlement_month,
        CAST(hour(ts) AS BIGINT) AS hour_of_day,
        CASE WHEN hour(ts) BETWEEN 7 AND 21 THEN 'peak' ELSE 'off_peak' END AS time_of_use_band,
        RRP AS rrp_aud_mwh,
        TOTALDEMAND AS total_demand_mw,
        PERIODTYPE AS period_type,
        RRP > 300 AS is_price_spike,
        _ingested_at AS ingested_at,
        CAST(round(TOTALDEMAND * 100000) AS HUGEINT) AS d5
    FROM ranked
    WHERE rn = 1 AND RRP IS NOT NULL AND TOTALDEMAND IS NOT NULL AND NOT isnan(RRP) AND NOT isnan(TOTALDEMAND)
)
"""


def half_away(units: str, divisor: str) -> str:
    """SQL rounding ``units / divisor`` half away from zero to an integer (exact, HUGEINT)."""
    return f"(sign({units}) * ((abs({units}) * 2 + ({divisor})) // (2 * ({divisor}))))"


# The daily cost fact: exact sums in 1e-5 units (price, demand) and 1e-10 (price x demand).
FACT_CTE = f"""
grouped AS (
    SELECT region_id, settlement_date, settlement_month, time_of_use_band,
        sum(p5) AS sp, count(*) AS n, min(rrp_aud_mwh) AS mn, max(rrp_aud_mwh) AS mx,
        median(CAST(rrp_aud_mwh AS DECIMAL(18,6))) AS med,
        sum(d5) AS sd, max(total_demand_mw) AS md, sum(p5 * d5) AS spd,
        CAST(count(*) FILTER (WHERE is_price_spike) AS BIGINT) AS spikes
    FROM silver
    GROUP BY ALL
),
fact0 AS (
    SELECT region_id, settlement_date, settlement_month, time_of_use_band,
        {half_away('sp', 'n * 1000')} / 100.0 AS avg_price_aud_mwh,
        round(CAST(mn AS DECIMAL(18,5)), 2)::DOUBLE AS min_price_aud_mwh,
        round(CAST(mx AS DECIMAL(18,5)), 2)::DOUBLE AS max_price_aud_mwh,
        round(med, 2)::DOUBLE AS median_price_aud_mwh,
        {half_away('sd', 'n * 1000')} / 100.0 AS avg_demand_mw,
        round(CAST(md AS DECIMAL(18,5)), 2)::DOUBLE AS peak_demand_mw,
        spikes AS spike_intervals,
        CAST(n AS BIGINT) AS total_intervals,
        CAST({half_away('spd', '12 * CAST(10000000000 AS HUGEINT)')} AS DOUBLE) AS est_market_cost_aud,
        {half_away('spikes * 10000', 'n')} / 100.0 AS spike_pct
    FROM grouped
),
fact AS (
    SELECT *, round(avg_price_aud_mwh - lag(avg_price_aud_mwh) OVER (
        PARTITION BY region_id, time_of_use_band ORDER BY settlement_date NULLS LAST), 2) + 0.0 AS price_change_dod
    FROM fact0
)
"""

SILVER_INTERVALS_SQL = f"""
WITH {SILVER_CTE}
SELECT region_id, settlement_ts, settlement_date, settlement_month, hour_of_day, time_of_use_band,
       rrp_aud_mwh, total_demand_mw, period_type, is_price_spike, ingested_at
FROM silver
"""

DAILY_COST_FACT_SQL = f"""
WITH {SILVER_CTE}, {FACT_CTE}
SELECT * FROM fact
"""

DAILY_COST_FACT_MEAN_INTERVAL_SQL = f"""
WITH {SILVER_CTE},
g AS (
    SELECT region_id, settlement_date, settlement_month, time_of_use_band,
        CAST(sum(p5) AS DOUBLE) / 100000 / count(*) AS mp,
        min(rrp_aud_mwh) AS mn, max(rrp_aud_mwh) AS mx,
        CAST(median(CAST(rrp_aud_mwh AS DECIMAL(18,6))) AS DOUBLE) AS med,
        CAST(sum(d5) AS DOUBLE) / 100000 / count(*) AS md_avg, max(total_demand_mw) AS md,
        CAST(count(*) FILTER (WHERE is_price_spike) AS BIGINT) AS spikes, CAST(count(*) AS BIGINT) AS n
    FROM silver WHERE settlement_date IS NOT NULL
    GROUP BY ALL
)
SELECT region_id, settlement_date, settlement_month, time_of_use_band,
    round_even(mp, 2) AS avg_price_aud_mwh, round_even(mn, 2) AS min_price_aud_mwh,
    round_even(mx, 2) AS max_price_aud_mwh, round_even(med, 2) AS median_price_aud_mwh,
    round_even(md_avg, 2) AS avg_demand_mw, round_even(md, 2) AS peak_demand_mw,
    spikes AS spike_intervals, n AS total_intervals,
    round_even(mp * md_avg * 5 / 60, 2) AS est_market_cost_aud,
    round_even(spikes / n * 100, 2) AS spike_pct,
    round_even(mp - lag(mp) OVER (PARTITION BY region_id, time_of_use_band ORDER BY settlement_date), 2)
        AS price_change_dod
FROM g
"""

FACT_WITH_REGION_SQL = f"""
WITH {SILVER_CTE}, {FACT_CTE},
dim(region_id, region_name, interconnect_zone, market) AS (
    VALUES ('NSW1', 'New South Wales', 'East Coast', 'NEM'), ('VIC1', 'Victoria', 'East Coast', 'NEM'),
           ('QLD1', 'Queensland', 'East Coast', 'NEM'), ('SA1', 'South Australia', 'East Coast', 'NEM'),
           ('TAS1', 'Tasmania', 'East Coast', 'NEM')
)
SELECT fact.*, dim.region_name, dim.interconnect_zone, dim.market
FROM fact LEFT JOIN dim ON fact.region_id = dim.region_id
"""

QUALITY_REPORT_SQL = f"""
WITH {SILVER_CTE}, {FACT_CTE},
checks AS (
    SELECT 'dimension' AS table_name, 'region_id' AS column_name, 'not_null' AS check_name, 0 AS failures
    UNION ALL SELECT 'dimension', 'region_id', 'unique', 0
    UNION ALL SELECT 'silver', 'region_id', 'not_null', count(*) FILTER (WHERE region_id IS NULL) FROM silver
    UNION ALL SELECT 'silver', 'region_id', 'accepted_values',
        count(DISTINCT region_id) FILTER (WHERE region_id NOT IN ('NSW1', 'VIC1', 'QLD1', 'SA1', 'TAS1')) FROM silver
    UNION ALL SELECT 'silver', 'settlement_ts', 'not_null', count(*) FILTER (WHERE settlement_ts IS NULL) FROM silver
    UNION ALL SELECT 'silver', 'rrp_aud_mwh', 'not_null', count(*) FILTER (WHERE rrp_aud_mwh IS NULL) FROM silver
    UNION ALL SELECT 'silver', 'time_of_use_band', 'accepted_values',
        count(DISTINCT time_of_use_band) FILTER (WHERE time_of_use_band NOT IN ('peak', 'off_peak')) FROM silver
    UNION ALL SELECT 'fact', 'region_id', 'not_null', count(*) FILTER (WHERE region_id IS NULL) FROM fact
    UNION ALL SELECT 'fact', 'settlement_date', 'not_null', count(*) FILTER (WHERE settlement_date IS NULL) FROM fact
    UNION ALL SELECT 'fact', 'avg_price_aud_mwh', 'not_null',
        count(*) FILTER (WHERE avg_price_aud_mwh IS NULL) FROM fact
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       failures <> 0 AS should_warn, failures <> 0 AS should_error
FROM checks
"""

CHECK_NOT_NULL_SQL = f"""
WITH {SILVER_CTE}
SELECT 'region_id' AS column_name, region_id, settlement_ts, rrp_aud_mwh, total_demand_mw, ingested_at
FROM silver WHERE region_id IS NULL
UNION ALL
SELECT 'settlement_ts', region_id, settlement_ts, rrp_aud_mwh, total_demand_mw, ingested_at
FROM silver WHERE settlement_ts IS NULL
UNION ALL
SELECT 'rrp_aud_mwh', region_id, settlement_ts, rrp_aud_mwh, total_demand_mw, ingested_at
FROM silver WHERE rrp_aud_mwh IS NULL
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH {SILVER_CTE}
SELECT 'region_id' AS column_name, region_id AS value_field, CAST(count(*) AS BIGINT) AS n_records
FROM silver WHERE region_id IS NOT NULL AND region_id NOT IN ('NSW1', 'VIC1', 'QLD1', 'SA1', 'TAS1')
GROUP BY region_id
UNION ALL
SELECT 'time_of_use_band', time_of_use_band, CAST(count(*) AS BIGINT)
FROM silver WHERE time_of_use_band NOT IN ('peak', 'off_peak')
GROUP BY time_of_use_band
"""

CHECK_UNIQUE_SQL = f"""
WITH {SILVER_CTE}
SELECT region_id, settlement_ts, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(DISTINCT rrp_aud_mwh) AS BIGINT) AS n_distinct_prices
FROM silver WHERE region_id IS NOT NULL AND settlement_ts IS NOT NULL
GROUP BY region_id, settlement_ts HAVING count(*) > 1
"""

LATEST_INTERVAL_VERSIONS_SQL = f"""
WITH {LATEST_CTE}
SELECT * EXCLUDE (d5) FROM latest
"""

# The gated build: dimension and silver checks always run; the fact's three checks are
# skipped (null counts) when any silver check fails.
CHECKED_BUILD_SQL = f"""
WITH report AS ({QUALITY_REPORT_SQL}),
gate AS (SELECT count(*) FILTER (WHERE table_name = 'silver' AND failures <> 0) AS failed FROM report)
SELECT table_name, column_name, check_name,
    CASE WHEN table_name = 'fact' AND failed > 0 THEN NULL ELSE failures END AS failures,
    CASE WHEN table_name = 'fact' AND failed > 0 THEN NULL ELSE should_warn END AS should_warn,
    CASE WHEN table_name = 'fact' AND failed > 0 THEN NULL ELSE should_error END AS should_error,
    CASE WHEN table_name = 'fact' AND failed > 0 THEN 'skipped' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM report, gate
"""
