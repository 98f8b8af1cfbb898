"""Reference SQL (DuckDB dialect) of the jobs over repaired intervals and of bronze compaction."""

from __future__ import annotations

from spotmarket.operators.core_sql import FACT_CTE, silver_cte

# Usable bronze rows under cleaned region codes, the newest landing of each interval.
REPAIRED_CTE = """
cleaned AS (
    SELECT coalesce(nullif(upper(trim(REGION)), ''), upper(trim(region_id))) AS code,
        try_strptime(SETTLEMENTDATE, '%Y/%m/%d %H:%M:%S') AS t,
        SETTLEMENTDATE, TOTALDEMAND, RRP, PERIODTYPE, _ingested_at
    FROM price_demand
),
repaired AS (
    SELECT code AS REGION, SETTLEMENTDATE, TOTALDEMAND, RRP, PERIODTYPE, _ingested_at
    FROM cleaned
    WHERE t IS NOT NULL AND RRP IS NOT NULL AND TOTALDEMAND IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY code, t ORDER BY CAST(_ingested_at AS TIMESTAMP) DESC, RRP DESC, TOTALDEMAND DESC) = 1
)
"""

REPAIRED_BUILD_SQL = f"""
WITH {REPAIRED_CTE}, {silver_cte("repaired")}, {FACT_CTE}
SELECT * FROM fact
"""

PROCUREMENT_COST_AT_RISK_SQL = f"""
WITH {REPAIRED_CTE}, {silver_cte("repaired")},
day_price AS (
    SELECT region_id, time_of_use_band, settlement_date,
        CAST(sum(p5 * d5) AS DOUBLE) / 100000 / CAST(sum(d5) AS DOUBLE) AS price
    FROM silver GROUP BY ALL HAVING sum(d5) <> 0
),
plan AS (
    SELECT portfolio, upper(trim(region_id)) AS region, time_of_use_band AS band, load_mwh
    FROM planned_load
    WHERE region_id IS NOT NULL AND time_of_use_band IN ('peak', 'off_peak') AND load_mwh IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY portfolio, upper(trim(region_id)), time_of_use_band ORDER BY updated_at DESC, plan_id DESC) = 1
),
flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM day_price d WHERE d.region_id = region AND d.time_of_use_band = band) AS priced
    FROM plan
),
counted AS (
    SELECT portfolio, CAST(count(*) FILTER (WHERE priced) AS BIGINT) AS priced_plans,
        CAST(count(*) FILTER (WHERE NOT priced) AS BIGINT) AS unpriced_plans
    FROM flagged GROUP BY ALL
),
day_cost AS (
    SELECT portfolio, settlement_date, sum(load_mwh * price) AS cost
    FROM plan JOIN day_price d ON d.region_id = region AND d.time_of_use_band = band
    JOIN counted USING (portfolio)
    GROUP BY portfolio, settlement_date, priced_plans HAVING count(*) = priced_plans
)
SELECT c.portfolio, c.priced_plans, c.unpriced_plans, CAST(count(cost) AS BIGINT) AS days,
    avg(cost) AS mean_cost_aud, quantile_cont(cost, 0.5) AS median_cost_aud, quantile_cont(cost, 0.95) AS p95_cost_aud,
    max(cost) AS worst_cost_aud, arg_max(settlement_date, cost) AS worst_date
FROM counted c LEFT JOIN day_cost USING (portfolio)
GROUP BY ALL
"""

BRONZE_COMPACTION_SQL = """
SELECT REGION, SETTLEMENTDATE, TOTALDEMAND, RRP, PERIODTYPE, region_id, _source_url, _ingested_at, source_month
FROM price_demand
QUALIFY CAST(_ingested_at AS TIMESTAMP) = max(CAST(_ingested_at AS TIMESTAMP)) OVER (PARTITION BY source_month, region_id)
"""
