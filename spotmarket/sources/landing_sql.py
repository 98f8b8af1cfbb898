"""Reference SQL (DuckDB dialect) for the fetch log, CSV parsing and bronze landing jobs.

The default 'as of' day of a landing run is the last day of the newest
requested file month, as in :func:`spotmarket.plans.landing.latest_file_day`.
"""

from __future__ import annotations

from spotmarket.operators.core_sql import FACT_CTE, silver_cte

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIME = r"\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}"

# Lines of successful bodies bound by header, with the first failing reason.
LINES_CTE = f"""
bodies AS (
    SELECT fetch_id, string_split_regex(regexp_replace(body, '^' || chr(65279), ''), '\\r?\\n') AS lines
    FROM fetched_files WHERE status = 200 AND body IS NOT NULL
),
numbered AS (
    SELECT fetch_id, string_split(lines[1], ',') AS header, unnest(generate_series(1, len(lines) - 1)) AS i, lines
    FROM bodies
),
raw AS (
    SELECT fetch_id, CAST(i AS BIGINT) AS line_no, lines[i + 1] AS line, header,
        string_split(lines[i + 1], ',') AS fields
    FROM numbered WHERE lines[i + 1] <> ''
),
bound AS (
    SELECT fetch_id, line_no, line, len(fields) = len(header) AS count_ok,
        fields[list_position(header, 'REGION')] AS r_region,
        fields[list_position(header, 'SETTLEMENTDATE')] AS r_ts,
        fields[list_position(header, 'TOTALDEMAND')] AS r_demand,
        fields[list_position(header, 'RRP')] AS r_price,
        fields[list_position(header, 'PERIODTYPE')] AS r_period
    FROM raw
),
classified AS (
    SELECT *,
        CASE WHEN NOT count_ok THEN 'field_count'
             WHEN NOT coalesce(regexp_full_match(r_ts, '{_TIME}'), false)
                  OR try_strptime(r_ts, '%Y/%m/%d %H:%M:%S') IS NULL THEN 'bad_time'
             WHEN NOT ((r_demand IS NULL OR r_demand IN ('', 'NA') OR regexp_full_match(r_demand, '{_NUMBER}'))
                   AND (r_price IS NULL OR r_price IN ('', 'NA') OR regexp_full_match(r_price, '{_NUMBER}')))
                  THEN 'bad_number'
        END AS reason
    FROM bound
),
parsed AS (
    SELECT fetch_id, line_no,
        nullif(r_region, '') AS REGION,
        nullif(r_ts, '') AS SETTLEMENTDATE,
        CASE WHEN r_demand IS NULL OR r_demand IN ('', 'NA') THEN NULL ELSE CAST(r_demand AS DOUBLE) END AS TOTALDEMAND,
        CASE WHEN r_price IS NULL OR r_price IN ('', 'NA') THEN NULL ELSE CAST(r_price AS DOUBLE) END AS RRP,
        nullif(r_period, '') AS PERIODTYPE
    FROM classified WHERE reason IS NULL
)
"""

LANDED_CSV_PARSE_SQL = f"""
WITH {LINES_CTE}
SELECT * FROM parsed
"""

CSV_QUARANTINE_SQL = f"""
WITH {LINES_CTE}
SELECT fetch_id, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""

FETCH_STATUS_SQL = """
WITH r AS (
    SELECT *,
        row_number() OVER (PARTITION BY yyyymm, region ORDER BY requested_at DESC, fetch_id DESC) AS rl,
        row_number() OVER (PARTITION BY yyyymm, region
                           ORDER BY (status = 200) DESC NULLS LAST, requested_at DESC, fetch_id DESC) AS rc
    FROM fetched_files
)
SELECT yyyymm, region, CAST(count(*) AS BIGINT) AS attempts,
    CAST(count(*) FILTER (WHERE status IS NULL OR status <> 200) AS BIGINT) AS failed_attempts,
    max(fetch_id) FILTER (WHERE rc = 1 AND status = 200) AS chosen_fetch_id,
    CASE WHEN count(*) FILTER (WHERE status = 200) > 0 THEN 'loaded' ELSE 'skipped' END AS outcome,
    max(status) FILTER (WHERE rl = 1) AS last_status,
    max(error) FILTER (WHERE rl = 1) AS last_error
FROM r GROUP BY 1, 2
"""


def _landed_cte(lookback_days: int | None) -> str:
    """Bronze rows of the current attempt of every file in the lookback months (all months when None)."""
    months = (
        "TRUE"
        if lookback_days is None
        else f"""yyyymm BETWEEN
            strftime(date_trunc('month', (SELECT d FROM as_of_day) - INTERVAL {lookback_days} DAY), '%Y%m')
            AND strftime((SELECT d FROM as_of_day), '%Y%m')"""
    )
    return f"""
as_of_day AS (SELECT last_day(strptime(max(yyyymm), '%Y%m')) AS d FROM fetched_files),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY yyyymm, region ORDER BY requested_at DESC, fetch_id DESC) AS rn
        FROM fetched_files WHERE status = 200 AND {months}
    ) WHERE rn = 1
),
landed AS (
    SELECT p.REGION, p.SETTLEMENTDATE, p.TOTALDEMAND, p.RRP, p.PERIODTYPE, c.region AS region_id,
        c.url AS _source_url, strftime(timezone('UTC', c.requested_at), '%Y-%m-%dT%H:%M:%S.%f') AS _ingested_at,
        c.yyyymm AS source_month
    FROM parsed p JOIN chosen c ON p.fetch_id = c.fetch_id
)
"""


BRONZE_INGEST_SQL = f"""
WITH {LINES_CTE}, {_landed_cte(60)}
SELECT * FROM landed
"""

LANDED_FILES_SQL = f"""
WITH {LINES_CTE}, {_landed_cte(None)}
SELECT * FROM landed
"""

INCREMENTAL_REFRESH_SQL = f"""
WITH {LINES_CTE}, {_landed_cte(2)}
SELECT * FROM landed
UNION ALL
SELECT * FROM price_demand
WHERE (source_month, region_id) NOT IN (SELECT (yyyymm, region) FROM chosen)
"""

LANDING_TO_FACT_SQL = f"""
WITH {LINES_CTE}, {_landed_cte(None)}, {silver_cte("landed")}, {FACT_CTE}
SELECT * FROM fact
"""

LOOKBACK_MONTHS_SQL = """
WITH as_of_day AS (SELECT last_day(strptime(max(yyyymm), '%Y%m')) AS d FROM fetched_files)
SELECT strftime(m, '%Y%m') AS yyyymm
FROM as_of_day, generate_series(date_trunc('month', d - INTERVAL 60 DAY), d, INTERVAL 1 MONTH) AS t(m)
"""

FILE_MANIFEST_SQL = f"""
WITH months AS ({LOOKBACK_MONTHS_SQL}),
regions AS (SELECT DISTINCT region FROM fetched_files),
base AS (SELECT min(regexp_extract(url, '^(.*)/[^/]*$', 1)) AS b FROM fetched_files)
SELECT yyyymm, region, b || '/PRICE_AND_DEMAND_' || yyyymm || '_' || region || '.csv' AS url
FROM months, regions, base
"""
