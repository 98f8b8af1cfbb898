"""Fetch log, CSV parsing and landing jobs against their reference SQL."""

from __future__ import annotations

import pytest

from spotmarket.plans import landing
from spotmarket.sources import landing_sql as sql
from tests.oracle import assert_matches

CASES = [
    ("lookback_months", landing.lookback_months, sql.LOOKBACK_MONTHS_SQL),
    ("file_manifest", landing.file_manifest, sql.FILE_MANIFEST_SQL),
    ("fetch_status", landing.fetch_status, sql.FETCH_STATUS_SQL),
    ("landed_csv_parse", landing.landed_csv_parse, sql.LANDED_CSV_PARSE_SQL),
    ("csv_quarantine", landing.csv_quarantine, sql.CSV_QUARANTINE_SQL),
    ("bronze_ingest", landing.bronze_ingest, sql.BRONZE_INGEST_SQL),
    ("incremental_refresh", landing.incremental_refresh, sql.INCREMENTAL_REFRESH_SQL),
    ("landing_to_fact", landing.landing_to_fact, sql.LANDING_TO_FACT_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, query):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, query)
