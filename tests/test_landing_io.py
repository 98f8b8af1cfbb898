"""Landing round trips: idempotent re-landing, failed fetches, header binding and quarantine."""

from __future__ import annotations

import datetime as dt

import pytest
from spotmarket.sources import landing

ATTEMPTS = "fetch_id bigint, url string, yyyymm string, region string, requested_at timestamp, status int, error string, body string"

# Made up for the tests: small CSV bodies, one with reordered columns, CRLF endings and a byte-order mark.
NSW_BODY = (
    "REGION,SETTLEMENTDATE,TOTALDEMAND,RRP,PERIODTYPE\n"
    "NSW1,2024/03/01 00:05:00,7000.5,55.1,TRADE\n"
    "NSW1,2024/3/1 0:10:00,7001,NA,TRADE\n"
    "NSW1,2024/03/01 00:15:00,abc,50,TRADE\n"
    "NSW1,2024/02/30 00:20:00,7000,50,TRADE\n"
    "NSW1,2024/03/01 00:25:00,7000\n"
    ",,,,\n"
    "\n"
)
VIC_BODY = "﻿SETTLEMENTDATE,REGION,RRP,TOTALDEMAND,PERIODTYPE\r\n2024/03/01 00:05:00,VIC1,1e-05,5000,REVISED\r\n\r\n"


def _attempts(spark, nsw_status=200, vic_body=VIC_BODY):
    t = dt.datetime(2024, 3, 2, 1, 2, 3, 456789)
    rows = [
        (1, "u/NSW1", "202403", "NSW1", t, 503, None, "busy"),
        (2, "u/NSW1", "202403", "NSW1", t + dt.timedelta(minutes=5), nsw_status, None, NSW_BODY),
        (3, "u/VIC1", "202403", "VIC1", t, 200, None, vic_body),
        (4, "u/QLD1", "202403", "QLD1", t, None, "timeout", None),
    ]
    return spark.createDataFrame(rows, ATTEMPTS)


def test_parse_binds_by_header_and_quarantines(spark):
    parsed = {(r.fetch_id, r.line_no): r for r in landing.landed_csv_parse(_attempts(spark)).collect()}
    assert set(parsed) == {(2, 1), (2, 2), (3, 1)}
    assert parsed[(2, 2)].RRP is None and parsed[(2, 2)].SETTLEMENTDATE == "2024/3/1 0:10:00"
    vic = parsed[(3, 1)]
    assert (vic.REGION, vic.RRP, vic.TOTALDEMAND, vic.PERIODTYPE) == ("VIC1", 1e-05, 5000.0, "REVISED")
    reasons = {r.line_no: r.reason for r in landing.csv_quarantine(_attempts(spark)).collect()}
    assert reasons == {3: "bad_number", 4: "bad_time", 5: "field_count", 6: "bad_time"}


def test_quoted_fields_hold_commas_quotes_and_line_feeds(spark):
    # Made up for the test: quoted and plain fields mixed, stray quotes, a lone carriage return, a long note, an open quote.
    body = (
        '\ufeff"NOTE","REGION",SETTLEMENTDATE,"TOTALDEMAND",RRP,PERIODTYPE\r\n'
        '"a, ""b""\r\nc",NSW1,"2024/03/01 00:05:00","7000.5","NA","TRADE"\r\n'
        "\r\n"
        ',"",2024/03/01 00:10:00,"",1,\n'
        'say "hi",NSW1,2024/03/01 00:15:00,1,2,"x"y\n'
        '"","","","","",""\n'
        '"one, two",NSW1\n'
        f'"{"long, " * 200_000}",NSW1,2024/03/01 00:20:00,1,2,"a\rb"\n'
        '"open,NSW1,2024/03/01 00:25:00,1,2,TRADE'
    )
    attempts = _attempts(spark, nsw_status=500, vic_body=body)
    rows = {r.line_no: r for r in landing.landed_csv_parse(attempts, ["NOTE"]).collect()}
    assert {n: (r.NOTE, r.REGION, r.TOTALDEMAND, r.RRP, r.PERIODTYPE) for n, r in rows.items() if n != 7} == {
        1: ('a, "b"\r\nc', "NSW1", 7000.5, None, "TRADE"),
        3: (None, None, None, 1.0, None),
        4: ('say "hi"', "NSW1", 1.0, 2.0, '"x"y'),
        8: ('"open', "NSW1", 1.0, 2.0, "TRADE"),
    }
    assert len(rows[7].NOTE) == 1_200_000 and rows[7].PERIODTYPE == "a\rb"
    bad = {r.line_no: (r.reason, r.line) for r in landing.csv_quarantine(attempts).collect()}
    assert bad == {5: ("bad_time", '"","","","","",""'), 6: ("field_count", '"one, two",NSW1')}


def test_records_of_very_many_fields_are_split(spark):
    header = "REGION,SETTLEMENTDATE,TOTALDEMAND,RRP,PERIODTYPE"
    wide = header + ",X" * 50_000 + '\nNSW1,2024/03/01 00:05:00,1,2,TRADE,"a"' + ",1" * 49_999
    assert landing.landed_csv_parse(_attempts(spark, nsw_status=500, vic_body=wide)).count() == 1


def test_fetch_status(spark):
    status = {r.region: r for r in landing.fetch_status(_attempts(spark)).collect()}
    assert (status["NSW1"].attempts, status["NSW1"].failed_attempts, status["NSW1"].chosen_fetch_id) == (2, 1, 2)
    assert status["QLD1"].outcome == "skipped" and status["QLD1"].last_error == "timeout"


def test_negative_days_rejected_by_pricing(spark):
    from spotmarket.operators import procurement

    with pytest.raises(ValueError):
        procurement.recent_weighted_prices(spark.createDataFrame([], "x int"), dt.date(2024, 1, 1), 0)
