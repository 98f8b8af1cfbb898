"""Continuous landing of file versions that arrive in any order, with a stop inside a batch."""

from __future__ import annotations

import datetime as dt

import pytest
from spotmarket.sources.remote import ATTEMPT_SCHEMA
from spotmarket.streaming import files
from spotmarket.streaming.dispatch import run_available

HEADER = "REGION,SETTLEMENTDATE,TOTALDEMAND,RRP,PERIODTYPE\n"


def _body(*prices):
    """Made up for the test: one line for each price; None is a line that can't be loaded."""
    return HEADER + "".join("bad\n" if p is None else f"NSW1,2024/03/01 00:05:00,7000,{p},TRADE\n" for p in prices)


def _attempt(fetch_id, minute, body, region="NSW1", status=200):
    return (fetch_id, f"u/{region}", "202403", region, dt.datetime(2024, 4, 1, 0, minute), status, None, body)


def test_all_stored_files_can_make_one_batch(spark, tmp_path):
    stored = spark.range(40).selectExpr("id AS fetch_id", "'202404' AS yyyymm", "'NSW1' AS region")
    stored.repartition(4).write.parquet(f"{tmp_path}/attempts")
    batches = []
    stream = files.read_attempts(spark, f"{tmp_path}/attempts", files_per_trigger=None)
    run_available(stream.writeStream.option("checkpointLocation", f"{tmp_path}/cp").foreachBatch(lambda batch, _id: batches.append(batch.count())))
    assert batches == [40]
