"""State that outlives a run: late messages, stops inside a batch, landing again, null dates."""

from __future__ import annotations

import datetime as dt

import pytest

from spotmarket.operators import sequences
from spotmarket.plans.incremental import refresh_fact
from spotmarket.schemas import FACT_SCHEMA
from spotmarket.session import new_work_dir
from spotmarket.sources import partitioned, remote
from spotmarket.streaming import dispatch

DAY = dt.datetime(2024, 4, 1)


def _messages(spark, rows):
    """Made-up feed messages: (id, minutes of the interval end, price, minutes of publication)."""
    data = [(i, "NSW1", DAY + dt.timedelta(minutes=end), price, 100.0, DAY + dt.timedelta(minutes=at)) for i, end, price, at in rows]
    return spark.createDataFrame(data, dispatch.FEED_SCHEMA)


def test_message_first_delivered_hours_late_is_stored_once(spark):
    root = new_work_dir(spark, "late")
    for rows in ([(1, 5, 10.0, 300)], [(2, 10, 11.0, 600), (1, 5, 10.0, 300)], [(3, 15, 12.0, 20), (3, 15, 12.0, 20)]):
        _messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        dispatch.run_available(dispatch.message_sink(dispatch.read_feed(spark, f"{root}/feed"), f"{root}/sink", f"{root}/cp"))
    assert sorted(r.msg_id for r in spark.read.parquet(f"{root}/sink").collect()) == [1, 2, 3]


def test_half_hour_batch_stopped_before_emitting_loses_no_window(spark, monkeypatch):
    root = new_work_dir(spark, "stopped")
    paths = [f"{root}/{x}" for x in ("pending", "progress", "windows")]
    utc = -600  # publication times are UTC, ten hours behind market time
    batches = [_messages(spark, [(i, 5 * i, 10.0, 5 * i + utc)]) for i in (1, 400, 900)]
    run = lambda batch: dispatch._half_hour_batch(batch, *paths, 2, 30, dispatch.DEFAULT_CONFIG)
    run(batches[0])
    emit = dispatch._emit_final_windows
    monkeypatch.setattr(dispatch, "_emit_final_windows", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        run(batches[1])
    monkeypatch.setattr(dispatch, "_emit_final_windows", emit)
    run(batches[1])
    run(batches[2])
    assert spark.read.parquet(paths[2]).count() == 2


def _attempt(spark, fetch_id, body):
    """A made-up fetch of one monthly file."""
    row = (fetch_id, "http://x/f_202404_NSW1.csv", "202404", "NSW1", DAY + dt.timedelta(hours=fetch_id), 200, None, body)
    return spark.createDataFrame([row], remote.ATTEMPT_SCHEMA)


def test_condition_on_dates_is_never_null(spark):
    rows = spark.createDataFrame([(None,), (DAY.date(),)], "d date")
    assert rows.where(~partitioned.in_dates("d", [DAY.date()])).count() == 1
    assert rows.where(~partitioned.in_dates("d", [None])).count() == 1


def test_gaps_stand_on_the_grid_from_midnight(spark):
    at = lambda minute: (("NSW1", DAY + dt.timedelta(minutes=minute)))
    rows = spark.createDataFrame([at(m) for m in (2, 5, 10, 20, 27)], "region_id string, settlement_ts timestamp_ntz")
    gaps = [(r.gap_start, r.gap_end, r.missing_intervals) for r in sequences.interval_gaps(rows).orderBy("gap_start").collect()]
    minute = lambda m: DAY + dt.timedelta(minutes=m)
    assert gaps == [(minute(15), minute(15), 1), (minute(25), minute(25), 1)]




def test_merging_messages_writes_them_once_and_to_few_files(spark):
    root = new_work_dir(spark, "merge")
    for price in (10.0, 20.0, 20.0):
        dispatch._merge_latest(_messages(spark, [(int(price) * 1000 + i, 5 * i, price, 5 * i + int(price)) for i in range(288)]), f"{root}/latest")
    latest = dispatch.current_intervals(spark.read.schema(dispatch.LATEST_SCHEMA).parquet(f"{root}/latest"))
    assert latest.where("rrp = 20 AND versions = 2").count() == latest.count() == 288
    assert len(latest.inputFiles()) <= 4
    assert not partitioned.path_exists(spark, f"{root}/latest_staging")


def test_refreshing_the_fact_computes_its_rows_once(spark):
    root, computed = new_work_dir(spark, "refresh"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    day = lambda i: DAY.date() + dt.timedelta(days=i)
    made_up = lambda i, price: ("NSW1", day(i), DAY.date(), "peak", price, 1.0, 1.0, 1.0, 1.0, 1.0, 0, 1, 1.0, 0.0, None)
    stats = lambda *rows: spark.createDataFrame([made_up(*row) for row in rows], FACT_SCHEMA).drop("price_change_dod")
    refresh_fact(spark, f"{root}/fact", stats((0, 10.0), (1, 11.0), (2, 13.0)), [day(i) for i in range(3)])
    corrected = stats((1, 12.0))
    refresh_fact(spark, f"{root}/fact", corrected.mapInArrow(counted, corrected.schema), [day(1)])
    changes = spark.read.schema(FACT_SCHEMA).parquet(f"{root}/fact").orderBy("settlement_date").collect()
    assert [r.price_change_dod for r in changes] == [None, 2.0, 1.0]
    assert computed.value == 1
