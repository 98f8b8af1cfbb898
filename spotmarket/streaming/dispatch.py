"""Structured Streaming jobs over the dispatch price feed.

The feed lands as Parquet files in a folder, in publication order; each
job reads it with ``readStream`` and keeps its progress in its own
checkpoint, so a stopped job restarts where it left off.

Sinks are exactly-once in one of two ways:

* appends of what the table does not hold yet, for the landed messages
  and the alerts;
* ``foreachBatch`` merges that are idempotent: each micro-batch is
  folded into date-partitioned tables by reading only the days it
  touches and swapping them in (see :mod:`spotmarket.sources.partitioned`),
  or, for append-only outputs, by anti-joining what was already
  written.  Replaying a batch after a failure therefore changes nothing.

Market time is UTC+10 all year, so an interval ending at market time
``t`` ends at the instant ``t - 10h`` UTC; lateness is publication time
minus that instant.
"""

from __future__ import annotations

from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spotmarket.config import DEFAULT_CONFIG, MarketConfig
from spotmarket.functions.timegrid import floor_to_minutes, from_micros
from spotmarket.functions.timeparse import hour_of_day, lateness_micros
from spotmarket.operators import fact, silver
from spotmarket.plans.incremental import refresh_fact
from spotmarket.schemas import SILVER_COLUMNS
from spotmarket.sources import partitioned

FEED_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("region_id", StringType()),
        StructField("settlement_ts", TimestampNTZType()),
        StructField("rrp", DoubleType()),
        StructField("total_demand", DoubleType()),
        StructField("published_at", TimestampType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
DATE = "settlement_date"

# Stored tables of the stream jobs, read with their schema so that empty ones read as zero rows.
LATEST_SCHEMA = StructType(
    [
        StructField("region_id", StringType()),
        StructField("settlement_ts", TimestampNTZType()),
        StructField(
            "cur",
            StructType(
                [
                    StructField("published_at", TimestampType()),
                    StructField("msg_id", LongType()),
                    StructField("rrp", DoubleType()),
                    StructField("total_demand", DoubleType()),
                ]
            ),
        ),
        StructField("ids", ArrayType(LongType())),
        StructField("settlement_date", DateType()),
    ]
)
ALERTS_SCHEMA = StructType(
    FEED_SCHEMA.fields[:4]
    + [StructField("published_at", TimestampType()), StructField("delay_seconds", LongType()), StructField("settlement_date", DateType())]
)
ALERTS_SCHEMA = StructType([f for f in ALERTS_SCHEMA.fields if f.name != "total_demand"])
WINDOWS_SCHEMA = StructType(
    [
        StructField("region_id", StringType()),
        StructField("window_start", TimestampNTZType()),
        StructField("avg_price", DoubleType()),
        StructField("max_price", DoubleType()),
        StructField("intervals", LongType()),
        StructField("settlement_date", DateType()),
    ]
)
LOG_SCHEMA = StructType(FEED_SCHEMA.fields + [StructField("settlement_date", DateType())])
LATE_SCHEMA = StructType(
    [
        StructField("region_id", StringType()),
        StructField("settlement_date", DateType()),
        StructField("messages", LongType()),
        StructField("late_messages", LongType()),
        StructField("corrections", LongType()),
        StructField("max_delay_seconds", LongType()),
    ]
)
PROGRESS_SCHEMA = StructType([StructField("published_at", TimestampType())])
PUBLISHED_DATE = "published_date"
SINK_SCHEMA = StructType(FEED_SCHEMA.fields + [StructField(PUBLISHED_DATE, DateType())])
KEY = ["region_id", "settlement_ts"]
MICROS = 1_000_000


def read_feed(spark: SparkSession, source_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The landed feed files as a stream, a bounded number of files per micro-batch.

    With None a micro-batch takes every file landed since the last one. Use
    that where one landing writes many files: they have no order among
    themselves, and a micro-batch costs the same for a small file as for many.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    return (reader if files_per_trigger is None else reader.option("maxFilesPerTrigger", files_per_trigger)).parquet(source_dir)


def run_available(writer: DataStreamWriter) -> None:
    """Process everything landed so far in micro-batches, then stop (the checkpoint keeps the position)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn(DATE, F.col("settlement_ts").cast("date"))


# ---- exactly-once landing of the messages -------------------------------


def _append_messages(batch: DataFrame, sink_path: str) -> None:
    """Append the messages of a batch that the sink does not hold yet."""
    fresh = batch.select(*FEED_COLUMNS).dropDuplicates(["msg_id"]).withColumn(PUBLISHED_DATE, F.to_date("published_at"))
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = partitioned.distinct_dates(fresh, PUBLISHED_DATE)
        held = partitioned.read_dates(batch.sparkSession, sink_path, PUBLISHED_DATE, days, SINK_SCHEMA) if days else None
        new = fresh if held is None else fresh.join(held.select("msg_id"), "msg_id", "left_anti").select(*fresh.columns)
        new.hint("rebalance", PUBLISHED_DATE).write.mode("append").partitionBy(PUBLISHED_DATE).parquet(sink_path)
    finally:
        fresh.unpersist()


def message_sink(feed: DataFrame, sink_path: str, checkpoint: str) -> DataStreamWriter:
    """Land every message once, however late it first arrives.

    A redelivery repeats the whole row, so a copy of a message can only be
    on the same day of publication: each batch is compared with the stored
    messages of its days. A batch that runs again after a stop finds its
    own messages there and adds none.
    """
    return feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _id: _append_messages(batch, sink_path)
    )


# ---- current value per region and interval --------------------------------


def _merge_latest(batch: DataFrame, table_path: str) -> list:
    """Fold a batch into the keyed table of current values; return the touched days.

    Messages and stored values are shuffled once, by quarters of a day: that
    brings a key's rows together and leaves each day in few files.
    """
    spark = batch.sparkSession
    incoming = _with_date(batch).select(
        *KEY, F.struct("published_at", "msg_id", "rrp", "total_demand").alias("cur"), F.array("msg_id").alias("ids"), DATE
    )
    days = partitioned.distinct_dates(incoming, DATE)
    if not days:
        return days
    current = partitioned.read_dates(spark, table_path, DATE, days, LATEST_SCHEMA)
    pool = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    quartered = pool.withColumn("quarter", F.floor(hour_of_day(F.col("settlement_ts")) / 6)).repartition(DATE, "quarter")
    merged = quartered.groupBy(*KEY, DATE, "quarter").agg(
        F.max("cur").alias("cur"), F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids")
    )
    partitioned.replace_partitions(spark, merged.drop("quarter"), table_path, DATE, gathered=True)
    return days


def interval_upsert(feed: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Keep, per region and interval, the latest message and the distinct message ids seen."""
    keyed = feed.where(F.col("region_id").isNotNull())
    return keyed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _id: _merge_latest(batch, table_path)
    )


def current_intervals(table: DataFrame) -> DataFrame:
    """The keyed table as rows: current message per region and interval, with its version count."""
    return table.select(
        F.col("cur.msg_id").alias("msg_id"),
        "region_id",
        "settlement_ts",
        F.col("cur.rrp").alias("rrp"),
        F.col("cur.total_demand").alias("total_demand"),
        F.col("cur.published_at").alias("published_at"),
        F.size("ids").cast("long").alias("versions"),
    )


def latest_price_board(intervals: DataFrame) -> DataFrame:
    """Per region, the newest interval that has a price (one row per region)."""
    priced = intervals.where(F.col("rrp").isNotNull())
    best = priced.groupBy("region_id").agg(
        F.max(F.struct("settlement_ts", "rrp", "total_demand", "published_at")).alias("b")
    )
    return best.select("region_id", "b.settlement_ts", "b.rrp", "b.total_demand", "b.published_at")


# ---- spike alerts, append-only ----------------------------------------------


def _append_alerts(batch: DataFrame, alerts_path: str, cfg: MarketConfig) -> None:
    spikes = batch.where(
        F.col("region_id").isNotNull() & F.col("rrp").isNotNull() & (F.col("rrp") > F.lit(cfg.spike_threshold))
    )
    first = spikes.groupBy(*KEY).agg(F.min(F.struct("published_at", "msg_id", "rrp")).alias("a"))
    alerts = _with_date(
        first.select(
            F.col("a.msg_id").alias("msg_id"),
            *KEY,
            F.col("a.rrp").alias("rrp"),
            F.col("a.published_at").alias("published_at"),
        )
    ).withColumn(
        "delay_seconds",
        F.floor(lateness_micros(F.col("published_at"), F.col("settlement_ts"), cfg) / F.lit(MICROS)).cast("long"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = partitioned.distinct_dates(alerts, DATE)
        if not days:
            return
        raised = partitioned.read_dates(batch.sparkSession, alerts_path, DATE, days, ALERTS_SCHEMA)
        fresh = alerts if raised is None else alerts.join(raised.select(*KEY), KEY, "left_anti")
        fresh.hint("rebalance", DATE).write.mode("append").partitionBy(DATE).parquet(alerts_path)
    finally:
        alerts.unpersist()


def spike_alerts(feed: DataFrame, alerts_path: str, checkpoint: str, cfg: MarketConfig = DEFAULT_CONFIG) -> DataStreamWriter:
    """Raise one alert per region and interval, from the first message above the spike threshold.

    Alerts already written are never written again, so a replayed
    batch or a restart re-emits nothing.
    """
    return feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        partial(lambda batch, _id, path, c: _append_alerts(batch, path, c), path=alerts_path, c=cfg)
    )


# ---- half-hour windows, emitted once final ----------------------------------


def _counted(batch: DataFrame, max_late_micros: int, cfg: MarketConfig) -> DataFrame:
    late = lateness_micros(F.col("published_at"), F.col("settlement_ts"), cfg)
    return batch.where(F.col("region_id").isNotNull() & F.col("rrp").isNotNull() & (late <= F.lit(max_late_micros)))


def _window_rows(pending: DataFrame, minutes: int) -> DataFrame:
    start = floor_to_minutes(F.col("settlement_ts"), minutes)
    return pending.select(
        "region_id", start.alias("window_start"), F.col("cur.rrp").alias("rrp")
    ).groupBy("region_id", "window_start").agg(
        F.avg("rrp").alias("avg_price"), F.max("rrp").alias("max_price"), F.count(F.lit(1)).alias("intervals")
    )


def _emit_final_windows(
    spark: SparkSession,
    pending_path: str,
    out_path: str,
    since_micros: int | None,
    cut_micros: int | None,
    minutes: int,
) -> None:
    """Append windows ending in (since, cut] (market time, microseconds) not emitted yet.

    Only the days those windows can fall on are read from the pending
    and output tables, so a batch's work does not grow with history.
    """
    if not partitioned.path_exists(spark, pending_path):
        return
    pending = partitioned.read_table(spark, pending_path, LATEST_SCHEMA)
    day = 86_400 * MICROS
    if since_micros is not None:
        first_day = (since_micros - minutes * 60 * MICROS) // day
        pending = pending.where(F.unix_date(F.col(DATE)) >= F.lit(first_day))
    if cut_micros is not None:
        pending = pending.where(F.unix_date(F.col(DATE)) <= F.lit(cut_micros // day + 1))
    windows = _window_rows(pending, minutes)
    end = F.timestamp_add("MINUTE", F.lit(minutes), F.col("window_start"))
    if cut_micros is not None:
        windows = windows.where(end <= from_micros(F.lit(cut_micros)))
    windows = windows.withColumn(DATE, F.col("window_start").cast("date")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = partitioned.distinct_dates(windows, DATE)
        if not days:
            return
        emitted = partitioned.read_dates(spark, out_path, DATE, days, WINDOWS_SCHEMA)
        if emitted is not None:
            windows = windows.join(emitted.select("region_id", "window_start"), ["region_id", "window_start"], "left_anti")
        windows.hint("rebalance", DATE).write.mode("append").partitionBy(DATE).parquet(out_path)
    finally:
        windows.unpersist()


def _cut_micros(seen_micros: int | None, max_late_hours: int, cfg: MarketConfig) -> int | None:
    """Market-time instant up to which windows are final: newest publication + offset - max lateness."""
    if seen_micros is None:
        return None
    return seen_micros + (cfg.market_utc_offset_hours - max_late_hours) * 3600 * MICROS


def _half_hour_batch(
    batch: DataFrame, pending_path: str, progress_path: str, out_path: str, max_late_hours: int, minutes: int, cfg: MarketConfig
) -> None:
    spark = batch.sparkSession
    max_late = max_late_hours * 3600 * MICROS
    _merge_latest(_counted(batch, max_late, cfg), pending_path)

    before = None
    if partitioned.path_exists(spark, progress_path):
        progress = partitioned.read_table(spark, progress_path, PROGRESS_SCHEMA)
        before = progress.agg(F.max(F.unix_micros("published_at"))).first()[0]
    newest = batch.agg(F.max("published_at").alias("published_at")).where(F.col("published_at").isNotNull())
    here = newest.select(F.unix_micros("published_at")).first()
    seen = max((x for x in (before, here and here[0]) if x is not None), default=None)
    # A window is final once every interval in it is more than max_late hours behind the feed.
    _emit_final_windows(
        spark,
        pending_path,
        out_path,
        _cut_micros(before, max_late_hours, cfg),
        _cut_micros(seen, max_late_hours, cfg),
        minutes,
    )
    # Progress comes last: a batch that runs again after a stop starts from the same cut.
    newest.write.mode("append").parquet(progress_path)


def half_hour_windows(
    feed: DataFrame,
    pending_path: str,
    progress_path: str,
    out_path: str,
    checkpoint: str,
    max_late_hours: int = 2,
    minutes: int = 30,
    cfg: MarketConfig = DEFAULT_CONFIG,
) -> DataStreamWriter:
    """Half-hour average prices per region, each window appended once it can no longer change.

    Messages more than ``max_late_hours`` late are ignored; per region
    and interval the latest counted message holds.  ``progress_path``
    records the newest publication time seen (the feed's clock).
    """
    return feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _id: _half_hour_batch(batch, pending_path, progress_path, out_path, max_late_hours, minutes, cfg)
    )


def flush_half_hour_windows(spark: SparkSession, pending_path: str, out_path: str, minutes: int = 30) -> None:
    """At the end of a feed, emit every window not emitted yet."""
    _emit_final_windows(spark, pending_path, out_path, None, None, minutes)


# ---- the daily cost fact kept current -----------------------------------------


def _fact_batch(batch: DataFrame, latest_path: str, fact_path: str) -> None:
    usable = batch.where(
        F.col("region_id").isNotNull() & F.col("rrp").isNotNull() & F.col("total_demand").isNotNull()
    )
    days = _merge_latest(usable, latest_path)
    if not days:
        return
    spark = batch.sparkSession
    rows = partitioned.read_dates(spark, latest_path, DATE, days, LATEST_SCHEMA)
    silver_rows = silver.label_intervals(
        rows.select(
            *KEY,
            F.col("cur.rrp").alias("rrp_aud_mwh"),
            F.col("cur.total_demand").alias("total_demand_mw"),
            F.lit(None).cast("string").alias("period_type"),
            F.lit(None).cast("string").alias("ingested_at"),
        )
    ).select(*SILVER_COLUMNS)
    refresh_fact(spark, fact_path, fact.daily_stats(silver_rows), days)


def daily_fact(feed: DataFrame, latest_path: str, fact_path: str, checkpoint: str) -> DataStreamWriter:
    """The daily cost fact over the latest message per region and interval, updated per batch.

    Each batch rewrites the fact days it touched and the days whose
    day-over-day change moved as a result.
    """
    return feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _id: _fact_batch(batch, latest_path, fact_path)
    )


# ---- publication delay monitor ----------------------------------------------


def _late_batch(batch: DataFrame, log_path: str, out_path: str, late_minutes: int, cfg: MarketConfig) -> None:
    spark = batch.sparkSession
    firsts = _with_date(batch.dropDuplicates(["msg_id"])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = partitioned.distinct_dates(firsts, DATE)
        if not days:
            return
        logged = partitioned.read_dates(spark, log_path, DATE, days, LOG_SCHEMA)
        fresh = firsts if logged is None else firsts.join(logged.select("msg_id"), "msg_id", "left_anti")
        fresh.hint("rebalance", DATE).write.mode("append").partitionBy(DATE).parquet(log_path)
    finally:
        firsts.unpersist()
    log = partitioned.read_table(spark, log_path, LOG_SCHEMA).where(partitioned.in_dates(DATE, days))
    late = lateness_micros(F.col("published_at"), F.col("settlement_ts"), cfg)
    stats = log.groupBy("region_id", DATE).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late > F.lit(late_minutes * 60 * MICROS)).alias("late_messages"),
        (F.count(F.lit(1)) - F.count_distinct("settlement_ts")).alias("corrections"),
        F.floor(F.max(late) / F.lit(MICROS)).cast("long").alias("max_delay_seconds"),
    )
    partitioned.replace_partitions(spark, stats, out_path, DATE)


def late_messages(
    feed: DataFrame, log_path: str, out_path: str, checkpoint: str, late_minutes: int = 10, cfg: MarketConfig = DEFAULT_CONFIG
) -> DataStreamWriter:
    """Messages, late messages, corrections and worst delay per region and day, kept current.

    Distinct messages go to a date-partitioned log (repeats removed by
    an anti-join); the days a batch touched are then recounted.
    """
    return feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _id: _late_batch(batch, log_path, out_path, late_minutes, cfg)
    )
