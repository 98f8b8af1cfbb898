"""Zone-free settlement time handling.

Settlement timestamps are market wall-clock time with no zone, so they
are parsed to ``TIMESTAMP_NTZ``; every derived field (day, month, hour)
is read from that value and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotmarket.config import DEFAULT_CONFIG, MarketConfig

# Settlement text as landed: yyyy/MM/dd HH:mm:ss, fields padded or not.
SETTLEMENT_PATTERN = "yyyy/M/d H:m:s"


def parse_settlement(text: Column) -> Column:
    """Parse settlement text to a zone-free timestamp.

    Null stays null.  Text that is not a real time is an error: Spark's
    ANSI parser raises, and the explicit guard raises too when a session
    runs with ANSI mode off.
    """
    parsed = F.to_timestamp_ntz(text, F.lit(SETTLEMENT_PATTERN))
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not a settlement time: "), text)),
    ).otherwise(parsed)


def try_parse_settlement(text: Column) -> Column:
    """Parse settlement text, giving null for text that is not a real time.

    Used where bad text must be counted or quarantined rather than fail
    the job.  The text must have the digit-group shape ``y/M/d H:m:s``;
    the lenient parse then rejects impossible dates and times.
    """
    shaped = text.rlike(r"^\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$")
    valid = shaped & F.try_to_timestamp(text, F.lit(SETTLEMENT_PATTERN)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(SETTLEMENT_PATTERN)))


def settlement_day(ts: Column) -> Column:
    """Calendar day of a settlement timestamp; 00:00 starts the new day."""
    return ts.cast("date")


def settlement_month(ts: Column) -> Column:
    """First day of the settlement timestamp's month."""
    return F.trunc(ts.cast("date"), "month")


def hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of a zone-free timestamp, as a long."""
    return F.hour(ts).cast("long")


def time_of_use_band(hour: Column, cfg: MarketConfig = DEFAULT_CONFIG) -> Column:
    """'peak' for hours in the peak window on every day, else 'off_peak' (also for null)."""
    return F.when(hour.between(cfg.peak_first_hour, cfg.peak_last_hour), F.lit("peak")).otherwise(
        F.lit("off_peak")
    )


def epoch_ntz() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def utc_wall_clock(instant: Column) -> Column:
    """An absolute instant (``TIMESTAMP``) as its UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch_ntz())


def utc_iso_text(instant: Column) -> Column:
    """An absolute instant as UTC text ``yyyy-MM-ddTHH:mm:ss.ffffff``.

    Built from zone-free fields so that the session time zone never
    shifts it.
    """
    wall = utc_wall_clock(instant)
    micros = F.pmod(F.unix_micros(instant), F.lit(1_000_000))
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%06d",
        F.year(wall),
        F.month(wall),
        F.dayofmonth(wall),
        F.hour(wall),
        F.minute(wall),
        F.second(wall),
        micros,
    )


def market_to_utc_instant(ts: Column, cfg: MarketConfig = DEFAULT_CONFIG) -> Column:
    """Market wall-clock time (UTC+offset, no zone) as microseconds since the epoch (UTC)."""
    utc_wall = F.timestamp_add("HOUR", F.lit(-cfg.market_utc_offset_hours), ts)
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), utc_wall)


def lateness_micros(published_at: Column, settlement_ts: Column, cfg: MarketConfig = DEFAULT_CONFIG) -> Column:
    """Publication time minus the UTC instant of the market interval end, in microseconds."""
    return F.unix_micros(published_at) - market_to_utc_instant(settlement_ts, cfg)


def ingested_instant(text: Column) -> Column:
    """ISO-8601 landing time text as a zone-free timestamp for ordering."""
    return F.to_timestamp_ntz(text)
