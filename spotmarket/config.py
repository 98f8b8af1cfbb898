"""Market constants, kept in one frozen settings object.

Every job takes a :class:`MarketConfig`; the defaults describe the
wholesale market this library was written for (five-minute settlement,
peak hours 07:00-21:59 market time, a 300 AUD/MWh spike threshold).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The five accepted market region codes, in the order the market lists them.
MARKET_REGIONS: tuple[str, ...] = ("NSW1", "VIC1", "QLD1", "SA1", "TAS1")

# Rows of the region dimension: region_id, region_name, interconnect_zone, market.
REGION_DIMENSION_ROWS: tuple[tuple[str, str, str, str], ...] = (
    ("NSW1", "New South Wales", "East Coast", "NEM"),
    ("VIC1", "Victoria", "East Coast", "NEM"),
    ("QLD1", "Queensland", "East Coast", "NEM"),
    ("SA1", "South Australia", "East Coast", "NEM"),
    ("TAS1", "Tasmania", "East Coast", "NEM"),
)

# Accepted time-of-use band labels.
TIME_OF_USE_BANDS: tuple[str, ...] = ("peak", "off_peak")


@dataclass(frozen=True)
class MarketConfig:
    """Parameters shared by the silver, fact and analysis jobs."""

    regions: tuple[str, ...] = MARKET_REGIONS
    peak_first_hour: int = 7
    peak_last_hour: int = 21
    spike_threshold: float = 300.0
    interval_minutes: int = 5
    # Market time is a fixed UTC offset all year.
    market_utc_offset_hours: int = 10
    default_lookback_days: int = 60
    refresh_lookback_days: int = 2
    # Source file naming: {base_url}/PRICE_AND_DEMAND_{yyyymm}_{region}.csv
    file_name_pattern: str = "PRICE_AND_DEMAND_{yyyymm}_{region}.csv"
    bands: tuple[str, ...] = field(default=TIME_OF_USE_BANDS)


DEFAULT_CONFIG = MarketConfig()
