"""Small hand-made bronze rows covering band edges, the spike threshold, rounding ties and gaps."""

from __future__ import annotations

from spotmarket.schemas import BRONZE_SCHEMA

# Made up for the tests: two regions over a month end, with a price of exactly 300,
# a negative price, one row missing price and one missing demand, and a half-cent tie.
GOLDEN_CSV = [
    ("NSW1", "2024/01/30 06:55:00", 6000.0, 50.0),
    ("NSW1", "2024/01/30 07:00:00", 7200.0, 100.0),
    ("NSW1", "2024/01/30 12:00:00", 8400.0, 300.0),
    ("NSW1", "2024/01/30 18:00:00", 9600.0, 500.0),
    ("NSW1", "2024/01/30 21:55:00", 7200.0, -20.0),
    ("NSW1", "2024/01/30 22:00:00", 6600.0, 70.0),
    ("NSW1", "2024/01/31 12:00:00", 8000.0, None),
    ("NSW1", "2024/01/31 12:05:00", None, 90.0),
    ("NSW1", "2024/02/01 00:00:00", 6000.0, 40.0),
    ("NSW1", "2024/02/01 12:00:00", 8400.0, 300.01),
    ("VIC1", "2024/01/30 12:00:00", 4800.0, 10.125),
    ("VIC1", "2024/01/31 12:00:00", 4800.0, 20.0),
]


def golden_bronze(spark):
    rows = [
        (region, ts, demand, price, "TRADE", region, f"file://golden/{region}.csv", "2024-02-15T00:00:00.000000", ts[:4] + ts[5:7])
        for region, ts, demand, price in GOLDEN_CSV
    ]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
