"""Fetching the monthly region files of a manifest, in parallel on the executors.

Each manifest row (yyyymm, region, url) becomes one fetch attempt row:
the HTTP status and body on a response, or a null status and the client
error when no response arrived.  A failed file never fails the job; it
is simply an attempt without status 200, which landing skips and the
fetch log reports.  The attempt rows have the same columns as a stored
fetch log, so landing works the same on fresh and recorded fetches.

Fetching is per-row I/O, so it runs in ``mapInPandas`` over a manifest
spread across tasks; everything after it is ordinary DataFrame work.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTEMPT_SCHEMA = (
    "fetch_id bigint, url string, yyyymm string, region string, requested_at timestamp, "
    "status int, error string, body string"
)

# A fetcher takes (url, timeout seconds) and returns (status or None, error or None, body or None).
Fetcher = Callable[[str, float], tuple]


def http_fetch(url: str, timeout: float) -> tuple:
    """Fetch one URL with the standard library (http, https and file URLs)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return int(status), None, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp is not None else None
        return int(err.code), None, body
    except Exception as err:  # any client failure becomes an attempt without a response
        return None, f"{type(err).__name__}: {err}", None


def _fetch_batches(batches: Iterator[pd.DataFrame], fetcher: Fetcher, timeout: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for rec in batch.itertuples(index=False):
            requested = dt.datetime.now(dt.timezone.utc)
            status, error, body = fetcher(rec.url, timeout)
            rows.append((rec.fetch_id, rec.url, rec.yyyymm, rec.region, requested, status, error, body))
        yield pd.DataFrame(
            rows, columns=["fetch_id", "url", "yyyymm", "region", "requested_at", "status", "error", "body"]
        ).astype({"status": "Int32"})


def fetch_manifest(
    manifest: DataFrame, timeout: float = 30.0, fetcher: Fetcher = http_fetch, first_fetch_id: int = 0
) -> DataFrame:
    """Fetch every file of a manifest once; one attempt row per file.

    ``fetch_id`` numbers the attempts from ``first_fetch_id``.  The
    manifest is spread over the cluster's cores so that files download
    in parallel; there is no retry, a failed file is just recorded.
    """
    spark = manifest.sparkSession
    numbered = manifest.select(
        (F.monotonically_increasing_id() + F.lit(first_fetch_id)).alias("fetch_id"), "url", "yyyymm", "region"
    )
    spread = numbered.repartition(max(spark.sparkContext.defaultParallelism, 1), "fetch_id")
    return spread.mapInPandas(lambda it: _fetch_batches(it, fetcher, timeout), ATTEMPT_SCHEMA)
