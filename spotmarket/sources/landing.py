"""Landing monthly region CSV files from fetch attempts into bronze rows.

The remote source is represented by its *fetch attempts*: one row per
HTTP request with its status, error and response body (see
:mod:`spotmarket.sources.remote` for the job that makes such rows).
Parsing is a Spark job over those rows: each body is split into lines,
exploded, and bound to the header by column name, so files whose
columns come in another order still land correctly.  Fields may be quoted,
then commas and line feeds inside them are text.  Lines that cannot
be loaded are kept aside with a reason instead of failing the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotmarket.functions.timeparse import try_parse_settlement, utc_iso_text
from spotmarket.schemas import BRONZE_COLUMNS

# CSV columns of a price-and-demand file, bound by header name.
CSV_TEXT_COLUMNS = ("REGION", "SETTLEMENTDATE", "PERIODTYPE")
CSV_COLUMNS = ("REGION", "SETTLEMENTDATE", "TOTALDEMAND", "RRP", "PERIODTYPE")

# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Spellings of a missing number.
MISSING_NUMBER = ("", "NA")

# One field: quoted with inner quotes doubled, or else all up to the next comma or line ending.
# A quote that doesn't open a whole quoted field is text like any other.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
# One record of a body, without its line ending.
RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"\z'

ATTEMPT_KEY = ["yyyymm", "region"]
QUARANTINE_SCHEMA = "fetch_id bigint, line_no bigint, line string, reason string"


def current_attempts(attempts: DataFrame) -> DataFrame:
    """The current file of each (month, region): its latest successful attempt.

    Latest ``requested_at`` wins, then the larger ``fetch_id``.  Runs as
    a partial aggregate of one small struct per file.
    """
    ok = attempts.where(F.col("status") == 200)
    best = ok.groupBy(*ATTEMPT_KEY).agg(F.max(F.struct("requested_at", "fetch_id")).alias("best"))
    return best.select(*ATTEMPT_KEY, F.col("best.fetch_id").alias("fetch_id"))


def fetch_status(attempts: DataFrame) -> DataFrame:
    """Per requested file: attempts, failures, the chosen attempt and the last outcome."""
    ok = F.col("status") == 200
    last = F.max(F.struct("requested_at", "fetch_id", "status", "error"))
    chosen = F.max(F.when(ok, F.struct("requested_at", "fetch_id")))
    agg = attempts.groupBy(*ATTEMPT_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("failed_attempts"),
        chosen.alias("chosen"),
        last.alias("last"),
    )
    return agg.select(
        "yyyymm",
        "region",
        "attempts",
        "failed_attempts",
        F.col("chosen.fetch_id").alias("chosen_fetch_id"),
        F.when(F.col("chosen").isNotNull(), "loaded").otherwise("skipped").alias("outcome"),
        F.col("last.status").alias("last_status"),
        F.col("last.error").alias("last_error"),
    )


def _field(fields: Column, name: str) -> Column:
    pos = F.col(f"_pos_{name}")
    return F.when(pos > 0, F.try_element_at(fields, pos))


def _records(body: Column) -> Column:
    """The body's records; only bodies with a quote need more than a split at line endings."""
    quoted = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), F.lit(1))
    return F.when(F.contains(body, F.lit('"')), quoted).otherwise(F.split(body, "\r?\n", -1))


def _fields(record: Column) -> Column:
    """The record's field texts, without the quotes around them."""

    def unquoted(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.rlike(QUOTED_PATTERN), inner).otherwise(field)

    # With a comma before the first field too, no match is empty.
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})"), F.lit(1))
    return F.when(F.contains(record, F.lit('"')), F.transform(found, unquoted)).otherwise(F.split(record, ",", -1))


def split_lines(attempts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per non-blank record of each successful body, which is a line unless quoted fields hold line feeds.

    Output columns: ``fetch_id``, ``line_no`` (1 = first record after the
    header), ``line`` (without its line ending), ``header_size``, the
    position of each CSV column and each ``extra`` one in the header
    (``_pos_<name>``, 0 when absent) and ``fields`` (array of field texts).
    A leading byte-order mark is dropped; LF and CRLF endings are both accepted.
    """
    names = (*CSV_COLUMNS, *extra)
    ok = attempts.where((F.col("status") == 200) & F.col("body").isNotNull())
    # Parsing is CPU-bound per body: spread the bodies over every core.  A
    # fixed partition count keeps adaptive execution from coalescing the
    # (small in bytes) bodies back into a single task.
    spark = attempts.sparkSession
    ok = ok.repartition(max(spark.sparkContext.defaultParallelism, 1) * 2, "fetch_id")
    # Split each body once, below the explode; the header is then a
    # column carried along, not re-derived for every line.
    split_body = ok.select(
        "fetch_id", _records(F.regexp_replace(F.col("body"), "^\ufeff", "")).alias("lines")
    ).select("fetch_id", "lines", _fields(F.element_at(F.col("lines"), 1)).alias("header"))
    # Where each CSV column sits in this body's header: found once per body, not per line.
    positions = [F.array_position(F.col("header"), F.lit(n)).cast("int").alias(f"_pos_{n}") for n in names]
    per_body = split_body.select("fetch_id", "lines", F.size("header").alias("header_size"), *positions)
    exploded = per_body.select(
        "fetch_id", "header_size", *[f"_pos_{n}" for n in names], F.posexplode("lines").alias("line_no", "line")
    )
    data = exploded.where((F.col("line_no") >= 1) & (F.col("line") != ""))
    return data.select(
        "fetch_id",
        F.col("line_no").cast("long").alias("line_no"),
        "line",
        "header_size",
        *[f"_pos_{n}" for n in names],
        _fields(F.col("line")).alias("fields"),
    )


def _number_ok(text: Column) -> Column:
    return text.isNull() | text.isin(list(MISSING_NUMBER)) | text.rlike(NUMBER_PATTERN)


def _number(text: Column) -> Column:
    return F.when(text.isin(list(MISSING_NUMBER)), F.lit(None)).otherwise(text).cast("double")


def classify_lines(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Bind fields by header name and give each line its first failing reason (or null).

    Binding and validation are two projections: the validators refer to
    the bound columns instead of repeating the header lookup.
    """
    fields = F.col("fields")
    bound = lines.select(
        "fetch_id",
        "line_no",
        "line",
        (F.size(fields) == F.col("header_size")).alias("_count_ok"),
        *[_field(fields, name).alias(f"_{name}") for name in (*CSV_COLUMNS, *extra)],
    )
    reason = (
        F.when(~F.col("_count_ok"), "field_count")
        .when(try_parse_settlement(F.col("_SETTLEMENTDATE")).isNull(), "bad_time")
        .when(~(_number_ok(F.col("_TOTALDEMAND")) & _number_ok(F.col("_RRP"))), "bad_number")
    )
    return bound.select(
        "fetch_id",
        "line_no",
        "line",
        reason.alias("reason"),
        *[F.when(F.col(f"_{n}") != "", F.col(f"_{n}")).alias(n) for n in ("REGION", "SETTLEMENTDATE")],
        F.col("_TOTALDEMAND").alias("_demand_text"),
        F.col("_RRP").alias("_price_text"),
        *[F.when(F.col(f"_{n}") != "", F.col(f"_{n}")).alias(n) for n in ("PERIODTYPE", *extra)],
    )


def parse_lines(classified: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid lines as typed CSV rows (text exactly as written, empty text as null)."""
    return classified.where(F.col("reason").isNull()).select(
        "fetch_id",
        "line_no",
        "REGION",
        "SETTLEMENTDATE",
        _number(F.col("_demand_text")).alias("TOTALDEMAND"),
        _number(F.col("_price_text")).alias("RRP"),
        "PERIODTYPE",
        *extra,
    )


def quarantine_lines(classified: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the first reason that applies."""
    return classified.where(F.col("reason").isNotNull()).select("fetch_id", "line_no", "line", "reason")


def landed_csv_parse(attempts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every valid data line of every successful body, typed and bound by header.

    ``extra`` names further text columns to keep, null in files without them.
    """
    return parse_lines(classify_lines(split_lines(attempts, extra), extra), extra)


def csv_quarantine(attempts: DataFrame) -> DataFrame:
    """Every non-blank invalid data line of every successful body, with its reason."""
    return quarantine_lines(classify_lines(split_lines(attempts)))


def bronze_rows(attempts: DataFrame, chosen: DataFrame, parsed: DataFrame) -> DataFrame:
    """Bronze rows of the chosen attempts' valid lines, tagged with their file lineage.

    ``chosen`` holds one (yyyymm, region, fetch_id) per file to land;
    ``region_id`` is the requested region and ``_ingested_at`` the
    attempt's request time as UTC text.
    """
    files = chosen.join(attempts.select("fetch_id", "url", "requested_at"), on="fetch_id").select(
        "fetch_id",
        F.col("region").alias("region_id"),
        F.col("url").alias("_source_url"),
        utc_iso_text(F.col("requested_at")).alias("_ingested_at"),
        F.col("yyyymm").alias("source_month"),
    )
    return parsed.join(files, on="fetch_id").select(*BRONZE_COLUMNS)


# Month and region encoded in a landed file's name: ..._{yyyyMM}_{region}.csv
FILE_NAME_PATTERN = r"_(\d{6})_([^_/]+)\.csv$"


def csv_files_as_attempts(spark, paths: str | list[str]) -> DataFrame:
    """Landed CSV files read whole, one row per file, shaped like successful fetch attempts.

    The file's month and region come from its name, its path is the
    source URL and its modification time the landing time, so the same
    header-bound parser and bronze tagging apply to stored files.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_modification_time").alias("requested_at"),
    )
    return files.select(
        F.xxhash64("url").alias("fetch_id"),
        "url",
        F.regexp_extract("url", FILE_NAME_PATTERN, 1).alias("yyyymm"),
        F.regexp_extract("url", FILE_NAME_PATTERN, 2).alias("region"),
        "requested_at",
        F.lit(200).cast("int").alias("status"),
        F.lit(None).cast("string").alias("error"),
        "body",
    )
