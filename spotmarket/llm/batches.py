"""Running Python over Arrow batches of a table of texts.

Texts run from a few bytes to megabytes, so batches are bounded by bytes as
well as by rows; a task then holds some two megabytes of text at a time
whatever the longest documents are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_BATCH = 2000
BYTES_PER_BATCH = 2 << 20


def bound_batches(spark: SparkSession) -> SparkSession:
    """Bound the Arrow batches that the session hands to Python."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
    return spark


def column(batch: pa.RecordBatch, name: str) -> list:
    """A column of the batch as Python values."""
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


def texts(batch: pa.RecordBatch, name: str) -> list[str]:
    """A text column of the batch, null read as the empty text."""
    return [text or "" for text in column(batch, name)]


def with_columns(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with the named columns put in place or appended."""
    columns = {field.name: batch.column(i) for i, field in enumerate(batch.schema)}
    columns.update(added)
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches that hold rows; a worker gives back what it no longer needs after the last one."""
    for batch in batches:
        if batch.num_rows:
            yield batch
    pa.default_memory_pool().release_unused()


def packed(rows: DataFrame, text: str) -> DataFrame:
    """The rows with a text column compressed, for shuffles that carry whole texts; :func:`unpacked` reads them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in flat(batches):
            plain = batch.column(batch.schema.get_field_index(text)).cast(pa.binary()).to_pylist()
            small = [None if content is None else len(content).to_bytes(8, "little") + codec.compress(content, asbytes=True) for content in plain]
            yield with_columns(batch, {text: pa.array(small, pa.binary())})

    return rows.mapInArrow(pack, rows.withColumn(text, F.col(text).cast("binary")).schema)


def unpacked(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Batches with a packed column as text again, cut where their texts pass the bound on bytes."""
    codec = pa.Codec("zstd")
    for batch in flat(batches):
        start, size, plain = 0, 0, []
        for i, content in enumerate(column(batch, text), 1):
            length = int.from_bytes(content[:8], "little") if content else 0
            plain.append(content and codec.decompress(content[8:], length, asbytes=True))
            size += length
            if size > BYTES_PER_BATCH or i == batch.num_rows:
                yield with_columns(batch.slice(start, i - start), {text: pa.array(plain, pa.binary()).cast(pa.string())})
                start, size, plain = i, 0, []


def filter_texts(docs: DataFrame, text: str, keep: Callable[[str], bool]) -> DataFrame:
    """The rows whose text passes the test, all columns as they are; a null text is tested as the empty one."""

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat(batches):
            yield batch.filter(pa.array([keep(content) for content in texts(batch, text)], pa.bool_()))

    return docs.mapInArrow(passed, docs.schema)
