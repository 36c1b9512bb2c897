"""DataFrame and Arrow helpers for passing input rows through an operator."""

from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

ROW_COLUMN = "row"
SLICE_BYTES = 2**21


def valid_utf8_or_empty(text: Column) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_struct() -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias(ROW_COLUMN)


def unpack_row_struct(df: DataFrame, **added: Column) -> DataFrame:
    """Select the columns packed by :func:`row_struct`, followed by the ``added`` columns."""
    names = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in added
    ]
    return df.select(
        *(col(ROW_COLUMN).getField(name).alias(name) for name in names),
        *(column.alias(name) for name, column in added.items()),
    )


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a join key from the ID and a content hash, so null or duplicate IDs still work."""
    return struct(doc_id.alias("id"), xxhash64(text).alias("content"))


def iter_slices(
    values: pa.Array | pa.RecordBatch, target_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices of an Arrow array or batch, averaging about ``target_bytes`` each.

    Spark reuses Python workers, whose allocators retain freed memory. That memory is released
    before and after iteration so that one stage's peak usage does not carry over into the next.
    """
    _release_freed_memory()
    rows_per_slice = max(1, len(values) * target_bytes // max(values.nbytes, 1))
    for start in range(0, len(values), rows_per_slice):
        yield values.slice(start, rows_per_slice)
    _release_freed_memory()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows from Arrow batches as Python dicts, converting one slice at a time."""
    for batch in batches:
        for chunk in iter_slices(batch):
            yield from chunk.to_pylist()


def rows_to_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow record batches of bounded size."""
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += sum(
            len(value) if isinstance(value, str | bytes) else 8
            for value in row.values()
        )
        if estimated_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, estimated_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def cleanup_shuffles(df: DataFrame) -> None:
    """Delete the shuffle files of a collected or checkpointed DataFrame that is no longer needed.

    Spark would otherwise keep these files until a later garbage collection.
    """
    rdd = df.rdd
    # Spark only cleans up resolved dependencies, and toDebugString() resolves the full lineage.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies()


def _release_freed_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
