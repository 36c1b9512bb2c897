"""Splittable WARC reader that verifies every record boundary from the start of the file.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so each
task first emits every candidate record in its split along with the offset of its successor. Real
records form a chain from offset 0, which pointer jumping follows in a logarithmic number of joins.
Only records on that chain are read.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, sequence, struct
from pyspark.sql.pandas.types import from_arrow_schema

from heatrank.llm.frames import (
    rows_to_batches,
    iter_rows,
    unpack_row_struct,
    row_struct,
)
from heatrank.llm.warc_records import (
    GZIP_SUFFIX,
    RECORD_END,
    MalformedRecordError,
    open_archive,
    read_record,
)
from heatrank.operators.lookup import join_lookup
from heatrank.operators.relational import first_per_key, keep_matching
from heatrank.storage import materialize_compact, materialize_with_metric

SPLIT_BYTES = 8 * 2**20

# Magic bytes that start a record, and the margin needed around a split to detect them.
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
PLAIN_MAGIC = re.compile(rb"WARC/(?<=\r\n\r\nWARC/)")
MAGIC_MARGIN = 4

CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string()}
    | dict.fromkeys(["size", "offset", "successor", "exit"], pa.int64())
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, source: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``source``, returning one row per record.

    ``fields`` holds all header fields keyed by lowercase name, and ``payload`` is the content block
    without its HTTP headers. Records may be longer than ``split_bytes``. Empty files and
    directories produce no rows. A corrupt file fails the job with the offset of the bad record.
    """
    listing = spark.read.format("binaryFile").load(
        source, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = listing.select("_metadata.file_path", "length").toDF("path", "size")
    start = explode(sequence(lit(0), col("size") - 1, lit(split_bytes))).alias("offset")
    splits, (num_splits, max_offset) = materialize_with_metric(
        files.where(col("size") > 0).select("*", start),
        array(count(lit(1)), F.max("offset")),
    )

    def map_splits(df: DataFrame, read_split: Callable, schema: pa.Schema) -> DataFrame:
        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                end = min((row["offset"] // split_bytes + 1) * split_bytes, row["size"])
                yield from rows_to_batches(read_split(**row, end=end), schema)

        repartitioned = df.repartition(max(num_splits, 1), "path", "offset")
        return repartitioned.mapInArrow(read_partition, from_arrow_schema(schema))

    candidates = map_splits(splits, _scan_candidate_records, CANDIDATE_SCHEMA)
    file_starts = splits.where(col("offset") == 0)
    entries = _find_split_entry_offsets(
        file_starts, candidates, hops=(max_offset or 0) // split_bytes
    )
    return map_splits(
        entries.where(col("offset") < col("size")), _read_records, RECORD_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct containing the ``columns`` of the referenced record.

    The struct is null if a record has no reference or its target is missing from ``records``.
    """
    keyed = records.select(row_struct(), col("refers_to").alias("target"))
    candidates = records.select("record_id", struct(*columns)).toDF(
        "target", "original"
    )
    originals = first_per_key(
        keep_matching(candidates, keyed, ["target"]), ["target"], ["target"]
    )
    return unpack_row_struct(
        join_lookup(keyed, originals, ["target"], "left"), original=col("original")
    )


def _find_split_entry_offsets(
    file_starts: DataFrame, candidates: DataFrame, hops: int
) -> DataFrame:
    """Find where each file's record chain enters a split. Each pass doubles the jump length."""
    join_keys = ["path", "size", "offset"]

    def get_jump_targets(jumps: DataFrame) -> DataFrame:
        return jumps.select("path", "size", col("exit").alias("offset"))

    candidates = materialize_compact(candidates.select(*join_keys, "exit"))
    entries = get_jump_targets(candidates).unionByName(file_starts).distinct()
    jumps, reached = (
        candidates.join(entries.hint("merge"), join_keys, "semi"),
        file_starts,
    )
    for _ in range(hops.bit_length()):
        jumps = materialize_compact(jumps).hint("merge")
        next_offsets = get_jump_targets(jumps.join(reached, join_keys, "semi"))
        reached = materialize_compact(reached.unionByName(next_offsets))
        midpoints = jumps.select(
            "path", "size", col("offset").alias("origin"), col("exit").alias("offset")
        )
        jumps = midpoints.join(jumps, join_keys).select(
            "path", "size", col("origin").alias("offset"), "exit"
        )
    return reached


def _scan_candidate_records(
    path: str, size: int, offset: int, end: int
) -> Iterator[dict[str, Any]]:
    """Yield every parseable candidate in a split; ``exit`` is where its chain leaves the split."""
    is_gzip = path.endswith(GZIP_SUFFIX)
    successors = {}
    with open_archive(path) as stream:
        scan_start = stream.seek(max(0, offset - MAGIC_MARGIN))
        data = stream.read(end + MAGIC_MARGIN - scan_start)
        matches = (GZIP_MAGIC if is_gzip else PLAIN_MAGIC).finditer(data)
        for position in sorted({0, *(scan_start + match.start() for match in matches)}):
            if offset <= position < end:
                stream.seek(position)
                with suppress(MalformedRecordError):
                    read_record(stream, size, is_gzip, with_block=False)
                    successors[position] = stream.tell()
    exits = {}
    for position, successor in reversed(successors.items()):
        exits[position] = exits.get(successor, successor)
        yield dict(
            zip(
                CANDIDATE_SCHEMA.names,
                (path, size, position, successor, exits[position]),
            )
        )


def _read_records(
    path: str, size: int, offset: int, end: int
) -> Iterator[dict[str, Any]]:
    """Yield the records that start between a verified boundary and the end of its split."""
    with open_archive(path) as stream:
        stream.seek(offset)
        while (position := stream.tell()) < end:
            try:
                fields, block = read_record(stream, size, path.endswith(GZIP_SUFFIX))
            except MalformedRecordError as exc:
                raise MalformedRecordError(
                    f"{path} is damaged at byte {position}: {exc}"
                ) from exc
            is_http = fields.get("content-type", "").startswith("application/http")
            yield {
                "path": path,
                "offset": position,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "refers_to": fields.get("warc-refers-to"),
                "url": fields.get("warc-target-uri"),
                "fields": list(fields.items()),
                "payload": block.partition(RECORD_END)[2] if is_http else block,
            }
