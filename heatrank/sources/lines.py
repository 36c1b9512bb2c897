"""Read text files into DataFrames of lines for the delimited and fixed-width parsers.

A source is a file, directory, glob or URL. Files ending in ``.gz`` are decompressed. Supported
encodings are UTF-8 (invalid bytes are replaced with U+FFFD) and ISO-8859-1.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, decode, make_valid_utf8

from heatrank.operators.numbering import number_presorted_rows
from heatrank.sources.remote import UTF8, fetch_lines, is_web_address
from heatrank.storage import materialize

ENCODINGS = (UTF8, "ISO-8859-1")


def read_lines(spark: SparkSession, source: str, encoding: str = UTF8) -> DataFrame:
    """Read a source into one row per line, with ``file_name`` and ``line`` columns.

    There is no shuffle, so lines are decompressed, parsed and filtered in the same task.
    """
    if is_web_address(source):
        return _download_lines(spark, source, encoding).drop("line_no")
    return spark.read.text(source, recursiveFileLookup=True).select(
        *_file_and_line_columns(encoding)
    )


def read_numbered_lines(
    spark: SparkSession, source: str, encoding: str = UTF8
) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a 1-based ``line_no`` within each file."""
    if is_web_address(source):
        return materialize(_download_lines(spark, source, encoding))
    raw_lines = spark.read.text(source, recursiveFileLookup=True)
    lines = raw_lines.select(
        *_file_and_line_columns(encoding), "_metadata.file_block_start"
    )
    numbered = number_presorted_rows(
        lines, ["file_name"], col("file_block_start"), "line_no"
    )
    return numbered.select("file_name", "line_no", "line")


def stream_lines(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``line`` rows from files as they arrive in a directory."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(source).select(*_file_and_line_columns(UTF8))


def _file_and_line_columns(encoding: str) -> list[Column]:
    raw = col("value")
    line = (
        make_valid_utf8(raw)
        if encoding == UTF8
        else decode(raw.cast("binary"), encoding)
    )
    return [col("_metadata.file_path").alias("file_name"), line.alias("line")]


def _download_lines(spark: SparkSession, url: str, encoding: str) -> DataFrame:
    manifest = spark.createDataFrame(pa.table({"file_id": [0], "url": [url]}))
    lines = fetch_lines(manifest, strict=True, encoding=encoding)
    return lines.select(col("url").alias("file_name"), "line_no", "line")
