"""Schema and fixed-width layout inference, based on a full scan rather than a sample."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    get,
    inline,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
)

from heatrank.functions.parsing import empty_to_null, plain_decimal, plain_integer
from heatrank.operators.lookup import join_lookup
from heatrank.operators.series import group_runs
from heatrank.sources.delimited import headers, split_under_header
from heatrank.sources.fields import CONVERTER_OF_TYPE, Field, accepted


def column_types(
    lines: DataFrame, delimiter: str = ",", quoted: bool = True
) -> DataFrame:
    """Infer the narrowest type (``bigint``, ``double`` or ``string``) for each header name.

    ``filled`` counts the non-empty values, and ``non_numeric`` counts those that are not numbers.
    """
    cells = _explode_fields(lines, delimiter, quoted).withColumn(
        "column_name", col("column.name")
    )
    return _narrowest_types(cells, "column_name").drop("position")


def scan_with_header(
    lines: DataFrame, delimiter: str = ",", quoted: bool = True
) -> DataFrame:
    """Parse well-formed delimited lines into columns with inferred types, in header order.

    Any header is accepted. Duplicate names (case-insensitive) get the first available suffix,
    starting at ``_2``, and empty names become ``unnamed``.
    """
    inferred = _narrowest_types(
        _explode_fields(lines, delimiter, quoted), "column"
    ).collect()
    inferred.sort(key=lambda row: (row.position, row.column))
    columns = []
    for row, name in zip(
        inferred, _make_names_unique([row.column.name for row in inferred]), strict=True
    ):
        header_entry = struct(
            *(lit(value).alias(key) for key, value in row.column.asDict().items())
        )
        index = (array_position("_header", header_entry) - 1).cast("int")
        raw_value = empty_to_null(get("_fields", index))
        columns.append(CONVERTER_OF_TYPE[row.inferred_type](raw_value).alias(name))
    return accepted(
        split_under_header(lines, delimiter, quoted, _header_with_occurrences)
    ).select(*columns)


def _header_with_occurrences(header: Column) -> Column:
    """Pair each header name with its zero-based occurrence index."""

    def with_occurrence(name: Column, index: Column) -> Column:
        occurrence = size(
            F.filter(F.slice(header, 1, index), lambda other: other == name)
        )
        return struct(name.alias("name"), occurrence.alias("repeats"))

    return transform(header, with_occurrence)


def _make_names_unique(names: Sequence[str]) -> Iterator[str]:
    reserved = {name.lower() for name in names}
    used = set()
    for name in names:
        unique_name = base_name = name or "unnamed"
        if base_name.lower() in used:
            candidates = (f"{base_name}_{suffix}" for suffix in count(2))
            unique_name = next(
                c for c in candidates if c.lower() not in reserved | used
            )
        used.add(unique_name.lower())
        yield unique_name


def _explode_fields(lines: DataFrame, delimiter: str, quoted: bool) -> DataFrame:
    """Return a (``column``, ``text``) row per field, plus each header entry with its ``position``."""
    parsed = accepted(
        split_under_header(lines, delimiter, quoted, _header_with_occurrences)
    )
    cells = parsed.select(inline(arrays_zip("_header", "_fields"))).select(
        col("_header").alias("column"), empty_to_null(col("_fields")).alias("text")
    )
    entries = posexplode(_header_with_occurrences(col("_header"))).alias(
        "position", "column"
    )
    header_positions = headers(lines, delimiter, quoted).select(entries)
    return cells.unionByName(header_positions, allowMissingColumns=True)


def _narrowest_types(cells: DataFrame, key: str) -> DataFrame:
    counts = cells.groupBy(key).agg(
        F.count("text").alias("filled"),
        F.count(plain_decimal(col("text"))).alias("decimals"),
        F.count(plain_integer(col("text"))).alias("integers"),
        F.min("position").alias("position"),
    )
    non_numeric = col("filled") - col("decimals")
    inferred = (
        when((col("filled") == 0) | (non_numeric > 0), "string")
        .when(col("integers") == col("filled"), "bigint")
        .otherwise("double")
    )
    return counts.select(
        key,
        inferred.alias("inferred_type"),
        "filled",
        non_numeric.alias("non_numeric"),
        "position",
    )


def detect_field_spans(lines: DataFrame) -> DataFrame:
    """Detect each file's field spans as runs of positions that are non-blank in at least one line.

    Lines are first aggregated by their blank/non-blank mask, since many lines share the same one.
    """
    mask = regexp_replace("line", "[^ \t]", "#").alias("pattern")
    mask_counts = lines.groupBy("file_name", mask).count()
    non_blank_positions = (
        mask_counts.select(
            "file_name", posexplode(split("pattern", "")).alias("offset", "mark")
        )
        .filter(col("mark") == "#")
        .select("file_name", (col("offset") + 1).alias("position"))
        .distinct()
    )
    field_number = row_number().over(
        Window.partitionBy("file_name").orderBy("start_pos")
    )
    spans = (
        group_runs(non_blank_positions, ["file_name"], col("position"))
        .agg(F.min("position").alias("start_pos"), F.max("position").alias("end_pos"))
        .select("file_name", field_number.alias("field_no"), "start_pos", "end_pos")
    )
    field_mask = col("pattern").substr(
        col("start_pos"), col("end_pos") - col("start_pos") + 1
    )
    populated = join_lookup(mask_counts, spans, ["file_name"]).filter(
        field_mask.contains("#")
    )
    return populated.groupBy(*spans.columns).agg(F.sum("count").alias("filled_lines"))


def infer_spans(lines: DataFrame, fields: Sequence[Field]) -> list[Field]:
    """Infer spans from files that share a layout and assign them to ``fields`` from left to right.

    Raise ``ValueError`` if the span and field counts differ, for example when a column is always
    blank, because values would otherwise be mapped to the wrong columns.
    """
    detected = detect_field_spans(lines.withColumn("file_name", lit("all")))
    spans = sorted((row.start_pos, row.end_pos) for row in detected.collect())
    if len(spans) != len(fields):
        raise ValueError(
            f"{len(fields)} fields are named, but the spans found are {spans}"
        )
    return [
        replace(field, span=span) for field, span in zip(fields, spans, strict=True)
    ]
