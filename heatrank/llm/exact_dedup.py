"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each pass splits unresolved groups by the next bytes of text,
until a group has a single document or its text is exhausted. Bytes are compared directly, so there
is no risk of hash collisions. The digit width grows with each pass: most documents are resolved by
the first short digit, and even very long duplicates need only a few passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    substring,
    when,
)

from heatrank.llm.frames import ROW_COLUMN, unpack_row_struct, row_struct
from heatrank.operators.lookup import join_lookup
from heatrank.operators.relational import union_all
from heatrank.storage import materialize_with_size

FIRST_DIGIT_BYTES = 256
DIGIT_GROWTH_FACTOR = 8
MAX_DIGIT_BYTES = 2**22


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, treating null as empty."""
    # The pattern skips single spaces, so most of the text is not rewritten.
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s++|(?<! ))", " ")


def mark_exact_duplicates(
    documents_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
) -> DataFrame:
    """Mark exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Documents are duplicates if their full texts match after :func:`collapse_whitespace`, so null
    and empty texts form one group. Exactly one row per group is kept: the one with the smallest
    ID (nulls last), with ties broken arbitrarily. Empty input returns no rows.
    """
    grouped_df = _assign_radix_groups(
        documents_df, id_column, text_column, first_digit_bytes
    )
    return unpack_row_struct(
        grouped_df, **{name: col(name) for name in ("keep_id", "group_size", "kept")}
    )


def drop_exact_duplicates(
    documents_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with their original columns."""
    return unpack_row_struct(
        _assign_radix_groups(
            documents_df, id_column, text_column, FIRST_DIGIT_BYTES
        ).filter("kept")
    )


def _assign_radix_groups(
    documents_df: DataFrame, id_column: str, text_column: str, width: int
) -> DataFrame:
    if width < 1:
        raise ValueError("a digit must have at least one byte")
    doc_id = col(ROW_COLUMN).getField(id_column)
    text = col(ROW_COLUMN).getField(text_column)
    unresolved_df = documents_df.select(
        row_struct(),
        lit(0).cast("bigint").alias("group"),
        lit(None).cast("bigint").alias("serial"),
    )
    resolved_dfs, offset, remaining = [], 0, True
    while remaining:
        split_df = _split_groups_by_digit(
            unresolved_df.withColumn(
                "digit", _extract_radix_digit(text, offset, width)
            ),
            doc_id,
        )
        # Only rows unresolved after the first pass are materialized and get a tie-breaking serial.
        is_exhausted = (octet_length("digit") < width) & col("serial").isNotNull()
        is_resolved = col("branch").isNull() | is_exhausted
        resolved_dfs.append(
            split_df.filter(is_resolved).select(
                ROW_COLUMN,
                coalesce("keep_id", doc_id).alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                coalesce(col("serial") == col("keeper"), lit(True)).alias("kept"),
            )
        )
        unresolved_df, remaining = materialize_with_size(
            split_df.filter(~is_resolved).select(
                ROW_COLUMN,
                col("branch").alias("group"),
                monotonically_increasing_id().alias("serial"),
            )
        )
        offset = offset + width
        width = min(width * DIGIT_GROWTH_FACTOR, MAX_DIGIT_BYTES)
    return union_all(resolved_dfs)


def _split_groups_by_digit(df: DataFrame, doc_id: Column) -> DataFrame:
    """Assign a new ``branch`` ID to rows that share a group and digit; unique rows get null.

    Branches are counted with map-side aggregation and joined back as a lookup, which avoids the
    skew of sending a large duplicate group to a single task.
    """
    branches_df = df.groupBy("group", "digit").agg(
        count(lit(1)).alias("group_size"),
        F.min(doc_id).alias("keep_id"),
        coalesce(min_by("serial", doc_id), F.min("serial")).alias("keeper"),
    )
    shared_branches_df = branches_df.filter(col("group_size") > 1)
    lookup_df = shared_branches_df.withColumn("branch", monotonically_increasing_id())
    return join_lookup(df, lookup_df, ["group", "digit"], "left")


def _extract_radix_digit(text: Column, offset: int, width: int) -> Column:
    """Extract ``width`` bytes of whitespace-collapsed text, processing only a prefix if possible."""

    def extract_digit(source: Column) -> Column:
        return substring(collapse_whitespace(source).cast("binary"), offset + 1, width)

    prefix_digit = extract_digit(
        substring(text, 1, min(2 * (offset + width), 2**31 - 1))
    )
    return when(octet_length(prefix_digit) == width, prefix_digit).otherwise(
        extract_digit(text)
    )
