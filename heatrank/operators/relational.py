"""Filtering, projection, joins and deduplication."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence

from heatrank.operators.lookup import join_lookup

REPEAT_CHUNK_SIZE = 10_000


def select_rows(
    df: DataFrame,
    filters: Mapping[str, object] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the equality ``filters``, then select ``columns``.

    Null never matches. Filter columns need not be among the selected columns.
    """
    for name, value in (filters or {}).items():
        df = df.filter(col(name) == lit(value))
    return df.select(*columns) if columns else df


def keep_matching(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], per_match: bool = False
) -> DataFrame:
    """Return rows whose key is in ``lookup``: once each, or once per match if ``per_match``."""
    lookup_keys = lookup.select(*keys)
    if per_match:
        matched = join_lookup(df, lookup_keys, keys)
    else:
        matched = join_lookup(df, lookup_keys.distinct(), keys, "left_semi")
    return matched.select(*df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    For ``n`` below ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default, Spark
    also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def shuffle_for_reuse(df: DataFrame) -> DataFrame:
    """Shuffle a DataFrame of distinct rows so that two branches can reuse the exchange.

    Hashing on every column stops Spark from pruning different columns in each branch, which would
    prevent exchange reuse and compute the input twice.
    """
    return df.repartition(*df.columns)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, splitting large counts across tasks."""
    other_cols = [name for name in df.columns if name != count_col]
    remaining = explode(sequence(col(count_col), lit(1), lit(-REPEAT_CHUNK_SIZE)))
    chunks = df.select(*other_cols, remaining.alias(count_col)).repartition(
        *other_cols, count_col
    )
    copies = explode(sequence(lit(1), least(col(count_col), lit(REPEAT_CHUNK_SIZE))))
    return chunks.withColumn("_copy", copies).select(*other_cols)
