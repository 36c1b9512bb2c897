"""Row numbering that scales to large or skewed keys.

``row_number`` processes all rows of a key in one task. Here each block of rows is numbered within
its partition, then offset by the row counts of the key's preceding blocks. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from heatrank.operators.lookup import join_lookup
from heatrank.storage import materialize


def number_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``order_col``."""
    sorted_df = df.repartitionByRange(*keys, order_col).sortWithinPartitions(
        *keys, order_col
    )
    return number_presorted_rows(sorted_df, keys, spark_partition_id(), output_col)


def number_presorted_rows(
    df: DataFrame, keys: Sequence[str], block_id: Column, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``block_id`` and then by existing row order.

    Rows with the same key and block must be contiguous within a single partition.
    """
    indexed_df = materialize(
        df.withColumns({"_block": block_id, "_serial": monotonically_increasing_id()})
    )
    block_stats = indexed_df.groupBy(*keys, "_block").agg(
        count(lit(1)).alias("_rows"), F.max("_serial").alias("_last")
    )
    last_row_number = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = block_stats.select(
        *keys, "_block", (last_row_number - col("_last")).alias("_shift")
    )
    row_number = col("_serial") + col("_shift")
    return join_lookup(indexed_df, offsets, [*keys, "_block"]).select(
        *df.columns, row_number.alias(output_col)
    )
