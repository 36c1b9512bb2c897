"""Size-bounded sharding with extendible hashing.

A shard is the set of rows that share a hash prefix. Starting from a single shard, only shards over
the size limit are split on the next bit, so as a corpus grows, shards that still fit keep their
name and their rows. Each pass aggregates sizes by the next ten hash bits and resolves that many
directory levels at once. The directory is itself a DataFrame, so it can grow to any size.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    nullifzero,
    overlay,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from heatrank.functions.columns import quoted_col, row_bytes
from heatrank.llm.frames import unpack_row_struct, row_struct
from heatrank.operators.lookup import Lookup
from heatrank.operators.numbering import number_presorted_rows
from heatrank.storage import materialize_compact

HASH_BITS = 60
BITS_PER_PASS = 10


def assign_shards(
    df: DataFrame, limit_bytes: int, key_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` (``h`` plus its hash prefix) and uncompressed ``row_bytes``.

    No shard exceeds ``limit_bytes``, except that an oversized row gets its own shard. The hash
    covers the key, which may be null or duplicated, and the row size. Rows that match on both
    cannot be split by hash; if they exceed the limit, they go to overflow shards ``h...-1``,
    ``h...-2`` and so on. A null value counts only as the fixed size of its column. Empty input
    returns no rows.
    """
    if limit_bytes < 1:
        raise ValueError("the limit must be positive")
    size = row_bytes(df)
    row_hash = shiftrightunsigned(
        xxhash64(quoted_col(key_column), size), 64 - HASH_BITS
    )
    hashed = df.select(row_struct(), row_hash.alias("hash"), size.alias("bytes"))
    lookups, has_overflow = _build_prefix_lookups(
        hashed.select("hash", "bytes"), limit_bytes
    )

    assigned = hashed.withColumn("found", lit(None))
    for depth, lookup in lookups.items():
        joined = lookup.join(
            assigned.withColumn("cell", _hash_prefix(depth)), ["cell"], "left"
        )
        assigned = joined.withColumn("found", coalesce("found", "bucket")).drop(
            "cell", "bucket"
        )
    assigned = assigned.withColumn("shard", col("found.name"))
    if has_overflow:
        is_overfull = col("found.is_overfull")
        overflow_df = _split_overflow_buckets(assigned.filter(is_overfull), limit_bytes)
        assigned = assigned.filter(~is_overfull).unionByName(overflow_df)
    return unpack_row_struct(assigned, shard=col("shard"), row_bytes=col("bytes"))


def write_shards(df: DataFrame, output_dir: str) -> DataFrame:
    """Write one Parquet file per ``shard`` to a new directory and return the written rows."""
    df.repartition("shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def _build_prefix_lookups(
    sizes: DataFrame, limit_bytes: int
) -> tuple[dict[int, Lookup], bool]:
    """Return a prefix-to-``bucket`` lookup per depth, and whether any bucket overflows.

    Each lookup covers only the prefixes left unresolved at the previous depth.
    """
    lookups, has_overflow = {}, False
    for depth in range(BITS_PER_PASS, HASH_BITS + 1, BITS_PER_PASS):
        sizes = materialize_compact(sizes).withColumn("cell", _hash_prefix(depth))
        metrics = Observation()
        lookups[depth] = Lookup(
            _split_oversized(sizes, depth, limit_bytes).observe(
                metrics,
                count_if(col("bucket").isNull()).alias("open"),
                count_if("bucket.is_overfull").alias("overfull"),
            )
        )
        has_overflow |= metrics.get["overfull"] > 0
        if not metrics.get["open"]:
            break
        unresolved = lookups[depth].join(sizes, ["cell"]).filter(col("bucket").isNull())
        sizes = unresolved.select("hash", "bytes")
    return lookups, has_overflow


def _split_oversized(sizes: DataFrame, depth: int, limit_bytes: int) -> DataFrame:
    """Map each ``depth``-bit cell to its shortest prefix that fits or cannot be split, if any."""
    cells = sizes.groupBy("cell").agg(
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    prefixes = cells.withColumn("unused", explode(sequence(lit(0), lit(BITS_PER_PASS))))
    # A sentinel 1 bit preserves the prefix's leading zeros and is then replaced with "h".
    digits = F.bin(expr(f"shiftright(cell + {2**depth}, unused)"))
    prefixes = prefixes.withColumn("name", overlay(digits, lit("h"), 1))
    window = Window.partitionBy("name")
    is_overfull = (F.sum("bytes").over(window) > limit_bytes).alias("is_overfull")
    is_one_hash = (F.min("low").over(window) == F.max("high").over(window)).alias(
        "is_one_hash"
    )
    flagged = prefixes.select(
        "cell", struct("name", is_overfull).alias("bucket"), is_one_hash
    )
    is_final = ~col("bucket.is_overfull") | col("is_one_hash")
    return flagged.groupBy("cell").agg(
        F.min(when(is_final, col("bucket"))).alias("bucket")
    )


def _split_overflow_buckets(df: DataFrame, limit_bytes: int) -> DataFrame:
    """Split overfull buckets into overflow shards without moving a whole bucket to one task.

    All rows in such a bucket have the same size.
    """
    numbered = number_presorted_rows(
        df.sortWithinPartitions("shard"), ["shard"], spark_partition_id(), "number"
    )
    overflow_id = nullifzero(
        expr(f"(number - 1) div greatest({limit_bytes} div bytes, 1)")
    )
    return numbered.withColumn("shard", concat_ws("-", "shard", overflow_id)).drop(
        "number"
    )


def _hash_prefix(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth)
