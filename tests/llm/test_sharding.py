"""Test shard assignment against a reference that splits one oversized bucket at a time."""

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, xxhash64

from heatrank.llm.queries import sharded_documents
from heatrank.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import list_parquet_files, collect_sorted_rows


def shard_sequentially(rows, max_bytes, prefix=""):
    if sum(size for _, size in rows) <= max_bytes or len(rows) == 1:
        return {hash_bits: f"h{prefix}" for hash_bits, _ in rows}
    shards = {}
    for child_prefix in (prefix + "0", prefix + "1"):
        shards |= shard_sequentially(
            [row for row in rows if row[0].startswith(child_prefix)],
            max_bytes,
            child_prefix,
        )
    return shards


def test_splits_only_oversized_buckets_at_any_depth(spark, tight_broadcasts):
    rng = random.Random(12)
    df = make_documents(spark, [(i, "x" * rng.randrange(300)) for i in range(3_000)])
    hash_bits = lpad(F.bin(xxhash64("doc_id", "row_bytes")), 64, "0")
    actual = collect_sorted_rows(
        assign_shards(df, 1_000).select(hash_bits, "row_bytes", "shard")
    )
    assert len(actual) == 3_000 and max(len(shard) for *_, shard in actual) > 12
    expected = shard_sequentially([row[:2] for row in actual], 1_000)
    assert {hash_bits: shard for hash_bits, _, shard in actual} == expected


def test_duplicate_and_oversized_rows_are_stored_intact_in_overflow_shards(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "again")] * 300,
        (9, EDGE_CASE_TEXTS[9]),
    ]
    df = with_conflicting_columns(make_documents(spark, rows), "hash", "bytes")
    stored_rows = collect_sorted_rows(
        write_shards(assign_shards(df, 5_000), str(tmp_path / "shards"))
    )
    assert [row[:-2] for row in stored_rows] == collect_sorted_rows(df)
    shard_bytes = Counter()
    row_counts = Counter(shard for *_, shard in stored_rows)
    for *_, size, shard in stored_rows:
        shard_bytes[shard] += size
    assert all(
        shard_bytes[shard] <= 5_000 or row_counts[shard] == 1 for shard in shard_bytes
    )
    assert len(list_parquet_files(tmp_path)) == len(shard_bytes) < 20


def test_empty_input_returns_no_rows(spark, tmp_path):
    sharded_df = assign_shards(make_documents(spark, []), 10)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []


def test_query_stores_all_documents(spark, sample_dir):
    stored_rows = collect_sorted_rows(
        sharded_documents(spark, sample_dir).select("doc_id")
    )
    assert stored_rows == sorted(read_sample_rows(sample_dir, "documents", "doc_id"))
