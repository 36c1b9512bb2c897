"""N-gram count tables over dictionary-encoded 64-bit symbols."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from heatrank.llm.frames import iter_rows
from heatrank.llm.packed_counts import (
    COUNTS_SCHEMA,
    pack_counts,
    pack,
    unpack,
    unpack_counts,
)

NGRAMS_SCHEMA = f"{COUNTS_SCHEMA}, codes array<binary>"

# Number of groups per shard used to pre-aggregate partial counts before the single-task merge.
MERGE_GROUPS = 8

# Shards are processed in blocks, split at these pivot values, to keep temporary arrays small.
BLOCK_BOUNDS = np.arange(-7, 8) * 2**60


@dataclass(frozen=True)
class Ngrams:
    """Distinct n-grams in ascending order, encoded as in :class:`CodedTexts`, and their counts."""

    symbols: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(
        cls, symbols: np.ndarray, codes: np.ndarray
    ) -> tuple["Ngrams", np.ndarray]:
        """Count each distinct column of ``codes``; return the table and the column sort order."""
        is_used = np.zeros(len(symbols), bool)
        for row in codes:
            is_used[row] = True
        used_codes = np.flatnonzero(is_used)
        code_map = np.empty(len(symbols), np.int32)
        code_map[used_codes] = np.arange(len(used_codes))
        unique_codes, counts, sort_order = _sum_duplicate_columns(
            code_map[codes], len(used_codes)
        )
        return cls(symbols[used_codes], unique_codes, counts), sort_order

    @classmethod
    def merge(cls, tables: Sequence["Ngrams"]) -> "Ngrams":
        """Merge one or more tables, summing the counts of matching n-grams."""
        if len(tables) == 1:
            return tables[0]
        all_symbols = np.sort(np.concatenate([table.symbols for table in tables]))
        symbols = all_symbols[run_start_mask(all_symbols)]
        code_maps = [
            np.searchsorted(symbols, table.symbols).astype(np.int32) for table in tables
        ]
        merged = []
        for blocks in zip(*(table.blocks() for table in tables)):
            codes = np.hstack(
                [code_map[block.codes] for code_map, block in zip(code_maps, blocks)]
            )
            weights = np.concatenate([block.counts for block in blocks])
            merged.append(_sum_duplicate_columns(codes, len(symbols), weights)[:2])
        return cls(symbols, *map(np.hstack, zip(*merged)))

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> "Ngrams":
        """Deserialize a table from a row produced by :meth:`to_row`."""
        symbols, counts = unpack_counts(row["events"], row["counts"])
        codes = np.empty((len(row["codes"]), len(counts)), np.int32)
        for i, packed in enumerate(row["codes"]):
            codes[i] = (
                np.cumsum(unpack(packed)) % len(symbols) if i < 2 else unpack(packed)
            )
        return cls(symbols, codes, counts)

    def blocks(self) -> Iterator["Ngrams"]:
        """Split the table at :data:`BLOCK_BOUNDS`. N-grams with the same pivot share a block."""
        bounds = np.searchsorted(self.symbols, BLOCK_BOUNDS).astype(np.int32)
        for start, end in pairwise(
            [0, *np.searchsorted(self.codes[0], bounds), len(self.counts)]
        ):
            yield Ngrams(self.symbols, self.codes[:, start:end], self.counts[start:end])

    def to_row(self, shard: int) -> pa.RecordBatch:
        """Serialize the table as one row of :data:`NGRAMS_SCHEMA`.

        The two leading codes are delta-encoded because they mostly increase in small steps.
        """
        deltas = [
            pack(np.diff(row, prepend=0) % len(self.symbols)) for row in self.codes[:2]
        ]
        codes = pa.array([[*deltas, *map(pack, self.codes[2:])]])
        return pack_counts(shard, (self.symbols, self.counts)).append_column(
            "codes", codes
        )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_by_shard(partial_counts: DataFrame, num_shards: int) -> DataFrame:
    """Aggregate rows of :data:`NGRAMS_SCHEMA` into one row per shard."""
    salted = partial_counts.withColumn("group", spark_partition_id() % MERGE_GROUPS)
    pre_aggregated = _merge_within_partitions(salted.repartition("shard", "group"))
    return _merge_within_partitions(pre_aggregated.repartition(num_shards, "shard"))


def _sum_duplicate_columns(
    codes: np.ndarray, base: int, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct columns of ``codes``, their total weights, and the column sort order.

    All codes must be less than ``base``. Weights default to 1.
    """
    keys = np.zeros(codes.shape[1], np.int64)
    for row in codes:
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= base
        keys += row
    sort_order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[sort_order]))
    if weights is None:
        counts = np.diff(run_starts, append=len(keys))
    else:
        counts = np.add.reduceat(weights[sort_order], run_starts)
    return codes.take(sort_order[run_starts], 1), counts, sort_order


def _merge_within_partitions(counts: DataFrame) -> DataFrame:
    """Merge rows by shard within each partition, using about twice the result size in memory."""

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(iter_rows(batches), itemgetter("shard")):
            tables, num_unmerged = [], 0
            for row in rows:
                tables.append(Ngrams.from_row(row))
                num_unmerged += len(tables[-1].counts)
                if num_unmerged > len(tables[0].counts):
                    tables, num_unmerged = [Ngrams.merge(tables)], 0
            tables = [Ngrams.merge(tables)]
            yield tables.pop().to_row(shard)

    return counts.sortWithinPartitions("shard").mapInArrow(merge_shards, NGRAMS_SCHEMA)
