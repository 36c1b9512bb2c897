"""Bulk-synchronous best-fit bin packing of pieces into fixed-capacity sequences.

Each iteration range-sorts the pending pieces together with the gaps (the remaining capacity of open
sequences) by descending size. In that order, the gaps form a stack whose top is a piece's best fit:
the smallest gap that can hold it. Pieces competing for a gap are assigned by rank, with the rest
taking the next gaps down. The stack is never materialized. Prefix sums over the sorted partitions
give the stack level of every gap and piece, and a shuffle by level co-locates each piece with its
gap. Pieces that exceed the total free capacity open new sequences. The gaps are then updated for
the next iteration.

A few iterations match the packing quality of sequential best-fit decreasing.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from heatrank.functions.columns import quoted_col
from heatrank.llm.frames import unpack_row_struct, row_struct
from heatrank.operators.relational import union_all
from heatrank.storage import materialize_compact

RUN_KEY = ["part", "size", "is_gap"]


@dataclass
class SizeRun:
    """A run of consecutive pieces or gaps of equal size within one sorted range partition.

    The number of runs is at most twice the capacity plus the partition count, for any input size.
    """

    part: int
    size: int
    is_gap: bool
    first: int
    rows: int
    # Stack depth at the start of the run, and the first serial of the run where it was last empty.
    depth: int = 0
    since: int = 0
    # Stack levels pushed per gap. Only levels above ``floor`` are matched to pieces.
    slots: int = 0
    floor: int = 0
    # In rank order, ``opening`` pieces go to new sequences, ``matched`` pieces go to gaps, and the
    # rest stay pending.
    opening: int = 0
    matched: int = 0
    # The last sequence opened before this run, and how many of the run's pieces still fit in it.
    latest: int = 0
    spare: int = 0

    @property
    def has_waiting_pieces(self) -> bool:
        """Whether any of the run's pieces are deferred to the next iteration."""
        return not self.is_gap and self.opening + self.matched < self.rows


def pack_best_fit(
    pieces: DataFrame, capacity: int, length_column: str = "length"
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to every row, both zero-based and without gaps.

    Duplicate rows are packed independently, and rows of equal length are assigned in input order.
    Both columns are null if the length is null, less than 1 or greater than ``capacity``. Empty
    input returns no rows.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    size = quoted_col(length_column).cast("bigint").alias("size")
    with_ids = pieces.select(
        row_struct(), monotonically_increasing_id().alias("id"), size
    )
    rows = materialize_compact(with_ids)
    assignments = _assign_sequences(
        rows.filter(col("size").between(1, capacity)), capacity
    )
    end_offset = F.sum("size").over(
        Window.partitionBy("sequence").orderBy(desc("size"), "id")
    )
    offsets = assignments.select(
        "id", "sequence", (end_offset - col("size")).alias("offset")
    )
    joined = rows.join(offsets.hint("shuffle_hash"), "id", "left")
    return unpack_row_struct(joined, sequence_id=col("sequence"), offset=col("offset"))


def _assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece to a sequence, returning its ``id``, ``size`` and ``sequence``."""
    spark = pieces.sparkSession
    state = pieces.select("id", "size", lit(False).alias("is_gap"))
    results, num_sequences = [], 0
    while True:
        sorted_state, runs = _range_sort(state)
        if not runs:
            return sorted_state.select("id", "size", col("id").alias("sequence"))
        next_num_sequences = _open_sequences(runs, capacity, num_sequences)
        _compute_stack_levels(runs)
        run_stats = spark.createDataFrame(
            pa.Table.from_pylist([vars(run) for run in runs])
        )
        rank = col("serial") - col("first")
        ranked = sorted_state.join(broadcast(run_stats), RUN_KEY).withColumn(
            "rank", rank
        )
        gaps = ranked.filter("is_gap")
        pending = ranked.filter(~col("is_gap"))
        assignments = _assign_to_new_sequences(pending, capacity).unionByName(
            _assign_to_gaps(pending, gaps)
        )
        unassigned_sizes = [run.size for run in runs if run.has_waiting_pieces]
        if not unassigned_sizes:
            return union_all([*results, assignments])

        results.append(materialize_compact(assignments))
        new_gaps = spark.range(num_sequences, next_num_sequences).withColumn(
            "size", lit(capacity)
        )
        updated_gaps = _update_gaps(
            gaps.select("id", "size").unionByName(new_gaps), results[-1]
        )
        unassigned = pending.filter(col("rank") >= col("opening") + col("matched"))
        state = unassigned.select("id", "size", "is_gap").unionByName(
            updated_gaps.filter(col("size") >= min(unassigned_sizes))
        )
        num_sequences = next_num_sequences


def _range_sort(state: DataFrame) -> tuple[DataFrame, list[SizeRun]]:
    """Return the range-sorted rows with an increasing ``serial``, and their runs.

    The sort key includes the id to avoid partition skew when one size is frequent.
    """
    sort_keys = [desc("size"), desc("is_gap"), "id"]
    positions = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    sorted_state = materialize_compact(
        state.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(positions)
    )
    runs = sorted_state.groupBy(*RUN_KEY).agg(F.min("serial"), count(lit(1))).collect()
    return sorted_state, sorted(
        (SizeRun(*run) for run in runs), key=lambda run: run.first
    )


def _open_sequences(runs: list[SizeRun], capacity: int, num_sequences: int) -> int:
    """Record on each run how many pieces exceed the free capacity; return the new sequence count.

    Gaps left in the new sequences count as free capacity, so small pieces are deferred to fill them.
    """
    free_capacity, last_gap, future_gaps, previous_size = 0, 0, Counter(), capacity
    for run in runs:
        free_capacity += sum(
            size * future_gaps[size] for size in range(run.size, previous_size)
        )
        previous_size = run.size
        if run.is_gap:
            free_capacity += run.size * run.rows
            continue
        run.opening = max(0, run.rows - free_capacity // run.size)
        free_capacity -= (run.rows - run.opening) * run.size
        run.latest, run.spare = num_sequences - 1, last_gap // run.size
        if run.opening <= run.spare:
            last_gap -= run.opening * run.size
            continue
        num_full, remainder = divmod(run.opening - run.spare - 1, capacity // run.size)
        future_gaps[last_gap % run.size] += 1
        future_gaps[capacity % run.size] += num_full
        last_gap = capacity - (remainder + 1) * run.size
        num_sequences += num_full + 1
    return num_sequences


def _compute_stack_levels(runs: list[SizeRun]) -> None:
    """Record on each run the prefix sum of slots pushed minus popped, and its suffix minimum.

    A gap's slot count is how many copies of the largest fitting piece it can hold.
    """
    max_piece_size = None
    for run in reversed(runs):
        if not run.is_gap:
            max_piece_size = run.size
        elif max_piece_size:
            run.slots = run.size // max_piece_size
    depth = last_empty_serial = 0
    for run in runs:
        last_empty_serial = last_empty_serial if depth else run.first
        run.depth, run.since = depth, last_empty_serial
        run.matched = 0 if run.is_gap else min(run.rows - run.opening, depth)
        depth += run.rows * run.slots - run.matched
    for run in reversed(runs):
        run.floor = depth
        depth = min(depth, run.depth)


def _assign_to_new_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    per_sequence = f"({capacity} div size)"
    sequence = expr(f"latest + (rank - spare + {per_sequence}) div {per_sequence}")
    overflow_pieces = pieces.filter(col("rank") < col("opening"))
    return overflow_pieces.select("id", "size", sequence.alias("sequence"))


def _assign_to_gaps(pieces: DataFrame, gaps: DataFrame) -> DataFrame:
    """Assign each matched piece to the preceding gap at its stack level.

    Each level has at most two rows per size.
    """
    match_rank = col("rank") - col("opening")
    matched_pieces = pieces.filter(match_rank.between(0, col("matched") - 1))
    base_level = col("depth") + col("rank") * col("slots")
    min_level = greatest(base_level, "floor") + 1
    max_level = base_level + col("slots")
    matched_gaps = gaps.filter(min_level <= max_level)
    levels = matched_pieces.withColumn("level", col("depth") - match_rank).unionByName(
        matched_gaps.withColumn("level", explode(F.sequence(min_level, max_level)))
    )
    gap_id = lag("id").over(Window.partitionBy("since", "level").orderBy("serial"))
    assignments = levels.withColumn("sequence", gap_id).filter(~col("is_gap"))
    return assignments.select("id", "size", "sequence")


def _update_gaps(gaps: DataFrame, assignments: DataFrame) -> DataFrame:
    deltas = assignments.select(
        col("sequence").alias("id"), (-col("size")).alias("size")
    )
    remaining = gaps.unionByName(deltas).groupBy("id").agg(F.sum("size").alias("size"))
    return remaining.withColumn("is_gap", lit(True))
