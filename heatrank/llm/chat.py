"""Split conversations into training windows that fit a token budget.

Prefix sums of per-turn token counts are computed over sorted range partitions, so a conversation of
any length can be distributed across tasks. The sums split it into segments with a bounded number of
windows, and determine window boundaries between turns within each segment. Subsequent windows start
with the system turn and recent history. These repeated turns are context only: the loss mask covers
each assistant response exactly once.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    sequence,
    size,
    spark_partition_id,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatrank.llm.bpe import BytePairTokenizer
from heatrank.llm.chat_template import (
    ASSISTANT,
    MARKERS,
    SYSTEM,
    TURN_SEPARATOR,
    render_turn,
)
from heatrank.llm.frames import rows_to_batches, valid_utf8_or_empty, iter_rows
from heatrank.operators.lookup import join_lookup
from heatrank.storage import materialize

WINDOW_COLUMNS = (
    "token_offset bigint, text string, n_tokens bigint, repeated_turns int, "
    "loss_spans array<struct<start: int, end: int>>"
)

Turn = dict[str, Any]


@dataclass(frozen=True)
class TokenBudget:
    """Per-window token limits: ``tokens`` in total, including up to ``history`` of overlap.

    A task processes one conversation in segments of ``segment_windows * tokens`` tokens.
    """

    tokens: int = 2_048
    history: int = 512
    segment_windows: int = 16

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.tokens or self.segment_windows < 1:
            raise ValueError(
                "the history must be shorter than a window, and a segment hold one"
            )

    @property
    def segment_tokens(self) -> int:
        """Segment size in tokens. Turns are assigned to segments by their start offset."""
        return self.tokens * self.segment_windows


def format_conversations(
    turns_df: DataFrame,
    tokenizer: BytePairTokenizer,
    budget: TokenBudget = TokenBudget(),
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    ``token_offset`` is the offset of the window's first new turn and orders the windows within a
    conversation. The first ``repeated_turns`` turns of ``text`` are repeated from earlier windows.
    ``loss_spans`` are the half-open code point ranges that contain new assistant text.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are preserved.
    A system turn is retained across windows only if it is the first turn. Text is never truncated:
    a turn that does not fit alongside the system turn gets its own window, whose ``n_tokens``
    exceeds the budget. Other columns are ignored, and empty input returns no rows.
    """
    offsets_df = _with_prefix_sums(turns_df, tokenizer)
    is_system_prompt = (col("start") == 0) & (col("role") == SYSTEM)
    context_end = least(
        when(~is_system_prompt, col("start") + budget.history), "last_start"
    )
    first_segment, last_segment = (
        floor(offset / budget.segment_tokens) for offset in (col("start"), context_end)
    )
    segments_df = offsets_df.withColumn(
        "segment", explode(sequence(first_segment, last_segment))
    )
    schema = StructType(
        [offsets_df.schema["conv_id"], *StructType.fromDDL(WINDOW_COLUMNS)]
    )

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_rows(batches), itemgetter("conv_id", "segment"))
        windows = (
            window
            for (_, segment), rows in groups
            for window in _iter_windows(
                list(rows), segment * budget.segment_tokens, budget
            )
        )
        return rows_to_batches(windows, to_arrow_schema(schema))

    return (
        segments_df.repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", "start")
        .mapInArrow(split_into_windows, schema)
    )


def _with_prefix_sums(turns_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Render each turn and add its token count and start offset within the conversation."""
    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        *(valid_utf8_or_empty(col(name)).alias(name) for name in ("role", "text")),
    )
    sort_keys = ["conv_id", asc_nulls_last("turn"), "role"]
    # Spark collects a sample of the keys to pick range boundaries, so use only a text prefix.
    partitioned_df = cleaned_df.repartitionByRange(*sort_keys, substring("text", 1, 64))
    rendered_df = partitioned_df.sortWithinPartitions(*sort_keys, "text").select(
        "conv_id", "role", render_turn(col("role"), col("text")).alias("text")
    )
    token_counts_df = rendered_df.withColumn(
        "tokens", size(tokenizer.encode(col("text"))).cast("bigint")
    )
    schema = StructType([*token_counts_df.schema]).add("before", "long")
    block_key = struct("conv_id", spark_partition_id().alias("part"))
    local_sums_df = materialize(
        token_counts_df.mapInArrow(_add_running_sum, schema).withColumn(
            "block", block_key
        )
    )

    block_stats_df = local_sums_df.groupBy("block").agg(
        F.min("before").alias("first"),
        F.max("before").alias("last"),
        F.sum("tokens").alias("sum"),
    )
    by_conversation = Window.partitionBy("block.conv_id")
    block_offset = (
        F.sum("sum").over(by_conversation.orderBy("block.part"))
        - col("sum")
        - col("first")
    )
    last_start = (
        F.max(col("last") + col("shift")).over(by_conversation).alias("last_start")
    )
    block_offsets_df = block_stats_df.withColumn("shift", block_offset).select(
        "block", "shift", last_start
    )
    start = (col("before") + col("shift")).alias("start")
    joined_df = join_lookup(local_sums_df, block_offsets_df, ["block"], balanced=True)
    return joined_df.select("conv_id", "role", "text", "tokens", start, "last_start")


def _add_running_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        token_counts = batch["tokens"].to_numpy()
        yield batch.append_column(
            "before", pa.array(total + np.cumsum(token_counts) - token_counts)
        )
        total += token_counts.sum()


def _iter_windows(
    turns: list[Turn], segment_start: int, budget: TokenBudget
) -> Iterator[dict[str, Any]]:
    """Yield one segment's windows. Turns starting before ``segment_start`` are context only."""
    starts = [turn["start"] for turn in turns]
    ends = [turn["start"] + turn["tokens"] for turn in turns]
    has_system = starts[0] == 0 and turns[0]["role"] == SYSTEM
    first_new = bisect_left(starts, segment_start)
    while first_new < len(turns):
        system_turns = turns[:1] if has_system and first_new else []
        available_tokens = budget.tokens - sum(turn["tokens"] for turn in system_turns)
        history_budget = min(
            budget.history, available_tokens - turns[first_new]["tokens"]
        )
        first_history = bisect_left(
            starts, starts[first_new] - history_budget, len(system_turns), first_new
        )
        stop = max(
            first_new + 1, bisect_right(ends, starts[first_history] + available_tokens)
        )
        if stop < len(turns):
            # End on an assistant turn to keep the next prompt in the same window as its response.
            assistant_stops = [
                i + 1 for i in range(first_new, stop) if turns[i]["role"] == ASSISTANT
            ]
            stop = max(assistant_stops, default=stop)
        yield _build_window(
            system_turns + turns[first_history:first_new], turns[first_new:stop]
        )
        first_new = stop


def _build_window(context_turns: list[Turn], new_turns: list[Turn]) -> dict[str, Any]:
    start_marker, end_marker = MARKERS[ASSISTANT]
    position = sum(len(turn["text"]) for turn in context_turns)
    loss_spans = []
    for turn in new_turns:
        end = position + len(turn["text"])
        if turn["role"] == ASSISTANT:
            loss_spans.append(
                (position + len(start_marker), end - len(end_marker + TURN_SEPARATOR))
            )
        position = end
    return {
        "conv_id": new_turns[0]["conv_id"],
        "token_offset": new_turns[0]["start"],
        "text": "".join(turn["text"] for turn in context_turns + new_turns),
        "n_tokens": sum(turn["tokens"] for turn in context_turns + new_turns),
        "repeated_turns": len(context_turns),
        "loss_spans": loss_spans,
    }
