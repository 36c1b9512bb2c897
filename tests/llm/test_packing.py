"""Test that packing is valid, is as efficient as best-fit decreasing, and preserves all tokens."""

import random
import struct
from bisect import bisect_left, insort
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import col, collect_list, expr, sort_array
from tokenizers import Tokenizer

from heatrank.llm.packing import pack_best_fit
from heatrank.llm.pieces import WordTokenizer, assemble_sequences, split_into_pieces
from heatrank.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    packed_documents,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

RNG = random.Random(5)
LENGTHS = {
    "uniform": [RNG.randint(1, 100) for _ in range(2_000)],
    "about a third": [RNG.randint(18, 56) for _ in range(2_000)],
    "wide gaps and a hot tiny size": [52] * 100 + [45] + [2] * 2_300,
}


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(packed, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed.select(["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


def reference_token_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


@pytest.mark.parametrize("name", LENGTHS)
def test_packing_is_as_efficient_as_sequential_best_fit(spark, many_partitions, name):
    lengths = LENGTHS[name]
    packed = pack_best_fit(frame(spark, "length int", zip(lengths)), 100).toArrow()
    assert sorted(packed["length"].to_pylist()) == sorted(lengths)
    assert count_sequences(packed, 100) <= sequential_best_fit(lengths, 100) * 1.005


def test_pieces_competing_for_same_bin_are_assigned_by_rank(spark):
    packed_df = pack_best_fit(
        frame(spark, "length int", zip([60, 70, 80, 28, 25, 19])), 100
    )
    lengths_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list("length"))
    )
    assert collect_sorted_rows(lengths_df) == [
        (0, [19, 80]),
        (1, [28, 70]),
        (2, [25, 60]),
    ]


def test_invalid_lengths_are_unassigned_and_other_columns_are_preserved(spark):
    df = with_conflicting_columns(
        frame(spark, "length int", zip([None, 0, 10, 11])), "id", "size", "offset"
    )
    packed_df = pack_best_fit(df, 10)
    assert packed_df.columns == [
        "length",
        "id",
        "size",
        "row",
        "dotted.name",
        "sequence_id",
        "offset",
    ]
    assignments = [(row[0], *row[-2:]) for row in collect_sorted_rows(packed_df)]
    assert assignments == [
        (None, None, None),
        (0, None, None),
        (10, 0, 0),
        (11, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_best_fit(frame(spark, "length int", []), 10).collect() == []


def test_assembled_sequences_match_reference_tokenizer_on_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a " * 511),
        (None, "a " * 511),
        (1, "a " * 512),
    ]
    rows.append((2, "~ a~ ~b ~~ c"))
    token_ids = WordTokenizer(spark, resolve_tokenizer_path(WORD_TOKENIZER)).encode(
        col("text"), end_id=1
    )
    pieces_df = split_into_pieces(
        make_documents(spark, rows).select("doc_id", token_ids.alias("ids")), 512
    )
    packed_df = pack_best_fit(pieces_df, 512)
    sequences_df = assemble_sequences(packed_df).withColumnRenamed("ids", "all_ids")
    stored_ids = expr("substring(all_ids, int(4 * offset + 1), int(4 * length))")
    joined_df = packed_df.join(sequences_df, "sequence_id").filter(
        "array_contains(boundaries, offset)"
    )
    assert_same_rows(
        joined_df.select("doc_id", "piece", "start", "length", stored_ids),
        reference_token_chunks(rows, 512),
    )


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(spark, resolve_tokenizer_path(BYTE_TOKENIZER))


def test_query_packs_all_tokens(spark, sample_dir):
    pieces = list(
        reference_token_chunks(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), 4_096
        )
    )
    result = packed_documents(spark, sample_dir).toArrow()
    assert_same_rows(
        result.select(range(5)), [(*piece[:4], crc32(piece[4])) for piece in pieces]
    )
    assert count_sequences(result, 4_096) <= sequential_best_fit(
        [row[3] for row in pieces], 4_096
    )
