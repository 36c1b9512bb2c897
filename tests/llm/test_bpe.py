"""Test that BPE encoding and decoding match the tokenizers library."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from heatrank.llm.bpe import BytePairTokenizer, merge_symbols
from heatrank.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BytePairTokenizer(spark, resolve_tokenizer_path(BYTE_TOKENIZER))


def test_merges_by_rank_then_left_to_right():
    a, b, aa, ab, aab = range(5)
    ranks = [{b: 0, a: 1, ab: 2}, {}, {}, {}, {}]
    merged_ids = [ab, aa, aab]
    assert merge_symbols([a, a, a], ranks, merged_ids) == [aa, a]
    assert merge_symbols([a, a, b], ranks, merged_ids) == [aab]
    assert merge_symbols([a, a, a, b, b], ranks, merged_ids) == [aa, ab, b]
    assert merge_symbols([], ranks, merged_ids) == []


def test_edge_case_and_random_texts_round_trip_and_match_library_ids(
    spark, tokenizer, library
):
    rng = random.Random(1)
    characters = [*"".join(EDGE_CASE_TEXTS[1:8]), *map(chr, range(0x500, 0xD000, 97))]
    random_texts = ["".join(rng.choices(characters, k=60)) for _ in range(300)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + random_texts),
        (None, "twice"),
        (None, "twice"),
    ]
    df = with_conflicting_columns(make_documents(spark, rows), "ids")
    encoded_df = df.withColumn("ids", tokenizer.encode(col("text")))
    assert_same_rows(
        encoded_df.select("doc_id", "ids", tokenizer.decode(col("ids"))),
        [(doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows],
    )


def test_decoding_invalid_and_unknown_ids_matches_library(spark, tokenizer, library):
    rng = random.Random(2)
    id_sequences = [
        rng.choices(range(90, 260), k=12) + [50256, 60000] for _ in range(50)
    ]
    expected = [
        (library.decode(ids, skip_special_tokens=False),) for ids in id_sequences
    ] + [("",)] * 3
    df = spark.createDataFrame(
        zip([*id_sequences, None, [], [None, -1]]), "ids array<int>"
    )
    assert_same_rows(df.select(tokenizer.decode(col("ids"))), expected)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        make_documents(spark, []).select(tokenizer.encode(col("text"))).collect() == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(spark, resolve_tokenizer_path(WORD_TOKENIZER))


def test_query_hashes_every_document_without_shuffle(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text).ids
        ids_csv = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            sha256(ids_csv.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = bpe_round_trip(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("[bpe_encode(") == 1
    )
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(result, [build_expected_row(*row) for row in rows])
