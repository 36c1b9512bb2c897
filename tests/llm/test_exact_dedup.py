"""Test that radix partitioning finds the same duplicate groups as comparing full texts."""

import random
import re
from collections import defaultdict

import duckdb

from heatrank.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from heatrank.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    for doc_ids in groups.values():
        doc_ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, doc_ids[0], len(doc_ids), index == 0)
            for index, doc_id in enumerate(doc_ids)
        )


def test_handles_edge_case_texts_nulls_and_duplicate_rows(spark):
    shared_prefix_texts = [
        "x" * 20_000 + suffix for suffix in ("", "y", "z", " ", "\t \n")
    ]
    digit_boundary_texts = [
        "é" * 128,
        "é" * 128,
        "é" * 127 + "è",
        "a" + " " * 5_000 + "b",
        "a b",
        "a b ",
    ]
    texts = EDGE_CASE_TEXTS * 2 + shared_prefix_texts + digit_boundary_texts
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, "other"),
        (None, "a b"),
        (None, "?"),
        (None, "?"),
    ]
    assert_same_rows(
        mark_exact_duplicates(make_documents(spark, rows)).drop("text"),
        brute_force_exact_dedup(rows),
    )


def test_handles_narrow_radix_digits_and_skew_without_broadcasts(
    spark, tight_broadcasts
):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab \n", k=rng.randrange(12))) for _ in range(4_000)]
    rows = list(enumerate(texts + ["the same again"] * 4_000))
    marked_df = mark_exact_duplicates(make_documents(spark, rows), first_digit_bytes=2)
    assert_same_rows(marked_df.drop("text"), brute_force_exact_dedup(rows))


def test_preserves_extra_columns_with_conflicting_names(spark):
    df = with_conflicting_columns(
        make_documents(spark, [(2, "a"), (1, "a"), (1, "a")]), "group", "digit", "kept"
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df) == [(1, "a", *df.columns[2:])]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    result = exact_duplicates(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_sorted_rows(expected))
