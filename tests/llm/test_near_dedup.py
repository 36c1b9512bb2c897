"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from heatrank.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from heatrank.llm.queries import near_duplicates
from heatrank.llm.sketching import EMPTY_BIN, hash_shingles, similarity_sketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_sentence,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_near_dedup(rows, shingle_size):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [build_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        a, b = sorted((shingle_sets[left], shingle_sets[right]), key=len)
        if a and 5 * len(a) >= 4 * len(b) and 9 * len(a & b) >= 4 * (len(a) + len(b)):
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    for i, (doc_id, _) in enumerate(rows):
        min_doc_id = min(
            {rows[member][0] for member in groups[i]} - {None}, default=None
        )
        yield doc_id, len(shingle_sets[i]), min_doc_id, doc_id == min_doc_id


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(30)}"
    return " ".join(words)


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize("size", [5, 50, 5_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hashes = hash_shingles(make_number_text(0, size).encode(), 1)
    sketch = similarity_sketch(hashes, 512)
    subset_sketch = similarity_sketch(hashes[: size * 4 // 5], 512)
    assert EMPTY_BIN not in sketch and EMPTY_BIN not in similarity_sketch(
        hashes[:1], 512
    )
    assert np.mean(sketch == subset_sketch) == pytest.approx(0.8, abs=0.06)


def test_union_sketch_is_elementwise_min_of_subset_sketches():
    hashes = hash_shingles(make_number_text(0, 40).encode(), 1)
    subset_sketches = [
        similarity_sketch(subset, 64)
        for subset in (hashes[:1], hashes[1:3], hashes[3:])
    ]
    assert (similarity_sketch(hashes, 64) == np.min(subset_sketches, axis=0)).all()


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    boundary_texts = [
        make_number_text(0, 11),
        make_number_text(0, 9),
        make_number_text(100, 111),
        make_number_text(100, 108),
    ]
    chain = [make_number_text(1_000 + 5 * step, 1_060 + 5 * step) for step in range(8)]
    case_variants = ["ONE", "one\n", "one one", "ÄB c", "äb C", "Äb C"]
    rows = list(enumerate(EDGE_CASE_TEXTS * 2 + boundary_texts + chain + case_variants))
    rows += [(None, "one"), (None, "alone"), rows[4], (4, "another text")]
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, rows), "key"),
        SimilaritySettings(words=2),
    )
    assert_same_rows(result_df, brute_force_near_dedup(rows, 2))


def test_large_lsh_buckets_do_not_miss_matches(spark, tight_broadcasts):
    # With one row per band, dissimilar texts collide, so most matches don't involve a bucket centre.
    rng = random.Random(4)
    shared_prefix = make_number_text(0, 40)
    originals = [
        f"{shared_prefix} {generate_sentence(rng, rng.randrange(5, 30))}"
        for _ in range(25)
    ]
    texts = [apply_random_edits(rng, text, rng.randrange(7)) for text in originals * 8]
    rows = list(enumerate(texts))
    coarse_settings = SimilaritySettings(words=2, bands=10, rows_per_band=1)
    assert_same_rows(
        find_near_duplicate_groups(make_documents(spark, rows), coarse_settings),
        brute_force_near_dedup(rows, 2),
    )


def test_keeps_one_complete_row_per_group(spark):
    text = make_number_text(0, 100)
    rows = [
        (5, text + " more"),
        (2, text),
        (2, text),
        (None, text),
        (7, None),
        (7, None),
        (2, "b"),
    ]
    df = with_conflicting_columns(make_documents(spark, rows), "key", "component")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        (2, text),
        (2, "b"),
        (7, None),
        (7, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        near_duplicates(spark, sample_dir), brute_force_near_dedup(rows, 2)
    )
