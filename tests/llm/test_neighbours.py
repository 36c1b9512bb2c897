"""Test that graph search has high recall against brute force and returns exact scores."""

import math

import numpy as np
import pyarrow as pa
import pytest

from heatrank.llm.neighbours import VectorIndex
from heatrank.llm.proximity_graph import GraphSettings, ProximityGraph
from heatrank.llm.queries import nearest_embeddings
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(result_df, ids, vectors):
    """Validate ranks and scores, then return the mean recall@20."""
    rows = collect_sorted_rows(result_df)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    recalls = []
    for query_id in ids[ids % 20 == 0]:
        scores = vectors @ vectors[index_by_id[query_id]]
        neighbours = sorted(
            (row for row in rows if row[0] == query_id),
            key=lambda row: (-row[3], row[2]),
        )
        assert [row[1] for row in neighbours] == list(range(1, 21))
        assert [row[3] for row in neighbours] == pytest.approx(
            [scores[index_by_id[row[2]]] for row in neighbours]
        )
        expected_ids = [
            vec_id
            for vec_id in ids[np.lexsort((ids, -scores.round(9)))[:21]]
            if vec_id != query_id
        ][:20]
        recalls.append(len(set(expected_ids) & {row[2] for row in neighbours}) / 20)
    return np.mean(recalls)


def test_recall_with_varying_norms_dense_cluster_and_duplicate_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(4_500, 48)) * rng.lognormal(0, 0.3, (4_500, 1))
    vectors[:800] = vectors[0] + rng.normal(0, 0.03, (800, 48))
    vectors[3_000:] = vectors[-1]
    ids = rng.permutation(len(vectors))
    df = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": list(vectors)}))
    index = VectorIndex.build(df, shard_vectors=2_500)
    queries_df = df.filter("vec_id % 20 = 0")
    recall = compute_recall(index.search(queries_df, 20), ids, vectors)
    assert index.shards == 2 and recall >= 0.95
    assert index.recall(queries_df, 20) == pytest.approx(recall)


def test_pruned_graph_is_sparse_and_all_nodes_are_reachable():
    vectors = np.random.default_rng(7).normal(size=(300, 8))
    graph = ProximityGraph.build(vectors, GraphSettings(degree=2, build_beam=8))
    assert graph.edges.shape[1] == 3
    assert sorted(graph.search(vectors[:1], 300)[0]) == list(range(300))


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(None, [5.0, 5.0]), (5, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "id", "shard", "score"
    )
    result_df = VectorIndex.build(df, shard_vectors=5).search(
        df.filter("vec_id NOT IN (3, 4)"), 9
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
        (2, 1, 3, 5.0),
        (2, 2, 1, 2.0),
        (2, 3, 4, -2.0),
    ]


def test_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert VectorIndex.build(df).search(df, 3).collect() == []


def test_query_finds_nearest_neighbours(spark, sample_dir):
    ids, vectors = map(
        np.array,
        zip(*read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")),
    )
    assert compute_recall(nearest_embeddings(spark, sample_dir), ids, vectors) >= 0.99
