"""Approximate nearest neighbour search by inner product, with one proximity graph per shard.

Vectors are hash-partitioned, so shards stay balanced however the vectors cluster. Queries are
replicated to every shard in blocks. Each task therefore holds one shard and one block, both of
bounded size, and only each shard's top-k results are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from heatrank.functions.columns import quoted_col
from heatrank.llm.proximity_graph import BATCH_SIZE, GraphSettings, ProximityGraph
from heatrank.operators.relational import first_per_key, top_n_per_key
from heatrank.storage import materialize, materialize_with_count

VECTORS_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 8_192
SEARCH_BEAM_WIDTH = 128
MAX_TASKS = 100_000

NODE_SCHEMA = (
    "dimension int, shard bigint, node bigint, ids array<bigint>, vector array<double>, "
    "edges array<int>, is_entry boolean"
)
ANSWER_SCHEMA = "query_id bigint, vec_id bigint, score double"

CandidateGenerator = Callable[[ProximityGraph, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """The graphs of all shards, one row per node. Identical vectors in a shard share a node.

    A row is skipped, as a candidate or a query, if its id is null or its vector is null, empty,
    all zeros or contains a null or non-finite value. Rows are deduplicated. Vectors are only
    compared within the same dimension. Columns other than the id and the vector are ignored.
    """

    nodes: DataFrame
    shards: int
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_vectors: int = VECTORS_PER_SHARD,
        settings: GraphSettings = GraphSettings(),
    ) -> "VectorIndex":
        """Index every valid row. Empty input produces an index that returns no results."""

        def build_shard(table: pa.Table) -> pa.Table:
            return _build_shard_index(table, settings)

        num_shards = max(1, math.ceil(embeddings.count() / shard_vectors))
        valid_vectors = _filter_valid_vectors(
            embeddings, id_column, vector_column
        ).distinct()
        sharded = valid_vectors.withColumn(
            "shard", pmod(xxhash64("id", "vector"), lit(num_shards))
        )
        groups = _repartition_and_group(sharded, ["dimension", "shard"], num_shards)
        nodes = materialize(groups.applyInArrow(build_shard, NODE_SCHEMA))
        return cls(nodes, num_shards, id_column, vector_column)

    def search(
        self, queries: DataFrame, k: int, beam_width: int = SEARCH_BEAM_WIDTH
    ) -> DataFrame:
        """Return approximate top-``k`` neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the inner product of the original vectors in double precision. Ties go to the
        smaller id, and a query never returns its own id. Queries are deduplicated by id, keeping
        the vector that sorts first.
        """
        width = max(beam_width, k + 1)
        return self._answer(
            queries, k, lambda graph, vectors: graph.search(vectors, width)
        )

    def search_exhaustively(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force version of :meth:`search`, as ground truth for measuring recall."""

        def get_all_nodes(graph: ProximityGraph, vectors: np.ndarray) -> np.ndarray:
            return np.broadcast_to(np.arange(graph.none), (len(vectors), graph.none))

        return self._answer(queries, k, get_all_nodes)

    def recall(
        self, queries: DataFrame, k: int, beam_width: int = SEARCH_BEAM_WIDTH
    ) -> float:
        """Return the recall@k of :meth:`search`, or 1 if there are no true neighbours."""
        exact = self.search_exhaustively(queries, k).select("query_id", "vec_id")
        joined = exact.join(
            self.search(queries, k, beam_width), ["query_id", "vec_id"], "left"
        )
        recall_at_k = avg(col("rank").isNotNull().cast("double"))
        return joined.agg(coalesce(recall_at_k, lit(1.0))).first()[0]

    def _answer(
        self, queries: DataFrame, k: int, generate_candidates: CandidateGenerator
    ) -> DataFrame:
        def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(nodes, block, k, generate_candidates)

        valid_queries = _filter_valid_vectors(
            queries, self.id_column, self.vector_column
        )
        query_vectors, num_queries = materialize_with_count(
            first_per_key(valid_queries, ["id"], ["vector"])
        )
        num_blocks = max(1, math.ceil(num_queries / QUERIES_PER_BLOCK))
        block_id = pmod(xxhash64("id"), lit(num_blocks))
        keys = ["dimension", "shard", "block"]
        num_groups = self.shards * num_blocks
        nodes = self.nodes.withColumn("block", _explode_range(num_blocks))
        query_vectors = query_vectors.withColumn("block", block_id).withColumn(
            "shard", _explode_range(self.shards)
        )
        cogrouped = _repartition_and_group(nodes, keys, num_groups).cogroup(
            _repartition_and_group(query_vectors, keys, num_groups)
        )
        shard_results = cogrouped.applyInArrow(search_shard, ANSWER_SCHEMA)
        top_k = top_n_per_key(shard_results, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        quoted_col(id_column).cast("bigint").alias("id"),
        quoted_col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_vectors = vectors.filter(col("id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.withColumn("dimension", size("vector"))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))


def _repartition_and_group(
    df: DataFrame, keys: list[str], num_groups: int
) -> GroupedData:
    """Group with an explicit partition count so AQE does not coalesce small, CPU-heavy groups."""
    return df.repartition(min(4 * num_groups, MAX_TASKS), *keys).groupBy(*keys)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _build_shard_index(table: pa.Table, settings: GraphSettings) -> pa.Table:
    ids = table["id"].to_numpy()
    vectors, node_indices, counts = np.unique(
        _to_matrix(table["vector"]), axis=0, return_inverse=True, return_counts=True
    )
    graph = ProximityGraph.build(vectors, settings)
    ids_by_node = np.split(
        ids[np.lexsort((ids, node_indices.ravel()))], np.cumsum(counts)[:-1]
    )
    nodes = np.arange(len(vectors))
    return pa.table(
        {
            "dimension": table["dimension"][: len(nodes)],
            "shard": table["shard"][: len(nodes)],
            "node": nodes,
            "ids": pa.array(ids_by_node, pa.list_(pa.int64())),
            "vector": pa.array(list(vectors), pa.list_(pa.float64())),
            "edges": pa.array(
                list(graph.edges[:-1].astype(np.int32)), pa.list_(pa.int32())
            ),
            "is_entry": np.isin(nodes, graph.entries),
        }
    )


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, generate_candidates: CandidateGenerator
) -> pa.Table:
    """Return the top ``k`` ids per query among the nodes from ``generate_candidates``."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(nodes) and len(block):
        nodes = nodes.sort_by("node")
        vectors = _to_matrix(nodes["vector"])
        queries = _to_matrix(block["vector"])
        entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
        graph = ProximityGraph(vectors, _to_matrix(nodes["edges"]), entry_points)
        # Ties go to smaller ids, so only a node's first k + 1 ids can be in any query's top k.
        ids_by_node = [ids.values.to_numpy()[: k + 1] for ids in nodes["ids"]]
        query_ids = block["id"].to_numpy()
        for start in range(0, len(queries), BATCH_SIZE):
            for i, candidates in enumerate(
                generate_candidates(graph, queries[start : start + BATCH_SIZE]), start
            ):
                candidates = candidates[candidates != graph.none]
                id_lists = [ids_by_node[node] for node in candidates]
                ids = np.concatenate(id_lists)
                # Summing from left to right gives equal vectors equal scores in every shard.
                inner_products = np.cumsum(vectors[candidates] * queries[i], axis=1)[
                    :, -1
                ]
                scores = np.repeat(inner_products, list(map(len, id_lists)))
                order = np.lexsort((ids, -scores))
                top_k = order[ids[order] != query_ids[i]][:k]
                results.append(
                    (np.full(len(top_k), query_ids[i]), ids[top_k], scores[top_k])
                )
    columns = [np.concatenate(parts) for parts in zip(*results)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])
