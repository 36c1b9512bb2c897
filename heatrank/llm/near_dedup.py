"""Near-duplicate detection with sketches, LSH banding, exact verification and connected components.

Buckets are neither expanded into all pairs nor capped in size:

1. Documents with identical shingle sets are collapsed into one node.
2. Every member of a bucket is verified against the bucket's most central member. This connects a
   group of near duplicates of any size in linear time.
3. Buckets whose members are now all in one component need no further work. The members of the
   other buckets go through an exact prefix-filter join, which only emits cross-component pairs.

There are therefore no false negatives among documents that share a bucket. With 64 bands of 8 rows,
a pair with Jaccard similarity 0.8 shares no bucket with probability 8e-6; at 0.85 this is 2e-9.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from heatrank.functions.columns import quoted_col
from heatrank.llm.frames import document_key, unpack_row_struct, row_struct
from heatrank.llm.sketching import banded_sketch, shingle_set
from heatrank.operators.graph import connected_components
from heatrank.operators.lookup import Lookup, join_lookup
from heatrank.operators.relational import first_per_key
from heatrank.storage import materialize_compact, materialize_with_size


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their ``words``-word shingle sets reach ``percent`` Jaccard similarity."""

    words: int = 5
    percent: int = 80
    bands: int = 64
    rows_per_band: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.words, self.percent, self.bands, self.rows_per_band) < 1
            or self.percent > 100
        ):
            raise ValueError(
                "all settings must be positive, and the percentage at most 100"
            )

    def sketch(self, text: Column) -> Column:
        """Return the :func:`banded_sketch` of a text using these settings."""
        return banded_sketch(text, self.words, self.bands, self.rows_per_band)

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether the overlap meets the Jaccard threshold, using exact integer arithmetic."""
        return (
            overlap.cast("bigint") * (100 + self.percent)
            >= (size + other_size) * self.percent
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the connected component, and rows with that id are kept.
    Whole texts are compared. A text that is null or has no words matches nothing, not even its
    duplicates. Null ids sort last, other columns are ignored, and empty input returns no rows.
    """
    sketches, groups = _cluster_documents(documents, similarity, id_column, text_column)
    component_id = coalesce("component_id", "key.id")
    return groups.join(sketches, ["fingerprint"], "left").select(
        col("key.id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("key.id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row from each group of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. If several rows share that id, only one is retained.
    """
    sketches, groups = _cluster_documents(documents, similarity, id_column, text_column)
    members = groups.join(sketches, ["fingerprint"]).select(
        "key", "component", "component_id"
    )
    key = document_key(quoted_col(id_column), quoted_col(text_column)).alias("key")
    labelled = join_lookup(
        documents.select(row_struct(), key), members.distinct(), ["key"], "left"
    )
    is_grouped = col("component").isNotNull()
    min_id_rows = labelled.filter(
        is_grouped & col("key.id").eqNullSafe(col("component_id"))
    )
    representatives = first_per_key(min_id_rows, ["component"], ["key"])
    return unpack_row_struct(labelled.filter(~is_grouped).unionByName(representatives))


def _cluster_documents(
    documents: DataFrame,
    similarity: SimilaritySettings,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, Lookup]:
    """Return each row's sketch and a component lookup for duplicated or matched shingle sets."""
    text = quoted_col(text_column)
    texts = documents.select(
        document_key(quoted_col(id_column), text).alias("key"), text.alias("text")
    )
    sketches = materialize_compact(
        texts.select("key", similarity.sketch(col("text")).alias("sketch")).select(
            "key", "sketch.*", monotonically_increasing_id().alias("node")
        )
    )
    non_empty = sketches.filter(col("size") > 0)
    flagged = join_lookup(
        non_empty, _find_duplicate_shingle_sets(non_empty), ["fingerprint"], "left"
    )
    nodes = flagged.filter(coalesce(col("node") == col("first_node"), lit(True)))

    members = _get_shared_bucket_members(nodes)
    shingle_sets = _build_candidate_shingle_sets(texts, sketches, members, similarity)
    centre_pairs = (
        members.filter(col("node") != col("other")).select("node", "other").distinct()
    )
    labels = Lookup(
        connected_components(
            _verify_candidate_pairs(
                materialize_compact(centre_pairs), shingle_sets, similarity
            )
        )
    )
    labels = _with_remaining_links(labels, members, shingle_sets, similarity)

    labelled = labels.join(nodes, ["node"], "left", balanced=True)
    grouped = materialize_compact(
        labelled.filter(coalesce("component", "first_node").isNotNull()).select(
            "fingerprint",
            coalesce("component", "node").alias("component"),
            coalesce("first_id", "key.id").alias("id"),
        )
    )
    component_ids = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    return sketches, Lookup(
        join_lookup(grouped.drop("id"), component_ids, ["component"])
    )


def _find_duplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return the fingerprints shared by several rows, each with its smallest node and id."""
    counts = sketches.groupBy("fingerprint").agg(
        F.min("node").alias("first_node"),
        F.min("key.id").alias("first_id"),
        count(lit(1)).alias("rows"),
    )
    return counts.filter(col("rows") > 1).drop("rows")


def _get_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of shared buckets, with each bucket's most central member as ``other``.

    Centrality is a node's total number of collisions across its buckets. Among edited copies of
    one text, the most central is the original, which matches the most copies.
    """
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    collisions = (
        F.sum(col("count") - 1).over(Window.partitionBy("node")).alias("meetings")
    )
    members = materialize_compact(
        join_lookup(entries, shared_buckets, ["bucket"]).select(
            "bucket", "node", collisions
        )
    )
    centres = members.groupBy("bucket").agg(
        F.max(struct("meetings", "node")).node.alias("other")
    )
    return materialize_compact(
        join_lookup(members.drop("meetings"), centres, ["bucket"])
    )


def _build_candidate_shingle_sets(
    texts: DataFrame,
    sketches: DataFrame,
    members: DataFrame,
    similarity: SimilaritySettings,
) -> Lookup:
    """Rescan the texts to build full shingle sets, only for nodes that share a bucket."""
    candidate_nodes = members.select("node").distinct().hint("merge")
    candidate_keys = sketches.select("node", "key").join(candidate_nodes, "node")
    candidate_texts = first_per_key(
        join_lookup(texts, candidate_keys, ["key"]), ["node"], ["key"]
    )
    shingles = shingle_set(col("text"), similarity.words).alias("set")
    return Lookup(candidate_texts.select("node", shingles), bulky=True)


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: Lookup, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose full shingle sets meet the similarity threshold.

    ``other`` may be the centre of a very large group, in which case its set is broadcast.
    """
    swapped = shingle_sets.join(pairs, ["node"], balanced=True).select(
        col("other").alias("node"),
        col("node").alias("other"),
        col("set").alias("other_set"),
    )
    overlap = F.size(array_intersect("set", "other_set"))
    is_match = similarity.is_reached(
        overlap, F.size("set").cast("bigint"), F.size("other_set")
    )
    return shingle_sets.join(swapped, ["node"]).filter(is_match).select("node", "other")


def _with_component_labels(
    df: DataFrame, labels: Lookup, balanced: bool = False
) -> DataFrame:
    """Add each node's ``component``, defaulting to the node itself if it has no edges."""
    joined = labels.join(df, ["node"], "left", balanced)
    return joined.withColumn("component", coalesce("component", "node"))


def _with_remaining_links(
    labels: Lookup,
    members: DataFrame,
    shingle_sets: Lookup,
    similarity: SimilaritySettings,
) -> Lookup:
    """Return the component labels after adding edges between non-centre bucket members."""
    non_centres = _with_component_labels(
        members.filter(col("node") != col("other")), labels, balanced=True
    )
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = non_centres.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    candidates = join_lookup(
        non_centres, mixed_buckets, ["bucket"], "left_semi"
    ).select("node", "component")
    candidates, size = materialize_with_size(
        shingle_sets.join(candidates.distinct(), ["node"], balanced=True)
    )
    if not size:
        return labels
    edges, size = materialize_with_size(
        _verify_candidate_pairs(
            materialize_compact(_prefix_filter_pairs(candidates, similarity)),
            shingle_sets,
            similarity,
        )
    )
    if not size:
        return labels

    swapped_endpoints = col("other").alias("node"), col("component").alias("other")
    for _ in range(2):
        edges = _with_component_labels(edges, labels).select(*swapped_endpoints)
    merged_labels = Lookup(connected_components(edges))
    previous_labels = labels.frame.select(
        col("node").alias("member"), col("component").alias("node")
    )
    relabelled = _with_component_labels(previous_labels, merged_labels).select(
        col("member").alias("node"), "component"
    )
    new_labels = labels.join(merged_labels.frame, ["node"], "left_anti", balanced=True)
    return Lookup(relabelled.unionByName(new_labels))


def _prefix_filter_pairs(
    candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return all cross-component candidate pairs that pass the prefix and positional filters.

    With shingles ordered from rare to common, two sets can match only if enough shingles remain
    from their first shared one onwards (Xiao et al., "Efficient similarity joins for near duplicate
    detection", 2008). Boilerplate shared by many documents sorts last and so generates no pairs.
    """
    size, remaining = col("size"), col("rest")
    shingles = candidates.select(
        "node",
        "component",
        F.size("set").cast("bigint").alias("size"),
        explode("set").alias("shingle"),
    )
    shared_shingles = shingles.groupBy("shingle").count().filter(col("count") > 1)
    reverse_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    ranked = join_lookup(shingles, shared_shingles, ["shingle"]).withColumn(
        "rest", reverse_rank
    )
    in_prefix = similarity.is_reached(remaining, size, remaining)
    prefixes = materialize_compact(ranked.filter(in_prefix).drop("count"))

    # The smaller set of a pair needs enough remaining shingles to match a set of its own size. Join
    # on distinct (component, size, rest) groups first to avoid pairing within a large component.
    group_aliases = {name: f"other_{name}" for name in ("component", "size", "rest")}
    index_prefixes = prefixes.filter(
        similarity.is_reached(remaining, size, size)
    ).withColumnsRenamed(group_aliases | {"node": "other"})
    prefix_groups = materialize_compact(index_prefixes.drop("other").distinct())
    is_candidate = (
        (col("component") != col("other_component"))
        & (size >= col("other_size"))
        & similarity.is_reached(least(remaining, "other_rest"), size, col("other_size"))
    )
    matched = prefixes.join(prefix_groups.hint("merge"), "shingle").filter(is_candidate)
    pairs = matched.join(
        index_prefixes.hint("merge"), ["shingle", *group_aliases.values()]
    )
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return pairs.select(*endpoints).distinct()
