"""Greedy one-to-one bipartite matching in ascending order of cost.

Members with identical costs to all candidates, such as co-located towns, form a group and are
queued by id. Edges connect groups rather than members, which avoids a cross join of large groups.
"""

import sys
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    least,
    lit,
    min_by,
    rank,
    struct,
    when,
)

from heatrank.operators.graph import connected_components
from heatrank.operators.lookup import Lookup, join_lookup
from heatrank.operators.numbering import number_rows
from heatrank.operators.relational import union_all
from heatrank.storage import materialize, materialize_with_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A few parallel rounds resolve nearly all matches. The rest form dependency chains that would need
# one round per pair, which is slow, so each chain is matched sequentially in a single task.
PARALLEL_STEPS = 4


class MatchSide:
    """One side of a bipartite matching, whose members each have a unique id and group keys."""

    def __init__(self, members: DataFrame, id_column: str, group_keys: Sequence[str]):
        self.id, self.group = id_column, list(group_keys)
        self.turn = f"{id_column}_turn"
        self.size = f"{id_column}_size"
        numbered = number_rows(
            members.select(self.id, *group_keys), group_keys, self.id, self.turn
        )
        self.queues = Lookup(numbered)

    def groups(self) -> DataFrame:
        """Return each group with its size and the id and queue position of its first member."""
        return self.queues.frame.groupBy(*self.group).agg(
            F.min(self.id).alias(self.id),
            F.min(self.turn).alias(self.turn),
            F.max(self.turn).alias(self.size),
        )

    def waiting(self) -> Column:
        """Return the number of unmatched members in an edge's group."""
        return col(self.size) - col(self.turn) + 1

    def first_choices(self, edges: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
        """Return each group's lowest-cost edge and its number of edges at that cost as ``ties``."""
        cost_window = Window.partitionBy(*self.group).orderBy("cost")
        min_cost_edges = edges.withColumn("_rank", rank().over(cost_window)).filter(
            col("_rank") == 1
        )
        best_edges = min_cost_edges.groupBy(*self.group).agg(
            min_by(struct(*edges.columns), struct(*tie_breakers)).alias("link"),
            count(lit(1)).alias("ties"),
        )
        return best_edges.select("link", "ties")

    def advance(self, edges: DataFrame, matches: Lookup) -> DataFrame:
        """Advance the queues past newly matched members and drop the edges of empty queues."""
        next_position = col(self.turn) + coalesce("pairs", lit(0))
        with_pair_counts = matches.join(
            edges, self.group, "left", balanced=True, columns=["pairs"]
        )
        advanced = with_pair_counts.withColumn(self.turn, next_position).drop(self.id)
        heads = self.queues.join(advanced, [*self.group, self.turn], balanced=True)
        return heads.select(*edges.columns)

    def node(self) -> Column:
        """Return a graph node id for an edge's group, built from the side and the queue head."""
        return concat(lit(f"{self.id}="), col(self.id).cast("string"))

    def waiting_members(self, edges: DataFrame) -> DataFrame:
        """Return the linked groups' distinct unmatched members, with ``component`` and ``node``."""
        heads = edges.select(
            "component",
            *self.group,
            self.node().alias("node"),
            col(self.turn).alias("head"),
        )
        members = join_lookup(self.queues.frame, heads.distinct(), self.group)
        return members.filter(col(self.turn) >= col("head")).select(
            "component", "node", self.id
        )


def greedy_matching(edges: DataFrame, left: MatchSide, right: MatchSide) -> DataFrame:
    """Return one-to-one id pairs, matched greedily in order of cost, left id and right id.

    ``edges`` pairs rows from the two sides' :meth:`MatchSide.groups`, each pair with a ``cost``.
    """
    edges, edge_count = materialize_with_count(edges)
    if not edge_count:
        return edges.select(left.id, right.id)
    matches_by_round = []
    while edge_count and len(matches_by_round) < PARALLEL_STEPS:
        matches = Lookup(_mutual_best_links(edges, left, right))
        matches_by_round.append(matches.frame)
        edges, edge_count = materialize_with_count(
            right.advance(left.advance(edges, matches), matches)
        )
    pairs = _pair_members(union_all(matches_by_round), left, right)
    return (
        pairs.unionByName(_match_by_component(edges, left, right))
        if edge_count
        else pairs
    )


def _mutual_best_links(
    edges: DataFrame, left: MatchSide, right: MatchSide
) -> DataFrame:
    """Return the edges ranked first by both their groups, which match regardless of other edges.

    ``pairs`` is the length of the shorter queue, or 1 if another edge ties on cost.
    """
    pair_count = when(
        col("ties") == 1, least(left.waiting(), right.waiting())
    ).otherwise(1)
    return (
        union_all(
            side.first_choices(edges, [left.id, right.id]) for side in (left, right)
        )
        .groupBy("link")
        .agg(count(lit(1)).alias("sides"), F.max("ties").alias("ties"))
        .filter(col("sides") == 2)
        .select("link.*", "ties")
        .withColumn("pairs", pair_count)
    )


def _pair_members(matches: DataFrame, left: MatchSide, right: MatchSide) -> DataFrame:
    """Expand group-level matches into member id pairs, in queue order."""
    offset = col(left.turn) - col("head")
    match_ranges = matches.drop(left.id, right.id).withColumnRenamed(left.turn, "head")
    members = join_lookup(left.queues.frame, match_ranges, left.group)
    matched_members = members.filter(offset.between(0, col("pairs") - 1))
    with_right_position = matched_members.withColumn(
        right.turn, col(right.turn) + offset
    )
    pairs = right.queues.join(
        with_right_position, [*right.group, right.turn], balanced=True
    )
    return pairs.select(left.id, right.id)


def _match_by_component(
    edges: DataFrame, left: MatchSide, right: MatchSide
) -> DataFrame:
    """Match each connected component separately, since components are independent."""
    edges = edges.withColumns({"node": left.node(), "other": right.node()})
    components = connected_components(edges.select("node", "other"))
    edges = materialize(join_lookup(edges, components, ["node"]))
    members = left.waiting_members(edges).unionByName(
        right.waiting_members(edges), allowMissingColumns=True
    )
    id_columns = [left.id, right.id]

    def match_component(component_edges: pa.Table, unmatched: pa.Table) -> pa.Table:
        queues = defaultdict(deque)
        for name in id_columns:
            for member in (
                unmatched.select(["node", name]).drop_null().sort_by(name).to_pylist()
            ):
                queues[member["node"]].append(member[name])
        pairs = _match_sequentially(component_edges.sort_by("cost").to_pylist(), queues)
        rows = [dict(zip(id_columns, pair, strict=True)) for pair in pairs]
        return pa.Table.from_pylist(rows, unmatched.select(id_columns).schema)

    grouped_edges = edges.select("component", "cost", "node", "other").groupBy(
        "component"
    )
    cogrouped = grouped_edges.cogroup(materialize(members).groupBy("component"))
    return cogrouped.applyInArrow(match_component, members.select(*id_columns).schema)


def _match_sequentially(
    edges: Iterable[dict], queues: dict[str, deque]
) -> Iterator[tuple]:
    """Pair the heads of linked queues in cost order, breaking ties by id."""
    for _, tied_edges in groupby(edges, itemgetter("cost")):
        adjacent_queues = defaultdict(list)
        for edge in tied_edges:
            adjacent_queues[edge["node"]].append(queues[edge["other"]])
        heap = [(queues[node][0], node) for node in adjacent_queues if queues[node]]
        heapify(heap)
        while heap:
            _, node = heappop(heap)
            if candidates := [queue for queue in adjacent_queues[node] if queue]:
                yield queues[node].popleft(), min(
                    candidates, key=itemgetter(0)
                ).popleft()
                if queues[node]:
                    heappush(heap, (queues[node][0], node))
