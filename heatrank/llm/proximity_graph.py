"""Per-shard proximity graph for maximum inner product search, built and queried in batches.

The graph follows Subramanya et al., "DiskANN", 2019. Pruning requires a distance metric, which the
inner product is not. The graph is therefore built on vectors inverted in the unit sphere, which
clusters the high-norm vectors that dominate search results (Zhou et al., "Möbius transformation for
fast inner product search on graph", 2019). Queries traverse it using the ordinary inner product.
"""

from dataclasses import dataclass

import numpy as np

BATCH_SIZE = 128
EXPANSIONS_PER_STEP = 4

# Searches start from a random sample of nodes and from the highest-norm vectors.
SPREAD_ENTRY_POINTS = 16
HIGH_NORM_ENTRY_POINTS = 16

# Relative norms are clamped to this minimum to prevent overflow during inversion.
MIN_NORM = 1e-50


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Pruning limits a node to ``degree`` edges; it may grow to 1.5 times that before being re-pruned.
    A candidate is pruned if it is ``relaxation`` times closer to a selected neighbour than to the
    node.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


class ProximityGraph:
    """A directed graph over distinct vectors. A trailing sentinel node represents missing edges."""

    def __init__(
        self, vectors: np.ndarray, edges: np.ndarray, entry_points: np.ndarray
    ):
        self.none = len(vectors)
        self.vectors = np.vstack(
            [vectors / np.abs(vectors).max(), np.zeros(vectors.shape[1])]
        )
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.edges = np.vstack([edges, np.full(edges.shape[1], self.none)])
        self.entries = entry_points

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> "ProximityGraph":
        """Build the graph in growing batches: find candidates, prune, and add reverse edges."""
        count = len(vectors)
        order = np.random.default_rng(0).permutation(count)
        graph = cls(
            vectors, np.full((count, settings.degree * 3 // 2), count), order[:1]
        )
        points = graph.vectors / np.square(np.maximum(graph.lengths, MIN_NORM))[:, None]
        # Add a coordinate so that maximizing the inner product minimizes Euclidean distance.
        augmented = np.column_stack([points, -np.square(points).sum(axis=1) / 2])
        num_inserted = 1
        while num_inserted < count:
            new_nodes = order[
                num_inserted : num_inserted + min(num_inserted, BATCH_SIZE)
            ]
            queries = np.column_stack([points[new_nodes], np.ones(len(new_nodes))])
            candidates = graph._beam_search(augmented, queries, settings.build_beam)
            graph._prune(points, new_nodes, candidates, settings)
            graph._link_back(points, new_nodes, settings)
            num_inserted += len(new_nodes)
            graph.entries = order[: min(num_inserted, SPREAD_ENTRY_POINTS)]
        graph.entries = np.union1d(
            graph.entries, np.argsort(graph.lengths[:-1])[-HIGH_NORM_ENTRY_POINTS:]
        )
        graph._enter_unreachable_parts()
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found for each query, unsorted."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._beam_search(self.vectors, scaled, beam_width)

    def _beam_search(
        self, points: np.ndarray, queries: np.ndarray, beam_width: int
    ) -> np.ndarray:
        """Expand the highest-scoring unexpanded nodes until the whole beam is expanded."""
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), self.none + 1), bool)
        visited[:, [self.none, *self.entries]] = True
        nodes = np.full((len(queries), max(beam_width, EXPANSIONS_PER_STEP)), self.none)
        scores = np.full(nodes.shape, -np.inf)
        unexpanded = np.full(nodes.shape, -np.inf)
        candidates = np.tile(self.entries, (len(queries), 1))
        candidate_scores = np.einsum("qd,ed->qe", queries, points[self.entries])
        while True:
            all_scores = np.hstack([scores, candidate_scores])
            best = np.argpartition(all_scores, candidates.shape[1], axis=1)[
                :, candidates.shape[1] :
            ]
            nodes = np.hstack([nodes, candidates])[rows, best]
            scores = all_scores[rows, best]
            unexpanded = np.hstack([unexpanded, candidate_scores])[rows, best]

            to_expand = np.argpartition(unexpanded, -EXPANSIONS_PER_STEP)[
                :, -EXPANSIONS_PER_STEP:
            ]
            is_open = unexpanded[rows, to_expand] > -np.inf
            if not is_open.any():
                return np.where(scores > -np.inf, nodes, self.none)
            unexpanded[rows, to_expand] = -np.inf
            targets = self.edges[np.where(is_open, nodes[rows, to_expand], self.none)]
            target_scores = np.full(targets.shape, -np.inf)
            for step in range(EXPANSIONS_PER_STEP):
                query, edge = np.nonzero(~visited[rows, targets[:, step]])
                unvisited = targets[query, step, edge]
                visited[query, unvisited] = True
                target_scores[query, step, edge] = np.einsum(
                    "nd,nd->n", queries[query], points[unvisited]
                )
            candidates = targets.reshape(len(queries), -1)
            candidate_scores = target_scores.reshape(len(queries), -1)

    def _prune(
        self,
        points: np.ndarray,
        nodes: np.ndarray,
        candidates: np.ndarray,
        settings: GraphSettings,
    ) -> None:
        """Link each node to its nearest candidates, skipping any a selected one makes redundant.

        A strict pass precedes the relaxed pass so that a dense cluster cannot use up all edges.
        """
        rows = np.arange(len(nodes))[:, None]
        offsets = points[candidates] - points[nodes, None]
        sq_dists = np.einsum("ncd,ncd->nc", offsets, offsets)
        order = np.argsort(np.where(candidates == self.none, np.inf, sq_dists), axis=1)
        candidates, sq_dists, offsets = (
            x[rows, order] for x in (candidates, sq_dists, offsets)
        )
        dot_products = offsets @ offsets.transpose(0, 2, 1)

        selected = np.zeros(candidates.shape, bool)
        free_slots = np.full(len(nodes), settings.degree)
        redundancy = np.where(candidates == self.none, np.inf, 0.0)
        for threshold in (1.0, settings.relaxation**2):
            for column in range(candidates.shape[1]):
                active = np.flatnonzero(
                    (redundancy[:, column] < threshold) & (free_slots > 0)
                )
                node_sq_dists = sq_dists[active]
                pair_sq_dists = (
                    node_sq_dists
                    + node_sq_dists[:, column, None]
                    - 2 * dot_products[active, column]
                )
                ratios = node_sq_dists / np.maximum(pair_sq_dists, MIN_NORM)
                redundancy[active] = np.maximum(redundancy[active], ratios)
                redundancy[active, column], selected[active, column] = np.inf, True
                free_slots[active] -= 1
        self._set_edges(nodes, np.where(selected, candidates, self.none))

    def _link_back(
        self, points: np.ndarray, new_nodes: np.ndarray, settings: GraphSettings
    ) -> None:
        """Add reverse edges to the new nodes, pruning neighbours that exceed the degree limit."""
        source, edge = np.nonzero(self.edges[new_nodes] != self.none)
        targets = self.edges[new_nodes[source], edge]
        order = np.argsort(targets, kind="stable")
        nodes, starts, counts = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        row = np.repeat(np.arange(len(nodes)), counts)
        reverse_edges = np.full((len(nodes), counts.max()), self.none)
        reverse_edges[row, np.arange(len(order)) - starts[row]] = new_nodes[
            source[order]
        ]

        merged = np.sort(np.hstack([self.edges[nodes], reverse_edges]), axis=1)
        degrees = (merged != self.none).sum(axis=1)
        within_limit = degrees <= self.edges.shape[1]
        self._set_edges(nodes[within_limit], merged[within_limit])
        to_prune = np.flatnonzero(~within_limit)
        for start in range(0, len(to_prune), BATCH_SIZE):
            batch = to_prune[start : start + BATCH_SIZE]
            self._prune(
                points, nodes[batch], merged[batch, : degrees[batch].max()], settings
            )

    def _set_edges(self, nodes: np.ndarray, targets: np.ndarray) -> None:
        sorted_targets = np.sort(targets, axis=1)[:, : self.edges.shape[1]]
        self.edges[nodes] = self.none
        self.edges[nodes, : sorted_targets.shape[1]] = sorted_targets

    def _enter_unreachable_parts(self) -> None:
        """Add entry points until every node is reachable, since pruning may disconnect some."""
        visited = np.arange(self.none + 1) == self.none
        frontier = self.entries
        while not visited.all():
            if not len(frontier):
                frontier = np.flatnonzero(~visited)[:1]
                self.entries = np.append(self.entries, frontier)
            visited[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[~visited[neighbours]]
