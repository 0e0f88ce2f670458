"""A Vamana-style proximity graph over unit vectors (Subramanya et al., 2019).

Points are inserted in batches. A greedy search for each point collects the nodes it expands as
candidate neighbours, and robust pruning drops those already covered by a closer selected neighbour.
All searches in a batch run in lockstep as vectorized array operations.
"""

from dataclasses import dataclass

import numpy as np

from homeledger.llm.arrays import concat_ranges, find_runs

NO_NODE = -1

# Maximum number of array elements that one batch may gather at a time.
_BATCH_ELEMENTS = 1 << 21
# A beam entry packs distance, node ID and an "expanded" bit into an integer that sorts by distance.
_EMPTY_ENTRY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class GraphSettings:
    """Build parameters: ``degree`` is the maximum out-degree and ``build_width`` the beam width.

    An edge is pruned if a selected neighbour is ``relaxation`` times closer to its target. Values
    above 1 retain longer edges, which shorten search paths.
    """

    degree: int = 32
    build_width: int = 64
    relaxation: float = 1.2


@dataclass
class Graph:
    """Unit vectors, their adjacency lists padded with ``NO_NODE``, and the search entry points."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, settings: GraphSettings) -> "Graph":
        """Build a graph over ``points`` in which every node is reachable from an entry point."""
        medoid = np.argmax(points @ points.mean(axis=0))
        # Extra capacity lets a node accumulate reverse edges before it has to be pruned again.
        edges = np.full((len(points), settings.degree * 3 // 2 + 1), NO_NODE, np.int32)
        graph = cls(points, edges, np.array([medoid]))
        pending = np.random.default_rng(0).permutation(
            np.delete(np.arange(len(points)), medoid)
        )
        while len(pending):
            n_inserted = len(points) - len(pending)
            batch_size = min(
                1 + n_inserted // 8, graph._batch_size(2 * settings.build_width)
            )
            graph._insert(pending[:batch_size], settings)
            pending = pending[batch_size:]
        overfull_nodes = np.flatnonzero(edges[:, settings.degree] != NO_NODE)
        graph._prune(overfull_nodes, edges[overfull_nodes], settings)
        graph.edges = edges[:, : settings.degree]
        graph._enter_every_part()
        return graph

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return the ``width`` nearest nodes found by beam search for each query, nearest first."""
        batch_size = self._batch_size(width)
        batches = (
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        )
        return np.vstack([self._walk(batch, width)[0] for batch in batches])

    def _batch_size(self, n_nodes: int) -> int:
        return max(1, _BATCH_ELEMENTS // (n_nodes * max(n_nodes, self.points.shape[1])))

    def _walk(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search and return each query's final beam and the nodes it expanded."""
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, NO_NODE] = True
        beams = np.full((len(queries), width), _EMPTY_ENTRY)
        active = np.arange(len(queries))
        frontier = np.tile(self.entries, (len(queries), 1))
        expanded = []
        while len(active):
            is_new = ~visited[active[:, None], frontier]
            visited[active[:, None], frontier] = True
            distances = _squared_distances(
                self.points[frontier], queries[active, None]
            )[:, :, 0]
            beam_entries = distances.view(np.uint32).astype(np.uint64) << 32
            beam_entries = np.where(
                is_new, beam_entries | frontier.astype(np.uint64) << 1, _EMPTY_ENTRY
            )
            merged = np.sort(np.hstack([beams[active], beam_entries]), axis=1)[
                :, :width
            ]
            beams[active] = merged

            is_unexpanded = merged & 1 == 0
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            nearest = is_unexpanded[has_unexpanded].argmax(axis=1)
            beams[active, nearest] |= 1
            expanded.append(np.full(len(queries), NO_NODE, np.int32))
            expanded[-1][active] = _decode_node_ids(beams[active, nearest])
            frontier = self.edges[expanded[-1][active]]
        return _decode_node_ids(beams), np.stack(expanded, axis=1)

    def _insert(self, nodes: np.ndarray, settings: GraphSettings) -> None:
        self._prune(
            nodes, self._walk(self.points[nodes], settings.build_width)[1], settings
        )
        rows, slots = np.nonzero(self.edges[nodes] != NO_NODE)
        sources = nodes[rows]
        targets = self.edges[nodes[rows], slots]
        order = np.argsort(targets, kind="stable")
        starts, n_added = find_runs(targets[order])
        targets = targets[order][starts]

        capacity = self.edges.shape[1]
        adjacency = np.pad(
            self.edges[targets], ((0, 0), (0, n_added.max())), constant_values=NO_NODE
        )
        free_slots = concat_ranges((adjacency != NO_NODE).sum(axis=1), n_added)
        adjacency[np.repeat(np.arange(len(targets)), n_added), free_slots] = sources[
            order
        ]
        self.edges[targets] = adjacency[:, :capacity]
        overflows = adjacency[:, capacity] != NO_NODE
        self._prune(targets[overflows], adjacency[overflows], settings)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Replace the out-edges of ``nodes`` with a diverse subset of their ``candidates``."""
        batch_size = self._batch_size(candidates.shape[1])
        for start in range(0, len(nodes), batch_size):
            batch = nodes[start : start + batch_size]
            selected = self._diverse(
                batch, candidates[start : start + batch_size], settings
            )
            self.edges[batch] = NO_NODE
            self.edges[batch, : settings.degree] = selected

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ):
        """Select candidates nearest first, skipping any covered by an already selected neighbour.

        A strict pass runs first and a relaxed pass fills the remaining slots, so that a dense
        cluster of nearby points cannot displace the few edges that lead out of it.
        """
        rows = np.arange(len(nodes))
        points = self.points[candidates]
        dist_to_node = _squared_distances(points, self.points[nodes, None])[:, :, 0]
        dist_to_node[candidates == NO_NODE] = np.inf
        pairwise_dist = _squared_distances(points, points)
        dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
        selected = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
        n_selected = np.zeros(len(nodes), np.int64)
        for relaxation in (1, settings.relaxation):
            while True:
                eligible_dist = np.where(
                    relaxation**2 * dist_to_selected > dist_to_node,
                    dist_to_node,
                    np.inf,
                )
                nearest = eligible_dist.argmin(axis=1)
                can_select = np.isfinite(eligible_dist[rows, nearest]) & (
                    n_selected < settings.degree
                )
                if not can_select.any():
                    break
                selected_idx = rows[can_select], nearest[can_select]
                selected[can_select, n_selected[can_select]] = candidates[selected_idx]
                n_selected += can_select
                dist_to_node[selected_idx] = np.inf
                dist_to_selected[can_select] = np.minimum(
                    dist_to_selected[can_select], pairwise_dist[selected_idx]
                )
        return selected

    def _enter_every_part(self) -> None:
        """Add entry points until every node is reachable, since pruning can disconnect nodes."""
        is_reached = np.append(np.zeros(len(self.points), bool), True)
        frontier = self.entries
        while not is_reached.all():
            if not len(frontier):
                frontier = np.flatnonzero(~is_reached)[:1]
                self.entries = np.append(self.entries, frontier)
            is_reached[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[~is_reached[frontier]]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between the unit vectors of each left/right matrix pair."""
    return np.abs(2 - 2 * (left @ right.transpose(0, 2, 1)))


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return beam_entries.astype(np.int32) >> 1
