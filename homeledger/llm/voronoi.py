"""Voronoi partitioning for set similarity joins under Jaccard distance.

Pivots partition a region into Voronoi cells. If two sets within distance ``r`` fall in different
cells, then by the triangle inequality each is at most ``2 r`` further from the other's pivot than
from its own. Every matching pair therefore lies in exactly one cell, or in the window between two
cells (Jacox and Samet, 2008).

A region is either a self-join of all its members or a join of its left and right members.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, permutations, product
from typing import NamedTuple

import numpy as np

from homeledger.llm.arrays import mix64

ANY_SIDE, LEFT, RIGHT = range(3)
# Marks members of the ball around a pivot, which are known to be connected without comparison.
IN_BALL = 3

PIVOT_CANDIDATES = 16
# A split is accepted only if at most this fraction of the region's candidate pairs remains.
MAX_PAIR_SHARE = 0.75

_MAX_UNSPLIT_PAIRS = 3
_TILE_SIZE = 256
_TILE_COLUMNS = 8192
_ROUNDING_TOLERANCE = 1e-9

Sets = Sequence[np.ndarray]


class Region(NamedTuple):
    """A partition of the join, given as member indices and the join side of each member."""

    members: np.ndarray
    sides: np.ndarray

    @property
    def n_pairs(self) -> int:
        n_any, n_left, n_right, _ = np.bincount(self.sides, minlength=4).tolist()
        return n_any * (n_any - 1) // 2 + n_left * n_right


@dataclass(frozen=True)
class JaccardSpace:
    """A metric space of sets (sorted hash arrays) that match at similarity >= ``threshold``.

    With ``every_link``, balls are small enough that all their members match pairwise. Otherwise a
    ball holds every set that matches the pivot, which is sufficient for connected components.
    """

    threshold: Fraction
    every_link: bool = True

    @property
    def radius(self) -> float:
        return float(1 - self.threshold)

    def pivots(self, candidates: Sets) -> list[np.ndarray]:
        """Greedily select the most central candidates that are more than two radii apart.

        This spacing prevents a window from covering both of its cells.
        """
        distances = jaccard_distances(candidates, candidates)
        selected: list[int] = []
        for index in np.argsort(distances.sum(axis=1), kind="stable").tolist():
            if (distances[index, selected] > 2 * self.radius).all():
                selected.append(index)
        return [candidates[index] for index in selected]

    def split(
        self, sets: Sets, sides: np.ndarray, random_keys: np.ndarray, pivots: Sets
    ) -> Iterator[Region]:
        """Split a region, or any subset of it, into cells and windows ordered by ``pivots``.

        ``random_keys`` break ties to spread out members that are equidistant from several pivots.
        A self-join cell is split further into a ball and its surrounding shell.
        """

        def build_region(*masks_and_sides: tuple[np.ndarray, int]) -> Region:
            members = [np.flatnonzero(mask) for mask, _ in masks_and_sides]
            new_sides = np.repeat(
                [side for _, side in masks_and_sides], list(map(len, members))
            )
            return Region(np.concatenate(members), new_sides)

        distances = jaccard_distances(sets, pivots)
        min_distance = distances.min(axis=1)
        tiebreakers = mix64(
            random_keys.view(np.uint64)[:, None]
            + np.arange(len(pivots), dtype=np.uint64)
        )
        cell_ids = np.where(
            distances == min_distance[:, None], tiebreakers | 1, 0
        ).argmax(axis=1)
        in_window = (
            distances <= min_distance[:, None] + 2 * self.radius + _ROUNDING_TOLERANCE
        )

        is_self_join = sides[0] == ANY_SIDE
        ball_radius = self.radius / 2 if self.every_link else self.radius
        in_ball = min_distance <= max(ball_radius - _ROUNDING_TOLERANCE, 0)
        near_ball = min_distance <= ball_radius + self.radius + _ROUNDING_TOLERANCE
        left, right = sides != RIGHT, sides != LEFT
        for cell in range(len(pivots)):
            if is_self_join:
                ball = (cell_ids == cell) & in_ball
                shell = (cell_ids == cell) & ~in_ball
                yield build_region((ball, IN_BALL))
                yield build_region((ball, LEFT), (shell & near_ball, RIGHT))
                yield build_region((shell, ANY_SIDE))
            else:
                yield build_region(
                    ((cell_ids == cell) & left, LEFT),
                    ((cell_ids == cell) & right, RIGHT),
                )
        for a, b in (combinations if is_self_join else permutations)(
            range(len(pivots)), 2
        ):
            near_b = (cell_ids == a) & in_window[:, b]
            near_a = (cell_ids == b) & in_window[:, a]
            yield build_region((near_b & left, LEFT), (near_a & right, RIGHT))

    def join(
        self, sets: Sets, sides: np.ndarray, random_keys: np.ndarray
    ) -> np.ndarray:
        """Return the symmetric adjacency matrix of an in-memory region by recursive splitting."""
        adjacency = np.zeros((len(sets), len(sets)), bool)
        stack = [(Region(np.arange(len(sets)), sides), random_keys.view(np.uint64))]
        while stack:
            region, random_keys = stack.pop()
            members, sides = region
            if len(sides) and sides[0] == IN_BALL:
                adjacency[np.ix_(members, members)] = True
                continue
            if region.n_pairs > _MAX_UNSPLIT_PAIRS:
                member_sets = [sets[member] for member in members]
                pivots = self.pivots(
                    [member_sets[i] for i in np.argsort(random_keys)[:PIVOT_CANDIDATES]]
                )
                subregions = list(self.split(member_sets, sides, random_keys, pivots))
                if (
                    sum(subregion.n_pairs for subregion in subregions)
                    <= MAX_PAIR_SHARE * region.n_pairs
                ):
                    stack += [
                        (Region(members[idx], s), mix64(random_keys[idx]))
                        for idx, s in subregions
                        if len(idx)
                    ]
                    continue
            self._compare(sets, region, adjacency)
        np.fill_diagonal(adjacency, False)
        return adjacency | adjacency.T

    def _compare(self, sets: Sets, region: Region, adjacency: np.ndarray) -> None:
        """Record the region's matches in ``adjacency`` by exact comparison in bounded tiles."""
        left, right = (region.members[region.sides != other] for other in (RIGHT, LEFT))
        for a, b in product(
            range(0, len(left), _TILE_SIZE), range(0, len(right), _TILE_SIZE)
        ):
            if a <= b or region.sides[0] != ANY_SIDE:
                rows, columns = left[a : a + _TILE_SIZE], right[b : b + _TILE_SIZE]
                intersection, union = _intersection_and_union_sizes(
                    [sets[i] for i in rows], [sets[i] for i in columns]
                )
                is_match = (
                    self.threshold.denominator * intersection
                    >= self.threshold.numerator * union
                )
                adjacency[np.ix_(rows, columns)] = is_match


def jaccard_distances(left: Sets, right: Sets) -> np.ndarray:
    """Return pairwise Jaccard distances between the non-empty sets in ``left`` and ``right``."""
    intersection, union = _intersection_and_union_sizes(left, right)
    return 1 - intersection / union


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _intersection_and_union_sizes(
    left: Sets, right: Sets
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise intersection and union sizes from incidence matrices of common elements."""
    sizes = np.array([len(elements) for elements in (*left, *right)])
    elements = np.concatenate([*left, *right])
    order = np.argsort(elements)
    rows, elements = np.repeat(np.arange(len(sizes)), sizes)[order], elements[order]
    element_ids = np.cumsum(np.append(False, elements[1:] != elements[:-1]))
    on_side = np.zeros((2, element_ids[-1] + 1), bool)
    on_side[(rows >= len(left)).view(np.uint8), element_ids] = True
    is_common = on_side.all(axis=0)
    rows = rows[is_common[element_ids]]
    element_ids = element_ids[is_common[element_ids]]
    columns = np.cumsum(is_common)[element_ids] - 1
    n_columns = int(is_common.sum())

    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _TILE_COLUMNS):
        tile = slice(*np.searchsorted(columns, [start, start + _TILE_COLUMNS]))
        incidence = np.zeros(
            (len(sizes), min(_TILE_COLUMNS, n_columns - start)), np.float32
        )
        incidence[rows[tile], columns[tile] - start] = 1
        intersection += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
            np.int64
        )
    return intersection, sizes[: len(left), None] + sizes[len(left) :] - intersection
