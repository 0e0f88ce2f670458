"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort is fast when suffixes differ early, but needs one pass per word of a long common
prefix. It therefore stops at a shallow depth, and groups that are still tied are sorted with blind
tries, which skip a common prefix in one comparison.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from homeledger.llm.arrays import (
    chunk_by_weight,
    sliding_uint64_words,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

SHALLOW_DEPTH = 24

_WORD_BYTES = 8
# Buckets are sorted in batches sized so that the compared bytes fit in the CPU cache.
_BATCH_BYTES = 1 << 21


class _UnsortedGroups(NamedTuple):
    """Ranges of the suffix array that are not yet fully sorted."""

    starts: np.ndarray
    sizes: np.ndarray

    def places(self) -> np.ndarray:
        return concat_ranges(self.starts, self.sizes)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each group's value once per suffix in that group."""
        return np.repeat(values, self.sizes, axis=0)

    def middles(self) -> np.ndarray:
        """Return the index of each group's middle suffix within :meth:`places`."""
        return lengths_to_offsets(self.sizes)[:-1] + (self.sizes >> 1)


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of ``suffixes`` (offsets into ``data``) by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the suffix array and a mask of the
    entries whose first ``depth`` bytes equal those of the previous entry in the same bucket.
    """
    suffix_array = suffixes.copy()
    is_tied = np.zeros(len(suffixes), bool)
    if not len(suffix_array):
        return suffix_array, is_tied
    shallow_depth = min(shallow_depth, depth - 1) // _WORD_BYTES * _WORD_BYTES
    words = sliding_uint64_words(data, ">u8")
    tails = sliding_window_view(data[shallow_depth:], depth - shallow_depth)
    needs_sort = bucket_sizes > 1
    starts = lengths_to_offsets(bucket_sizes)[:-1][needs_sort]
    sizes = bucket_sizes[needs_sort]
    for batch in chunk_by_weight(sizes * depth, _BATCH_BYTES):
        tied_groups = _multikey_quicksort(
            words,
            suffix_array,
            _UnsortedGroups(starts[batch], sizes[batch]),
            shallow_depth,
        )
        _blind_trie_sort(tails, suffix_array, is_tied, tied_groups)
    return suffix_array, is_tied


def _multikey_quicksort(
    words: np.ndarray, suffix_array: np.ndarray, groups: _UnsortedGroups, max_depth: int
):
    """Sort ``groups`` in place by their first ``max_depth`` bytes, and return those still tied.

    Each step does a three-way partition of every group around a pivot word. Only the partition
    equal to the pivot advances to the next word.
    """
    depths = np.zeros(len(groups.sizes), np.int64)
    tied_groups = []
    while True:
        at_max_depth = depths >= max_depth
        tied_groups.append(
            _UnsortedGroups(groups.starts[at_max_depth], groups.sizes[at_max_depth])
        )
        groups = _UnsortedGroups(
            groups.starts[~at_max_depth], groups.sizes[~at_max_depth]
        )
        depths = depths[~at_max_depth]
        if not len(depths):
            return _UnsortedGroups(*map(np.concatenate, zip(*tied_groups, strict=True)))
        indices = groups.places()
        suffixes = suffix_array[indices]
        group_ids = groups.spread(np.arange(len(depths)))
        keys = words[suffixes + depths[group_ids]].astype(np.uint64)
        pivots = keys[groups.middles()][group_ids]
        partition_ids = (group_ids << 2) + (keys >= pivots) + (keys > pivots)
        order = np.argsort(partition_ids, kind="stable")
        suffix_array[indices], partition_ids = suffixes[order], partition_ids[order]

        run_starts, sizes = find_runs(partition_ids)
        run_starts = run_starts[sizes > 1]
        sizes = sizes[sizes > 1]
        groups = _UnsortedGroups(indices[run_starts], sizes)
        partition_ids = partition_ids[run_starts]
        depths = depths[partition_ids >> 2] + _WORD_BYTES * (partition_ids & 3 == 1)


def _blind_trie_sort(
    tails: np.ndarray,
    suffix_array: np.ndarray,
    is_tied: np.ndarray,
    groups: _UnsortedGroups,
):
    """Sort each group into the leaf order of its blind trie, and mark suffixes that share a leaf.

    A blind trie stores only the depth of each branch and the byte on each edge. It is built one
    root-to-leaf path at a time: comparing a subtree's suffixes with a single leaf gives the depth
    and byte at which each diverges from that path. Suffixes that diverge on the same edge form a
    subtree for the next step. The resulting order is: subtrees with a smaller byte by increasing
    depth, then the leaf, then subtrees with a larger byte by decreasing depth.
    """
    height = tails.shape[1]
    while len(groups.sizes):
        indices = groups.places()
        suffixes = suffix_array[indices]
        rows = np.arange(len(indices))
        suffix_bytes = tails[suffixes]
        leaf_bytes = groups.spread(suffix_bytes[groups.middles()])
        branch_depth = (suffix_bytes != leaf_bytes).argmax(axis=1)
        edge = suffix_bytes[rows, branch_depth]
        leaf_edge = leaf_bytes[rows, branch_depth]
        branch_rank = np.where(
            edge < leaf_edge, branch_depth, 2 * height - branch_depth
        )
        branch_rank[edge == leaf_edge] = height
        group_ids = groups.spread(np.arange(len(groups.sizes)))
        subtree_keys = (group_ids * (2 * height + 1) + branch_rank) << 8 | edge
        order = np.argsort(subtree_keys, kind="stable")
        suffix_array[indices] = suffixes[order]

        at_leaf = branch_rank[order] == height
        run_starts, sizes = find_runs(subtree_keys[order])
        needs_sort = (sizes > 1) & ~at_leaf[run_starts]
        at_leaf[run_starts] = False
        is_tied[indices] = at_leaf
        groups = _UnsortedGroups(indices[run_starts[needs_sort]], sizes[needs_sort])
