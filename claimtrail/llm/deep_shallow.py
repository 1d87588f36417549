"""Deep-shallow suffix sorting within a single task (Manzini and Ferragina, Algorithmica 2004).

Multikey quicksort orders most suffixes by their first few bytes. Groups that are still tied have
long common prefixes, which make quicksort slow, so they are sorted with blind tries. Each step is
vectorized across all unresolved groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from claimtrail.llm.chunks import run_start_mask

SHALLOW_DEPTH = 16

_KEY_BYTES = 8
_COMPARISON_BATCH_SIZE = 8_192


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by bucket and then by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long. Returns the suffix array, as indices into
    `starts`, and a mask of the entries that differ from their predecessor. The sort is stable.
    """
    suffix_array = _SuffixArray(starts, buckets)
    shallow_depth = min(shallow_depth, depth) // _KEY_BYTES * _KEY_BYTES
    _multikey_quicksort(suffix_array, data, shallow_depth)
    _blind_trie_sort(suffix_array, data, shallow_depth, depth)
    return suffix_array.order, suffix_array.heads


class _SuffixArray:
    """A partially sorted suffix array of ordered groups; `heads` marks the start of each group."""

    def __init__(self, starts: np.ndarray, buckets: np.ndarray):
        self._starts = starts
        self.order = np.argsort(buckets, kind="stable")
        self.heads = run_start_mask(buckets[self.order])

    def starts(self, indices: np.ndarray) -> np.ndarray:
        return self._starts[self.order[indices]]

    def is_tied(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        is_group_start = self.heads[indices]
        return ~(is_group_start & np.roll(is_group_start, -1))

    def groups(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        group_starts = np.flatnonzero(self.heads[indices])
        return group_starts, np.diff(group_starts, append=len(indices))

    def split(self, indices: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
        """Split the complete groups at `indices` by partition id and return the permutation."""
        keys = (np.cumsum(self.heads[indices]) << 32) | partition_ids
        permutation = np.argsort(keys, kind="stable")
        self.order[indices] = self.order[indices[permutation]]
        self.heads[indices] = run_start_mask(keys[permutation])
        return permutation


def _multikey_quicksort(
    suffix_array: _SuffixArray, data: np.ndarray, depth: int
) -> None:
    """Partition groups three ways; only suffixes equal to the pivot advance to the next key."""
    indices = np.flatnonzero(suffix_array.is_tied())
    if not depth or not len(indices):
        return
    keys_by_offset = (
        sliding_window_view(data, _KEY_BYTES).view(">u8")[:, 0].astype(np.uint64)
    )
    sorted_depth = np.zeros(len(indices), np.int64)
    while len(indices):
        keys = keys_by_offset[suffix_array.starts(indices) + sorted_depth]
        group_starts, group_sizes = suffix_array.groups(indices)
        pivots = np.repeat(keys[group_starts + group_sizes // 2], group_sizes)
        equals_pivot = keys == pivots
        permutation = suffix_array.split(indices, equals_pivot + 2 * (keys > pivots))
        sorted_depth = (sorted_depth + _KEY_BYTES * equals_pivot)[permutation]
        is_unresolved = suffix_array.is_tied(indices) & (sorted_depth < depth)
        indices = indices[is_unresolved]
        sorted_depth = sorted_depth[is_unresolved]


def _blind_trie_sort(
    suffix_array: _SuffixArray, data: np.ndarray, prefix_length: int, depth: int
) -> None:
    """Sort groups that share their first `prefix_length` bytes by inserting them into blind tries.

    A blind trie node stores only its branching depth and the byte on each branch. Each group's
    trie starts with its first suffix as the only leaf. In each iteration, every pending suffix is
    compared once with its current leaf to find the depth and byte at which it diverges. The first
    suffix on a new branch becomes that branch's leaf, and the others are compared with it next.
    Tries are stored flattened in leaf order: smaller branches from the root down, then the leaf
    and the suffixes equal to it, then larger branches from the leaf up.
    """
    indices = np.flatnonzero(suffix_array.is_tied())
    length = depth - prefix_length
    while length and len(indices):
        suffix_starts = suffix_array.starts(indices) + prefix_length
        group_starts, group_sizes = suffix_array.groups(indices)
        leaf_starts = np.repeat(suffix_starts[group_starts], group_sizes)
        branch_depth = _first_difference(data, suffix_starts, leaf_starts, length)
        suffix_byte = data[suffix_starts + branch_depth]
        leaf_byte = data[leaf_starts + branch_depth]
        has_mismatch = suffix_byte != leaf_byte
        node_rank = np.where(
            suffix_byte < leaf_byte, branch_depth, 2 * length - branch_depth
        )
        permutation = suffix_array.split(
            indices, np.where(has_mismatch, node_rank << 8 | suffix_byte, length << 8)
        )
        indices = indices[suffix_array.is_tied(indices) & has_mismatch[permutation]]


def _first_difference(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the first mismatch offset for each pair of `length`-byte strings, or 0 if equal."""
    strings = sliding_window_view(data, length)
    offsets = np.zeros(len(left_starts), np.int64)
    pair_indices = np.flatnonzero(left_starts != right_starts)
    for batch_start in range(0, len(pair_indices), _COMPARISON_BATCH_SIZE):
        batch = pair_indices[batch_start : batch_start + _COMPARISON_BATCH_SIZE]
        offsets[batch] = (
            strings[left_starts[batch]] != strings[right_starts[batch]]
        ).argmax(axis=1)
    return offsets
