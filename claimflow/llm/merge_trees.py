"""Apply BPE merges in rank order using a segment tree over adjacent pairs, whose root is the next pair to merge.

``merge_pairs`` processes a single piece. ``merge_pairs_batch`` is vectorized over many short pieces, one tree each.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from claimflow.llm.arrays import lengths_to_offsets, to_list_array, concat_ranges

# A leaf packs a pair's rank (high bits) and position (low bits), so the minimum is the leftmost lowest-rank pair.
_POSITION_BITS = 32
_NO_MERGE = 1 << 59
_SEPARATOR_ID = -1


def merge_pairs(
    ids: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent tokens in O(n log n), lowest rank first and leftmost on ties.

    ``ranks[a][b]`` is the rank of the pair (a, b), and ``merged_ids[rank]`` is the id of the merged token.
    """
    num_tokens = len(ids)
    if num_tokens < 2:
        return ids
    tree = [_NO_MERGE] * (2 * num_tokens)

    def update(position: int, rank: int | None) -> None:
        node = num_tokens + position
        min_key = _NO_MERGE if rank is None else rank << _POSITION_BITS | position
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    for position in range(num_tokens - 1):
        update(position, ranks[ids[position]].get(ids[position + 1]))
    tokens = [*ids, None]
    next_pos = list(range(1, num_tokens + 2))
    prev_pos = list(range(-1, num_tokens))
    while tree[1] != _NO_MERGE:
        rank, left = divmod(tree[1], 1 << _POSITION_BITS)
        right, token = next_pos[left], merged_ids[rank]
        before, after = prev_pos[left], next_pos[right]
        tokens[left], tokens[right], next_pos[left], prev_pos[after] = (
            token,
            None,
            after,
            left,
        )
        update(right, None)
        if before >= 0:
            update(before, ranks[tokens[before]].get(token))
        update(left, ranks[token].get(tokens[after]))
    return [token for token in tokens if token is not None]


class MergeTable:
    """Vectorized lookup table for the ``ranks`` and ``merged_ids`` used by ``merge_pairs``."""

    def __init__(self, ranks: list[dict[int, int]], merged_ids: list[int]):
        rank_by_pair = {
            left << 32 | right: rank
            for left, right_ranks in enumerate(ranks)
            for right, rank in right_ranks.items()
        }
        self._pairs = pd.Index(list(rank_by_pair), np.int64)
        self._leaves = np.array(
            [*(rank << _POSITION_BITS for rank in rank_by_pair.values()), _NO_MERGE]
        )
        self.merged_ids = np.array(merged_ids, np.int64)

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the leaf key for each token pair. Unknown pairs get index -1, which selects the ``_NO_MERGE`` sentinel."""
        return self._leaves[self._pairs.get_indexer(left << 32 | right)] | positions


def merge_pairs_batch(
    ids: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> pa.ListArray:
    """Vectorized ``merge_pairs`` for concatenated pieces of similar length. Each iteration merges every tree's root pair.

    Each piece occupies a row of slots padded with at least one separator, so no pair spans two pieces. The
    trees are stored together, with one array per level.
    """
    height = int(lengths.max()).bit_length()
    slots = np.arange(len(lengths) << height)
    tokens = np.full(len(slots), _SEPARATOR_ID)
    next_pos = np.roll(slots, -1)
    prev_pos = np.roll(slots, 1)
    occupied_slots = concat_ranges(slots[:: 1 << height], lengths)
    tokens[occupied_slots] = ids

    def compute_leaves(positions: np.ndarray) -> np.ndarray:
        return table.leaves(tokens[positions], tokens[next_pos[positions]], positions)

    levels = [np.full(len(slots), _NO_MERGE)]
    levels[0][occupied_slots] = compute_leaves(occupied_slots)
    for _ in range(height):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

    def update(nodes: np.ndarray, min_keys: np.ndarray | int) -> None:
        levels[0][nodes] = min_keys
        for child_level, parent_level in pairwise(levels):
            min_keys = np.minimum(min_keys, child_level[nodes ^ 1])
            nodes = nodes >> 1
            parent_level[nodes] = min_keys

    while len(roots := levels[-1][levels[-1] < _NO_MERGE]):
        left = roots & ((1 << _POSITION_BITS) - 1)
        right = next_pos[left]
        before, after = prev_pos[left], next_pos[right]
        tokens[left], tokens[right] = (
            table.merged_ids[roots >> _POSITION_BITS],
            _SEPARATOR_ID,
        )
        next_pos[left], prev_pos[after] = after, left
        update(right, _NO_MERGE)
        update(before, compute_leaves(before))
        update(left, compute_leaves(left))
    is_token = tokens != _SEPARATOR_ID
    return to_list_array(
        tokens[is_token].astype(np.int32),
        lengths_to_offsets(is_token.reshape(len(lengths), -1).sum(axis=1)),
    )
