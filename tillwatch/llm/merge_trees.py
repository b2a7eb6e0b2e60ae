"""Byte-pair merging with segment trees, vectorized across many pieces of text.

Each piece has a tree whose leaves are its adjacent token pairs, compared by merge rank and then by position. Internal
nodes hold the minimum of their children, so the root is the leftmost pair with the lowest rank. Merging it updates
three leaves and their ancestors, so a piece of ``n`` bytes takes ``O(n log n)`` time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillwatch.llm.words import offsets, expand_segments
from tillwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

GONE = -1

_NO_MERGE = 2**62
_LOW = 2**32 - 1
_FOREST_LEAVES = 2**16
# Maximum tree height to vectorize. Taller trees are rare, and on small batches NumPy is 10x slower than plain Python.
_TALLEST_IN_STEP = 10


@dataclass(frozen=True)
class MergeRules:
    """BPE merge table: sorted token id ``pairs``, their ``ranks``, and the merged token for each rank (``makes``)."""

    pairs: np.ndarray
    ranks: np.ndarray
    makes: np.ndarray
    rank_of: dict[int, int]

    @classmethod
    def of(cls, rules: np.ndarray) -> "MergeRules":
        """Build the merge table from rows of (left, right, merged) token ids, ordered by rank."""
        pairs = np.append(rules[:, 0] << 32 | rules[:, 1], _NO_MERGE)
        ranks = np.argsort(pairs, kind="stable")
        return cls(
            pairs[ranks],
            ranks,
            rules[:, 2],
            {pair: rank for rank, pair in enumerate(pairs[:-1].tolist())},
        )

    def apply(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges within each concatenated piece. A merge writes its token on the left, ``GONE`` on the right."""
        result, starts = tokens.copy(), offsets(lengths)
        for height, batch in _batch_by_tree_height(lengths):
            tree_idx, leaf_idx = expand_segments(lengths[batch])
            token_positions = starts[batch][tree_idx] + leaf_idx
            leaf_positions = tree_idx << height | leaf_idx
            forest = np.full(len(batch) << height, GONE, np.int64)
            forest[leaf_positions] = tokens[token_positions]
            if height <= _TALLEST_IN_STEP:
                self._merge_in_step(forest, height)
            else:
                forest = np.concatenate(
                    [
                        self._merge_alone(piece.tolist())
                        for piece in np.split(forest, len(batch))
                    ]
                )
            result[token_positions] = forest[leaf_positions]
        return result

    def _merge_in_step(self, tokens: np.ndarray, height: int) -> None:
        positions = np.arange(len(tokens))
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)
        levels = [self._leaves(positions, tokens, tokens[next_pos])]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        roots = levels[-1]
        while len(roots := roots[roots != _NO_MERGE]):
            left = roots & _LOW
            right = next_pos[left]
            successor = next_pos[right]
            tokens[left], tokens[right] = self.makes[roots >> 32], GONE
            next_pos[left], prev_pos[successor] = successor, left
            changed = np.concatenate([prev_pos[left], left, right])
            levels[0][changed] = self._leaves(
                changed, tokens[changed], tokens[next_pos[changed]]
            )
            for children, parents in pairwise(levels):
                min_keys = np.minimum(children[changed], children[changed ^ 1])
                changed >>= 1
                parents[changed] = min_keys
            roots = levels[-1][left >> height]

    def _merge_alone(self, tokens: list[int]) -> list[int]:
        size = len(tokens)
        merged_tokens = self.makes.tolist()
        prev_pos = [size - 1, *range(size - 1)]
        next_pos = [*range(1, size), 0]
        tree = [_NO_MERGE] * (2 * size)

        def update(position: int) -> None:
            rank = self.rank_of.get(tokens[position] << 32 | tokens[next_pos[position]])
            node = size + position
            min_key = _NO_MERGE if rank is None else rank << 32 | position
            while node and tree[node] != min_key:
                tree[node] = min_key
                if tree[node ^ 1] < min_key:
                    min_key = tree[node ^ 1]
                node >>= 1

        for position in range(size):
            update(position)
        while (root := tree[1]) != _NO_MERGE:
            left = root & _LOW
            right = next_pos[left]
            successor = next_pos[right]
            tokens[left], tokens[right] = merged_tokens[root >> 32], GONE
            next_pos[left], prev_pos[successor] = successor, left
            for position in (right, prev_pos[left], left):
                update(position)
        return tokens

    def _leaves(
        self, places: np.ndarray, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> np.ndarray:
        pairs = left_tokens << 32 | right_tokens
        rule_idx = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[rule_idx] == pairs,
            self.ranks[rule_idx] << 32 | places,
            _NO_MERGE,
        )


def _batch_by_tree_height(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield bounded batches of pieces with equal tree height. A padding leaf keeps pairs from spanning two pieces."""
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights).tolist():
        piece_indices = np.flatnonzero(heights == height)
        batch_size = max(1, _FOREST_LEAVES >> height)
        for start in range(0, len(piece_indices), batch_size):
            yield height, piece_indices[start : start + batch_size]
