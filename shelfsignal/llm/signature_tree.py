"""A tree of token bitmaps for finding candidate pairs of similar sets within one task."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from shelfsignal.llm.arrays import counts_to_segment_ids

_FAN_OUT = 4
_BITS_PER_TOKEN = 16
_MAX_LEAF_BITS = 2**27
_WORD_BATCH_SIZE = 2**16


class Level(NamedTuple):
    """One tree level. Node ``n`` has up to ``_FAN_OUT`` children, starting at ``n * _FAN_OUT``.

    Each node stores the bitwise OR of its descendants' bitmaps and the range of their set sizes.
    ``hidden`` is the maximum collision count among those sets: the number of tokens that map to a
    bit already set by another token of the same set.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level."""
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        bitmaps = self.bitmaps[starts]
        for child in range(1, _FAN_OUT):
            children = self.bitmaps[child::_FAN_OUT]
            bitmaps[: len(children)] |= children
        return Level(
            bitmaps,
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.hidden, starts),
        )

    def most_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on the token overlap between sets under each pair of nodes."""
        overlap = np.minimum(self.hidden[left], self.hidden[right])
        batch_size = max(1, _WORD_BATCH_SIZE // self.bitmaps.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            overlap[batch] += _count_bits(
                self.bitmaps[left[batch]] & self.bitmaps[right[batch]]
            )
        return overlap


def build_tree(sizes: np.ndarray, tokens: np.ndarray) -> list[Level]:
    """Build the tree levels, from leaves to root, for concatenated sets of hashed tokens.

    Pruning is most effective when adjacent sets are similar.
    """
    num_bits = min(int(sizes.max()) * _BITS_PER_TOKEN, _MAX_LEAF_BITS // len(sizes))
    words_per_bitmap = max(1, num_bits // 64)
    bitmaps = np.zeros(len(sizes) * words_per_bitmap, np.uint64)
    word_indices = (
        counts_to_segment_ids(sizes) * words_per_bitmap
        + (tokens >> 6) % words_per_bitmap
    )
    np.bitwise_or.at(
        bitmaps, word_indices, np.uint64(1) << (tokens & 63).view(np.uint64)
    )
    bitmaps = bitmaps.reshape(-1, words_per_bitmap)
    levels = [Level(bitmaps, sizes, sizes, sizes - _count_bits(bitmaps))]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())
    return levels


def find_candidate_pairs(
    tree: list[Level], min_jaccard: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Self-join the tree top-down and return the set pairs that pass the size and overlap bounds."""
    left = right = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    for level in reversed(tree[:-1]):
        left = (left[:, None] * _FAN_OUT + left_child).ravel()
        right = (right[:, None] * _FAN_OUT + right_child).ravel()
        is_valid = (left <= right) & (right < len(level.bitmaps))
        left, right = left[is_valid], right[is_valid]

        min_overlap = min_required_overlap(
            level.smallest[left] + level.smallest[right], min_jaccard
        )
        is_candidate = (
            np.minimum(level.largest[left], level.largest[right]) >= min_overlap
        )
        is_candidate[is_candidate] = (
            level.most_overlap(left[is_candidate], right[is_candidate])
            >= min_overlap[is_candidate]
        )
        left = left[is_candidate]
        right = right[is_candidate]
    return left[left < right], right[left < right]


def min_required_overlap(size_sums: np.ndarray, min_jaccard: Fraction) -> np.ndarray:
    """Return the overlap two sets need to reach ``min_jaccard``, given the sum of their sizes."""
    ratio = min_jaccard / (1 + min_jaccard)
    return -(-size_sums * ratio.numerator // ratio.denominator)


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
