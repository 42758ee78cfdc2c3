"""Signature trees: one task's share of the Jaccard join.

A leaf is a set, with a bitmap that has the bit of each of its tokens. An inner node has the OR of its children's
bitmaps and the range of their sizes. Two sets below two nodes cannot share more tokens than the nodes share bits,
plus the tokens that hide behind another token's bit, so a pair of nodes is opened only if that could be enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
BITS_PER_TOKEN = 8

# A step of the traversal compares about this many 64-bit words.
_STEP_WORDS = 2**17


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Whether sets of these sizes and this overlap have a Jaccard similarity of `percent` or more.

    The arguments may be numbers, arrays or columns.
    """
    return (100 + percent) * overlap >= percent * (size + other_size)


class Level(NamedTuple):
    """The nodes of one height. Node `i` is the parent of the nodes from `FAN_OUT * i` on in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> Level:
        families = np.arange(0, len(self.bitmaps), FAN_OUT)
        combiners = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return Level(
            *(
                combine.reduceat(values, families)
                for combine, values in zip(combiners, self)
            )
        )

    def take(self, nodes: np.ndarray) -> Level:
        return Level(*(values[nodes] for values in self))


class SignatureTree:
    """A tree over non-empty sorted arrays of distinct tokens. Sets of the same label are known to be connected."""

    def __init__(
        self,
        labels: Sequence[int],
        sets: Sequence[np.ndarray],
        words: int | None = None,
    ):
        sizes = np.array([len(tokens) for tokens in sets])
        order = np.lexsort((labels, sizes))
        self.labels = np.asarray(labels)[order]
        self.sets = [sets[index] for index in order]
        sizes = sizes[order]
        self.words = words or int(BITS_PER_TOKEN * sizes.mean()) // 64 + 1

        bits = np.concatenate(self.sets) % (64 * self.words)
        bitmaps = np.zeros((len(sets), self.words), np.uint64)
        places = np.repeat(np.arange(len(sets)) * self.words, sizes) + bits // 64
        np.bitwise_or.at(
            bitmaps.reshape(-1), places, np.uint64(1) << (bits % 64).astype(np.uint64)
        )
        self.levels = [Level(bitmaps, sizes, sizes, sizes - _count_bits(bitmaps))]
        while len(self.levels[-1].bitmaps) > 1:
            self.levels.append(self.levels[-1].parents())

    def links(self, other: SignatureTree, percent: int) -> dict[int, int]:
        """Map each label that similar sets connect to a smaller one to the smallest. `other` may be this tree.

        Candidates are checked on their tokens, unless the links found so far already connect them.
        """
        labels, classes = np.unique(
            np.concatenate([self.labels, other.labels]), return_inverse=True
        )
        mine = classes[: len(self.sets)]
        theirs = classes[len(self.sets) :]
        root = np.arange(len(labels))
        for left, right in self.candidates(other, percent):
            apart = root[mine[left]] != root[theirs[right]]
            for i, j in zip(left[apart].tolist(), right[apart].tolist()):
                low, high = sorted((root[mine[i]], root[theirs[j]]))
                if low != high and _are_similar(self.sets[i], other.sets[j], percent):
                    root[root == high] = low
            if not root.any():
                break
        return {
            label: smallest
            for label, smallest in zip(labels.tolist(), labels[root].tolist())
            if label != smallest
        }

    def candidates(
        self, other: SignatureTree, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Descend both trees together, and yield blocks of the pairs of leaves that no bound rules out."""
        step = max(1, _STEP_WORDS // self.words)
        top = np.zeros(1, np.int64)
        pending = [(len(self.levels) - 1, len(other.levels) - 1, top, top)]
        while pending:
            height, other_height, left, right = pending.pop()
            a = self.levels[height].take(left)
            b = other.levels[other_height].take(right)
            overlap = _count_bits(a.bitmaps & b.bitmaps) + np.minimum(
                a.hidden, b.hidden
            )
            possible = meets_jaccard_threshold(
                np.minimum.reduce([overlap, a.largest, b.largest]),
                a.smallest,
                b.smallest,
                percent,
            )
            if other is self:
                possible &= left <= right if height else left < right
            left, right = left[possible], right[possible]
            if not height and not other_height:
                yield left, right
                continue
            left, right = np.broadcast_arrays(
                self._children(height, left)[:, :, None],
                other._children(other_height, right)[:, None, :],
            )
            present = (left >= 0) & (right >= 0)
            left, right, below = (
                left[present],
                right[present],
                (max(height - 1, 0), max(other_height - 1, 0)),
            )
            pending += [
                (*below, left[at : at + step], right[at : at + step])
                for at in range(0, len(left), step)
            ]

    def _children(self, height: int, nodes: np.ndarray) -> np.ndarray:
        """A row of children for each node, with -1 where one is missing. A leaf stands for itself."""
        if not height:
            return nodes[:, None]
        children = FAN_OUT * nodes[:, None] + np.arange(FAN_OUT)
        return np.where(children < len(self.levels[height - 1].bitmaps), children, -1)


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _are_similar(tokens: np.ndarray, others: np.ndarray, percent: int) -> bool:
    return meets_jaccard_threshold(
        len(np.intersect1d(tokens, others, assume_unique=True)),
        len(tokens),
        len(others),
        percent,
    )
