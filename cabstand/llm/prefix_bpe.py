"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair, encoded on its own, yields the same two
tokens. Dropping the last token of an encoding therefore gives the encoding of a shorter prefix, and exactly one of
the tokens that end a prefix is compatible with the last token of the preceding bytes. Storing one token per prefix
is thus enough to recover the encoding of every prefix, and appending bytes never invalidates existing entries.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import lru_cache
from itertools import chain
from math import inf

import ahocorasick
import numpy as np

from cabstand.llm.words import lengths_to_offsets

# Pieces up to this length are vectorized, one byte per step. Longer pieces are rare and faster to encode individually.
_LOCKSTEP_BYTES = 64

_MEMO_BITS = 21


class Vocabulary:
    """A BPE vocabulary whose token ids are merge ranks. Every single byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.lengths = np.array(
            [len(self.tokens.get(rank, b"")) for rank in range(max(self.tokens) + 1)]
        )
        self._halves: dict[int, tuple[int, int]] = {}
        self.endings = ahocorasick.Automaton()
        for rank, token in sorted(self.tokens.items()):
            if len(token) == 1 or self._find_halves(rank, token):
                self.endings.add_word(token.decode("latin-1"), rank)
        self.endings.make_automaton()
        self.can_follow = lru_cache(maxsize=50_000)(self._stay_apart)
        self._memo = np.full(2**_MEMO_BITS, -1)

    @classmethod
    def parse(cls, rank_file: bytes) -> Vocabulary:
        """Parse a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in rank_file.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Encode each piece independently and return the concatenated token ids. Pieces must be non-empty."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        offsets = lengths_to_offsets(sizes)
        is_short = sizes <= _LOCKSTEP_BYTES
        last_tokens = np.zeros(offsets[-1], np.int64)
        short_data = b"".join(
            [piece for piece in pieces if len(piece) <= _LOCKSTEP_BYTES]
        )
        last_tokens[np.repeat(is_short, sizes)] = self._last_tokens(
            short_data, sizes[is_short]
        )
        for index in np.flatnonzero(~is_short):
            last_tokens[offsets[index] : offsets[index + 1]] = (
                PrefixTable(self).append(pieces[index]).last
            )

        is_token_end = np.zeros(len(last_tokens), bool)
        starts = offsets[:-1]
        ends = offsets[1:]
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self.lengths[last_tokens[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return last_tokens[is_token_end]

    def _last_tokens(self, data: bytes, sizes: np.ndarray) -> np.ndarray:
        """Compute `PrefixTable.last` for a batch of concatenated pieces. Step n handles every piece's n-byte prefix."""
        matches = np.fromiter(
            chain.from_iterable(self.endings.iter(data.decode("latin-1"))), np.int64
        )
        ends, tokens = matches[0::2], matches[1::2]
        prefix_lengths = (
            np.arange(1, len(data) + 1)
            - np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        ).astype(np.uint8)[ends]
        last_tokens = np.zeros(len(data), np.int64)
        token_lengths = self.lengths[tokens]
        last_tokens[ends[token_lengths == prefix_lengths]] = tokens[
            token_lengths == prefix_lengths
        ]
        candidates = np.flatnonzero(token_lengths < prefix_lengths)
        candidates = candidates[np.argsort(prefix_lengths[candidates], kind="stable")]
        for batch in np.split(
            candidates, np.flatnonzero(np.diff(prefix_lengths[candidates])) + 1
        ):
            valid = batch[
                self._can_each_follow(
                    last_tokens[ends[batch] - token_lengths[batch]], tokens[batch]
                )
            ]
            last_tokens[ends[valid]] = tokens[valid]
        return last_tokens

    def _can_each_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized `can_follow`, backed by a direct-mapped cache that stores the latest pair and result per slot."""
        pairs = left << 31 | right
        slots = pairs * 0x2545F4914F6CDD1D >> 64 - _MEMO_BITS
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        uncached_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
        results = np.fromiter(
            (
                self._stay_apart(*divmod(pair, 2**31))
                for pair in uncached_pairs.tolist()
            ),
            bool,
            len(uncached_pairs),
        )
        entries[misses] = self._memo[slots[misses]] = (uncached_pairs << 1 | results)[
            inverse
        ]
        return entries & 1 == 1

    def _find_halves(self, rank: int, token: bytes) -> bool:
        """Record the two lower-ranked tokens that merge into `token`. Return False if no merge can produce it."""
        for split in range(1, len(token)):
            left = self.ranks.get(token[:split], inf)
            right = self.ranks.get(token[split:], inf)
            if left < rank and right < rank and self._stay_apart(left, right, rank):
                self._halves[rank] = left, right
                return True
        return False

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary between two tokens.

        The merges that built the tokens are undone in reverse order. At each step, the two parts at the boundary must
        not be mergeable before either is consumed by its own merge. Rank ties go to the leftmost merge.
        """
        left_merge_rank = rank_limit
        right_merge_rank = inf
        while True:
            boundary_rank = self.ranks.get(self.tokens[left] + self.tokens[right], inf)
            if boundary_rank < left_merge_rank and boundary_rank <= right_merge_rank:
                return False
            if left in self._halves and (left > right or right not in self._halves):
                left_merge_rank = left
                left = self._halves[left][1]
            elif right in self._halves:
                right_merge_rank = right
                right = self._halves[right][0]
            else:
                return True


class PrefixTable:
    """An incremental encoder that stores the `last` token of each prefix's encoding and supports append and truncate."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._text = ""
        self.last: list[int] = []

    def append(self, data: bytes) -> PrefixTable:
        """Append bytes, computing entries only for the new prefixes."""
        last_tokens = self.last
        vocabulary = self._vocabulary
        self._text += data.decode("latin-1")
        for end, token in vocabulary.endings.iter(
            self._text, max(0, len(last_tokens) - vocabulary.longest)
        ):
            if end == len(last_tokens):
                prev_end = end - len(vocabulary.tokens[token])
                if prev_end < 0 or vocabulary.can_follow(last_tokens[prev_end], token):
                    last_tokens.append(token)
        return self

    def truncate(self, length: int) -> PrefixTable:
        """Keep the first `length` bytes. No recomputation is needed."""
        self._text = self._text[:length]
        del self.last[length:]
        return self

    def ids(self) -> list[int]:
        """Return the token ids of the full byte string by backtracking through the table."""
        token_ids, end = [], len(self.last)
        while end:
            token_ids.append(self.last[end - 1])
            end -= len(self._vocabulary.tokens[token_ids[-1]])
        return token_ids[::-1]
