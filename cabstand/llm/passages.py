"""Split texts into bags of passages and encode each passage as a small, language-agnostic feature vector."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from cabstand.llm.words import (
    Words,
    hash_windows,
    lengths_to_offsets,
    run_start_mask,
    sorted_distinct,
)

# Unlisted bytes, including those of all non-ASCII characters, form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#*$%&@~^",
    "|/\\_=+",
    "<>[]{}`",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)

# Bin edges for word length in bytes.
_LENGTH_EDGES = np.array([2, 4, 7, 11, 16, 25])
_NUM_LENGTH_BINS = len(_LENGTH_EDGES) + 1

NUM_FEATURES = _NUM_BYTE_CLASSES + 2 * _NUM_BYTE_CLASSES + _NUM_LENGTH_BINS + 4


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of `NUM_FEATURES` features per passage, and the passage count of each text.

    Each text is split evenly into passages of at most `passage_words` words. A text with no words yields a single
    all-zero passage. The features are the square roots of these fractions: bytes per class, words by first byte
    class, last byte class and length, distinct words in the passage, words that repeat the previous word, words that
    start a trigram seen earlier in the text, and passage length relative to `passage_words`.
    """
    words = Words(texts)
    passage_counts = np.maximum(1, -(-words.counts // passage_words))
    num_passages = int(passage_counts.sum())
    text_ids = words.owners
    passage_ids = (
        lengths_to_offsets(passage_counts)[text_ids]
        + words.positions() * passage_counts[text_ids] // words.counts[text_ids]
    )

    def count_by_passage(
        ids: np.ndarray, bins: np.ndarray | int = 0, num_bins: int = 1
    ) -> np.ndarray:
        return np.bincount(
            ids * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    # A word's span extends to the start of the next word. Leading and trailing whitespace is excluded.
    span_lengths = (
        np.where(words.remaining() > 1, np.roll(words.starts, -1), words.ends)
        - words.starts
    )
    byte_indices = np.repeat(
        words.starts - lengths_to_offsets(span_lengths)[:-1], span_lengths
    ) + np.arange(span_lengths.sum())
    byte_counts = count_by_passage(
        np.repeat(passage_ids, span_lengths),
        _BYTE_TO_CLASS[words.data[byte_indices]],
        _NUM_BYTE_CLASSES,
    )

    trigrams = hash_windows((text_ids << 32 | words.codes).view(np.uint64), 3)
    order = np.argsort(trigrams, kind="stable")
    order = order[words.remaining()[order] >= 3]
    word_counts = [
        count_by_passage(
            passage_ids, _BYTE_TO_CLASS[words.data[words.starts]], _NUM_BYTE_CLASSES
        ),
        count_by_passage(
            passage_ids, _BYTE_TO_CLASS[words.data[words.ends - 1]], _NUM_BYTE_CLASSES
        ),
        count_by_passage(
            passage_ids,
            np.searchsorted(_LENGTH_EDGES, words.ends - words.starts, side="right"),
            _NUM_LENGTH_BINS,
        ),
        count_by_passage(sorted_distinct(passage_ids << 32 | words.codes) >> 32),
        count_by_passage(
            passage_ids[~run_start_mask(words.codes) & (words.positions() > 0)]
        ),
        count_by_passage(passage_ids[order[~run_start_mask(trigrams[order])]]),
    ]
    passage_lengths = count_by_passage(passage_ids)
    fractions = [byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)]
    fractions += [
        np.hstack(word_counts) / np.maximum(passage_lengths, 1),
        passage_lengths / passage_words,
    ]
    return np.sqrt(np.hstack(fractions)).astype(np.float32), passage_counts
