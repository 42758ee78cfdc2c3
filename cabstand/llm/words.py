"""NumPy-backed word splitting and hashing for batches of texts, used by operators that run inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Processing a text takes tens of times its size in memory, so tasks work on slices of about this size.
TARGET_SLICE_BYTES = 2 * 1024**2

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_bounds(texts: pa.Array) -> list[tuple[int, int]]:
    """Return row ranges of about `TARGET_SLICE_BYTES` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // TARGET_SLICE_BYTES, prepend=-1)
    )
    return list(pairwise([*starts.tolist(), len(texts)]))


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the byte size of their `text` column."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_strings(
    data: np.ndarray, offsets: np.ndarray
) -> pa.DictionaryArray:
    """Dictionary-encode the strings between consecutive `offsets` in a byte buffer."""
    strings = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return strings.dictionary_encode()


class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed across the whole batch.

    Word `i` is `data[starts[i]:ends[i]]`, equals `vocabulary[codes[i]]` and belongs to text `owners[i]`.
    Text `t` starts at byte `text_starts[t]` and has `counts[t]` words, starting at word index `firsts[t]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_starts = utf8_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

        encoded = dictionary_encode_strings(
            self.data[in_word], lengths_to_offsets(self.ends - self.starts)
        )
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def __len__(self) -> int:
        return len(self.codes)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self)) - self.firsts[self.owners]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.firsts[self.owners + 1] - np.arange(len(self))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` hashes at each position, truncating windows at the end of the array."""
    combined = np.zeros(len(hashes), np.uint64)
    for shift in range(min(width, len(hashes))):
        view = combined[: len(hashes) - shift]
        view += hashes[shift:]
        view *= _ODD_MULTIPLIER
        view ^= view >> np.uint64(29)
    return combined


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
