"""Shared utilities for encoding and packing: the token id format, vocabulary files and a cache of encoded words.

A sequence of ids is stored as a binary value of little-endian unsigned 32-bit integers that a trainer can read directly.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Sequence
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.words import dictionary_encode_strings, lengths_to_offsets, utf8_bytes

ID_BYTES = 4
ID_TYPE = "<u4"

MAX_VOCABULARY_BYTES = 64 * 1024**2

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that cannot start a whitespace character. A space before one of them always starts a new pre-token.
_IS_VISIBLE_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_as_array(ids: Column) -> Column:
    """Unpack binary token ids into an array of longs."""
    big_endian_hex = F.regexp_replace(F.hex(ids), "(..)(..)(..)(..)", "$4$3$2$1")
    return F.transform(
        F.regexp_extract_all(big_endian_hex, F.lit(".{8}"), 0),
        lambda id_: F.conv(id_, 16, 10).cast("long"),
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file so that executors do not need a local copy."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary.")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class WordCache:
    """Encodes texts word by word, each with its leading space, and caches the token ids of `capacity` short words.

    `encode` returns the concatenated ids of a list of texts, and `token_bytes` maps each id to its length in bytes.
    """

    LONGEST_WORD = 32
    _WORDS_PER_TEXT = 1000

    def __init__(
        self,
        encode: Callable[[list[str]], np.ndarray],
        token_bytes: np.ndarray,
        capacity: int = 500_000,
    ):
        self._encode = encode
        self._token_bytes = token_bytes
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Each distinct word is looked up only once."""
        data, text_starts = utf8_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_word_start[spaces[_IS_VISIBLE_BYTE[data[spaces + 1]]]] = is_word_start[
            text_starts
        ] = True
        offsets = np.flatnonzero(is_word_start)
        words = dictionary_encode_strings(data, offsets)
        ids = pa.array(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        ids_per_text = pa.LargeListArray.from_arrays(
            np.searchsorted(offsets, text_starts), ids.take(words.indices)
        )
        return pc.binary_join(ids_per_text, b"")

    def _look_up(self, words: list[str]) -> list[bytes]:
        results = list(map(self._known.get, words))
        other_misses = []
        space_prefixed_misses = []
        for index in [index for index, ids in enumerate(results) if ids is None]:
            word = words[index]
            (
                space_prefixed_misses
                if word[0] == " " and word[1:2].strip()
                else other_misses
            ).append(index)
        encoded = self._encode_together(
            *(
                [words[index] for index in misses]
                for misses in (other_misses, space_prefixed_misses)
            )
        )
        # The words seen first tend to be the most frequent, so a full cache evicts its newest quarter.
        if len(self._known) >= self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity * 3 // 4))
        for index, ids in zip(
            other_misses + space_prefixed_misses, encoded, strict=True
        ):
            results[index] = ids
            if len(words[index]) <= self.LONGEST_WORD:
                self._known[words[index]] = ids
        return results

    def _encode_together(
        self, standalone_words: list[str], words: list[str]
    ) -> list[bytes]:
        """Encode both lists. The space-prefixed `words` are concatenated for speed, then split again by byte length."""
        joined = [
            "".join(words[i : i + self._WORDS_PER_TEXT])
            for i in range(0, len(words), self._WORDS_PER_TEXT)
        ]
        ids = self._encode(standalone_words + joined).astype(ID_TYPE)
        word_offsets = lengths_to_offsets(
            list(map(len, map(str.encode, standalone_words + words)))
        )
        bounds = ID_BYTES * np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(bounds.tolist())]
