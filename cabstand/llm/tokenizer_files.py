"""Text encoding inside Spark tasks, using a definition file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from cabstand.llm.token_ids import SPLIT_PATTERN, WordCache, pack_ids

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder that returns the library's ids for each text, packed. No special tokens are added or recognised.

    Built once per worker process. A plain byte-level BPE encodes a word independently of its context, so words are
    cached and cache misses use tiktoken's rank-based merging, which gives the same ids several times faster.
    """
    if ranks := _extract_byte_level_ranks(json.loads(definition)):
        encoding = tiktoken.Encoding(
            "merges", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        token_bytes[list(ranks.values())] = list(map(len, ranks))

        def encode(texts: list[str]) -> np.ndarray:
            return np.fromiter(
                chain.from_iterable(map(encoding.encode_ordinary, texts)), np.int64
            )

        return WordCache(encode, token_bytes).encode_all

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_all(texts: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([pack_ids(encoding.ids) for encoding in encodings], pa.binary())

    return encode_all


def _extract_byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order. Otherwise return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (not token["special"] for token in config.get("added_tokens", []))
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    vocab = model["vocab"]
    base_tokens = list(map(chr, [*_PRINTABLE_BYTES, *_CODE_POINT_TO_BYTE]))
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ) or not vocab.keys() >= set(base_tokens):
        return None
    return {
        token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"): vocab[token]
        for token in base_tokens + merged_tokens
    }
