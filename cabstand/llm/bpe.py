"""Byte-level BPE for text DataFrames: encoding, decoding, and incremental re-encoding after an edit.

All operations are map-only, with no shuffle. Vocabularies are rank files; see `token_ids` for the binary id layout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.corpus import document_id, sanitized_text
from cabstand.llm.pieces import split_pieces
from cabstand.llm.prefix_bpe import Vocabulary
from cabstand.llm.token_ids import ID_BYTES, ID_TYPE, WordCache, broadcast_vocabulary
from cabstand.llm.words import lengths_to_offsets, slice_text_batches

# A space before a non-whitespace character always starts a new piece, so an edit cannot affect tokens beyond it.
_find_next_break = regex.compile(r" (?=\S)").search
_find_last_break = regex.compile(r"(?r) (?=\S)").search


def encode(docs: DataFrame, ranks_path: str, *, decoded: bool = False) -> DataFrame:
    """Tokenize each row's full text and return `doc_id` and `ids`. Null or empty text produces no ids.

    No special tokens are used. If `decoded` is set, add a `decoded` column with the bytes that the ids decode to,
    so an encode/decode round trip only passes through Python once.
    """
    rank_file = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(rank_file.value)
        for batch in slice_text_batches(batches):
            ids = codec.encode_all(batch["text"])
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield (
                encoded.append_column("decoded", codec.decode_all(ids.to_pylist()))
                if decoded
                else encoded
            )

    schema = "doc_id long, ids binary" + (", decoded binary" if decoded else "")
    return docs.select(document_id(), sanitized_text().alias("text")).mapInArrow(
        encode_batches, schema
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and the `decoded` bytes.

    Null `ids` are treated as empty, and an unknown id raises an error. The output is binary because a slice of a
    token sequence may start or end inside a multi-byte character.
    """
    rank_file = broadcast_vocabulary(encoded_df.sparkSession, ranks_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(rank_file.value)
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": codec.decode_all(batch["ids"].to_pylist()),
                }
            )

    return encoded_df.select(document_id(), _ids()).mapInArrow(
        decode_batches, "doc_id long, decoded binary"
    )


def apply_edits(edits_df: DataFrame, ranks_path: str) -> DataFrame:
    """Apply each row's edit and return `doc_id` and the updated `ids`, re-encoding only the affected words.

    The result matches a full re-encode. Each row has `ids` and replaces `length` code points at `start` with
    `replacement`. A start that is null or past the end appends, and a negative start is clamped to 0. A null or
    negative length is treated as 0, and a null replacement as empty.
    """
    rank_file = broadcast_vocabulary(edits_df.sparkSession, ranks_path)

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(rank_file.value)
        for batch in batches:
            ids = [
                codec.edit(**row) for row in batch.drop_columns("doc_id").to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())}
            )

    length = F.greatest("length", F.lit(0))
    replacement = F.coalesce("replacement", F.lit(""))
    input_df = edits_df.select(
        document_id(),
        _ids(),
        "start",
        length.alias("length"),
        replacement.alias("replacement"),
    )
    return input_df.mapInArrow(edit_batches, "doc_id long, ids binary")


def _ids() -> Column:
    return F.coalesce("ids", F.lit(b"")).alias("ids")


class Codec:
    """Per-worker BPE encoder and decoder for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokens = pa.array(
            map(vocabulary.tokens.get, range(max(vocabulary.tokens) + 1)), pa.binary()
        )
        self.encode_all = WordCache(self._encode, vocabulary.lengths).encode_all

    def _encode(self, texts: list[str]) -> np.ndarray:
        return self._vocabulary.encode_pieces(
            list(map(str.encode, chain.from_iterable(map(split_pieces, texts))))
        )

    def decode_all(self, encodings: list[bytes]) -> pa.Array:
        tokens = self._tokens.take(np.frombuffer(b"".join(encodings), ID_TYPE))
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary.")
        offsets = lengths_to_offsets([len(ids) // ID_BYTES for ids in encodings])
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")

    def edit(
        self, ids: bytes, start: int | None, length: int, replacement: str
    ) -> bytes:
        text = self.decode_all([ids])[0].as_py().decode()
        start = len(text) if start is None else min(max(start, 0), len(text))
        end = min(start + length, len(text))
        prev_break = _find_last_break(text, 0, start)
        next_break = _find_next_break(text, end)
        left = prev_break.start() if prev_break else 0
        right = next_break.start() if next_break else len(text)
        token_offsets = lengths_to_offsets(
            self._vocabulary.lengths[np.frombuffer(ids, ID_TYPE)]
        )
        ids_start, ids_end = ID_BYTES * np.searchsorted(
            token_offsets, [len(text[:i].encode()) for i in (left, right)]
        )
        (new_ids,) = self.encode_all(
            pa.array([text[left:start] + replacement + text[end:right]])
        ).to_pylist()
        return ids[:ids_start] + new_ids + ids[ids_end:]


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> Codec:
    """Return the codec, built once per worker process so that its caches are reused across tasks."""
    return Codec(Vocabulary.parse(rank_file))
