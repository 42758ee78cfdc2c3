"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are split into chunks no longer than a sequence, and the chunks are hash-partitioned into groups. Spark
sorts each group by descending length, so a task can stream chunks and keep only the remaining capacities in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.llm.corpus import broadcast_if_small, document_id, sanitized_text
from cabstand.llm.token_ids import ID_BYTES, broadcast_vocabulary, pack_ids
from cabstand.llm.tokenizer_files import text_encoder
from cabstand.llm.words import slice_text_batches
from cabstand.scratch import materialize

SEQUENCE_TOKENS = 1024

# Larger groups need slightly less padding; smaller ones increase parallelism.
DOCUMENTS_PER_GROUP = 2048

_CHUNK_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens")}
    | {"ids": pa.binary()}
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Split documents with `chunk_documents` and assign the chunks to sequences with `pack_chunks`."""
    chunks = chunk_documents(docs, tokenizer_path, capacity)
    return pack_chunks(
        chunks, compute_num_groups(docs), capacity, seed, find_skewed_ids(docs)
    )


def compute_num_groups(
    docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    return max(1, ceil(docs.count() / documents_per_group))


def find_skewed_ids(
    docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> DataFrame:
    """Return each `doc_id`, including null, with more than `documents_per_group` rows. The result is materialized."""
    return materialize(
        docs.groupBy(document_id())
        .count()
        .filter(F.col("count") > documents_per_group)
        .drop("count")
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    separator_id: int = 0,
) -> DataFrame:
    """Encode each text with a `tokenizers` file, append the separator, and split into chunks of up to `capacity` ids.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens` and the packed `ids`.
    A null or empty text yields only the separator, and duplicate rows are chunked separately. Special token strings
    inside a text are encoded as ordinary text.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_batch = text_encoder(tokenizer_broadcast.value)
        separator = pack_ids([separator_id])
        for batch in slice_text_batches(batches):
            chunks = []
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encode_batch(batch["text"]).to_pylist()
            ):
                ids = encoded + separator
                num_tokens = len(ids) // ID_BYTES
                for start in range(0, num_tokens, capacity):
                    end = min(start + capacity, num_tokens)
                    chunks.append(
                        (
                            doc_id,
                            start,
                            end - start,
                            num_tokens,
                            ids[ID_BYTES * start : ID_BYTES * end],
                        )
                    )
            yield pa.record_batch(list(map(list, zip(*chunks))), _CHUNK_SCHEMA)

    texts = docs.select(document_id(), sanitized_text().alias("text"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    num_groups: int,
    capacity: int = SEQUENCE_TOKENS,
    seed: int = 0,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Chunks need `doc_id`, `start` and a `length` from 1 to `capacity`; other columns pass through. Length ties are
    broken by id and start, so the result depends on `seed` but not on partitioning. Sequence ids are not consecutive.

    The exception is the skewed ids in `crowded`, from `find_skewed_ids`. Their chunks are indistinguishable and
    would overload one group, so they are salted with their source partition id.
    """
    chunks = chunks.drop("sequence_id", "offset")

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, bins = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            lengths = batch["piece"].field("length").to_pylist()
            for row, (group, length) in enumerate(
                zip(batch["group"].to_pylist(), lengths)
            ):
                if group != current_group:
                    current_group = group
                    bins = FirstFitBins(capacity)
                bin_index, offset = bins.place(length)
                assignments[:, row] = bin_index * num_groups + group, offset
            chunk_batch = pa.RecordBatch.from_struct_array(batch["piece"])
            yield chunk_batch.append_column(
                "sequence_id", pa.array(assignments[0])
            ).append_column("offset", pa.array(assignments[1]))

    group = F.pmod(
        F.xxhash64(F.lit(seed), "piece.doc_id", "piece.start", "piece.length", "salt"),
        F.lit(num_groups),
    )
    partitioned = (
        _salt_skewed_ids(chunks, crowded)
        .select(group.alias("group"), "piece")
        .repartition("group")
    )
    sort_keys = "group", F.desc("piece.length"), "piece.doc_id", "piece.start", "piece"
    output_schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        assign_sequences, output_schema
    )


def _salt_skewed_ids(chunks: DataFrame, skewed_ids: DataFrame | None) -> DataFrame:
    """Wrap each row in a `piece` struct and add a `salt` for skewed ids. The salt is stable across task retries."""
    wrapped = chunks.select(F.struct("*").alias("piece"))
    if skewed_ids is None or skewed_ids.isEmpty():
        return wrapped.withColumn("salt", F.lit(None).cast("int"))
    keyed = wrapped.selectExpr(
        "piece",
        "struct(bigint(piece.doc_id) AS doc_id) AS id",
        "spark_partition_id() AS part",
    )
    skew_flags = broadcast_if_small(
        skewed_ids.selectExpr("struct(doc_id) AS id", "true AS crowded")
    )
    return keyed.join(skew_flags, "id", "left").selectExpr(
        "piece", "IF(crowded, part, NULL) AS salt"
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`: `ids` padded to `capacity`, `n_tokens` before padding, and `piece_offsets`."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, ID_BYTES * capacity, F.lit(pack_ids([padding_id])))
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.expr("pieces.offset AS piece_offsets"),
    )


class FirstFitBins:
    """First-fit bin packing in logarithmic time per item, using a segment tree of maximum remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the first bin with enough capacity. Return the bin index and the item's offset in it."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit sequences of {self._capacity}."
            )
        if self._room[1] < length:
            self._double()
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < length)
        assignment = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return assignment

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves = len(bins)
        self._room = [0] * len(bins) + bins
        for node in range(len(bins) - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])
