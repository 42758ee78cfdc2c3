"""Build word shingle sets and count how many shingles in each set occur elsewhere in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cabstand.llm.words import (
    Words,
    hash_strings,
    hash_windows,
    run_start_mask,
    sorted_distinct,
    slice_text_batches,
)

# Each hash bucket receives the shingles of roughly this much input text.
_BUCKET_BYTES = 8 * 1024**2
_MIN_BUCKETS = 512

_DOC_KEY_TYPE = pa.struct({"id": pa.int64(), "version": pa.int64()})
_COUNT_SCHEMA = pa.schema(
    {
        "version": pa.int64(),
        "shared": pa.int64(),
        "doc": _DOC_KEY_TYPE,
        "size": pa.int64(),
    }
)
_MESSAGE_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("shingles", pa.binary()),
        ("owners", pa.binary()),
        *_COUNT_SCHEMA,
    ]
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    window_hashes = hash_windows(word_hashes, width)

    def get_shingles(start: int, end: int) -> np.ndarray:
        return (
            window_hashes[start : end - width + 1]
            if end - start >= width
            else hash_windows(word_hashes[start:end], width)[:1]
        )

    return [
        sorted_distinct(get_shingles(*bounds).view(np.int64))
        for bounds in pairwise(words.firsts.tolist())
    ]


def count_shared_shingles(texts: DataFrame, width: int, total_bytes: int) -> DataFrame:
    """Return each `doc` with its shingle set `size` and `shared`, an upper bound on how many also occur in other rows.

    Every shingle is counted without shuffling one row per shingle. Each batch of texts emits one message per hash
    bucket, containing 32 bits of each distinct shingle and the owners of those that are unique within the batch. A
    very frequent shingle therefore costs four bytes per batch, and collisions in those bits can only increase `shared`.
    """
    num_buckets = max(_MIN_BUCKETS, total_bytes // _BUCKET_BYTES)

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield from _build_messages(
                batch["doc"], compute_shingle_sets(batch["text"], width), num_buckets
            )

    messages = texts.mapInArrow(emit_messages, from_arrow_schema(_MESSAGE_SCHEMA))
    partial_counts = messages.groupBy("bucket").applyInArrow(
        _aggregate_bucket, from_arrow_schema(_COUNT_SCHEMA)
    )
    # Buckets identify a shingle's document only by version. Partitioning on it lets both sums share one shuffle.
    counts = (
        partial_counts.repartition("version")
        .groupBy("version", "doc", "size")
        .agg(F.sum("shared").alias("shared"))
    )
    return counts.selectExpr(
        "doc", "size", "sum(shared) OVER (PARTITION BY version) AS shared"
    ).where("size >= 0")


def _build_messages(
    docs: pa.StructArray, shingle_sets: list[np.ndarray], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    versions = docs.field("version").to_numpy()
    shingles = np.concatenate(shingle_sets).view(np.uint64)
    order = np.argsort(shingles)
    shingles, row_indices = (
        shingles[order],
        np.repeat(np.arange(len(shingle_sets)), sizes)[order],
    )
    is_run_start = run_start_mask(shingles)
    is_unique = is_run_start & np.roll(is_run_start, -1)
    shared_counts = np.bincount(row_indices[~is_unique], minlength=len(shingle_sets))
    yield _make_record_batch(
        _MESSAGE_SCHEMA,
        bucket=versions % num_buckets,
        version=versions,
        shared=shared_counts,
        doc=docs,
        size=sizes,
    )

    bucket_ids = (
        (shingles >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.int64)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    hashes32 = shingles.astype(np.uint32)
    owners = versions[row_indices]
    is_first_shared = is_run_start & ~is_unique
    bucket_spans = [
        slice(*bounds) for bounds in pairwise([*bucket_starts.tolist(), len(shingles)])
    ]
    yield _make_record_batch(
        _MESSAGE_SCHEMA,
        bucket=bucket_ids[bucket_starts],
        shingles=[
            hashes32[span][is_unique[span]].tobytes()
            + hashes32[span][is_first_shared[span]].tobytes()
            for span in bucket_spans
        ],
        owners=[owners[span][is_unique[span]].tobytes() for span in bucket_spans],
    )


def _aggregate_bucket(messages: pa.Table) -> pa.Table:
    """Count each owner's shingles that appear in multiple messages, and pass through the map-side counts."""
    map_side_counts = (
        messages.filter(pc.is_valid(messages["doc"]))
        .select(_COUNT_SCHEMA.names)
        .cast(_COUNT_SCHEMA)
    )
    shingle_arrays = [
        np.frombuffer(packed, np.uint32)
        for packed in messages["shingles"].drop_null().to_pylist()
    ]
    owners = [
        np.frombuffer(packed, np.int64)
        for packed in messages["owners"].drop_null().to_pylist()
    ]
    if not shingle_arrays:
        return map_side_counts
    owned_shingles = [
        shingles[: len(owner_ids)]
        for shingles, owner_ids in zip(shingle_arrays, owners)
    ]
    shingles = np.concatenate(
        owned_shingles
        + [
            shingles[len(owner_ids) :]
            for shingles, owner_ids in zip(shingle_arrays, owners)
        ]
    )
    order, owners = np.argsort(shingles), np.concatenate(owners)
    is_run_start = run_start_mask(shingles[order])
    shared_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    versions, counts = np.unique(
        owners[shared_indices[shared_indices < len(owners)]], return_counts=True
    )
    return pa.Table.from_batches(
        [
            *map_side_counts.to_batches(),
            _make_record_batch(_COUNT_SCHEMA, version=versions, shared=counts),
        ],
        _COUNT_SCHEMA,
    )


def _make_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch with `schema` from the given columns, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema,
    )
