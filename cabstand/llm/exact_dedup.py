"""Exact deduplication by deterministic block ranking.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer id (the `name`
column). Adjacent ids are then paired and ranked the same way, level by level, until each document has a single
content id (`identity`). Ids come from byte comparisons. Hashes only decide which partition sorts a block, so a hash
collision cannot cause a false match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.corpus import broadcast_if_small, document_key, filter_kept_documents
from cabstand.operators.copies import explode_and_distribute_duplicates
from cabstand.scratch import Workspace, materialize

BLOCK_BYTES = 2048

# Bit layout of a block id, from high to low: level, partition id (_TASK_BITS), rank in the partition (_RANK_BITS).
_RANK_BITS, _TASK_BITS = 33, 24


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Flag every row as kept or duplicate, keeping the largest id among rows with identical text.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `identity`. Within one result, rows share an
    `identity` if and only if their texts are equal. Null text is treated as empty, and null ids sort lowest. Fully
    duplicated rows are each counted and flagged, and only one row per group is kept.
    """
    columns = (
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "identity",
    )
    return _flag_duplicates(docs, block_bytes).select(
        F.col("doc.id").alias("doc_id"), *columns
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `find_exact_duplicates` flags as kept, unchanged."""
    return filter_kept_documents(docs, _flag_duplicates(docs, block_bytes))


def _flag_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    if block_bytes < 1:
        raise ValueError("A block must hold at least one byte.")
    with Workspace(docs.sparkSession) as workspace:
        ids_df = materialize(
            _assign_content_ids(_split_into_blocks(docs, block_bytes), workspace)
        )
    groups_df = ids_df.groupBy("identity").agg(
        F.max("doc.id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    members_df = ids_df.join(
        broadcast_if_small(materialize(groups_df.filter("group_size > 1"))),
        "identity",
        "left",
    )
    return explode_and_distribute_duplicates(
        members_df.withColumnRenamed("rows", "copies")
    ).selectExpr(
        "doc",
        "coalesce(keep_id, doc.id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "copy = 0 AND doc.id <=> coalesce(keep_id, doc.id) AS kept",
        "sha256",
        "identity",
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into `width` blocks (at least one). Only the first block stores the document's SHA-256."""
    texts_df = docs.select(
        document_key(),
        F.expr("CAST(coalesce(CAST(text AS string), '') AS binary) AS bytes"),
    )
    last_index = f"CAST(greatest(length(bytes) - 1, 0) DIV {block_bytes} AS int)"
    blocks = f"transform(sequence(0, {last_index}), i -> substring(held, i * {block_bytes} + 1, {block_bytes}))"
    # Bind the bytes to a lambda variable so they are read once per row instead of once per block.
    blocks = f"transform(array(bytes), held -> {blocks})[0]"
    split_df = texts_df.selectExpr(
        "doc",
        "unhex(sha2(bytes, 256)) AS sha256",
        f"{last_index} + 1 AS width",
        f"{blocks} AS blocks",
    )
    exploded_df = split_df.selectExpr(
        "doc",
        "sha256",
        "width",
        "1L AS rows",
        "posexplode(blocks) AS (position, value)",
    )
    return exploded_df.withColumn("sha256", F.expr("IF(position = 0, sha256, NULL)"))


def _assign_content_ids(blocks_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the `identity` and row count (`rows`) of each `doc`. Documents reduced to one id skip later levels."""
    levels = [_rank_values(blocks_df, 0, workspace)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for level in range(1, (max_width - 1).bit_length() + 1):
        levels.append(
            _rank_values(
                _pair_adjacent_ranks(levels[-1].filter("width > 1")), level, workspace
            )
        )
    resolved_df = reduce(
        DataFrame.unionByName, (ranked_df.filter("width = 1") for ranked_df in levels)
    )
    return resolved_df.groupBy("doc", "sha256", F.col("name").alias("identity")).agg(
        F.sum("rows").alias("rows")
    )


def _pair_adjacent_ranks(ranked_df: DataFrame) -> DataFrame:
    """Combine a document's ids at 2i and 2i + 1 into value i of the next level. An unpaired last id is used alone."""
    pair_keys = F.expr("shiftright(width + 1, 1) AS width"), F.expr(
        "shiftright(position, 1) AS pair"
    )
    pairs_df = ranked_df.groupBy("doc", *pair_keys).agg(
        F.max("sha256").alias("sha256"),
        F.expr("sum(rows) FILTER (WHERE position = 0) AS rows"),
        F.expr("max(name) FILTER (WHERE position % 2 = 0) AS left_name"),
        F.expr("max(name) FILTER (WHERE position % 2 = 1) AS right_name"),
    )
    value_sql = "CAST(concat_ws(',', left_name, right_name) AS binary) AS value"
    return pairs_df.selectExpr(
        "doc", "sha256", "width", "rows", "pair AS position", value_sql
    )


def _rank_values(df: DataFrame, level: int, workspace: Workspace) -> DataFrame:
    """Replace `value` with an integer id (`name`) that rows share if and only if their values are equal.

    Salted range partitioning spreads a skewed value across many partitions. Each partition ranks its own values and
    emits those at both ends of its range; a value emitted by several partitions takes the smallest of its ids. There
    are about two boundary rows per partition regardless of the data, so they are broadcast. Fully duplicated rows
    differ only in their source partition, so the salt includes the partition id.
    """
    # Range partitioning samples the sort key, so use a numeric hash rather than a whole block of text.
    salt = F.xxhash64("doc", "position", F.spark_partition_id())
    salted_df = df.withColumns({"route": F.xxhash64("value"), "salt": salt})
    sorted_df = (
        salted_df.repartitionByRange("route", "salt")
        .drop("salt")
        .sortWithinPartitions("route", "value")
    )
    base_id = F.expr(
        f"shiftleft({level << _TASK_BITS}L + spark_partition_id(), {_RANK_BITS})"
    )
    base_ids_df = sorted_df.withColumn("name", base_id)
    ranked_df = workspace.store(
        base_ids_df.mapInArrow(
            _add_dense_ranks, base_ids_df.drop("route").schema.toNullable()
        )
    )

    boundary_df = ranked_df.filter("value IS NOT NULL")
    id_map_df = boundary_df.select(
        "name", F.min("name").over(Window.partitionBy("value")).alias("agreed")
    ).distinct()
    result_df = ranked_df.join(F.broadcast(id_map_df), "name", "left").withColumn(
        "name", F.coalesce("agreed", "name")
    )
    return result_df.drop("value", "agreed")


def _add_dense_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's dense rank within the partition to its `name`.

    `value` is set to null except on its first occurrence in the partition's first or last `route`.
    """
    batches = (batch for batch in batches if len(batch))
    batch = next(batches, None)
    first_hash = batch and batch["route"][0].as_py()
    prev_value = None
    last_rank = 0
    while batch is not None:
        next_batch = next(batches, None)
        values = batch["value"]
        hashes = batch["route"].to_numpy()
        value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(
            [[values[0].as_py() != prev_value], value_changed]
        )
        ranks = last_rank + np.cumsum(is_run_start)
        last_hash = (next_batch or batch)["route"][-1].as_py()
        is_boundary = is_run_start & ((hashes == first_hash) | (hashes == last_hash))
        columns = {name: batch[name] for name in batch.schema.names if name != "route"}
        columns["value"] = values.take(
            pa.array(np.arange(len(batch)), mask=~is_boundary)
        )
        columns["name"] = pa.array(batch["name"].to_numpy() + ranks)
        yield pa.record_batch(columns)
        prev_value, last_rank, batch = values[-1].as_py(), ranks[-1], next_batch
