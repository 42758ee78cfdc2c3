"""Shared helpers for building document keys and filtering documents by operator results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.scratch import materialize

# Rows of keys and counts take about 100 bytes each in a hash table, so this caps a broadcast at about 50 MB.
MAX_BROADCAST_ROWS = 500_000


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key(*extra_cols: Column) -> Column:
    """Build the `doc` join key, a struct of `id` and `version`.

    The version hashes the text and `extra_cols` to distinguish rows that share an id. Unlike plain ids, struct keys
    match in joins even when the id is null.
    """
    return F.struct(
        document_id().alias("id"),
        F.xxhash64(sanitized_text(), *extra_cols).alias("version"),
    ).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and the sanitized `text`."""
    return docs.select(document_key(), sanitized_text().alias("text"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows.

    Runs a count, and expects a materialized DataFrame with a few fixed-width columns. Larger inputs use a sort-merge
    join, where adaptive query execution handles skewed keys.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")


def exclude_documents(
    docs: DataFrame, excluded_df: DataFrame, join_key: Column
) -> DataFrame:
    """Return the rows of `docs` whose `join_key` matches no `doc` in `excluded_df`, preserving all columns."""
    lookup_df = broadcast_if_small(materialize(excluded_df.select("doc").distinct()))
    return (
        docs.select(join_key, F.struct("*").alias("row"))
        .join(lookup_df, "doc", "left_anti")
        .select("row.*")
    )


def filter_kept_documents(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `doc` flagged as `kept` in `flags_df`, preserving all columns.

    `flags_df` must have one row per row of `docs`. Only dropped or duplicate keys are joined, since there are usually
    far fewer of them.
    """
    counts_df = flags_df.groupBy("doc").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicate_keys = broadcast_if_small(
        materialize(counts_df.filter("NOT kept OR rows > 1"))
    )
    keyed_df = docs.select(document_key(), F.struct("*").alias("row"))
    result_df = keyed_df.join(dropped_or_duplicate_keys, "doc", "left_anti")
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        result_df = result_df.unionByName(
            keyed_df.join(duplicate_keys, "doc", "left_semi").dropDuplicates(["doc"])
        )
    return result_df.select("row.*")
