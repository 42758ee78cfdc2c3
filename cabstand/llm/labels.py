"""Prepare labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.corpus import document_id, document_key


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def build_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one `doc` and `label` per distinct labelled text. `labels` has `doc_id` and a `label` of 0 or 1.

    Texts are deduplicated so that a frequently repeated one does not outweigh the rest. Conflicting labels are
    resolved by majority vote, with ties going to 1. Null labels and labels without a document are ignored.
    """
    mean_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy(document_id())
        .agg(F.avg(F.expr("int(label)")).alias("label"))
    )
    labelled_docs = docs.select(document_key()).join(
        mean_labels, F.col("doc.id") == F.col("doc_id")
    )
    text_labels = labelled_docs.groupBy("doc.version").agg(
        F.min("doc_id").alias("id"), F.avg("label").alias("share")
    )
    return text_labels.selectExpr(
        "struct(id, version) AS doc", "int(share >= 0.5) AS label"
    )
