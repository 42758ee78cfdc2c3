"""Queries that run the corpus operators with production settings on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm import bpe
from cabstand.llm.exact_dedup import find_exact_duplicates
from cabstand.llm.jaccard_join import find_near_duplicates
from cabstand.llm.labels import in_fold
from cabstand.llm.packing import (
    find_skewed_ids,
    chunk_documents,
    compute_num_groups,
    pack_chunks,
)
from cabstand.llm.quality_classifier import QualityClassifier
from cabstand.llm.quality_rules import evaluate_quality
from cabstand.llm.substring_dedup import find_duplicate_spans
from cabstand.llm.token_ids import ID_BYTES, get_tokenizer_path
from cabstand.llm.toxicity import ToxicityModel
from cabstand.session import add_package_to_worker_path
from cabstand.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

SCORE_THRESHOLD = 0.3


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        _read_documents(spark, sf_dir), get_tokenizer_path(RANK_FILE), decoded=True
    )
    digests = "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    return encoded.selectExpr(
        "doc_id", f"length(ids) DIV {ID_BYTES} AS n_tokens", *digests
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules for its language and source."""
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = evaluate_quality(_read_documents(spark, sf_dir))
    return results.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    docs = _read_documents(spark, sf_dir)
    chunks = chunk_documents(docs, get_tokenizer_path(TOKENIZER_FILE))
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(
        chunk_metadata, compute_num_groups(docs), crowded=find_skewed_ids(docs)
    )


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines and passages that appear in an earlier document, returning the remaining text and removed spans."""
    removed_chars = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS removed_chars"
    # Boilerplate spans are also removed and reported, but do not count toward `has_repeats`.
    has_repeats = "exists(removed, span -> span.kind != 'boilerplate') AS has_repeats"
    return find_duplicate_spans(_read_documents(spark, sf_dir)).selectExpr(
        "doc_id", has_repeats, removed_chars, "removed", "text"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The document with the largest id in each group is kept."""
    return find_exact_duplicates(_read_documents(spark, sf_dir)).drop("identity")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with at least 75% Jaccard similarity on 5-word shingles."""
    return find_near_duplicates(_read_documents(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality using attention over passages, trained with a fifth of the labels held out."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(0, 5)
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return _select_predictions(
        QualityClassifier.fit(docs, labels).score(docs), held_out
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity using calibrated boosted trees, trained with a quarter of the labels held out."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(2, 4)
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    return _select_predictions(ToxicityModel.fit(docs, labels).score(docs), held_out)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    add_package_to_worker_path(spark)
    return read_table(spark, sf_dir, "documents")


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
