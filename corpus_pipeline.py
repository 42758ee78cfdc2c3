"""Pipeline that turns raw documents into packed training sequences using the `cabstand.llm` operators.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in the shared checkpoint
directory, so losing an executor recomputes at most part of one stage. Handling of nulls, empty texts, ties and
duplicate rows follows the underlying operators. Every stage except the last passes extra columns through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.exact_dedup import drop_exact_duplicates
from cabstand.llm.jaccard_join import drop_near_duplicates
from cabstand.llm.packing import pack_documents
from cabstand.llm.quality_rules import drop_low_quality
from cabstand.llm.queries import TOKENIZER_FILE
from cabstand.llm.substring_dedup import remove_duplicate_spans
from cabstand.llm.token_ids import get_tokenizer_path
from cabstand.scratch import Workspace, materialize
from cabstand.session import add_package_to_worker_path
from cabstand.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id. Null and empty texts compare equal."""
    add_package_to_worker_path(spark)
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts without words are never clustered."""
    add_package_to_worker_path(spark)
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and passages also found in a lower-id document, drop emptied documents, and recompute `n_chars`."""
    add_package_to_worker_path(spark)
    return remove_duplicate_spans(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and sequence positions. An empty text yields one separator token."""
    add_package_to_worker_path(spark)
    packed_df = pack_documents(docs, get_tokenizer_path(TOKENIZER_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` in order on the `documents` table in `sf_dir`."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.advance("documents", stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
