"""Quality rules in pure Spark SQL: two fixed checks, then robust multivariate outlier detection per language and source.

The texts are scanned once. All later stages operate on a few statistics per document.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.corpus import (
    broadcast_if_small,
    document_key,
    sanitized_text,
    exclude_documents,
)
from cabstand.llm.mcd import MinCovDetEstimator, chi_square_quantile
from cabstand.llm.text_statistics import text_statistics
from cabstand.scratch import Workspace, materialize

# Features are stored as fixed-point integers, in thousandths.
_RESOLUTION = 1000


@dataclass(frozen=True)
class Feature:
    """A SQL expression over `text_statistics` fields, and the minimum spread assumed even for a zero-variance group."""

    sql: str
    floor: float


# Lengths use a log transform and fractions an arcsine square root transform, to roughly stabilize their variance.
FEATURES = {
    "word_length": Feature("ln(word_chars / n_words)", 0.10),
    "symbols": Feature("asin(sqrt(n_symbols / word_chars))", 0.03),
    "capitals": Feature("asin(sqrt(n_capitals / word_chars))", 0.06),
    "marks": Feature("asin(sqrt(n_marks / word_chars))", 0.07),
    "repeated_lines": Feature("asin(sqrt(n_dup_lines / n_lines))", 0.20),
    "repeated_words": Feature("asin(sqrt(n_repeat_words / n_words))", 0.15),
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for `evaluate_quality`.

    A document fails the base checks if it has fewer than `min_words` words or more than `max_repeat_percent` of them
    are in repeated windows. The remaining documents are compared within their `groups` and rejected beyond the
    distance that normally distributed data exceeds with probability `false_alarm`. A group with fewer than
    `min_group` distinct feature vectors is too small to fit, so it falls back to its parent group by dropping the
    last grouping column, and so on up to the whole corpus. Fractions are noisier in short texts, so the group's
    variance is scaled by 1 + `noise_words` / n for a text of n words.
    """

    groups: tuple[str, ...] = ("lang", "source")
    min_words: int = 20
    max_repeat_percent: int = 30
    features: Mapping[str, Feature] = field(default_factory=FEATURES.copy)
    support: float = 0.75
    false_alarm: float = 1e-6
    min_group: int = 100
    noise_words: int = 10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` fields, `base_failed`, `distance` and `kept` for each row.

    `distance` is the Mahalanobis distance from the group's minimum covariance determinant estimate. It is null if the
    base checks fail, as they do for null and empty texts. A null language or source forms its own group. Feature
    vectors are deduplicated before fitting, so duplicate texts and rows cannot bias the estimate; within a group,
    duplicates all get the same result.
    """
    return _apply_quality_rules(docs, rules).selectExpr(
        "doc.id AS doc_id", "* EXCEPT (doc)"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass `evaluate_quality`, unchanged."""
    return exclude_documents(
        docs,
        _apply_quality_rules(docs, rules).filter("NOT kept"),
        document_key(_scopes(rules)),
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        document_key(_scopes(rules)),
        _scopes(rules).alias("scopes"),
        sanitized_text().alias("text"),
    )
    doc_stats = materialize(
        texts.select("doc", "scopes", text_statistics(F.col("text")).alias("counts"))
    )

    too_short = F.col("n_words") < max(rules.min_words, 1)
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    features = {
        name: F.expr(
            f"IF(base_failed, NULL, CAST(rint({_RESOLUTION} * ({feature.sql})) AS int))"
        )
        for name, feature in rules.features.items()
    }
    doc_features = (
        doc_stats.select("*", "counts.*")
        .withColumn("base_failed", base_failed)
        .withColumns(features)
    )

    floors = {
        name: _RESOLUTION * feature.floor for name, feature in rules.features.items()
    }
    estimator = MinCovDetEstimator(floors, rules.support)
    with Workspace(docs.sparkSession) as workspace:
        vectors = workspace.store(
            doc_features.filter("NOT base_failed")
            .select("scopes", *features)
            .distinct()
        )
        selected_scopes = broadcast_if_small(
            materialize(_choose_scopes(vectors, rules.min_group))
        )
        scoped_vectors = vectors.select(F.explode("scopes").alias("scope"), *features)
        model = estimator.fit(
            workspace.store(
                scoped_vectors.join(selected_scopes, "scope", "left_semi").distinct()
            )
        )

    threshold = chi_square_quantile(1 - rules.false_alarm, len(features))
    with_model = doc_features.join(selected_scopes, "scopes", "left").join(
        model, "scope", "left"
    )
    squared_distance_expr = f"{estimator.squared_distance()} / (1 + try_divide({rules.noise_words}, n_words)) AS squared"
    with_distance = with_model.selectExpr(
        "doc", "counts.*", "base_failed", squared_distance_expr
    )
    kept_expr = f"NOT base_failed AND squared <= {threshold}D AS kept"
    return with_distance.selectExpr(
        "* EXCEPT (squared)", "sqrt(squared) AS distance", kept_expr
    )


def _scopes(rules: QualityRules) -> Column:
    """Return a row's hashed group key at each grouping level, from the whole corpus to the most specific group."""
    column_hashes = [F.xxhash64(F.col(name).cast("string")) for name in rules.groups]
    return F.array(
        *(
            F.xxhash64(F.lit(depth), *column_hashes[:depth])
            for depth in range(len(column_hashes) + 1)
        )
    )


def _choose_scopes(vectors: DataFrame, min_group_size: int) -> DataFrame:
    """For each `scopes` array, select the most specific `scope` with enough distinct vectors."""
    scoped_vectors = (
        vectors.withColumn("scope", F.explode("scopes")).drop("scopes").distinct()
    )
    large_scopes = (
        scoped_vectors.groupBy("scope").count().filter(F.col("count") >= min_group_size)
    )
    candidate_scopes = (
        vectors.select("scopes")
        .distinct()
        .selectExpr("scopes", "posexplode(scopes) AS (depth, scope)")
    )
    eligible_scopes = candidate_scopes.join(large_scopes, "scope", "left").filter(
        "depth = 0 OR count IS NOT NULL"
    )
    return eligible_scopes.groupBy("scopes").agg(
        F.max_by("scope", "depth").alias("scope")
    )
