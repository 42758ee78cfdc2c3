"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

There is no built-in list of insults: the lexicons are learned from the labels, in whatever languages those cover.
Labelled texts are split into folds and featurized with out-of-fold lexicons to prevent target leakage. Otherwise every
rare word in a toxic text would look like an insult, and the trees would overfit to the lexicon features. All labelled
texts are used: one fold for calibration and the rest for training the trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.corpus import (
    broadcast_if_small,
    document_id,
    select_keyed_texts,
    sanitized_text,
)
from cabstand.llm.labels import build_labelled_examples
from cabstand.llm.toxic_features import (
    TERM_LENGTHS,
    WEIGHT_THRESHOLDS,
    Lexicon,
    Terms,
    extract_dense_features,
)
from cabstand.llm.words import sorted_distinct, slice_text_batches
from cabstand.scratch import Workspace
from cabstand.session import create_local_df
from cabstand.sources.storage import StoragePath

NUM_FOLDS = 5

# Smoothing: each term is weighted as if it had also appeared in this many texts at the base toxicity rate.
_PRIOR_PSEUDOCOUNT = 2
_MAX_TERM_LENGTH = 40
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier. `lexicon` has one row per term: a weight per held-out fold, then one from all folds."""

    lexicon: pa.Table
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        trees: int = 20,
        depth: int = 3,
        max_terms: int = 100_000,
    ) -> ToxicityModel:
        """Fit on labels as read by `build_labelled_examples`. The lexicons keep the top `max_terms` terms by weight.

        If there are no labelled texts, no trees are trained and every score is 0.
        """
        with Workspace(docs.sparkSession) as workspace:
            examples = workspace.store(
                build_labelled_examples(docs, labels).withColumn(
                    "fold", F.pmod("doc.version", NUM_FOLDS)
                )
            )
            num_examples, num_toxic = examples.agg(
                F.count("*"), F.count_if(F.col("label") == 1)
            ).first()
            texts = (
                select_keyed_texts(docs)
                .join(broadcast_if_small(examples), "doc")
                .select("label", "fold", "text")
            )
            lexicon = _fit_lexicon(
                texts, (num_toxic + 1) / (num_examples + 2), max_terms
            )
            features_df = workspace.store(_featurize(texts, lexicon))

            train_df = _order_deterministically(
                features_df.filter("fold > 0"), num_examples // _ROWS_PER_TASK + 2
            )
            gbt = GBTClassifier(
                maxIter=trees,
                maxDepth=depth,
                stepSize=0.3,
                maxBins=128,
                minInstancesPerNode=3,
            )
            gbt_model = None if train_df.isEmpty() else gbt.setSeed(0).fit(train_df)
            return cls(
                lexicon,
                gbt_model,
                _calibrate(_with_raw_score(features_df.filter("fold = 0"), gbt_model)),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a toxicity `score` between 0 and 1 for every row.

        The score depends only on the full text. A null text is scored as an empty one, whose features are all 0.
        """
        texts = docs.select(
            document_id(),
            F.lit(NUM_FOLDS).alias("fold"),
            sanitized_text().alias("text"),
        )
        scored_df = _with_raw_score(_featurize(texts, self.lexicon), self.trees)
        return self.calibration.transform(scored_df).select("doc_id", "score")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        spark.createDataFrame(self.lexicon).write.parquet(f"{path}/lexicon")
        self.calibration.save(f"{path}/calibration")
        if self.trees:
            self.trees.save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        trees = (
            GBTClassificationModel.load(f"{path}/trees")
            if StoragePath(spark, f"{path}/trees").exists()
            else None
        )
        calibration = IsotonicRegressionModel.load(f"{path}/calibration")
        return cls(spark.read.parquet(f"{path}/lexicon").toArrow(), trees, calibration)


def _fit_lexicon(texts: DataFrame, base_rate: float, max_terms: int) -> pa.Table:
    """Weight each term by the smoothed toxicity rate of its texts, rescaled from [`base_rate`, 1] to [0, 1]."""
    count_cols = [
        f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
    ]

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            terms = Terms(batch["text"])
            col_indices = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            for kind, length in enumerate(TERM_LENGTHS):
                encoded = terms.of_length(length).dictionary_encode()
                size = len(encoded.dictionary)
                codes = encoded.indices.to_numpy()[terms.codes]
                rows, codes = np.divmod(
                    sorted_distinct(terms.owners * size + codes), max(size, 1)
                )
                counts = np.bincount(
                    col_indices[rows] * size + codes, minlength=len(count_cols) * size
                ).reshape(len(count_cols), size)
                columns = {
                    "kind": np.full(size, kind),
                    "term": encoded.dictionary.cast(pa.string()),
                }
                yield pa.record_batch(columns | dict(zip(count_cols, counts)))

    def build_weight_expr(held_out: int) -> str:
        toxic, clean = (
            "+".join(f"{label}_{k}" for k in range(NUM_FOLDS) if k != held_out)
            for label in ("toxic", "clean")
        )
        return f"({toxic} - {base_rate / (1 - base_rate)}D * ({clean})) / ({toxic} + {clean} + {_PRIOR_PSEUDOCOUNT})"

    counts = texts.mapInArrow(
        count_doc_frequencies,
        ", ".join(["kind long, term string", *(f"{name} long" for name in count_cols)]),
    )
    totals = counts.filter(F.length("term") <= _MAX_TERM_LENGTH).groupBy("kind", "term")
    totals = totals.agg(*(F.sum(name).alias(name) for name in count_cols))
    weights_df = totals.selectExpr(
        "kind",
        "term",
        f"array({', '.join(map(build_weight_expr, range(NUM_FOLDS + 1)))}) AS weights",
    )
    max_weight = F.array_max("weights")
    return (
        weights_df.filter(max_weight >= WEIGHT_THRESHOLDS[0])
        .orderBy(max_weight.desc(), "kind", "term")
        .limit(max_terms)
        .toArrow()
    )


def _featurize(texts: DataFrame, lexicon: pa.Table) -> DataFrame:
    """Replace `text` with its `features`, computed with the lexicon version selected by `fold`."""
    lexicons_bc = texts.sparkSession.sparkContext.broadcast(
        [_select_sublexicon(lexicon, kind) for kind in range(len(TERM_LENGTHS))]
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            matrix = extract_dense_features(
                batch["text"], lexicons_bc.value, batch["fold"].to_numpy()
            )
            features = pa.ListArray.from_arrays(
                np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
            )
            yield batch.drop_columns("text").append_column("features", features)

    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, features array<double>"
    return texts.mapInArrow(featurize_batches, schema).withColumn(
        "features", array_to_vector("features")
    )


def _select_sublexicon(lexicon: pa.Table, kind: int) -> Lexicon:
    rows = lexicon.filter(pc.equal(lexicon["kind"], kind))
    weights = np.array(rows["weights"].to_pylist(), np.float32).reshape(
        -1, NUM_FOLDS + 1
    )
    return Lexicon(rows["term"].combine_chunks().cast(pa.large_string()), weights)


def _order_deterministically(features_df: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and sort by row hash. Rounding breaks ties between equal-gain splits, so row order must be reproducible."""
    row_hash = F.xxhash64("label", "features")
    return features_df.repartitionById(
        num_partitions, F.pmod(row_hash, F.lit(num_partitions)).cast("int")
    ).sortWithinPartitions(row_hash)


def _with_raw_score(
    features_df: DataFrame, trees: GBTClassificationModel | None
) -> DataFrame:
    if trees is None:
        return features_df.withColumn("raw", F.lit(0.0))
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )


def _calibrate(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit on the toxicity rate per 0.001-wide raw score bin. Added endpoints limit overfitting to a tiny fold."""
    endpoints = create_local_df(
        scored_df.sparkSession, [(0.0, 0), (1.0, 1)], "raw double, label int"
    )
    bins = (
        scored_df.select("raw", "label")
        .unionByName(endpoints)
        .groupBy(F.round("raw", 3).alias("raw"))
    )
    bin_rates = bins.agg(F.avg("label").alias("label"), F.count("*").alias("texts"))
    return IsotonicRegression(
        featuresCol="raw", weightCol="texts", predictionCol="score"
    ).fit(bin_rates)
