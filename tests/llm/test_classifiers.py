"""Tests for the quality and toxicity classifiers. The insults are made up for these tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabstand.llm import queries
from cabstand.llm.attention import GatedAttention
from cabstand.llm.labels import build_labelled_examples
from cabstand.llm.passages import encode_passages
from cabstand.llm.quality_classifier import QualityClassifier
from cabstand.llm.toxic_features import (
    TERM_LENGTHS,
    Lexicon,
    Terms,
    extract_dense_features,
)
from cabstand.llm.toxicity import ToxicityModel
from cabstand.session import create_local_df
from cabstand.sources.tables import read_table
from tests.llm.support import (
    generate_article,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_tuples

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, "word"),
    (4, "twice"),
    (4, "twice"),
    (5, generate_article(60_000, 1)),
]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def test_examples_are_deduplicated_by_text_with_majority_label(spark):
    docs = documents(spark, ["a", "a", "a", "b", "c", "d"])
    labels_df = labels(
        spark, [(0, 0), (1, 1), (2, 0), (3, 1), (3, 0), (4, None), (9, 1), (None, 1)]
    )
    assert sorted(
        collect_tuples(
            build_labelled_examples(docs, labels_df).select("doc.id", "label")
        )
    ) == [(0, 0), (3, 1)]


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    bag_sizes = np.array([1, 4, 2])
    targets = np.array([1, 0, 1])
    network = GatedAttention.untrained(3, 4, 2)._replace(classify=rng.normal(size=5))
    instances = rng.random((7, 3))

    def compute_loss():
        return -np.log(
            np.abs(1 - targets - network.forward(instances, bag_sizes).scores)
        ).mean()

    for layer, gradient in zip(
        network, network.gradient(instances, bag_sizes, targets)
    ):
        for index in np.ndindex(layer.shape):
            base_loss = compute_loss()
            layer[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "you you",
        "you grub",
        "",
        " ",
        "a b a b a b ",
        "a b",
        generate_article(200, 1),
        "GRUB!",
    ]
    lexicons = [Lexicon(pa.array(["grub"], pa.large_string()), np.ones((1, 1)))] * len(
        TERM_LENGTHS
    )
    for extract_features in (
        lambda batch: encode_passages(pa.array(batch), 64)[0],
        lambda batch: extract_dense_features(
            pa.array(batch), lexicons, np.zeros(len(batch), int)
        ),
    ):
        np.testing.assert_array_equal(
            extract_features(texts),
            np.vstack([extract_features([text]) for text in texts]),
        )


def test_normalises_obfuscated_terms_and_counts_nearby_pronouns():
    terms = Terms(pa.array(['"Snolt!" sn0lt $nolt s.n.o.l.t snooolt snolt*** 2024']))
    assert terms.plain.to_pylist() == ["snolt"] * 6 + ["2024"]
    assert terms.disguised.to_pylist() == [False, True, True, True, True, False, False]
    lexicons = [Lexicon(pa.array(["snolt"], pa.large_string()), np.ones((1, 1)))] * len(
        TERM_LENGTHS
    )
    near, far = extract_dense_features(
        pa.array(["you snolt a b c d e", "you a b c d e snolt"]),
        lexicons,
        np.zeros(2, int),
    )
    assert sorted(near - far)[-3:] == [0, 1, 1]


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    def make_text(seed):
        tokens = words(64 * 6, seed)
        noisy_span = slice(64 * (seed % 6), 64 * (seed % 6 + 1))
        if seed % 5 == 0:
            tokens[noisy_span] = [f"{word}$$$" for word in tokens[noisy_span]]
        return " ".join(tokens)

    docs = with_conflicting_columns(documents(spark, map(make_text, range(200))))
    labels_df = labels(spark, [(seed, int(seed % 5 > 0)) for seed in range(150)])
    model = QualityClassifier.from_json(
        QualityClassifier.fit(docs, labels_df, max_passages=700, steps=300).to_json()
    )
    for row in model.score(docs).filter("doc_id >= 150").collect():
        assert (row.score > 0.5) == (row.doc_id % 5 > 0) and sum(
            row.attention
        ) == pytest.approx(1)
        assert row.doc_id % 5 or np.argmax(row.attention) == row.doc_id % 6
    edge_case_scores = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert [row.doc_id for row in edge_case_scores] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(0 <= row.score <= 1 for row in edge_case_scores) and edge_case_scores[
        0
    ].score == pytest.approx(edge_case_scores[1].score)


def test_reloaded_toxicity_model_detects_obfuscated_terms_and_terms_at_end_of_long_texts(
    spark, tmp_path
):
    rng = random.Random(12)
    insults = ["snolt", "grubwit", "frowzer"]
    texts = [
        generate_text(40 + seed, seed) + f" you {rng.choice(insults)}" * (seed % 5 == 0)
        for seed in range(400)
    ]
    labels_df = labels(spark, [(seed, int(seed % 5 == 0)) for seed in range(300)])
    ToxicityModel.fit(
        with_conflicting_columns(documents(spark, texts)), labels_df, trees=4
    ).save(spark, f"{tmp_path}/model")

    toxic_rows = [
        (1000, generate_text(50, 1) + " SN0LT!"),
        (1005, generate_text(60_000, 2) + " grubwits"),
    ]
    rows = list(enumerate(texts))[300:] + toxic_rows + EDGE_CASE_ROWS[:-1]
    scores_df = ToxicityModel.load(spark, f"{tmp_path}/model").score(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_tuples(scores_df.selectExpr("doc_id", "score >= 0.3")) == [
        (doc_id, doc_id is not None and doc_id % 5 == 0) for doc_id, _ in rows
    ]


@pytest.mark.parametrize(
    ("kind", "score"), [(QualityClassifier, 0.5), (ToxicityModel, 0.0)]
)
def test_model_fit_without_labels_returns_constant_score(spark, kind, score):
    model = kind.fit(documents(spark, []), labels(spark, []))
    assert [
        row.score for row in model.score(documents(spark, [None, "text"])).collect()
    ] == [score, score]
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_exceeds_threshold(spark, medium_dir, job, label):
    held_out_df = (
        job(spark, medium_dir)
        .filter("held_out")
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))
        ).first()[0]
        > 0.93
    )
