import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstand.llm.mcd import MinCovDetEstimator, chi_square_quantile
from cabstand.llm.quality_rules import QualityRules, evaluate_quality
from cabstand.llm.text_statistics import text_statistics
from cabstand.scratch import materialize
from cabstand.session import create_local_df
from tests.llm.support import (
    generate_article,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import executed_plan, collect_tuples

COLUMNS = "doc_id long, text string, lang string, source string"


def counted_by_hand(text):
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngram_counts = Counter(
        tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)
    )
    repeated = {
        start + i
        for start in range(len(tokens) - 7)
        if ngram_counts[tuple(tokens[start : start + 8])] > 1
        for i in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(10)
    fragments, weights = ["a ", "b\n", "\n", "#😀\t", "\xa0<", "\r\n", "\x0b"], [
        30,
        6,
        2,
        1,
        1,
        1,
        1,
    ]
    texts = [
        "".join(rng.choices(fragments, weights, k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    texts += ["a " * 8, "a " * 9, generate_text(50_000, 1) + " " + generate_text(30, 1)]
    counts_df = (
        documents(spark, texts)
        .select(text_statistics(F.col("text")).alias("counts"))
        .select("counts.*")
    )
    actual = collect_tuples(
        counts_df.select(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
        )
    )
    assert actual == list(map(counted_by_hand, texts))


def test_chi_square_quantiles_match_reference_values():
    assert [round(chi_square_quantile(0.975, d), 3) for d in (1, 2, 6)] == [
        5.024,
        7.378,
        14.449,
    ]


def test_mcd_recovers_correlated_gaussian_with_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[900, 700, 0], [700, 900, 100], [0, 100, 400]])
    inliers = rng.multivariate_normal([50, 0, -20], covariance, 4000)
    outliers = rng.normal([150, -90, 0], 5, (1000, 3))
    rows = [
        (1, *point)
        for point in np.vstack([inliers, outliers]).round().astype(int).tolist()
    ] + [(2, 7, 8, 9)]
    points_df = materialize(
        create_local_df(spark, rows, "scope long, x int, y int, z int")
    )
    fit, single_point_fit = (
        MinCovDetEstimator(dict.fromkeys("xyz", 1.0))
        .fit(points_df)
        .orderBy("scope")
        .collect()
    )

    mean = np.array([fit[f"mean_{i}"] for i in range(3)])
    precision = np.array(
        [[fit[f"p_{min(i, j)}_{max(i, j)}"] for j in range(3)] for i in range(3)]
    )
    fitted_covariance = np.linalg.inv(precision)
    np.testing.assert_allclose(mean, [50, 0, -20], atol=2)
    np.testing.assert_allclose(
        fitted_covariance / fitted_covariance[0, 0], covariance / 900, atol=0.06
    )
    assert fit.log_det == pytest.approx(np.log(np.linalg.det(fitted_covariance)))
    assert (
        single_point_fit.mean_0,
        single_point_fit.p_0_0,
        single_point_fit.p_0_1,
    ) == (7, 1, 0)


def test_document_quality_is_evaluated_per_group(spark):
    def make_table_row(seed):
        return " | ".join(words(150, seed))

    clean = [
        (generate_article(30 + 7 * seed, seed), "aa", "web") for seed in range(60)
    ] + [(generate_article(60_000, 1), "aa", "web")]
    clean += [(make_table_row(seed), "aa", None) for seed in range(40)] + [
        (generate_article(90, 1), None, "rare")
    ]
    outliers = [
        (generate_article(200, 1).upper(), "aa", "web"),
        ("### ".join(words(90, 1)), "aa", "web"),
    ]
    outliers += [(make_table_row(1), "aa", "web")] * 200
    base_failures = [
        (text, None, None)
        for text in (None, "", generate_text(19, 1), generate_text(69, 1) + " x" * 31)
    ]
    rows = [
        (index or None, *row)
        for index, row in enumerate(clean + outliers + base_failures)
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows + rows[1:2], COLUMNS)
    )

    result_df = evaluate_quality(docs_df, QualityRules(min_group=20))
    expected_flags = (
        [(False, True)] * len(clean)
        + [(False, False)] * len(outliers)
        + [(True, False)] * len(base_failures)
    )
    expected = [(row[0], *flags) for row, flags in zip(rows, expected_flags)]
    assert Counter(
        collect_tuples(result_df.select("doc_id", "base_failed", "kept"))
    ) == Counter(expected + expected[1:2])
    assert "Python" not in executed_plan(result_df) and "Arrow" not in executed_plan(
        result_df
    )
