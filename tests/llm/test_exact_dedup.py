import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabstand.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import settings, collect_tuples


def brute_force_dedup(rows):
    kept_digests = set()
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, keep_id, len(
            matching_ids
        ), doc_id == keep_id and digest not in kept_digests, digest
        if doc_id == keep_id:
            kept_digests.add(digest)


@pytest.mark.parametrize("colliding", [False, True])
def test_matches_brute_force_across_tasks_batches_and_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        real_xxhash64 = F.xxhash64
        monkeypatch.setattr(
            F,
            "xxhash64",
            lambda *cols: (
                real_xxhash64(*cols) % 2
                if str(cols[0]) == "value"
                else real_xxhash64(*cols)
            ),
        )
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("aé", [5, 1], k=rng.randint(0, 7))) for _ in range(300)
    ] + ["abcabc"] * 200
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, small_batch_conf):
        actual = find_exact_duplicates(documents(spark, texts), block_bytes=3).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        brute_force_dedup(list(enumerate(texts)))
    )
    assert len({row.identity for row in actual}) == len(set(texts))


def test_reports_every_edge_case_row_and_keeps_one_per_group(spark):
    long_text = generate_text(60_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "x"),
        (4, "x"),
        (4, "x"),
        (4, "X"),
        (None, "y"),
        (None, "y"),
    ]
    rows += [
        (5, long_text),
        (6, long_text),
        (7, long_text + "."),
        (8, long_text[:-1] + "!"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert Counter(
        row[:5] for row in find_exact_duplicates(docs, 2**17).collect()
    ) == Counter(brute_force_dedup(rows))

    deduplicated_df = drop_exact_duplicates(docs, 2**17)
    assert deduplicated_df.columns == docs.columns
    expected = [row for row, result in zip(rows, brute_force_dedup(rows)) if result[3]]
    assert Counter(collect_tuples(deduplicated_df.select("doc_id", "text"))) == Counter(
        expected
    )


def test_skewed_duplicate_rows_are_spread_across_partitions_and_kept_once(spark):
    docs = spark.range(0, 90_000, 1, 12).selectExpr(
        "least(id, 9) AS doc_id", "IF(id < 8, string(id), 'same') AS text"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = find_exact_duplicates(docs, block_bytes=3).withColumn(
            "task", F.spark_partition_id()
        )
        aggregations = F.count("*"), F.count_if("kept"), F.count_distinct("task") > 2
        actual = collect_tuples(
            result_df.filter("group_size > 1")
            .groupBy("keep_id", "group_size")
            .agg(*aggregations)
        )
    assert actual == [(9, 89_992, 89_992, 1, True)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
