from collections import Counter

import corpus_pipeline
from cabstand.scratch import materialize
from cabstand.session import create_local_df
from tests.llm.support import generate_article, with_conflicting_columns, words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    shared_passage = generate_article(66, 100)
    unique_text = generate_article(110, 101)
    rows = [
        (seed, generate_article(100 + seed, seed), "aa", "web", None)
        for seed in range(10, 30)
    ]
    rows += [
        (1, None, None, None, None),
        (2, "", "aa", "web", 0),
        (3, " | ".join(words(99, 3)), "aa", "web", 1),
    ]
    rows += [(40, *rows[0][1:]), rows[1], (41, rows[2][1] + " More.", None, "web", 1)]
    rows += [
        (50, f"{generate_article(90, 50)} {shared_passage}", "aa", None, 1),
        (51, f"{shared_passage} {unique_text}", "aa", "web", 1),
    ]
    rows += [(None, generate_article(40_000, 52), "bb", "web", 1)]
    docs = with_conflicting_columns(create_local_df(spark, rows, COLUMNS))

    current_ids = Counter(row[0] for row in rows)
    dropped_by_stage = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        output_ids = Counter(row.doc_id for row in docs.select("doc_id").collect())
        dropped_by_stage[name], current_ids = (
            sorted((current_ids - output_ids).elements()),
            output_ids,
        )
        assert docs.dtypes == input_dtypes
    assert dropped_by_stage == {
        "quality_rules": [1, 2, 3],
        "exact_dedup": [10, 11],
        "near_dedup": [41],
        "substring_dedup": [],
    }
    assert tuple(docs.filter("doc_id = 51").select("text", "n_chars").first()) == (
        unique_text,
        len(unique_text),
    )
    assert {
        row.doc_id for row in corpus_pipeline.packing(spark, docs, "").collect()
    } == set(current_ids)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_local_df(spark, [], COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
