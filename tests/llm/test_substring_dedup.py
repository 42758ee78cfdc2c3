import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabstand.llm.queries import texts_without_repeats
from cabstand.llm.substring_dedup import (
    SubstringDedupRules,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns, words
from tests.support import collect_tuples


def outcomes(docs_df, original_texts, rules=SubstringDedupRules()):
    """Return deduplication results sorted by ID, asserting that the reported spans exactly match the removed text."""
    results = sorted(find_duplicate_spans(docs_df, rules).collect())
    for row, text in zip(results, original_texts, strict=True):
        for span in reversed(row.removed):
            text = text[: span.start] + text[span.end :]
        assert text == row.text
    return results


def remove_duplicate_windows(texts, width):
    """Brute-force reference: return each text's words that are not in a previously seen window of `width` words."""
    seen, remaining = set(), []
    for tokens in map(str.split, texts):
        repeated = set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            if window in seen:
                repeated.update(range(start, start + width))
            seen.add(window)
        remaining.append(
            [word for index, word in enumerate(tokens) if index not in repeated]
        )
    return remaining


def test_keeps_only_first_occurrence_of_each_line(spark):
    rng, seen, expected = random.Random(8), set(), []
    texts = [
        "\n".join(
            generate_text(seed % 7 + 1, seed) for seed in rng.choices(range(150), k=5)
        )
        for _ in range(60)
    ]
    for text in texts:
        expected.append(
            "\n".join(
                line for line in dict.fromkeys(text.split("\n")) if line not in seen
            )
        )
        seen.update(text.split("\n"))
    results = outcomes(
        documents(spark, texts),
        texts,
        SubstringDedupRules(unit_words=1, passage_words=None),
    )
    assert [row.text for row in results] == expected


def test_removes_short_lines_with_high_document_frequency_as_boilerplate(
    spark, tmp_path
):
    # The footer and greeting are synthetic. The footer appears in five documents and the greeting in four.
    footer = "Tous droits réservés."
    greeting = "Hello again\nHello again"
    passage = generate_text(60, 99)
    bodies = [f"{greeting}\n{generate_text(30, seed)}" for seed in range(4)]
    texts = [
        f"{passage} {generate_text(3, 98)}\n{bodies[0]}\n{footer}",
        *(f"{text}\n{footer}" for text in bodies[1:]),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (4, f"first {passage}\n{footer}\nlast")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = sorted(texts_without_repeats(spark, str(tmp_path)).collect())
    assert [row.text for row in results] == [
        texts[0],
        *bodies[1:],
        bodies[3],
        "first\nlast",
    ]
    assert [row.doc_id for row in results if row.has_repeats] == [4]
    removed = [
        [(span.kind, text[span.start : span.end]) for span in row.removed]
        for row, (_, text) in zip(results, rows)
    ]
    assert removed[:-1] == [[]] + [[("boilerplate", f"\n{footer}")]] * 4
    assert removed[-1] == [("passage", f" {passage}\n"), ("boilerplate", footer)]
    assert {span.kept_in for row in results for span in row.removed} == {0}


def test_removes_inline_duplicate_passages_exactly_and_keeps_short_ones(spark):
    rng, texts, expected = random.Random(9), [], []
    for seed, length in enumerate([49, 50, 51, 52, 60, 75, 200] * 6):
        for copy in range(3):
            prefix, suffix = (
                [f"{side}{seed}x{copy}y{i}" for i in range(rng.choice([1, 9, 70]))]
                for side in "ab"
            )
            texts.append(" ".join(prefix + words(length, seed) + suffix))
            expected.append(
                " ".join(prefix + suffix) if copy and length >= 50 else texts[-1]
            )
    results = outcomes(documents(spark, texts), texts)
    assert [row.text for row in results] == expected
    assert all(
        span.kept_in == row.doc_id // 3 * 3 for row in results for span in row.removed
    )


def test_earlier_excerpt_does_not_mask_duplicate_passage(spark):
    rng, texts = random.Random(10), []
    for seed in range(100):
        passage = words(rng.choice([50, 55, 60, 80]), seed)
        length = rng.randint(26, 49)
        start = rng.randint(0, len(passage) - length)
        for copy, part in enumerate(
            [passage[start : start + length], passage, passage]
        ):
            texts.append(" ".join([f"a{seed}x{copy}", *part, f"b{seed}x{copy}"]))
    results = outcomes(documents(spark, texts), texts)
    assert [row.text.split() for row in results] == remove_duplicate_windows(texts, 50)
    assert all(
        [span.kept_in for span in row.removed] == [row.doc_id - 1]
        for row in results[2::3]
    )


@pytest.mark.parametrize("width", [6, 50])
def test_overlapping_and_periodic_passages_match_brute_force(spark, width):
    rng, texts = random.Random(width), []
    sources = [
        words(400, 1),
        ["la"] * 400,
        words(7, 2) * 60,
        rng.choices(["ka", "lo"], k=400),
    ]
    for _ in range(80):
        starts = rng.choices(range(300), k=3)
        parts = (
            rng.choice(sources)[start : start + rng.randint(1, 2 * width)]
            for start in starts
        )
        texts.append(" ".join(word for part in parts for word in part))
    texts += texts[::9]
    results = outcomes(
        documents(spark, texts), texts, SubstringDedupRules(passage_words=width)
    )
    assert [row.text.split() for row in results] == remove_duplicate_windows(
        texts, width
    )


def test_paragraphs_are_normalised_and_deduplicated_by_priority(spark):
    texts = [
        "Ｏne, two\nthree!\n\nfirst",
        "second\n \none  two three",
        "one two\nthree\nand more",
        "ONE two three",
    ]
    docs_df = documents(spark, texts).withColumn(
        "priority", F.expr("get(array(2, 1, 3, NULL), int(doc_id))")
    )
    results = outcomes(
        docs_df, texts, SubstringDedupRules("paragraph", 2, None, "priority")
    )
    assert [row.text for row in results] == ["first", texts[1], texts[2], ""]
    assert [tuple(span) for span in results[0].removed] == [(0, 17, 1, "paragraph")]


def test_remove_duplicate_spans_handles_edge_cases(spark):
    line = generate_text(25, 1)
    long_text = generate_text(60_000, 2)
    unchanged = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, line),
        (4, line),
        (5, "Short.\nShort."),
        (6, long_text),
    ]
    changed = [
        (None, f"é\n{line}\nend"),
        (7, f"{long_text[:-3000]}x tail"),
        (8, line),
        (9, "start" + " la" * 999 + " stop"),
    ]
    docs_df = with_conflicting_columns(documents(spark, unchanged + changed))
    deduplicated_df = remove_duplicate_spans(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    row_counts = Counter(collect_tuples(deduplicated_df.select("doc_id", "text")))
    trimmed = dict(list(row_counts - Counter(unchanged)))
    assert row_counts.total() == len(unchanged) + 3 and trimmed[None] == "é\nend"
    assert trimmed[7].endswith("x tail") and len(trimmed[7].split()) == 2
    assert (
        trimmed[9].startswith("start la")
        and trimmed[9].endswith("la stop")
        and len(trimmed[9].split()) < 30
    )


def test_empty_input_has_no_duplicate_spans(spark):
    assert find_duplicate_spans(documents(spark, [])).collect() == []
