import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cabstand.llm.components import connected_components
from cabstand.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicates,
)
from cabstand.llm.signature_tree import SignatureTree
from cabstand.scratch import Workspace
from cabstand.session import create_local_df
from tests.llm.support import documents, generate_text, with_conflicting_columns, words
from tests.support import collect_tuples


def smallest_connected(vertex_count, edges):
    """Return, for each vertex, the smallest vertex in its connected component."""
    roots = list(range(vertex_count))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def similar_pairs(sets, threshold_percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def brute_force_dedup(rows, shingle_size=5, threshold_percent=75):
    token_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
            if tokens
        }
        for tokens in token_lists
    ]
    roots = smallest_connected(
        len(rows), similar_pairs(shingle_sets, threshold_percent)
    )
    for (doc_id, _), shingles, root in zip(rows, shingle_sets, roots):
        member_ids = [
            other_id
            for (other_id, _), other_root in zip(rows, roots)
            if other_root == root and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def apply_random_edits(tokens, edit_count, rng):
    tokens = list(tokens)
    for _ in range(edit_count):
        start = rng.randrange(len(tokens))
        tokens[start : start + rng.choice([0, 1, 1, 3])] = [f"edit{rng.randrange(50)}"]
    return tokens


def test_traversal_finds_all_similar_pairs_and_prunes_most_others():
    rng = random.Random(5)
    bases = [
        [rng.getrandbits(63) - 2**62 for _ in range(rng.randint(1, 80))]
        for _ in range(30)
    ]
    sets = [
        set(base[rng.randint(0, len(base) // 3) :]) for base in bases for _ in range(5)
    ]
    arrays = [np.array(sorted(tokens)) for tokens in sets]
    for width in (1, None):
        tree = SignatureTree(range(len(sets)), arrays, width)
        blocks = (
            zip(tree.labels[left], tree.labels[right])
            for left, right in tree.candidates(tree, 75)
        )
        candidates = {tuple(sorted(pair)) for block in blocks for pair in block}
        assert candidates >= set(similar_pairs(sets, 75))
        links = tree.links(tree, 75)
        assert [links.get(i, i) for i in range(len(sets))] == smallest_connected(
            len(sets), similar_pairs(sets, 75)
        )
    assert len(candidates) < 0.05 * len(sets) ** 2 / 2


def test_connected_components_of_path_star_and_pair(spark):
    edges = (
        [(i, i + 1) for i in range(20)]
        + [(99, i) for i in range(30, 90)]
        + [(25, 24), (24, 25)]
    )
    with Workspace(spark) as workspace:
        actual = dict(
            connected_components(
                create_local_df(spark, edges, "a long, b long"), workspace
            ).collect()
        )
    expected = smallest_connected(100, edges)
    assert set(actual) == {vertex for edge in edges for vertex in edge}
    assert len(set(actual.values())) == 3 and all(
        expected[vertex] == expected[root] for vertex, root in actual.items()
    )


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(tree_shingles=1500), JaccardJoin(2, 60, tree_shingles=1)],
    ids=str,
)
def test_matches_brute_force_on_clusters_chains_and_templates(spark, join):
    rng, texts = random.Random(6), []
    texts += [
        apply_random_edits(words(100, 1), rng.randint(0, 6), rng) for _ in range(120)
    ]
    texts += [apply_random_edits(words(60, 2), 3, rng) for _ in range(40)]
    texts += [words(300, 3)[start : start + 80] for start in range(0, 200, 8)]
    texts += [words(70, 4) + words(rng.randint(1, 30), 100 + n) for n in range(60)]
    texts += [
        apply_random_edits(words(30 + seed, seed), rng.randint(0, 2), rng)
        for seed in range(10, 50)
        for _ in range(3)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    expected = list(brute_force_dedup(rows, join.shingle_words, join.percent))
    assert (
        sorted(collect_tuples(find_near_duplicates(documents(spark, rows), join)))
        == expected
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(80_000, 7)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB "),
        (6, "É b"),
        (7, "é b"),
        (None, "a b"),
    ]
    rows += [
        (8, "1 2 3 4 5 6 7"),
        (9, "1 2 3 4 5 6 7 8"),
        (10, "1 2 3 4 5 6"),
        (None, "alone"),
        (3, " \n"),
    ]
    rows += [
        (11, generate_text(9, 1)),
        (11, generate_text(9, 1)),
        (11, generate_text(9, 2)),
        (13, long_text),
        (12, long_text[9000:]),
        (14, long_text[:9000]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert Counter(collect_tuples(find_near_duplicates(docs))) == Counter(
        brute_force_dedup(rows)
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [1, 2, 3, 4, 6, 7, 8, 10, None, 11, 11, 12, 14]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )
