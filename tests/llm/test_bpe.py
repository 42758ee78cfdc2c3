import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabstand.llm import bpe, queries
from cabstand.llm.prefix_bpe import PrefixTable, Vocabulary
from cabstand.llm.token_ids import (
    SPLIT_PATTERN,
    WordCache,
    ids_as_array,
    pack_ids,
    get_tokenizer_path,
)
from cabstand.session import create_local_df
from cabstand.sources.tables import read_table
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_tuples

FRAGMENTS = [
    *"ab  \n\t'.1é漢😀\x00\x1c\x85\xa0\u2003",
    "'s",
    "'ll",
    "the",
    "ing",
    "===",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def build_tiktoken_encoding(name=queries.RANK_FILE, pattern=SPLIT_PATTERN):
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(encoder, texts):
    return encoder.encode_all(pa.array(texts)).to_pylist()


@pytest.fixture(
    scope="module", params=[queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def pair(request):
    vocabulary = Vocabulary.parse(Path(get_tokenizer_path(request.param)).read_bytes())
    return bpe.Codec(vocabulary), build_tiktoken_encoding(request.param)


@settings(deadline=None, max_examples=300, database=None)
@given(TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(pair, text):
    codec, reference = pair
    assert (
        encode_texts(codec, [text, text])
        == [pack_ids(reference.encode_ordinary(text))] * 2
    )
    assert codec.decode_all(encode_texts(codec, [text])).to_pylist() == [text.encode()]


def test_encoding_matches_tiktoken_on_random_token_sequences(pair):
    codec, reference = pair
    rng = random.Random(1)
    texts = [reference.decode(rng.choices(range(50_000), k=40)) for _ in range(500)]
    assert encode_texts(codec, texts) == [
        pack_ids(reference.encode_ordinary(text)) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions(pair):
    codec, reference = pair
    code_points = [
        *range(0x80, 0x3000),
        *range(0x3000, 0xD800, 13),
        *range(0xE000, 0x40000, 37),
    ]
    texts = [f"a{chr(code_point)}'s 1{chr(code_point)}." for code_point in code_points]
    assert encode_texts(codec, texts) == [
        pack_ids(reference.encode_ordinary(text)) for text in texts
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(TEXTS, st.integers(0, 60), st.integers(0, 9), TEXTS)
def test_edit_matches_full_reencoding(pair, text, start, length, replacement):
    codec, reference = pair
    edited = text[:start] + replacement + text[start + length :]
    ids = pack_ids(reference.encode_ordinary(text))
    assert codec.edit(ids, start, length, replacement) == pack_ids(
        reference.encode_ordinary(edited)
    )


def test_prefix_table_matches_tiktoken_after_appends_and_truncations():
    table = PrefixTable(
        Vocabulary.parse(Path(get_tokenizer_path(queries.RANK_FILE)).read_bytes())
    )
    unsplit_reference = build_tiktoken_encoding(pattern=r"(?s).+")
    rng = random.Random(2)
    text = ""
    for _ in range(400):
        prefix_len = len(text) - rng.choice([0, 0, 0, min(5, len(text))])
        suffix = rng.choice(["a", "aa", "ing", " the", "="])
        text = text[:prefix_len] + suffix
        assert table.truncate(prefix_len).append(
            suffix.encode()
        ).ids() == unsplit_reference.encode_ordinary(text)


def test_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda parts: np.frombuffer("".join(parts).encode(), np.uint8),
        np.ones(256, int),
        capacity=20,
    )
    texts = [generate_text(50, seed) + "  x " + "y" * 99 for seed in range(5)]
    assert [encode_texts(cache, [text])[0] for text in texts] == [
        pack_ids(text.encode()) for text in texts
    ]


def test_encodes_and_decodes_edge_case_rows(spark):
    path = get_tokenizer_path(queries.RANK_FILE)
    reference = build_tiktoken_encoding()
    rows = [
        (1, None),
        (2, ""),
        (None, " a  b\n"),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 20_000 + generate_text(40_000, 1)),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows)).coalesce(1), path
    )
    expected = [
        (doc_id, reference.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert (
        collect_tuples(encoded_df.select("doc_id", ids_as_array(F.col("ids"))))
        == expected
    )
    assert collect_tuples(bpe.decode(encoded_df, path)) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]
    assert bpe.encode(documents(spark, []), path, decoded=True).collect() == []


def test_edits_with_nulls_append_or_are_no_ops(spark):
    encode = build_tiktoken_encoding().encode_ordinary
    ids = pack_ids(encode("one two three"))
    edits = [
        (1, ids, 4, 3, "2"),
        (2, ids, None, None, "some"),
        (3, None, -1, -1, None),
        (4, ids, -5, 99, "é"),
    ]
    edits = create_local_df(
        spark,
        edits,
        "doc_id long, ids binary, start int, length int, replacement string",
    ).coalesce(1)
    actual = [
        row.ids
        for row in bpe.apply_edits(
            edits, get_tokenizer_path(queries.RANK_FILE)
        ).collect()
    ]
    assert actual == [
        pack_ids(encode(text)) for text in ("one 2 three", "one two threesome", "", "é")
    ]


def test_round_trip_job_hashes_every_document(spark, small_dir):
    def build_expected_row(doc_id, text):
        ids = encode(text)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    encode = build_tiktoken_encoding().encode_ordinary
    docs = read_table(spark, small_dir, "documents")
    expected = [
        build_expected_row(*row) for row in docs.select("doc_id", "text").collect()
    ]
    assert sorted(collect_tuples(queries.bpe_round_trip(spark, small_dir))) == sorted(
        expected
    )
