import random
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from cabstand.llm import queries
from cabstand.llm.packing import (
    FirstFitBins,
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_chunks,
)
from cabstand.llm.token_ids import pack_ids, get_tokenizer_path
from cabstand.sources.tables import read_table
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import settings, collect_tuples


def expected_pieces(rows, capacity, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids[start : start + capacity]), len(ids), pack_ids(
                ids[start : start + capacity]
            )


def sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_first_fit_bins_match_linear_scan():
    rng = random.Random(3)
    bins = FirstFitBins(100)
    bin_loads = [0] * 700
    for length in (rng.randint(1, 100) for _ in range(700)):
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 100
        )
        assert bins.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length
    with pytest.raises(ValueError, match="does not fit"):
        bins.place(101)


def test_packs_longest_chunks_first_and_breaks_ties_by_id(spark):
    chunks_df = spark.sql(
        "SELECT *, 0 AS start FROM posexplode(array(2, 5, 4, 7, 1, 3, 5)) t(doc_id, length)"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        actual = collect_tuples(
            pack_chunks(chunks_df, 1, 10)
            .orderBy("doc_id")
            .select("sequence_id", "offset")
        )
    assert actual == [(2, 4), (1, 0), (2, 0), (0, 0), (2, 6), (0, 7), (1, 5)]


def test_groups_depend_on_seed_but_not_on_partitioning(spark):
    chunks_df = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS start", "id % 50 + 1 AS length"
    )
    packed_chunks = sorted(pack_chunks(chunks_df, 5, 64).collect())
    assert max(sequence_lengths(packed_chunks)) == 64 and {
        chunk.sequence_id % 5 for chunk in packed_chunks
    } == set(range(5))
    assert packed_chunks == sorted(
        pack_chunks(chunks_df.repartition(7), 5, 64).collect()
    )
    assert packed_chunks != sorted(pack_chunks(chunks_df, 5, 64, seed=1).collect())


@pytest.mark.parametrize("hot_id", ["-1", "NULL"])
def test_skewed_duplicate_rows_are_spread_across_groups(spark, hot_id):
    docs = spark.range(0, 8192, 1, 32).selectExpr(
        f"IF(id % 8 = 0, id, {hot_id}) AS doc_id", "'the same' AS text"
    )
    chunks = pack_documents(
        docs, get_tokenizer_path(queries.TOKENIZER_FILE), 30
    ).collect()
    assert len(chunks) == 8192 and max(sequence_lengths(chunks)) == 30
    assert max(Counter(chunk.sequence_id % 4 for chunk in chunks).values()) < 8192 / 2


def test_packs_every_token_of_edge_case_rows_exactly_once(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a \n b<|endoftext|>"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(30_000, 1)),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        get_tokenizer_path(queries.TOKENIZER_FILE),
        100,
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100, 7).collect()
    }
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected_pieces(rows, 100))
    assert max(sequence_lengths(chunks)) == 100
    assert all(
        sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )
    assert all(
        row.ids[4 * row.n_tokens :] == pack_ids([7] * (100 - row.n_tokens))
        for row in sequences.values()
    )


def test_alternative_tokenizer_and_empty_input(spark):
    rows = [(1, "Other  WORDS, " + generate_text(50, 1))]
    tokenizer_file = "word_bpe_49k.json"
    assert collect_tuples(
        chunk_documents(documents(spark, rows), get_tokenizer_path(tokenizer_file), 64)
    ) == [*expected_pieces(rows, 64, tokenizer_file)]
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path(tokenizer_file)
        ).collect()
        == []
    )


def test_packing_job_keeps_padding_below_one_percent(spark, medium_dir):
    chunks = queries.packed_pieces(spark, medium_dir).collect()
    expected = expected_pieces(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect(),
        1024,
    )
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (*key, zlib.crc32(ids), doc_tokens) for *key, doc_tokens, ids in expected
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)
