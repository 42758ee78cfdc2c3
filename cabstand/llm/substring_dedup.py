"""Hash-based deduplication of lines, paragraphs and passages.

Texts are split into units, and each unit's normalised words are hashed. Digests are grouped across the corpus, the
first occurrence by rank is kept, and the rest are removed, with their offsets in the original text recorded.

A unit is a line or a paragraph. That alone would miss a passage pasted into the middle of a line, so every sliding
window of `passage_words` words is deduplicated too. Winnowing (Schleimer, Wilkerson and Aiken, 2003) avoids hashing
most windows: each selects an anchor n-gram of `stretch_words` words by content, so identical windows select identical
anchors. Consecutive windows that share an anchor form a block, which is also treated as a unit.

1. If an anchor is unique, so are all windows in its block.
2. If a block is a duplicate, so are all its windows.
3. That leaves the first occurrences of distinct blocks with identical anchors. Their windows are hashed individually
   and grouped across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cabstand.llm.corpus import broadcast_if_small, document_key, sanitized_text
from cabstand.llm.words import (
    Words,
    hash_strings,
    hash_windows,
    lengths_to_offsets,
    run_start_mask,
    slice_bounds,
    slice_text_batches,
)
from cabstand.scratch import Workspace, materialize

# Minimum number of newlines that separate two units.
_MIN_NEWLINES_BY_UNIT = {"line": 1, "paragraph": 2}

# Removal reasons in priority order. If several apply, the first is reported.
_SPAN_KINDS = ("passage", *_MIN_NEWLINES_BY_UNIT, "boilerplate")

_DOC_KEY_DDL = "doc struct<id: long, version: long>"
_UNIT_SCHEMA = f"{_DOC_KEY_DDL}, rank double, first int, end int, whole boolean, digest long, check long"
_FIRST_OCCURRENCE_EXPR = "min(struct(rank, doc, first, end)) AS keeper"
_IS_LATER_OCCURRENCE = "doc != keeper.doc OR first != keeper.first"
_SOURCE_EXPR = "struct(keeper.rank AS rank, keeper.doc.id AS id)"
_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "kept_in": pa.int64(), "kind": pa.string()}
)
_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class SubstringDedupRules:
    """Rules that define a duplicate span.

    A duplicate `unit` ("line" or "paragraph") is removed if it has at least `unit_words` words. Shorter units can recur
    in unrelated texts by chance, so they are removed, as boilerplate, only if they appear in at least `boilerplate_docs`
    documents. A duplicate passage of at least `passage_words` words is removed at any position; set None to hash whole
    units only. Documents are ranked by the numeric column `rank_by`, ascending with nulls last, and then by id.
    """

    unit: str = "line"
    unit_words: int = 20
    passage_words: int | None = 50
    rank_by: str = "doc_id"
    boilerplate_docs: int = 5

    def __post_init__(self) -> None:
        if (
            self.unit not in _MIN_NEWLINES_BY_UNIT
            or self.unit_words < 1
            or self.passage_words in range(6)
        ):
            raise ValueError(
                "Units are lines or paragraphs of at least one word, and passages have at least six."
            )
        if self.boilerplate_docs < 1:
            raise ValueError("Boilerplate stands in at least one document.")

    @property
    def stretch_words(self) -> int:
        return self.passage_words // 2 + 1


def find_duplicate_spans(
    docs: DataFrame, rules: SubstringDedupRules = SubstringDedupRules()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the `removed` spans for every row.

    Each removed span has `start` and `end` (code point offsets in the original text), `kept_in` (the id of a document
    with an earlier occurrence) and `kind`: "passage", "line" or "paragraph" for a long unit, or "boilerplate" for a
    short one. Words are compared after NFKC normalisation, ignoring case and punctuation. Duplicates within a single
    text count too. Texts without duplicates, including null and empty ones, are returned unchanged. Rows with the same
    id, rank and text are treated as one document and get the same result.
    """
    return _with_dedup_result(docs, rules).select("row.doc_id", "text", "removed")


def remove_duplicate_spans(
    docs: DataFrame, rules: SubstringDedupRules = SubstringDedupRules()
) -> DataFrame:
    """Return `docs` with the text from `find_duplicate_spans`, dropping rows whose text was entirely duplicated."""
    remaining = _with_dedup_result(docs, rules).where(
        F.expr("size(removed) = 0") | F.col("text").rlike(r"\S")
    )
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _with_dedup_result(docs: DataFrame, rules: SubstringDedupRules) -> DataFrame:
    rank = F.coalesce(F.col(rules.rank_by).cast("double"), F.lit(float("inf")))
    key = document_key(rank)
    with Workspace(docs.sparkSession) as workspace:
        runs = _find_duplicate_runs(
            docs.select(key, rank.alias("rank"), sanitized_text().alias("text")),
            rules,
            workspace,
        )
        run = F.struct("first", "end", "kind", "kept_in")
        runs_by_doc = materialize(
            runs.groupBy("doc").agg(F.collect_list(run).alias("runs"))
        )

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_runs_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        parts = (
            _remove_runs(texts[start:end], runs[start:end])
            for start, end in slice_bounds(texts)
        )
        return pa.concat_arrays([pa.array(part, _RESULT_TYPE) for part in parts])

    joined = docs.select(key, F.struct("*").alias("row")).join(
        runs_by_doc.hint("merge"), "doc", "left"
    )
    affected_text = F.expr("IF(runs IS NULL, '', make_valid_utf8(row.text))")
    # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it a second time.
    return joined.select(
        "row",
        remove_runs_udf.asNondeterministic()(affected_text, "runs").alias("outcome"),
    ).selectExpr(
        "row",
        "coalesce(outcome.text, row.text) AS text",
        "coalesce(outcome.removed, array()) AS removed",
    )


def _find_duplicate_runs(
    texts: DataFrame, rules: SubstringDedupRules, workspace: Workspace
) -> DataFrame:
    """Merge duplicate units and windows into word ranges [`first`, `end`), each with its earliest source's id."""
    doc_window = Window.partitionBy("doc", "kind").orderBy("first")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    duplicates = _find_duplicate_occurrences(texts, rules, workspace)
    with_run_starts = duplicates.withColumn(
        "opens", (F.col("first") > F.coalesce(prev_max_end, F.lit(-1))).cast("int")
    )
    runs = with_run_starts.withColumn("run", F.sum("opens").over(doc_window)).groupBy(
        "doc", "kind", "run"
    )
    return runs.agg(
        F.min("first").alias("first"),
        F.max("end").alias("end"),
        F.min("source")["id"].alias("kept_in"),
    )


def _find_duplicate_occurrences(
    texts: DataFrame, rules: SubstringDedupRules, workspace: Workspace
) -> DataFrame:
    """Return the duplicate units and windows, each with the rank and id of its earliest `source`."""

    def extract_unit_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_extract_units(batch, rules) for batch in slice_text_batches(batches))

    units = workspace.store(texts.mapInArrow(extract_unit_batches, _UNIT_SCHEMA))
    units = workspace.store(_filter_to_duplicate_digests(units, workspace))
    is_short = F.expr(f"whole AND end - first < {rules.unit_words}")
    short_unit_doc_count = F.count_distinct(F.when(is_short, F.col("doc"))).alias(
        "short_in"
    )
    originals = units.groupBy("digest", "check", "whole").agg(
        F.expr(_FIRST_OCCURRENCE_EXPR), short_unit_doc_count
    )
    originals = workspace.store(
        originals.where(f"short_in = 0 OR short_in >= {rules.boilerplate_docs}")
    )
    windows = workspace.store(
        _find_duplicate_windows(originals.where("NOT whole"), texts, rules, workspace)
    )

    # Even the first occurrence of a block may contain windows duplicated from an earlier text.
    block_sources = windows.groupBy("digest", "check").agg(
        F.min("source").alias("source")
    )
    originals = workspace.store(
        originals.select("digest", "check", "keeper").join(
            block_sources, ["digest", "check"], "left"
        )
    )
    duplicates = units.join(originals.hint("merge"), ["digest", "check"]).where(
        _IS_LATER_OCCURRENCE
    )
    duplicates = duplicates.withColumn(
        "source", F.coalesce("source", F.expr(_SOURCE_EXPR))
    )
    kind = (
        F.when(is_short, "boilerplate")
        .when(F.col("whole"), rules.unit)
        .otherwise("passage")
    )
    # Once the digest is dropped, nothing downstream needs partitioning by it, so AQE can split a skewed partition.
    columns = "doc", kind.alias("kind"), "first", "end", "source"
    return duplicates.select(*columns).union(windows.select(*columns)).distinct()


def _filter_to_duplicate_digests(df: DataFrame, workspace: Workspace) -> DataFrame:
    duplicate_digests = workspace.store(
        df.groupBy("digest").count().where("count > 1").select("digest")
    )
    return df.join(duplicate_digests.hint("merge"), "digest", "left_semi")


def _find_duplicate_windows(
    blocks: DataFrame,
    texts: DataFrame,
    rules: SubstringDedupRules,
    workspace: Workspace,
) -> DataFrame:
    """Return windows in each block's first occurrence that appear earlier in another block, with their `source`."""

    def extract_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_extract_windows(batch, rules) for batch in slice_text_batches(batches))

    block = F.struct("keeper.first", "keeper.end", "whole", "digest", "check")
    candidates = workspace.store(
        _filter_to_duplicate_digests(blocks, workspace)
    ).groupBy(F.col("keeper.doc").alias("doc"))
    candidates = workspace.store(candidates.agg(F.collect_list(block).alias("blocks")))
    docs = texts.join(
        broadcast_if_small(candidates.select("doc")), "doc", "left_semi"
    ).join(candidates.hint("merge"), "doc")
    windows = workspace.store(
        docs.mapInArrow(extract_window_batches, f"{_UNIT_SCHEMA}, content long")
    )
    originals = windows.groupBy("digest", "content").agg(
        F.expr(_FIRST_OCCURRENCE_EXPR), F.count("*").alias("count")
    )
    duplicates = windows.join(
        workspace.store(originals.where("count > 1")).hint("merge"),
        ["digest", "content"],
    ).where(_IS_LATER_OCCURRENCE)
    return duplicates.selectExpr(
        "doc", "whole", "first", "end", "digest", "check", f"{_SOURCE_EXPR} AS source"
    )


def _hash_normalized_words(words: Words) -> np.ndarray:
    normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC"))
    return hash_strings(pc.replace_substring_regex(normalized, r"\pP+", ""))[
        words.codes
    ]


def _hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    view = memoryview(hashes)
    digests = (
        xxhash.xxh3_64_intdigest(view[start:end], seed)
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def _extract_units(batch: pa.RecordBatch, rules: SubstringDedupRules) -> pa.RecordBatch:
    """Extract the lines or paragraphs (flagged `whole`) and the blocks from a batch.

    `digest` and `check` are independent hashes of a unit's words, but a block's `digest` covers only its anchor.
    """
    words = Words(batch["text"])
    hashes = _hash_normalized_words(words)
    newline_counts = np.bincount(
        np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A)),
        minlength=len(words) + 1,
    )
    starts = np.flatnonzero(
        (newline_counts[:-1] >= _MIN_NEWLINES_BY_UNIT[rules.unit])
        | (words.positions() == 0)
    )
    ends = starts + np.diff(starts, append=len(words))
    num_whole_units = len(starts)
    digests = _hash_ranges(hashes, starts, ends, seed=1)
    if rules.passage_words:
        block_starts, block_ends, anchor_starts = _find_block_bounds(
            words, hashes, rules
        )
        starts = np.append(starts, block_starts)
        ends = np.append(ends, block_ends)
        digests = np.append(
            digests,
            _hash_ranges(
                hashes, anchor_starts, anchor_starts + rules.stretch_words, seed=2
            ),
        )

    row_indices = words.owners[starts]
    return pa.record_batch(
        {
            "doc": batch["doc"].take(row_indices),
            "rank": batch["rank"].take(row_indices),
            "first": (starts - words.firsts[row_indices]).astype(np.int32),
            "end": (ends - words.firsts[row_indices]).astype(np.int32),
            "whole": np.arange(len(starts)) < num_whole_units,
            "digest": digests,
            "check": _hash_ranges(hashes, starts, ends),
        }
    )


def _find_block_bounds(
    words: Words, hashes: np.ndarray, rules: SubstringDedupRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor start of each block, as word indices.

    A window's anchor is the n-gram inside it whose leading trigram has the smallest hash.
    """
    num_candidates = rules.passage_words - rules.stretch_words + 1
    position_mask = np.uint64(0xFFFFFFFF)
    trigram_hashes = hash_windows(hashes, 3)
    rolling_min = trigram_hashes & ~position_mask | np.arange(
        len(words), dtype=np.uint64
    )
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        rolling_min[:-step] = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    window_starts = np.flatnonzero(words.remaining() >= rules.passage_words)
    anchor_starts = (rolling_min[window_starts] & position_mask).astype(np.int64)
    run_starts = np.flatnonzero(run_start_mask(anchor_starts))
    block_starts = window_starts[run_starts]
    window_counts = np.diff(run_starts, append=len(window_starts))
    return (
        block_starts,
        block_starts + window_counts - 1 + rules.passage_words,
        anchor_starts[run_starts],
    )


def _extract_windows(
    batch: pa.RecordBatch, rules: SubstringDedupRules
) -> pa.RecordBatch:
    """Explode each text's `blocks` into windows, each with its block's hashes and its own `content` hash."""
    words = Words(batch["text"])
    blocks = batch["blocks"].flatten()
    block_starts = blocks.field("first").to_numpy()
    window_counts = (
        blocks.field("end").to_numpy() - block_starts - rules.passage_words + 1
    )
    block_indices = np.repeat(np.arange(len(blocks)), window_counts)
    starts = (
        block_starts[block_indices]
        + np.arange(len(block_indices))
        - lengths_to_offsets(window_counts)[block_indices]
    )
    row_indices = np.repeat(
        np.arange(len(batch)), batch["blocks"].value_lengths().to_numpy()
    )[block_indices]
    starts_in_batch = words.firsts[row_indices] + starts
    return pa.record_batch(
        {
            "doc": batch["doc"].take(row_indices),
            "rank": batch["rank"].take(row_indices),
            "first": starts.astype(np.int32),
            "end": (starts + rules.passage_words).astype(np.int32),
            **{
                name: blocks.field(name).take(block_indices)
                for name in ("whole", "digest", "check")
            },
            "content": _hash_ranges(
                _hash_normalized_words(words),
                starts_in_batch,
                starts_in_batch + rules.passage_words,
            ),
        }
    )


def _remove_runs(texts: pa.Array, runs: pa.Array) -> list[dict | None]:
    """Remove each text's runs and return a `_RESULT_TYPE` record for it, or None if it is unchanged."""
    words, results = Words(texts), []
    for row, row_runs in enumerate(runs.to_pylist()):
        word_slice, (start, end) = (
            slice(*words.firsts[row : row + 2]),
            words.text_starts[row : row + 2],
        )
        if row_runs:
            data = words.data[start:end].tobytes()
            span_groups = _resolve_overlapping_runs(row_runs, words.counts[row])
            results.append(
                _remove_spans(
                    data,
                    words.starts[word_slice] - start,
                    words.ends[word_slice] - start,
                    span_groups,
                )
            )
        else:
            results.append(None)
    return results


def _resolve_overlapping_runs(runs: list[dict], num_words: int) -> list[list[dict]]:
    """Resolve overlaps by kind priority and return the disjoint spans in order, with adjacent spans grouped."""
    runs = sorted(runs, key=lambda run: _SPAN_KINDS.index(run["kind"]), reverse=True)
    run_by_word, groups = np.full(num_words, -1), []
    for run_index, run in enumerate(runs):
        run_by_word[run["first"] : run["end"]] = run_index
    for first, end in pairwise(
        [*np.flatnonzero(run_start_mask(run_by_word)).tolist(), num_words]
    ):
        if run_by_word[first] >= 0:
            if not first or run_by_word[first - 1] < 0:
                groups.append([])
            groups[-1].append(runs[run_by_word[first]] | {"first": first, "end": end})
    return groups


def _remove_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, span_groups: list[list[dict]]
) -> dict:
    """Remove each group of spans and the whitespace on one side of it, keeping the side with more newlines."""
    kept_parts = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for spans in span_groups:
        first, end = spans[0]["first"], spans[-1]["end"]
        left = ends[first - 1] if first else 0
        right = starts[end] if end < len(starts) else len(data)
        newlines_before = data.count(b"\n", left, starts[first])
        newlines_after = data.count(b"\n", ends[end - 1], right)
        trim_left = first > 0 and (
            end == len(starts) or newlines_before < newlines_after
        )
        cut_start, cut_end = (
            (left, ends[end - 1]) if trim_left else (starts[first], right)
        )
        kept_parts.append(data[byte_offset:cut_start].decode())
        byte_offset = cut_end
        char_offset = char_offset + len(kept_parts[-1])
        bounds = [cut_start, *(starts[span["first"]] for span in spans[1:]), cut_end]
        for span, (byte_start, byte_end) in zip(spans, pairwise(bounds)):
            char_start = char_offset
            char_offset = char_offset + len(data[byte_start:byte_end].decode())
            removed_spans.append(
                {
                    "start": char_start,
                    "end": char_offset,
                    "kept_in": span["kept_in"],
                    "kind": span["kind"],
                }
            )
    return {
        "text": "".join(kept_parts) + data[byte_offset:].decode(),
        "removed": removed_spans,
    }
