"""Per-text word, symbol and repetition counts, computed in pure Spark SQL without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are delimited by ASCII whitespace.

    - `n_words` and `word_chars` (total code points in those words).
    - `n_symbols` (any of #*$%&|<>), `n_capitals` and `n_marks` (neither letters nor whitespace).
    - `n_lines` (non-blank lines) and `n_dup_lines` (those that duplicate an earlier line).
    - `n_repeat_words` (words covered by a repeated eight-word window, including its first occurrence).
    """

    def build_counts(words: Column, lines: Column, other_chars: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_characters(other_chars, f"[{_SYMBOLS}]"),
            "n_capitals": _count_characters(other_chars, r"\p{Lu}"),
            "n_marks": _count_characters(other_chars, r"[^\p{L}\s\p{M}]"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    # Most text is lowercase letters and spaces. Strip them once so that each character count has less to scan.
    other_chars = F.regexp_replace(text, "[a-z ]+", "")
    parts = F.struct(
        all_words.alias("words"),
        non_blank_lines.alias("lines"),
        other_chars.alias("unusual"),
    )
    return _evaluate_once(
        parts,
        lambda fields: build_counts(
            fields["words"], fields["lines"], fields["unusual"]
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a variable and apply `func`. Inlined in a lambda, it would be recomputed for every element."""
    return F.transform(F.array(value), func)[0]


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(
        F.array_join(F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0), "")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Most texts have only unique window hashes and skip the sort."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def get_window_text(start: Column) -> Column:
        # Inside a lambda, a slice would first copy the entire array of words.
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry["text"] == F.get(sorted_windows, i - 1)["text"]) | (
                entry["text"] == F.get(sorted_windows, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(
                start - F.get(dup_starts, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    num_distinct_hashes = F.size(F.array_distinct(_window_hashes(words, WINDOW_WORDS)))
    windows = F.transform(
        starts,
        lambda start: F.struct(
            get_window_text(start).alias("text"), start.alias("start")
        ),
    )
    exact_count = _evaluate_once(
        _evaluate_once(F.sort_array(windows), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(num_distinct_hashes == F.size(words), 0).otherwise(exact_count)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash up to `width` words from each position by combining half-width hashes. `width` must be a power of two."""
    halves = words if width == 2 else _window_hashes(words, width // 2)

    def combine_halves(left_halves: Column) -> Column:
        right_halves = F.slice(left_halves, width // 2 + 1, F.size(left_halves))
        return F.zip_with(
            left_halves, right_halves, lambda left, right: F.xxhash64(left, right)
        )

    return _evaluate_once(halves, combine_halves)
