"""Dense per-text features and lexicon term extraction for the toxicity model."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabstand.llm.words import Words

# A lexicon contains whole words (None) or fixed-length prefixes, which generalise to unseen inflections.
TERM_LENGTHS = (None, 3, 4, 5, 7)

# Term weights range from 0 (equally common in clean and toxic texts) to 1. A density is computed for the terms at or
# above each threshold, and terms below the first threshold are excluded from the lexicon.
WEIGHT_THRESHOLDS = (0.35, 0.55, 0.75, 0.9)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = pa.array(
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre tú tus usted".split(),
    pa.large_string(),
)
_CONTEXT_WINDOW_WORDS = 4

# Digits and symbols used in place of letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OUTER_PUNCTUATION = ".,;:!?\"'()[]{}<>*#%&|-¡¿«»“”„…"
_OBFUSCATION_PATTERN = (
    r"\pL[013457@$!*]+\pL|^[013457@$]\pL\pL|^(\pL[.\-_*]){2,}\pL|aaa|eee|iii|ooo|uuu"
)
_SEPARATORS = re.compile(r"[.\-_*]")
_STRETCHED = re.compile(r"(.)\1{2,}")


class Lexicon(NamedTuple):
    """Terms of one length, with a column of `weights` for each version of the lexicon."""

    terms: pa.Array
    weights: np.ndarray


class Terms(Words):
    """Words with their normalised (`plain`) forms: lowercased, stripped of outer punctuation and deobfuscated."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        stripped = pc.utf8_rtrim(
            pc.utf8_ltrim(pc.utf8_lower(self.vocabulary), _OUTER_PUNCTUATION),
            _OUTER_PUNCTUATION + "$",
        )
        self.disguised = pc.match_substring_regex(stripped, _OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            map(_deobfuscate, stripped.filter(self.disguised).to_pylist()),
            stripped.type,
        )
        self.plain = pc.replace_with_mask(stripped, self.disguised, deobfuscated)

    def of_length(self, length: int | None) -> pa.Array:
        """Return each normalised vocabulary entry, truncated to `length` unless it is None."""
        return (
            self.plain
            if length is None
            else pc.utf8_slice_codeunits(self.plain, 0, length)
        )

    def flagged(self, vocabulary_mask: pa.Array) -> np.ndarray:
        """Return the indices of the words whose entry in `vocabulary_mask` is true."""
        return np.flatnonzero(
            vocabulary_mask.to_numpy(zero_copy_only=False)[self.codes]
        )

    def per_text(
        self, word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(self.owners[word_indices], weights, len(self.counts))


def extract_dense_features(
    texts: pa.Array, lexicons: Sequence[Lexicon], versions: np.ndarray
) -> np.ndarray:
    """Return one feature row per text, using the lexicon weights in column `versions[row]`.

    Lexicon features are computed for the longest terms only and then for all terms: the maximum weight, the count and
    density at each threshold, and the total weight near second-person pronouns. These are followed by the rates of such
    pronouns, all-caps words, words with "!" or "?", words with other symbols and obfuscated words, and the log word count.
    """
    terms = Terms(texts)
    word_counts = np.maximum(terms.counts, 1)
    pronouns = terms.flagged(pc.is_in(terms.plain, _SECOND_PERSON_PRONOUNS))
    is_near_pronoun = np.zeros(len(terms), bool)
    for offset in range(-_CONTEXT_WINDOW_WORDS, _CONTEXT_WINDOW_WORDS + 1):
        nearby = np.clip(pronouns + offset, 0, len(terms) - 1)
        is_near_pronoun[nearby[terms.owners[nearby] == terms.owners[pronouns]]] = True

    whole_word, *prefixes = (
        _lookup_word_weights(terms, *pair, versions)
        for pair in zip(TERM_LENGTHS, lexicons, strict=True)
    )
    features = []
    # Trees break ties by feature order, so the terms least likely to match by chance come first.
    for weights in np.maximum(whole_word, prefixes[-1]), np.maximum.reduce(
        [whole_word, *prefixes]
    ):
        hits, max_weights = np.flatnonzero(weights >= WEIGHT_THRESHOLDS[0]), np.zeros(
            len(word_counts)
        )
        np.maximum.at(max_weights, terms.owners[hits], weights[hits])
        hit_counts = [
            terms.per_text(hits[weights[hits] >= threshold])
            for threshold in WEIGHT_THRESHOLDS
        ]
        features += [
            max_weights,
            *hit_counts,
            *(count / word_counts for count in hit_counts),
        ]
        features.append(terms.per_text(hits, weights[hits] * is_near_pronoun[hits]))

    raw_words = terms.vocabulary
    style_masks = (
        pc.and_(pc.utf8_is_upper(raw_words), pc.greater(pc.utf8_length(raw_words), 1)),
        pc.or_(pc.match_substring(raw_words, "!"), pc.match_substring(raw_words, "?")),
        pc.invert(pc.utf8_is_alnum(pc.utf8_rtrim(raw_words, ".,!?"))),
        terms.disguised,
    )
    features += [
        terms.per_text(indices) / word_counts
        for indices in (pronouns, *map(terms.flagged, style_masks))
    ]
    return np.column_stack([*features, np.log(word_counts)])


def _lookup_word_weights(
    terms: Terms, length: int | None, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Return the weight of each word, or 0 if its term is not in the lexicon."""
    lexicon_rows = (
        pc.index_in(terms.of_length(length), lexicon.terms)
        .fill_null(-1)
        .to_numpy()[terms.codes]
    )
    weights = np.zeros(len(terms), np.float32)
    matched = np.flatnonzero(lexicon_rows >= 0)
    weights[matched] = lexicon.weights[
        lexicon_rows[matched], versions[terms.owners[matched]]
    ]
    return weights


def _deobfuscate(word: str) -> str:
    return _STRETCHED.sub(r"\1", _SEPARATORS.sub("", word.translate(_LEETSPEAK_TABLE)))
