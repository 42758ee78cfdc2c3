"""Pre-tokenization: split texts into the pieces that a byte-level vocabulary encodes independently.

Character classes depend on the Unicode version. The `regex` module may recognize letters or digits that tiktoken
still treats as unassigned, and the token ids passed to a model must match tiktoken's. These characters are detected
once per worker and replaced with placeholders while a text is split.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import regex
import tiktoken

from cabstand.llm.token_ids import SPLIT_PATTERN

_CODE_POINTS = 0x110000
_SURROGATES = slice(0xD800, 0xE000)

# One placeholder per class in the split pattern, chosen so it cannot form a contraction. Other characters map to `_MARK`.
_CLASS_PLACEHOLDERS = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\t"}
_MARK = "#"

_pretokenize = regex.compile(SPLIT_PATTERN).findall


def split_pieces(text: str) -> list[str]:
    """Return the same `SPLIT_PATTERN` matches as tiktoken. Concatenating them reproduces the text."""
    if text.isascii():
        return _pretokenize(text)
    code_points = _to_code_points(text)
    normalized = _build_code_point_map()[code_points]
    if np.array_equal(normalized, code_points):
        return _pretokenize(text)
    offsets = accumulate(
        map(len, _pretokenize(_from_code_points(normalized))), initial=0
    )
    return [text[start:end] for start, end in pairwise(offsets)]


@cache
def _build_code_point_map() -> np.ndarray:
    """Map each code point to itself, or to the placeholder for its tiktoken class if `regex` classifies it differently."""
    code_points = np.arange(_CODE_POINTS, dtype="<u4")
    all_chars = _from_code_points(np.delete(code_points, _SURROGATES))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_classes, tiktoken_classes = np.full((2, _CODE_POINTS), ord(_MARK), "<u4")
    for pattern, placeholder in _CLASS_PLACEHOLDERS.items():
        # tiktoken drops characters that do not match the pattern, so a round trip returns only this class.
        encoding = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_classes[
            _to_code_points(encoding.decode(encoding.encode_ordinary(all_chars)))
        ] = ord(placeholder)
        regex_classes[
            _to_code_points("".join(regex.findall(f"{pattern}+", all_chars)))
        ] = ord(placeholder)
    return np.where(regex_classes == tiktoken_classes, code_points, tiktoken_classes)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")
