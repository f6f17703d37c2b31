"""Split texts into pre-tokens, whose boundaries BPE merges never cross.

Pre-tokens are the matches of ``SPLIT_PATTERN``. The split is vectorized over a block of texts by
comparing the classes of adjacent characters, which avoids allocating an object per match.
"""

import re
from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql.types import BinaryType

from tapeworks.llm.arrays import to_binary_array, flatten_bytes
from tapeworks.llm.characters import (
    SPACE,
    classify_bytes,
    character_classes,
    find_character_starts,
)
from tapeworks.llm.term_sums import TermSplitter

# The standard byte-level BPE split pattern, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def build_pretokenizer(specials: Collection[bytes] = ()) -> TermSplitter:
    """Build a pre-tokenizer. Each special token is a single pre-token and a hard text boundary."""
    longest_first = sorted(specials, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first))) if specials else None
    return TermSplitter(
        partial(_split_pretokens, classes=character_classes(), specials=pattern),
        BinaryType(),
    )


def _split_pretokens(
    texts: pa.Array, classes: np.ndarray, specials: re.Pattern | None
) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = flatten_bytes(texts)
    special_spans = [
        match.span()
        for start, end in (zip(text_offsets[:-1], text_offsets[1:]) if specials else ())
        for match in specials.finditer(data.data, start, end)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[np.array(special_spans, int).ravel()] = True

    is_start = _find_run_starts(data, classify_bytes(data, classes), is_boundary)
    _split_off_contractions(data, is_start, is_boundary)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    pretoken_offsets = np.flatnonzero(is_start)
    return to_binary_array(data, pretoken_offsets), pretoken_offsets.searchsorted(
        text_offsets
    )


def _find_run_starts(
    data: np.ndarray, byte_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts, splitting at boundaries and character class changes.

    Whitespace followed by other text has its last character split off. An ASCII space is attached
    to the next run; any other whitespace character becomes its own pre-token.
    """
    is_start = is_boundary.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]
    is_space = byte_classes == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[find_character_starts(data, last_spaces)] = True
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    return is_start


def _split_off_contractions(
    data: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_boundary[ends]]
            ends = ends[data[ends] == letter] + 1
        is_start[ends - len(suffix)] = False
        is_start[ends] = True
