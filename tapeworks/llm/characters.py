"""Vectorized Unicode character classification for blocks of text."""

import sys
from functools import cache

import numpy as np
import regex

OTHER, SPACE, LETTER, NUMBER = range(4)


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to class. Build it once and send it to the tasks."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in (
        (SPACE, r"\p{White_Space}+"),
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes


def classify_bytes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii] = np.repeat(
        classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes


def find_character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the start offset of the UTF-8 character containing each byte position."""
    while (is_continuation := data[positions] & 0xC0 == 0x80).any():
        positions = positions - is_continuation
    return positions
