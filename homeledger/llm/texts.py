"""Vectorized character classification and word extraction for batches of text."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from homeledger.functions.sql_text import identifier
from homeledger.llm.arrays import (
    chunk_by_weight,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)

# Intermediate arrays are many times larger than the input text; this size keeps them in CPU cache.
SLICE_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 16


def sanitize_text(column: str) -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(col(identifier(column)).cast("string")), lit(""))


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``n_bytes`` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    yield from chunk_by_weight(lengths.astype(np.int64) + _ROW_OVERHEAD_BYTES, n_bytes)


def find_non_ascii_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, code point and byte width of each non-ASCII character in UTF-8 data."""
    positions = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[positions].astype(np.int32)
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> widths)
    for offset in (1, 2, 3):
        continuation_bits = data.take(positions + offset, mode="clip") & 0x3F
        code_points = np.where(
            offset < widths, code_points << 6 | continuation_bits, code_points
        )
    return positions, np.minimum(code_points, sys.maxunicode), widths


class CharacterClassifier:
    """Maps characters to small integer classes, calling ``classify`` on first use and caching."""

    _UNKNOWN = 255

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._table = np.full(sys.maxunicode + 1, self._UNKNOWN, np.uint8)
        self._table[0xD800:0xE000] = 0
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ) + bytes(128)

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte of the UTF-8 ``data``, the class of the character it belongs to."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        positions, code_points, widths = find_non_ascii_characters(data)
        for code_point in np.unique(
            code_points[self._table[code_points] == self._UNKNOWN]
        ).tolist():
            self._table[code_point] = self._classify(chr(code_point))
        non_ascii_classes = self._table[code_points]
        for offset in range(4):
            in_bounds = (offset < widths) & (positions + offset < len(data))
            classes[positions[in_bounds] + offset] = non_ascii_classes[in_bounds]
        return classes


_LETTER_CLASSIFIER = CharacterClassifier(str.isalpha)


def lowercase_with_letter_mask(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes, offsets and per-byte letter mask of the lowercased, space-padded texts."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = unpack_binary(pc.binary_join_element_wise(" ", lowercased, " ", ""))
    return data, offsets, _LETTER_CLASSIFIER.of_bytes(data).view(bool)


def extract_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split ``texts`` into lowercase words (runs of letters) and return (row indices, words)."""
    data, offsets, is_letter = lowercase_with_letter_mask(texts)
    boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    return rows, pack_binary(data[is_letter], lengths_to_offsets(ends - starts)).view(
        pa.string()
    )
