"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homeledger.llm.arrays import (
    GOLDEN_RATIO,
    hash_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    unpack_binary,
)


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as row indices and 64-bit hashes, sorted by both.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``n_words`` words produces one shingle, and a text with no words produces none.
    """
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(" ", pc.ascii_lower(texts), " ", "")
    )
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    word_starts = boundaries[::2]
    word_counts = np.diff(np.searchsorted(word_starts, offsets))

    # Zero-pad each text so that short texts fill one shingle and no shingle spans two texts.
    padded_offsets = lengths_to_offsets(word_counts + n_words)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_slices(
        data, word_starts, boundaries[1::2] - word_starts
    )
    hashes = word_hashes
    for step in range(1, n_words):
        hashes = hashes[:-1] * GOLDEN_RATIO + word_hashes[step:]
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    hashes = mix64(hashes[concat_ranges(padded_offsets[:-1], n_shingles)])
    rows = np.repeat(
        np.arange(len(texts), dtype=np.min_scalar_type(len(texts))), n_shingles
    )

    order = np.argsort(hashes)
    hashes = hashes[order[np.argsort(rows[order], kind="stable")]]
    distinct_idx, _ = find_runs(rows, hashes)
    return rows[distinct_idx].astype(np.int64), hashes[distinct_idx]
