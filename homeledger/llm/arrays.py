"""NumPy helpers for ragged arrays: variable-length items stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each item."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all ``keys`` are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def chunk_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive chunks whose weight is at most ``limit`` plus the last item."""
    starts, lengths = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return [
        slice(start, start + n)
        for start, n in zip(starts.tolist(), lengths.tolist(), strict=True)
    ]


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each group. All values must fit in 31 bits."""
    if not len(group_ids):
        return group_ids, starts, ends
    base = group_ids.astype(np.int64) << 32
    start_keys = np.sort(base + starts)
    end_keys = np.sort(base + ends)
    has_gap = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[np.append(True, has_gap)]
    end_keys = end_keys[np.append(has_gap, True)]
    return start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64_words(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte word starting at each position of ``data``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of the byte array ``data``. Slices must be non-empty."""
    n_words = (lengths + 7) >> 3
    offsets = lengths_to_offsets(n_words)
    word_indices = concat_ranges(0, n_words)
    words = sliding_uint64_words(data)[np.repeat(starts, n_words) + (word_indices << 3)]
    words[offsets[1:] - 1] &= _LOW_BYTE_MASKS[((lengths - 1) & 7) + 1]
    word_hashes = mix64(words + (word_indices.view(np.uint64) + 1) * GOLDEN_RATIO)
    return (
        np.add.reduceat(word_hashes, offsets[:-1])
        + lengths.astype(np.uint64) * GOLDEN_RATIO
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    array: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow string or binary array, treating nulls as empty."""
    array = array.cast(pa.large_binary())
    if array.null_count:
        array = array.fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
