"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations, groupby

import pyarrow.parquet as pq


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def shingles(text: str | None, n_words: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    n_shingles = max(len(words) - n_words + 1, bool(words))
    return {tuple(words[i : i + n_words]) for i in range(n_shingles)}


def similarity_groups(
    texts: list, threshold_pct: int = 80, n_words: int = 5
) -> list[tuple]:
    """Return each text's index, shingle count, connected component ID and link count."""
    sets = [shingles(text, n_words) for text in texts]
    components, n_links = list(range(len(sets))), Counter()
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * len(sets[a] | sets[b]):
            n_links.update((a, b))
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [(i, len(sets[i]), components[i], n_links[i]) for i in range(len(sets))]


def without_repeats(texts: list, length: int) -> list[tuple[list, bytes]]:
    """Remove repeated ``length``-byte windows; return each text's removed spans and kept bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in _window_offsets(data, length)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in _window_offsets(data, length):
            if window_counts[hash(data[i : i + length])] > 1:
                removal_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def _window_offsets(data: bytes, length: int) -> range:
    return range(len(data) - length + 1)
