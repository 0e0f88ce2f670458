"""Corpus-wide detection of duplicate text fingerprints.

One row per fingerprint would be several times larger than the corpus. Instead, fingerprints are
shuffled to bounded-size buckets in packed blocks, at four bytes each, and only duplicates are
returned. Hot fingerprints that would cause skew are detected in a first pass and salted across all
buckets. Truncated fingerprints can collide, so false positives are possible, but false negatives
are not.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, flatten, shiftright

from homeledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    find_runs,
    unpack_binary,
)
from homeledger.llm.tasks import Columns, map_batches, map_groups, with_computed_columns
from homeledger.llm.texts import slice_by_bytes
from homeledger.workspace import materialize

# Maps texts to two parallel arrays: ascending row indices and their 64-bit fingerprints.
Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

ENTRIES_PER_BUCKET = 2_000_000
MAX_HOT_FINGERPRINTS = 1_000_000

_BLOCK_TEXT_BYTES = 1 << 23
_MIN_HOT_COUNT_PER_BLOCK = 4
_LEVEL_SHIFT = 56
_LEVELS_PER_DOUBLING = 3


def frequency_level(token: Column) -> Column:
    """Extract the frequency level from a token; see :func:`count_to_frequency_level`."""
    return shiftright(token, _LEVEL_SHIFT)


def count_to_frequency_level(count: np.ndarray | int) -> np.ndarray:
    """Quantize counts to a logarithmic scale that fits in seven bits."""
    return np.ceil(_LEVELS_PER_DOUBLING * np.log2(count)).astype(np.int64)


@dataclass(frozen=True)
class FingerprintBucketer:
    """Truncates a fingerprint to a key: its bucket id, followed by 32 more bits."""

    bits: int

    def key(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> (32 - self.bits)).view(np.int64)

    @staticmethod
    def key_of_token(tokens: np.ndarray) -> np.ndarray:
        return tokens & ((1 << _LEVEL_SHIFT) - 1)


class FingerprintCounter:
    """Counts the fingerprints of the ``text`` column of ``corpus``.

    ``sizes`` holds the other columns of ``corpus`` and each row's ``n_fingerprints``. A fingerprint
    is hot if its count, summed over the blocks where it is frequent, is at least ``min_hot_count``.
    """

    def __init__(
        self, corpus: DataFrame, fingerprinter: Fingerprinter, min_hot_count: int = 1000
    ):
        spark = corpus.sparkSession
        schema = "n_fingerprints long, frequent array<long>, counts array<long>"
        stats_df = with_computed_columns(
            corpus, partial(_profile_batch, fingerprinter), schema, col("text")
        )
        stats_df = materialize(stats_df.drop("text"))
        self.sizes = stats_df.drop("frequent", "counts")
        total = stats_df.agg(F.sum("n_fingerprints")).first()[0] or 0
        n_buckets = max(
            total / ENTRIES_PER_BUCKET, 2 * spark.sparkContext.defaultParallelism
        )
        self.buckets = FingerprintBucketer(
            min(math.ceil(math.log2(n_buckets)), _LEVEL_SHIFT - 32)
        )

        fingerprints, counts = (
            stats_df.selectExpr("inline(arrays_zip(frequent, counts))")
            .groupBy("frequent")
            .agg(F.sum("counts").alias("n"))
            .filter(col("n") >= min_hot_count)
            .orderBy(desc("n"), "frequent")
            .limit(MAX_HOT_FINGERPRINTS)
            .toArrow()
            .columns
        )
        keys = self.buckets.key(fingerprints.to_numpy().view(np.uint64))
        keys, first_idx = np.unique(keys, return_index=True)
        self._hot_tokens = spark.sparkContext.broadcast(
            _tokens(keys, counts.to_numpy()[first_idx])
        )
        self._fingerprinter = fingerprinter

    def repeated(self, texts: DataFrame) -> DataFrame:
        """Return ``owner, tokens`` for each owner with duplicate fingerprints.

        ``texts`` has the columns ``owner, text``. ``tokens`` has an entry for each of the owner's
        fingerprints that is hot or occurs more than once in ``texts``. Equal fingerprints have
        equal tokens, and rarer ones have smaller tokens.
        """
        fingerprinter = self._fingerprinter
        buckets = self.buckets
        hot_tokens = self._hot_tokens
        blocks_df = map_batches(
            texts.select("owner", "text"),
            lambda batches: _build_bucket_blocks(
                batches, fingerprinter, buckets, hot_tokens.value
            ),
            "bucket long, owners binary, lengths binary, entries binary",
        )
        tokens_df = map_groups(
            blocks_df,
            ["bucket"],
            lambda blocks: _count_bucket(blocks, buckets, hot_tokens.value),
            "owner long, tokens array<long>",
        )
        return tokens_df.groupBy("owner").agg(
            flatten(collect_list("tokens")).alias("tokens")
        )


def _tokens(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return count_to_frequency_level(counts) << _LEVEL_SHIFT | keys


def _fingerprint_blocks(
    fingerprinter: Fingerprinter, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in slice_by_bytes(texts, _BLOCK_TEXT_BYTES):
        rows, fingerprints = [], []
        for chunk in slice_by_bytes(texts[block]):
            chunk_rows, chunk_fingerprints = fingerprinter(texts[block][chunk])
            rows.append((chunk_rows + block.start + chunk.start).astype(np.int32))
            fingerprints.append(chunk_fingerprints)
        yield np.concatenate(rows), np.concatenate(fingerprints)


def _profile_batch(fingerprinter: Fingerprinter, texts: pa.Array) -> Columns:
    """Count fingerprints per text, and list the batch's frequent fingerprints in the first row."""
    sizes = np.zeros(len(texts), np.int64)
    frequent = []
    counts = []
    for rows, fingerprints in _fingerprint_blocks(fingerprinter, texts):
        sizes += np.bincount(rows, minlength=len(texts))
        fingerprints.sort()
        starts, lengths = find_runs(fingerprints)
        frequent.append(
            fingerprints[starts[lengths >= _MIN_HOT_COUNT_PER_BLOCK]].view(np.int64)
        )
        counts.append(lengths[lengths >= _MIN_HOT_COUNT_PER_BLOCK])
    frequent = np.concatenate(frequent)
    counts = np.concatenate(counts)
    offsets = np.append(0, np.full(len(texts), len(counts)))
    return sizes, to_list_array(frequent, offsets), to_list_array(counts, offsets)


def _build_bucket_blocks(
    batches: Iterator[pa.RecordBatch],
    fingerprinter: Fingerprinter,
    buckets: FingerprintBucketer,
    hot_tokens: np.ndarray,
) -> Iterator[Columns]:
    """Yield packed blocks of owners, entry counts per owner and entries, partitioned by bucket.

    An entry is the low 32 bits of a key. For a hot key it is the index into ``hot_tokens``
    instead, and is routed by owner to a second set of buckets to avoid skew.
    """
    n_buckets = 1 << buckets.bits
    hot_keys = np.append(buckets.key_of_token(hot_tokens), np.iinfo(np.int64).max)
    for batch in batches:
        owners = batch["owner"].to_numpy()
        for rows, fingerprints in _fingerprint_blocks(fingerprinter, batch["text"]):
            keys = buckets.key(fingerprints)
            lookup_idx = np.searchsorted(hot_keys, keys)
            hot_idx = np.flatnonzero(hot_keys[lookup_idx] == keys)
            keys[hot_idx] = (
                n_buckets + owners[rows[hot_idx]] % n_buckets
            ) << 32 | lookup_idx[hot_idx]

            bucket_ids = (keys >> 32).astype(np.min_scalar_type(2 * n_buckets))
            order = np.argsort(bucket_ids, kind="stable")
            bucket_ids = bucket_ids[order]
            rows = rows[order]
            entries = keys.astype(np.uint32)[order]
            starts, lengths = find_runs(bucket_ids, rows)
            bucket_starts, n_owners = find_runs(bucket_ids[starts])
            yield (
                bucket_ids[starts[bucket_starts]].astype(np.int64),
                pack_binary(owners[rows[starts]], lengths_to_offsets(n_owners)),
                pack_binary(lengths.astype(np.int32), lengths_to_offsets(n_owners)),
                pack_binary(entries, np.append(starts[bucket_starts], len(entries))),
            )


def _count_bucket(
    blocks: pa.Table, buckets: FingerprintBucketer, hot_tokens: np.ndarray
) -> Columns:
    bucket_id = blocks["bucket"][0].as_py()
    entries, _ = unpack_binary(blocks["entries"], np.uint32)
    owners, _ = unpack_binary(blocks["owners"], np.int64)
    lengths, _ = unpack_binary(blocks["lengths"], np.int32)
    if bucket_id >> buckets.bits:
        return owners, to_list_array(hot_tokens[entries], lengths_to_offsets(lengths))

    indexed_entries = entries.astype(np.uint64) << 32 | np.arange(
        len(entries), dtype=np.uint64
    )
    indexed_entries.sort()
    _, group_sizes = find_runs(indexed_entries >> 32)
    counts = np.empty(len(entries), np.int32)
    counts[indexed_entries.astype(np.uint32)] = np.repeat(
        group_sizes.astype(np.int32), group_sizes
    )
    duplicate_idx = np.flatnonzero(counts > 1)
    tokens = _tokens(
        bucket_id << 32 | entries[duplicate_idx].astype(np.int64), counts[duplicate_idx]
    )
    n_tokens = np.diff(np.searchsorted(duplicate_idx, lengths_to_offsets(lengths)))
    return owners[n_tokens > 0], to_list_array(
        tokens, lengths_to_offsets(n_tokens[n_tokens > 0])
    )
