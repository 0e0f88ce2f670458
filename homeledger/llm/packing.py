"""Pack documents into training sequences using multi-dimensional best-fit bin packing."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from homeledger.functions.sql_text import identifier
from homeledger.llm.arrays import lengths_to_offsets, pack_binary, concat_ranges
from homeledger.llm.bpe import Vocabulary
from homeledger.llm.tasks import Columns, map_batches, map_groups, unique_column_name
from homeledger.llm.texts import slice_by_bytes, sanitize_text
from homeledger.llm.tokens import encode_texts
from homeledger.workspace import materialize_sized

# Each pool is packed independently and may leave one of its several thousand sequences underfilled.
PIECES_PER_POOL = 16_384
_ENCODE_BATCH_BYTES = 1 << 23


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a sequence, and the heuristic for choosing among sequences that fit.

    ``attention`` limits the sum of squared piece lengths, which is the cost of attention when it is
    restricted to each piece. It defaults to the cost of one full-length piece.
    ``weights`` apply to tokens, documents and attention, each normalised by its limit.
    ``residual_norm`` picks the sequence left with the least remaining capacity, and ``dot_product``
    picks the one whose remaining capacity has the largest dot product with the piece's demand.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    fit: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if self.capacity.min() < 1 or min(self.weights) < 0:
            raise ValueError(
                "limits must be positive, and weights must not be negative"
            )
        if self.fit not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown fit: {self.fit}")

    @property
    def capacity(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], np.int64)


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = 2048,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the token ids into pieces.

    Returns ``doc_id, piece, start, length, tokens``. Only documents longer than ``max_tokens`` are
    split; the first piece holds the remainder and the others are full. ``start`` is the piece's
    token offset in the document, and ``tokens`` holds the ids as little-endian 32-bit integers.
    A null or empty text yields only ``end_id``. Each row is a separate document, regardless of its
    integer ``key``. Other columns are ignored.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _ENCODE_BATCH_BYTES):
                token_ids, offsets = encode_texts(
                    batch["text"][chunk], broadcast_vocabulary.value
                )
                doc_lengths = np.diff(offsets) + 1
                n_pieces = -(-doc_lengths // max_tokens)
                row_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
                piece_indices = concat_ranges(0, n_pieces)
                end = (
                    doc_lengths[row_indices]
                    - (n_pieces[row_indices] - 1 - piece_indices) * max_tokens
                )
                start = np.maximum(end - max_tokens, 0)
                terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
                tokens = pack_binary(terminated_ids, lengths_to_offsets(end - start))
                yield batch["doc_id"][chunk].take(
                    row_indices
                ), piece_indices, start, end - start, tokens

    texts = docs.select(col(identifier(key)).cast("long"), sanitize_text(text)).toDF(
        "doc_id", "text"
    )
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, tokens binary",
    )


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    length: str = "length",
    pool_size: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, replacing any columns with those names.

    Pieces are hash-partitioned into pools of about ``pool_size`` and packed longest first. Offsets
    are contiguous from 0. Ties between sequences go to the one opened first. A piece that exceeds
    a limit on its own gets its own sequence, and a null length is treated as 0. Duplicate rows are
    packed separately, and empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "piece_number")
    pieces_with_ids, n_pieces = materialize_sized(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    piece_lengths = pieces_with_ids.select(
        pmod(xxhash64(row_id_col), lit(max(1, math.ceil(n_pieces / pool_size)))),
        row_id_col,
        coalesce(col(identifier(length)).cast("long"), lit(0)),
    ).toDF("pool", "number", "length")

    def pack_pool(pool: pa.Table) -> Columns:
        pool = pool.sort_by([("length", "descending"), ("number", "ascending")])
        sequence_ids, offsets = pack_best_fit(pool["length"].to_numpy(), limits)
        return pool["number"], (pool["pool"][0].as_py() << 32) + sequence_ids, offsets

    assignments = map_groups(
        piece_lengths,
        ["pool"],
        pack_pool,
        f"{row_id_col} long, sequence_id long, offset long",
    )
    return pieces_with_ids.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order and return ``sequence_id, doc_ids, lengths, tokens``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "tokens"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.tokens, X'', (joined, part) -> concat(joined, part)) AS tokens",
        )
    )


def pack_best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces by best fit in the given order and return their sequence ids and offsets."""
    capacity = limits.capacity
    weights = np.array(limits.weights) / capacity.astype(float) ** 2
    remaining = np.repeat(capacity[:, None], len(lengths), axis=1)
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    n_open = 0
    for i, demand in enumerate(demands):
        candidates = np.flatnonzero(
            (remaining[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if not len(candidates):
            sequence_id, n_open = n_open, n_open + 1
        elif limits.fit == "residual_norm":
            sequence_id = candidates[
                np.argmin(weights @ (remaining[:, candidates] - demand[:, None]) ** 2.0)
            ]
        else:
            sequence_id = candidates[
                np.argmax((weights * demand) @ remaining[:, candidates])
            ]
        sequence_ids[i], offsets[i] = (
            sequence_id,
            limits.tokens - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand
    return sequence_ids, offsets
