"""Exact top-k maximum inner product search (MIPS) with norm-based pruning (Li et al., 2017).

Each shard is scanned in descending norm order. A query terminates early once the product of the two
norms falls below its k-th best score. Until then, both sides are rotated onto the shard's singular
vectors, so that the leading coordinates account for most of any inner product. The remainder is
bounded by the product of the residual norms, and only candidates that pass this bound are scored
exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from homeledger.llm import vectors
from homeledger.llm.tasks import Columns

SHARD_SIZE = 32_768
# Fraction of a shard's total squared norm captured by the leading coordinates.
LEADING_ENERGY_RATIO = 0.85

_TILE_SIZE = 512
_QUERY_BATCH_SIZE = 256
# Relative to the product of the norms. Keeps floating-point error from pruning a true result.
_ROUNDING_TOLERANCE = 1e-9


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_size: int = SHARD_SIZE,
    block_size: int = vectors.QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Each component ``x`` is quantized to the integer ``floor(scale * x)``, so scores are exact; they
    must fit in 64 bits. Ties are broken by the smaller id, and candidates with the query's own id
    are excluded. A row is dropped if its id is null, or if its vector is null, empty or contains
    anything but finite numbers. Vectors of different dimensions are never compared. Duplicate
    candidate rows are returned once per occurrence, while query rows with the same id share one
    result list. Other columns are ignored, and empty input produces no rows.
    """

    def quantize(df: DataFrame) -> DataFrame:
        quantized = transform("vector", lambda x: floor(x.cast("double") * scale))
        return vectors.select_finite_vectors(df, id_col, vector_col).withColumn(
            "vector", quantized
        )

    shards, n_shards = vectors.assign_shards(quantize(candidates), shard_size)
    search_fn = partial(_search_shard, k=k)
    return vectors.search_shards(
        shards, n_shards, quantize(queries), search_fn, k, "long", block_size
    )


class NormSortedShard:
    """Integer vectors sorted by descending norm, with their leading rotated coordinates."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        norms = np.linalg.norm(points, axis=1)
        order = np.lexsort((ids, -norms))
        self.ids = ids[order]
        self.points = points[order]
        self.lengths = norms[order]
        _, singular_values, self._axes = np.linalg.svd(points, full_matrices=False)
        energy = np.cumsum(singular_values**2)
        self._n_leading = (
            int(np.searchsorted(energy, LEADING_ENERGY_RATIO * energy[-1])) + 1
        )
        self.leading, self.residuals = self._rotate(self.points)
        self.n_exact_products = 0

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` matches as three rows: query id, vector id and score."""
        query_norms = np.linalg.norm(queries, axis=1)
        if query_norms.max() * self.lengths[0] >= 2.0**63:
            raise OverflowError(
                "an inner product may not fit in 64 bits; lower the scale"
            )
        leading, residuals = self._rotate(queries)
        kth_scores = np.full(len(queries), -np.inf)
        top_k = np.zeros((3, 0), np.int64)
        for start in range(0, len(self.ids), _TILE_SIZE):
            norm_bounds = query_norms * self.lengths[start]
            thresholds = kth_scores - _ROUNDING_TOLERANCE * norm_bounds
            active = np.flatnonzero(norm_bounds >= thresholds)
            if not len(active):
                break
            tile = slice(start, start + _TILE_SIZE)
            upper_bounds = leading[active] @ self.leading[tile].T
            upper_bounds += np.outer(residuals[active], self.residuals[tile])
            rows, columns = np.nonzero(
                (upper_bounds >= thresholds[active, None])
                & (query_ids[active, None] != self.ids[tile])
            )
            rows, columns = active[rows], start + columns
            self.n_exact_products += len(rows)
            scores = np.zeros(len(rows), np.int64)
            for offset in range(0, len(rows), _TILE_SIZE):
                batch = slice(offset, offset + _TILE_SIZE)
                scores[batch] = np.einsum(
                    "ij,ij->i", queries[rows[batch]], self.points[columns[batch]]
                )

            matches = np.stack([rows, self.ids[columns], scores])[
                :, scores >= thresholds[rows]
            ]
            top_k = np.hstack([top_k, matches])
            top_k = top_k[:, vectors.top_k_per_query(*top_k, k)]
            n_matches = np.bincount(top_k[0], minlength=len(queries))
            kth_scores[n_matches == k] = top_k[
                2, np.cumsum(n_matches)[n_matches == k] - 1
            ]
        top_k[0] = query_ids[top_k[0]]
        return top_k

    def _rotate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        leading, trailing = np.hsplit(points @ self._axes.T, [self._n_leading])
        return np.ascontiguousarray(leading), np.linalg.norm(trailing, axis=1)


def _search_shard(rows: pa.Table, queries: pa.Table, k: int) -> Columns:
    rows = rows.take(
        np.repeat(np.arange(len(rows)), np.minimum(rows["copies"].to_numpy(), k))
    )
    shard = NormSortedShard(
        rows["vec_id"].to_numpy(), vectors.to_matrix(rows, np.int64)
    )
    batches = (
        queries[i : i + _QUERY_BATCH_SIZE]
        for i in range(0, len(queries), _QUERY_BATCH_SIZE)
    )
    return np.hstack(
        [
            shard.top(batch["vec_id"].to_numpy(), vectors.to_matrix(batch, np.int64), k)
            for batch in batches
        ]
    )
