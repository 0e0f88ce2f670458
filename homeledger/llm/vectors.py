"""Shared vector search helpers: input filtering, sharding, query blocking and top-k ranking."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from homeledger.functions.sql_text import identifier
from homeledger.llm.arrays import concat_ranges, find_runs
from homeledger.llm.tasks import Columns, map_cogroups

QUERIES_PER_BLOCK = 32_768


def select_finite_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Select ``vec_id, vector, dim`` for rows with a non-null key and a non-empty finite vector."""
    return (
        df.select(col(identifier(key)).cast("long"), identifier(vector))
        .toDF("vec_id", "vector")
        .withColumn("dim", array_size("vector"))
        .filter("vec_id IS NOT NULL AND dim > 0")
        .filter(forall("vector", lambda x: F.abs(x.cast("double")) < math.inf))
    )


def assign_shards(vectors: DataFrame, shard_size: int) -> tuple[DataFrame, int]:
    """Return the deduplicated rows with ``copies`` and ``shard`` columns, and the shard count.

    Rows are hash-partitioned on both id and vector, so a frequent id or vector cannot cause skew.
    """
    n_shards = max(1, math.ceil(vectors.count() / shard_size))
    deduplicated = vectors.groupBy("vec_id", "vector", "dim").agg(
        count("*").alias("copies")
    )
    shard = pmod(xxhash64("vec_id", "vector"), lit(n_shards)).cast("int")
    return deduplicated.withColumn("shard", shard), n_shards


def search_shards(
    shards: DataFrame,
    n_shards: int,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], Columns],
    k: int,
    score_type: str,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` results across all shards as ``query_id, rank, vec_id, score``.

    Each cogroup pairs one shard with one block of queries of the same dimension. ``search`` returns
    the best ``query_id, vec_id, score`` rows for that pair.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_blocks = max(1, math.ceil(queries.count() / block_size))
    block = pmod(xxhash64("vector", "vec_id"), lit(n_blocks)).cast("int")
    candidates = map_cogroups(
        shards.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1)))),
        queries.distinct()
        .withColumn("block", block)
        .withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1)))),
        ["dim", "shard", "block"],
        search,
        f"query_id long, vec_id long, score {score_type}",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def to_matrix(rows: pa.Table, dtype) -> np.ndarray:
    """Convert the ``vector`` column to a 2-D array. All vectors must have the same dimension."""
    return (
        pc.list_flatten(rows["vector"]).to_numpy().astype(dtype).reshape(len(rows), -1)
    )


def top_k_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of each query's top ``k`` scores, best first; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    return order[concat_ranges(0, find_runs(queries[order])[1]) < k]
