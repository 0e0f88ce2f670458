"""Approximate nearest neighbour search by cosine similarity, using one pruned graph per shard."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists

from homeledger.llm import vectors
from homeledger.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from homeledger.llm.pruned_graph import NO_NODE, Graph, GraphSettings
from homeledger.llm.tasks import Columns, map_groups
from homeledger.workspace import materialize

SHARD_SIZE = 8192
SEARCH_WIDTH = 128

_QUERY_BATCH_SIZE = 128
_NODE_SCHEMA = (
    "dim int, shard int, node int, ids array<long>, copies array<long>, vector array<double>, "
    "edges array<int>, is_entry boolean"
)


@dataclass(frozen=True)
class GraphIndex:
    """A graph index stored as a table of nodes, which can be saved and loaded like any DataFrame.

    Each node holds one distinct vector in a shard and the ids of all rows with that vector. Index
    and query rows are skipped if the id is null, or if the vector is null, empty, all zeros or
    contains anything other than finite numbers. Other columns are ignored.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        settings: GraphSettings = GraphSettings(),
        shard_size: int = SHARD_SIZE,
    ) -> "GraphIndex":
        """Build the index. Shards are built independently, so cost is linear in the row count."""
        shards, n_shards = vectors.assign_shards(
            _select_nonzero_vectors(rows, key, vector), shard_size
        )
        # Shards are small but CPU-intensive to build, so their partitions must not be coalesced.
        shards = shards.repartitionById(n_shards, col("shard"))
        build_fn = partial(_build_shard, settings=settings)
        return cls(
            materialize(map_groups(shards, ["dim", "shard"], build_fn, _NODE_SCHEMA))
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        key: str = "vec_id",
        vector: str = "embedding",
        width: int = SEARCH_WIDTH,
        block_size: int = vectors.QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for up to ``k`` nearest neighbours per query.

        Runs a beam search of size ``width`` on each shard. ``score`` is the exact cosine similarity
        of the original vectors. Ties go to the smaller id, and rows with the query's own id are
        excluded. Vectors of different dimensions are never compared. Duplicate indexed rows are
        returned once per occurrence, while query rows with the same id share one result list.
        An empty index or query table returns no rows.
        """
        n_shards = 1 + (self.nodes.agg(F.max("shard")).first()[0] or 0)
        search_fn = partial(_search_shard, k=k, width=max(width, 2 * k))
        queries = _select_nonzero_vectors(queries, key, vector)
        return vectors.search_shards(
            self.nodes, n_shards, queries, search_fn, k, "double", block_size
        )


def _select_nonzero_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return vectors.select_finite_vectors(df, key, vector).filter(
        exists("vector", lambda x: x != 0)
    )


def _rescale_vectors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two and return the scaled vectors and their L2 norms.

    Scaling prevents overflow and underflow when the components are squared.
    """
    _, exponents = np.frexp(np.abs(points).max(axis=1, keepdims=True))
    points = np.ldexp(points, -exponents)
    return points, np.sqrt((points * points).sum(axis=1))


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    points, norms = _rescale_vectors(points)
    return (points / norms[:, None]).astype(np.float32)


def _build_shard(rows: pa.Table, settings: GraphSettings) -> Columns:
    points, row_to_node = np.unique(
        vectors.to_matrix(rows, np.float64), axis=0, return_inverse=True
    )
    ids = rows["vec_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    order = np.lexsort((ids, row_to_node))
    graph = Graph.build(_l2_normalize(points), settings)
    node_ids = np.arange(len(points))
    has_edge = graph.edges != NO_NODE
    return (
        rows["dim"][: len(points)],
        rows["shard"][: len(points)],
        node_ids,
        to_list_array(ids[order], lengths_to_offsets(np.bincount(row_to_node))),
        to_list_array(copies[order], lengths_to_offsets(np.bincount(row_to_node))),
        to_list_array(points.ravel(), np.arange(len(points) + 1) * points.shape[1]),
        to_list_array(graph.edges[has_edge], lengths_to_offsets(has_edge.sum(axis=1))),
        np.isin(node_ids, graph.entries),
    )


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int, width: int) -> Columns:
    nodes = nodes.sort_by("node")
    points, norms = _rescale_vectors(vectors.to_matrix(nodes, np.float64))
    degrees, n_ids = (
        pc.list_value_length(nodes[name]).to_numpy() for name in ("edges", "ids")
    )
    ids, copies = (
        pc.list_flatten(nodes[name]).to_numpy() for name in ("ids", "copies")
    )
    edges = np.full((len(nodes), degrees.max() + 1), NO_NODE, np.int32)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = pc.list_flatten(
        nodes["edges"]
    )
    graph = Graph(
        _l2_normalize(points), edges, np.flatnonzero(nodes["is_entry"].to_numpy())
    )
    id_offsets = lengths_to_offsets(n_ids)

    def search_batch(batch: pa.Table) -> Columns:
        query_points, query_norms = _rescale_vectors(
            vectors.to_matrix(batch, np.float64)
        )
        beams = graph.search(_l2_normalize(query_points), width)
        query_rows = np.nonzero(beams != NO_NODE)[0]
        candidates = beams[beams != NO_NODE]
        scores = (query_points[query_rows] * points[candidates]).sum(axis=1) / (
            query_norms[query_rows] * norms[candidates]
        )
        # A node's rows all have the same score, so only its smallest ids can reach the top k.
        # Take one extra in case one of them is the query itself.
        n_used = np.minimum(n_ids[candidates], k + 1)
        hit_indices = np.repeat(np.arange(len(candidates)), n_used)
        id_indices = concat_ranges(id_offsets[candidates], n_used)
        query_ids = batch["vec_id"].to_numpy()[query_rows[hit_indices]]
        repeats = np.minimum(copies[id_indices], k) * (ids[id_indices] != query_ids)
        results = [
            np.repeat(column, repeats)
            for column in (query_ids, ids[id_indices], scores[hit_indices])
        ]
        top_k = vectors.top_k_per_query(*results, k)
        return [column[top_k] for column in results]

    batches = (
        queries[start : start + _QUERY_BATCH_SIZE]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    )
    return [
        np.concatenate(chunks)
        for chunks in zip(*map(search_batch, batches), strict=True)
    ]
