import math

import numpy as np

from homeledger.llm.inner_products import NormSortedShard, top_inner_products
from homeledger.llm.neighbours import GraphIndex
from homeledger.llm.pruned_graph import NO_NODE, Graph, GraphSettings
from homeledger.llm.queries import nearest_embeddings
from homeledger.sources.literal_tables import literal_table
from tests.helpers import rows
from tests.llm.brute_force import read_stored_rows

INVALID_VECTORS = [
    (20, None),
    (21, []),
    (22, [1, None]),
    (23, [math.nan, 1]),
    (24, [1, -math.inf]),
]
EDGE_CASE_ROWS = [
    *[
        (1, [1, 0]),
        (3, [1, 0]),
        (2, [1, 0]),
        (4, [0, 2]),
        (4, [0, 2]),
        (5, [-0.0001, 0]),
    ],
    *[(6, [0, 0]), (7, [1, 0, 0]), (None, [1, 0]), *INVALID_VECTORS],
]


def _table(spark, pairs):
    df = literal_table(spark, pairs, "vec_id long, embedding array<float>").coalesce(2)
    return df.selectExpr("*", "1 AS vector", "2 AS shard", "3 AS score", "4 AS dim")


def _normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_k_neighbours(scores, query_id: int, k: int) -> list[int]:
    return [
        n for n in np.argsort(-scores, kind="stable")[: k + 1].tolist() if n != query_id
    ][:k]


def test_recall_against_brute_force_and_exact_scores(spark, large_sample_dir):
    records = sorted(
        read_stored_rows(large_sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = _normalize(np.array([row["embedding"] for row in records]))
    expected = {
        (q, n)
        for q in range(0, len(vectors), 50)
        for n in _top_k_neighbours(vectors @ vectors[q], q, 5)
    }
    actual = rows(nearest_embeddings(spark, large_sample_dir))
    assert len(actual) == len(expected)
    assert len(
        expected & {(query_id, n) for query_id, _, n, _ in actual}
    ) >= 0.95 * len(expected)
    assert all(
        abs(score - vectors[q] @ vectors[n]) < 1e-14 for q, _, n, score in actual
    )


def test_pruning_preserves_edges_between_tight_clusters():
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.normal(size=(20, 16)), 100, axis=0)
    vectors = _normalize(centroids + 0.05 * rng.normal(size=centroids.shape)).astype(
        np.float32
    )
    graph = Graph.build(vectors, GraphSettings(degree=16, build_width=32))
    assert graph.edges.shape == (2000, 16)
    for node, edges in enumerate(graph.edges):
        assert len({node, *edges[edges != NO_NODE]}) == 1 + (edges != NO_NODE).sum() > 1
    assert (graph.search(vectors, 32)[:, 0] == np.arange(2000)).mean() >= 0.97


def test_neighbour_search_handles_edge_case_rows_across_shards_and_blocks(spark):
    df = _table(spark, EDGE_CASE_ROWS)
    actual = rows(GraphIndex.build(df, shard_size=3).search(df, k=9, block_size=4))
    assert {query_id for query_id, *_ in actual} == {1, 2, 3, 4, 5}
    assert [row[1:] for row in actual if row[0] == 2] == [
        *[(1, 1, 1.0), (2, 3, 1.0)],
        *[(3, 4, 0.0), (4, 4, 0.0), (5, 5, -1.0)],
    ]


def test_heavily_duplicated_vector_returns_lowest_ids(spark):
    random_rows = enumerate(
        np.random.default_rng(2).normal(size=(300, 8)).tolist(), 600
    )
    df = _table(spark, [*((n, [5.0] * 8) for n in range(600)), *random_rows])
    query = df.filter("vec_id = 2")
    for result in (
        GraphIndex.build(df).search(query),
        top_inner_products(df, query, k=5),
    ):
        assert rows(result, "rank", "vec_id") == list(enumerate([0, 1, 3, 4, 5], 1))


def test_inner_products_are_exact_across_shards_and_blocks(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(2500, 6)) * rng.lognormal(-6, 1, (2500, 1))).astype(
        np.float32
    )
    quantized = np.floor(1024 * vectors.astype(float)).astype(int)
    df = _table(spark, enumerate(vectors.tolist()))
    queries = df.filter("vec_id % 20 = 0")
    result = top_inner_products(df, queries, shard_size=1300, block_size=50)
    assert rows(result) == [
        (query_id, rank, n, quantized[query_id] @ quantized[n])
        for query_id in range(0, 2500, 20)
        for rank, n in enumerate(
            _top_k_neighbours(quantized @ quantized[query_id], query_id, 10), 1
        )
    ]


def test_bounds_prune_most_exact_inner_products():
    rng = np.random.default_rng(4)
    vectors = (
        1000 * _normalize(rng.normal(size=(20_000, 32)) * 0.8 ** np.arange(32))
    ).astype(np.int64)
    shard = NormSortedShard(np.arange(20_000), vectors)
    _, top_ids, _ = shard.top(np.arange(50), vectors[:50], 10)
    assert top_ids.tolist() == [
        n for q in range(50) for n in _top_k_neighbours(vectors @ vectors[q], q, 10)
    ]
    assert shard.n_exact_products < 0.1 * 50 * 20_000


def test_inner_product_search_handles_edge_case_rows(spark):
    df = _table(spark, EDGE_CASE_ROWS)
    actual = rows(top_inner_products(df, df))
    assert {query_id for query_id, *_ in actual} == {1, 2, 3, 4, 5, 6}
    assert [row[2:] for row in actual if row[0] == 2] == [
        *[(1, 1024**2), (3, 1024**2)],
        *[(4, 0), (4, 0), (6, 0), (5, -1024)],
    ]


def test_empty_tables_return_no_rows(spark):
    empty_df = _table(spark, [])
    populated_df = _table(spark, EDGE_CASE_ROWS)
    for candidates, queries in ((empty_df, populated_df), (populated_df, empty_df)):
        assert GraphIndex.build(candidates).search(queries).collect() == []
        assert top_inner_products(candidates, queries).collect() == []
