"""Connected components for grouping items that are transitively linked by shared attributes."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from homeledger.operators.joins import lookup
from homeledger.workspace import (
    MaterializedTable,
    materialize,
    materialize_sized,
    materialize_and_clean_up,
)


def group_by_shared_attributes(links: DataFrame) -> DataFrame:
    """Return ``item, group_id, group_size`` for each item in ``links`` (``item, attribute``).

    Items that share a non-null attribute belong to the same group, whose id is its minimum item.
    Each link connects only to its attribute's minimum item, so edges never outnumber links.
    """
    links = materialize(links.distinct())
    hubs = materialize_sized(
        links.filter("attribute IS NOT NULL")
        .groupBy("attribute")
        .agg(expr("min(item) AS hub"), expr("count(*) AS n_items"))
        .filter("n_items > 1")
        .drop("n_items")
    )
    edges = (
        lookup(links, hubs, ["attribute"])
        .filter("hub < item")
        .selectExpr("hub a", "item b")
    )
    components = materialize_and_clean_up(
        links.sparkSession, lambda: connected_components(edges.distinct())
    ).table
    groups = materialize_sized(
        components.groupBy("component").agg(
            expr("min(node) AS group_id"), expr("count(*) AS group_size")
        )
    )
    item_groups = lookup(components, groups, ["component"]).withColumnRenamed(
        "node", "item"
    )
    return (
        links.select("item")
        .distinct()
        .join(item_groups, "item", "left")
        .selectExpr(
            "item",
            "coalesce(group_id, item) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in the undirected edge list ``edges`` (``a, b``).

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration relabels every
    node with the minimum of itself and its neighbours under a new pseudo-random ordering, then
    drops self-loops. The graph shrinks geometrically, so even a long chain converges in O(log n)
    iterations, and finished components drop out of the edge list. The first iteration uses the
    natural node ordering, which collapses a star centred on its minimum node in one step.
    """
    remaining_edges = materialize_sized(edges)
    components = None
    for iteration in count():
        sort_key = (
            "neighbour" if iteration == 0 else f"xxhash64({iteration}, neighbour)"
        )
        label_mapping = materialize_sized(
            remaining_edges.table.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (name, neighbour)"
            )
            .groupBy("name")
            .agg(expr(f"min_by(neighbour, {sort_key}) AS new_name"))
        )
        if components is None:
            components = label_mapping.table.toDF("node", "component")
        else:
            components = _relabel_nodes(components, "component", label_mapping)
        remaining_edges = materialize_sized(
            _relabel_nodes(
                _relabel_nodes(remaining_edges.table, "a", label_mapping),
                "b",
                label_mapping,
            )
            .filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if remaining_edges.n_rows == 0:
            return components


def _relabel_nodes(
    df: DataFrame, column: str, label_mapping: MaterializedTable
) -> DataFrame:
    lookup_table = MaterializedTable(
        label_mapping.table.withColumnRenamed("name", column), label_mapping.n_rows
    )
    relabelled = lookup(df, lookup_table, [column]).withColumn(
        column, coalesce("new_name", column)
    )
    return relabelled.drop("new_name")
