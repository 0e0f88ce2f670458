"""Exact Jaccard similarity join of documents, using pivot-based partitioning of their shingle sets.

Unrelated texts are all at distance 1 from each other and from any pivot, so pivots alone cannot
separate them: every window would contain the whole corpus. The corpus is therefore first split into
*blocks* by prefix filtering. Two matching sets must share one of the rarest few shingles of each,
and a block is a connected component over those shingles, so no match spans two blocks. Blocking
does not enumerate pairs. Each block is the root region for the recursive partitioning in
:mod:`homeledger.llm.voronoi`, which finds all matches. Regions too large for a single task are
split across the cluster; the rest are split within one task.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from homeledger.functions.sql_text import identifier
from homeledger.llm import voronoi
from homeledger.llm.arrays import to_list_array, pack_binary, find_runs, unpack_binary
from homeledger.llm.census import FingerprintCounter
from homeledger.llm.shingles import shingle_sets
from homeledger.llm.tasks import (
    Columns,
    map_batches,
    map_cogroups,
    unique_column_name,
    rebatch_by_key,
    with_computed_columns,
)
from homeledger.llm.texts import slice_by_bytes, sanitize_text
from homeledger.llm.voronoi import ANY_SIDE, IN_BALL, LEFT, RIGHT, JaccardSpace
from homeledger.operators.components import (
    connected_components,
    group_by_shared_attributes,
)
from homeledger.operators.joins import broadcast_if_small, lookup
from homeledger.workspace import (
    MaterializedTable,
    materialize,
    materialize_sized,
    materialize_and_clean_up,
)

MAX_REGION_MEMBERS = 2048
# A set counts as one member per this many shingles, which also bounds a region's size in bytes.
_SHINGLES_PER_MEMBER = 512


def find_similarity_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
    max_region_members: int = MAX_REGION_MEMBERS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of ``n_words``-word shingles is
    at least ``threshold``. ``component_id`` is the minimum key in the connected component.
    ``n_links`` counts the linked rows, including exact duplicates. If ``count_links`` is false, the
    column is omitted and dense clusters of near duplicates are connected through a pivot instead of
    being compared pairwise.

    Texts that are null or have no words are never linked. Each row is a separate document:
    duplicate rows link to each other, equal keys alone do not create a link, and null keys are
    ignored when taking the minimum. Other columns are ignored, and empty input returns no rows.
    """
    space = _build_jaccard_space(threshold, count_links)
    columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]

    def build_result() -> DataFrame:
        doc_nodes, groups = _cluster_documents(
            docs, key, text, space, n_words, max_region_members
        )
        coalesced_columns = {
            "component_id": coalesce("first.doc_id", "doc_id"),
            "n_links": coalesce("n_links", lit(0)),
        }
        return (
            lookup(doc_nodes, groups, ["node"])
            .withColumns(coalesced_columns)
            .select(columns)
        )

    return materialize_and_clean_up(docs.sparkSession, build_result).table


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum key in each group found by :func:`find_similarity_groups`.

    If several rows in a group share that key, only one is kept. Rows with no links are all kept.
    """
    space = _build_jaccard_space(threshold, every_link=False)
    join_key = unique_column_name(docs, "name")
    is_first_col = unique_column_name(docs, "is_first")

    def find_duplicates() -> DataFrame:
        """Return the rows to drop, plus any group representatives that occur more than once."""
        doc_nodes, groups = _cluster_documents(
            docs, key, text, space, n_words, MAX_REGION_MEMBERS
        )
        is_representative = expr("first.doc_id <=> doc_id AND first.node = node")
        return (
            lookup(doc_nodes, groups, ["node"])
            .filter("first IS NOT NULL")
            .groupBy(
                struct("doc_id", "node").alias(join_key),
                is_representative.alias(is_first_col),
            )
            .count()
            .filter(f"NOT {is_first_col} OR count > 1")
            .drop("count")
        )

    duplicates = materialize_and_clean_up(docs.sparkSession, find_duplicates)
    key_fields = col(identifier(key)).alias("doc_id"), _text_digest(
        sanitize_text(text)
    ).alias("node")
    flagged = docs.withColumn(join_key, struct(*key_fields)).join(
        broadcast_if_small(duplicates), join_key, "left"
    )
    deduplicated = flagged.filter(isnull(is_first_col))
    if not duplicates.table.filter(is_first_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(is_first_col).dropDuplicates([join_key])
        )
    return deduplicated.drop(join_key, is_first_col)


def _build_jaccard_space(threshold: float, every_link: bool) -> JaccardSpace:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return JaccardSpace(Fraction(threshold).limit_denominator(1_000_000), every_link)


def _text_digest(text: Column) -> Column:
    """Return the SHA-256 digest used as the node id of a text and its exact duplicates."""
    return unhex(sha2(text, 256))


def _cluster_documents(
    docs: DataFrame,
    key: str,
    text: str,
    space: JaccardSpace,
    n_words: int,
    max_members: int,
) -> tuple[DataFrame, MaterializedTable]:
    """Return ``doc_id, node, n_shingles`` per row and ``node, n_links, first`` per linked node.

    ``first`` holds the ``doc_id`` and ``node`` of the component's representative row.
    """
    spark = docs.sparkSession
    shingler = partial(shingle_sets, n_words=n_words)
    texts = docs.select(identifier(key), sanitize_text(text)).toDF("doc_id", "text")
    texts = texts.withColumn("node", _text_digest(col("text")))
    counter = FingerprintCounter(texts, shingler)
    doc_nodes = counter.sizes.withColumnRenamed("n_fingerprints", "n_shingles")
    nodes = materialize(
        doc_nodes.filter("n_shingles > 0")
        .groupBy("node", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )

    node_regions = materialize_and_clean_up(
        spark, lambda: _assign_candidate_regions(texts, nodes, counter, space.threshold)
    )
    members = with_computed_columns(
        lookup(texts.drop("doc_id"), node_regions, ["node"], key_source=doc_nodes)
        .filter("region IS NOT NULL")
        .distinct(),
        partial(_pack_shingle_sets, shingler),
        "shingles binary",
        col("text"),
    )
    members = members.select(
        "region", lit(ANY_SIDE).alias("side"), "node", "copies", "shingles"
    )
    matches = materialize_and_clean_up(
        spark, lambda: _join_regions(members, space, max_members)
    ).table

    edges = matches.filter("node != anchor").selectExpr("anchor AS a", "node AS b")
    linked_nodes = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .join(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr(
            "node",
            "doc_id",
            "coalesce(component, node) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    first_row = F.min(
        struct(isnull("doc_id").alias("is_null"), "doc_id", "node")
    ).alias("first")
    representatives = materialize_sized(
        linked_nodes.groupBy("component").agg(first_row)
    )
    groups = lookup(linked_nodes, representatives, ["component"]).select(
        "node", "n_links", "first"
    )
    return doc_nodes, materialize_sized(groups)


def _assign_candidate_regions(
    texts: DataFrame, nodes: DataFrame, counter: FingerprintCounter, threshold: Fraction
) -> DataFrame:
    """Block nodes by prefix filtering and return ``node, copies, region``, omitting singletons.

    A set shares at least ``min_overlap`` shingles with any match. The rarest shared shingle cannot
    be among its ``min_overlap - 1`` most frequent shingles, and must occur more than once.
    """
    distinct_texts = texts.select("text").distinct()
    repeated_shingles = counter.repeated(
        distinct_texts.withColumn("owner", xxhash64(_text_digest(col("text"))))
    )
    nodes = nodes.withColumn("owner", xxhash64("node"))
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = expr(
        f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}"
    )
    prefix = F.slice(sort_array("tokens"), 1, F.size("tokens") - min_overlap + 1)
    prefix_tokens = (
        repeated_shingles.join(nodes, "owner")
        .filter(F.size("tokens") >= min_overlap)
        .select(col("owner").alias("item"), explode(prefix).alias("attribute"))
    )
    blocks = group_by_shared_attributes(prefix_tokens).filter("group_size > 1")
    return nodes.join(blocks, col("owner") == col("item")).select(
        "node", "copies", F.hex("group_id").alias("region")
    )


def _pack_shingle_sets(shingler, texts: pa.Array) -> Columns:
    packed = []
    for chunk in slice_by_bytes(texts):
        row_indices, hashes = shingler(texts[chunk])
        packed.append(
            pack_binary(
                hashes, np.searchsorted(row_indices, np.arange(len(texts[chunk]) + 1))
            )
        )
    return [pa.chunked_array(packed, pa.binary())]


def _unpack_shingle_sets(members: pa.Table) -> list[np.ndarray]:
    hashes, offsets = unpack_binary(members["shingles"], np.uint64)
    return np.split(hashes, offsets[1:-1])


def _member_random_value() -> Column:
    """Return a deterministic pseudorandom value for each member, salted by its region."""
    return xxhash64("region", "node")


def _join_regions(
    members: DataFrame, space: JaccardSpace, max_members: int
) -> DataFrame:
    """Run the similarity join within each region and return ``node, anchor, n_links``.

    Each row holds a node's link count in one region and an anchor node from the same component.
    """
    leaves, matches = [], []
    while True:
        members = materialize(members)
        region_sizes = _compute_region_sizes(members)
        oversized = materialize_sized(
            region_sizes.filter((col("weight") > max_members) & (col("n_pairs") > 1))
        )
        if not oversized.n_rows:
            leaves.append(members)
            break
        with_sizes = lookup(members, oversized, ["region"])
        leaves.append(with_sizes.filter("weight IS NULL").select(members.columns))
        assigned = materialize(
            _assign_to_pivots(
                with_sizes.filter("weight IS NOT NULL"), space, max_members
            )
        )
        exploded = assigned.selectExpr(
            "*", "region AS parent", "explode(places) AS place"
        )
        subregions = exploded.withColumns(
            {
                "region": concat_ws("/", "region", "place.part"),
                "side": col("place.side"),
            }
        )
        sizes_by_parent = _compute_region_sizes(subregions, "parent").groupBy(
            col("parent").alias("region")
        )
        unsplittable = materialize_sized(
            oversized.table.join(
                sizes_by_parent.agg(F.sum("n_pairs").alias("remaining")), "region"
            ).filter(col("remaining") > voronoi.MAX_PAIR_SHARE * col("n_pairs"))
        )
        tiles = _split_into_tiles(
            lookup(members, unsplittable, ["region"]).filter("weight IS NOT NULL"),
            max_members,
        )
        leaves.append(tiles.select(members.columns))
        unsplittable_parents = MaterializedTable(
            unsplittable.table.selectExpr("region AS parent", "weight"),
            unsplittable.n_rows,
        )
        subregions = lookup(subregions, unsplittable_parents, ["parent"]).filter(
            "weight IS NULL"
        )
        matches.append(_link_ball_members(subregions.filter(col("side") == IN_BALL)))
        members = _filter_regions_with_pairs(subregions.select(members.columns))

    leaves = reduce(DataFrame.union, leaves).withColumn("draw", _member_random_value())
    leaf_matches = map_batches(
        leaves.repartition("region").sortWithinPartitions("region"),
        partial(_join_leaf_regions, space=space),
        "node binary, anchor binary, n_links long",
    )
    return reduce(DataFrame.union, matches, leaf_matches)


def _compute_region_sizes(members: DataFrame, *keys: str) -> DataFrame:
    """Compute each region's candidate pair count, total weight and left-side weight."""
    weight = ceil(length("shingles") / (8 * _SHINGLES_PER_MEMBER))
    n_any, n_left, n_right = (
        count_if(col("side") == side).cast("double") for side in (ANY_SIDE, LEFT, RIGHT)
    )
    return members.groupBy(*keys, "region").agg(
        (n_any * (n_any - 1) / 2 + n_left * n_right).alias("n_pairs"),
        F.sum(weight).alias("weight"),
        F.sum(when(col("side") == LEFT, weight)).alias("left_weight"),
    )


def _filter_regions_with_pairs(members: DataFrame) -> DataFrame:
    """Keep the members of regions that still have at least one candidate pair."""
    active_regions = materialize_sized(
        _compute_region_sizes(members).filter("n_pairs > 0")
    )
    return (
        lookup(members, active_regions, ["region"])
        .filter("n_pairs > 0")
        .select(members.columns)
    )


def _assign_to_pivots(
    members: DataFrame, space: JaccardSpace, max_members: int
) -> DataFrame:
    """Assign each member to the cells and windows of its region's pivots, listed in ``places``."""
    n_buckets = ceil(col("weight") / max_members)
    members = members.withColumn("draw", _member_random_value())
    pivot_candidates = (
        members.withColumn(
            "n", row_number().over(Window.partitionBy("region").orderBy("draw"))
        )
        .filter(col("n") <= voronoi.PIVOT_CANDIDATES)
        .select("region", "n", "shingles", explode(sequence(lit(0), n_buckets - 1)))
        .withColumnRenamed("col", "share")
    )

    def assign_bucket(bucket: pa.Table, candidates: pa.Table) -> Columns:
        sides = bucket["side"].to_numpy()
        random_values = bucket["draw"].to_numpy()
        pivots = space.pivots(_unpack_shingle_sets(candidates.sort_by("n")))
        subregions = list(
            space.split(_unpack_shingle_sets(bucket), sides, random_values, pivots)
        )
        row_indices, sides = map(np.concatenate, zip(*subregions, strict=True))
        subregion_ids = np.repeat(
            np.arange(len(subregions)),
            [len(subregion.members) for subregion in subregions],
        )
        order = np.argsort(row_indices, kind="stable")
        assignments = pa.StructArray.from_arrays(
            [subregion_ids[order], sides[order]], ["part", "side"]
        )
        assignments = to_list_array(
            assignments, np.searchsorted(row_indices[order], np.arange(len(bucket) + 1))
        )
        return (
            *bucket.select(["region", "node", "copies", "shingles"]).columns,
            assignments,
        )

    return map_cogroups(
        members.withColumn("share", pmod("draw", n_buckets)),
        materialize(pivot_candidates),
        ["region", "share"],
        assign_bucket,
        "region string, node binary, copies long, shingles binary, "
        "places array<struct<part: long, side: int>>",
    )


def _split_into_tiles(members: DataFrame, max_members: int) -> DataFrame:
    """Split regions that pivots cannot shrink into task-sized tiles that cover every pair."""
    side = col("side")
    n_rows = ceil(2 * coalesce("left_weight", "weight") / max_members)
    n_columns = ceil(
        2 * (col("weight") - coalesce("left_weight", lit(0))) / max_members
    )
    bucket = pmod(
        _member_random_value(), when(side == RIGHT, n_columns).otherwise(n_rows)
    )
    other_buckets = sequence(
        lit(0), when(side == RIGHT, n_rows).otherwise(n_columns) - 1
    )
    other_bucket = col("other")
    new_side = (
        when(side != ANY_SIDE, side)
        .when(bucket < other_bucket, LEFT)
        .when(bucket > other_bucket, RIGHT)
    )
    tile = when(new_side == RIGHT, array(other_bucket, bucket)).otherwise(
        array(bucket, other_bucket)
    )
    return members.withColumn("other", explode(other_buckets)).withColumns(
        {
            "region": concat("region", tile.cast("string")),
            "side": new_side.otherwise(ANY_SIDE),
        }
    )


def _link_ball_members(members: DataFrame) -> DataFrame:
    """Link all members of each ball. No comparisons are needed, so a ball may be of any size."""
    members = materialize(members.select("region", "node", "copies"))
    aggregates = expr("min(node) AS anchor"), expr("sum(copies) AS n")
    with_totals = lookup(
        members,
        materialize_sized(members.groupBy("region").agg(*aggregates)),
        ["region"],
    )
    return with_totals.selectExpr("node", "anchor", "n - copies AS n_links")


def _join_leaf_regions(
    batches: Iterator[pa.RecordBatch], space: JaccardSpace
) -> Iterator[Columns]:
    for members in rebatch_by_key(batches, "region"):
        sets = _unpack_shingle_sets(members)
        sides, random_values, copies = (
            members[name].to_numpy() for name in ("side", "draw", "copies")
        )
        anchors, n_links = np.zeros((2, len(members)), np.int64)
        for start, size in zip(*find_runs(members["region"].to_numpy()), strict=True):
            region = slice(start, start + size)
            adjacency = space.join(sets[region], sides[region], random_values[region])
            anchors[region] = start + voronoi.label_connected_components(adjacency)
            n_links[region] = np.einsum("ij,j->i", adjacency, copies[region])
        matched = np.flatnonzero(n_links)
        yield members["node"].take(matched), members["node"].take(
            anchors[matched]
        ), n_links[matched]
