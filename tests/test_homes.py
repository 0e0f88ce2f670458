"""Test nearest-neighbour search and listing grouping against brute-force implementations."""

import math
import random
from collections import Counter

import pytest

from homeledger import workspace
from homeledger.functions.geo import REGION_BOUNDS
from homeledger.operators import joins, neighbours
from homeledger.operators.components import group_by_shared_attributes
from homeledger.operators.neighbours import PriorNeighbourSearch
from homeledger.reports.homes import property_identity_groups
from homeledger.sources.literal_tables import literal_table
from homeledger.sources.sinks import write_parquet
from tests.comparison import query_views
from tests.helpers import rows, shuffled_rows

EVENT_SCHEMA = "id bigint, latitude double, longitude double, day int, payload string"


def _haversine_metres(a: tuple, b: tuple) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return round(2 * 6_371_000 * math.asin(math.sqrt(haversine)))


def _make_events() -> list[tuple]:
    """Generate event clusters of widely varying density.

    Edge cases include a placeholder coordinate, a single-day spike and the region's boundaries.
    """
    rng = random.Random(3)
    events = []
    for latitude, longitude, spread, n_days, n_events in [
        (34.05, -118.25, 0.03, 500, 300),
        (34.05, -118.25, 0.0005, 500, 300),
        (34.06, -118.26, 0.000005, 200, 200),
        (34.04, -118.24, 0, 30, 300),
        (34.07, -118.25, 0.001, 1, 100),
        (42.98, -124.98, 0.02, 300, 150),
        (30.02, -114.02, 0.02, 300, 150),
    ]:
        for _ in range(n_events):
            point = [
                centre + rng.uniform(-spread, spread)
                for centre in (latitude, longitude)
            ]
            events.append((*point, rng.randrange(n_days) - 20))
    rng.shuffle(events)
    return [(n, *event, f"event {n}") for n, event in enumerate(events)]


@pytest.mark.parametrize("crowded_events", [3, 100, 10_000])
def test_nearest_prior_events_match_brute_force(spark, crowded_events):
    events = _make_events()
    expected = []
    for event_id, *point, day, _ in events:
        candidates = [
            (_haversine_metres(point, e[1:3]), e[0], e[4])
            for e in events
            if 1 <= day - e[3] <= 180
        ]
        nearest = sorted(event for event in candidates if event[0] <= 3000)[:5]
        expected += [
            (event_id, rank, *event) for rank, event in enumerate(nearest, start=1)
        ]
    search = PriorNeighbourSearch(REGION_BOUNDS, 5, 3000, 180, crowded_events)
    assert rows(search.run(literal_table(spark, events, EVENT_SCHEMA))) == expected


def test_comparisons_grow_linearly_between_two_adjacent_clusters(spark):
    def count_comparisons(cluster_size: int) -> int:
        rng = random.Random(4)
        events = [
            (
                n,
                34 + 0.005 * day + rng.random() / 1000,
                -118 + rng.random() / 1000,
                day,
                "",
            )
            for n, day in enumerate([0, 1] * cluster_size)
        ]
        search = PriorNeighbourSearch(REGION_BOUNDS, 5, 3000, 180)
        results = search.answers(literal_table(spark, events, EVENT_SCHEMA))
        assert results.filter("size(best) = 5").count() == cluster_size
        return results.groupBy().sum("n_compared").first()[0]

    small_count = count_comparisons(1000)
    large_count = count_comparisons(2000)
    assert large_count < 2.6 * small_count and large_count < 0.1 * 2000**2


def test_shuffled_rows_per_event_are_bounded_in_dense_cluster(spark, monkeypatch):
    shuffle_counts = []

    def write_parquet_spy(df, *args):
        shuffle_counts.append(shuffled_rows(df))
        return write_parquet(df, *args)

    monkeypatch.setattr(workspace, "write_parquet", write_parquet_spy)
    rng = random.Random(5)
    events = [
        (n, 34 + rng.random() / 50, -118 + rng.random() / 50, rng.randrange(360), "")
        for n in range(12_000)
    ]
    PriorNeighbourSearch(REGION_BOUNDS, 5, 3000, 180).run(
        literal_table(spark, events, EVENT_SCHEMA)
    )
    assert len(events) < sum(shuffle_counts) < 7 * len(events)


def test_hotspot_is_searched_in_batches_without_losing_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LOT_VISITORS", 20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    prior_events = [(n, 34 + n / 1000, -118.0, 0, f"event {n}") for n in range(7)]
    hotspot_events = [(n, 34.0, -118.0, 180, "") for n in range(7, 200)]
    events = literal_table(
        spark,
        [*prior_events, *hotspot_events, (200, 34.0, -118.0, 361, "")],
        EVENT_SCHEMA,
    )
    assert rows(PriorNeighbourSearch(REGION_BOUNDS, 5, 3000, 180).run(events)) == [
        (event[0], n + 1, _haversine_metres(event[1:3], point), n, payload)
        for event in hotspot_events
        for n, *point, _, payload in prior_events[:5]
    ]


def _expected_groups(edges: list[tuple]) -> list[tuple]:
    parent = {item: item for item, _ in edges}

    def find_root(item):
        while parent[item] != item:
            item = parent[item]
        return item

    first_item_by_attribute = {}
    for item, attribute in edges:
        if attribute is not None:
            min_root, max_root = sorted(
                [
                    find_root(item),
                    find_root(first_item_by_attribute.setdefault(attribute, item)),
                ]
            )
            parent[max_root] = min_root
    sizes = Counter(map(find_root, parent))
    return sorted((item, find_root(item), sizes[find_root(item)]) for item in parent)


@pytest.mark.parametrize("broadcast_limit", [400, 1_000_000])
def test_chain_and_star_graphs_each_form_one_component(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    permuted_items = random.Random(4).sample(range(1000, 1200), 200)
    edges = [(item, f"a{item + offset}") for item in range(300) for offset in (0, 1)]
    edges += [
        (item, f"b{n + offset}")
        for n, item in enumerate(permuted_items)
        for offset in (0, 1)
    ]
    edges += [(item, "placeholder") for item in range(2000, 2500)] * 2
    edges += [(-1, None), (-2, None), (-3, "alone")]
    actual = group_by_shared_attributes(
        literal_table(spark, edges, "item bigint, attribute string")
    )
    assert rows(actual) == _expected_groups(edges)


def test_listings_are_grouped_by_address_and_coordinates(spark, any_dir):
    edges = query_views(
        """SELECT listing_key, unnest([
               left(postal_code, 5) || '|' || nullif(
                   regexp_replace(trim(lower(unparsed_address), ' '), ' +', ' ', 'g'), ''),
               if(in_region, latitude || ' ' || longitude, NULL)])
           FROM homes WHERE listing_key IS NOT NULL""",
        any_dir,
    )
    assert rows(property_identity_groups(spark, any_dir)) == _expected_groups(
        edges.values.tolist()
    )
