"""Unit tests for the DataFrame operators, focusing on boundary cases."""

from datetime import date, datetime

import pytest

from homeledger.operators import flags, joins
from homeledger.operators.categories import (
    category_share,
    distinct_values,
    value_counts,
)
from homeledger.operators.coercion import coerce_known_columns
from homeledger.operators.column_profile import sparse_columns, table_shape
from homeledger.operators.comparisons import comparison_shares, filter_comparison
from homeledger.operators.enrichment import (
    join_as_of,
    join_coverage,
    join_monthly,
    monthly_average,
)
from homeledger.operators.pruning import drop_duplicate_columns, drop_sparse_columns
from homeledger.operators.selection import (
    require_columns,
    residential,
    select_columns,
    union_by_name,
)
from homeledger.operators.twins import compare_columns
from homeledger.sources.literal_tables import literal_table
from homeledger.workspace import materialize_sized
from tests.helpers import executed_plan, rows
from tests.made_up_tables import NAN


def test_categories_are_matched_exactly(spark):
    types = [("Residential",), ("residential",), ("ResidentialLease",), (None,)]
    df = literal_table(spark, types, "property_type string")
    assert rows(residential(df)) == [("Residential",)]
    assert rows(category_share(df, "property_type", "Residential")) == [(4, 1, 25, 75)]
    assert rows(distinct_values(df.union(df), "property_type")) == rows(df)
    assert (None, 1) in rows(value_counts(df, "property_type"))
    assert len(rows(value_counts(df, "property_type", include_missing=False))) == 3


def test_missing_columns_raise_unless_missing_ok(spark):
    df = literal_table(spark, [(1, 2)], "a int, `b.1` int")
    assert rows(table_shape(df)) == [(1, 2)]
    assert select_columns(df, ["b.1", "c", "a"], missing_ok=True).columns == [
        "b.1",
        "a",
    ]
    with pytest.raises(KeyError):
        select_columns(df, ["c"])
    with pytest.raises(KeyError, match="sold lacks the required column close_date"):
        require_columns(df, ["a", "close_date"], "sold")


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    first_df = literal_table(spark, [(1, 2)], "a int, b int")
    second_df = literal_table(spark, [(3, 1)], "c int, a int")
    assert rows(union_by_name([first_df, second_df, first_df])) == [
        (1, None, 3),
        (1, 2, None),
        (1, 2, None),
    ]


def test_row_with_missing_price_matches_no_comparison(spark):
    pairs = [(2, 1), (2, 1), (1, 2), (1, 1), (NAN, 1)]
    df = literal_table(spark, pairs, "paid double, asked double")
    assert rows(filter_comparison(df, "paid", "asked", "above")) == [(2, 1), (2, 1)]
    assert rows(comparison_shares(df, "paid", "asked")) == [
        ("all_rows", 5, 40, 20, 20),
        ("both_present", 4, 50, 25, 25),
    ]


def test_exactly_ninety_percent_missing_is_not_sparse(spark):
    data = [(1, 1, 1), (1, NAN, None), *[(None, None, None)] * 18]
    df = literal_table(spark, data, "a double, `b.1` double, core double")
    assert rows(sparse_columns(df)) == [("b.1", 95), ("core", 95)]
    assert drop_sparse_columns(df).columns == ["a"]
    assert drop_sparse_columns(df, spare=["core"]).columns == ["a", "core"]
    assert drop_sparse_columns(df.limit(0)).columns == df.columns


def test_duplicate_column_is_kept_if_any_value_or_type_differs(spark):
    data = [(1, 1, 1, "1.0"), (None, NAN, 2, None)]
    df = literal_table(spark, data, "x double, x_1 double, x_2 double, x_3 string")
    comparison_df = compare_columns(
        df, {"x_1": "x", "x_2": "x", "x_3": "x", "y_1": "y"}
    )
    assert rows(comparison_df, "twin_column", "identical") == [
        ("x_1", 1),
        ("x_2", 0),
        ("x_3", 0),
    ]
    assert rows(compare_columns(df, {"y_1": "y"})) == []
    assert drop_duplicate_columns(df).columns == ["x", "x_2", "x_3"]


def _flag_patterns(spark, inputs, columns: str, rules) -> dict:
    """Map each input row to a bit string with one digit per flag."""
    df = literal_table(
        spark, [(n, *row) for n, row in enumerate(inputs)], f"n int, {columns}"
    )
    flagged_df = flags.add_flags(coerce_known_columns(df), rules)
    flag_rows = rows(flagged_df, "n", *(flag.name for flag in rules))
    return {
        row: "".join(str(int(v)) for v in flag_row[1:])
        for row, flag_row in zip(inputs, flag_rows)
    }


def test_numeric_flags(spark):
    expected = {
        (-1,) * 5: "11111",
        (0,) * 5: "11000",
        (1,) * 5: "00000",
        (NAN,) * 5: "00000",
    }
    columns = (
        "close_price double, living_area double, days_on_market double, bedrooms_total double,"
        " bathrooms_total_integer double"
    )
    assert _flag_patterns(spark, expected, columns, flags.NUMERIC_FLAGS) == expected


def test_date_flags(spark):
    expected = {
        ("2024-01-05", "2024-01-05", "2024-01-05"): "000",
        ("2024-03-01", "2024-02-20", "2024-02-10"): "111",
        ("2024-01-05", "2024-02-10 09:00:00", "2024-02-10"): "010",
        ("2024-03-05", "2024-03-01", "2024-02-30"): "001",
        ("2024-03-01", None, "2024-02-10"): "100",
    }
    columns = (
        "listing_contract_date string, purchase_contract_date string, close_date string"
    )
    assert _flag_patterns(spark, expected, columns, flags.DATE_FLAGS) == expected


def test_coordinate_flags_under_both_rule_sets(spark):
    expected = {
        (30, -114): ("0000", "00000"),
        (42.5, -124.5): ("0000", "00000"),
        (43, -125): ("0000", "00010"),
        (0, 0): ("0101", "01010"),
        (95, -118): ("0001", "00011"),
        (None, -118): ("1000", "10000"),
        (None, 118): ("1011", "10110"),
    }
    regional, two_tier = (
        _flag_patterns(spark, expected, "latitude double, longitude double", rules)
        for rules in (flags.REGIONAL_COORDINATE_FLAGS, flags.TWO_TIER_COORDINATE_FLAGS)
    )
    assert {point: (regional[point], two_tier[point]) for point in expected} == expected


def test_flags_treat_missing_column_as_null(spark):
    patterns = _flag_patterns(spark, [(0,)], "close_price double", flags.REGIONAL_FLAGS)
    assert patterns == {(0,): "100000001000"}


def test_monthly_join_keeps_all_rows_and_does_not_fill_missing_rates(spark):
    weeks = [
        (datetime(2024, 1, 4), 6.0),
        (datetime(2024, 1, 11), 7.0),
        (datetime(2024, 2, 1), NAN),
    ]
    monthly_df = monthly_average(
        literal_table(spark, weeks, "at timestamp_ntz, r double"), "at", "r"
    )
    days = [(datetime(2024, 1, 31, 23),), (datetime(2024, 2, 1),), (None,)]
    joined_df = join_monthly(
        literal_table(spark, days, "at timestamp_ntz"), "at", monthly_df
    )
    assert joined_df.columns == ["at", "year_month", "n_observations", "r"]
    assert rows(joined_df, "year_month", "r") == [
        (None, None),
        ("2024-01", 6.5),
        ("2024-02", None),
    ]
    assert rows(join_coverage(joined_df, "r")) == [
        (3, 2, 200 / 3, "2024-01", "2024-02")
    ]


def test_as_of_join_uses_latest_observation_within_max_age(spark):
    series_df = literal_table(
        spark, [(date(2024, 1, 2), 1), (date(2024, 1, 4), 2)], "on date, r int"
    )
    days_df = literal_table(
        spark, [(date(2024, 1, day),) for day in range(1, 9)], "day date"
    )
    joined_df = join_as_of(days_df, "day", series_df, "on", max_age_days=3)
    assert [r for *_, r in rows(joined_df)] == [None, 1, 1, 2, 2, 2, 2, None]


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_lookup_is_a_left_join_with_or_without_broadcast(
    spark, settings, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(joins, "HOT_KEYS", 10)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = [2] * 40 + [3] * 30 + [None] * 20 + list(range(30))
    entries = {None: "none", **{key: f"entry {key}" for key in range(0, 50, 2)}}
    lookup_table = materialize_sized(
        literal_table(spark, entries.items(), "key int, entry string")
    )
    joined_df = joins.lookup(
        literal_table(spark, enumerate(keys), "n int, key int"), lookup_table, ["key"]
    )
    assert rows(joined_df) == [(n, key, entries.get(key)) for n, key in enumerate(keys)]
    assert ("SortMergeJoin" in executed_plan(joined_df)) == (broadcast_limit == 0)
