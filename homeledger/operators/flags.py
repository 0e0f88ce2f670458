"""Data quality flags for known kinds of invalid value. Flagged rows are never dropped.

Flags require typed columns; see :func:`homeledger.operators.coercion.coerce_known_columns`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from homeledger.datasets import COORDINATE_COLUMNS, DATE_COLUMNS, MEASURE_COLUMNS
from homeledger.functions.geo import GLOBAL_BOUNDS, REGION_BOUNDS, STATE_BOUNDS


class Flag(NamedTuple):
    """A named row-level SQL predicate."""

    name: str
    family: str
    condition: str


NUMERIC_FLAGS = (
    Flag("invalid_closeprice_flag", "numeric", "close_price <= 0"),
    Flag("invalid_livingarea_flag", "numeric", "living_area <= 0"),
    Flag("invalid_dom_flag", "numeric", "days_on_market < 0"),
    Flag("invalid_bedrooms_flag", "numeric", "bedrooms_total < 0"),
    Flag("invalid_bathrooms_flag", "numeric", "bathrooms_total_integer < 0"),
)
DATE_FLAGS = (
    Flag("listing_after_close_flag", "date", "listing_contract_date > close_date"),
    Flag("purchase_after_close_flag", "date", "purchase_contract_date > close_date"),
    Flag(
        "negative_timeline_flag",
        "date",
        "purchase_contract_date < listing_contract_date",
    ),
)
_COMMON_COORDINATE_FLAGS = (
    Flag("missing_coord_flag", "geographic", "latitude IS NULL OR longitude IS NULL"),
    Flag("zero_coord_flag", "geographic", "latitude = 0 OR longitude = 0"),
    Flag("positive_longitude_flag", "geographic", "longitude > 0"),
)

# Coordinates are validated against either a loose regional bounding box or state and global bounds.
REGIONAL_COORDINATE_FLAGS = (
    *_COMMON_COORDINATE_FLAGS,
    Flag("implausible_coord_flag", "geographic", f"NOT {REGION_BOUNDS.contains()}"),
)
TWO_TIER_COORDINATE_FLAGS = (
    *_COMMON_COORDINATE_FLAGS,
    Flag("out_of_state_flag", "geographic", f"NOT {STATE_BOUNDS.contains()}"),
    Flag("implausible_coord_flag", "geographic", f"NOT {GLOBAL_BOUNDS.contains()}"),
)

REGIONAL_FLAGS = (*NUMERIC_FLAGS, *DATE_FLAGS, *REGIONAL_COORDINATE_FLAGS)
TWO_TIER_FLAGS = (*NUMERIC_FLAGS, *DATE_FLAGS, *TWO_TIER_COORDINATE_FLAGS)
RULE_SETS = {"regional": REGIONAL_FLAGS, "two_tier": TWO_TIER_FLAGS}
FLAG_NAMES = tuple(flag.name for flag in REGIONAL_FLAGS)


def add_flags(df: DataFrame, flags: Sequence[Flag] = REGIONAL_FLAGS) -> DataFrame:
    """Append one boolean column per flag.

    Conditions that evaluate to null become false, so flags are never null. Columns missing from
    ``df`` are treated as null.
    """
    missing_cols = [
        name
        for name in (*MEASURE_COLUMNS, *DATE_COLUMNS, *COORDINATE_COLUMNS)
        if name not in df.columns
    ]
    return (
        df.selectExpr("*", *(f"NULL AS {name}" for name in missing_cols))
        .withColumns(
            {flag.name: expr(f"coalesce({flag.condition}, false)") for flag in flags}
        )
        .drop(*missing_cols)
    )


def any_flag_sql(flags: Sequence[Flag] = REGIONAL_FLAGS) -> str:
    """Return a SQL predicate for rows with any of ``flags`` set. Use after :func:`add_flags`."""
    return "(" + " OR ".join(flag.name for flag in flags) + ")"


def active_flag_names(flags: Sequence[Flag] = REGIONAL_FLAGS) -> Column:
    """Return an array of the flag names set on each row, in order. Use after :func:`add_flags`."""
    arrays_sql = ", ".join(
        f"IF({flag.name}, array('{flag.name}'), array())" for flag in flags
    )
    return expr(f"concat({arrays_sql})")


def flag_counts(df: DataFrame, rule_sets: dict[str, Sequence[Flag]]) -> DataFrame:
    """Return ``rule_set, flag, family, n_flagged`` for each flag of each rule set, in one scan."""
    counts_sql = ", ".join(
        f"struct('{rule_set}' AS rule_set, '{flag.name}' AS flag, '{flag.family}' AS family,"
        f" count_if({flag.condition}) AS n_flagged)"
        for rule_set, flags in rule_sets.items()
        for flag in flags
    )
    return df.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
        "inline_outer(counts)"
    )


def misordered_date_counts() -> list[Column]:
    """Return aggregates that count violations of each of the three date ordering rules."""
    aliases = (
        "close_before_listing",
        "close_before_purchase",
        "purchase_before_listing",
    )
    return [
        expr(f"count_if({flag.condition}) AS {alias}")
        for alias, flag in zip(aliases, DATE_FLAGS)
    ]
