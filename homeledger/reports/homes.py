"""Property-level reports: repeat sales, comparable sales and entity resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag, to_date

from homeledger.datasets import COORDINATE_COLUMNS, SOLD
from homeledger.functions.geo import REGION_BOUNDS
from homeledger.functions.text import normalize_name, postal_area
from homeledger.operators.components import group_by_shared_attributes
from homeledger.operators.neighbours import PriorNeighbourSearch
from homeledger.operators.selection import drop_incomplete, union_datasets
from homeledger.sources.tables import read_typed

_PROPERTY_KEYS = ["postal_code", "address"]


def _with_property_keys(df: DataFrame) -> DataFrame:
    """Add the normalized ``postal_code`` and ``address`` columns that identify a property."""
    return df.withColumns(
        {"postal_code": postal_area(), "address": normalize_name("unparsed_address")}
    )


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resale of a property with its holding period and price change.

    Sales are deduplicated to one per property and day, keeping the highest price. This also caps
    the window partition of a placeholder address, which many rows may share, at one row per day.
    """
    sales = _with_property_keys(read_typed(spark, data_dir, SOLD)).filter(
        "close_price > 0"
    )
    property_window = Window.partitionBy(*_PROPERTY_KEYS).orderBy("close_day")
    return (
        drop_incomplete(sales, [*_PROPERTY_KEYS, "close_date"])
        .groupBy(*_PROPERTY_KEYS, to_date("close_date").alias("close_day"))
        .agg(expr("max(close_price) AS close_price"))
        .withColumns(
            {
                "previous_day": lag("close_day").over(property_window),
                "previous_price": lag("close_price").over(property_window),
            }
        )
        .filter("previous_day IS NOT NULL")
        .selectExpr(
            "*",
            "datediff(close_day, previous_day) AS days_held",
            "100 * (close_price / previous_price - 1) AS change_pct",
        )
    )


def nearby_comparable_sales(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    radius_m: int = 3000,
    window_days: int = 180,
) -> DataFrame:
    """Find each sale's ``k`` nearest prior sales within ``radius_m`` and ``window_days``."""
    latest_sale_sql = """max(struct(
        extract_month, unix_date(to_date(close_date)) AS day, close_price, latitude, longitude))"""
    sales = (
        drop_incomplete(
            read_typed(spark, data_dir, SOLD), ["listing_key", "close_date"]
        )
        .filter(f"close_price > 0 AND {REGION_BOUNDS.contains()}")
        .groupBy("listing_key")
        .agg(expr(f"{latest_sale_sql} AS sale"))
        .select("listing_key", "sale.*")
        .selectExpr(
            "listing_key AS id", *COORDINATE_COLUMNS, "day", "close_price AS payload"
        )
    )
    return (
        PriorNeighbourSearch(REGION_BOUNDS, k, radius_m, window_days)
        .run(sales)
        .selectExpr(
            "id AS listing_key",
            "rank AS comp_rank",
            "neighbour_id AS comp_key",
            "distance_m",
            "neighbour_payload AS comp_price",
        )
    )


def property_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listing keys into properties, linked transitively by shared address or coordinates."""
    records = union_datasets(
        lambda dataset: _with_property_keys(
            read_typed(spark, data_dir, dataset)
        ).select("listing_key", *_PROPERTY_KEYS, *COORDINATE_COLUMNS)
    )
    # Prefix the postal code's length so "123" + "45 Oak St" and "1234" + "5 Oak St" don't collide.
    address_key = "concat(length(postal_code), postal_code, address)"
    coordinate_key = (
        f"IF({REGION_BOUNDS.contains()}, concat('@', latitude, ',', longitude), NULL)"
    )
    edges = records.filter("listing_key IS NOT NULL").selectExpr(
        "listing_key AS item",
        f"explode(array({address_key}, {coordinate_key})) AS attribute",
    )
    return group_by_shared_attributes(edges).toDF(
        "listing_key", "property_id", "group_size"
    )
