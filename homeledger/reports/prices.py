"""Price reports by location and over time. All medians are exact."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr

from homeledger.datasets import COUNTY_COLUMN, MONTH_COLUMN, SOLD
from homeledger.functions.dates import month_from_index, month_label, month_index
from homeledger.functions.text import postal_area
from homeledger.operators.comparisons import comparison_shares, classify_comparison
from homeledger.operators.flags import add_flags, any_flag_sql
from homeledger.operators.joins import lookup
from homeledger.operators.quantiles import (
    QUARTILES,
    frequency_table,
    group_median,
    group_medians,
    quantiles,
    with_iqr_bounds,
)
from homeledger.operators.ranking import top_per_group
from homeledger.operators.selection import drop_incomplete, union_datasets
from homeledger.sources.tables import read_residential, read_typed
from homeledger.workspace import materialize, materialize_sized


def split_sales_by_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sale that has both prices as closing above, below or at its list price."""
    price_columns = ["close_price", "list_price"]
    sales = drop_incomplete(read_residential(spark, data_dir, SOLD), price_columns)
    return sales.select(
        "listing_key",
        COUNTY_COLUMN,
        *price_columns,
        classify_comparison(*price_columns).alias("side"),
    )


def price_comparison_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares above, below and at list price (sales) or original price (listings)."""
    return union_datasets(
        lambda dataset: comparison_shares(
            read_residential(spark, data_dir, dataset),
            dataset.price,
            dataset.earlier_price,
        )
    )


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_datasets(
        lambda d: read_residential(spark, data_dir, d).selectExpr(
            COUNTY_COLUMN, f"{d.price} AS price"
        )
    )


def central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall median and mean close price (``sold``) and list price (``listing``)."""
    return group_median(_read_prices(spark, data_dir), ["dataset"], "price").selectExpr(
        "dataset",
        "n_values AS n_prices",
        "median AS median_price",
        "mean AS mean_price",
    )


def county_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's median close price (``sold``) and median list price (``listing``)."""
    prices = _read_prices(spark, data_dir)
    return group_median(
        drop_incomplete(prices, [COUNTY_COLUMN]), ["dataset", COUNTY_COLUMN], "price"
    ).selectExpr(
        "dataset",
        COUNTY_COLUMN,
        "n_rows",
        "n_values AS n_prices",
        "median AS median_price",
    )


def top_counties_by_median(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` counties by median price per dataset, with no minimum row count."""
    sort_order = [desc_nulls_last("median_price"), COUNTY_COLUMN]
    medians = county_median_prices(spark, data_dir)
    top_counties = top_per_group(medians, ["dataset"], sort_order, k, "price_rank")
    return top_counties.select("dataset", "price_rank", COUNTY_COLUMN, "median_price")


def county_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and rolling three-month median prices per county, with MoM and YoY change."""
    sales = (
        drop_incomplete(
            read_typed(spark, data_dir, SOLD), [COUNTY_COLUMN, "close_date"]
        )
        .filter("close_price > 0")
        .withColumn("month", month_index("close_date"))
    )
    # Each price contributes to its own month and to three trailing three-month windows.
    spans_sql = (
        "stack(4, 1, month, 3, month, 3, month + 1, 3, month + 2) AS (span, month)"
    )
    price_counts = frequency_table(sales, [COUNTY_COLUMN, "month"], "close_price")
    medians = (
        quantiles(
            price_counts.selectExpr(COUNTY_COLUMN, spans_sql, "value", "n"),
            [COUNTY_COLUMN, "span", "month"],
        )
        .groupBy(COUNTY_COLUMN, "month")
        .agg(
            expr("max(IF(span = 1, n_values, NULL)) AS n_sales"),
            expr("max(IF(span = 1, median, NULL)) AS median_price"),
            expr("max(IF(span = 3, median, NULL)) AS median_3m"),
        )
        .filter("n_sales IS NOT NULL")
    )

    def pct_change(lag_months: int) -> Column:
        lag_window = (
            Window.partitionBy(COUNTY_COLUMN)
            .orderBy("month")
            .rangeBetween(-lag_months, -lag_months)
        )
        return 100 * (col("median_price") / F.max("median_price").over(lag_window) - 1)

    return (
        medians.withColumns({"mom_pct": pct_change(1), "yoy_pct": pct_change(12)})
        .withColumn("month", month_from_index("month"))
        .withColumn("month", month_label("month"))
        .withColumnRenamed("month", MONTH_COLUMN)
    )


def price_per_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up median price and price per square foot by postal code, city, county and overall."""
    geo_keys = ["geo_level", COUNTY_COLUMN, "city", "postal_code"]
    levels_sql = f"""stack(4,
        'all',    NULL,     NULL, NULL,
        'county', {COUNTY_COLUMN}, NULL, NULL,
        'city',   {COUNTY_COLUMN}, city, NULL,
        'postal', {COUNTY_COLUMN}, city, postal_code) AS ({", ".join(geo_keys)})"""
    sales = (
        read_typed(spark, data_dir, SOLD)
        .filter("close_price > 0 AND living_area > 0")
        .withColumn("postal_code", postal_area())
        .selectExpr(
            levels_sql, "close_price", "close_price / living_area AS price_per_sqft"
        )
    )
    median_columns = {
        "median_price": "close_price",
        "median_price_per_sqft": "price_per_sqft",
    }
    return group_medians(sales, geo_keys, median_columns).withColumnRenamed(
        "n_rows", "n_sales"
    )


def local_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced outside the IQR bounds of their county and property subtype.

    ``global_outlier`` indicates whether the sale is also outside the market-wide bounds.
    """
    group_keys = [COUNTY_COLUMN, "property_sub_type"]
    sales = drop_incomplete(read_residential(spark, data_dir, SOLD), ["close_price"])
    sales = sales.select("listing_key", *group_keys, "close_price")
    keyed_sales = drop_incomplete(sales, group_keys)
    local_bounds = materialize_sized(
        _iqr_bounds(frequency_table(keyed_sales, group_keys, "close_price"), group_keys)
    )
    return (
        lookup(keyed_sales, local_bounds, group_keys)
        .filter("close_price < lower_bound OR close_price > upper_bound")
        .withColumn(
            "market", _global_iqr_bounds(frequency_table(sales, [], "close_price"))
        )
        .withColumn(
            "global_outlier",
            expr(
                "close_price < market.lower_bound OR close_price > market.upper_bound"
            ),
        )
        .drop("market")
    )


def cleaning_effect_on_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's prices across all sales, unflagged sales and unflagged inliers."""
    sales = drop_incomplete(
        read_typed(spark, data_dir, SOLD), [COUNTY_COLUMN, "close_price"]
    )
    sales = add_flags(sales).withColumn("is_unflagged", expr(f"NOT {any_flag_sql()}"))
    price_counts = materialize(
        frequency_table(sales, [COUNTY_COLUMN, "is_unflagged"], "close_price")
    )
    # Set excluded prices to null instead of filtering them, so an empty stage still yields a row.
    is_inlier = (
        "is_unflagged AND value >= market.lower_bound AND value <= market.upper_bound"
    )
    stages_sql = f"""stack(3,
        'all', value,
        'unflagged', IF(is_unflagged, value, NULL),
        'inliers', IF({is_inlier}, value, NULL)) AS (stage, value)"""
    with_bounds = price_counts.withColumn(
        "market", _global_iqr_bounds(price_counts.filter("is_unflagged"))
    )
    return quantiles(
        with_bounds.selectExpr(COUNTY_COLUMN, stages_sql, "n"), [COUNTY_COLUMN, "stage"]
    ).selectExpr(
        COUNTY_COLUMN,
        "stage",
        "n_values AS n_rows",
        "median AS median_price",
        "mean AS mean_price",
    )


def _iqr_bounds(price_counts: DataFrame, keys: list[str]) -> DataFrame:
    bounds = with_iqr_bounds(quantiles(price_counts, keys, QUARTILES))
    return bounds.select(*keys, "lower_bound", "upper_bound")


def _global_iqr_bounds(price_counts: DataFrame) -> Column:
    """Return the IQR bounds of an entire frequency table as a scalar subquery."""
    return _iqr_bounds(price_counts, []).selectExpr("struct(*)").scalar()
