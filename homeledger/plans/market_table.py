"""Build the monthly market table that dashboards read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from homeledger.datasets import (
    COUNTY_COLUMN,
    LISTING,
    MONTH_COLUMN,
    RATE_COLUMN,
    SOLD,
    Dataset,
)
from homeledger.functions.dates import month_start
from homeledger.operators.comparisons import comparison_pct
from homeledger.operators.enrichment import join_monthly
from homeledger.operators.quantiles import group_medians
from homeledger.operators.selection import drop_incomplete
from homeledger.plans.output import Output
from homeledger.sources.rates import read_monthly_rates
from homeledger.sources.tables import read_typed


def build_market_table(
    sales: DataFrame, listings: DataFrame, monthly_rates: DataFrame
) -> DataFrame:
    """Aggregate typed sales and listings by county and month, and join the mortgage rate.

    The metrics cover new listings, sales count and volume, prices and days on market.
    """
    keys = [COUNTY_COLUMN, "month"]
    median_columns = {
        "median_close_price": "close_price",
        "median_days_on_market": "days_on_market",
    }
    sales = _with_month(sales, SOLD)
    sales_metrics = sales.groupBy(*keys).agg(
        expr("sum(close_price) AS sales_volume"),
        comparison_pct("above", "close_price", "list_price").alias("above_list_pct"),
    )
    listing_counts = (
        _with_month(listings, LISTING)
        .groupBy(*keys)
        .agg(expr("count(*) AS n_listings"))
    )
    joined = sales_metrics.join(group_medians(sales, keys, median_columns), keys).join(
        listing_counts, keys, "full"
    )
    return join_monthly(joined, "month", monthly_rates).selectExpr(
        COUNTY_COLUMN,
        MONTH_COLUMN,
        "coalesce(n_listings, 0) AS n_listings",
        "coalesce(n_rows, 0) AS n_sales",
        "sales_volume",
        *median_columns,
        "above_list_pct",
        RATE_COLUMN,
    )


def _with_month(df: DataFrame, dataset: Dataset) -> DataFrame:
    complete_df = drop_incomplete(df, [COUNTY_COLUMN, dataset.month_date])
    return complete_df.withColumn("month", month_start(dataset.month_date))


def county_month_market_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`build_market_table` on residential rows, then write and return ``county_months``."""
    table = build_market_table(
        read_typed(spark, data_dir, SOLD),
        read_typed(spark, data_dir, LISTING),
        read_monthly_rates(spark, data_dir),
    )
    return Output.at(spark, output_dir).store("county_months", table).table
