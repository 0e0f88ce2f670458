"""Models of how prices vary over time and with property features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from homeledger.datasets import (
    COUNTY_COLUMN,
    FIRST_MONTH,
    LAST_MONTH,
    MONTH_COLUMN,
    RATE_COLUMN,
    SOLD,
)
from homeledger.functions.dates import month_label
from homeledger.functions.text import postal_area
from homeledger.operators.enrichment import join_monthly
from homeledger.operators.least_squares import grouped_regression, fit_period_effects
from homeledger.operators.selection import drop_incomplete
from homeledger.sources.rates import read_monthly_rates
from homeledger.sources.tables import read_typed


def mix_adjusted_price_index(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute a monthly index of price per square foot, with the earliest month as 100.

    Months are compared within postal codes, so more sales in expensive areas do not raise it.
    """
    sales = (
        read_typed(spark, data_dir, SOLD)
        .filter("postal_code IS NOT NULL AND close_price > 0 AND living_area > 0")
        .select(
            postal_area().alias("postal_area"),
            month_label("close_date").alias(MONTH_COLUMN),
            expr("ln(close_price) - ln(living_area) AS log_price_per_sqft"),
        )
        .filter(
            col(MONTH_COLUMN).between(f"{first_month:%Y-%m}", f"{last_month:%Y-%m}")
        )
    )
    return fit_period_effects(
        sales, "postal_area", MONTH_COLUMN, "log_price_per_sqft"
    ).selectExpr(MONTH_COLUMN, "n_rows AS n_sales", "100 * exp(effect) AS price_index")


def county_price_regressions(
    spark: SparkSession, data_dir: str, min_rows: int = 10
) -> DataFrame:
    """Regress log price on log living area, bathrooms, year built and rate for each county."""
    sales = join_monthly(
        read_typed(spark, data_dir, SOLD),
        "close_date",
        read_monthly_rates(spark, data_dir),
    ).filter("close_price > 0 AND living_area > 0")
    sales = drop_incomplete(
        sales, [COUNTY_COLUMN, "bathrooms_total_integer", "year_built", RATE_COLUMN]
    )
    predictors = {
        "b_log_area": "ln(living_area)",
        "b_bathrooms": "bathrooms_total_integer",
        "b_year_built": "year_built",
        "b_rate": RATE_COLUMN,
    }
    fits = grouped_regression(sales, [COUNTY_COLUMN], "ln(close_price)", predictors)
    return fits.filter(f"n_rows >= {min_rows}")
