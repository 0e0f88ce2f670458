"""Build mergeable KLL sketches of close prices to estimate the median for any period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from homeledger.datasets import COUNTY_COLUMN, SOLD
from homeledger.functions.dates import month_start
from homeledger.operators.selection import drop_incomplete
from homeledger.plans.output import Output
from homeledger.sources.tables import read_typed

# A KLL sketch of this size takes at most about 20 kB and has a rank error below 0.4%.
SKETCH_SIZE = 800


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Sketch the close prices of typed sales, returning ``county_or_parish, month, n_sales, sketch``."""
    return (
        drop_incomplete(sales, [COUNTY_COLUMN, "close_date", "close_price"])
        .groupBy(COUNTY_COLUMN, month_start("close_date").alias("month"))
        .agg(
            expr("count(*) AS n_sales"),
            expr(f"kll_sketch_agg_double(close_price, {SKETCH_SIZE}) AS sketch"),
        )
    )


def roll_up_medians(sketches: DataFrame) -> DataFrame:
    """Estimate quarterly, yearly and all-time medians, per county and overall (null county)."""
    year_sql = "format_string('%04d', year(month))"
    periods_sql = f"array({year_sql} || '-Q' || quarter(month), {year_sql}, 'all')"
    return (
        sketches.withColumn("period_label", expr(f"explode({periods_sql})"))
        .groupingSets(
            [[COUNTY_COLUMN, "period_label"], ["period_label"]],
            COUNTY_COLUMN,
            "period_label",
        )
        .agg(
            expr("sum(n_sales) AS n_sales"),
            expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE}) AS sketch"),
        )
        .withColumn(
            "median_estimate", expr("kll_sketch_get_quantile_double(sketch, 0.5D)")
        )
        .drop("sketch")
    )


def approx_median_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``sketches`` for residential sales and roll up medians without rescanning the sales."""
    sketches = build_monthly_sketches(read_typed(spark, data_dir, SOLD))
    return roll_up_medians(
        Output.at(spark, output_dir).store("sketches", sketches).table
    )
