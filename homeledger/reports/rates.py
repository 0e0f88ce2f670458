"""Mortgage rate reports: join coverage and market sensitivity to rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    expr,
    isnull,
    to_date,
    when,
)

from homeledger.datasets import COUNTY_COLUMN, MONTH_COLUMN, RATE_COLUMN, SOLD, Dataset
from homeledger.functions.dates import month_start
from homeledger.functions.parsing import parse_timestamp
from homeledger.functions.statistics import pearson_correlation
from homeledger.operators.comparisons import comparison_pct
from homeledger.operators.enrichment import (
    join_as_of,
    join_coverage,
    join_monthly,
    monthly_average,
    unmatched_rows,
)
from homeledger.operators.joins import join_null_safe
from homeledger.operators.quantiles import group_median, group_medians
from homeledger.operators.ranking import first_rows, last_rows
from homeledger.operators.selection import (
    drop_incomplete,
    union_datasets,
    with_labels,
    select_columns,
)
from homeledger.sources.rates import read_monthly_rates, read_weekly_rates
from homeledger.sources.tables import read_residential, read_typed

LOAN_MONTHS = 360
MAX_RATE_AGE_DAYS = 14
MIN_MONTHS_TO_CORRELATE = 3


def monthly_mortgage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rate per calendar month, flagging the latest five months."""
    monthly_rates = monthly_average(
        read_weekly_rates(spark, data_dir), "rate_date", RATE_COLUMN
    )
    latest_months = last_rows(monthly_rates, [MONTH_COLUMN], 5).selectExpr(
        MONTH_COLUMN, "true AS in_last_five"
    )
    return monthly_rates.join(broadcast(latest_months), MONTH_COLUMN, "left").fillna(
        False, ["in_last_five"]
    )


def rate_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's month range and count of residential rows with no matching rate."""
    rates = read_monthly_rates(spark, data_dir)

    def compute_coverage(dataset: Dataset) -> DataFrame:
        dates = read_typed(spark, data_dir, dataset).select(dataset.month_date)
        return join_coverage(
            join_monthly(dates, dataset.month_date, rates), RATE_COLUMN
        )

    return union_datasets(compute_coverage)


def unmatched_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residential rows with no matching rate, with the reason for each."""
    rates = read_monthly_rates(spark, data_dir)
    records = union_datasets(
        lambda dataset: read_residential(spark, data_dir, dataset).selectExpr(
            "listing_key", f"CAST({dataset.month_date} AS STRING) AS date_text"
        )
    ).withColumn("month_date", parse_timestamp("date_text"))
    first_month, last_month = (
        rates.agg(agg_fn(MONTH_COLUMN)).scalar() for agg_fn in (F.min, F.max)
    )
    reason = (
        when(isnull("date_text"), "missing_date")
        .when(isnull(MONTH_COLUMN), "invalid_date")
        .when(col(MONTH_COLUMN).between(first_month, last_month), "gap_in_series")
        .otherwise("outside_series")
    )
    unmatched = unmatched_rows(join_monthly(records, "month_date", rates), RATE_COLUMN)
    return unmatched.select(
        "dataset", "listing_key", "date_text", MONTH_COLUMN, reason.alias("reason")
    )


def enriched_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each table's earliest and latest ``n`` rows with rates, skipping missing columns."""
    sort_columns = ["month_date", "listing_key", "price"]

    def get_head_and_tail(dataset: Dataset) -> DataFrame:
        rename_map = {dataset.month_date: "month_date", dataset.price: "price"}
        df = read_typed(spark, data_dir, dataset).withColumnsRenamed(rename_map)
        df = select_columns(df, sort_columns, missing_ok=True).filter(
            "month_date IS NOT NULL"
        )
        head = with_labels(first_rows(df, df.columns, n), edge="first")
        return head.unionByName(with_labels(last_rows(df, df.columns, n), edge="last"))

    preview = union_datasets(get_head_and_tail)
    sort_order = [
        asc_nulls_last(name) for name in sort_columns if name in preview.columns
    ]
    row_number = F.row_number().over(
        Window.partitionBy("dataset", "edge").orderBy(*sort_order)
    )
    enriched = join_monthly(
        preview.withColumn("place", row_number),
        "month_date",
        read_monthly_rates(spark, data_dir),
    )
    output_columns = [
        "dataset",
        "edge",
        "place",
        "listing_key",
        "month_date",
        MONTH_COLUMN,
        "price",
        RATE_COLUMN,
    ]
    return select_columns(enriched, output_columns, missing_ok=True)


def rate_band_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price, days on market and above-list share per quarter-point rate band.

    Sales with no matching rate fall in the null band.
    """
    sales = join_monthly(
        read_typed(spark, data_dir, SOLD),
        "close_date",
        read_monthly_rates(spark, data_dir),
    ).withColumn("band_low", expr(f"floor({RATE_COLUMN} * 4) / 4"))
    median_columns = {
        "median_close_price": "close_price",
        "median_days_on_market": "days_on_market",
    }
    band_stats = sales.groupBy("band_low").agg(
        expr(f"count(DISTINCT {MONTH_COLUMN}) AS n_months"),
        comparison_pct("above", "close_price", "list_price").alias("above_list_pct"),
    )
    return join_null_safe(
        band_stats, group_medians(sales, ["band_low"], median_columns), ["band_low"]
    ).selectExpr(
        "band_low", "n_rows AS n_sales", "n_months", *median_columns, "above_list_pct"
    )


def rate_sensitivity_by_county(
    spark: SparkSession, data_dir: str, max_lag: int = 3
) -> DataFrame:
    """Correlate each county's monthly sales count and median price with the lagged rate.

    Lags range from 0 to ``max_lag`` months.
    """
    sales = drop_incomplete(
        read_typed(spark, data_dir, SOLD), [COUNTY_COLUMN, "close_date", "close_price"]
    ).withColumn("month", month_start("close_date"))
    lagged = (
        group_median(sales, [COUNTY_COLUMN, "month"], "close_price")
        .withColumn("lag_months", expr(f"explode(sequence(0, {max_lag}))"))
        .withColumn("rate_month", expr("add_months(month, -lag_months)"))
    )
    has_min_months = count(RATE_COLUMN) >= MIN_MONTHS_TO_CORRELATE
    return (
        join_monthly(lagged, "rate_month", read_monthly_rates(spark, data_dir))
        .groupBy(COUNTY_COLUMN, "lag_months")
        .agg(
            count(RATE_COLUMN).alias("n_months"),
            when(has_min_months, pearson_correlation(RATE_COLUMN, "n_rows")).alias(
                "sales_correlation"
            ),
            when(has_min_months, pearson_correlation(RATE_COLUMN, "median")).alias(
                "price_correlation"
            ),
        )
    )


def mortgage_payment_at_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly rate as of each sale's contract date and the implied monthly payment."""
    daily_rates = (
        read_weekly_rates(spark, data_dir)
        .groupBy(to_date("rate_date").alias("rate_day"))
        .agg(avg(RATE_COLUMN).alias("weekly_rate"))
    )
    sales = read_typed(spark, data_dir, SOLD).selectExpr(
        "listing_key", "close_price", "to_date(purchase_contract_date) AS contract_day"
    )
    monthly_interest = "(weekly_rate / 1200)"
    payment_factor = f"try_divide({monthly_interest}, -expm1(-{LOAN_MONTHS} * log1p({monthly_interest})))"
    return join_as_of(
        sales, "contract_day", daily_rates, "rate_day", MAX_RATE_AGE_DAYS
    ).withColumn(
        "monthly_payment",
        expr(
            f"IF(close_price > 0 AND weekly_rate > 0, close_price * {payment_factor}, NULL)"
        ),
    )
