"""Stage 3: enrich each row with the average mortgage rate for its month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homeledger.datasets import LISTING, MONTH_COLUMN, RATE_COLUMN, SOLD, Dataset
from homeledger.errors import check_row_count
from homeledger.operators.coercion import coerce_timestamps, nan_to_null
from homeledger.operators.enrichment import (
    coverage_aggregates,
    join_coverage,
    join_monthly,
    unmatched_rows,
)
from homeledger.operators.selection import require_columns, select_columns
from homeledger.plans.output import Output
from homeledger.sources.rates import read_monthly_rates
from homeledger.sources.sinks import observe_metrics, write_csv
from homeledger.sources.tables import read_residential
from homeledger.workspace import run_concurrently


def with_rates(df: DataFrame, rates_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the month date column and add ``year_month`` and the matching ``rate_30yr_fixed``."""
    require_columns(df, [dataset.month_date], dataset.name)
    parsed_df = coerce_timestamps(
        nan_to_null(df), [dataset.month_date], dataset.date_layouts
    )
    return join_monthly(parsed_df, dataset.month_date, rates_df)


def report_coverage(enriched: DataFrame, dataset: Dataset, output: Output) -> None:
    """Report the month range and the rows without a rate. Unmatched rows never fail the job."""
    coverage_df = join_coverage(enriched, RATE_COLUMN)
    run_concurrently(
        output.spark,
        partial(_report_unmatched, enriched, dataset, output),
        lambda: output.report_figures("rate_coverage", coverage_df.first().asDict()),
    )


def _report_unmatched(enriched: DataFrame, dataset: Dataset, output: Output) -> None:
    report_cols = ["listing_key", dataset.month_date, MONTH_COLUMN]
    unmatched_df = select_columns(
        unmatched_rows(enriched, RATE_COLUMN), report_cols, missing_ok=True
    )
    output.report_table("unmatched_rows", unmatched_df)


def enrich(
    df: DataFrame, rates_df: DataFrame, dataset: Dataset, output: Output
) -> DataFrame:
    """Join monthly rates to ``df``, export it as ``enriched`` and check the row count is unchanged.

    Counts are observed during the write. Only the unmatched rows report needs an extra scan, which
    reads just a few columns.
    """
    enriched = with_rates(df, rates_df, dataset)
    input_df, input_metrics = observe_metrics(df)
    output_df, output_metrics = observe_metrics(
        with_rates(input_df, rates_df, dataset), *coverage_aggregates(RATE_COLUMN)
    )
    run_concurrently(
        output.spark,
        partial(write_csv, output_df, output.path("enriched")),
        partial(_report_unmatched, enriched, dataset, output),
    )
    check_row_count(
        f"enriching {dataset.name}",
        input_metrics.get["n_rows"],
        output_metrics.get["n_rows"],
    )
    output.report_figures("rate_coverage", output_metrics.get)
    return enriched


def _enrich_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, dataset: Dataset
) -> DataFrame:
    df = read_residential(spark, data_dir, dataset)
    rates_df = read_monthly_rates(spark, data_dir)
    return enrich(df, rates_df, dataset, Output.at(spark, output_dir)).select(
        "listing_key",
        "extract_month",
        dataset.month_date,
        MONTH_COLUMN,
        dataset.price,
        RATE_COLUMN,
    )


def enrich_sold_with_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export residential sales with their closing month's rate and return the main columns."""
    return _enrich_table(spark, data_dir, output_dir, SOLD)


def enrich_listing_with_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export residential listings with their listing month's rate and return the main columns."""
    return _enrich_table(spark, data_dir, output_dir, LISTING)
