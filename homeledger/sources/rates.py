"""Readers for the weekly 30-year fixed mortgage rate."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.datasets import RATE_COLUMN
from homeledger.operators.coercion import coerce_numeric, coerce_timestamps
from homeledger.operators.enrichment import monthly_average
from homeledger.operators.selection import drop_incomplete, rename_positional
from homeledger.sources.filesystem import escape_glob
from homeledger.sources.tables import read_table
from homeledger.workspace import materialize


def parse_rate_series(raw_df: DataFrame) -> DataFrame:
    """Parse ``rate_date, rate_30yr_fixed``, dropping rows without a valid date and rate.

    The two columns are matched by position because their names vary between downloads.
    """
    rates_df = rename_positional(raw_df, ["rate_date", RATE_COLUMN])
    rates_df = coerce_numeric(coerce_timestamps(rates_df, ["rate_date"]), [RATE_COLUMN])
    return drop_incomplete(rates_df, rates_df.columns)


def read_rate_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the rate series from a downloaded CSV file with a header and exactly two columns.

    Rows with extra fields, such as those caused by a decimal comma, are dropped.
    """
    reader = spark.read.options(
        header=True, escape='"', multiLine=True, mode="DROPMALFORMED"
    )
    return parse_rate_series(reader.csv(escape_glob(path)))


def read_weekly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rate series from the ``weekly_rates`` table."""
    return parse_rate_series(read_table(spark, data_dir, "weekly_rates"))


def monthly_rates(weekly_df: DataFrame) -> DataFrame:
    """Average :func:`parse_rate_series` output by month, as ``year_month, rate_30yr_fixed``."""
    return monthly_average(weekly_df, "rate_date", RATE_COLUMN).drop("n_observations")


def stored_monthly_rates(spark: SparkSession, rate_file: str) -> DataFrame:
    """Materialize the :func:`monthly_rates` of ``rate_file`` so every step sees the same data."""
    return materialize(monthly_rates(read_rate_series(spark, rate_file)))


def read_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`monthly_rates` from the ``weekly_rates`` table."""
    return monthly_rates(read_weekly_rates(spark, data_dir))
