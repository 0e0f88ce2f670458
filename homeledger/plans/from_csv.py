"""Standalone jobs for downstream stages. Each reads a CSV file or export and writes an export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from homeledger.datasets import Dataset
from homeledger.operators.cleaning import clean
from homeledger.operators.flags import REGIONAL_FLAGS, Flag
from homeledger.plans.clean import save_cleaned
from homeledger.plans.enrich import enrich
from homeledger.plans.output import Output
from homeledger.plans.profile import profile_market
from homeledger.sources.extracts import read_csv
from homeledger.sources.rates import stored_monthly_rates
from homeledger.sources.sinks import read_export
from homeledger.workspace import materialize, scratch_tables


def profile_csv(
    spark: SparkSession, csv_path: str, output_dir: str, dataset: Dataset
) -> DataFrame:
    """Write the profile reports and the pruned ``residential`` export; return summary metrics."""
    with scratch_tables(spark):
        df = materialize(read_csv(spark, csv_path))
        return profile_market(df, dataset, Output(spark, output_dir))


def enrich_csv(
    spark: SparkSession,
    csv_path: str,
    rate_file: str,
    output_dir: str,
    dataset: Dataset,
) -> DataFrame:
    """Add each row's month and mortgage rate, export the result as ``enriched`` and read it back."""
    output = Output(spark, output_dir)
    with scratch_tables(spark):
        rates_df = stored_monthly_rates(spark, rate_file)
        enriched_df = enrich(read_csv(spark, csv_path), rates_df, dataset, output)
    return read_export(spark, output.path("enriched"), enriched_df.schema)


def clean_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    dataset: Dataset,
    flags: Sequence[Flag] = REGIONAL_FLAGS,
) -> DataFrame:
    """Cast, prune and flag the data, export the result as ``cleaned`` and read it back."""
    output = Output(spark, output_dir)
    with scratch_tables(spark):
        cleaned = clean(read_csv(spark, csv_path), dataset, flags)
        save_cleaned(cleaned, output)
    return read_export(spark, output.path("cleaned"), cleaned.table.schema)
