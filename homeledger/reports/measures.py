"""Distribution reports for the nine profiled measures of the residential rows."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.datasets import (
    DATASETS,
    LISTING,
    PROFILED_MEASURE_COLUMNS,
    SOLD,
    Dataset,
)
from homeledger.functions.dates import month_from_index, month_index
from homeledger.operators.column_profile import aggregate_per_column, sign_profile
from homeledger.operators.correlation import correlations
from homeledger.operators.distributions import Distributions
from homeledger.operators.drift import ks_against_previous
from homeledger.operators.selection import union_datasets, melt
from homeledger.operators.trimming import trim_until_stable
from homeledger.sources.tables import read_residential

ESTIMATED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _read_residential_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {
        dataset.name: read_residential(spark, data_dir, dataset) for dataset in DATASETS
    }


def _read_distributions(spark: SparkSession, data_dir: str) -> Distributions:
    return Distributions.of(
        _read_residential_tables(spark, data_dir), PROFILED_MEASURE_COLUMNS
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return _read_distributions(spark, data_dir).describe()


def percentile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact tail and central percentiles of each measure."""
    return _read_distributions(spark, data_dir).percentiles()


def approx_percentile_summary(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles from fixed-size sketches, within a relative error of ``rank_error``."""
    probabilities = ", ".join(
        f"{percentile / 100}D" for percentile in ESTIMATED_PERCENTILES
    )
    estimates_sql = (
        f"approx_percentile({{}}, array({probabilities}), {round(1 / rank_error)})"
    )

    def estimate_percentiles(dataset: Dataset) -> DataFrame:
        measures = read_residential(spark, data_dir, dataset).selectExpr(
            *PROFILED_MEASURE_COLUMNS
        )
        return aggregate_per_column(
            measures, n_values="count({})", estimates=estimates_sql
        )

    return (
        union_datasets(estimate_percentiles)
        .selectExpr(
            "*", f"posexplode(array{ESTIMATED_PERCENTILES}) AS (place, percentile_no)"
        )
        .selectExpr(
            "dataset",
            "column_name AS measure",
            "percentile_no",
            "n_values",
            "estimates[place] AS estimate",
        )
    )


def iqr_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's IQR bounds and the share of rows outside them."""
    return _read_distributions(spark, data_dir).outlier_shares()


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row and measure outside the IQR bounds, with the side it falls on."""
    tables = _read_residential_tables(spark, data_dir)
    values = union_datasets(
        lambda d: melt(tables[d.name], ["listing_key"], PROFILED_MEASURE_COLUMNS)
    )
    outliers = Distributions.of(tables, PROFILED_MEASURE_COLUMNS).outlier_rows(values)
    return outliers.withColumnRenamed("value", "measure_value")


def measure_histograms(
    spark: SparkSession, data_dir: str, bins: int | None = None
) -> DataFrame:
    """Return an equal-width histogram of each measure, with densities and the mean marker."""
    return _read_distributions(spark, data_dir).histograms(bins)


def measure_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed density curve to overlay on each measure's histogram."""
    return _read_distributions(spark, data_dir).density_curves()


def box_plot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's box plot statistics: quartiles, whiskers and outlier count."""
    return _read_distributions(spark, data_dir).box_plots()


def suspicious_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile negative values, zero placeholders and extremes, regardless of quality flags."""
    return union_datasets(
        lambda dataset: sign_profile(
            read_residential(spark, data_dir, dataset), PROFILED_MEASURE_COLUMNS
        )
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson and Spearman correlations of sale measures; Spearman is robust to typos."""
    return correlations(
        read_residential(spark, data_dir, SOLD), PROFILED_MEASURE_COLUMNS
    )


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's Kolmogorov-Smirnov drift between consecutive monthly sold extracts."""
    sales = read_residential(spark, data_dir, SOLD)
    sales = sales.withColumn("extract_month", month_index("extract_month"))
    values = melt(sales, ["extract_month"], PROFILED_MEASURE_COLUMNS)
    drift = ks_against_previous(values, ["measure"], "extract_month")
    return drift.withColumn("extract_month", month_from_index("extract_month"))


def iterative_iqr_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listing measure after iteratively trimming IQR outliers until none remain."""
    return trim_until_stable(
        read_residential(spark, data_dir, LISTING), PROFILED_MEASURE_COLUMNS
    )
