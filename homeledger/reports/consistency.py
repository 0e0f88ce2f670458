"""Consistency checks across extracts: duplicate keys, late-arriving rows and conflicting values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from homeledger.datasets import LISTING, SOLD, Dataset
from homeledger.functions.dates import month_label, month_index
from homeledger.functions.sql_text import identifier
from homeledger.functions.statistics import percent
from homeledger.operators.coercion import coerce_known_columns, nan_to_null
from homeledger.operators.flags import misordered_date_counts
from homeledger.operators.selection import union_datasets
from homeledger.sources.tables import read_table, read_typed

RECONCILED_FIELDS = ("close_price", "list_price", "living_area", "close_date")


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the unioned extracts, whether exact duplicates or changed versions.

    Rows are compared by SHA-256 hash, so only a few dozen bytes per row are shuffled.
    """

    def read_row_hashes(dataset: Dataset) -> DataFrame:
        df = nan_to_null(read_table(spark, data_dir, dataset.name))
        content_hash = _row_hash(df.drop("extract_month")).alias("content")
        return df.filter("listing_key IS NOT NULL").select(
            "listing_key", "extract_month", content_hash
        )

    return (
        union_datasets(read_row_hashes)
        .groupBy("dataset", "listing_key")
        .agg(
            expr("count(*) AS n_rows"),
            expr("bigint(size(collect_set(extract_month))) AS n_extracts"),
            expr("count(DISTINCT content) AS n_variants"),
            expr("min(extract_month) AS first_extract"),
            expr("max(extract_month) AS last_extract"),
        )
        .filter("n_rows > 1")
    )


def _row_hash(df: DataFrame) -> Column:
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    values = [
        f"{identifier(name)} + 0D" if data_type == "double" else identifier(name)
        for name, data_type in df.dtypes
    ]
    fields = ", ".join(f"{value} AS c{i}" for i, value in enumerate(values))
    return expr(f"unhex(sha2(to_json(struct({fields})), 256))")


def date_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residential rows whose listing, purchase contract and close dates are out of order."""
    return union_datasets(
        lambda d: read_typed(spark, data_dir, d).agg(*misordered_date_counts())
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's rows by arrival lag in months, with cumulative completeness at each lag."""

    def read_arrival_lags(dataset: Dataset) -> DataFrame:
        months_late = month_index("extract_month") - month_index(dataset.month_date)
        return (
            read_typed(spark, data_dir, dataset)
            .filter(f"{dataset.month_date} IS NOT NULL")
            .select(month_label(dataset.month_date), months_late)
            .toDF("year_month", "months_late")
        )

    partition_clause = "PARTITION BY dataset, year_month"
    running_total_sql = f"sum(n_rows) OVER ({partition_clause} ORDER BY months_late)"
    return (
        union_datasets(read_arrival_lags)
        .groupBy("dataset", "year_month", "months_late")
        .agg(expr("count(*) AS n_rows"))
        .withColumn(
            "cumulative_pct",
            percent(running_total_sql, f"sum(n_rows) OVER ({partition_clause})"),
        )
    )


def sold_listing_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sold and listing tables, reporting unmatched closings and mismatched fields."""
    sold, listing = (
        _read_latest_state(spark, data_dir, dataset) for dataset in (SOLD, LISTING)
    )
    checks = {
        "not_in_listing": "listing IS NULL",
        "not_in_sold": "sold IS NULL AND listing.is_closed",
        **{field: f"sold.{field} != listing.{field}" for field in RECONCILED_FIELDS},
    }
    stack_args = ", ".join(
        f"'{name}', {condition}" for name, condition in checks.items()
    )
    return (
        sold.join(listing, "listing_key", "full")
        .selectExpr(
            "listing_key", f"stack({len(checks)}, {stack_args}) AS (problem, applies)"
        )
        .filter("applies")
        .drop("applies")
    )


def _read_latest_state(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Return each key's maximum values in its latest extract, as a struct named after the dataset."""
    max_fields_sql = ", ".join(
        f"max({field}) AS {field}" for field in RECONCILED_FIELDS
    )
    state_sql = f"struct({max_fields_sql}, bool_or(mls_status = 'Closed') AS is_closed)"
    return (
        coerce_known_columns(read_table(spark, data_dir, dataset.name))
        .filter("listing_key IS NOT NULL")
        .withColumn("close_date", to_date("close_date"))
        .groupBy("listing_key", "extract_month")
        .agg(expr(f"{state_sql} AS state"))
        .groupBy("listing_key")
        .agg(expr(f"max_by(state, extract_month) AS {dataset.name}"))
    )
