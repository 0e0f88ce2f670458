"""Profiling reports for both tables: schema, completeness, cardinality and duplicate columns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, expr, lag

from homeledger.datasets import DATASETS, LISTING, RESIDENTIAL, Dataset
from homeledger.functions.sql_text import identifier
from homeledger.functions.statistics import percent
from homeledger.operators import column_profile
from homeledger.operators.categories import category_share, value_counts
from homeledger.operators.coercion import coerce_known_columns
from homeledger.operators.selection import IS_RESIDENTIAL, union_datasets
from homeledger.operators.twins import compare_columns, find_repeated_columns
from homeledger.sources.literal_tables import literal_table
from homeledger.sources.tables import read_residential, read_table
from homeledger.workspace import materialize


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's shape, schema and non-null counts, for all and residential rows."""
    tables = {
        dataset: read_table(spark, data_dir, dataset.name) for dataset in DATASETS
    }

    def profile_dataset(dataset: Dataset) -> DataFrame:
        df = tables[dataset].selectExpr("*", f"{IS_RESIDENTIAL} AS is_residential")
        return column_profile.schema_profile(df, by=["is_residential"])

    keys = ["dataset", "scope", "column_name"]
    scopes_sql = "IF(is_residential, array('all', 'residential'), array('all'))"
    counts = (
        union_datasets(profile_dataset)
        .withColumn("scope", expr(f"explode({scopes_sql})"))
        .groupBy(*keys)
        .agg(expr("sum(n_present) AS n_present"), expr("sum(n_rows) AS n_rows"))
    )
    column_metadata = literal_table(
        spark,
        [
            (dataset.name, scope, name, ordinal, data_type, len(table.columns))
            for dataset, table in tables.items()
            for scope in ("all", "residential")
            for ordinal, (name, data_type) in enumerate(table.dtypes, start=1)
        ],
        "dataset string, scope string, column_name string, ordinal int, data_type string,"
        " n_columns int",
    )
    return (
        column_metadata.join(counts, keys, "left")
        .fillna(0, ["n_present", "n_rows"])
        .select(*keys, "ordinal", "data_type", "n_present", "n_rows", "n_columns")
    )


def property_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per property type before filtering. A null type gets a null ``chart_rank``."""
    property_types = union_datasets(
        lambda d: read_table(spark, data_dir, d.name).select("property_type")
    )
    chart_order = "ORDER BY property_type IS NULL, n_rows DESC, property_type"
    rank_sql = f"row_number() OVER (PARTITION BY dataset {chart_order})"
    return value_counts(property_types, "property_type", by=["dataset"]).withColumns(
        {
            "pct": percent("n_rows", "sum(n_rows) OVER (PARTITION BY dataset)"),
            "chart_rank": expr(f"nvl2(property_type, {rank_sql}, NULL)"),
        }
    )


def residential_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's share of residential rows. A null type counts as non-residential."""
    shares = union_datasets(
        lambda d: category_share(
            read_table(spark, data_dir, d.name), "property_type", RESIDENTIAL
        )
    )
    return shares.withColumnsRenamed(
        {"n_match": "n_residential", "match_pct": "residential_pct"}
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls per column of the residential rows, ranked by descending null count."""
    report = union_datasets(
        lambda dataset: column_profile.missing_report(
            read_residential(spark, data_dir, dataset)
        )
    )
    return report.selectExpr(
        "dataset",
        "column_name",
        "null_count",
        "null_pct",
        "is_sparse AS gt_90pct_missing",
        "row_number() OVER (PARTITION BY dataset ORDER BY null_count DESC, column_name)"
        " AS report_rank",
    )


def missingness_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each column's null rate across extracts to detect fields that stop being populated."""
    report = union_datasets(
        lambda dataset: column_profile.missing_report(
            read_residential(spark, data_dir, dataset), by=["extract_month"]
        )
    )
    column_window = Window.partitionBy("dataset", "column_name").orderBy(
        "extract_month"
    )
    was_sparse = coalesce(lag("is_sparse").over(column_window), "is_sparse")
    return report.withColumns(
        {
            "previous_null_pct": lag("null_pct").over(column_window),
            "crossed_90pct": col("is_sparse") != was_sparse,
        }
    ).drop("is_sparse")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish identifiers, categories and constants."""
    return union_datasets(
        lambda dataset: column_profile.distinct_profile(
            read_residential(spark, data_dir, dataset)
        )
    )


def twin_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which repeated listing columns are exact duplicates, before and after type coercion."""
    listings = read_residential(spark, data_dir, LISTING)
    column_pairs = find_repeated_columns(listings.columns)
    # Type coercion skips the prefixed copies, so one scan compares both raw and typed values.
    raw_copies = {
        f"raw_{name}": col(identifier(name))
        for name in (*column_pairs, *column_pairs.values())
    }
    raw_pairs = {
        f"raw_{repeated}": f"raw_{base}" for repeated, base in column_pairs.items()
    }
    raw_and_typed = coerce_known_columns(listings.withColumns(raw_copies))
    comparison = materialize(compare_columns(raw_and_typed, column_pairs | raw_pairs))
    raw_comparison = comparison.selectExpr(
        "twin_column AS raw_twin", "n_different AS n_different_raw"
    )
    return comparison.join(
        raw_comparison, expr("raw_twin = 'raw_' || twin_column")
    ).selectExpr(
        "twin_column",
        "base_column",
        "n_different_raw",
        "n_different AS n_different_typed",
        "identical",
    )
