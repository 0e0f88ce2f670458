"""Build the deduplicated sales table for market analysis, with price and timing metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from homeledger.datasets import DATE_COLUMNS, SOLD
from homeledger.errors import check_row_count
from homeledger.operators.coercion import coerce_timestamps, nan_to_null
from homeledger.operators.distributions import Distributions
from homeledger.operators.ranking import top_per_group
from homeledger.plans.output import Output
from homeledger.sources.filesystem import escape_glob
from homeledger.sources.sinks import write_parquet
from homeledger.sources.tables import read_residential
from homeledger.workspace import materialize_sized, run_concurrently, scratch_tables

# The measures checked for outliers, each mapped to the SQL condition for a valid value.
_VALIDITY_RULES = {
    "close_price": "> 0",
    "original_list_price": "> 0",
    "living_area": "> 0",
    "days_on_market": ">= 0",
}
# Deduplication keeps the first row per sale when sorted by these expressions descending, nulls last.
_PRECEDENCE_EXPRS = (
    "extract_month",
    *_VALIDITY_RULES,
    "date(close_date)",
    "date(purchase_contract_date)",
    "date(listing_contract_date)",
)


def _days_between(start_column: str, end_column: str) -> str:
    return f"IF(datediff({end_column}, {start_column}) >= 0, datediff({end_column}, {start_column}), NULL)"


_DERIVED_METRICS = {
    "price_per_sqft": "close_price / living_area",
    "price_ratio": "close_price / original_list_price",
    "listing_to_contract_days": _days_between(
        "listing_contract_date", "purchase_contract_date"
    ),
    "contract_to_close_days": _days_between("purchase_contract_date", "close_date"),
}


def market_ready_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated residential sales, with invalid values set to null and outliers flagged.

    The ``sales`` table keeps all other columns, and rows with a null key go to ``keyless``. The
    ``preparation`` report counts superseded rows, nullified values and outliers.
    """
    output = Output.at(spark, output_dir)
    residential_df = read_residential(spark, data_dir, SOLD)
    keyed_df = residential_df.filter("listing_key IS NOT NULL")
    latest_first = [expr(sql).desc_nulls_last() for sql in _PRECEDENCE_EXPRS]
    deduplicated = top_per_group(
        _nullify_invalid_values(keyed_df), ["listing_key"], latest_first, 1, "place"
    ).drop("place")
    with scratch_tables(spark):
        (sales, n_sales), null_key_table, counts = run_concurrently(
            spark,
            lambda: materialize_sized(deduplicated),
            lambda: output.store(
                "keyless", residential_df.filter("listing_key IS NULL")
            ),
            lambda: _count_invalid_values(keyed_df),
        )
        enriched = sales.withColumns(
            {name: expr(sql) for name, sql in _DERIVED_METRICS.items()}
        )
        enriched = _flag_outliers(enriched)
        write_metrics = write_parquet(
            enriched, output.path("sales"), {"n_outliers": "is_outlier"}
        )
    check_row_count("marking outliers", n_sales, write_metrics["n_rows"])
    output.report_figures(
        "preparation",
        {
            "sales": n_sales,
            "without_key": null_key_table.n_rows,
            "superseded": counts.pop("n_rows") - n_sales,
            "values_cleared": counts,
            "outliers": write_metrics["n_outliers"],
        },
    )
    output_columns = [
        "listing_key",
        "extract_month",
        "date(close_date) AS close_day",
        *_VALIDITY_RULES,
        *_DERIVED_METRICS,
    ]
    return spark.read.parquet(escape_glob(output.path("sales"))).selectExpr(
        *output_columns, "is_outlier"
    )


def _nullify_invalid_values(df: DataFrame) -> DataFrame:
    cleaned_columns = {
        name: expr(f"IF({name} {rule}, {name}, NULL)")
        for name, rule in _VALIDITY_RULES.items()
    }
    return coerce_timestamps(nan_to_null(df), DATE_COLUMNS).withColumns(cleaned_columns)


def _count_invalid_values(df: DataFrame) -> dict[str, int]:
    """Return ``n_rows`` and the number of values nullified in each validated column."""
    validated_columns = [*_VALIDITY_RULES, *DATE_COLUMNS]
    cleaned_with_raw = _nullify_invalid_values(
        df.select(*validated_columns, struct(*validated_columns).alias("raw"))
    )
    invalid_counts = (
        f"count(raw.{name}) - count({name}) AS {name}" for name in validated_columns
    )
    return (
        cleaned_with_raw.selectExpr("count(*) AS n_rows", *invalid_counts)
        .first()
        .asDict()
    )


def _flag_outliers(sales: DataFrame) -> DataFrame:
    is_outlier = lit(False)
    for fence in (
        Distributions.of({SOLD.name: sales}, list(_VALIDITY_RULES)).fences().collect()
    ):
        is_outlier |= ~col(fence.measure).between(fence.lower_bound, fence.upper_bound)
    return sales.withColumn("is_outlier", is_outlier.eqNullSafe(True))
