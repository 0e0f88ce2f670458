"""Stage 2: profile a table's property types, data quality, distributions and market metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from homeledger.datasets import (
    COUNTY_COLUMN,
    DATE_COLUMNS,
    LISTING,
    PROFILED_MEASURE_COLUMNS,
    RESIDENTIAL,
    SOLD,
    Dataset,
)
from homeledger.errors import check_row_count
from homeledger.functions.sql_text import nan_to_null_sql
from homeledger.operators.categories import category_share, value_counts
from homeledger.operators.coercion import coerce_known_columns, nan_to_null
from homeledger.operators.comparisons import COMPARISON_OPERATORS, comparison_pct
from homeledger.operators.distributions import Distributions
from homeledger.operators.flags import misordered_date_counts
from homeledger.operators.pruning import ColumnStats
from homeledger.operators.quantiles import group_median
from homeledger.operators.ranking import sort_desc
from homeledger.operators.selection import (
    drop_incomplete,
    residential,
    add_missing_columns,
)
from homeledger.plans.output import Output
from homeledger.sources.literal_tables import literal_table
from homeledger.sources.sinks import write_csv
from homeledger.sources.tables import read_table
from homeledger.workspace import materialize, run_concurrently, scratch_tables

TOP_COUNTIES = 10
FIRST_ROWS = 5

# Any of these columns that a table lacks is profiled as all null.
_PROFILED_COLUMNS = (
    *PROFILED_MEASURE_COLUMNS,
    *DATE_COLUMNS,
    COUNTY_COLUMN,
    "property_type",
)

_SUMMARY_SCHEMA = {
    "n_rows": "bigint",
    "n_residential": "bigint",
    "residential_pct": "double",
    "other_pct": "double",
    "n_columns_kept": "int",
    "median_price": "double",
    "mean_price": "double",
    "median_days_on_market": "double",
    "above_pct": "double",
    "below_pct": "double",
    "at_pct": "double",
    "close_before_listing": "bigint",
    "close_before_purchase": "bigint",
    "purchase_before_listing": "bigint",
    "top_county": "string",
}


def profile_market(table: DataFrame, dataset: Dataset, output: Output) -> DataFrame:
    """Write all profile reports for an unfiltered table and return one row of summary metrics.

    The residential rows are exported as ``residential``, without their sparse non-core columns.
    """
    homes = residential(table)
    typed = _coerce_profiled_columns(homes, dataset)
    with scratch_tables(output.spark):
        results = run_concurrently(
            output.spark,
            partial(_report_property_type_mix, table, output),
            partial(_count_and_prune, homes, dataset, output),
            partial(_report_distributions, typed, dataset, output),
            partial(_report_top_counties, typed, dataset, output),
        )
    metrics = {name: value for result in results for name, value in result.items()}
    output.report_figures("headlines", metrics)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SUMMARY_SCHEMA.items()
    )
    return literal_table(
        output.spark, [[metrics[name] for name in _SUMMARY_SCHEMA]], schema
    )


def _coerce_profiled_columns(
    homes: DataFrame, dataset: Dataset, *extra_exprs: str
) -> DataFrame:
    profiled = add_missing_columns(homes, _PROFILED_COLUMNS).selectExpr(
        *_PROFILED_COLUMNS, *extra_exprs
    )
    return coerce_known_columns(profiled, dataset.date_layouts)


def _report_property_type_mix(table: DataFrame, output: Output) -> dict:
    type_counts = materialize(
        value_counts(add_missing_columns(table, _PROFILED_COLUMNS), "property_type")
    )
    share = category_share(
        type_counts, "property_type", RESIDENTIAL, weight="n_rows"
    ).first()
    shape = {
        "n_rows": share.n_rows,
        "n_columns": len(table.columns),
        "types": dict(table.dtypes),
    }
    output.report_figures("shape", shape)
    output.report_table("property_types", type_counts)
    output.report_table("first_rows", table.coalesce(1).limit(FIRST_ROWS))
    return {
        "n_rows": share.n_rows,
        "n_residential": share.n_match,
        "residential_pct": share.match_pct,
        "other_pct": share.other_pct,
    }


def _count_and_prune(homes: DataFrame, dataset: Dataset, output: Output) -> dict:
    """Compute profile metrics and export the rows without their sparse non-core columns.

    Null counts, price comparisons and out-of-order date counts share a single aggregation.
    """
    non_null_flags = [
        f"isnotnull({nan_to_null_sql(field)}) AS has_{i}"
        for i, field in enumerate(homes.schema)
    ]
    counts_sql = ", ".join(f"count_if(has_{i})" for i in range(len(non_null_flags)))
    totals = _coerce_profiled_columns(homes, dataset, *non_null_flags).agg(
        expr(f"struct(count(*), array({counts_sql})) AS counts"),
        *(
            comparison_pct(op, dataset.price, dataset.earlier_price).alias(f"{op}_pct")
            for op in COMPARISON_OPERATORS
        ),
        *misordered_date_counts(),
    )
    metrics = totals.first().asDict()
    n_rows, non_null_counts = metrics.pop("counts")
    column_stats = ColumnStats(
        n_rows, dict(zip(homes.columns, non_null_counts)), twins={}, n_different={}
    )

    pruned = nan_to_null(homes.drop(*column_stats.sparse(spare=dataset.core_columns)))
    check_row_count(
        "pruning", n_rows, write_csv(pruned, output.path("residential"))["n_rows"]
    )
    sparse_columns = column_stats.sparse()
    null_stats = [
        (
            name,
            n_rows,
            n_rows - n,
            100 * (n_rows - n) / n_rows if n_rows else None,
            name in sparse_columns,
        )
        for n, name in sorted(zip(non_null_counts, homes.columns))
    ]
    schema = "column_name string, n_rows long, null_count long, null_pct double, is_sparse boolean"
    output.report_table(
        "missing_values", literal_table(output.spark, null_stats, schema).coalesce(1)
    )
    return metrics | {"n_columns_kept": len(pruned.columns)}


def _report_distributions(typed: DataFrame, dataset: Dataset, output: Output) -> dict:
    distributions = Distributions.of({dataset.name: typed}, PROFILED_MEASURE_COLUMNS)
    reports = {
        "summary_statistics": distributions.describe(),
        "percentiles": distributions.percentiles(),
        "histograms": distributions.histograms(),
        "density_curves": distributions.density_curves(),
        "box_plots": distributions.box_plots(),
        "outlier_shares": distributions.outlier_shares(),
        "suspicious_values": distributions.signs(),
    }
    run_concurrently(
        output.spark, *(partial(output.report_table, *item) for item in reports.items())
    )
    summary = {row.measure: row for row in distributions.summary.collect()}
    return {
        "median_price": summary[dataset.price].median,
        "mean_price": summary[dataset.price].mean,
        "median_days_on_market": summary["days_on_market"].median,
    }


def _report_top_counties(typed: DataFrame, dataset: Dataset, output: Output) -> dict:
    medians = group_median(
        drop_incomplete(typed, [COUNTY_COLUMN]), [COUNTY_COLUMN], dataset.price
    )
    top_medians = dict(
        sort_desc(
            medians.select(COUNTY_COLUMN, "median"), "median", COUNTY_COLUMN
        ).take(TOP_COUNTIES)
    )
    output.report_figures("top_counties", top_medians)
    return {
        "top_county": next(
            (county for county in top_medians if top_medians[county] is not None), None
        )
    }


def profile_sold_market(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the sales, using close prices and comparing them with list prices."""
    table = read_table(spark, data_dir, SOLD.name)
    return profile_market(table, SOLD, Output.at(spark, output_dir))


def profile_listing_market(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the listings, using list prices and comparing them with original list prices."""
    table = read_table(spark, data_dir, LISTING.name)
    return profile_market(table, LISTING, Output.at(spark, output_dir))
