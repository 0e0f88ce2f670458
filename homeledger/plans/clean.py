"""Stage 4: build the analysis-ready tables, prune sparse columns and quarantine flagged rows."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from homeledger.datasets import (
    COORDINATE_COLUMNS,
    DATASETS,
    DATE_COLUMNS,
    LISTING,
    SOLD,
    Dataset,
)
from homeledger.errors import check_row_count
from homeledger.operators.cleaning import CleaningResult, clean
from homeledger.operators.coercion import coerce_known_columns, nan_to_null
from homeledger.operators.flags import (
    FLAG_NAMES,
    add_flags,
    any_flag_sql,
    active_flag_names,
)
from homeledger.operators.pruning import ColumnStats, take_census
from homeledger.plans.output import Output
from homeledger.sources.literal_tables import literal_table
from homeledger.sources.sinks import Sink, write_csv
from homeledger.sources.tables import read_residential
from homeledger.workspace import run_concurrently

# Columns returned from a cleaned table: the key and the inputs to the data quality flags.
_RESULT_COLUMNS = (
    "listing_key",
    *DATE_COLUMNS,
    "close_price",
    "living_area",
    "days_on_market",
    "bedrooms_total",
    "bathrooms_total_integer",
    *COORDINATE_COLUMNS,
)


def save_cleaned(
    cleaned: CleaningResult, output: Output, write: Sink = write_csv
) -> int:
    """Write the table as ``cleaned``, report cleaning metrics and return the row count."""
    counts = write(
        cleaned.table, output.path("cleaned"), {f.name: f.name for f in cleaned.flags}
    )
    n_rows = counts.pop("n_rows")
    check_row_count("cleaning", cleaned.census.n_rows, n_rows)
    output.report_figures("flag_counts", counts)
    output.report_figures("twin_differences", cleaned.census.n_different)
    output.report_figures("shapes", cleaned.shape_audit(n_rows))
    return n_rows


def clean_sold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned residential sales and return each row's flags and their input columns."""
    cleaned = clean(read_residential(spark, data_dir, SOLD), SOLD)
    save_cleaned(cleaned, Output.at(spark, output_dir))
    return cleaned.flagged.selectExpr(*_RESULT_COLUMNS, *FLAG_NAMES)


def clean_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned residential listings and return their flags, like :func:`clean_sold`.

    ``twins_kept`` lists the repeated columns that were kept because they differ from their base.
    """
    cleaned = clean(read_residential(spark, data_dir, LISTING), LISTING)
    save_cleaned(cleaned, Output.at(spark, output_dir))
    flagged_df = cleaned.flagged.withColumn(
        "twins_kept", lit(",".join(cleaned.kept_twins))
    )
    return flagged_df.selectExpr(*_RESULT_COLUMNS, "twins_kept", *FLAG_NAMES)


def prune_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both tables without their sparse columns and return the remaining columns.

    The ``all_sparse`` rule drops every sparse column; ``spare_core`` exempts the core columns.
    """
    output = Output.at(spark, output_dir)
    dfs = {dataset: read_residential(spark, data_dir, dataset) for dataset in DATASETS}
    column_stats = run_concurrently(
        spark, *(partial(take_census, df) for df in dfs.values())
    )

    def prune(dataset: Dataset, stats: ColumnStats, rule: str) -> list[tuple]:
        dropped_cols = stats.sparse(
            spare=dataset.core_columns if rule == "spare_core" else ()
        )
        pruned_df, n_rows = output.store(
            f"{dataset.name}_{rule}", dfs[dataset].drop(*dropped_cols)
        )
        output.report_figures(
            f"{dataset.name}_{rule}", {"dropped_columns": dropped_cols}
        )
        return [
            (dataset.name, rule, name, ordinal, stats.n_present[name], n_rows)
            for ordinal, name in enumerate(pruned_df.columns, start=1)
        ]

    prune_tasks = [
        partial(prune, dataset, stats, rule)
        for dataset, stats in zip(dfs, column_stats)
        for rule in ("all_sparse", "spare_core")
    ]
    return literal_table(
        spark,
        chain.from_iterable(run_concurrently(spark, *prune_tasks)),
        "dataset string, prune_rule string, column_name string, ordinal int,"
        " n_present bigint, n_rows bigint",
    )


def quarantine_flagged(df: DataFrame, output: Output) -> DataFrame:
    """Write each row of ``df``, unchanged, to either ``accepted`` or ``quarantine``.

    Rows with any flag are quarantined with ``n_flags`` and ``reasons`` added, and are returned.
    """
    flagged_df = add_flags(coerce_known_columns(df.selectExpr("struct(*) AS raw", "*")))
    accepted_df = flagged_df.filter(f"NOT {any_flag_sql()}").select("raw.*")
    quarantine_df = (
        flagged_df.filter(any_flag_sql())
        .withColumn("raised", active_flag_names())
        .selectExpr(
            "raw.*", "size(raised) AS n_flags", "array_join(raised, ',') AS reasons"
        )
    )
    n_input, accepted, quarantined = run_concurrently(
        output.spark,
        df.count,
        partial(output.store, "accepted", accepted_df),
        partial(output.store, "quarantine", quarantine_df),
    )
    check_row_count(
        "the quarantine split", n_input, accepted.n_rows + quarantined.n_rows
    )
    output.report_figures(
        "split", {"accepted": accepted.n_rows, "quarantined": quarantined.n_rows}
    )
    return quarantined.table


def quarantine_flagged_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine flagged residential sales and return them with their rejection reasons."""
    sales_df = read_residential(spark, data_dir, SOLD)
    quarantine_df = quarantine_flagged(sales_df, Output.at(spark, output_dir))
    return nan_to_null(
        quarantine_df.select(
            "listing_key", "extract_month", "close_price", "n_flags", "reasons"
        )
    )
