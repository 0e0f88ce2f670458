"""Stage 1: ingest a directory of monthly CSV files into one table of residential records."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from homeledger.datasets import DATASETS, Dataset
from homeledger.errors import IncompleteReadError, check_row_count
from homeledger.operators.selection import IS_RESIDENTIAL, residential, union_by_name
from homeledger.plans.output import Output
from homeledger.sources.extracts import Extracts, read_extract_folder
from homeledger.sources.sinks import write_csv
from homeledger.workspace import (
    MaterializedTable,
    materialize,
    run_concurrently,
    scratch_tables,
)

_COUNT_EXPRS = {
    "n_records": "count(record_text)",
    "n_malformed": "count(record_text) - count(cells)",
    "n_loaded": "count(cells)",
    "n_residential": f"count_if({IS_RESIDENTIAL})",
}
_TOTAL_EXPRS = [f"sum({name}) AS {name}" for name in _COUNT_EXPRS]

# Tolerance for the file size check, since a reader may strip a byte-order mark (BOM).
_UNREAD_BYTES = 3


class IngestCounts(NamedTuple):
    """Record counts for the extracts in one directory.

    Attributes:
        file_counts: ``dataset, file_path, n_records, n_malformed, n_loaded, n_residential``.
        totals: The four counts, summed across all files.
    """

    file_counts: DataFrame
    totals: dict[str, int]


def account_for_records(extracts: Extracts, output: Output) -> IngestCounts:
    """Count the records in each file and quarantine the malformed ones.

    Raises :class:`IncompleteReadError` if the bytes read from a file fall short of its size in the
    directory listing.
    """
    malformed_text = expr("IF(cells IS NULL, record_text, NULL) AS malformed_text")
    counts_df = materialize(
        extracts.aligned(["property_type"])
        .withColumn("property_type", expr("cells[0]"))
        .groupBy("file_path", malformed_text)
        .agg(
            *(expr(f"{sql} AS {name}") for name, sql in _COUNT_EXPRS.items()),
            expr("sum(n_bytes) bytes"),
        )
    )
    malformed_df = counts_df.filter("n_malformed > 0").selectExpr(
        "file_path AS source_file",
        "malformed_text",
        "explode(sequence(1, n_malformed)) AS copy",
    )
    per_file_df = counts_df.groupBy("file_path").agg(
        *map(expr, [*_TOTAL_EXPRS, "sum(bytes) AS bytes"])
    )
    file_counts_df = extracts.files.join(per_file_df, "file_path", "left").fillna(0)
    incomplete_file_sql = (
        f"min(IF(bytes + {_UNREAD_BYTES} < file_bytes, file_path, NULL)) AS short_file"
    )
    _, totals = run_concurrently(
        output.spark,
        partial(write_csv, malformed_df.drop("copy"), output.path("malformed")),
        lambda: file_counts_df.selectExpr(*_TOTAL_EXPRS, incomplete_file_sql)
        .first()
        .asDict(),
    )
    if path := totals.pop("short_file"):
        raise IncompleteReadError(f"{path} was not read to its end")
    return IngestCounts(
        file_counts_df.select("dataset", "file_path", *_COUNT_EXPRS), totals
    )


def stack_extracts(
    extracts: Extracts,
    output: Output,
    save: Callable[[DataFrame], MaterializedTable],
    residential_only: bool = False,
) -> MaterializedTable:
    """Union well-formed records by column name, ``save`` them and reconcile the row counts.

    Records go from the CSV files to ``save`` without intermediate materialization. The saved row
    count is checked against :func:`account_for_records`, which reads the files independently.
    """
    valid_df = extracts.stack().filter("malformed_text IS NULL").drop("malformed_text")
    (_, totals), saved = run_concurrently(
        output.spark,
        partial(account_for_records, extracts, output),
        partial(save, residential(valid_df) if residential_only else valid_df),
    )
    n_filtered_out = (
        totals["n_loaded"] - totals["n_residential"] if residential_only else 0
    )
    check_row_count("stacking", totals["n_loaded"] - n_filtered_out, saved.n_rows)
    output.report_figures(
        "row_counts",
        {
            "read": totals["n_records"],
            "set_aside": totals["n_malformed"],
            "before_stacking": totals["n_loaded"],
            "after_stacking": saved.n_rows + n_filtered_out,
            "after_residential_filter": totals["n_residential"],
        },
    )
    return saved


def ingest(
    spark: SparkSession,
    extract_dir: str,
    output_dir: str | None = None,
    snake_case: bool = False,
) -> DataFrame:
    """Export the residential records from a directory of extracts and return the saved table."""
    output = Output.at(spark, output_dir)
    with scratch_tables(spark):
        extracts = read_extract_folder(spark, extract_dir, snake_case=snake_case)
        save = partial(output.export, "residential")
        return stack_extracts(extracts, output, save, residential_only=True).table


def reconcile(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return record counts per file, plus a total row per dataset with a null ``file_path``."""
    output = Output.at(spark, output_dir)

    def count_records(dataset: Dataset) -> DataFrame:
        extracts = read_extract_folder(spark, f"{landing_dir}/{dataset.name}")
        return account_for_records(extracts, output.within(dataset.name)).file_counts

    counts_df = union_by_name(
        run_concurrently(spark, *(partial(count_records, d) for d in DATASETS))
    )
    grouping_sets = [["dataset", "file_path"], ["dataset"]]
    return counts_df.groupingSets(grouping_sets, "dataset", "file_path").agg(
        *map(expr, _TOTAL_EXPRS)
    )
