"""Load CSV files from the landing area into the Parquet tables that the reports read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from homeledger.datasets import (
    AMOUNT_COLUMNS,
    DATASETS,
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    BOOLEAN_COLUMNS,
    Dataset,
)
from homeledger.functions.parsing import parse_boolean
from homeledger.functions.sql_text import literal
from homeledger.operators.coercion import coerce_keys, coerce_numeric
from homeledger.operators.selection import IS_RESIDENTIAL, with_labels, union_by_name
from homeledger.operators.twins import include_repeated_columns
from homeledger.plans.ingest import stack_extracts
from homeledger.plans.output import Output
from homeledger.sources.extracts import Extracts, read_extract_folder
from homeledger.sources.filesystem import FileSystem
from homeledger.sources.rates import read_rate_series
from homeledger.workspace import run_concurrently, scratch_tables

# Captures the extract month (yyyyMM) from a file name such as sold_202401.csv.
_FILE_MONTH_PATTERN = r"(?<!\d)(\d{4}(?:0[1-9]|1[0-2]))(?!\d)[^/]*\z"


def load_tables(
    spark: SparkSession,
    landing_dir: str,
    rate_file: str,
    data_dir: str,
    snake_case: bool = False,
) -> DataFrame:
    """Write the ``sold``, ``listing`` and ``weekly_rates`` tables to a new or empty ``data_dir``.

    Records of every property type are kept. Returns row counts with the columns ``dataset,
    extract_month, n_rows, n_residential``.
    """
    if FileSystem(spark, data_dir).children(data_dir):
        raise FileExistsError(f"{data_dir} is not empty")
    output = Output(spark, data_dir)

    def load_dataset(dataset: Dataset) -> DataFrame:
        folder = f"{landing_dir}/{dataset.name}"
        return _load(
            read_extract_folder(spark, folder, snake_case=snake_case), dataset, output
        )

    output.store("weekly_rates.parquet", read_rate_series(spark, rate_file))
    with scratch_tables(spark):
        return union_by_name(
            run_concurrently(spark, *(partial(load_dataset, d) for d in DATASETS))
        )


def _load(extracts: Extracts, dataset: Dataset, output: Output) -> DataFrame:
    if undated_file := extracts.files.filter(
        ~col("file_path").rlike(_FILE_MONTH_PATTERN)
    ).first():
        raise ValueError(
            f"the name of {undated_file.file_path} holds no month, such as 202401"
        )
    table, _ = stack_extracts(
        extracts,
        output.within(f"{dataset.name}_load"),
        lambda records: output.store(
            f"{dataset.name}.parquet", _to_fact_table(records)
        ),
    )
    counts = table.groupBy("extract_month").agg(
        expr("count(*) AS n_rows"), expr(f"count_if({IS_RESIDENTIAL}) AS n_residential")
    )
    return with_labels(counts, dataset=dataset.name)


def _to_fact_table(records: DataFrame) -> DataFrame:
    """Derive ``extract_month`` from the file name and cast known columns to their declared types.

    Dates and coordinates remain strings so that reports can show malformed values. The schema is
    not inferred, so identifiers and codes keep their leading zeros.
    """
    month_sql = f"to_date(regexp_extract(source_file, {literal(_FILE_MONTH_PATTERN)}), 'yyyyMM')"
    df = records.selectExpr(f"{month_sql} AS extract_month", "* EXCEPT (source_file)")
    df = coerce_numeric(
        df, include_repeated_columns((*MEASURE_COLUMNS, *AMOUNT_COLUMNS), df.columns)
    )
    df = coerce_keys(df, include_repeated_columns(KEY_COLUMNS, df.columns))
    boolean_columns = set(
        include_repeated_columns(BOOLEAN_COLUMNS, df.columns)
    ).intersection(df.columns)
    return df.withColumns({name: parse_boolean(name) for name in boolean_columns})
