"""Writers that collect row counts during the write, so validating output needs no second scan."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType

from homeledger.functions.csv_text import null_if_missing
from homeledger.functions.sql_text import identifier
from homeledger.sources.filesystem import FileSystem, escape_glob

Counts = dict[str, int]
Sink = Callable[[DataFrame, str, Mapping[str, str] | None], Counts]

# Cap the size of part files, because a multiline CSV file is read back by a single task.
MAX_ROWS_PER_CSV_PART = 1_000_000

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def observe_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return ``df`` with an observation of ``n_rows`` and ``aggregates`` for its first action."""
    observation = Observation()
    return df.observe(observation, expr("count(*) AS n_rows"), *aggregates), observation


def _observe_counts(
    df: DataFrame, count_where: Mapping[str, str] | None
) -> tuple[DataFrame, Observation]:
    conditions = (count_where or {}).items()
    return observe_metrics(
        df,
        *(expr(f"count_if({sql}) AS {identifier(name)}") for name, sql in conditions),
    )


def write_parquet(
    df: DataFrame, path: str, count_where: Mapping[str, str] | None = None
) -> Counts:
    """Write ``df`` to ``path`` as Parquet, overwriting any previous output.

    Returns ``n_rows`` and the number of rows that match each SQL condition in ``count_where``.
    """
    _require_replaceable(df.sparkSession, path)
    observed_df, observation = _observe_counts(df, count_where)
    observed_df.write.mode("overwrite").parquet(path)
    return observation.get


def write_csv(
    df: DataFrame, path: str, count_where: Mapping[str, str] | None = None
) -> Counts:
    """Export ``df`` as a folder of CSV part files with headers, overwriting any previous export.

    Returns the same counts as :func:`write_parquet`.
    """
    _require_replaceable(df.sparkSession, path)
    observed_df, observation = _observe_counts(df, count_where)
    # Cast timestamps to strings so that fractional seconds are written only when present.
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    observed_df = observed_df.withColumns(
        {c: expr(f"string({identifier(c)})") for c in timestamp_columns}
    )
    writer = observed_df.write.options(
        maxRecordsPerFile=MAX_ROWS_PER_CSV_PART, **_CSV_DIALECT
    )
    writer.mode("overwrite").csv(path)
    return observation.get


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export written by :func:`write_csv`.

    All values round-trip, except that empty strings and missing-value markers become null.
    """
    reader = spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", **_CSV_DIALECT
    )
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return reader.csv(escape_glob(path)).withColumns(
        {name: null_if_missing(identifier(name)) for name in string_columns}
    )


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise :class:`FileExistsError` if ``path`` contains anything but previous Spark output."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        return
    escaped_path = escape_glob(path)
    n_spark_files = fs.count_matches(escaped_path + "/{part-*,_*,.*.crc}")
    if n_spark_files != fs.count_matches(escaped_path + "/*") or (
        n_spark_files == 0 and fs.children(path)
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")
