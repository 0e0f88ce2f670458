"""Read monthly CSV extracts, parsing each file against its own header.

The schema drifts between months as columns are added, dropped and reordered. Spark's CSV source
would align such files by position and silently swap values. Joining each record to its file's
header instead needs only one scan and one query plan, regardless of the number of layouts.
"""

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    format_string,
    isnotnull,
    lit,
    when,
)

from homeledger.datasets import DATASETS
from homeledger.functions import csv_text
from homeledger.functions.sql_text import identifier, literal_array
from homeledger.operators.coercion import coerce_inferred
from homeledger.operators.joins import lookup
from homeledger.sources.csv_records import read_records
from homeledger.sources.filesystem import FileEntry, FileSystem
from homeledger.sources.literal_tables import literal_table
from homeledger.sources.tables import read_table
from homeledger.workspace import MaterializedTable

EXTRACT_PATTERN = "*.csv"
_HEADER_READ_PARALLELISM = 8
_MAX_BROADCAST_HEADERS = 50_000


@dataclass(frozen=True)
class Extracts:
    """Extracts that have been split into records but not yet parsed into fields.

    Attributes:
        files: ``file_path, dataset, column_names, n_columns, file_bytes`` for each extract. The
            path is ``<folder>/<file name>``, where the folder name identifies the dataset.
        n_files: The row count of ``files``.
        contents: ``file_path, record_no, record_text, n_bytes`` for each record. Headers and empty
            lines are included with a null ``record_text``.
    """

    files: DataFrame
    n_files: int
    contents: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.contents.filter("record_text IS NOT NULL")

    def header_columns(self) -> DataFrame:
        """Return ``file_path, dataset, position, column_name`` per header field (zero-based)."""
        return self.files.selectExpr(
            "file_path",
            "dataset",
            "posexplode(column_names) AS (position, column_name)",
        )

    @cached_property
    def _headers(self) -> list[tuple]:
        """``(first file path, column names)`` for each distinct header, sorted by path."""
        distinct_headers = (
            self.files.coalesce(1).groupBy("column_names").agg(F.min("file_path"))
        )
        return sorted((path, names) for names, path in distinct_headers.collect())

    def column_names(self) -> list[str]:
        """Return all column names in order of first appearance, without scanning any records."""
        for path, names in self._headers:
            if len(set(names)) < len(names):
                raise ValueError(
                    f"numbering repeats in the header of {path} gives a name twice"
                )
        return list(dict.fromkeys(name for _, names in self._headers for name in names))

    def records_with_files(self) -> DataFrame:
        """Join each record to its metadata in ``files``, dropping unmatched records."""
        return self._with_files(self.records)

    def split(self) -> DataFrame:
        """Return each record with its file metadata and parsed ``fields`` (null if malformed).

        A record is malformed if it has invalid quoting or more fields than its header. Fewer
        fields are allowed.
        """
        return (
            self.records_with_files()
            .withColumn("fields", csv_text.parse_record("record_text"))
            .withColumn("fields", expr("IF(size(fields) <= n_columns, fields, NULL)"))
        )

    def aligned(self, columns: Sequence[str]) -> DataFrame:
        """Return ``contents`` with a ``cells`` array aligned to ``columns``.

        ``cells`` is null unless the record is well-formed, and a column missing from the record's
        file has a null element. Only the requested fields are unquoted.
        """
        positions_sql = f"transform({literal_array(columns)}, c -> array_position(column_names, c) - 1)"
        files_with_positions = self.files.withColumn(
            "positions", expr(f"CAST({positions_sql} AS ARRAY<INT>)")
        )
        cells = csv_text.parse_fields(
            "transform(positions, position -> get(fields, position))"
        )
        # Wrap the expression in a generator so it is evaluated once, not again for each filter.
        cells_generator = explode_outer(
            array(when(expr("array_size(fields) <= n_columns"), cells))
        )
        return (
            replace(self, files=files_with_positions)
            ._with_files(self.contents)
            .withColumn("fields", csv_text.split_raw_fields("record_text"))
            .select(*self.contents.columns, cells_generator.alias("cells"))
        )

    def stack(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return one row per record: ``source_file``, ``malformed_text`` and ``columns`` as strings.

        Malformed records have their raw text in ``malformed_text`` and null values. ``columns``
        defaults to the union of all headers; see :func:`disambiguate_column_names` for collisions.
        """
        columns = self.column_names() if columns is None else columns
        return (
            replace(self, contents=self.records)
            .aligned(columns)
            .selectExpr(
                "file_path AS source_file",
                "IF(cells IS NULL, record_text, NULL) AS malformed_text",
                *_cell_select_exprs(
                    disambiguate_column_names(
                        columns, reserved=["source_file", "malformed_text"]
                    )
                ),
            )
        )

    def _with_files(self, df: DataFrame) -> DataFrame:
        files = MaterializedTable(self.files, self.n_files)
        joined_df = lookup(df, files, ["file_path"], _MAX_BROADCAST_HEADERS)
        return joined_df.filter("dataset IS NOT NULL")


def disambiguate_column_names(
    names: Sequence[str], reserved: Collection[str] = ()
) -> list[str]:
    """Make ``names`` unique under Spark's case-insensitive column resolution.

    Names that differ only in case are distinct columns. The lowercase name, or else the first, is
    kept unless it is ``reserved``. The others get a numeric suffix, as in ``City (2)``.
    """
    used_names, new_names = set(reserved), {}
    for name in sorted(names, key=lambda name: name != name.lower()):
        candidates = (f"{name} ({n})" if n > 1 else name for n in count(1))
        new_names[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(new_names[name].lower())
    return [new_names[name] for name in names]


def _cell_select_exprs(names: Sequence[str]) -> list[str]:
    return [f"cells[{index}] AS {identifier(name)}" for index, name in enumerate(names)]


def list_extracts(
    spark: SparkSession, folder: str, pattern: str = EXTRACT_PATTERN
) -> list[FileEntry]:
    """List the files directly in ``folder`` that match ``pattern``, raising if there are none."""
    files = [
        entry
        for entry in FileSystem(spark, folder).children(folder)
        if entry.is_file and fnmatchcase(entry.name, pattern)
    ]
    if not files:
        raise FileNotFoundError(f"no file in {folder} matches {pattern}")
    return files


def read_extract_files(
    spark: SparkSession, files: Sequence[FileEntry], snake_case: bool = False
) -> Extracts:
    """Read the given files from a single folder. Only the header lines are read eagerly.

    With ``snake_case``, headers such as ``ClosePrice`` are normalized to ``close_price``.
    """
    paths = [file.path for file in files]
    folder_name = paths[0].split("/")[-2]
    with ThreadPoolExecutor(_HEADER_READ_PARALLELISM) as pool:
        header_lines = list(pool.map(FileSystem(spark, paths[0]).first_line, paths))
    headers = literal_table(
        spark,
        [
            (f"{folder_name}/{f.name}", line, f.size)
            for f, line in zip(files, header_lines)
        ],
        "file_path string, header_text string, file_bytes bigint",
    )
    file_path = concat(lit(f"{folder_name}/"), "file_name").alias("file_path")
    contents = read_records(spark, files).select(
        file_path, "record_no", "record_text", "n_bytes"
    )
    return Extracts(_with_column_names(headers, snake_case), len(files), contents)


def read_extract_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = EXTRACT_PATTERN,
    snake_case: bool = False,
) -> Extracts:
    """Read the extracts in ``folder``, which may also be the path of a single file."""
    return read_extract_files(spark, list_extracts(spark, folder, pattern), snake_case)


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read a CSV file with a header, or a folder of them, failing on any malformed record.

    Columns are strings unless ``infer_types`` is set, which costs a scan and strips leading zeros.
    """
    extracts = read_extract_folder(spark, path)
    columns = extracts.column_names()
    error_message = format_string(
        "malformed record in %s: %s", "file_path", "record_text"
    )
    df = (
        replace(extracts, contents=extracts.records)
        .aligned(columns)
        .filter(assert_true(isnotnull("cells"), error_message).isNull())
        .selectExpr(*_cell_select_exprs(disambiguate_column_names(columns)))
    )
    return coerce_inferred(df, df.columns) if infer_types else df


def read_extract_archive(spark: SparkSession, data_dir: str) -> Extracts:
    """Read both datasets' extracts from the ``extract_files`` and ``extract_records`` tables."""
    dataset_pattern = "|".join(dataset.name for dataset in DATASETS)
    headers = read_table(spark, data_dir, "extract_files").filter(
        col("file_path").rlike(rf"\A(?:{dataset_pattern})/[^/]*\.csv\z")
    )
    contents = (
        read_table(spark, data_dir, "extract_records")
        .withColumn("text", explode(csv_text.split_records("record_text")))
        .selectExpr(
            "file_path",
            "record_id AS record_no",
            "nullif(text, '') AS record_text",
            "octet_length(text) + 1 AS n_bytes",
        )
    )
    files = _with_column_names(headers.selectExpr("*", "bigint(NULL) AS file_bytes"))
    return Extracts(files, headers.count(), contents)


def _with_column_names(headers: DataFrame, snake_case: bool = False) -> DataFrame:
    files = headers.withColumn("names", csv_text.parse_header("header_text"))
    if snake_case:
        files = files.withColumn("names", csv_text.to_snake_case_names("names"))
    return files.select(
        "file_path",
        expr("substring_index(file_path, '/', 1) AS dataset"),
        csv_text.suffix_duplicate_names("names").alias("column_names"),
        expr("size(names) AS n_columns"),
        "file_bytes",
    )
