"""Streaming ingestion of monthly CSV files as they arrive."""

from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from homeledger.operators.coercion import coerce_keys, coerce_known_columns
from homeledger.plans.ingest import stack_extracts
from homeledger.plans.output import Output
from homeledger.sources.extracts import EXTRACT_PATTERN, read_extract_files
from homeledger.sources.filesystem import FileSystem, escape_glob
from homeledger.sources.versions import VersionedTable
from homeledger.streaming.job import UNLIMITED_FILE_AGE, StreamJob
from homeledger.workspace import MaterializedTable

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_NOTIFICATION_PREFIX = "landed-"


class ExtractIngest(StreamJob):
    """Appends the residential records of each new file in ``extract_dir`` to ``residential``.

    The stream contains only the names of new files, at most ``files_per_batch`` at a time. Each
    micro-batch is then read like any folder of extracts, so new files may change the schema. Its
    quarantined records and row counts are written to ``batches/<number>``. Hidden files (names
    starting with ``_`` or ``.``) are discovered at job startup and on each micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        extract_dir: str,
        output_dir: str,
        files_per_batch: int = 1000,
        snake_case: bool = False,
    ):
        super().__init__(spark, output_dir)
        self._extract_dir = extract_dir
        self._files_per_batch = files_per_batch
        self._snake_case = snake_case

    def result(self) -> DataFrame:
        """Return ``source_file`` and all ingested columns, with keys, dates and numbers typed."""
        return self._versions("residential").combined(merge_schemas=True)

    def _growing_tables(self) -> list[VersionedTable]:
        return [self._versions("residential")]

    def _writer(self) -> DataStreamWriter:
        self._announce_hidden_files()
        file_names = self._new_names(
            f"{escape_glob(self._extract_dir)}/{EXTRACT_PATTERN}"
        )
        notifications = self._new_names(
            f"{escape_glob(self.output_dir)}/notices/{_NOTIFICATION_PREFIX}*"
        )
        hidden_file_names = notifications.selectExpr(
            f"substr(name, {len(_NOTIFICATION_PREFIX) + 1})"
        )
        return self._each_batch(file_names.union(hidden_file_names), self._load)

    def _new_names(self, pattern: str) -> DataFrame:
        return (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("maxFilesPerTrigger", self._files_per_batch)
            .option("maxFileAge", UNLIMITED_FILE_AGE)
            .load(pattern)
            .selectExpr("substring_index(path, '/', -1) AS name")
        )

    def _announce_hidden_files(self) -> None:
        """Write a notification file per hidden extract, as Spark skips ``_`` and ``.`` prefixes."""
        pattern = f"{escape_glob(self._extract_dir)}/[._]*"
        output_fs = FileSystem(self.spark, self.output_dir)
        for file in FileSystem(self.spark, self._extract_dir).matches(pattern):
            notification_path = (
                f"{self.output_dir}/notices/{_NOTIFICATION_PREFIX}{file.name}"
            )
            is_extract = file.is_file and fnmatchcase(file.name, EXTRACT_PATTERN)
            if is_extract and not output_fs.exists(notification_path):
                output_fs.write_line(notification_path, file.path)

    def _load(self, file_names_df: DataFrame, batch_id: int) -> None:
        self._announce_hidden_files()
        source_fs = FileSystem(self.spark, self._extract_dir)
        # Deduplicate: if one name has a glob character such as "[", Spark lists the others twice.
        file_names = sorted({name for (name,) in file_names_df.collect()})
        if file_names:
            files = [
                source_fs.describe(f"{self._extract_dir}/{name}") for name in file_names
            ]
            stack_extracts(
                read_extract_files(self.spark, files, self._snake_case),
                Output(self.spark, f"{self.output_dir}/batches/{batch_id}"),
                partial(self._append, batch_id),
                residential_only=True,
            )

    def _append(self, batch_id: int, residential_df: DataFrame) -> MaterializedTable:
        typed_df = coerce_keys(coerce_known_columns(residential_df))
        stored_df = self._versions("residential").write(typed_df, batch_id)
        return MaterializedTable(stored_df, stored_df.count())
