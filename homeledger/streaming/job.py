"""Base class and helpers for checkpointed streaming jobs, run continuously or on demand."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from homeledger.operators.coercion import coerce_known_columns
from homeledger.operators.selection import residential
from homeledger.sources.versions import VersionedTable
from homeledger.workspace import scratch_tables

# By default Spark skips a file that is over a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(path)


def to_typed_residential(df: DataFrame) -> DataFrame:
    """Filter a stream to residential rows and apply the same type coercion as the batch jobs."""
    return coerce_known_columns(residential(df))


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``output_dir``.

    A job restarted on the same directory resumes from its checkpoint with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background, with a trigger such as ``processingTime="1 hour"``."""
        writer = self._writer().option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def compact(self) -> dict[str, dict]:
        """Compact the small files of the append-only tables. Call this only between runs.

        The last batch is excluded because it may be replayed. Returns metrics for each table.
        """
        tables = self._growing_tables()
        last_batch_id = min(
            (max(table.versions(), default=0) for table in tables), default=0
        )
        return {table.path: table.compact(before=last_batch_id) for table in tables}

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output table, which exists only after the first batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer, fully configured except for the checkpoint and trigger."""

    def _growing_tables(self) -> list[VersionedTable]:
        """Return the tables that each batch appends to."""
        return []

    def _each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ):
        """Return a writer that runs ``process_batch`` per batch, then deletes its scratch tables."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_tables(self.spark):
                process_batch(batch_df, batch_id)

        return stream_df.writeStream.foreachBatch(process_with_cleanup)

    def _versions(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output_dir}/{name}")
