"""Write a job's tables and reports to its output folder."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from homeledger.sources.filesystem import FileSystem
from homeledger.sources.sinks import read_export, write_csv
from homeledger.workspace import MaterializedTable, materialize_sized, new_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """A job's output location, with tables in ``folder`` and reports in ``folder/reports``."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Output:
        """Return a ``Output`` for ``folder``, defaulting to a new folder on shared storage."""
        return cls(spark, folder or new_folder(spark, "output"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def within(self, name: str) -> Output:
        return Output(self.spark, self.path(name))

    def store(self, name: str, df: DataFrame) -> MaterializedTable:
        """Write ``df`` as the Parquet table ``name`` and return the materialized table."""
        return materialize_sized(df, self.path(name))

    def export(self, name: str, df: DataFrame) -> MaterializedTable:
        """Write ``df`` as the CSV export ``name`` and read it back with the same schema."""
        n_rows = write_csv(df, self.path(name))["n_rows"]
        return MaterializedTable(
            read_export(self.spark, self.path(name), df.schema), n_rows
        )

    def report_table(self, name: str, df: DataFrame) -> None:
        """Write a tabular report as the CSV export ``reports/<name>``."""
        path = self.path(f"reports/{name}")
        n_rows = write_csv(df, path)["n_rows"]
        logger.info("%s: %d rows in %s", name, n_rows, path)

    def report_figures(self, name: str, metrics: Mapping) -> None:
        """Write a small set of metrics to ``reports/<name>.json`` and log them."""
        payload = json.dumps(metrics, default=str)
        FileSystem(self.spark, self.folder).write_line(
            self.path(f"reports/{name}.json"), payload
        )
        logger.info("%s: %s", name, payload)
