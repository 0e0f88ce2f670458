"""Streaming jobs that flag incoming listings and monitor data quality per extract."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from homeledger.datasets import LISTING, Dataset
from homeledger.operators.enrichment import join_monthly
from homeledger.operators.flags import FLAG_NAMES, add_flags
from homeledger.streaming.job import StreamJob, to_typed_residential


class EnrichAndFlag(StreamJob):
    """Appends typed residential rows to ``flagged``, with their monthly rate and quality flags."""

    def __init__(
        self,
        stream_df: DataFrame,
        monthly_rates: DataFrame,
        output_dir: str,
        dataset: Dataset = LISTING,
    ):
        super().__init__(stream_df.sparkSession, output_dir)
        enriched = join_monthly(
            to_typed_residential(stream_df), dataset.month_date, monthly_rates
        )
        self._flagged = add_flags(enriched)
        self._table = f"{output_dir}/flagged"

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._flagged.schema).parquet(self._table)

    def _writer(self) -> DataStreamWriter:
        return self._flagged.writeStream.format("parquet").option("path", self._table)


class QualityMonitor(StreamJob):
    """Counts the rows with each flag and the nulls in each core column, per extract.

    Each batch's counts are added to the running totals and written as a new version of ``counts``.
    """

    def __init__(
        self, stream_df: DataFrame, output_dir: str, dataset: Dataset = LISTING
    ):
        super().__init__(stream_df.sparkSession, output_dir)
        self._rows = stream_df
        self._dataset = dataset

    def result(self) -> DataFrame:
        """Return the latest counts as ``extract_month, check_name, n_rows, n_hits``."""
        return self._versions("counts").latest()

    def _writer(self) -> DataStreamWriter:
        core_columns = [
            name for name in self._dataset.core_columns if name in self._rows.columns
        ]
        null_checks = (f"{name} IS NULL AS `missing:{name}`" for name in core_columns)
        flagged = add_flags(to_typed_residential(self._rows))
        checks = flagged.selectExpr("extract_month", *FLAG_NAMES, *null_checks)
        return self._each_batch(checks, self._add)

    def _add(self, checks: DataFrame, batch_id: int) -> None:
        map_entries = ", ".join(
            f"'{name}', count_if(`{name}`)" for name in checks.columns[1:]
        )
        counts = (
            checks.groupBy("extract_month")
            .agg(expr("count(*) AS n_rows"), expr(f"map({map_entries}) AS hits"))
            .selectExpr(
                "extract_month", "n_rows", "explode_outer(hits) AS (check_name, n_hits)"
            )
        )
        table = self._versions("counts")
        if (previous := table.latest(before=batch_id)) is not None:
            counts = counts.unionByName(previous)
        sums = expr("sum(n_rows) AS n_rows"), expr("sum(n_hits) AS n_hits")
        table.write(counts.groupBy("extract_month", "check_name").agg(*sums), batch_id)
        table.drop_old_snapshots()
