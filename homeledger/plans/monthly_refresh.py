"""Incrementally load monthly extracts into an enriched sales history and refresh its summary."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count_if,
    expr,
    isnull,
    lit,
)
from pyspark.sql.types import StructType

from homeledger.datasets import MONTH_COLUMN, RATE_COLUMN, SOLD
from homeledger.operators.joins import join_null_safe
from homeledger.operators.quantiles import group_median
from homeledger.operators.selection import union_by_name
from homeledger.plans.enrich import with_rates
from homeledger.plans.output import Output
from homeledger.sources.filesystem import FileSystem, escape_glob
from homeledger.sources.versions import VersionedTable

_SUMMARY_COLUMNS = (MONTH_COLUMN, "n_rows", "n_new", "median_close_price", RATE_COLUMN)


@dataclass(frozen=True)
class SalesHistory:
    """Maintain sales partitioned by extract month, and their ``summary`` by closing month.

    :meth:`create` writes its extracts as partitions of ``initial``. Each later load writes a new
    snapshot to that extract's folder under ``history``, which becomes visible only once complete.

    Extracts include late-arriving sales from earlier months, so one load can change several summary
    rows. Each row tracks its source extracts, which lets a corrected extract also refresh the
    months in which it no longer has sales, even after an interrupted load.
    """

    output: Output
    monthly_rates: DataFrame

    def create(self, sales: DataFrame) -> None:
        """Initialize the history from any number of extracts. It must not already exist."""
        enriched = self._enriched(sales)
        enriched.write.partitionBy("extract_month").parquet(self.output.path("initial"))
        self._summaries.write(self._summarize(self._history(enriched), newest=None))

    def load(self, sales: DataFrame, extract_month: date) -> None:
        """Load one extract from ``sales``, replacing any earlier load of that extract.

        No other partition is rewritten, and the summary is recomputed only for affected months.
        """
        enriched = self._enriched(sales.filter(col("extract_month") == extract_month))
        extract_table = self._table(f"history/extract_month={extract_month}")
        extract_table.write(enriched)
        extract_table.drop_old_snapshots()

        history = self._history(enriched)
        summary = self._summaries.latest()
        if summary is None:
            self._summaries.write(self._summarize(history, extract_month))
            return
        old_months = summary.filter(array_contains("extracts", extract_month)).select(
            MONTH_COLUMN
        )
        new_months = history.filter(col("extract_month") == extract_month).select(
            MONTH_COLUMN
        )
        # Literal months let predicate pushdown skip row groups. Distinct months are few enough to collect.
        months = [
            month for (month,) in old_months.union(new_months).distinct().collect()
        ]
        is_affected = col(MONTH_COLUMN).isin(months) | (
            isnull(MONTH_COLUMN) & lit(None in months)
        )
        unchanged = summary.filter(~is_affected.eqNullSafe(True)).withColumn(
            "n_new", expr("0L")
        )
        refreshed = self._summarize(history.filter(is_affected), extract_month)
        self._summaries.write(unchanged.unionByName(refreshed))
        self._summaries.drop_old_snapshots()

    def summary(self) -> DataFrame:
        """Return the total and last-load row counts, median price and rate per closing month."""
        summary = self._summaries.latest()
        if summary is None:
            raise FileNotFoundError(f"no sales are stored in {self.output.folder}")
        return summary.select(*_SUMMARY_COLUMNS)

    @property
    def _summaries(self) -> VersionedTable:
        return self._table("summary")

    def _table(self, name: str, schema: StructType | None = None) -> VersionedTable:
        return VersionedTable(self.output.spark, self.output.path(name), schema=schema)

    def _enriched(self, sales: DataFrame) -> DataFrame:
        enriched = with_rates(sales, self.monthly_rates, SOLD)
        return enriched.sortWithinPartitions("extract_month", MONTH_COLUMN)

    def _history(self, template_df: DataFrame) -> DataFrame:
        """Read the latest complete load of each extract, using the schema of ``template_df``."""
        spark = self.output.spark
        fs = FileSystem(self.output.spark, self.output.folder)
        latest_loads = {
            date.fromisoformat(folder.name.partition("=")[2]): snapshot
            for folder in fs.children(self.output.path("history"))
            if (
                snapshot := self._table(
                    f"history/{folder.name}", template_df.schema
                ).latest()
            )
            is not None
        }
        dfs = list(latest_loads.values())
        initial_folder = self.output.path("initial")
        if fs.exists(f"{initial_folder}/_SUCCESS"):
            initial = spark.read.schema(template_df.schema).parquet(
                escape_glob(initial_folder)
            )
            dfs.append(initial.filter(~col("extract_month").isin(list(latest_loads))))
        return union_by_name(dfs)

    def _summarize(self, df: DataFrame, newest: date | None) -> DataFrame:
        totals = df.groupBy(MONTH_COLUMN).agg(
            count_if(col("extract_month") == newest).alias("n_new"),
            collect_set("extract_month").alias("extracts"),
        )
        return (
            join_null_safe(
                totals, group_median(df, [MONTH_COLUMN], "close_price"), [MONTH_COLUMN]
            )
            .withColumnRenamed("median", "median_close_price")
            .join(broadcast(self.monthly_rates), MONTH_COLUMN, "left")
            .select(*_SUMMARY_COLUMNS, "extracts")
        )
