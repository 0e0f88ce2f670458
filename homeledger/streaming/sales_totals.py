"""Incremental sales totals per county and month, handling late, duplicate and corrected sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from homeledger.datasets import COUNTY_COLUMN, MONTH_COLUMN
from homeledger.functions.dates import month_label
from homeledger.operators.categories import distinct_values
from homeledger.operators.joins import broadcast_if_small, semi_join
from homeledger.operators.selection import drop_incomplete
from homeledger.sources.versions import VersionedTable
from homeledger.streaming.job import StreamJob, to_typed_residential
from homeledger.workspace import materialize_sized

_GROUP_KEYS = [COUNTY_COLUMN, MONTH_COLUMN]

# Field order sets precedence: the maximum struct per listing key is its current sale.
_SALE_STRUCT = f"struct(extract_month, close_date, close_price, {COUNTY_COLUMN})"


class CountyMonthTotals(StreamJob):
    """Maintains ``totals`` incrementally, counting only the current sale of each listing key.

    A correction must retract the key's previous contribution, which a streaming aggregation
    cannot do. Each batch therefore appends to a ``ledger``: +1 for a sale that becomes current,
    and -1 for the sale it replaces. The ledger is partitioned by month, and only the county-months
    with new entries are recomputed.
    """

    def __init__(self, sales: DataFrame, output_dir: str):
        super().__init__(sales.sparkSession, output_dir)
        self._sales = sales
        schema = _build_ledger_entries(self._candidates(), None).schema
        self._ledger = VersionedTable(
            self.spark, f"{output_dir}/ledger", MONTH_COLUMN, schema
        )

    def result(self) -> DataFrame:
        """Return the totals as ``county_or_parish, year_month, n_sales, sales_volume, mean_price``."""
        return self._versions("totals").latest()

    def _candidates(self) -> DataFrame:
        return (
            drop_incomplete(
                to_typed_residential(self._sales),
                ["listing_key", COUNTY_COLUMN, "close_date"],
            )
            .filter("close_price > 0")
            .selectExpr("listing_key", f"{_SALE_STRUCT} AS sale")
        )

    def _writer(self) -> DataStreamWriter:
        return self._each_batch(self._candidates(), self._post)

    def _growing_tables(self) -> list[VersionedTable]:
        return [self._ledger]

    def _post(self, sales: DataFrame, batch_id: int) -> None:
        ledger = self._ledger
        totals = self._versions("totals")
        entries = ledger.write(
            _build_ledger_entries(sales, ledger.combined(before=batch_id)), batch_id
        )
        changed_groups = materialize_sized(entries.select(*_GROUP_KEYS).distinct())
        # Safe to collect: the number of distinct months is bounded.
        months = [
            month
            for (month,) in distinct_values(
                changed_groups.table, MONTH_COLUMN
            ).collect()
        ]
        updated = _aggregate_ledger(
            semi_join(ledger.combined(batch_id + 1, partitions=months), changed_groups)
        )
        if (previous := totals.latest(before=batch_id)) is not None:
            updated = updated.unionByName(
                previous.join(
                    broadcast_if_small(changed_groups), _GROUP_KEYS, "left_anti"
                )
            )
        totals.write(updated, batch_id)
        totals.drop_old_snapshots()


def _build_ledger_entries(sales: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return the insertions and retractions for ``sales`` that become their key's current sale."""
    candidates = sales.selectExpr("listing_key", "sale", "true AS is_new")
    if ledger is not None:
        keys = materialize_sized(sales.select("listing_key").distinct())
        existing_sales = semi_join(ledger.filter("sign = 1"), keys)
        candidates = candidates.union(
            existing_sales.selectExpr("listing_key", _SALE_STRUCT, "false")
        )
    return (
        candidates.groupBy("listing_key")
        .agg(expr("max(sale) AS now"), expr("max(IF(is_new, NULL, sale)) AS before"))
        .filter("now IS DISTINCT FROM before")
        .selectExpr("listing_key", "stack(2, 1, now, -1, before) AS (sign, sale)")
        .filter("sale IS NOT NULL")
        .select("listing_key", "sign", "sale.*")
        .withColumn(MONTH_COLUMN, month_label("close_date"))
    )


def _aggregate_ledger(ledger: DataFrame) -> DataFrame:
    """Aggregate ledger entries into totals per county and month.

    Entries are netted as counts first, so a retracted outlier leaves no floating-point error.
    """
    return (
        ledger.groupBy(*_GROUP_KEYS, "close_price")
        .agg(expr("sum(sign) AS n"))
        .filter("n > 0")
        .groupBy(*_GROUP_KEYS)
        .agg(expr("sum(n) AS n_sales"), expr("sum(n * close_price) AS sales_volume"))
        .withColumn("mean_price", expr("sales_volume / n_sales"))
    )
