"""Streaming alerts for list price changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from homeledger.operators.joins import semi_join
from homeledger.sources.versions import VersionedTable
from homeledger.streaming.job import StreamJob, to_typed_residential
from homeledger.workspace import materialize_sized


class PriceChangeMonitor(StreamJob):
    """Appends each listing's initial price and every subsequent change to ``prices``.

    The table serves as both the alert output and the last-price state, so the two stay
    consistent. Extracts must arrive complete and in order: a price that is no newer than a
    listing's last recorded one is treated as a replay and ignored.
    """

    def __init__(self, listings: DataFrame, output_dir: str):
        super().__init__(listings.sparkSession, output_dir)
        self._listings = listings

    def result(self) -> DataFrame:
        """Return the price changes, excluding initial prices.

        Columns: ``listing_key, extract_month, previous_price, list_price, change_pct, change_no``.
        """
        return self._versions("prices").combined().filter("change_no > 0")

    def _writer(self) -> DataStreamWriter:
        prices = (
            to_typed_residential(self._listings)
            .filter("listing_key IS NOT NULL AND list_price > 0")
            .select("listing_key", "extract_month", "list_price")
        )
        return self._each_batch(prices, self._record)

    def _growing_tables(self) -> list[VersionedTable]:
        return [self._versions("prices")]

    def _record(self, prices: DataFrame, batch_id: int) -> None:
        table = self._versions("prices")
        table.write(
            _detect_price_changes(prices, table.combined(before=batch_id)), batch_id
        )


def _detect_price_changes(prices: DataFrame, history: DataFrame | None) -> DataFrame:
    """Return new prices that differ from the previous one. Initial prices have ``change_no`` 0."""
    if history is None:
        history = prices.limit(0).withColumn("change_no", lit(0))
    else:
        history = semi_join(
            history, materialize_sized(prices.select("listing_key").distinct())
        )
    latest_prices = history.groupBy("listing_key").agg(
        expr("max(extract_month) AS last_month"),
        expr("max_by(list_price, extract_month) AS last_price"),
        expr("max(change_no) AS last_no"),
    )
    over_clause = "OVER (PARTITION BY listing_key ORDER BY extract_month)"
    return (
        prices.groupBy("listing_key", "extract_month")
        .agg(expr("min(list_price) AS list_price"))
        .join(latest_prices, "listing_key", "left")
        .filter("last_month IS NULL OR extract_month > last_month")
        .withColumn(
            "previous_price",
            expr(f"coalesce(lag(list_price) {over_clause}, last_price)"),
        )
        .filter("list_price IS DISTINCT FROM previous_price")
        .selectExpr(
            "listing_key",
            "extract_month",
            "previous_price",
            "list_price",
            "100 * (list_price / previous_price - 1) AS change_pct",
            f"coalesce(last_no, -1) + row_number() {over_clause} AS change_no",
        )
    )
