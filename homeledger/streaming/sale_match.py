"""Match sales to their listings, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, datediff, explode, floor, unix_date
from pyspark.sql.streaming import DataStreamWriter

from homeledger.operators.joins import join_in_tiles, semi_join
from homeledger.operators.selection import drop_incomplete, with_labels
from homeledger.sources.versions import VersionedTable
from homeledger.streaming.job import StreamJob, to_typed_residential
from homeledger.workspace import materialize, materialize_sized


class OfferSaleMatcher(StreamJob):
    """Appends to ``matches`` each listing's offer-sale pairs that close within 0 to ``max_days``.

    Either side may arrive arbitrarily late, so every distinct offer and sale is retained in
    ``events``. A stream-stream join would hold the same state, but it shuffles all duplicates of a
    row and all rows of a key to one task. Joining per micro-batch drops duplicates map-side, joins
    only the history of the batch's keys, and distributes a hot key's pairs across tasks.
    """

    def __init__(
        self,
        listings: DataFrame,
        sales: DataFrame,
        output_dir: str,
        max_days: int = 365,
    ):
        super().__init__(listings.sparkSession, output_dir)
        self._listings = listings
        self._sales = sales
        self._max_days = max_days

    def result(self) -> DataFrame:
        """Return each match's key, dates, prices, ``days_to_close`` and ``price_ratio``."""
        return self._versions("matches").combined()

    def _writer(self) -> DataStreamWriter:
        offers = _to_events(
            self._listings, "offer", "listing_contract_date", "original_list_price"
        )
        sales = _to_events(self._sales, "sale", "close_date", "close_price")
        return self._each_batch(offers.unionByName(sales), self._match)

    def _growing_tables(self) -> list[VersionedTable]:
        return [self._versions("events"), self._versions("matches")]

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        events = self._versions("events")
        history = events.combined(before=batch_id)
        if history is None:
            history = batch_df.limit(0)
        else:
            keys = materialize_sized(batch_df.select("listing_key").distinct())
            history = materialize(semi_join(history, keys).select(batch_df.columns))
        new_events = events.write(
            batch_df.distinct().join(history, history.columns, "left_anti"), batch_id
        )
        # Each pair is emitted exactly once, in the batch where its second event arrives.
        matches = self._pairs(new_events, history.unionByName(new_events)).unionByName(
            self._pairs(history, new_events)
        )
        self._versions("matches").write(matches, batch_id)

    def _pairs(self, left_events: DataFrame, right_events: DataFrame) -> DataFrame:
        """Range-join the offers in ``left_events`` to the sales in ``right_events``.

        Dates are bucketed into periods, so a sale is compared only with its key's offers from the
        same or the previous period.
        """
        period = floor(unix_date("day") / (self._max_days + 1))
        offers = left_events.filter("side = 'offer'").select(
            "listing_key",
            period.alias("period"),
            col("day").alias("listing_day"),
            col("price").alias("original_list_price"),
        )
        sales = right_events.filter("side = 'sale'").select(
            "listing_key",
            explode(array(period - 1, period)).alias("period"),
            col("day").alias("close_day"),
            col("price").alias("close_price"),
        )
        return (
            join_in_tiles(offers, sales, ["listing_key", "period"])
            .drop("period")
            .withColumn("days_to_close", datediff("close_day", "listing_day"))
            .filter(col("days_to_close").between(0, self._max_days))
            .withColumn("price_ratio", col("close_price") / col("original_list_price"))
        )


def _to_events(df: DataFrame, side: str, date_col: str, price_col: str) -> DataFrame:
    valid_df = drop_incomplete(
        to_typed_residential(df), ["listing_key", date_col]
    ).filter(f"{price_col} > 0")
    events = valid_df.selectExpr(
        "listing_key", f"CAST({date_col} AS DATE) AS day", f"{price_col} AS price"
    )
    return with_labels(events, side=side)
