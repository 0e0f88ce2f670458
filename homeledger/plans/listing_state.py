"""Build the current state and change history of each listing from monthly extracts."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, struct

from homeledger.datasets import LISTING
from homeledger.functions.dates import month_index
from homeledger.functions.sql_text import identifier
from homeledger.operators.coercion import nan_to_null
from homeledger.operators.joins import broadcast_if_small, semi_join
from homeledger.operators.selection import select_columns, union_by_name
from homeledger.plans.output import Output
from homeledger.sources.tables import read_table
from homeledger.sources.versions import VersionedTable
from homeledger.workspace import materialize_sized, run_concurrently, scratch_tables

# A listing's current row is the first when sorted by these columns descending, nulls last.
PRECEDENCE_COLUMNS = ("extract_month", "list_price", "close_price", "mls_status")


@dataclass(frozen=True)
class CurrentListings:
    """Maintain the ``current`` table (one row per listing) and ``keyless`` (rows with a null key).

    Merges use only per-key max and min aggregates, so they are idempotent and independent of load
    order. Each merge writes a new snapshot, so the previous one stays readable if it is interrupted.

    Attributes:
        carried: Additional columns to keep from the highest-precedence row.
    """

    output: Output
    carried: tuple[str, ...] = ()

    def merge(self, listings: DataFrame) -> DataFrame:
        """Upsert ``listings`` by listing key and return the updated table."""
        state_columns = list(map(identifier, (*PRECEDENCE_COLUMNS, *self.carried)))
        candidates = nan_to_null(listings.filter("listing_key IS NOT NULL")).selectExpr(
            "listing_key", *state_columns, "extract_month AS first_extract_month"
        )
        with scratch_tables(self.output.spark):
            existing, unchanged_dfs = self.read(), []
            if existing is not None:
                keys = materialize_sized(candidates.select("listing_key").distinct())
                candidates = candidates.unionByName(semi_join(existing, keys))
                unchanged_dfs = [
                    existing.join(broadcast_if_small(keys), "listing_key", "left_anti")
                ]
            merged = (
                candidates.groupBy("listing_key")
                .agg(
                    F.max(struct(*state_columns)).alias("state"),
                    F.min("first_extract_month").alias("first_extract_month"),
                )
                .select("listing_key", "state.*", "first_extract_month")
            )
            current, _ = run_concurrently(
                self.output.spark,
                lambda: self._table("current").write(
                    union_by_name([merged, *unchanged_dfs])
                ),
                lambda: self._set_aside(listings.filter("listing_key IS NULL")),
            )
        self._table("current").drop_old_snapshots()
        return current

    def read(self) -> DataFrame | None:
        """Return the current table, or ``None`` before the first merge."""
        return self._table("current").latest()

    def _set_aside(self, null_key_df: DataFrame) -> None:
        """Quarantine null-key rows, skipping those already stored so that replays are idempotent."""
        table = self._table("keyless")
        existing = table.combined(merge_schemas=True)
        if existing is not None:
            existing = union_by_name([null_key_df.limit(0), existing])
            null_key_df = null_key_df.exceptAll(
                select_columns(existing, null_key_df.columns)
            )
        table.write(null_key_df)

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.output.spark, self.output.path(name))


def split_into_loads(df: DataFrame, n_loads: int) -> list[DataFrame]:
    """Split ``df`` into ``n_loads`` batches of consecutive extract months."""
    extract_index = month_index("extract_month")
    months = sorted(month for (month,) in df.select(extract_index).distinct().collect())
    batch_size = math.ceil(len(months) / n_loads)
    return [
        df.filter(extract_index.isin(months[i * batch_size : (i + 1) * batch_size]))
        for i in range(n_loads)
    ]


def upsert_current_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert all listing extracts into the current listings table, in batches of months."""
    current = CurrentListings(Output.at(spark, output_dir))
    for batch in split_into_loads(read_table(spark, data_dir, LISTING.name), n_loads):
        table = current.merge(batch)
    output_columns = [
        "extract_month",
        "mls_status",
        "list_price",
        "close_price",
        "first_extract_month",
    ]
    return table.select("listing_key", *output_columns)


def build_change_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's status and list price.

    Rows are first deduplicated to one state per key and extract, so even for a skewed key the
    window partition has at most one row per extract.
    """
    listing_window = Window.partitionBy("listing_key").orderBy("extract_month")
    return (
        listings.filter("listing_key IS NOT NULL")
        .groupBy("listing_key", "extract_month")
        .agg(
            expr(
                "max(struct(nanvl(list_price, NULL) AS list_price, mls_status)) AS state"
            )
        )
        .withColumn("previous_state", lag("state").over(listing_window))
        .filter("state IS DISTINCT FROM previous_state")
        .select(
            "listing_key",
            row_number().over(listing_window).alias("version_no"),
            "state.mls_status",
            "state.list_price",
            col("extract_month").alias("valid_from"),
            lead("extract_month").over(listing_window).alias("valid_to"),
        )
    )


def listing_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`build_change_history` on all listings, then write and return ``history``."""
    history = build_change_history(read_table(spark, data_dir, LISTING.name))
    return Output.at(spark, output_dir).store("history", history).table
