"""Incremental loading and compaction of the listing history table."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.datasets import LISTING
from homeledger.functions.sql_text import nan_to_null_sql
from homeledger.operators.coercion import nan_to_null
from homeledger.plans.listing_state import split_into_loads
from homeledger.plans.output import Output
from homeledger.sources.tables import read_table
from homeledger.sources.versions import VersionedTable

_RESULT_COLUMNS = (
    "listing_key",
    "extract_month",
    "mls_status",
    "list_price",
    "unparsed_address",
)


def compact_stored_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Append all listing rows to the ``history`` table in batches, then compact it.

    The ``compaction`` report records file counts and bytes before and after. Each stored row is
    returned with ``n_present``, its count of non-null, non-NaN values across all columns.
    """
    output = Output.at(spark, output_dir)
    history = VersionedTable(spark, output.path("history"))
    for batch_df in split_into_loads(
        read_table(spark, data_dir, LISTING.name), n_loads
    ):
        history.write(batch_df)
    output.report_figures("compaction", history.compact())
    history_df = history.combined()
    not_null_sql = ", ".join(
        f"{nan_to_null_sql(field)} IS NOT NULL" for field in history_df.schema
    )
    n_present_sql = f"size(array_remove(array({not_null_sql}), false)) AS n_present"
    return nan_to_null(history_df.selectExpr(*_RESULT_COLUMNS, n_present_sql))
