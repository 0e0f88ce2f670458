"""Export a typed table for downstream tools that only read CSV."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.datasets import LISTING
from homeledger.operators.coercion import coerce_known_columns
from homeledger.plans.output import Output
from homeledger.sources.sinks import read_export, write_csv
from homeledger.sources.tables import read_table

# One column of each data type, plus the strings most prone to corruption in a CSV round trip.
_RESULT_COLUMNS = (
    "listing_key",
    "extract_month",
    "listing_contract_date",
    "list_price",
    "lot_size_acres",
    "latitude",
    "view_yn",
    "postal_code",
    "list_office_name",
    "unparsed_address",
    "public_remarks",
)


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all typed listings to CSV, overwriting any previous export, and read them back."""
    output = Output.at(spark, output_dir)
    listings_df = coerce_known_columns(read_table(spark, data_dir, LISTING.name))
    counts = write_csv(listings_df, output.path(LISTING.name))
    output.report_figures("export", {**counts, "types": dict(listings_df.dtypes)})
    return read_export(spark, output.path(LISTING.name), listings_df.schema).selectExpr(
        *_RESULT_COLUMNS
    )
