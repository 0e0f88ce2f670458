"""Configuration and column groups for the ``sold`` and ``listing`` fact tables."""

from dataclasses import dataclass
from datetime import date

RESIDENTIAL = "Residential"
COUNTY_COLUMN = "county_or_parish"

# First and last month covered by the extracts.
FIRST_MONTH = date(2024, 1, 1)
LAST_MONTH = date(2026, 3, 1)

# Columns added by enrichment.
MONTH_COLUMN = "year_month"
RATE_COLUMN = "rate_30yr_fixed"

# Columns parsed as numbers, dates and coordinates.
MEASURE_COLUMNS = (
    "close_price",
    "list_price",
    "original_list_price",
    "living_area",
    "lot_size_acres",
    "lot_size_square_feet",
    "bedrooms_total",
    "bathrooms_total_integer",
    "days_on_market",
    "year_built",
)
DATE_COLUMNS = (
    "close_date",
    "listing_contract_date",
    "purchase_contract_date",
    "contract_status_change_date",
)
COORDINATE_COLUMNS = ("latitude", "longitude")

# Lot size is profiled in acres only.
PROFILED_MEASURE_COLUMNS = tuple(
    name for name in MEASURE_COLUMNS if name != "lot_size_square_feet"
)

# Categorical columns used as grouping keys in market analysis.
CATEGORY_COLUMNS = (
    COUNTY_COLUMN,
    "city",
    "postal_code",
    "mls_area_major",
    "property_type",
    "property_sub_type",
    "list_office_name",
)

# Other columns with a known type. All remaining columns are strings.
KEY_COLUMNS = ("listing_key", "listing_key_numeric")
AMOUNT_COLUMNS = (
    "stories",
    "garage_spaces",
    "parking_total",
    "main_level_bedrooms",
    "fireplaces_total",
    "covered_spaces",
    "building_area_total",
    "above_grade_finished_area",
    "below_grade_finished_area",
    "association_fee",
    "tax_annual_amount",
    "tax_year",
    "concessions_amount",
    "buyer_agency_compensation",
)
BOOLEAN_COLUMNS = (
    "view_yn",
    "pool_private_yn",
    "fireplace_yn",
    "attached_garage_yn",
    "new_construction_yn",
    "waterfront_yn",
    "basement_yn",
)


@dataclass(frozen=True)
class Dataset:
    """Job configuration specific to one fact table.

    Attributes:
        name: Name of the table and of the landing directory for its extracts.
        month_date: Date column that determines which month a row belongs to.
        price: Primary price column.
        earlier_price: Baseline price column that the primary price is compared with.
        core_columns: Columns that cleaning always keeps, regardless of null rate.
        date_layouts: Additional accepted date formats, such as ``MM/dd/yyyy``.
    """

    name: str
    month_date: str
    price: str
    earlier_price: str
    core_columns: tuple[str, ...]
    date_layouts: tuple[str, ...] = ()

    @property
    def required_columns(self) -> tuple[str, ...]:
        """Columns required to filter a record and assign it to a month."""
        return (self.month_date, "property_type")


_SHARED_CORE_COLUMNS = (
    *MEASURE_COLUMNS,
    *DATE_COLUMNS,
    *COORDINATE_COLUMNS,
    *CATEGORY_COLUMNS,
    MONTH_COLUMN,
    RATE_COLUMN,
)

SOLD = Dataset(
    name="sold",
    month_date="close_date",
    price="close_price",
    earlier_price="list_price",
    core_columns=(*_SHARED_CORE_COLUMNS, "buyer_office_name"),
)
LISTING = Dataset(
    name="listing",
    month_date="listing_contract_date",
    price="list_price",
    earlier_price="original_list_price",
    core_columns=_SHARED_CORE_COLUMNS,
)
DATASETS = (SOLD, LISTING)
