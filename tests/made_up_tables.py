"""Builders for small test datasets. All values are synthetic, and many are deliberately malformed."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from homeledger.datasets import (
    CATEGORY_COLUMNS,
    COORDINATE_COLUMNS,
    DATE_COLUMNS,
    MEASURE_COLUMNS,
)

NAN = float("nan")

_TEXT_COLUMNS = (
    *DATE_COLUMNS,
    *COORDINATE_COLUMNS,
    *CATEGORY_COLUMNS,
    "mls_status",
    "buyer_office_name",
    "unparsed_address",
)
_FACT_SCHEMA = {
    "listing_key": pa.int64(),
    "extract_month": pa.date32(),
    **dict.fromkeys(MEASURE_COLUMNS, pa.float64()),
    **dict.fromkeys((*_TEXT_COLUMNS, "public_remarks", "builder_name"), pa.string()),
    "view_yn": pa.bool_(),
    "tax_year": pa.float64(),
}
_REPEATED_COLUMNS = (
    "close_date",
    "latitude",
    "list_price",
    "days_on_market",
    "buyer_office_name",
)

SCHEMAS = {
    "sold": _FACT_SCHEMA,
    "listing": _FACT_SCHEMA
    | {f"{name}_1": _FACT_SCHEMA[name] for name in _REPEATED_COLUMNS},
    "weekly_rates": {"observation_date": pa.string(), "series_value": pa.string()},
    "extract_files": {
        "file_path": pa.string(),
        "landed_at": pa.timestamp("us"),
        "header_text": pa.string(),
    },
    "extract_records": {
        "record_id": pa.int64(),
        "file_path": pa.string(),
        "record_text": pa.string(),
    },
}

EDGE_CASE_DATES = (
    *(None, "", "TBD", "03/15/2024", "2025-02-29", "0000-01-01", "2024-1-5", "2024"),
    *("\t2024-01-05", "2024-01-05\n"),
    *("2024-01-05 24:00:00", "2024-01-05 10:00", "2024-01-05T10:00:00Z"),
    *(
        " 2024-02-29 ",
        "2024-03-10 02:30:00",
        "2024-12-31T23:59:59",
        "1500-06-01",
        "9999-12-31",
    ),
)
EDGE_CASE_COORDINATES = (
    *(None, "", "NaN", "Infinity", "34,1", "34d", ".", "1e999", "0x22", "34\n"),
    *(
        "0",
        "-0.0",
        "30",
        "43",
        "42.5",
        "-125",
        "-114",
        "95",
        "118.25",
        "-118.25",
        " 3.405E+1 ",
    ),
)
EDGE_CASE_NUMBERS = (None, NAN, 0.0, -0.0, -1.0, 0.5, 1e12)
EDGE_CASE_NAMES = (
    None,
    "",
    "  ",
    "NA",
    "Ñandú  Realty",
    " ñANDÚ realty",
    "房产",
    "\U0001f3e0",
    "\ufffd",
)
EDGE_CASE_REMARKS = (
    'say "hi", twice\nor not',
    " padded ",
    "C:\\dir\\",
    "a\r\nb\r",
    '"',
    "null",
    "#1",
)


def write_table(path, name: str, records: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])), path)


def write(output_dir, **tables: list[dict]) -> str:
    """Write all five tables to ``output_dir``. Omitted tables are empty and omitted columns are null."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def home(**values) -> dict:
    """Build a residential property row with the given column values."""
    return {"property_type": "Residential", "extract_month": date(2024, 1, 1), **values}


def awkward(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables where about one value in six is an edge case and one hot key has a third of the rows."""
    rng = random.Random(seed)
    sold = [_make_fact_row(rng) for _ in range(700)]
    listing = [_with_repeated_columns(rng, _make_fact_row(rng)) for _ in range(700)]
    return {
        "sold": sold + sold[:40],
        "listing": listing + listing[:40],
        "weekly_rates": _make_rates(rng),
        **_make_landing_area(rng),
    }


def _make_fact_row(rng: random.Random) -> dict:
    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 1 / 6 else value

    list_date = date(2023, 11, 1) + timedelta(rng.randrange(850))
    contract_date = list_date + timedelta(rng.randrange(-3, 60))
    close_date = contract_date + timedelta(rng.randrange(-3, 40))
    price = 25_000.0 * rng.randrange(12, 40)
    extract_date = close_date + timedelta(rng.choice([0, 0, 0, -40, 100]))
    return {
        "listing_key": maybe_corrupt(
            rng.choice([1, rng.randrange(400), rng.randrange(400)]), [None, -5]
        ),
        "extract_month": extract_date.replace(day=1),
        "property_type": maybe_corrupt(
            "Residential", [None, "residential", "Residential ", "Land"]
        ),
        "property_sub_type": maybe_corrupt(
            rng.choice(["Condominium", "Cabin"]), [None, "", "Loft"]
        ),
        "mls_status": rng.choice(
            ["Active", "Closed", "Expired", "Withdrawn", "closed", None]
        ),
        "close_price": maybe_corrupt(
            price + 25_000 * rng.randrange(-1, 2), EDGE_CASE_NUMBERS
        ),
        "list_price": maybe_corrupt(price, EDGE_CASE_NUMBERS),
        "original_list_price": maybe_corrupt(
            price + 25_000 * rng.randrange(2), EDGE_CASE_NUMBERS
        ),
        "living_area": maybe_corrupt(rng.uniform(600, 3000), EDGE_CASE_NUMBERS),
        "lot_size_acres": maybe_corrupt(rng.lognormvariate(-2, 1), EDGE_CASE_NUMBERS),
        "lot_size_square_feet": 7000.0 if rng.random() < 0.04 else None,
        "bedrooms_total": maybe_corrupt(3.0, EDGE_CASE_NUMBERS),
        "bathrooms_total_integer": maybe_corrupt(
            float(rng.randrange(1, 4)), [None, NAN, -1.0]
        ),
        "days_on_market": maybe_corrupt(
            float((contract_date - list_date).days), EDGE_CASE_NUMBERS
        ),
        "year_built": maybe_corrupt(
            float(rng.randrange(1950, 2020)), [None, NAN, 1776.0]
        ),
        "close_date": maybe_corrupt(str(close_date), EDGE_CASE_DATES),
        "listing_contract_date": maybe_corrupt(str(list_date), EDGE_CASE_DATES),
        "purchase_contract_date": maybe_corrupt(
            f"{contract_date} 09:00:00", EDGE_CASE_DATES
        ),
        "contract_status_change_date": maybe_corrupt(
            str(contract_date - timedelta(20)), EDGE_CASE_DATES
        ),
        "latitude": maybe_corrupt(
            f"{34.05 + rng.randrange(8) / 200:.3f}", EDGE_CASE_COORDINATES
        ),
        "longitude": maybe_corrupt(
            f"{-118.25 + rng.randrange(60) / 200:.3f}", EDGE_CASE_COORDINATES
        ),
        "county_or_parish": maybe_corrupt(
            rng.choice(["Alder", "Birch", "alder"]), EDGE_CASE_NAMES
        ),
        "city": maybe_corrupt(rng.choice(["Easton", "Weston"]), EDGE_CASE_NAMES),
        "postal_code": maybe_corrupt(
            rng.choice(["01234", "01234-5678", "98765"]), [None, "", "123"]
        ),
        "mls_area_major": maybe_corrupt("Central", EDGE_CASE_NAMES),
        "unparsed_address": maybe_corrupt(
            f"{rng.randrange(150)} Elm  St", EDGE_CASE_NAMES
        ),
        "list_office_name": maybe_corrupt(
            f"Office {rng.randrange(14)}", EDGE_CASE_NAMES
        ),
        "buyer_office_name": (
            f"OFFICE {rng.randrange(14)}" if rng.random() < 0.06 else None
        ),
        "public_remarks": rng.choice([None, "", *EDGE_CASE_REMARKS]),
        "builder_name": None,
        "view_yn": rng.choice([True, False, None]),
        "tax_year": 2024.0 if rng.random() < 0.05 else NAN,
    }


def _with_repeated_columns(rng: random.Random, row: dict) -> dict:
    """Add ``_1`` duplicate columns that match their base column exactly, match only after casting, or differ."""
    duplicate_columns = {f"{name}_1": row[name] for name in _REPEATED_COLUMNS}
    duplicate_columns["close_date_1"] = f" {row['close_date']}"
    if row["list_price"] is None:
        duplicate_columns["list_price_1"] = NAN
    if rng.random() < 0.01:
        duplicate_columns["days_on_market_1"] = 9999.0
    return row | duplicate_columns


def _make_rates(rng: random.Random) -> list[dict]:
    weeks = [date(2023, 12, 7) + timedelta(weeks=n) for n in range(115)]
    observations = [
        (str(day), f"{rng.uniform(5.5, 7):.2f}") for day in weeks if day.month != 8
    ]
    observations += [("2024-08-01", value) for value in (None, "", ".", "6.50%", "NaN")]
    observations += [(day, " 6.25") for day in EDGE_CASE_DATES[:-2]] + observations[:9]
    rng.shuffle(observations)
    return [
        {"observation_date": day, "series_value": value} for day, value in observations
    ]


def _make_landing_area(rng: random.Random) -> dict[str, list[dict]]:
    columns = [name for name in _FACT_SCHEMA if name != "extract_month"]
    extract_files = ("202401.csv", "202402 (50%+) [é].csv", "202403.csv")
    ignored_files = ("202404.CSV", "old/202405.csv", "202406.csv.bak")
    headers = {}
    for dataset, repeated_columns in (
        ("sold", ()),
        ("listing", (*_REPEATED_COLUMNS, "list_price")),
    ):
        for name in (*extract_files, *ignored_files):
            headers[f"{dataset}/{name}"] = [
                *rng.sample(columns, len(columns)),
                *repeated_columns,
            ]
        headers[f"{dataset}/202407.csv"] = ["listing_key", "close_price"]
        headers[f"{dataset}/202408.csv"] = ["property_type", "public_remarks"]

    records = []
    for path, column_names in headers.items():
        for _ in range(25):
            row = _make_fact_row(rng)
            fields = [_format_csv_field(rng, row[name]) for name in column_names]
            records.append((path, ",".join(fields[: rng.choice([99] * 9 + [3])])))
        malformed = [
            'Residential,"never closed',
            '"closed"early,1',
            "two\nlines",
            "a" + ",b" * 99,
        ]
        records += [
            (path, text) for text in (*malformed, "", " ", 'Residential,5" pipe')
        ]
    records += [*records[:5], ("sold/unknown.csv", "Residential")]
    rng.shuffle(records)

    header_lines = {
        path: ",".join(column_names) for path, column_names in headers.items()
    }
    header_lines["sold/202401.csv"] = (
        '\ufeff"' + '","'.join(headers["sold/202401.csv"]) + '"'
    )
    header_lines["sold/202409.csv"] = "close_date,property_type,never_filled"
    landing_times = [
        datetime(2024, 2, 1) + timedelta(rng.randrange(99)) for _ in header_lines
    ]
    return {
        "extract_files": [
            {"file_path": path, "landed_at": landed_at, "header_text": line}
            for (path, line), landed_at in zip(header_lines.items(), landing_times)
        ],
        "extract_records": [
            {"record_id": record_id, "file_path": path, "record_text": text}
            for record_id, (path, text) in enumerate(records)
        ],
    }


def _format_csv_field(rng: random.Random, value) -> str:
    text = "" if value is None else str(value)
    if rng.random() < 0.1 or any(char in text for char in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text
