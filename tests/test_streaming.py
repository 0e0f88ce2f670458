"""Test that streaming job output is unaffected by batching, restarts and replays."""

from datetime import date

import pytest

from homeledger.operators.flags import FLAG_NAMES
from homeledger.sources.rates import read_monthly_rates
from homeledger.sources.tables import read_table
from homeledger.streaming.extract_ingest import ExtractIngest
from homeledger.streaming.job import read_parquet_stream
from homeledger.streaming.price_watch import PriceChangeMonitor
from homeledger.streaming.quality import EnrichAndFlag, QualityMonitor
from homeledger.streaming.sale_match import OfferSaleMatcher
from homeledger.streaming.sales_totals import CountyMonthTotals
from tests import made_up_tables
from tests.helpers import rows, write_files
from tests.made_up_tables import home


class FileStreamSource:
    """An input directory that tests write rows to, and the streaming DataFrame that reads it."""

    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self._folder = input_dir
        self.stream = read_parquet_stream(spark, str(input_dir), schema)

    def deliver(self, *records: dict) -> None:
        file_name = f"{len(list(self._folder.iterdir()))}.parquet"
        made_up_tables.write_table(self._folder / file_name, "sold", list(records))


@pytest.fixture
def inbox(spark, empty_dir, tmp_path):
    schema = read_table(spark, empty_dir, "sold").schema
    return lambda name="inbox": FileStreamSource(spark, tmp_path / name, schema)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def _simulate_crash_and_restart(job_factory, output_dir):
    """Process available input, delete the last commit to simulate a crash, and restart the job."""
    job_factory().catch_up()
    commits_dir = output_dir / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()
    job = job_factory()
    job.catch_up()
    return job.result()


def _make_listing_row(month: int, key: int, **values) -> dict:
    return home(extract_month=date(2024, month, 1), listing_key=key, **values)


def test_each_file_is_ingested_exactly_once_using_its_own_header(spark, tmp_path, out):
    def ingest(files: dict):
        input_dir = write_files(tmp_path / "sold", files)
        return _simulate_crash_and_restart(
            lambda: ExtractIngest(spark, input_dir, str(out)), out
        )

    initial_files = {
        "1.csv": "id,property_type\n1,Residential\n1,Residential\n2,Land\n3,Residential,x\n"
    }
    assert rows(ingest(initial_files), "id") == [("1",), ("1",)]
    new_files = {
        "2 [copy].csv": 'property_type,note\nResidential,"two\nlines"\n',
        "3.csv": "property_type,id\nResidential,4\n",
        "_5.csv": "property_type,id\nResidential,6\n",
        ".6.csv": "property_type,id\nResidential,7\n",
        "old/4.csv": "property_type,id\nResidential,5\n",
    }
    assert rows(ingest(new_files), "source_file", "id", "note") == [
        ("sold/.6.csv", "7", None),
        ("sold/1.csv", "1", None),
        ("sold/1.csv", "1", None),
        ("sold/2 [copy].csv", None, "two\nlines"),
        ("sold/3.csv", "4", None),
        ("sold/_5.csv", "6", None),
    ]


def test_listings_are_enriched_flagged_and_appended_exactly_once(
    spark, awkward_dir, inbox, out
):
    listings = inbox()
    rates_df = read_monthly_rates(spark, awkward_dir)
    for batch in (
        [
            _make_listing_row(5, 1, listing_contract_date="2024-05-02"),
            _make_listing_row(5, 2, property_type="Land"),
        ],
        [_make_listing_row(1, 3, listing_contract_date="TBD", days_on_market=-1)] * 2,
    ):
        listings.deliver(*batch)
        result_df = _simulate_crash_and_restart(
            lambda: EnrichAndFlag(listings.stream, rates_df, str(out)), out
        )
    assert rows(result_df, "listing_key", "rate_30yr_fixed", "invalid_dom_flag") == [
        (1, dict(rates_df.collect())["2024-05"], False),
        *[(3, None, True)] * 2,
    ]
    assert result_df.columns == [
        *listings.stream.columns,
        *rates_df.columns,
        *FLAG_NAMES,
    ]


def test_quality_counts_accumulate_across_batches(inbox, out):
    listings = inbox()
    snapshots = []
    for batch in (
        [_make_listing_row(1, 1, latitude="34,1")],
        [_make_listing_row(2, 2), _make_listing_row(1, 3, latitude="0")],
    ):
        listings.deliver(*batch)
        counts_df = _simulate_crash_and_restart(
            lambda: QualityMonitor(listings.stream, str(out)), out
        )
        january = {
            name: counts
            for month, name, *counts in counts_df.collect()
            if month.month == 1
        }
        snapshots.append(
            (len(january), january["missing:latitude"], january["zero_coord_flag"])
        )
    assert snapshots == [(35, [1, 1], [1, 0]), (35, [2, 1], [2, 1])]


def test_correction_retracts_previous_contribution_for_key(inbox, out):
    def make_sale(month, key, county, price):
        return _make_listing_row(
            month,
            key,
            county_or_parish=county,
            close_price=price,
            close_date="2024-01-09",
        )

    def process_batch(*batch):
        sales.deliver(*batch)
        totals_df = _simulate_crash_and_restart(
            lambda: CountyMonthTotals(sales.stream, str(out)), out
        )
        CountyMonthTotals(sales.stream, str(out)).compact()
        return rows(totals_df, "county_or_parish", "n_sales", "sales_volume")

    sales = inbox()
    initial_sales = [
        make_sale(2, 1, "Alder", 1e30),
        make_sale(2, 2, "Alder", 0.1),
        make_sale(2, 3, "Cedar", 7),
    ]
    assert process_batch(*initial_sales, *initial_sales) == [
        ("Alder", 2, 1e30),
        ("Cedar", 1, 7),
    ]
    corrections = [make_sale(3, 1, "Birch", 5), make_sale(3, 3, "Birch", 7)]
    assert process_batch(*corrections) == [("Alder", 1, 0.1), ("Birch", 2, 12)]
    assert process_batch(*initial_sales, make_sale(1, 2, "Cedar", 9)) == [
        ("Alder", 1, 0.1),
        ("Birch", 2, 12),
    ]


def test_price_change_numbering_continues_across_restarts(inbox, out):
    listings = inbox()
    for batch in (
        [(1, 1, 100), (1, 1, 120), (1, 2, 50), (2, 1, 80)],
        [(3, 1, 80), (3, 2, 0), (4, 3, 10)],
        [(8, 1, 100), (9, 1, 50), (9, 2, 75), (9, 3, 10)],
    ):
        listings.deliver(
            *(
                _make_listing_row(month, key, list_price=price)
                for month, key, price in batch
            )
        )
        alerts_df = _simulate_crash_and_restart(
            lambda: PriceChangeMonitor(listings.stream, str(out)), out
        )
    assert rows(
        alerts_df, "listing_key", "change_no", "previous_price", "list_price"
    ) == [
        (1, 1, 100, 80),
        (1, 2, 80, 100),
        (1, 3, 100, 50),
        (2, 1, 50, 75),
    ]


def test_offers_and_sales_match_regardless_of_arrival_order(inbox, out):
    listings = inbox("listings")
    sales = inbox("sales")
    offers = [
        _make_listing_row(
            1, k, listing_contract_date="2023-06-01", original_list_price=10
        )
        for k in (1, 2)
    ]
    close_dates = {
        1: ["2023-05-31", "2023-06-01 08:00:00"],
        2: ["2024-05-31", "2024-06-01"],
    }
    closings = {
        k: [
            _make_listing_row(1, k, close_date=day, close_price=15)
            for day in close_dates[k]
        ]
        for k in close_dates
    }
    for offer_batch, sale_batch in (
        ([offers[0]], closings[2]),
        (offers, closings[1] + closings[2]),
    ):
        listings.deliver(*offer_batch)
        sales.deliver(*sale_batch)
        matches_df = _simulate_crash_and_restart(
            lambda: OfferSaleMatcher(listings.stream, sales.stream, str(out)), out
        )
    actual = rows(matches_df, "listing_key", "days_to_close", "price_ratio")
    assert actual == [(1, 0, 1.5), (2, 365, 1.5)]


def test_skewed_join_key_is_distributed_across_tasks(inbox, out):
    listings = inbox("listings")
    sales = inbox("sales")
    dates = {"listing_contract_date": "2024-01-02", "close_date": "2024-01-03"}
    for source, price_col in (
        (listings, "original_list_price"),
        (sales, "close_price"),
    ):
        source.deliver(
            *(
                _make_listing_row(1, 7, **dates, **{price_col: n + 1})
                for n in range(1100)
            )
        )
    job = OfferSaleMatcher(listings.stream, sales.stream, str(out))
    job.catch_up()
    rows_per_task = [
        n for _, n in job.result().groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == job.result().distinct().count() == 1100**2
    assert max(rows_per_task) < 0.35 * sum(rows_per_task)
