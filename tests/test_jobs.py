"""Tests for batch job outputs and failure recovery. All input files are synthetic."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import count_if, raise_error

from homeledger.cli import main
from homeledger.datasets import LISTING, SOLD
from homeledger.errors import IncompleteReadError, MissingColumnError, RowCountError
from homeledger.operators.flags import FLAG_NAMES
from homeledger.plans.audit import audit_landing_area
from homeledger.plans.clean import clean_listing, quarantine_flagged_sales
from homeledger.plans.compaction import compact_stored_history
from homeledger.plans.end_to_end import STAGES, build_analysis_table, run_stages
from homeledger.plans.enrich import enrich
from homeledger.plans.ingest import account_for_records, ingest, reconcile
from homeledger.plans.listing_state import CurrentListings
from homeledger.plans.load_tables import load_tables
from homeledger.plans.market_ready import market_ready_sales
from homeledger.plans.monthly_refresh import SalesHistory
from homeledger.plans.output import Output
from homeledger.plans.profile import profile_sold_market
from homeledger.sources.extracts import read_extract_folder
from homeledger.sources.literal_tables import literal_table
from homeledger.sources.rates import read_monthly_rates
from homeledger.sources.tables import read_residential, read_table
from homeledger.sources.versions import VersionedTable
from tests.helpers import read_metrics, rows, write_files

LANDING_FILES = {
    "sold/sold_202401.csv": (
        "listing_key,property_type,close_date,close_price,county_or_parish,unused\n"
        "1,Residential,2024-01-05,500000,Alder,\n"
        "2,Land,2024-01-06,90000,Alder,\n"
        "3,Residential,2024-01-07,1,Alder,,one field too many\n"
    ),
    "sold/sold_202402.csv": (
        "close_price,close_date,property_type,listing_key\n"
        "0,2024-02-01,Residential,4\n"
        '"$450,000",TBD,Residential,x\n'
    ),
    "sold/sold_202403.csv": "listing_key,property_type\n",
    "listing/listing_202401.csv": (
        "property_type,listing_contract_date,list_price,list_price,living_area,living_area\n"
        "Residential,2024-01-02,100,100.0,900,901\n"
    ),
    "rates.csv": "week,percent\n2024-01-04,6.5\n2024-01-11,6.7\n",
}


@pytest.fixture
def landing(tmp_path):
    return write_files(tmp_path / "landing", LANDING_FILES)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def _read_export(spark, path):
    return spark.read.csv(str(path), header=True, escape='"', multiLine=True)


def _files(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_ingest_writes_residential_records_and_quarantines_malformed_ones(
    spark, landing, out
):
    ingested = ingest(spark, f"{landing}/sold", str(out))
    prices = rows(ingested, "listing_key", "close_price")
    assert prices == [("1", "500000"), ("4", "0"), ("x", "$450,000")]
    assert rows(_read_export(spark, out / "malformed")) == [
        ("sold/sold_202401.csv", "3,Residential,2024-01-07,1,Alder,,one field too many")
    ]
    assert list(read_metrics(out, "row_counts").values()) == [5, 1, 4, 4, 3]


def test_reconciliation_reports_counts_for_every_file(spark, landing):
    assert rows(reconcile(spark, landing)) == [
        ("listing", None, 1, 0, 1, 1),
        ("listing", "listing/listing_202401.csv", 1, 0, 1, 1),
        ("sold", None, 5, 1, 4, 3),
        ("sold", "sold/sold_202401.csv", 3, 1, 2, 1),
        ("sold", "sold/sold_202402.csv", 2, 0, 2, 2),
        ("sold", "sold/sold_202403.csv", 0, 0, 0, 0),
    ]


def test_incomplete_file_read_fails_the_job(spark, landing, out):
    extracts = read_extract_folder(spark, f"{landing}/sold")
    incomplete = replace(extracts, contents=extracts.contents.filter("record_no != 2"))
    with pytest.raises(IncompleteReadError, match="sold/sold_202401.csv"):
        account_for_records(incomplete, Output(spark, str(out)))


def test_stages_chained_through_exports_match_end_to_end_build(
    spark, landing, out, tmp_path
):
    header = "listing_key,property_type,close_date,close_date\n"
    month_first_csv = header + "9,Residential,01/31/2024,2024-01-31\n"
    write_files(tmp_path / "landing", {"sold/sold_202404.csv": month_first_csv})
    rates_path = f"{landing}/rates.csv"
    options = ["--dataset", "sold", "--date-layout", "MM/dd/yyyy"]
    main(["ingest", f"{landing}/sold", f"{out}/1"])
    main(["profile", f"{out}/1/residential", f"{out}/2", *options])
    main(["enrich", f"{out}/2/residential", rates_path, f"{out}/3", *options])
    main(["clean", f"{out}/3/enriched", f"{out}/4", *options])
    main(["build", f"{landing}/sold", rates_path, f"{out}/all", *options])
    chained, built = (
        _read_export(spark, out / name / "cleaned") for name in ("4", "all")
    )
    assert chained.columns == ["source_file", *built.columns]
    assert rows(chained, *built.columns) == rows(built)
    month_first_sale = built.filter("listing_key = '9' AND close_date = close_date_1")
    assert rows(month_first_sale, "close_date", "rate_30yr_fixed") == [
        ("2024-01-31 00:00:00", "6.6")
    ]


def test_loaded_tables_use_declared_types_and_preserve_strings(
    spark, sample_dir, out, tmp_path
):
    types = dict(read_table(spark, sample_dir, "sold").drop("extract_month").dtypes)
    values = {
        "listing_id": "00123",
        "zoning": "1E1",
        "view_yn": "True",
        "unheard_of": "007",
    }
    names = [*types, "unheard_of"]
    text = (
        ",".join(names) + "\n" + ",".join(values.get(name, "") for name in names) + "\n"
    )
    folder = write_files(
        tmp_path / "landing", LANDING_FILES | {"sold/sold_202401.csv": text}
    )
    load_tables(spark, folder, f"{folder}/rates.csv", str(out))
    sold = read_table(spark, str(out), "sold")
    assert dict(sold.dtypes) == types | {
        "extract_month": "date",
        "unheard_of": "string",
    }
    assert rows(sold.filter("view_yn"), *values) == [("00123", "1E1", True, "007")]


def test_cli_passes_month_range_to_report(spark, awkward_dir, out):
    command = [
        "run",
        "month_end_inventory",
        awkward_dir,
        "--output-dir",
        str(out),
        "--show",
        "0",
    ]
    main([*command, "--set", "first_month=2025-02", "--set", "last_month=2025-03"])
    months = rows(
        _read_export(spark, out / "month_end_inventory").select("month_end").distinct()
    )
    assert months == [("2025-02-28",), ("2025-03-31",)]
    with pytest.raises(SystemExit, match="settings: first_month=2024-01-01"):
        main([*command, "--set", "month=2025-02"])


def test_market_ready_sales_counts_reconcile_with_input(spark, awkward_dir, out):
    prepared = market_ready_sales(spark, awkward_dir, str(out))
    sales = read_residential(spark, awkward_dir, SOLD)
    report = read_metrics(out, "preparation")
    assert (
        report["sales"] + report["superseded"] + report["without_key"] == sales.count()
    )
    assert report["outliers"] == prepared.filter("is_outlier").count()
    assert report["values_cleared"]["close_price"] > 0
    assert spark.read.parquet(str(out / "sales")).columns[:-5] == sales.columns


def test_history_compaction_reduces_file_count(spark, awkward_dir, out):
    history = compact_stored_history(spark, awkward_dir, str(out))
    report = read_metrics(out, "compaction")
    assert (
        report["n_rows"] == history.count()
        and report["files_before"] > report["files_after"]
    )
    assert len(_files(out / "history")) == report["files_after"] == 1


def test_audit_reads_the_landing_area_directly(spark, landing, out):
    audit_results = audit_landing_area(spark, landing, str(out))
    failed = rows(audit_results.filter("NOT passed"), "file_path", "missing_columns")
    assert failed == [("sold/sold_202403.csv", "close_date")]
    losses = _read_export(spark, out / "reports/coercion_losses").filter("n_lost > 0")
    assert rows(losses, "top_lost_text") == [("$450,000",), ("TBD",)]


def test_builds_analysis_table_from_raw_files(spark, landing, out):
    df = build_analysis_table(
        spark, f"{landing}/sold", f"{landing}/rates.csv", str(out), SOLD
    )
    assert "unused" not in df.columns and df.columns[-12:] == list(FLAG_NAMES)
    columns = (
        "listing_key",
        "close_date",
        "close_price",
        "rate_30yr_fixed",
        FLAG_NAMES[0],
    )
    assert rows(df, *columns) == [
        (None, None, None, None, False),
        (1, datetime(2024, 1, 5), 500000, 6.6, False),
        (4, datetime(2024, 2, 1), 0, None, True),
    ]
    assert read_metrics(out, "rate_coverage")["n_unmatched"] == 2
    assert rows(_read_export(spark, out / "reports/unmatched_rows"), "listing_key") == [
        ("4",),
        ("x",),
    ]
    assert read_metrics(out, "flag_counts")["missing_coord_flag"] == 3
    assert read_metrics(out, "shapes")["dropped_sparse"] == "unused"


def test_missing_required_date_column_raises(spark, landing, out):
    with pytest.raises(
        MissingColumnError, match="listing lacks .* listing_contract_date"
    ):
        build_analysis_table(
            spark, f"{landing}/sold", f"{landing}/rates.csv", str(out), LISTING
        )


def test_restart_reruns_only_incomplete_and_stale_stages(spark, landing, out, tmp_path):
    def run_pipeline(**options):
        return run_stages(
            spark, landing, f"{landing}/rates.csv", str(out), **options
        ).collect()

    def get_stage_mtimes():
        return {stage: _files(out / "sold" / stage) for stage in STAGES}

    assert len(run_pipeline(stop_after="pruned")) == 6
    next((out / "sold/pruned").glob("_FINISHED_*")).unlink()
    write_files(
        out / "sold/pruned", {"_shape.json": '{"n_ro', "part-9.parquet": "half written"}
    )
    before_resume = get_stage_mtimes()
    assert [tuple(row)[2:] for row in run_pipeline()] == [
        *[(4, 6), (3, 6), (3, 5), (3, 7), (3, 19)],
        *[(1, 6), (1, 6), (1, 6), (1, 8), (1, 19)],
    ]
    after_resume = get_stage_mtimes()
    assert [
        stage for stage in STAGES if after_resume[stage] == before_resume[stage]
    ] == list(STAGES[:2])

    write_files(tmp_path / "landing", {"rates.csv": "week,percent\n2024-02-01,7\n"})
    run_pipeline()
    assert [
        stage for stage in STAGES if get_stage_mtimes()[stage] == after_resume[stage]
    ] == list(STAGES[:3])
    cleaned = spark.read.parquet(str(out / "sold/cleaned"))
    assert rows(cleaned, "listing_key", "rate_30yr_fixed") == [
        (None, None),
        (1, None),
        (4, 7),
    ]


def test_load_requires_month_in_every_file_name(spark, landing, out, tmp_path):
    write_files(tmp_path / "landing", {"sold/extra.csv": "listing_key\n9\n"})
    with pytest.raises(ValueError, match="sold/extra.csv holds no month"):
        load_tables(spark, landing, f"{landing}/rates.csv", str(out))


def test_cli_loads_files_and_runs_report(spark, landing, out, capsys):
    main(["list"])
    assert "late_arrival_report" in capsys.readouterr().out
    main(["load", landing, f"{landing}/rates.csv", f"{out}/tables"])
    main(["run", "late_arrival_report", f"{out}/tables", "--output-dir", str(out)])
    assert rows(
        _read_export(spark, out / "late_arrival_report"),
        "dataset",
        "year_month",
        "n_rows",
    ) == [
        ("listing", "2024-01", "1"),
        ("sold", "2024-01", "1"),
        ("sold", "2024-02", "1"),
    ]


def test_cli_exits_with_one_line_error_on_missing_input(spark, landing, out):
    with pytest.raises(SystemExit, match="homeledger: no file in"):
        main(["ingest", f"{landing}/absent", str(out)])


def test_profile_writes_all_reports_and_pruned_table(spark, awkward_dir, out):
    [summary] = profile_sold_market(spark, awkward_dir, str(out)).collect()
    assert {path.stem for path in (out / "reports").glob("[a-z]*")} == {
        *(
            "shape",
            "property_types",
            "missing_values",
            "summary_statistics",
            "percentiles",
        ),
        *(
            "histograms",
            "density_curves",
            "box_plots",
            "outlier_shares",
            "suspicious_values",
        ),
        *("top_counties", "headlines", "first_rows"),
    }
    exported = _read_export(spark, out / "residential")
    assert exported.count() == summary.n_residential
    assert len(exported.columns) == summary.n_columns_kept
    assert (
        "lot_size_square_feet" in exported.columns
        and "tax_year" not in exported.columns
    )


def test_enrichment_writes_all_columns_and_detects_join_fan_out(
    spark, awkward_dir, out
):
    sales = read_residential(spark, awkward_dir, SOLD)
    rates = read_monthly_rates(spark, awkward_dir)
    enrich(sales, rates, SOLD, Output(spark, str(out)))
    assert _read_export(spark, out / "enriched").columns == [
        *sales.columns,
        *rates.columns,
    ]
    with pytest.raises(RowCountError):
        enrich(sales, rates.union(rates), SOLD, Output(spark, str(out)))


def test_cleaning_writes_all_rows_and_reports_metrics(spark, awkward_dir, out):
    cleaned = clean_listing(spark, awkward_dir, str(out))
    exported = _read_export(spark, out / "cleaned")
    assert exported.count() == cleaned.count() and "public_remarks" in exported.columns
    assert [name for name in exported.columns if name.endswith("_1")] == [
        "days_on_market_1"
    ]
    assert (
        read_metrics(out, "shapes")["dropped_twins"]
        == "close_date_1,latitude_1,list_price_1"
    )
    counts = cleaned.agg(*(count_if(name).alias(name) for name in FLAG_NAMES))
    assert read_metrics(out, "flag_counts") == counts.first().asDict()


def test_union_of_quarantined_and_accepted_rows_equals_input(spark, awkward_dir, out):
    quarantine_flagged_sales(spark, awkward_dir, str(out))
    accepted, quarantined = (
        spark.read.parquet(str(out / n)) for n in ("accepted", "quarantine")
    )
    combined = accepted.union(quarantined.drop("n_flags", "reasons"))
    sales = read_residential(spark, awkward_dir, SOLD)
    assert combined.count() == sales.count() and combined.exceptAll(sales).isEmpty()


def test_corrected_extract_overwrites_only_its_own_partition(spark, out):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)

    def make_sales(*records):
        schema = "extract_month date, close_date string, close_price double"
        return literal_table(spark, records, schema)

    rates = literal_table(
        spark, [("2024-01", 6.5)], "year_month string, rate_30yr_fixed double"
    )
    history = SalesHistory(Output(spark, str(out)), rates)
    history.load(
        make_sales((january, "2024-01-05", 10), (january, "2023-12-30", 5)), january
    )
    january_mtimes = _files(out / "history/extract_month=2024-01-01")

    february_sales = make_sales(
        (february, "2024-01-31", 30), (february, "2024-02-02", 7), (february, "TBD", 1)
    )
    history.load(february_sales, february)
    assert rows(history.summary()) == [
        (None, 1, 1, 1, None),
        ("2023-12", 1, 0, 5, None),
        ("2024-01", 2, 1, 20, 6.5),
        ("2024-02", 1, 1, 7, None),
    ]
    error_expr = raise_error("disk full").cast("double")
    failing_sales = (
        make_sales((january, "", 1))
        .repartition(2)
        .withColumn("close_price", error_expr)
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        history.load(failing_sales, january)
    history.load(make_sales((february, "2024-02-02", 8)), february)
    assert rows(history.summary()) == [
        ("2023-12", 1, 0, 5, None),
        ("2024-01", 1, 0, 10, 6.5),
        ("2024-02", 1, 1, 8, None),
    ]
    assert _files(out / "history/extract_month=2024-01-01") == january_mtimes


def test_merge_is_order_independent_and_failure_leaves_table_readable(
    spark, awkward_dir, out
):
    listings = read_table(spark, awkward_dir, "listing")
    full_load, incremental = (
        CurrentListings(Output(spark, str(out / name)), carried=("city",))
        for name in "ab"
    )
    expected = rows(full_load.merge(listings))
    old_batch, new_batch = (
        listings.filter(f"year(extract_month) {op} 2024") for op in ("<=", ">")
    )
    for batch in (new_batch, old_batch, old_batch):
        incremental.merge(batch)
    assert rows(incremental.read()) == expected

    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        incremental.merge(
            new_batch.withColumn("city", raise_error("disk full").cast("string"))
        )
    assert rows(incremental.read()) == expected
    for name in "ab":
        null_key_rows = VersionedTable(spark, str(out / name / "keyless")).combined()
        assert (
            null_key_rows.count() == listings.filter("listing_key IS NULL").count() > 0
        )
