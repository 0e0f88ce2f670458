"""Test physical plan properties that results and timings on small tables cannot reveal."""

import os
import re
from types import SimpleNamespace

import pytest

from homeledger.datasets import SOLD
from homeledger.operators import joins
from homeledger.plans.enrich import with_rates
from homeledger.plans.profile import profile_sold_market
from homeledger.reports import activity, measures, prices, structure
from homeledger.sources.rates import read_monthly_rates
from homeledger.sources.tables import read_residential
from homeledger.workspace import (
    MaterializedTable,
    materialize,
    materialize_and_clean_up,
    shared_folder,
)
from tests.helpers import executed_plan


def _scanned_columns(plan: str, path: str) -> list[set[str]]:
    """Return the columns read by each Parquet scan under ``path``."""
    scans = re.findall(rf"FileScan parquet \[(.*?)\].*{re.escape(path)}", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@pytest.fixture
def all_plans(spark, monkeypatch, settings):
    """Return a function that runs a report and captures its intermediate and final plans."""
    plans, df_class = [], type(spark.range(0))

    def record_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    settings("spark.sql.maxMetadataStringLength", 1000)
    monkeypatch.setattr(df_class, "write", property(record_plan(df_class.write.fget)))
    for name in ("collect", "count", "toArrow"):
        monkeypatch.setattr(df_class, name, record_plan(getattr(df_class, name)))

    def capture_plans(report, data_dir: str) -> str:
        report(spark, data_dir).collect()
        return "\n".join(plans)

    return capture_plans


@pytest.mark.parametrize("limit", [0, 1000])
def test_medians_prune_columns_and_scan_once_without_collecting_groups(
    all_plans, monkeypatch, sample_dir, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    plan = all_plans(prices.county_median_prices, sample_dir)
    common_cols = {"property_type", "county_or_parish"}
    assert _scanned_columns(plan, sample_dir) == [
        common_cols | {"close_price"},
        common_cols | {"list_price"},
    ]
    assert plan.count("EqualTo(property_type,Residential)") == 2
    assert not re.search("percentile|collect_list", plan)
    assert ("Broadcast" in plan) == (limit > 0)


def test_market_profile_scans_table_five_times(all_plans, sample_dir):
    plan = all_plans(profile_sold_market, sample_dir)
    preview_scans = re.findall(r"Limit 5\s+\+- Coalesce 1\s+\+- FileScan", plan)
    assert len(_scanned_columns(plan, sample_dir)) - len(preview_scans) == 5


@pytest.mark.parametrize(
    "report",
    [
        structure.schema_profile,
        structure.missing_value_report,
        measures.describe_measures,
        measures.iqr_outlier_share,
        measures.box_plot_summary,
        measures.measure_histograms,
        measures.measure_density_curves,
    ],
)
def test_profiles_scan_each_table_once_without_python_udfs_or_cross_joins(
    all_plans, sample_dir, report
):
    plan = all_plans(report, sample_dir)
    assert len(_scanned_columns(plan, sample_dir)) == 2
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_enrichment_shuffles_only_the_rates(spark, settings, sample_dir):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    sales_df = read_residential(spark, sample_dir, SOLD)
    rates_df = read_monthly_rates(spark, sample_dir)
    plan = executed_plan(with_rates(sales_df, rates_df, SOLD))
    facts_side, rates_side = plan.split("BroadcastExchange")
    assert "Exchange" not in facts_side and "observation_date" in rates_side


def test_top_offices_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = executed_plan(activity.office_market_share(spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_large_lookup_scans_fact_table_without_materializing_it(
    spark, monkeypatch, sample_dir
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    lookup_table = MaterializedTable(spark.range(5).toDF("listing_key"), 5)
    joined_df = joins.lookup(
        read_residential(spark, sample_dir, SOLD), lookup_table, ["listing_key"]
    )
    scans = _scanned_columns(executed_plan(joined_df.select("city")), "sold.parquet")
    assert scans == [{"listing_key", "property_type", "city"}]


def test_materialize_and_clean_up_deletes_intermediate_files(spark):
    intermediate_files = []

    def build():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(
            path.removeprefix("file://") for path in intermediate_df.inputFiles()
        )
        assert all(map(os.path.exists, intermediate_files))
        return intermediate_df

    assert materialize_and_clean_up(spark, build).table.count() == 3
    assert intermediate_files and not any(map(os.path.exists, intermediate_files))


def test_cluster_requires_checkpoint_dir():
    def make_fake_session(master: str, conf: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/a/"}))
        == "hdfs:/a"
    )
    assert shared_folder(make_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))
