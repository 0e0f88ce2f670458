"""Test the distributed statistics against in-memory NumPy reference results."""

import numpy as np
import pandas as pd
import pytest

from homeledger.datasets import PROFILED_MEASURE_COLUMNS
from homeledger.operators.distributions import Distributions
from homeledger.operators.quantiles import frequency_table, quantiles
from homeledger.plans.price_sketches import approx_median_rollup
from homeledger.reports.measures import approx_percentile_summary, iterative_iqr_trim
from homeledger.reports.quality import flagged_row_review_sample
from homeledger.reports.structure import approx_distinct_profile
from homeledger.sources.literal_tables import literal_table
from tests import made_up_tables
from tests.comparison import query_views
from tests.helpers import executed_plan, rows
from tests.made_up_tables import NAN

PROBABILITIES = {"lowest": 0, "p1": 0.01, "third": 1 / 3, "middle": 0.5, "highest": 1}


@pytest.mark.parametrize("max_band_rows", [2, 200_000])
def test_quantiles_are_exact_for_any_distribution(spark, monkeypatch, max_band_rows):
    monkeypatch.setattr("homeledger.operators.quantiles.MAX_BAND_ROWS", max_band_rows)
    rng = np.random.default_rng(0)
    groups = {
        "long tail": rng.lognormal(13, 2, 3000),
        "both signs": np.append(rng.normal(0, 1e-3, 500), [0.0, -0.0, 5e-324, -1e300]),
        "one band": 34 + rng.random(400) * 1e-9,
        "a band within a band": np.append(34 + rng.random(400) * 1e-9, 34.001),
        "mostly ties": rng.choice([1.0, 3, 3, 3, 3, 50], 400),
        "neighbours far apart": np.array([1.0, 1e9]),
        None: np.array([7.0]),
    }
    data = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, NAN]
    ]
    df = literal_table(spark, [*data, ("no values", None)], "name string, value double")
    result_df = quantiles(frequency_table(df, ["name"]), ["name"], PROBABILITIES)
    assert ("band_3" in executed_plan(result_df)) == (max_band_rows == 2)
    actual = {name: stats for name, *stats in result_df.collect()}
    assert actual.pop("no values") == [1, 0, *[None] * 6]
    for name, values in groups.items():
        expected = np.quantile(values, list(PROBABILITIES.values()))
        counts = [len(values) + 2, len(values)]
        assert actual[name] == pytest.approx(
            [*counts, values.mean(), *expected], rel=1e-13, abs=0
        )


def test_summary_statistics_for_small_distribution(spark):
    df = literal_table(
        spark, [(1, 5), (2, 5), (3, 5), (10, 5), (None, 5)], "v int, flat int"
    )
    varying, constant = (Distributions.of({"t": df}, [name]) for name in ("v", "flat"))
    assert rows(varying.outlier_shares()) == [
        ("t", "v", 1.75, 4.75, 3, -2.75, 9.25, 1, 20)
    ]
    assert rows(varying.box_plots()) == [("t", "v", 1, 1.75, 2.5, 4.75, 4.75, 1)]
    bin_cols = ("bin_lo", "bin_hi", "n_values", "density")
    assert rows(varying.histograms(3), *bin_cols) == [
        (1, 4, 3, 1 / 4),
        (4, 7, 0, 0),
        (7, 10, 1, 1 / 12),
    ]
    assert rows(constant.histograms(), *bin_cols) == [(4.5, 5.5, 5, 1)]
    assert rows(constant.describe(), "std_value") == [(0,)]
    assert rows(constant.density_curves()) == []


def _measure_values(data_dir: str) -> dict[tuple, np.ndarray]:
    pdf = query_views("SELECT dataset, measure, v FROM measure_values", data_dir)
    return {
        (dataset, measure): pdf.v[
            (pdf.dataset == dataset) & (pdf.measure == measure)
        ].values
        for dataset in ("sold", "listing")
        for measure in PROFILED_MEASURE_COLUMNS
    }


def _expected_trim_result(values: np.ndarray) -> list:
    remaining, n_passes = values, 0
    while len(remaining):
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        low = q1 - 1.5 * (q3 - q1)
        high = q3 + 1.5 * (q3 - q1)
        in_bounds = (remaining >= low) & (remaining <= high)
        if in_bounds.all():
            return [n_passes, len(values), len(remaining), low, high, remaining.mean()]
        remaining = remaining[in_bounds]
        n_passes = n_passes + 1
    return [0, 0, 0, None, None, None]


def test_iterative_iqr_trim_matches_numpy(spark, any_dir):
    values = _measure_values(any_dir)
    actual = {
        measure: stats
        for measure, *stats in iterative_iqr_trim(spark, any_dir).collect()
    }
    assert actual == {
        m: pytest.approx(_expected_trim_result(values["listing", m]))
        for m in PROFILED_MEASURE_COLUMNS
    }


def test_approx_percentile_rank_error_is_within_tolerance(spark, any_dir):
    values = _measure_values(any_dir)
    estimates = approx_percentile_summary(spark, any_dir).collect()
    assert len(estimates) == len(values) * 7
    for dataset, measure, percentile, n, estimate in estimates:
        actual = values[dataset, measure]
        assert n == len(actual) and (estimate is None) == (n == 0)
        assert (actual < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (actual > estimate).sum() <= (1 - percentile / 100 + 0.001) * n + 1


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_sketch_median_rank_error_is_within_two_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    prices = query_views(
        """SELECT county, period, list(close_price) AS prices
           FROM sales, unnest([county_or_parish, NULL]) c(county), unnest([
               year_month[:4] || '-Q' || quarter(close_date), year_month[:4], 'all']) p(period)
           WHERE county_or_parish || year_month || close_price IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    groups = {(county, period): values for county, period, values in prices.values}
    estimates = approx_median_rollup(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for county, period, n, estimate in estimates:
        actual = groups[county, period]
        assert n == len(actual)
        assert (
            max((actual < estimate).sum(), (actual > estimate).sum()) <= 0.52 * n + 0.5
        )


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    residential_pdfs = {
        name: pd.read_parquet(f"{data_dir}/{name}.parquet").query(
            "property_type == 'Residential'"
        )
        for name in ("sold", "listing")
    }
    profile = approx_distinct_profile(spark, data_dir).collect()
    assert len(profile) == sum(len(pdf.columns) for pdf in residential_pdfs.values())
    for dataset, name, n_non_null, estimate in profile:
        column = residential_pdfs[dataset][name]
        assert n_non_null == column.count() >= estimate and (estimate == 0) == (
            n_non_null == 0
        )
        assert abs(estimate - column.nunique()) <= max(2, 0.05 * column.nunique())


def test_review_sample_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    flagged = query_views(
        """SELECT dataset, flag, list(DISTINCT listing_key) AS keys
           FROM homes, unnest(raised) f(flag) WHERE listing_key IS NOT NULL GROUP BY ALL""",
        awkward_dir,
    )
    sample = rows(flagged_row_review_sample(spark, awkward_dir))
    assert len(sample) == sum(min(25, len(keys)) for *_, keys in flagged.values)
    for dataset, flag, keys in flagged.values:
        ranks, group_sizes, sampled_keys = zip(
            *(row[2:] for row in sample if row[:2] == (dataset, flag))
        )
        assert list(ranks) == list(range(1, min(25, len(keys)) + 1))
        assert set(group_sizes) == {len(keys)}
        assert len(set(sampled_keys)) == len(sampled_keys) and set(sampled_keys) <= set(
            keys
        )

    reversed_tables = {
        name: table[::-1] for name, table in made_up_tables.awkward().items()
    }
    reversed_dir = made_up_tables.write(tmp_path, **reversed_tables)
    assert rows(flagged_row_review_sample(spark, reversed_dir)) == sample
    assert rows(flagged_row_review_sample(spark, awkward_dir, seed=1)) != sample
