"""Test closed-form fits against NumPy, and other models by their accuracy on holdout data."""

import math
import random
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from homeledger.models.anomalies import unusual_record_scores
from homeledger.models.bidding import above_list_classifier
from homeledger.models.forecast import county_sales_forecast, forecast_total
from homeledger.models.price_factors import (
    county_price_regressions,
    mix_adjusted_price_index,
)
from homeledger.models.submarkets import location_submarkets
from homeledger.models.valuation import close_price_model, impute_living_area
from tests import made_up_tables
from tests.comparison import query_views
from tests.helpers import read_metrics, rows
from tests.made_up_tables import home

PRICES = ["close_price", "list_price", "original_list_price"]
PREDICTORS = ["log_area", "bathrooms_total_integer", "year_built", "rate_30yr_fixed"]


def test_county_regressions_match_numpy(spark, any_dir):
    sales = query_views(
        """SELECT county_or_parish, ln(close_price) AS y, ln(living_area) AS log_area,
               bathrooms_total_integer, year_built, rate_30yr_fixed
           FROM sales WHERE close_price > 0 AND living_area > 0""",
        any_dir,
    ).dropna()
    expected = {}
    for county, group in sales.groupby("county_or_parish"):
        x = group[PREDICTORS] - group[PREDICTORS].mean()
        y = group.y - group.y.mean()
        slopes, residual, rank, _ = np.linalg.lstsq(x, y)
        fit = (
            [*slopes, 1 - residual[0] / (y @ y)]
            if rank == 4 and len(y) > 4
            else [None] * 5
        )
        if len(group) >= 10:
            expected[county] = pytest.approx([len(group), *fit], rel=1e-7)
    actual = county_price_regressions(spark, any_dir).collect()
    assert {county: fit for county, *fit in actual} == expected


def test_degenerate_regression_returns_nulls(spark, tmp_path):
    def make_sale(county, n, **overrides):
        values = {
            "close_price": 1e5 + n**3,
            "living_area": 900.0 + 7 * n,
            "bathrooms_total_integer": float(n % 4),
            "year_built": 1950.0 + n * n % 13,
            "close_date": f"2024-0{1 + n % 3}-15",
        }
        return home(county_or_parish=county, **values | overrides)

    sold = [
        row
        for n in range(12)
        for row in (
            make_sale("collinear", n, year_built=1990.1 + 0.3 * (n % 4)),
            make_sale("one month", n, close_date="2024-01-15"),
            make_sale("one price", n, close_price=123456.7),
            make_sale("sound", n),
        )
    ]
    rates = made_up_tables.awkward()["weekly_rates"]
    data_dir = made_up_tables.write(tmp_path, sold=sold, weekly_rates=rates)
    fits = rows(county_price_regressions(spark, data_dir))
    assert [fit.count(None) for fit in fits] == [5, 5, 5, 0]


def test_price_index_matches_dummy_variable_regression(spark, any_dir):
    sales = query_views(
        """SELECT year_month, left(postal_code, 5) AS area, ln(close_price / living_area) AS y
           FROM sales WHERE close_price > 0 AND living_area > 0 AND postal_code IS NOT NULL
               AND year_month BETWEEN '2024-01' AND '2026-03'""",
        any_dir,
    )
    months = pd.get_dummies(sales.year_month)
    design = np.hstack([months.iloc[:, 1:], pd.get_dummies(sales.area)]).astype(float)
    effects = [0, *np.linalg.lstsq(design, sales.y)[0]]
    assert rows(mix_adjusted_price_index(spark, any_dir)) == [
        (month, months[month].sum(), pytest.approx(100 * math.exp(effect), rel=1e-9))
        for month, effect in zip(months, effects)
    ]


def test_price_index_is_null_for_months_disconnected_from_base_month(spark, tmp_path):
    prices = [
        ("a", 1, 100),
        ("a", 2, 110),
        ("b", 2, 500),
        ("b", 3, 1000),
        ("c", 4, 7),
        ("c", 5, 8),
    ]
    sold = [
        home(
            postal_code=code,
            close_date=f"2024-0{month}-01",
            close_price=price,
            living_area=1,
        )
        for code, month, price in prices
    ]
    index = rows(
        mix_adjusted_price_index(spark, made_up_tables.write(tmp_path, sold=sold))
    )
    assert [value for *_, value in index] == pytest.approx([100, 110, 220, None, None])


def test_price_model_beats_county_median_baseline(spark, sample_dir, tmp_path):
    scored = close_price_model(spark, sample_dir, str(tmp_path)).toArrow().to_pandas()
    baseline = query_views(
        """WITH earlier AS (FROM sales WHERE close_price > 0 AND close_date < '2026-01-01')
           SELECT abs(coalesce(
               (SELECT median(close_price) FROM earlier
                WHERE county_or_parish = s.county_or_parish),
               (SELECT median(close_price) FROM earlier)) / close_price - 1) AS error
           FROM sales s WHERE close_price > 0 AND close_date >= '2026-01-01'""",
        sample_dir,
    ).error
    error = (scored.predicted_price / scored.close_price - 1).abs().median()
    assert error <= 0.5 * baseline.median()
    assert read_metrics(tmp_path, "errors") == pytest.approx(
        {
            "n_rows": len(baseline),
            "model_error": error,
            "baseline_error": baseline.median(),
        }
    )


def test_above_list_classifier_meets_auc_and_calibration_targets(
    spark, large_sample_dir, tmp_path
):
    scored = (
        above_list_classifier(spark, large_sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    positives, negatives = (
        scored.probability[scored.above_list == label].values for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.65
    assert scored.probability.mean() == pytest.approx(
        scored.above_list.mean(), abs=0.05
    )
    assert read_metrics(tmp_path, "quality")["area_under_roc"] == pytest.approx(auc)


def test_imputed_areas_beat_median_baseline(spark, large_sample_dir):
    estimates = impute_living_area(spark, large_sample_dir).toArrow().to_pandas()
    sales = query_views(
        "SELECT extract_month, living_area FROM sales", large_sample_dir
    )
    training = sales[
        (sales.living_area > 0) & (sales.extract_month < sales.extract_month.max())
    ]
    assert len(estimates) == len(sales) - len(training)
    holdout = estimates[estimates.row_role == "holdout"]
    baseline = (holdout.known_area - training.living_area.median()).abs().median()
    assert (
        holdout.known_area - holdout.estimated_area
    ).abs().median() <= 0.5 * baseline


def _is_holdout(row: dict) -> bool:
    return (row["close_date"] or "")[:4] in ("2026", "9999")


def _write_modified_tables(tmp_path, transform) -> str:
    """Write the edge-case tables with ``transform`` applied to each sale; return the directory."""
    tables = made_up_tables.awkward()
    return made_up_tables.write(
        tmp_path, **tables | {"sold": list(map(transform, tables["sold"]))}
    )


@pytest.mark.parametrize(
    "model, needs, hidden, estimate",
    [
        (close_price_model, "close_price", PRICES, "predicted_price"),
        (above_list_classifier, "list_price", ["close_price"], "probability"),
    ],
)
def test_predictions_are_finite_and_free_of_target_leakage(
    spark, awkward_dir, tmp_path, model, needs, hidden, estimate
):
    def triple_holdout_prices(row: dict) -> dict:
        return row | {
            name: row[name] and 3 * row[name] for name in hidden if _is_holdout(row)
        }

    before, after = (
        np.array(rows(model(spark, data_dir), estimate))
        for data_dir in (
            awkward_dir,
            _write_modified_tables(tmp_path, triple_holdout_prices),
        )
    )
    holdout_sql = f"SELECT 1 FROM sales WHERE close_price > 0 AND {needs} > 0 AND year_month >= '2026'"
    assert len(before) == len(query_views(holdout_sql, awkward_dir)) > 0
    assert np.isfinite(before).all() and (before > 0).all()
    assert after == pytest.approx(before, rel=1e-3)


def test_imputation_does_not_leak_holdout_areas(spark, awkward_dir, tmp_path):
    sold = made_up_tables.awkward()["sold"]
    latest_month = max(
        row["extract_month"] for row in sold if row["property_type"] == "Residential"
    )
    masked_dir = _write_modified_tables(
        tmp_path,
        lambda row: (
            row | {"living_area": None} if row["extract_month"] == latest_month else row
        ),
    )
    before, after = (
        np.array(rows(impute_living_area(spark, data_dir), "estimated_area"))
        for data_dir in (awkward_dir, masked_dir)
    )
    assert np.isfinite(before).all() and (before > 0).all()
    assert after == pytest.approx(before)


@pytest.mark.parametrize("n_earlier", [0, 1])
@pytest.mark.parametrize(
    "model", [close_price_model, above_list_classifier, impute_living_area]
)
def test_predictions_are_null_only_without_training_rows(
    spark, tmp_path, model, n_earlier
):
    values = {"close_price": 2e5, "list_price": 1e5, "living_area": 900.0}
    training_row = home(close_date="2025-01-01", **values)
    holdout_row = home(
        close_date="2026-02-01", extract_month=date(2026, 2, 1), **values
    )
    data_dir = made_up_tables.write(
        tmp_path, sold=[training_row] * n_earlier + [holdout_row]
    )
    [(*_, prediction)] = rows(model(spark, data_dir))
    assert math.isfinite(prediction) if n_earlier else prediction is None


def _assert_converged(sales: pd.DataFrame, k: int) -> None:
    points = sales[["latitude", "longitude"]]
    centroids = sales[["centre_latitude", "centre_longitude"]]
    assert sorted(sales.submarket.unique()) == list(range(1, k + 1))
    distances = (
        (points.values[:, None] - centroids.drop_duplicates().values) ** 2
    ).sum(axis=2)
    assert ((points.values - centroids.values) ** 2).sum(axis=1) == pytest.approx(
        distances.min(axis=1)
    )
    means = points.groupby(sales.submarket).transform("mean")
    assert np.hypot(*(means.values - centroids.values).T).max() <= 0.02


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_submarkets_converge_with_low_inertia(spark, request, tables):
    sales = (
        location_submarkets(spark, request.getfixturevalue(tables))
        .toArrow()
        .to_pandas()
    )
    _assert_converged(sales, 20)
    points = sales[["latitude", "longitude"]].values
    inertia = (
        (points - sales[["centre_latitude", "centre_longitude"]].values) ** 2
    ).sum()
    assert inertia <= 0.05 * ((points - points.mean(axis=0)) ** 2).sum()


def test_submarkets_include_all_and_only_in_region_sales(spark, awkward_dir):
    sales = location_submarkets(spark, awkward_dir).toArrow().to_pandas()
    assert len(sales) == len(
        query_views("SELECT 1 FROM sales WHERE in_region", awkward_dir)
    )
    _assert_converged(sales, 20)


@pytest.mark.parametrize("n_points", [1, 20, 45])
def test_submarkets_converge_on_few_closely_spaced_points(spark, tmp_path, n_points):
    sold = [
        home(latitude=f"34.0{n:04d}", longitude="-118") for n in range(n_points)
    ] * 3
    sales = location_submarkets(spark, made_up_tables.write(tmp_path, sold=sold))
    _assert_converged(sales.toArrow().to_pandas(), min(n_points, 20))


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    forecast = county_sales_forecast(spark, large_sample_dir).toArrow().to_pandas()
    sales = query_views(
        "SELECT county_or_parish, year_month FROM sales", large_sample_dir
    ).dropna()
    counts = sales.value_counts()
    training_counties = sales.county_or_parish[
        sales.year_month.between("2024-01", "2025-12")
    ]
    assert len(forecast) == 3 * training_counties.nunique()
    for county, month, actual, prior_year, _ in forecast.values:
        assert actual == counts.get((county, month), 0)
        assert prior_year == counts.get((county, month.replace("2026", "2025")), 0)
    errors = forecast[["forecast_sales", "year_before_sales"]].sub(
        forecast.actual_sales, axis=0
    )
    assert errors.forecast_sales.abs().sum() < errors.year_before_sales.abs().sum()


def test_backtest_beats_previous_quarter_baseline(spark, large_sample_dir):
    forecast = county_sales_forecast(
        spark, large_sample_dir, date(2025, 10, 1)
    ).toPandas()
    sales = query_views(
        "SELECT county_or_parish, year_month FROM sales", large_sample_dir
    ).dropna()
    recent = sales.county_or_parish[
        sales.year_month.between("2025-07", "2025-09")
    ].value_counts()
    baseline = forecast.county_or_parish.map(recent).fillna(0) / 3
    error = (forecast.forecast_sales - forecast.actual_sales).abs().sum()
    assert error < (baseline - forecast.actual_sales).abs().sum()


def test_forecast_does_not_leak_holdout_months(spark, awkward_dir, tmp_path):
    no_holdout_dir = _write_modified_tables(
        tmp_path, lambda row: home() if _is_holdout(row) else row
    )
    before, after = (
        [row[-1] for row in rows(county_sales_forecast(spark, data_dir))]
        for data_dir in (awkward_dir, no_holdout_dir)
    )
    assert after == pytest.approx(before)


def test_forecast_extrapolates_growth_with_shrinkage_for_small_counts():
    season = np.array([5.0, 6, 9, 10, 12, 14, 13, 12, 10, 9, 7, 6])
    low_volume, high_volume = (
        forecast_total(n * np.append(season, 1.5 * season), 3) / n for n in (1, 1e9)
    )
    assert high_volume == pytest.approx(2.25 * season[:3])
    assert (1.5 * season[:3] < low_volume).all() and (low_volume < high_volume).all()
    assert list(forecast_total(np.append(np.zeros(21), [3, 4, 5]), 2)) == [4, 4]


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    rng = random.Random(5)

    def make_normal_sale(key: int, area: float) -> dict:
        price = area * 400 * rng.lognormvariate(0, 0.1)
        prices = {"close_price": price, "list_price": price * rng.uniform(0.97, 1.03)}
        return home(
            listing_key=key,
            living_area=area,
            bedrooms_total=round(area / 700),
            **prices,
        )

    # Every injected value also occurs in normal records; only the combination is anomalous.
    sold = [make_normal_sale(key, rng.uniform(700, 5000)) for key in range(300)]
    sold.append(make_normal_sale(-1, 800) | {"close_price": 1.8e6, "list_price": 1.8e6})
    sold.append(make_normal_sale(-2, 800) | {"bedrooms_total": 7})
    sold.append(make_normal_sale(-3, 2000) | {"list_price": 1.6e6})
    # These are simple data-entry errors, which univariate outlier checks already catch.
    for key, (name, factor) in enumerate(
        product(["close_price", "living_area"], [10, 1e3, 1e-3])
    ):
        sold.append(typo := make_normal_sale(500 + key, 2500))
        typo[name] *= factor
    sold += [home(listing_key=1000), make_normal_sale(1001, 800) | {"close_price": -1}]

    scores = unusual_record_scores(spark, made_up_tables.write(tmp_path, sold=sold))
    assert rows(scores.where("is_unusual"), "listing_key", "relation") == [
        (-3, "close_to_list_price"),
        (-2, "sqft_per_bedroom"),
        (-1, "price_per_sqft"),
    ]
    assert rows(scores.where("listing_key >= 1000"), "listing_key", "score") == [
        (1000, None)
    ]
