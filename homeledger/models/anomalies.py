"""Detect records whose values are individually plausible but inconsistent with each other."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, when

from homeledger.datasets import (
    COUNTY_COLUMN,
    DATASETS,
    DATE_COLUMNS,
    MEASURE_COLUMNS,
    Dataset,
)
from homeledger.operators.distributions import Distributions
from homeledger.operators.flags import (
    DATE_FLAGS,
    NUMERIC_FLAGS,
    add_flags,
    any_flag_sql,
)
from homeledger.operators.joins import lookup
from homeledger.operators.quantiles import QUARTILES, frequency_table, quantiles
from homeledger.operators.selection import union_datasets, melt
from homeledger.sources.tables import read_typed
from homeledger.workspace import materialize, materialize_sized, run_concurrently


class RatioSpec(NamedTuple):
    """A ratio between two values of a record that is stable across similar homes.

    ``min_spread`` is a floor on the robust standard deviation of the log ratio. It matters when
    most records have exactly the same ratio.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float

    @property
    def log_ratio(self) -> str:
        """SQL expression for the log ratio, which is null unless both values are positive."""
        return f"nanvl(ln({self.numerator}) - ln({self.denominator}), NULL)"


RATIO_SPECS = (
    RatioSpec(
        "price_per_sqft", "coalesce(close_price, list_price)", "living_area", 0.15
    ),
    RatioSpec("close_to_list_price", "close_price", "list_price", 0.05),
    RatioSpec("list_to_original_price", "list_price", "original_list_price", 0.06),
    RatioSpec("sqft_per_bedroom", "living_area", "bedrooms_total + 1", 0.15),
    RatioSpec("sqft_per_bathroom", "living_area", "bathrooms_total_integer + 1", 0.15),
    RatioSpec(
        "bathrooms_per_bedroom",
        "bathrooms_total_integer + 1",
        "bedrooms_total + 1",
        0.2,
    ),
    RatioSpec(
        "lot_sqft_to_acres", "lot_size_square_feet", "43560 * lot_size_acres", 0.05
    ),
    RatioSpec(
        "days_on_market_to_dates",
        "days_on_market + 30",
        "datediff(purchase_contract_date, listing_contract_date) + 30",
        0.15,
    ),
)

ANOMALY_SCORE_THRESHOLD = 5
MIN_PEERS = 30

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_RATIO_NAMES = [spec.name for spec in RATIO_SPECS]
_PEER_GROUP_COLUMNS = ["dataset", COUNTY_COLUMN, "property_sub_type"]


def unusual_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score residential records that have no numeric or date flag, ignoring univariate outliers."""
    columns = [
        "listing_key",
        "extract_month",
        COUNTY_COLUMN,
        "property_sub_type",
        *MEASURE_COLUMNS,
        *DATE_COLUMNS,
    ]
    tables = {
        d.name: read_typed(spark, data_dir, d).selectExpr(*columns) for d in DATASETS
    }
    fences = Distributions.of(tables, MEASURE_COLUMNS).fences().collect()
    value_flags = (*NUMERIC_FLAGS, *DATE_FLAGS)

    def clean_dataset(dataset: Dataset) -> DataFrame:
        valid_df = add_flags(tables[dataset.name], value_flags).filter(
            f"NOT {any_flag_sql(value_flags)}"
        )
        dataset_fences = [
            fence
            for fence in fences
            if fence.dataset == dataset.name and fence.q1 is not None
        ]
        return valid_df.withColumns(
            {fence.measure: _null_if_outlier(fence) for fence in dataset_fences}
        )

    return score(union_datasets(clean_dataset))


def _null_if_outlier(fence: Row) -> Column:
    """Return the measure's value, or null if it is a univariate outlier.

    Tukey's lower fence is usually negative, so it is also applied on the log scale to catch values
    with a missing digit.
    """
    lower_bound = fence.lower_bound
    if fence.q1 > 0:
        lower_bound = max(lower_bound, fence.q1 * (fence.q1 / fence.q3) ** 1.5)
    value = col(fence.measure)
    return when(value.between(lower_bound, fence.upper_bound), value)


def score(records: DataFrame) -> DataFrame:
    """Score each record by its most anomalous ratio within its county and property subtype.

    ``score`` is an absolute robust z-score. To support manual review, ``relation`` names the ratio,
    ``observed`` is its value and ``usual`` is the peer median. Records with too few peers are
    compared with their entire dataset instead.
    """
    ratios = records.selectExpr(
        *_PEER_GROUP_COLUMNS,
        "listing_key",
        "extract_month",
        *(f"{r.log_ratio} AS {r.name}" for r in RATIO_SPECS),
    )
    # Rounding log ratios to 0.01 (1% of the ratio) leaves a few hundred distinct values per group.
    rounded = melt(ratios, _PEER_GROUP_COLUMNS, _RATIO_NAMES).withColumn(
        "value", expr("rint(value * 100) / 100")
    )
    counts = materialize(frequency_table(rounded, [*_PEER_GROUP_COLUMNS, "measure"]))
    peer_quartiles, dataset_quartiles = run_concurrently(
        records.sparkSession,
        lambda: materialize_sized(
            _compute_quartiles(counts, _PEER_GROUP_COLUMNS, "local", MIN_PEERS)
        ),
        lambda: materialize_sized(
            _compute_quartiles(counts, ["dataset"], "overall", 1)
        ),
    )
    score_exprs = []
    for name, _, _, min_spread in RATIO_SPECS:
        q1, median, q3 = (
            f"coalesce(local.{name}, overall.{name})[{i}]" for i in range(3)
        )
        spread = f"greatest(({q3} - {q1}) / {_NORMAL_IQR}, {min_spread})"
        score_exprs.append(
            f"struct(abs({name} - {median}) / {spread} AS score,"
            f" nvl2({name}, '{name}', NULL) AS relation,"
            f" exp({name}) AS observed, nvl2({name}, exp({median}), NULL) AS usual)"
        )
    return (
        lookup(
            lookup(ratios, peer_quartiles, _PEER_GROUP_COLUMNS),
            dataset_quartiles,
            ["dataset"],
        )
        .withColumn("worst", expr(f"greatest({', '.join(score_exprs)})"))
        .select("dataset", "listing_key", "extract_month", "worst.*")
        .withColumn(
            "is_unusual", expr(f"coalesce(score > {ANOMALY_SCORE_THRESHOLD}, false)")
        )
    )


def _compute_quartiles(
    counts: DataFrame, keys: list[str], name: str, min_values: int
) -> DataFrame:
    """Build a per-group struct ``name`` of quartiles for ratios with ``min_values`` or more values."""
    fields = ", ".join(
        f"max(IF(measure = '{ratio_name}', array(q1, median, q3), NULL)) AS {ratio_name}"
        for ratio_name in _RATIO_NAMES
    )
    return (
        quantiles(counts, [*keys, "measure"], QUARTILES)
        .filter(f"n_values >= {min_values}")
        .groupBy(*keys)
        .agg(expr(f"struct({fields}) AS {name}"))
    )
