"""Monthly home sales forecasts by county."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from homeledger.datasets import COUNTY_COLUMN, MONTH_COLUMN, SOLD
from homeledger.functions.dates import (
    month_from_index,
    month_label,
    month_index,
    date_to_month_index,
)
from homeledger.models.valuation import TRAIN_BEFORE
from homeledger.operators.selection import drop_incomplete
from homeledger.sources.tables import read_typed
from homeledger.workspace import materialize

TRAINING_MONTHS = 24

# Monthly exponential decay factors for weighting the trend fit and each county's market share.
_TREND_DECAY = 0.8
_SHARE_DECAY = 0.95

# Fraction of the trend slope retained in each successive forecast month.
_DAMPING = 0.7

# Prior standard deviations of year-over-year growth and of its monthly change.
_GROWTH_PRIOR = (0.15, 0.03)


def county_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = TRAIN_BEFORE,
    horizon: int = 3,
) -> DataFrame:
    """Forecast each county's sales for ``horizon`` months, alongside actual and prior-year sales.

    County-level monthly counts are mostly noise, so the forecast is top-down: the market total
    from :func:`forecast_total` is allocated in proportion to each county's recent sales.
    """
    origin = date_to_month_index(first_month)
    counts = materialize(
        drop_incomplete(read_typed(spark, data_dir, SOLD), [COUNTY_COLUMN])
        .groupBy(COUNTY_COLUMN, (month_index("close_date") - origin).alias("step"))
        .agg(expr("count(*) AS n"))
        .filter(f"step >= {-TRAINING_MONTHS} AND step < {horizon}")
    )
    train_df = counts.filter("step < 0")
    totals_by_step = dict(train_df.groupBy("step").sum("n").collect())
    steps = np.arange(-TRAINING_MONTHS, 0)
    totals = np.array([totals_by_step.get(step, 0) for step in steps], dtype=float)
    weighted_market_total = totals @ _SHARE_DECAY**-steps
    forecast_literals = ", ".join(
        f"{total}D" for total in forecast_total(totals, horizon)
    )

    forecasts = (
        train_df.groupBy(COUNTY_COLUMN)
        .agg(
            expr(
                f"sum(n * pow({_SHARE_DECAY}D, -step)) / {weighted_market_total}D AS share"
            )
        )
        .selectExpr(
            COUNTY_COLUMN,
            "share",
            f"posexplode(array({forecast_literals})) AS (step, total)",
        )
    )
    prior_year_counts = counts.selectExpr(
        COUNTY_COLUMN, "step + 12 AS step", "n AS n_year_before"
    )
    return (
        forecasts.join(counts, [COUNTY_COLUMN, "step"], "left")
        .join(prior_year_counts, [COUNTY_COLUMN, "step"], "left")
        .withColumn(MONTH_COLUMN, col("step") + origin)
        .withColumn(MONTH_COLUMN, month_from_index(MONTH_COLUMN))
        .withColumn(MONTH_COLUMN, month_label(MONTH_COLUMN))
        .selectExpr(
            COUNTY_COLUMN,
            MONTH_COLUMN,
            "coalesce(n, 0) AS actual_sales",
            "coalesce(n_year_before, 0) AS year_before_sales",
            "share * total AS forecast_sales",
        )
    )


def forecast_total(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a monthly series up to 12 months ahead as the prior-year value times growth.

    Year-over-year growth is extrapolated with a damped linear trend fitted to its recent values.
    The trend shrinks towards zero growth, more strongly when counts are small and noisy. If no
    month can be compared with the prior year, fall back to the mean of the last three months.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("the horizon must be 1 to 12 months")
    is_comparable = (totals[12:] > 0) & (totals[:-12] > 0)
    if not is_comparable.any():
        return np.full(horizon, totals[-3:].mean())
    current = totals[12:][is_comparable]
    prior_year = totals[:-12][is_comparable]
    months_ago = np.arange(len(is_comparable))[::-1][is_comparable]
    weights = _TREND_DECAY**months_ago / (1 / current + 1 / prior_year)
    design = np.column_stack([np.ones(len(months_ago)), -months_ago])
    level, slope = np.linalg.solve(
        design.T * weights @ design + np.diag(np.power(_GROWTH_PRIOR, -2)),
        design.T * weights @ np.log(current / prior_year),
    )
    damped_steps = np.cumsum(_DAMPING ** np.arange(1, horizon + 1))
    return totals[-12:][:horizon] * np.exp(level + slope * damped_steps)
