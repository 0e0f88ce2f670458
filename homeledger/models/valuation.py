"""Close price prediction and living area imputation using hedonic models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull

from homeledger.datasets import COUNTY_COLUMN, SOLD
from homeledger.models import features
from homeledger.models.hedonic import HedonicModel
from homeledger.operators.joins import lookup
from homeledger.operators.quantiles import group_median, group_medians
from homeledger.operators.selection import drop_incomplete
from homeledger.plans.output import Output
from homeledger.sources.tables import read_typed
from homeledger.workspace import materialize_sized

TRAIN_BEFORE = date(2026, 1, 1)

_HOME_FEATURES = (
    features.BEDROOMS,
    features.BATHROOMS,
    features.LOT_SIZE,
    features.YEAR_BUILT,
)


def close_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on sales before ``train_before`` and predict the close price of later sales.

    No prices from the later sales are used as inputs. The model is saved as ``model`` and reloaded
    for scoring. The ``errors`` report compares it with a county median baseline.
    """
    output = Output.at(spark, output_dir)
    sales = read_typed(spark, data_dir, SOLD).filter("close_price > 0")
    train_df = sales.filter(f"close_date < TIMESTAMP_NTZ'{train_before}'")
    test_df = sales.filter(f"close_date >= TIMESTAMP_NTZ'{train_before}'")
    years_since_cutoff = features.Feature(
        f"datediff(close_date, DATE'{train_before}') / 365", -10, 2, "{}"
    )
    model_features = (features.LIVING_AREA, *_HOME_FEATURES, years_since_cutoff)

    model = HedonicModel.fit(train_df, "close_price", model_features)
    if model is None:
        return test_df.selectExpr(
            "listing_key", "close_price", "double(NULL) AS predicted_price"
        )
    model.save(output.path("model"))
    saved_model = HedonicModel.load(spark, output.path("model"), model_features)
    predictions = saved_model.predict(test_df, "predicted_price").select(
        "listing_key", COUNTY_COLUMN, "close_price", "predicted_price"
    )
    valuations = output.store("valuations", predictions).table
    output.report_figures("errors", _compute_median_errors(valuations, train_df))
    return valuations.drop(COUNTY_COLUMN)


def _compute_median_errors(valuations: DataFrame, train_df: DataFrame) -> dict:
    """Return the median absolute relative error of the model and of the training median baseline."""
    county_medians = group_median(
        drop_incomplete(train_df, [COUNTY_COLUMN]), [COUNTY_COLUMN], "close_price"
    )
    overall_median = group_median(train_df, [], "close_price").select("median").scalar()
    errors = (
        lookup(
            valuations,
            materialize_sized(county_medians.select(COUNTY_COLUMN, "median")),
            [COUNTY_COLUMN],
        )
        .withColumn("baseline_price", coalesce("median", overall_median))
        .selectExpr(
            "abs(predicted_price / close_price - 1) AS model",
            "abs(baseline_price / close_price - 1) AS baseline",
        )
    )
    medians = group_medians(
        errors, [], {"model_error": "model", "baseline_error": "baseline"}
    )
    return medians.first().asDict()


def impute_living_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the living area where it is missing or invalid (``row_role`` is ``impute``).

    The latest extract is held out from training. Its rows with a known area are also scored
    (``row_role`` is ``holdout``), so that imputation accuracy can be evaluated.
    """
    sales = read_typed(spark, data_dir, SOLD).selectExpr(
        "* EXCEPT (living_area)", "IF(living_area > 0, living_area, NULL) AS known_area"
    )
    is_latest = col("extract_month") == sales.agg(F.max("extract_month")).first()[0]
    model = HedonicModel.fit(
        sales.filter(~is_latest), "known_area", (features.CLOSE_PRICE, *_HOME_FEATURES)
    )
    scoring_df = sales.filter(is_latest | isnull("known_area"))
    if model is None:
        predictions = scoring_df.selectExpr("*", "double(NULL) AS estimated_area")
    else:
        predictions = model.predict(scoring_df, "estimated_area")
    return predictions.selectExpr(
        "listing_key",
        "extract_month",
        "nvl2(known_area, 'holdout', 'impute') AS row_role",
        "known_area",
        "estimated_area",
    )
