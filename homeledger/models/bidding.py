"""Classifier for the probability that a home sells above list price."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from homeledger.datasets import COUNTY_COLUMN, RATE_COLUMN, SOLD
from homeledger.models.features import (
    LIST_PRICE,
    LIVING_AREA,
    Feature,
    with_feature_vector,
)
from homeledger.models.valuation import TRAIN_BEFORE
from homeledger.operators.enrichment import join_monthly
from homeledger.operators.quantiles import running_totals
from homeledger.plans.output import Output
from homeledger.sources.rates import read_monthly_rates
from homeledger.sources.tables import read_typed
from homeledger.workspace import materialize_sized

_FEATURES = (
    Feature("days_on_market", 0, 2000, "ln(({} + 1) / 20)"),
    Feature("days_on_market", 0, 2000, "exp(-{} / 20) - 0.4"),
    Feature("try_divide(list_price, original_list_price)", 0.5, 2, "signum({} - 1)"),
    Feature(RATE_COLUMN, 0, 20, "{} - 6"),
    LIST_PRICE,
    LIVING_AREA,
)

# Regularization strength as an equivalent row count, so it only affects small counties.
_PRIOR_STRENGTH = 4


def above_list_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on sales before ``train_before`` and predict which later ones close above list price.

    The model is a logistic regression on days on market, price changes, rate, list price, living
    area, county and property subtype. It is saved as ``model``. The ``quality`` report contains
    ranking and calibration metrics for the later sales.
    """
    output = Output.at(spark, output_dir)
    sales = read_typed(spark, data_dir, SOLD).filter(
        "close_price > 0 AND list_price > 0"
    )
    sales = join_monthly(sales, "close_date", read_monthly_rates(spark, data_dir))
    sales = with_feature_vector(
        sales, _FEATURES, [COUNTY_COLUMN, "property_sub_type"], 2048
    ).selectExpr(
        "listing_key",
        "close_price > list_price AS above_list",
        "features",
        f"close_date < TIMESTAMP_NTZ'{train_before}' AS is_earlier",
    )
    training = materialize_sized(
        sales.filter("is_earlier").selectExpr("double(above_list) AS label", "features")
    )
    test_df = sales.filter("NOT is_earlier")
    if training.n_rows == 0:
        return test_df.selectExpr(
            "listing_key", "above_list", "double(NULL) AS probability"
        )

    estimator = LogisticRegression(
        family="binomial",
        regParam=_PRIOR_STRENGTH / training.n_rows,
        maxIter=50,
        tol=1e-4,
    )
    estimator.fit(training.table).write().overwrite().save(output.path("model"))
    # Reload the model: the fitted one references the session, so it cannot be serialized to tasks.
    scored = LogisticRegressionModel.load(output.path("model")).transform(test_df)
    probability = vector_to_array("probability")[1].alias("probability")
    predictions = output.store(
        "chances", scored.select("listing_key", "above_list", probability)
    ).table
    output.report_figures(
        "quality", compute_ranking_metrics(predictions, "above_list", "probability")
    )
    return predictions


def compute_ranking_metrics(
    predictions: DataFrame, label_column: str, probability_column: str
) -> dict:
    """Return the row count, exact ROC AUC, observed positive rate and mean predicted probability."""
    label_counts = predictions.groupBy(col(probability_column).alias("value")).agg(
        count_if(label_column).alias("hits"),
        count_if(~col(label_column)).alias("misses"),
    )
    concordant_pairs_sql = "sum(hits * (misses_through - misses / 2))"
    metrics = running_totals(label_counts, [], ["misses"]).selectExpr(
        "coalesce(sum(hits + misses), 0) AS n_rows",
        f"try_divide({concordant_pairs_sql}, double(sum(hits)) * sum(misses)) AS area_under_roc",
        "sum(hits) / sum(hits + misses) AS true_share",
        "sum(value * (hits + misses)) / sum(hits + misses) AS mean_probability",
    )
    return metrics.first().asDict()
