"""Hedonic regression of a positive target on property features and location effects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit

from homeledger.datasets import COUNTY_COLUMN
from homeledger.models.features import Feature, with_feature_vector
from homeledger.operators.joins import lookup
from homeledger.sources.sinks import write_parquet
from homeledger.workspace import MaterializedTable, materialize_sized

# Location hierarchy from coarsest to finest. Each level is nested in the previous one.
_LOCATION_LEVELS = (COUNTY_COLUMN, "city", "left(postal_code, 5)")
_LOCATION_COLUMNS = [f"place_{level}" for level in range(len(_LOCATION_LEVELS))]

# Shrinkage strength: above this many rows, a location's own data outweighs its parent's effect.
_PRIOR_ROWS = 1.5

# Log residuals beyond this threshold are probably data entry errors and are downweighted.
_OUTLIER_RESIDUAL_THRESHOLD = 0.5


@dataclass(frozen=True)
class HedonicModel:
    """Models ``ln(target)`` as a linear function of a home's features plus a location effect.

    The linear part is solved with normal equations. Location effects are group means, each shrunk
    towards its parent location, so fitting takes four passes regardless of the number of locations.

    Attributes:
        features: The numeric features.
        linear: The fitted regression on the numeric features and the property subtype.
        places: ``place, weight, total``: the sum of sample weights and the weighted sum of
            training residuals for each location.
    """

    features: Sequence[Feature]
    linear: LinearRegressionModel
    places: MaterializedTable

    @classmethod
    def fit(
        cls, homes: DataFrame, target: str, features: Sequence[Feature]
    ) -> HedonicModel | None:
        """Fit on the rows with a positive, finite ``target``. Return ``None`` if there are none."""
        valid_df = homes.filter(f"{target} > 0 AND {target} < double('Infinity')")
        train_df, n_rows = materialize_sized(
            _encode_features(valid_df, features).selectExpr(
                f"ln({target}) AS actual", "features", *_LOCATION_COLUMNS
            )
        )
        if n_rows == 0:
            return None
        initial_model = cls._fit_once(
            train_df.selectExpr("*", "0D AS effect", "1D AS trust"), features
        )
        # Refit using the initial location effects, downweighting rows with large residuals.
        scaled_residual = (
            f"(actual - effect - prediction) / {_OUTLIER_RESIDUAL_THRESHOLD}"
        )
        weighted_df = initial_model._apply(train_df).withColumn(
            "trust", expr(f"1 / (1 + pow({scaled_residual}, 4))")
        )
        return cls._fit_once(weighted_df.drop("prediction"), features)

    @classmethod
    def _fit_once(cls, df: DataFrame, features: Sequence[Feature]) -> HedonicModel:
        estimator = LinearRegression(solver="normal", regParam=1e-4, weightCol="trust")
        linear_model = estimator.fit(df.withColumn("label", expr("actual - effect")))
        location_stats = (
            linear_model.transform(df)
            .selectExpr("trust", "actual - prediction AS residual", *_LOCATION_COLUMNS)
            .withColumn("place", explode(array(*_LOCATION_COLUMNS)))
            .groupBy("place")
            .agg(expr("sum(trust) AS weight"), expr("sum(trust * residual) AS total"))
        )
        return cls(features, linear_model, materialize_sized(location_stats))

    def predict(self, homes: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction to ``homes`` as ``output_column``. It is always positive and finite."""
        scored = self._apply(_encode_features(homes, self.features))
        return scored.withColumn(output_column, expr("exp(prediction + effect)")).drop(
            "features", "prediction", "effect", *_LOCATION_COLUMNS
        )

    def save(self, path: str) -> None:
        self.linear.write().overwrite().save(f"{path}/linear")
        write_parquet(self.places.table, f"{path}/places")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[Feature]
    ) -> HedonicModel:
        """Load the model saved at ``path``. ``features`` must match those used to fit it."""
        location_stats = spark.read.parquet(f"{path}/places")
        linear_model = LinearRegressionModel.load(f"{path}/linear")
        return cls(
            features,
            linear_model,
            MaterializedTable(location_stats, location_stats.count()),
        )

    def _apply(self, df: DataFrame) -> DataFrame:
        """Add the linear ``prediction`` and the ``effect`` of the most specific known location."""
        scored = self.linear.transform(df).withColumn("effect", lit(0.0))
        shrunk_effect = f"(total + {_PRIOR_ROWS}D * effect) / (weight + {_PRIOR_ROWS}D)"
        for location_column in _LOCATION_COLUMNS:
            location_stats = self.places._replace(
                table=self.places.table.withColumnRenamed("place", location_column)
            )
            joined = lookup(scored, location_stats, [location_column], key_source=df)
            joined = joined.withColumn(
                "effect", expr(f"coalesce({shrunk_effect}, effect)")
            )
            scored = joined.drop("weight", "total")
        return scored


def _encode_features(homes: DataFrame, features: Sequence[Feature]) -> DataFrame:
    location_key_exprs = [
        f"xxhash64({level}, {', '.join(_LOCATION_LEVELS[: level + 1])}) AS {name}"
        for level, name in enumerate(_LOCATION_COLUMNS)
    ]
    return with_feature_vector(
        homes.selectExpr("*", *location_key_exprs), features, ["property_sub_type"], 128
    )
