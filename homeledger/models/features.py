"""Feature engineering that is robust to missing values and data entry errors."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame


class Feature(NamedTuple):
    """A numeric model feature.

    Attributes:
        source: A SQL expression over typed columns.
        low, high: The inclusive valid range. Values outside it are treated as missing.
        shape: A SQL transform with ``{}`` as the source placeholder, about 0 for a typical home.
    """

    source: str
    low: float
    high: float
    shape: str


LIVING_AREA = Feature("living_area", 150, 15_000, "ln({} / 1700)")
LOT_SIZE = Feature("lot_size_acres", 0.005, 200, "ln({} / 0.17)")
BEDROOMS = Feature("bedrooms_total", 0, 12, "ln(({} + 1) / 4)")
BATHROOMS = Feature("bathrooms_total_integer", 1, 12, "ln(({} + 1) / 3)")
YEAR_BUILT = Feature("year_built", 1850, 2040, "({} - 1985) / 25")
CLOSE_PRICE = Feature("close_price", 30_000, 30_000_000, "ln({} / 750000)")
LIST_PRICE = CLOSE_PRICE._replace(source="list_price")


def with_feature_vector(
    df: DataFrame,
    features: Sequence[Feature],
    categorical_columns: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Add a ``features`` vector of numeric features, missing indicators and hashed categories.

    Categorical columns are hashed into ``n_buckets`` buckets. Feature hashing needs no fit or
    collect step, and it tolerates categories that were not seen in training.
    """
    feature_exprs = {}
    for index, (source, low, high, transform) in enumerate(features):
        in_range = f"{source} >= {low} AND {source} <= {high}"
        feature_exprs[f"input_{index}"] = (
            f"IF({in_range}, {transform.format(f'({source})')}, 0D)"
        )
        feature_exprs[f"lacks_{index}"] = f"IF({in_range}, 0D, 1D)"
    df = df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    )
    hasher = FeatureHasher(
        inputCols=list(categorical_columns), outputCol="slots", numFeatures=n_buckets
    )
    assembler = VectorAssembler(
        inputCols=[*feature_exprs, "slots"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df)).drop(*feature_exprs, "slots")
