"""Geographic submarkets derived by clustering sale locations, independent of county boundaries."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, desc, expr

from homeledger.datasets import COORDINATE_COLUMNS, SOLD
from homeledger.functions.geo import REGION_BOUNDS
from homeledger.sources.tables import read_typed
from homeledger.workspace import materialize_sized

Point = tuple[float, float]

GRID_DEGREES = 0.02
CONVERGENCE_TOLERANCE_DEGREES = 0.01

_WEIGHTED_CENTROID_EXPRS = [
    f"sum(n * {name}) / sum(n) AS {name}" for name in COORDINATE_COLUMNS
]


def location_submarkets(
    spark: SparkSession, data_dir: str, k: int = 20, seed: int = 0
) -> DataFrame:
    """Assign each sale in the region to a k-means cluster, numbered from south to north."""
    sales = read_typed(spark, data_dir, SOLD).filter(REGION_BOUNDS.contains())
    sales = sales.select("listing_key", *COORDINATE_COLUMNS)
    return _with_nearest_centre(sales, fit_cluster_centres(sales, k, seed)).drop(
        "squared_distance"
    )


def fit_cluster_centres(df: DataFrame, k: int, seed: int = 0) -> list[Point]:
    """Return the centres of ``k`` non-empty clusters, or all distinct points if at most ``k`` exist.

    Most k-means iterations run on weighted grid cells, whose count is bounded by the size of the
    region. Only the last one or two iterations scan every point.
    """
    points, n_points = materialize_sized(
        df.groupBy(*COORDINATE_COLUMNS).agg(expr("count(*) AS n"))
    )
    if n_points <= k:
        return _collect_points(points)

    centres = _fit_grid_centres(points, k, seed)
    while True:
        assigned = _with_nearest_centre(points, centres)
        clusters = (
            assigned.groupBy("submarket")
            .agg(*map(expr, _WEIGHTED_CENTROID_EXPRS))
            .collect()
        )
        means = {
            centres[row.submarket - 1]: (row.latitude, row.longitude)
            for row in clusters
        }
        if len(means) < k:
            farthest_points = assigned.orderBy(
                desc("squared_distance"), *COORDINATE_COLUMNS
            )
            centres = [*means, *_collect_points(farthest_points.limit(k - len(means)))]
        elif all(
            math.dist(*centre_pair) <= CONVERGENCE_TOLERANCE_DEGREES
            for centre_pair in means.items()
        ):
            return sorted(centres)
        else:
            centres = list(means.values())
        centres.sort()


def _collect_points(small_df: DataFrame) -> list[Point]:
    return sorted(map(tuple, small_df.select(*COORDINATE_COLUMNS).collect()))


def _fit_grid_centres(points: DataFrame, k: int, seed: int) -> list[Point]:
    cell_keys = [
        expr(f"floor({name} / {GRID_DEGREES}) AS cell_{name}")
        for name in COORDINATE_COLUMNS
    ]
    cells, n_cells = materialize_sized(
        points.groupBy(*cell_keys)
        .agg(expr("sum(n) AS weight"), *map(expr, _WEIGHTED_CENTROID_EXPRS))
        .orderBy(*COORDINATE_COLUMNS)
    )
    if n_cells <= k:
        return _collect_points(cells)
    cells = cells.withColumn("features", array_to_vector(array(*COORDINATE_COLUMNS)))
    estimator = KMeans(
        k=k,
        seed=seed,
        weightCol="weight",
        maxIter=50,
        tol=CONVERGENCE_TOLERANCE_DEGREES / 2,
    )
    return sorted(
        tuple(centre.tolist()) for centre in estimator.fit(cells).clusterCenters()
    )


def _with_nearest_centre(df: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the 1-based index, coordinates and squared distance of each row's nearest centre."""
    distances = ", ".join(
        f"pow(latitude - ({latitude}D), 2) + pow(longitude - ({longitude}D), 2)"
        for latitude, longitude in centres
    )
    latitudes, longitudes = (
        ", ".join(f"{c[axis]}D" for c in centres) for axis in (0, 1)
    )
    return (
        df.selectExpr("*", f"CAST(array({distances}) AS ARRAY<DOUBLE>) AS distances")
        .selectExpr("*", "array_min(distances) AS squared_distance")
        .selectExpr(
            "*", "int(array_position(distances, squared_distance)) AS submarket"
        )
        .selectExpr(
            "* EXCEPT (distances)",
            f"double(array({latitudes})[submarket - 1]) AS centre_latitude",
            f"double(array({longitudes})[submarket - 1]) AS centre_longitude",
        )
    )
