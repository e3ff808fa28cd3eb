"""K-means clustering that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, count, expr, lit, struct

from callmetrics.operators.frames import run_concurrently
from callmetrics.sources.scratch import materialize

Point = tuple[float, ...]


def fit_kmeans(
    df: DataFrame, feature_cols: Sequence[str], k: int, restarts: int = 2
) -> Column:
    """Fit k-means on non-null double ``feature_cols`` and return the cluster id as an expression.

    Duplicate points are collapsed and weighted by their count. The best of several seeded runs is
    kept. Clusters are numbered from 0 by the sum of their centroid's coordinates, and none is
    empty if there are enough distinct points.
    """
    points = materialize(df.groupBy(*feature_cols).agg(count("*").alias("weight")))
    centroids = [tuple(point) for point in points.select(*feature_cols).take(k + 1)]
    if len(centroids) > k:
        centroids = _reseed_empty_clusters(
            points, feature_cols, _best_fit(points, feature_cols, k, restarts), k
        )
    return (
        _nearest_centroid(feature_cols, sorted(centroids, key=lambda c: (sum(c), c)))
        if centroids
        else lit(0)
    )


def _best_fit(
    points: DataFrame, feature_cols: Sequence[str], k: int, restarts: int
) -> list[Point]:
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(points)
    models = run_concurrently(
        points.sparkSession,
        lambda seed: KMeans(k=k, seed=seed, weightCol="weight", tol=0.02).fit(vectors),
        range(restarts),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centroid.tolist()) for centroid in best_model.clusterCenters()]


def _reseed_empty_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: list[Point], k: int
) -> list[Point]:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    while True:
        # The collect is bounded: one row per non-empty cluster.
        non_empty_clusters = (
            points.groupBy(_nearest_centroid(feature_cols, centroids).alias("cluster"))
            .agg(
                F.max(
                    struct(
                        array_min(_squared_distances(feature_cols, centroids)),
                        *feature_cols,
                    )
                ).alias("farthest")
            )
            .collect()
        )
        if len(non_empty_clusters) == k:
            return centroids
        _, *farthest_point = max(row.farthest for row in non_empty_clusters)
        centroids = [
            *(centroids[row.cluster] for row in non_empty_clusters),
            tuple(farthest_point),
        ]


def _squared_distances(
    feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({column} - {value!r}D, 2)"
            for column, value in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Column:
    distances = _squared_distances(feature_cols, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
