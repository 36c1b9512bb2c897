"""MLlib estimators whose fitted models come back as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_distinct,
    exp,
    lit,
    struct,
)

# Just enough of a penalty to keep collinear or separable inputs solvable.
REG_PARAM = 1e-4

# Seeding draws per partition, so the layout must follow from the data and not from the cluster.
KMEANS_MIN_PARTITIONS = 4
KMEANS_ROWS_PER_PARTITION = 200_000

Point = tuple[float, ...]


def fit_linear(training: DataFrame, features: Sequence[str], label: str) -> Column:
    """The least-squares prediction of ``label``, or 0 if there is nothing to learn from."""
    if training.isEmpty():
        return lit(0.0)
    estimator = LinearRegression(labelCol=label, regParam=REG_PARAM, solver="normal")
    model = estimator.fit(training.select(label, _feature_vector(features)))
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic(training: DataFrame, features: Sequence[str], label: str) -> Column:
    """The probability that ``label`` is 1, or one half if there is nothing to learn from."""
    if training.isEmpty():
        return lit(0.5)
    estimator = LogisticRegression(
        labelCol=label, regParam=REG_PARAM, family="binomial"
    )
    model = estimator.fit(training.select(label, _feature_vector(features)))
    return 1 / (
        1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def fit_clusters(points: DataFrame, features: Sequence[str], clusters: int) -> Column:
    """The k-means cluster of a row, numbered from 0 in the order of the centres.

    No cluster is empty, there are fewer than asked for only if distinct points run out, and every
    point is nearest to the mean of its own cluster. ``points`` is read often; checkpoint it.
    """
    rows, distinct = points.agg(count(lit(1)), count_distinct(*features)).first()
    clusters = min(clusters, distinct)
    if clusters < 2:
        return lit(0)
    partitions = KMEANS_MIN_PARTITIONS + rows // KMEANS_ROWS_PER_PARTITION
    laid_out = points.repartition(partitions, *features)
    vectors = laid_out.sortWithinPartitions(*features).select(_feature_vector(features))
    model = KMeans(k=clusters, seed=0, maxIter=300, tol=0.0).fit(vectors)
    centres = sorted(tuple(centre.tolist()) for centre in model.clusterCenters())

    # MLlib may stop early or leave a cluster empty. Usually one pass shows that it did neither.
    tried = []
    while centres not in tried:
        tried.append(centres)
        centres = _update_centroids(points, features, centres, clusters)
    return _nearest_centroid(features, centres)["index"]


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def _linear_predictor(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(intercept))


def _nearest_centroid(features: Sequence[str], centres: Sequence[Point]) -> Column:
    """The squared ``distance`` and the ``index`` of the nearest centre."""

    def distance(centre: Point) -> Column:
        return sum(
            (col(name) - value) ** 2
            for name, value in zip(features, centre, strict=True)
        )

    choices = (
        struct(distance(centre).alias("distance"), lit(index).alias("index"))
        for index, centre in enumerate(centres)
    )
    return array_min(array(*choices))


def _update_centroids(
    points: DataFrame, features: Sequence[str], centres: list[Point], clusters: int
) -> list[Point]:
    """The means of the clusters, and the worst-served point as well if a cluster is missing."""
    means = (
        points.groupBy(_nearest_centroid(features, centres)["index"])
        .avg(*features)
        .collect()
    )
    improved = [tuple(row[1:]) for row in means]
    if len(improved) < clusters:
        farthest_first = _nearest_centroid(features, improved)["distance"].desc()
        improved.append(
            tuple(points.select(*features).orderBy(farthest_first, *features).first())
        )
    return sorted(improved)
