"""Climate zones: locations clustered by their January and July weather."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
    when,
)

from cirrolake.schemas import PRECIPITATION, TEMP_MAX
from cirrolake.sources.scratch import materialize

# Each feature is the mean of a metric over all days of one calendar month.
FEATURES = {
    "january_temp_max_c": (1, TEMP_MAX),
    "july_temp_max_c": (7, TEMP_MAX),
    "january_precipitation_mm": (1, PRECIPITATION),
    "july_precipitation_mm": (7, PRECIPITATION),
}

# A smaller standard deviation is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9

# Restart k-means, up to the run limit, while the unexplained variance exceeds the tolerance.
_MAX_KMEANS_RUNS = 8
_UNEXPLAINED_VARIANCE_TOLERANCE = 0.35


def climate_features(daily: DataFrame) -> DataFrame:
    """Compute climate features per location, dropping locations with any missing feature."""
    month = F.month("date")
    means = [
        avg(when(month == month_number, col(metric))).alias(name)
        for name, (month_number, metric) in FEATURES.items()
    ]
    months = {month_number for month_number, _ in FEATURES.values()}
    return daily.where(month.isin(months)).groupBy("location").agg(*means).dropna()


def climate_zones(daily: DataFrame, num_zones: int = 6) -> DataFrame:
    """Return each location's features and ``zone``, using k-means on standardised features.

    If there are at most ``num_zones`` distinct feature vectors, each gets its own zone.
    """
    features = materialize(climate_features(daily))
    scaled_cols = _standardise_features(features)
    points = features.withColumn("climate", array(*scaled_cols).cast("array<double>"))
    distinct_points = sorted(
        row.climate for row in points.select("climate").distinct().take(num_zones + 1)
    )
    if len(distinct_points) <= num_zones:
        zone = array_position(
            lit(distinct_points).cast("array<array<double>>"), col("climate")
        )
        return points.select(*features.columns, zone.cast("int").alias("zone"))
    vectors = points.withColumn("features", array_to_vector(col("climate")))
    predictions = _fit_kmeans(vectors, num_zones, len(scaled_cols)).transform(vectors)
    return predictions.select(*features.columns, (col("prediction") + 1).alias("zone"))


def _standardise_features(features: DataFrame) -> list[Column]:
    moments = features.agg(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev is not None and stddev > _MIN_STDDEV
    ]


def _fit_kmeans(
    vectors: DataFrame, num_clusters: int, num_features: int
) -> KMeansModel:
    """Fit k-means with restarts, preferring fewest empty clusters, then lowest unexplained variance."""
    candidates = []
    for seed in range(_MAX_KMEANS_RUNS):
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=100, tol=1e-3
        ).fit(vectors)
        sizes = model.summary.clusterSizes
        empty_clusters = num_clusters - sum(size > 0 for size in sizes)
        unexplained_variance = model.summary.trainingCost / (sum(sizes) * num_features)
        candidates.append(((empty_clusters, unexplained_variance), model))
        if (
            not empty_clusters
            and unexplained_variance <= _UNEXPLAINED_VARIANCE_TOLERANCE
        ):
            break
    return min(candidates, key=lambda candidate: candidate[0])[1]
