"""Per-place volume models: forecasting and clustering by weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.plans.volumes.records import PLACE_COLUMNS, filter_liftings
from barrelwise.workspace import materialize

_WEEKDAYS = range(7)
_SEEDS = range(1, 21)
_MAX_ITERATIONS = 1000


def forecast(records: DataFrame, start_date: date) -> DataFrame:
    """Return the actual and forecast daily mean volume per place from `start_date` onward.

    The model is trained on earlier dates. The forecast is the place's median level times its
    median weekday factor, shrunk toward 1 for weekdays with few observations. Medians make both
    robust to unit errors. Each window partition has at most one row per date, bounding its size.
    """
    daily_means = (
        filter_liftings(records)
        .groupBy(*PLACE_COLUMNS, F.to_date("ts").alias("day"))
        .agg((F.sum("volume").cast("double") / F.count("*")).alias("actual"))
    )
    train_log_volume = F.when(F.col("day") < start_date, F.log("actual"))
    weekday_window = Window.partitionBy(*PLACE_COLUMNS, F.weekday("day"))
    fitted = (
        daily_means.withColumn(
            "level", F.median(train_log_volume).over(Window.partitionBy(*PLACE_COLUMNS))
        )
        .where("level IS NOT NULL")
        .withColumn("residual", train_log_volume - F.col("level"))
        .withColumns(
            {
                "effect": F.median("residual").over(weekday_window),
                "n": F.count("residual").over(weekday_window),
            }
        )
    )
    predicted = F.expr("exp(level + coalesce(effect, 0) * n / (n + 1))")
    holdout = fitted.where(F.col("day") >= start_date)
    return holdout.select(*PLACE_COLUMNS, "day", "actual", predicted.alias("forecast"))


def build_weekday_profiles(records: DataFrame, min_reports: int = 28) -> DataFrame:
    """Return volume shares by weekday (Monday first) for places with at least `min_reports`."""
    weekday_totals = (
        filter_liftings(records)
        .groupBy(*PLACE_COLUMNS, F.weekday("ts").alias("weekday"))
        .agg(F.count("*").alias("reports"), F.sum("volume").alias("volume"))
    )
    total = F.sum("volume").cast("double")
    shares = (
        F.expr(f"double(sum(if(weekday = {day}, volume, 0)))") / total
        for day in _WEEKDAYS
    )
    profiles = weekday_totals.groupBy(*PLACE_COLUMNS).agg(
        F.sum("reports").alias("reports"), F.array(*shares).alias("profile")
    )
    return profiles.where(F.col("reports") >= min_reports).drop("reports")


def cluster_weekday_profiles(records: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster weekday profiles with k-means and add each place's distance to its centroid."""
    profiles = materialize(build_weekday_profiles(records))
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    features = profiles.withColumn("features", array_to_vector("profile"))
    model = _fit_until_converged(features, num_clusters)
    centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
    distance = _euclidean_distance(
        F.col("profile"), centroids[F.col("cluster_id")]
    ).alias("distance")
    return model.transform(features).select(*profiles.columns, "cluster_id", distance)


def _fit_until_converged(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if any cluster is empty."""
    for seed in _SEEDS:
        estimator = KMeans(
            k=num_clusters,
            seed=seed,
            tol=1e-12,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster_id",
        )
        model = estimator.fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"no start led to {num_clusters} non-empty clusters")


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) ** 2)
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
