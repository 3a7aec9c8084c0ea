"""Control limits computed with iterative outlier removal (sigma clipping)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.operators.slices import Slices
from barrelwise.plans.indicators.rules import filter_valid_readings
from barrelwise.session import register_module_by_value
from barrelwise.workspace import cached, local_table

register_module_by_value(__name__)

_FIT_SCHEMA = "kept bigint, removed bigint, rounds int, center double, deviation double"
_FIT_COLUMNS = [field.split()[0] for field in _FIT_SCHEMA.split(", ")]


def compute_control_limits(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each indicator's limits at `sigmas` standard deviations from its clipped mean.

    Outliers are removed and the limits recomputed until no outliers remain. An indicator that
    fits in one slice is clipped in a single task. Hot keys are pre-aggregated to value counts
    and need one distributed aggregation per iteration.
    """
    values = filter_valid_readings(readings).select("kri_id", "value")
    slices = Slices.plan(values, ["kri_id"], ["value"])

    @F.pandas_udf(_FIT_SCHEMA)
    def sigma_clip_udf(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(group, sigmas) for group in groups], columns=_FIT_COLUMNS
        )

    non_hot = slices.ordinary_rows(values).groupBy("kri_id")
    fits = non_hot.agg(sigma_clip_udf(F.collect_list("value")).alias("fit")).select(
        "kri_id", "fit.*"
    )
    if slices.cuts is not None:
        with cached(
            slices.hot_rows(values).groupBy(values.columns).count()
        ) as hot_counts:
            fits = fits.union(_sigma_clip_hot_keys(hot_counts, sigmas))
    half_width = sigmas * F.col("deviation")
    return fits.withColumns(
        {
            "lower_limit": F.col("center") - half_width,
            "upper_limit": F.col("center") + half_width,
        }
    ).drop("deviation")


def _sigma_clip(values: np.ndarray, sigmas: float) -> tuple:
    inliers, n_iter = np.sort(values), 0
    while inliers[0] < inliers[-1]:
        in_bounds = np.abs(inliers - inliers.mean()) <= sigmas * inliers.std()
        if in_bounds.all():
            return (
                len(inliers),
                len(values) - len(inliers),
                n_iter,
                inliers.mean(),
                inliers.std(),
            )
        inliers, n_iter = inliers[in_bounds], n_iter + 1
    return len(inliers), len(values) - len(inliers), n_iter, inliers[0], 0.0


def _sigma_clip_hot_keys(counts: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip all hot keys together, collecting only per-key statistics to the driver."""
    spark, results = counts.sparkSession, []
    stats = _compute_pooled_stats(counts)
    totals = stats.set_index("kri_id").kept
    while True:
        half_width = sigmas * stats.deviation
        lower = stats.center - half_width
        upper = stats.center + half_width
        converged = (stats.low == stats.high) | (
            (stats.low >= lower) & (stats.high <= upper)
        )
        removed = stats.kri_id.map(totals) - stats.kept
        results.append(stats.assign(removed=removed, rounds=len(results))[converged])
        if converged.all():
            fits = pd.concat(results)[["kri_id", *_FIT_COLUMNS]]
            return local_table(spark, fits, f"kri_id string, {_FIT_SCHEMA}")
        low = stats.low.clip(lower=lower)
        high = stats.high.clip(upper=upper)
        ranges = stats.assign(low=low, high=high).loc[
            ~converged, ["kri_id", "low", "high"]
        ]
        bounds = F.broadcast(
            local_table(spark, ranges, "kri_id string, low double, high double")
        )
        stats = _compute_pooled_stats(
            counts.join(bounds, "kri_id").where("value BETWEEN low AND high")
        )


def _compute_pooled_stats(counts: DataFrame) -> pd.DataFrame:
    """Compute per-indicator statistics by grouping values by frequency and pooling the moments."""
    groups = counts.groupBy("kri_id", "count").agg(
        F.sum("count").alias("n"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    center = F.expr(
        "sum(n * mean) OVER (PARTITION BY kri_id) / sum(n) OVER (PARTITION BY kri_id)"
    )
    stats = (
        groups.withColumn("center", center)
        .groupBy("kri_id", "center")
        .agg(
            F.sum("n").alias("kept"),
            F.expr("sqrt(sum(n * (variance + pow(mean - center, 2))) / sum(n))").alias(
                "deviation"
            ),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    return stats.toArrow().to_pandas()
