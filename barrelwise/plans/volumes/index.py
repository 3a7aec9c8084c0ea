"""A monthly volume index that controls for changes in the set of reporting places."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.times import month_start
from barrelwise.operators.components import component_roots
from barrelwise.plans.volumes.records import PLACE_COLUMNS, filter_liftings


def compute_like_for_like_index(records: DataFrame) -> DataFrame:
    """Fit log mean volume = place effect + month effect and return an index (first month = 100).

    The place fixed effects are eliminated on the cluster, leaving one equation per month to solve
    on the driver regardless of the number of places. The index is null for months that are not
    connected to the first month, directly or transitively, through shared places.
    """
    terms = _build_normal_equations(records).toArrow()
    months = np.unique(terms["month"].to_numpy())
    row_idx, col_idx = (
        np.searchsorted(months, terms[name].to_numpy()) for name in ("month", "other")
    )
    is_diagonal = row_idx == col_idx
    place_counts = np.zeros(len(months), np.int64)
    rhs = np.zeros(len(months))
    place_counts[row_idx[is_diagonal]] = terms["places"].to_numpy()[is_diagonal]
    rhs[row_idx[is_diagonal]] = terms["deviation"].to_numpy()[is_diagonal]
    matrix = np.diag(place_counts.astype(float))
    matrix[row_idx, col_idx] -= terms["weight"].to_numpy()

    is_connected = component_roots(len(months), row_idx, col_idx) == 0
    free_idx = np.flatnonzero(is_connected)[1:]
    month_effects = np.zeros(len(months))
    month_effects[free_idx] = np.linalg.solve(
        matrix[np.ix_(free_idx, free_idx)], rhs[free_idx]
    )
    volume_index = pa.array(100 * np.exp(month_effects), mask=~is_connected)
    return records.sparkSession.createDataFrame(
        pa.table(
            {
                "month_start": months,
                "places": place_counts,
                "volume_index": volume_index,
            }
        )
    )


def _build_normal_equations(records: DataFrame) -> DataFrame:
    """Aggregate normal equation terms for each pair of months, over places that report in both.

    `places` is the number of such places, `weight` sums the reciprocals of their month counts, and
    `deviation` sums their log mean volumes in `month`, demeaned per place.
    """
    monthly_log_volumes = (
        filter_liftings(records)
        .groupBy(*PLACE_COLUMNS, month_start(F.col("ts")).alias("month"))
        .agg(F.log(F.sum("volume").cast("double") / F.count("*")).alias("level"))
    )
    place_stats = monthly_log_volumes.groupBy(*PLACE_COLUMNS).agg(
        F.collect_list(F.struct("month", "level")).alias("cells"),
        F.avg("level").alias("usual"),
    )
    # Pre-aggregate places with the same set of months before exploding into month pairs.
    reporting_patterns = (
        place_stats.select(
            F.sort_array("cells.month").alias("months"), "usual", F.inline("cells")
        )
        .groupBy("months", "month")
        .agg(
            F.count("*").alias("places"),
            F.expr("sum(level - usual)").alias("deviation"),
        )
    )
    return (
        reporting_patterns.withColumn("other", F.explode("months"))
        .groupBy("month", "other")
        .agg(
            F.sum("places").alias("places"),
            F.expr("sum(places / size(months))").alias("weight"),
            F.sum("deviation").alias("deviation"),
        )
    )
