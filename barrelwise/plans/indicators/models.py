"""Early-warning models for breach prediction and anomaly detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.operators.joins import lookup_join
from barrelwise.operators.slices import Slices
from barrelwise.plans.indicators.rules import (
    READING_ORDER,
    has_floor,
    flag_breaches,
    filter_timestamped_readings,
)
from barrelwise.plans.market import is_non_constant
from barrelwise.workspace import materialize

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
# Weak prior that consecutive readings stay on the same side of the threshold. It keeps the
# coefficients finite when the training set is small or contains only one class.
_PRIOR_ROWS_SQL = """
    VALUES (-1d, 0d, 0d, 2L), (-1d, 0d, 1d, 1L), (1d, 1d, 1d, 2L), (1d, 1d, 0d, 1L)
    AS prior(margin, was_breach, label, count)
"""
# Clip scores to this many deviations so one spike does not make peer indicators look anomalous.
_LEVEL_CAP = 3.0
# Ridge penalty: roughly the number of days of data at which the peer slope is shrunk by half.
_PEER_SHRINKAGE = 10.0


def compute_robust_baselines(readings: DataFrame) -> DataFrame:
    """Compute each indicator's median `level` and outlier-resistant `spread` (null if zero)."""
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75])
    iqr_sigma = F.nullifzero((quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA)
    spread = F.coalesce(
        iqr_sigma, F.when(is_non_constant("value"), F.nullifzero(F.stddev_pop("value")))
    )
    return readings.groupBy("kri_id").agg(
        quartiles[1].alias("level"), spread.alias("spread")
    )


def predict_breaches(
    readings: DataFrame, rules: DataFrame, train_until: datetime
) -> DataFrame:
    """Predict the one-step-ahead breach probability for each reading from `train_until` onward.

    Trains a logistic regression on earlier readings. The features are the previous reading's
    breach flag and its margin from the threshold, scaled by the indicator's spread. Margins are
    rounded and identical examples are aggregated into weighted rows, so training iterates over a
    small table instead of every reading.
    """
    is_train = F.col("ts") < train_until
    baselines = materialize(
        compute_robust_baselines(filter_timestamped_readings(readings).where(is_train))
    )
    excess = F.when(has_floor(), -1).otherwise(1) * (
        F.col("value") - F.col("threshold")
    )
    scale = F.coalesce("spread", F.nullifzero(F.abs("threshold") / 10), F.lit(1.0))
    margins = lookup_join(
        flag_breaches(readings, rules), baselines, ["kri_id"], "left"
    ).withColumn("margin", F.round(F.asinh(excess / scale), 2))
    examples = (
        Slices.plan(filter_timestamped_readings(readings), ["kri_id"], READING_ORDER)
        .with_previous(margins, "margin", "breach")
        .where("previous IS NOT NULL")
        .withColumns(
            {
                "margin": F.col("previous.margin"),
                "was_breach": F.expr("double(previous.breach)"),
            }
        )
    )
    features = ["margin", "was_breach"]
    counts = (
        examples.where(is_train)
        .groupBy(*features, F.expr("double(breach) AS label"))
        .count()
    )
    training_set = materialize(counts.union(readings.sparkSession.sql(_PRIOR_ROWS_SQL)))
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(
            training_set
        )
    )
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, features)
    )
    probability = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    return examples.where(~is_train).select(
        "reading_id",
        "kri_id",
        F.col("breach").alias("breached"),
        probability.alias("probability"),
    )


def score_anomalies(readings: DataFrame, cutoff: float = 4.0) -> DataFrame:
    """Compute anomaly z-scores for valid timestamped readings, independent of rule thresholds.

    `own_score` is the deviation from the indicator's baseline. `peer_score` is the deviation from
    the `expected` value, predicted by regression on the other indicators in the same city and
    day; it is null when there are no peers. `score` is the larger of the two absolute values,
    and a reading is flagged `unusual` when it exceeds `cutoff`.
    """
    baselines = materialize(
        compute_robust_baselines(filter_timestamped_readings(readings))
    )
    scored = lookup_join(
        filter_timestamped_readings(readings), baselines, ["kri_id"]
    ).selectExpr(
        "*", "to_date(ts) AS day", "coalesce((value - level) / spread, 0) AS own_score"
    )
    peer_predictions = materialize(_predict_from_peers(scored))
    return (
        lookup_join(scored, peer_predictions, ["kri_id", "city", "day"], "left")
        .selectExpr(
            *readings.columns,
            "level + coalesce(foreseen * spread, 0) AS expected",
            "own_score",
            "(own_score - foreseen) / unexplained AS peer_score",
            "greatest(abs(own_score), abs(peer_score)) AS score",
        )
        .withColumn("unusual", F.col("score") > cutoff)
    )


def _predict_from_peers(scored: DataFrame) -> DataFrame:
    """Predict `own_score` per indicator, city and day by ridge regression on the city's peer mean.
    `foreseen` is the prediction and `unexplained` is the residual fraction of the spread.
    """
    clipped = F.greatest(F.lit(-_LEVEL_CAP), F.least("own_score", F.lit(_LEVEL_CAP)))
    with_city = scored.where("city IS NOT NULL")
    daily = materialize(
        with_city.groupBy("kri_id", "city", "day").agg(F.avg(clipped).alias("own"))
    )
    city_totals = daily.groupBy("city", "day").agg(
        F.sum("own").alias("total"), F.count("*").alias("n")
    )
    with_peers = lookup_join(
        daily, materialize(city_totals.where("n > 1")), ["city", "day"]
    ).selectExpr("*", "(total - own) / (n - 1) AS others")
    slope = F.expr(f"sum(own * others) / (sum(others * others) + {_PEER_SHRINKAGE})")
    r_squared = slope * F.expr(
        f"sum(own * others) / (sum(own * own) + {_PEER_SHRINKAGE})"
    )
    fits = with_peers.groupBy("kri_id").agg(
        slope.alias("slope"), F.sqrt(1 - r_squared).alias("unexplained")
    )
    return lookup_join(with_peers, materialize(fits), ["kri_id"]).selectExpr(
        "kri_id", "city", "day", "slope * others AS foreseen", "unexplained"
    )
