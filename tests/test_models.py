"""ML models: accuracy on held-out data and checks for target leakage."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barrelwise.equivalent_sql import load_equivalent_sql
from barrelwise.plans.indicators import queries as indicators
from barrelwise.plans.indicators.models import score_anomalies, predict_breaches
from barrelwise.plans.market import daily_window, get_daily_closes, usable_ticks
from barrelwise.plans.prices import queries as prices
from barrelwise.plans.prices.risk import forecast_closes
from barrelwise.plans.volumes import queries as volumes
from barrelwise.plans.volumes.models import forecast, cluster_weekday_profiles
from barrelwise.sources.tables import read_table, read_tables
from tests.compare import assert_rows, collect_rows, run_sql
from tests.support import create_df, utc

LOCATION_KEY = ["province", "city"]


def run_sql_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(load_equivalent_sql(name), data_dir).to_pandas()


def to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return list(pdf.itertuples(index=False, name=None))


def liftings(data_dir: str) -> pd.DataFrame:
    pdf = (
        run_sql_as_pandas("readable_volumes", data_dir)
        .dropna()
        .astype({"volume": float})
    )
    return pdf[pdf.volume > 0]


def held_out_volumes(data_dir: str) -> pd.DataFrame:
    daily_means = (
        liftings(data_dir).groupby([*LOCATION_KEY, "day"], as_index=False).volume.mean()
    )
    is_train = daily_means.day < volumes.FORECAST_FROM
    medians = (
        daily_means[is_train]
        .groupby(LOCATION_KEY, as_index=False)
        .agg(usual=("volume", "median"))
    )
    return daily_means[~is_train].merge(medians, on=LOCATION_KEY)


def test_volume_forecast_covers_held_out_days(spark, data_dir):
    result = collect_rows(volumes.volume_forecast(spark, data_dir))
    expected = held_out_volumes(data_dir).drop(columns="usual")
    assert_rows([row[:4] for row in result], to_tuples(expected))
    assert all(0 < row[4] < np.inf for row in result)


def test_volume_forecast_beats_median_baseline(spark, sample_dir):
    result = volumes.volume_forecast(spark, sample_dir)
    baseline = held_out_volumes(sample_dir)
    error = result.agg(F.expr("avg(abs(ln(forecast / actual)))")).first()[0]
    assert error < 0.6 * np.abs(np.log(baseline.usual / baseline.volume)).mean()


def test_volume_forecast_ignores_held_out_volumes(spark, sample_dir):
    records = read_table(spark, sample_dir, "volume_rows")
    altered = records.withColumn(
        "volume", F.expr("if(ts >= '2023-12', translate(volume, '123', '789'), volume)")
    )
    original_forecast, altered_forecast = (
        forecast(df, date(2023, 12, 1)) for df in (records, altered)
    )
    assert_rows(
        original_forecast.drop("actual"), collect_rows(altered_forecast.drop("actual"))
    )


def test_profiles_are_assigned_to_nearest_centroid(spark, data_dir):
    expected = [
        (
            *location,
            [
                pdf.volume[pdf.ts.dt.weekday == d].sum() / pdf.volume.sum()
                for d in range(7)
            ],
        )
        for location, pdf in liftings(data_dir).groupby(LOCATION_KEY)
        if len(pdf) >= 28
    ]
    result = collect_rows(volumes.city_profile_clusters(spark, data_dir))
    assert_rows([row[:3] for row in result], expected)
    clusters = range(min(4, len(result)))
    assert {row[3] for row in result} == set(clusters)
    centroids = np.array(
        [np.mean([r[2] for r in result if r[3] == c], axis=0) for c in clusters]
    )
    for *_, profile, cluster, distance in result:
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert distance == pytest.approx(distances[cluster]) == distances.min()


@pytest.mark.parametrize("patterns", [1, 3, 4, 5])
def test_rare_profiles_form_clusters_when_one_profile_dominates(spark, patterns):
    days = [1] * 40 + list(range(2, patterns + 1))
    rows = [
        (f"2024-01-0{day}", "5", "P", f"c{n}", None) for n, day in enumerate(days)
    ] * 28
    result = cluster_weekday_profiles(create_df(spark, "volume_rows", rows))
    assert {row.cluster_id for row in result.collect()} == set(range(min(4, patterns)))


def test_price_forecast_covers_held_out_closes(spark, data_dir):
    closes = run_sql_as_pandas("price_closes", data_dir)
    is_train = closes.day < prices.FORECAST_FROM
    expected = closes[
        ~is_train & (is_train.groupby(closes.symbol).transform("sum") >= 20)
    ]
    result = collect_rows(prices.price_risk_forecast(spark, data_dir))
    assert_rows([row[:3] for row in result], to_tuples(expected))
    assert all(
        0 < lower <= predicted <= upper < np.inf
        for *_, predicted, lower, upper in result
    )


def test_price_interval_coverage_is_about_90_percent(spark, sample_dir):
    coverage = F.expr("avg(int(close_price BETWEEN lower_bound AND upper_bound))")
    assert (
        0.85
        < prices.price_risk_forecast(spark, sample_dir).agg(coverage).first()[0]
        < 0.95
    )


def test_price_forecast_mae_is_at_most_10_percent_above_naive_baseline(
    spark, sample_dir
):
    closes = get_daily_closes(
        usable_ticks(read_table(spark, sample_dir, "price_ticks")), ["symbol"], "price"
    )
    lagged = closes.withColumn("previous", F.lag("price").over(daily_window("symbol")))
    joined = prices.price_risk_forecast(spark, sample_dir).join(
        lagged, ["symbol", "day"]
    )
    mae_exprs = (
        f"avg(abs(close_price - {column}))" for column in ("forecast", "previous")
    )
    model_mae, naive_mae = joined.selectExpr(*mae_exprs).first()
    assert model_mae <= 1.1 * naive_mae


def test_price_forecast_has_no_lookahead_bias(spark, sample_dir):
    ticks = read_table(spark, sample_dir, "price_ticks")
    altered = ticks.withColumn(
        "price", F.expr("if(ts >= '2023-11-01', 3 * price, price)")
    )
    original_forecast, altered_forecast = (
        forecast_closes(df, date(2023, 10, 1))
        .where("day <= '2023-11-01'")
        .drop("close_price")
        for df in (ticks, altered)
    )
    assert_rows(original_forecast, collect_rows(altered_forecast))


def test_breach_prediction_covers_held_out_readings(spark, data_dir):
    labelled = run_sql_as_pandas("judged_readings", data_dir).sort_values(
        ["ts", "reading_id"]
    )
    expected = labelled[
        labelled.duplicated("kri_id") & (labelled.ts >= datetime(2024, 1, 1))
    ]
    result = collect_rows(indicators.breach_prediction(spark, data_dir))
    assert_rows(
        [row[:3] for row in result],
        to_tuples(expected[["reading_id", "kri_id", "breach"]]),
    )
    assert all(0 <= row[3] <= 1 for row in result)


def test_breach_prediction_has_high_auc_and_is_calibrated(spark, sample_dir):
    result = indicators.breach_prediction(spark, sample_dir).toArrow().to_pandas()
    positive_ranks = result.probability.rank()[result.breached]
    positive_count = result.breached.sum()
    auc = (positive_ranks.mean() - (positive_count + 1) / 2) / (
        len(result) - positive_count
    )
    assert auc > 0.88
    assert result.probability.mean() == pytest.approx(result.breached.mean(), abs=0.03)


def test_breach_prediction_has_no_target_leakage(spark, awkward_dir):
    readings, rules = read_tables(spark, awkward_dir, "kri_readings", "kri_rules")

    def predict_with(last_value: float):
        last_reading = create_df(
            spark, "kri_readings", [(1, "k0", utc("2024-06-01"), last_value, None)]
        )
        return predict_breaches(
            readings.union(last_reading), rules, utc("2024-01-01")
        ).drop("breached")

    assert_rows(predict_with(-1e6), collect_rows(predict_with(1e6)))


def test_every_valid_reading_has_finite_anomaly_score(spark, data_dir):
    from_clause = "FROM kri_readings WHERE kri_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)"
    scores = indicators.indicator_anomaly_scores(spark, data_dir)
    scored_ids = scores.where(F.col("score").between(0, 1e300)).select("reading_id")
    assert_rows(
        scored_ids, collect_rows(run_sql(f"SELECT reading_id {from_clause}", data_dir))
    )


def test_anomaly_scoring_flags_spikes_and_deviations_from_city_peers(spark):
    rng = np.random.default_rng(0)
    seasonality = 10 * np.sin(np.arange(300) / 5)
    values = 100 + seasonality + rng.normal(0, 0.5, (5, 300))
    values[0, 40] = 300
    values[1, 8] = 100 - seasonality[8]
    rows = [
        (
            1000 * series + day,
            f"k{series}",
            utc("2023-01-01") + timedelta(days=day),
            value,
            "A",
        )
        for (series, day), value in np.ndenumerate(values)
    ]
    anomalies = score_anomalies(create_df(spark, "kri_readings", rows)).where("unusual")
    assert_rows(
        anomalies.selectExpr("reading_id", "abs(own_score) > 4"),
        [(40, True), (1008, False)],
    )
