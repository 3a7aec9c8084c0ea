"""Currency correlations and risk factors. Rates are reduced to daily returns before pairing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.plans.market import (
    correlation,
    get_daily_closes,
    log_return,
    filter_valid_rates,
)
from barrelwise.session import register_module_by_value
from barrelwise.sources.tables import no_rows
from barrelwise.workspace import materialize

register_module_by_value(__name__)

_FACTOR_SCHEMA = "factor int, curr string, loading double, variance_share double"
# Search directions per iteration, and the relative residual at which a factor has converged.
_BLOCK_SIZE = 32
_TOLERANCE = 1e-11


def daily_returns(midrates: DataFrame) -> DataFrame:
    """Return (curr, day, move), where `move` is the log return since the previous daily close."""
    closes = get_daily_closes(filter_valid_rates(midrates), ["curr"], "midrate")
    returns = closes.select("curr", "day", log_return("curr", "midrate").alias("move"))
    return returns.where("move IS NOT NULL")


def _self_join_on_day(returns: DataFrame) -> DataFrame:
    return returns.toDF("curr_a", "day", "a").join(
        returns.toDF("curr_b", "day", "b"), "day"
    )


def return_correlations(midrates: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute the correlation of each currency pair over the dates on which both have a return."""
    return (
        _self_join_on_day(daily_returns(midrates))
        .where("curr_a < curr_b")
        .groupBy("curr_a", "curr_b")
        .agg(
            F.count("*").alias("shared_days"),
            correlation("a", "b").alias("correlation"),
        )
        .where(F.col("shared_days") >= min_days)
    )


def risk_factors(midrates: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute the leading principal components of daily returns, treating missing returns as 0.

    The returns matrix stays distributed, one sparse row per currency, so it scales to any number of
    currencies. The driver holds only a few vectors with one entry per date. Each factor's sign is
    chosen so that its largest loading by magnitude is positive.
    """
    spark = midrates.sparkSession
    series = materialize(
        daily_returns(midrates)
        .groupBy("curr")
        .agg(
            F.collect_list(F.struct(F.unix_date("day").alias("day"), "move")).alias(
                "returns"
            )
        )
        .selectExpr("curr", "returns.day AS days", "returns.move AS moves")
    )
    dates = np.sort(series.select(F.explode("days")).distinct().toArrow()[0].to_numpy())
    if len(dates) < 2:
        return no_rows(spark, _FACTOR_SCHEMA)
    sum_squares, mean_correction = series.selectExpr(
        "sum(aggregate(moves, 0d, (total, move) -> total + move * move))",
        f"sum(pow(aggregate(moves, 0d, (total, move) -> total + move), 2)) / {len(dates)}",
    ).first()
    noise_floor = 64 * np.finfo(float).eps * sum_squares
    eigvals, eigvecs = _top_eigenpairs(series, dates, num_factors, noise_floor)
    top_indices = np.flatnonzero(eigvals > noise_floor)[:num_factors]
    projection = eigvecs[:, top_indices] / np.sqrt(eigvals[top_indices])
    variance_shares = eigvals[top_indices] / (sum_squares - mean_correction)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(dates)):
            batch_loadings = _to_dense_matrix(batch, dates) @ projection
            for i, share in enumerate(variance_shares):
                constant_cols = np.full(len(batch), i + 1, np.int32), np.full(
                    len(batch), share
                )
                yield pa.record_batch(
                    [
                        constant_cols[0],
                        batch["curr"],
                        batch_loadings[:, i],
                        constant_cols[1],
                    ],
                    ["factor", "curr", "loading", "variance_share"],
                )

    loadings = materialize(series.mapInArrow(compute_loadings, _FACTOR_SCHEMA))
    signs = loadings.groupBy("factor").agg(
        F.expr("sign(max_by(loading, abs(loading))) AS sign")
    )
    with_signs = loadings.join(F.broadcast(signs), "factor")
    return with_signs.withColumn("loading", F.col("loading") * F.col("sign")).drop(
        "sign"
    )


def _top_eigenpairs(
    series: DataFrame, dates: np.ndarray, k: int, noise_floor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading eigenvalues and eigenvectors of the centred date-by-date Gram matrix.

    Uses a block Krylov method: each iteration multiplies the latest search directions on the
    cluster, and the residuals become the next directions until the top `k` eigenpairs converge.
    """
    basis = products = np.empty((len(dates), 0))
    residuals = np.random.default_rng(0).normal(
        size=(len(dates), max(_BLOCK_SIZE, 2 * k))
    )
    while True:
        ones = np.ones((len(dates), 1))
        directions = np.linalg.qr(np.hstack([ones, basis, residuals]))[0][
            :, 1 + basis.shape[1] :
        ]
        basis = np.hstack([basis, directions])
        products = np.hstack(
            [products, _multiply_gram_matrix(series, dates, directions)]
        )
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1][: 8 * _BLOCK_SIZE]
        eigvecs = eigvecs[:, ::-1][:, : 8 * _BLOCK_SIZE]
        basis = basis @ eigvecs
        products = products @ eigvecs
        residuals = (products - basis * eigvals)[:, : residuals.shape[1]]
        converged = np.linalg.norm(residuals[:, :k]) <= max(
            _TOLERANCE * eigvals[0], noise_floor
        )
        if converged or basis.shape[1] == len(dates) - 1:
            return eigvals, basis


def _multiply_gram_matrix(
    series: DataFrame, dates: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(vectors.shape)
        for batch in _split_batches(batches, len(dates)):
            returns = _to_dense_matrix(batch, dates)
            partial_sum += returns.T @ (returns @ vectors)
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "value": partial_sum.ravel()}
        )

    cells = (
        series.mapInArrow(multiply, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    product = cells.toArrow().sort_by("cell")[1].to_numpy().reshape(vectors.shape)
    return product - product.mean(axis=0)


def _to_dense_matrix(batch: pa.RecordBatch, dates: np.ndarray) -> np.ndarray:
    """Convert a batch of sparse returns to a dense currency-by-date matrix."""
    matrix = np.zeros((len(batch), len(dates)))
    row_indices = np.repeat(np.arange(len(batch)), batch["days"].value_lengths())
    matrix[row_indices, np.searchsorted(dates, batch["days"].flatten())] = batch[
        "moves"
    ].flatten()
    return matrix


def _split_batches(
    batches: Iterator[pa.RecordBatch], num_dates: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each `_to_dense_matrix` result has at most about a million cells."""
    step = max(1, 2**20 // num_dates)
    return (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    )
