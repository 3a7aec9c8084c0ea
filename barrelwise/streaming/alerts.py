"""Raise an alert when an indicator enters breach, and clear it when the breach ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelwise.operators.slices import RunningAggregate, Slices
from barrelwise.plans.indicators.rules import READING_ORDER, flag_breaches
from barrelwise.sources.stored import AppendTable, MergeTable
from barrelwise.streaming.runner import HALF_HOURLY, start_foreach_batch
from barrelwise.workspace import cached

_READING_SCHEMA = "reading_id bigint, kri_id string, ts timestamp, value double"


class OutOfOrderError(RuntimeError):
    """Readings arrived after others with higher IDs, whose alerts may already have been emitted."""


def alert_table(folder: str) -> AppendTable:
    return AppendTable(f"{folder}/alerts", f"{_READING_SCHEMA}, event string")


def state_table(folder: str) -> MergeTable:
    """Return the table of each indicator's latest reading, breach status and highest reading ID."""
    return MergeTable(
        f"{folder}/state", f"{_READING_SCHEMA}, breach boolean, highest_id bigint"
    )


def detect_state_transitions(new_readings: DataFrame, state: DataFrame) -> DataFrame:
    """Return the new readings that change their indicator's state, evaluated in insertion order.

    A reading older than a previously inserted one is ignored. Each reading is therefore compared
    with the latest preceding reading, which is a running maximum and can be computed in slices.
    """
    readings_with_state = new_readings.withColumn(
        "turn", F.col("reading_id")
    ).unionByName(state, allowMissingColumns=True)
    latest_preceding = RunningAggregate(
        "max", F.struct(*READING_ORDER, "breach"), "before"
    )
    return (
        Slices.plan(readings_with_state, ["kri_id"], ["turn"])
        .with_running(readings_with_state, newest=latest_preceding)
        .where("turn IS NOT NULL AND (newest IS NULL OR ts >= newest.ts)")
        .where("breach <> coalesce(newest.breach, false)")
        .withColumn("event", F.expr("if(breach, 'raised', 'cleared')"))
    )


def start_alert_stream(
    readings: DataFrame,
    rules: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Start a stream that appends the output of `detect_state_transitions` to the `alert_table`.

    A batch's alerts are written before its state is committed. If the job stops in between, the
    replay reads the previous state and overwrites those alerts idempotently.

    Each indicator's readings must arrive in ID order. Alerts cannot be retracted, so an
    out-of-order batch raises `OutOfOrderError` before writing anything.
    """
    alert_sink = alert_table(folder)
    state_store = state_table(folder)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        snapshot = state_store.snapshot(batch_df.sparkSession)
        if snapshot.has_merged(load_id):
            return
        state = snapshot.read()
        flagged = flag_breaches(batch_df, rules).withColumn(
            "highest_id", F.col("reading_id")
        )
        with cached(flagged.select(state.columns)) as new_readings:
            _validate_arrival_order(new_readings, state)
            alert_sink.write(detect_state_transitions(new_readings, state), load_id)
            snapshot.replace(
                [],
                _get_latest_readings(state.union(new_readings)).select(state.columns),
                load_id,
            )

    return start_foreach_batch(readings, process_batch, checkpoint, trigger)


def _validate_arrival_order(new_readings: DataFrame, state: DataFrame) -> None:
    min_new_ids = new_readings.groupBy("kri_id").agg(
        F.min("reading_id").alias("arrived_id")
    )
    joined = min_new_ids.join(state.select("kri_id", "highest_id"), "kri_id")
    if examples := joined.where("arrived_id < highest_id").take(3):
        raise OutOfOrderError(f"readings arrived out of order, for example: {examples}")


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    latest_reading = F.max(F.struct(*READING_ORDER, "value", "breach")).alias("newest")
    aggregated = readings.groupBy("kri_id").agg(
        latest_reading, F.max("highest_id").alias("highest_id")
    )
    return aggregated.select("kri_id", "newest.*", "highest_id")
