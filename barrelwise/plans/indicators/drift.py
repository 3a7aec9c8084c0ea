"""Cumulative sum (CUSUM) alarms for sustained shifts in an indicator's level (Page, 1954).

Every alarm resets both sums, so the state at each reading depends on all earlier readings and
cannot be expressed as a window function. Hot indicators are still processed in parallel slices.
A slice's initial sums only determine where its first alarm occurs, after which it restarts from
zero. The first pass therefore lists each slice's few candidate first-alarm positions and the end
state for each. Chaining these short lists gives every slice its actual start state, and a second
pass emits the alarms. Both passes are vectorized over running totals, with no per-reading loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.operators.joins import lookup_join
from barrelwise.operators.layout import group_for_python_udf
from barrelwise.operators.slices import SLICE_COLUMN, Slices
from barrelwise.plans.indicators.rules import READING_ORDER, filter_timestamped_readings
from barrelwise.plans.market import is_non_constant
from barrelwise.session import register_module_by_value
from barrelwise.workspace import materialize

register_module_by_value(__name__)

_SLICE_KEY = ["kri_id", SLICE_COLUMN]
_START_STATE_SCHEMA = f"kri_id string, {SLICE_COLUMN} int, up double, down double"
# An outcome applies if an initial sum plus its `gained_*` total at `position` exceeds the limit.
# The slice's end state is then `up` and `down`. If none applies, the slice's last outcome is used.
_OUTCOME_SCHEMA = f"{_START_STATE_SCHEMA}, position bigint, gained_up double, gained_down double, alarm boolean"
_ALARM_SCHEMA = (
    "reading_id bigint, kri_id string, ts bigint, direction string, score double"
)


@dataclass(frozen=True)
class CusumChart:
    """A two-sided CUSUM chart. `slack` and `limit` are in baseline standard deviations."""

    slack: float = 0.5
    limit: float = 5.0

    def outcomes(self, key: tuple, readings: pd.DataFrame) -> pd.DataFrame:
        """Return a slice's possible end states, one per candidate first-alarm position."""
        trajectory = _CusumTrajectory(
            self._gains(readings.sort_values(list(READING_ORDER)).z), self.limit
        )
        size = len(readings)
        latest_first_reset = trajectory.next_reset[0]
        running_max = np.maximum.accumulate(
            trajectory.totals[:, : latest_first_reset + 1], axis=1
        )
        new_max_positions = np.flatnonzero((np.diff(running_max) > 0).any(axis=0)) + 1
        resets = np.append(
            new_max_positions[new_max_positions < latest_first_reset],
            latest_first_reset,
        )
        is_alarm = resets <= size
        up, down = trajectory.final_sums(resets * is_alarm)
        cumulative_gains = trajectory.totals[:, np.minimum(resets, size)]
        return pd.DataFrame(
            dict(enumerate([*key, up, down, resets, *cumulative_gains, is_alarm]))
        )

    def starts(self, key: tuple, outcomes: pd.DataFrame) -> pd.DataFrame:
        """Return the initial sums for each slice of one indicator."""
        start_states, up, down = [], 0.0, 0.0
        for slice_id, slice_outcomes in outcomes.sort_values("position").groupby(
            SLICE_COLUMN
        ):
            start_states.append((*key, slice_id, up, down))
            for outcome in slice_outcomes.itertuples():
                carried_sums = up + outcome.gained_up, down + outcome.gained_down
                if max(carried_sums) > self.limit:
                    break
            up, down = (
                (outcome.up, outcome.down)
                if outcome.alarm
                else map(max, (outcome.up, outcome.down), carried_sums)
            )
        return pd.DataFrame(start_states)

    def alarms(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield alarms from sorted slices whose rows include their slice's initial sums."""
        last_key, last_sums = None, None
        for batch in batches:
            keys = batch[_SLICE_KEY]
            z_scores = batch.z.to_numpy()
            slice_offsets = np.flatnonzero((keys != keys.shift()).any(axis=1))
            start_states = batch[["up", "down"]].to_numpy()[slice_offsets]
            if tuple(keys.iloc[0]) == last_key:
                start_states[0] = last_sums
            # Prepend two synthetic steps per slice: one forces a reset, one sets the initial sums.
            init_steps = np.stack(
                [np.full_like(start_states, 2 * self.limit + 1), start_states], axis=1
            )
            insert_positions = np.repeat(slice_offsets, 2)
            gains = np.insert(
                self._gains(z_scores),
                insert_positions,
                init_steps.reshape(-1, 2).T,
                axis=1,
            )
            trajectory = _CusumTrajectory(gains, self.limit)
            alarm_steps, (up, down) = trajectory.alarms()
            row_indices = np.insert(np.arange(len(batch)), insert_positions, -1)[
                alarm_steps
            ]
            clipped_excess = np.maximum(np.abs(z_scores[row_indices]) - self._cap, 0)
            alarm_rows = batch.iloc[row_indices][["reading_id", "kri_id", "ts"]].assign(
                direction=np.where(up > down, "up", "down"),
                score=np.maximum(up, down) + clipped_excess,
            )
            last_key = tuple(keys.iloc[-1])
            last_sums = trajectory.final_sums(0)
            yield alarm_rows[row_indices >= 0]

    @property
    def _cap(self) -> float:
        """A z-score that always triggers an alarm. Larger ones only cost the totals precision."""
        return self.limit + self.slack + 1

    def _gains(self, z_scores: np.ndarray | pd.Series) -> np.ndarray:
        clipped = np.clip(z_scores, -self._cap, self._cap)
        return np.stack([clipped, -clipped]) - self.slack


class _CusumTrajectory:
    """The CUSUM trajectory after a reset at any position. Position i is the state after i steps.

    Between resets, each side's sum is its running total of gains minus the minimum total since
    the last reset.
    """

    def __init__(self, gains: np.ndarray, limit: float):
        self.totals = np.pad(np.cumsum(gains, axis=1), [(0, 0), (1, 0)])
        self._beyond = self.totals.shape[1]
        next_crossing = np.minimum(
            *(_find_next_above(side, side + limit) for side in self.totals)
        )
        self.next_reset = _suffix_min(next_crossing)

    def final_sums(self, resets: np.ndarray | int) -> np.ndarray:
        positions = np.arange(self._beyond)
        last_reset = np.where(
            self.next_reset < self._beyond, self.next_reset, positions
        )
        while not np.array_equal(last_reset, last_reset[last_reset]):
            last_reset = last_reset[last_reset]
        return (self.totals[:, -1:] - _suffix_min(self.totals))[:, last_reset[resets]]

    def alarms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the steps that trigger an alarm when starting from zero, and both sums at each."""
        resets = np.array([0])
        jump_table = np.append(self.next_reset, self._beyond)
        while resets[-1] < self._beyond:
            resets = np.concatenate([resets, jump_table[resets]])
            jump_table = jump_table[jump_table]
        resets = resets[resets < self._beyond]
        min_totals = np.minimum.reduceat(self.totals, resets, axis=1)[:, :-1]
        return resets[1:] - 1, self.totals[:, resets[1:]] - min_totals


def _suffix_min(values: np.ndarray) -> np.ndarray:
    return np.minimum.accumulate(values[..., ::-1], axis=-1)[..., ::-1]


def _find_next_above(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each i, find the next index whose value exceeds `bounds[i]`, or `len(values)` if none."""
    sparse_table = [np.append(values, np.inf)]
    while (width := 2 ** (len(sparse_table) - 1)) < len(values):
        shifted = np.pad(sparse_table[-1][width:], (0, width), constant_values=np.inf)
        sparse_table.append(np.maximum(sparse_table[-1], shifted))
    positions = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        positions += (sparse_table[level][positions] <= bounds) * 2**level
    return positions


def detect_drift(
    readings: DataFrame,
    baseline_end: datetime,
    chart: CusumChart = CusumChart(),
    min_baseline: int = 10,
) -> DataFrame:
    """Return readings at or after `baseline_end` that trigger an alarm, with direction and score.

    An indicator is monitored only if it has at least `min_baseline` earlier readings, not all equal.
    """
    in_baseline = F.col("ts") < baseline_end
    baselines = (
        filter_timestamped_readings(readings)
        .where(in_baseline)
        .groupBy("kri_id")
        .agg(
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("deviation"),
            ((F.count("*") >= min_baseline) & is_non_constant("value")).alias(
                "is_usable"
            ),
        )
        .where("is_usable AND deviation > 0")
    )
    # Use epoch microseconds because pandas cannot represent sentinel dates such as the year 9999.
    monitored = (
        filter_timestamped_readings(readings)
        .where(~in_baseline)
        .withColumn("ts", F.unix_micros("ts"))
    )
    slices = Slices.plan(monitored, ["kri_id"], READING_ORDER)
    z_scores = lookup_join(monitored, materialize(baselines), ["kri_id"]).selectExpr(
        "kri_id", *READING_ORDER, "(value - mean) / deviation AS z"
    )
    # Safe to broadcast: one row per hot indicator slice, so bounded like the slice boundaries.
    start_states = F.broadcast(
        group_for_python_udf(slices.hot_rows(z_scores), *_SLICE_KEY)
        .applyInPandas(lambda key, pdf: chart.outcomes(key, pdf), _OUTCOME_SCHEMA)
        .groupBy("kri_id")
        .applyInPandas(lambda key, pdf: chart.starts(key, pdf), _START_STATE_SCHEMA)
    )
    return (
        slices.assign(z_scores)
        .repartition(*_SLICE_KEY)
        .join(start_states, _SLICE_KEY, "left")
        .fillna(0.0, ["up", "down"])
        .sortWithinPartitions(*_SLICE_KEY, *READING_ORDER)
        .mapInPandas(chart.alarms, _ALARM_SCHEMA)
        .withColumn("ts", F.timestamp_micros("ts"))
    )
