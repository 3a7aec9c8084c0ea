"""Regular time grids."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class TimeGrid:
    """Fixed-length time steps with start times in [`start`, `end`)."""

    start: datetime
    end: datetime
    step: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("the start and end of a grid need a time zone")
        if self.step <= timedelta(0):
            raise ValueError("the step of a grid must be positive")

    @property
    def steps(self) -> int:
        return max(0, -((self.start - self.end) // self.step))

    def expand(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per step, adding the step's start time as `step_start`."""
        step = _explode_range(F.lit(0), F.lit(self.steps))
        return df.withColumn("step", step).select(*df.columns, self._step_start())

    def carry_forward(
        self, df: DataFrame, key: str, value: str, count_expr: Column
    ) -> DataFrame:
        """Forward-fill observations (`key`, `ts`, `value`) to one row per series and step.

        `ts` and `value` come from the latest observation before the step ends, or are null if
        there is none. Ties are broken by the highest value. `observed` is the aggregate
        `count_expr` over the observations within the step, or 0 if there are none.

        Observations are first aggregated to one row per step, plus one for everything before the
        grid and one for everything after it. Each row is then exploded over the empty steps that
        follow it. This avoids a grid join and bounds each window partition by the grid length.
        """
        offset = F.unix_micros("ts") - self._start_micros
        elapsed_steps = F.call_function("div", offset, F.lit(self._step_micros))
        step = F.when(offset < 0, -1).otherwise(
            F.least(elapsed_steps, F.lit(self.steps))
        )
        aggregated = df.groupBy(key, step.alias("own_step")).agg(
            F.max(F.struct("ts", value)).alias("latest"), count_expr.alias("observed")
        )
        series_window = Window.partitionBy(key).orderBy("own_step")
        observed_step = F.col("own_step")
        expanded = aggregated.withColumns(
            {
                "first": F.when(F.row_number().over(series_window) == 1, 0).otherwise(
                    observed_step
                ),
                "stop": F.lead(observed_step, 1, self.steps).over(series_window),
            }
        ).withColumn("step", _explode_range(F.col("first"), F.col("stop")))
        latest = F.when(F.col("step") >= observed_step, F.col("latest"))
        return expanded.select(
            key,
            self._step_start(),
            F.when(F.col("step") == observed_step, F.col("observed"))
            .otherwise(0)
            .alias("observed"),
            latest["ts"].alias("ts"),
            latest[value].alias(value),
        )

    @property
    def _start_micros(self) -> int:
        return (self.start - _EPOCH) // _MICROSECOND

    @property
    def _step_micros(self) -> int:
        return self.step // _MICROSECOND

    def _step_start(self) -> Column:
        micros = F.col("step").cast("bigint") * self._step_micros + self._start_micros
        return F.timestamp_micros(micros).alias("step_start")


def _explode_range(start: Column, stop: Column) -> Column:
    return F.explode(F.when(start < stop, F.sequence(start, stop - 1)))
