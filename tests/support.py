"""Shared test helpers for building small input datasets."""

from __future__ import annotations

import uuid
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barrelwise.sources.tables import SCHEMAS, table_path
from tests.compare import collect_rows


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values,
    data_type="string",
):
    """Apply a column function to each value and return the results as a list."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [
        result for (result,) in collect_rows(df.select(function(F.col("x")).alias("y")))
    ]


def write_tables(directory: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), table_path(str(directory), name))
    return str(directory)


def add_file(directory: Path, name: str, rows: Iterable[tuple]) -> None:
    """Write a new Parquet file to `directory` using the schema of input table `name`."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows), directory / f"{len(list(directory.iterdir()))}.parquet"
    )


def load_rows(data_dir: str, name: str) -> list:
    """Read an input table as named tuples without using Spark."""
    table = pq.read_table(table_path(data_dir, name))
    return list(map(namedtuple(name, table.column_names)._make, collect_rows(table)))


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def count_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark tasks it completed."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(stage.numCompletedTasks for stage in stages if stage)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stop_at(owner, name: str, call: int = 1) -> Iterator[None]:
    """Inject a crash on the nth call to `owner.name` and assert that the block fails with it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, name, crash_on_nth_call), pytest.raises(
        Exception, match="stopped by the"
    ):
        yield
