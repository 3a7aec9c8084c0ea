"""Working storage that outlives executors: new folders below `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barrelwise import filesystem
from barrelwise.session import is_single_process, setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_created_folders: ContextVar[list[str] | None] = ContextVar(
    "folders_made", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only single-process sessions may leave it unconfigured."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barrelwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory.

    The path is cleaned up only if it is created inside a `tidy` block.
    """
    path = f"{shared_folder(spark)}/barrelwise/{purpose}-{uuid.uuid4().hex}"
    if (created_paths := _created_folders.get()) is not None:
        created_paths.append(path)
    return path


@contextmanager
def tidy(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths that `new_scratch_path` returned inside the block.

    DataFrames read from these paths lazily, so write or collect results inside the block.
    """
    created_paths: list[str] = []
    token = _created_folders.set(created_paths)
    try:
        yield
    finally:
        _created_folders.reset(token)
        for path in created_paths:
            fs, hadoop_path = filesystem.resolve_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a scratch path as Parquet and return a DataFrame that reads it.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics. The step's shuffle files are not read again, so Spark can clean them up.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch paths it created."""
    path = new_scratch_path(spark, "step")
    with tidy(spark):
        return _write_and_reload(build(), path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONF, True):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions in a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def local_table(spark: SparkSession, rows: pd.DataFrame, schema: str) -> DataFrame:
    """Embed a small pandas DataFrame in the plan as a local relation, which needs no tasks."""
    return spark.createDataFrame(
        pa.Table.from_pandas(rows, preserve_index=False), schema
    )
