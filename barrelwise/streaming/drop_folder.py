"""Watch a folder for volume CSV files, including files redelivered under the same name."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelwise import filesystem
from barrelwise.operators.slices import RunningAggregate, Slices
from barrelwise.session import get_max_files_per_batch
from barrelwise.sources.tables import read_small_files
from barrelwise.sources.volume_csv import list_drop_folder, read_files
from barrelwise.streaming.runner import HALF_HOURLY, load_name, start_foreach_batch
from barrelwise.workspace import cached, local_table

_DELIVERY_KEY = ["modified", "path"]
_SCHEMA = "modified bigint, path string"


@dataclass(frozen=True)
class DropFolder:
    """File source keyed by path and modification time. If `header` is false, the first line is data."""

    path: str
    header: bool = True
    files_per_batch: int | None = None

    def watch(
        self,
        spark: SparkSession,
        batch_handler: Callable[[DataFrame, str], None],
        checkpoint: str,
        trigger: str = HALF_HOURLY,
    ) -> StreamingQuery:
        """On every trigger, call `batch_handler(records, load_id)` for each batch of new deliveries.

        Spark's built-in file source tracks files by path only, so this stream acts only as a timer.
        Each batch's deliveries are recorded in a Parquet manifest in the checkpoint before they are
        processed. New deliveries are found with an anti-join and split into batches once per
        trigger, and only one batch of paths is collected at a time. A restart replays the last
        recorded batch with the same load ID, so `batch_handler` must be idempotent per load ID.
        """
        commit_log_path, batch_size = (
            f"{checkpoint}/deliveries",
            self.files_per_batch or get_max_files_per_batch(spark),
        )
        filesystem.ensure_exists(spark, self.path)
        commits = filesystem.read_all_commits(spark, commit_log_path)
        needs_replay = bool(commits)

        def process_latest_batch(deliveries: list[Row]) -> None:
            paths = sorted(delivery.path for delivery in deliveries)
            max_file_bytes = max(
                (delivery.length for delivery in deliveries), default=0
            )
            batch_handler(
                read_files(spark, paths, self.header, max_file_bytes),
                load_name(spark, len(commits)),
            )

        def poll_folder(timer_batch: DataFrame, load_id: str) -> None:
            nonlocal needs_replay
            files = list_drop_folder(spark, self.path)
            current_files = files.select(
                F.unix_millis("arrived_at").alias("modified"), "path", "length"
            )
            if needs_replay:
                latest_manifest = _read_batch_manifests(spark, checkpoint, commits[-1:])
                process_latest_batch(
                    current_files.join(
                        latest_manifest, _DELIVERY_KEY, "left_semi"
                    ).collect()
                )
                needs_replay = False
            new_files = current_files.join(
                _read_batch_manifests(spark, checkpoint, commits),
                _DELIVERY_KEY,
                "left_anti",
            )
            for commit in _write_batch_manifests(new_files, checkpoint, batch_size):
                filesystem.write_commit(
                    spark, commit_log_path, len(commits) + 1, commit
                )
                commits.append(commit)
                manifest = spark.read.schema(new_files.schema).parquet(
                    f"{checkpoint}/{commit['table']}"
                )
                process_latest_batch(manifest.collect())

        timer_stream = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return start_foreach_batch(timer_stream, poll_folder, checkpoint, trigger)


def _write_batch_manifests(
    deliveries: DataFrame, checkpoint: str, batch_size: int
) -> list[dict]:
    """Write manifests of up to `batch_size` deliveries, oldest first, and return their commit entries.

    A manifest is visible only once its entry is committed, so manifests orphaned by an interrupted
    run are never read.
    """
    manifest_folder = f"seen/{uuid.uuid4().hex}"
    with cached(deliveries):
        num_batches = math.ceil(deliveries.count() / batch_size)
        if num_batches == 0:
            return []
        batched = deliveries.withColumn("batch", F.lit(0))
        if num_batches > 1:
            slices = Slices.plan(deliveries, [], _DELIVERY_KEY)
            numbered = slices.with_running(
                deliveries, place=RunningAggregate("sum", F.lit(1))
            )
            batched = numbered.selectExpr(
                *deliveries.columns, f"(place - 1) div {batch_size} AS batch"
            )
        writer = batched.repartition(num_batches, "batch").write.partitionBy("batch")
        writer.parquet(f"{checkpoint}/{manifest_folder}")
    return [
        {"table": f"{manifest_folder}/batch={batch_index}"}
        for batch_index in range(num_batches)
    ]


def _read_batch_manifests(
    spark: SparkSession, checkpoint: str, commits: list[dict]
) -> DataFrame:
    """Read the deliveries recorded by `commits`. Commits in older checkpoints list files inline."""
    manifest_paths = [
        f"{checkpoint}/{commit['table']}" for commit in commits if "table" in commit
    ]
    deliveries = read_small_files(
        spark, lambda session: session.read.schema(_SCHEMA).parquet(*manifest_paths)
    )
    inline_rows = [
        (modified, path)
        for commit in commits
        for path, modified in commit.get("files", ())
    ]
    if not inline_rows:
        return deliveries
    return deliveries.union(
        local_table(spark, pd.DataFrame(inline_rows, columns=_DELIVERY_KEY), _SCHEMA)
    )
