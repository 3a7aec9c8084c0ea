"""Folders of many small files are processed without a task or a driver-side call per file."""

from __future__ import annotations

import gzip
import os
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from barrelwise import filesystem
from barrelwise.plans.volumes.records import landed_schema
from barrelwise.session import setting
from barrelwise.sources.landed import LandedFolder
from barrelwise.sources.volume_csv import HEADER_LINE, read_drop_folder, read_files
from barrelwise.streaming import drop_folder
from barrelwise.streaming.landing import land_volumes
from barrelwise.streaming.runner import CATCH_UP, await_queries
from tests.compare import assert_rows
from tests.support import count_tasks, create_df, stop_at, utc

SCHEMA = "ts timestamp, n int"


def test_append_to_existing_partitions_moves_files_on_executors_exactly_once(
    spark, tmp_path
):
    def make_batch(*numbers: int):
        return create_df(
            spark, SCHEMA, [(utc(f"2024-01-0{1 + n % 2}"), n) for n in numbers]
        )

    landed = LandedFolder(f"{tmp_path}/landed 100%", records_per_file=1)
    landed.append(make_batch(0, 1), "first")
    with stop_at(filesystem, "move_contents"):
        landed.append(make_batch(*range(2, 102)), "second")
    staging = Path(landed.path, "_loads/second")
    moved_before_failure = next(staging.rglob("*.json"))
    moved_before_failure.rename(landed.path / moved_before_failure.relative_to(staging))
    with patch.object(filesystem, "rename", wraps=filesystem.rename) as rename:
        for _ in range(2):
            landed.append(make_batch(*range(2, 102)), "second")
    assert rename.call_count == 0
    assert len(list(Path(landed.path).glob("year=2024/month=1/day=*/*"))) == 102
    expected = [
        (datetime(2024, 1, 1 + n % 2), n, 2024, 1, 1 + n % 2) for n in range(102)
    ]
    assert_rows(landed.read(spark, SCHEMA), expected)


def write_volume_files(folder: Path, count: int) -> list[str]:
    """Write one CSV file per volume in `range(count)`, with increasing modification times."""
    folder.mkdir()
    paths = [folder / f"{number}.csv" for number in range(count)]
    for number, path in enumerate(paths):
        path.write_text(f"{HEADER_LINE}\n2024-01-01,{number},A,c\n")
        os.utime(path, (1000 + number, 1000 + number))
    return list(map(str, paths))


def test_landed_folder_reads_multiple_files_per_task(spark, tmp_path):
    count = 10 * spark.sparkContext.defaultParallelism
    landed = LandedFolder(str(tmp_path), records_per_file=1)
    landed.append(
        create_df(spark, SCHEMA, [(utc("2024-01-01"), n) for n in range(count)])
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        original_conf = spark.conf.getAll
        df = landed.read(spark, SCHEMA)
        assert count_tasks(spark, df.collect) < count / 3
        assert df.sparkSession is spark and spark.conf.getAll == original_conf
    assert_rows(df.select("n"), [(n,) for n in range(count)])


def test_stream_looks_up_landed_layout_once(spark, tmp_path):
    write_volume_files(tmp_path / "drop", 2)
    landed = LandedFolder(f"{tmp_path}/landed")
    get_layout = LandedFolder.stored_layout
    args = spark, f"{tmp_path}/drop", landed, f"{tmp_path}/checkpoint", CATCH_UP
    with patch.object(
        LandedFolder, "stored_layout", autospec=True, side_effect=get_layout
    ) as spy:
        await_queries(land_volumes(*args, files_per_batch=1))
    assert sum(call.args[0].layout is None for call in spy.call_args_list) == 1
    assert_rows(landed.read(spark, landed_schema()).select("volume"), [(0,), (1,)])


def test_backlog_is_batched_once_and_resumes_after_failure(spark, tmp_path):
    def process_batch(records, load_id):
        seen_counts.append(
            spark.read.parquet(f"{checkpoint}/seen", recursiveFileLookup=True).count()
        )
        loads[load_id] = sorted(int(row.volume) for row in records.collect())

    write_volume_files(tmp_path / "drop", 25)
    source = drop_folder.DropFolder(f"{tmp_path}/drop", files_per_batch=7)
    checkpoint = f"{tmp_path}/checkpoint"
    seen_counts = []
    loads = {}
    with stop_at(filesystem, "write_commit", call=3):
        await_queries(source.watch(spark, process_batch, checkpoint, CATCH_UP))
    assert seen_counts == [25, 25]
    await_queries(source.watch(spark, process_batch, checkpoint, CATCH_UP))
    assert list(loads.values()) == [
        list(range(25))[start : start + 7] for start in range(0, 25, 7)
    ]


def test_drop_folder_lists_and_reads_multiple_files_per_task(spark, tmp_path):
    count = 20 * spark.sparkContext.defaultParallelism + 32
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    paths = write_volume_files(tmp_path / "drop", count)
    assert (
        count_tasks(session, lambda: read_files(session, paths).collect()) < count / 2
    )
    assert (
        count_tasks(session, read_drop_folder(session, f"{tmp_path}/drop").collect)
        < count / 2
    )
    assert_rows(
        read_files(session, paths).select("volume"), [(str(n),) for n in range(count)]
    )


def test_large_checkpoint_reads_multiple_manifests_per_task(spark, tmp_path):
    count = 10 * spark.sparkContext.defaultParallelism + 32
    session = spark.newSession()
    deliveries = spark.range(count).selectExpr(
        "id AS modified", "'a.csv' AS path", "id AS batch"
    )
    deliveries.write.partitionBy("batch").parquet(f"{tmp_path}/seen")

    def read_manifests():
        log_entries = [{"table": f"seen/batch={batch_id}"} for batch_id in range(count)]
        return drop_folder._read_batch_manifests(session, str(tmp_path), log_entries)

    assert count_tasks(session, lambda: read_manifests().collect()) < count / 2
    assert_rows(read_manifests(), [(batch_id, "a.csv") for batch_id in range(count)])


@pytest.mark.parametrize("name", ["a [1] 50%.csv", "packed.csv.gz"])
def test_small_files_are_fully_read_in_one_scan_even_if_they_have_grown(
    spark, tmp_path, capsys, name
):
    content = f"\ufeff{HEADER_LINE}\r\n2024-01-01,2,É,c\r\n".encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    paths = [*write_volume_files(tmp_path / "drop", 2), f"{tmp_path}/{name}"]
    with setting(spark, "spark.sql.files.maxPartitionBytes", 40):
        records = read_files(spark, paths, header=False, longest=20)
    records.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    expected = [
        ("2024-01-01", str(n), province, "c") for n, province in enumerate("AAÉ")
    ]
    assert_rows(records, [*expected, *[tuple(HEADER_LINE.split(","))] * 3])
