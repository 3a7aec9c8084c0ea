"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_left
from itertools import accumulate
from typing import Any

from pyspark.sql import SparkSession

# Up to this many files, renaming on the driver is faster than launching a Spark job.
_SMALL_FILE_COUNT = 32


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a locally mounted file system (the `file` scheme)."""
    fs, _ = resolve_path(spark, path)
    return fs.getUri().getScheme() == "file"


def ensure_exists(spark: SparkSession, path: str) -> None:
    """Create `path` as a directory if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a directory, skipping hidden entries as Spark's readers do."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def is_smaller_than(spark: SparkSession, path: str, files: int, size: int) -> bool:
    """Return whether `path` contains fewer than `files` files and fewer than `size` bytes.

    Listing stops as soon as either limit is reached, so the check is cheap even for large tables.
    """
    fs, hadoop_path = resolve_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    while files > 0 and size > 0 and file_iterator.hasNext():
        files = files - 1
        size = size - file_iterator.next().getLen()
    return files > 0 and size > 0


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising `FileExistsError` if the target already exists."""
    fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} was written by another run")
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def move_contents(spark: SparkSession, source: str, target: str, depth: int) -> None:
    """Move the files `depth` levels below `source` into `target`, preserving relative paths.

    Directories missing from `target` are moved with a single rename. The remaining files are moved
    by Spark tasks if there are many on a mounted file system, and otherwise sequentially on the
    driver. An interrupted move is safe to retry.
    """
    dirs_to_merge = _move_new_folders(spark, source, target, depth)
    fs, _ = resolve_path(spark, source)
    file_counts = (
        len(fs.listStatus(resolve_path(spark, src)[1])) for src, _ in dirs_to_merge
    )
    if is_local_path(spark, source) and any(
        total > _SMALL_FILE_COUNT for total in accumulate(file_counts)
    ):
        _move_local_files(spark, dirs_to_merge)
        return
    for src, dst in dirs_to_merge:
        for name in list_names(spark, src):
            rename(spark, f"{src}/{name}", f"{dst}/{name}")


def _move_new_folders(
    spark: SparkSession, source: str, target: str, depth: int
) -> list[tuple[str, str]]:
    """Move the directories that are missing from `target`.

    Return (source, target) pairs for the directories at `depth` that exist on both sides.
    """
    if depth == 0:
        return [(source, target)]
    dirs_to_merge = []
    for name in list_names(spark, source):
        src, dst = f"{source}/{name}", f"{target}/{name}"
        if exists(spark, dst):
            dirs_to_merge += _move_new_folders(spark, src, dst, depth - 1)
        else:
            rename(spark, src, dst)
    return dirs_to_merge


def _move_local_files(spark: SparkSession, folders: list[tuple[str, str]]) -> None:
    """Move all files, including hidden ones, for each (source, target) pair using Spark tasks."""

    def to_local_path(folder: str) -> str:
        fs, hadoop_path = resolve_path(spark, folder)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def move_files(dir_pair: tuple[str, str]) -> None:
        for name in os.listdir(dir_pair[0]):
            src, dst = (os.path.join(folder, name) for folder in dir_pair)
            try:
                if os.path.exists(dst):
                    raise FileExistsError(f"{dst} was written by another run")
                os.rename(src, dst)
            except OSError:
                # Another attempt of this task may have already moved the file.
                if os.path.exists(src) or not os.path.exists(dst):
                    raise

    sc = spark.sparkContext
    dir_pairs = [(to_local_path(src), to_local_path(dst)) for src, dst in folders]
    sc.parallelize(dir_pairs, min(len(dir_pairs), sc.defaultParallelism)).foreach(
        move_files
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.pending-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _commit_path(folder: str, number: int) -> str:
    return f"{folder}/{number:012d}.json"


def read_latest_commit(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Return the number and content of the latest commit file, or (0, {}) if there is none.

    Commits are numbered consecutively from 1, so an exponential search finds the latest without
    listing a commit log that may span years.
    """

    def is_missing(number: int) -> bool:
        return not exists(spark, _commit_path(folder, number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest = bisect_left(range(1, upper_bound), True, key=is_missing)
    return latest, read_json(spark, _commit_path(folder, latest)) if latest else {}


def read_all_commits(spark: SparkSession, folder: str) -> list[dict]:
    latest, _ = read_latest_commit(spark, folder)
    return [
        read_json(spark, _commit_path(folder, number))
        for number in range(1, latest + 1)
    ]


def write_commit(spark: SparkSession, folder: str, number: int, content: dict) -> None:
    """Write commit file `number`, failing if another run has already committed that number."""
    write_json(spark, _commit_path(folder, number), content)
