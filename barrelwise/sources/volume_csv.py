"""Read CSV volume reports from files in a drop folder or from file contents stored in a table.

Each file has a header line followed by `timestamp,Volume,Province,City` records. Fields are mapped
by position and left as strings. Empty or missing fields become null, and extra fields are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise import filesystem
from barrelwise.functions.expressions import compute_once
from barrelwise.functions.text import csv_fields, strip_pattern
from barrelwise.session import set_utc_timezone
from barrelwise.sources.tables import read_small_files
from barrelwise.workspace import local_table

HEADER_LINE = "timestamp,Volume,Province,City"
FIELDS = ("ts", "volume", "province", "city")

_LINE_END_PATTERN = r"\r?\n"
# `monotonically_increasing_id` stores the row index within a task in its lower 33 bits.
_IDS_PER_TASK = 2**33


def list_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path`, `arrived_at`, `content` and `length` of each non-empty file.

    A file is opened only if `content` is selected and no modification-time filter prunes it.
    """
    files = read_small_files(
        spark,
        lambda session: session.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        ),
    )
    return files.selectExpr(
        "path", "modificationTime AS arrived_at", "content", "length"
    )


def read_drop_folder(
    spark: SparkSession, folder: str, header: bool = True
) -> DataFrame:
    """Read records from all files in a folder. If `header` is false, the first line is data."""
    set_utc_timezone(spark)
    return read_small_files(
        spark, lambda session: _read_file_records(session, [folder], header)
    )


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    header: bool = True,
    longest: float = math.inf,
) -> DataFrame:
    """Read records from the given files, treating paths as literals rather than glob patterns.

    `longest` is the size of the largest file in bytes. This hint may avoid a second file listing
    and never affects the result.
    """
    set_utc_timezone(spark)
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    return read_small_files(
        spark,
        lambda session: _read_file_records(session, escaped_paths, header, longest),
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read a drop folder with the `volume_files` schema: one row per file, including empty files.

    `file_id` is a hash of the path and modification time, so a re-uploaded file counts as a new
    delivery.
    """
    set_utc_timezone(spark)
    files = list_drop_folder(spark, folder).drop("length")
    return files.union(_find_empty_files(files)).select(
        F.xxhash64("path", "arrived_at").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "arrived_at",
        F.col("content").cast("string"),
    )


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery into one row per record, skipping the header and blank lines.

    Each row has the delivery's metadata columns, the `FIELDS`, `raw_line`, `field_count` and a
    1-based `line_no` that counts every line in the file.
    """
    metadata_cols = [name for name in deliveries.columns if name != "content"]
    return _parse_lines(
        deliveries.select(
            *metadata_cols, F.posexplode(F.split("content", _LINE_END_PATTERN))
        )
        .where("pos > 0")
        .select(
            *metadata_cols,
            (F.col("pos") + 1).alias("line_no"),
            F.col("col").alias("raw_line"),
        )
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank `raw_line` into `FIELDS`. Shared by the file and table readers."""
    field_cols = (
        F.nullif(F.get("fields", position), F.lit("")).alias(name)
        for position, name in enumerate(FIELDS)
    )
    non_blank_lines = lines.where(F.trim("raw_line") != "")
    return compute_once(non_blank_lines, fields=csv_fields(F.col("raw_line"))).select(
        *lines.columns, F.size("fields").alias("field_count"), *field_cols
    )


def _read_file_records(
    spark: SparkSession, patterns: list[str], header: bool, longest: float = math.inf
) -> DataFrame:
    """Read records, loading small files whole and splitting large files across tasks.

    Spark provides no line numbers to identify the header. However, it assigns the largest splits
    first, so a file larger than half the maximum partition size comes first in its task, and its
    first line is the task's first row.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    has_partition_limit = (
        spark.conf.get("spark.sql.files.maxPartitionNum", None) is not None
    )
    may_split = not has_partition_limit and longest > max_partition_bytes // 2
    is_large_file = F.lit(may_split) & (
        F.col("_metadata.file_size") > max_partition_bytes // 2
    )
    lines = (
        _read_whole_files(spark, patterns, ~is_large_file)
        .select(
            F.posexplode(
                F.split(strip_pattern(F.col("value"), "^\ufeff"), _LINE_END_PATTERN)
            )
        )
        .selectExpr("pos = 0 AS is_first", "col AS raw_line")
    )
    if may_split:
        is_first_in_task = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
        lines = lines.union(
            spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True)
            .where(is_large_file)
            .select(
                is_first_in_task & (F.col("_metadata.file_block_start") == 0),
                strip_pattern(F.col("value"), r"\r\z"),
            )
        )
    return _parse_lines(lines.where(~(F.col("is_first") & header))).select(*FIELDS)


def _read_whole_files(
    spark: SparkSession, patterns: list[str], file_filter: Column
) -> DataFrame:
    """Read each matching file as one `value`. Only the text reader decompresses, but it is slower to open."""
    if len(patterns) > 1 and all(pattern.endswith(".csv") for pattern in patterns):
        files = spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)
        return files.where(file_filter).select(
            F.col("content").cast("string").alias("value")
        )
    return spark.read.text(patterns, wholetext=True, recursiveFileLookup=True).where(
        file_filter
    )


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Return a row for each zero-byte file, since Spark lists these but produces no rows for them."""
    spark, rows = files.sparkSession, []
    non_empty_paths = {row.path for row in files.select("path").toLocalIterator()}
    for uri in files.inputFiles():
        if (path := unquote(uri).replace(":///", ":/", 1)) not in non_empty_paths:
            fs, hadoop_path = filesystem.resolve_path(spark, path)
            if (status := fs.getFileStatus(hadoop_path)).getLen() == 0:
                rows.append((path, status.getModificationTime(), b""))
    empty_files_pdf = pd.DataFrame(rows, columns=files.columns)
    empty_files = local_table(
        spark, empty_files_pdf, "path string, arrived_at bigint, content binary"
    )
    return empty_files.withColumn("arrived_at", F.timestamp_millis("arrived_at"))
