"""Input tables, stored as `<name>.parquet` (a file or directory) under one data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barrelwise import filesystem
from barrelwise.session import (
    get_max_files_per_batch,
    build_small_file_session,
    set_utc_timezone,
)

_PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"

SCHEMAS = {
    "volume_files": "file_id bigint, file_name string, arrived_at timestamp, content string",
    "volume_rows": "ts string, volume string, province string, city string, loaded_at timestamp",
    "feed_messages": (
        "partition_id bigint, msg_offset bigint, appended_at timestamp,"
        " msg_key binary, msg_value binary"
    ),
    "price_ticks": "symbol string, ts timestamp, price double",
    "midrates": "ts timestamp, midrate double, curr string",
    "fx_pages": _PAGE_SCHEMA,
    "policy_pages": _PAGE_SCHEMA,
    "quote_pages": "page_id bigint, symbol string, url string, fetched_at timestamp, html string",
    "kri_readings": "reading_id bigint, kri_id string, ts timestamp, value double, city string",
    "kri_watchlist": "entry_id bigint, kri_id string, ts timestamp, value double, city string",
    "kri_rules": "kri_id string, threshold double, kri_type string, recipient string",
}

# Raw text compresses well but is expensive to parse. Spark splits scans by on-disk size, which
# underestimates the processing cost of these tables.
_RAW_TEXT_TABLES = {
    "volume_files",
    "feed_messages",
    "fx_pages",
    "policy_pages",
    "quote_pages",
}
_SMALL_INPUT_BYTES_PER_CORE = 16 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the `SCHEMAS` tables from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the `SCHEMAS` tables from `data_dir` as a file stream."""
    return stream_parquet(spark, table_path(data_dir, name), name)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files recursively from `path` using the schema of table `name`."""
    set_utc_timezone(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(path, recursiveFileLookup=True)
    return repartition_small_input(df, path) if name in _RAW_TEXT_TABLES else df


def stream_parquet(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int | None = None,
    **options,
) -> DataFrame:
    """Stream Parquet files recursively from `path` using the schema of table `name`."""
    set_utc_timezone(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch or get_max_files_per_batch(spark),
        # By default, Spark skips files that are more than a week old.
        maxFileAge="36500d",
        **options,
    )
    df = reader.parquet(path, recursiveFileLookup=True)
    # Only repartition single files, since a small directory may grow.
    is_raw_text_file = name in _RAW_TEXT_TABLES and filesystem.is_file(spark, path)
    return repartition_small_input(df, path) if is_raw_text_file else df


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate without launching tasks."""
    fields = StructType.fromDDL(schema).fields
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*null_cols).limit(0)


def read_small_files(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call `read_fn` with a session that packs hundreds of small files into each task.

    A scan always uses the config of the session that defined it, so `spark` and its other jobs are
    unaffected. The union only rebinds the result to `spark`.
    """
    df = read_fn(build_small_file_session(spark))
    return no_rows(spark, df.schema.toDDL()).union(df)


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition raw text that is too small to scan in parallel. Large inputs are not shuffled."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_bytes = num_cores * _SMALL_INPUT_BYTES_PER_CORE
    if filesystem.is_smaller_than(spark, path, num_cores, max_bytes):
        return df.repartition(num_cores)
    return df
