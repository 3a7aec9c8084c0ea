"""Landing zone storage, partitioned into `year=/month=/day=` directories by event time."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barrelwise import filesystem
from barrelwise.functions.numbers import is_finite
from barrelwise.functions.times import date_partition_columns
from barrelwise.operators.layout import cluster_for_writing, estimate_num_tasks
from barrelwise.session import set_utc_timezone
from barrelwise.sources.tables import no_rows, read_small_files
from barrelwise.workspace import cached

DATE_COLUMNS = ("year", "month", "day")
RECORDS_PER_FILE = 200

# A layout maps each column to its stored field name and type. Older archives use the legacy ones.
Layout = Mapping[str, tuple[str, str]]
LEGACY_VOLUME_LAYOUT: Layout = {
    "ts": ("timestamp", "timestamp"),
    "volume": ("Volume", "int"),
    "province": ("Province", "string"),
}
LEGACY_TICK_LAYOUT: Layout = {
    "ts": ("timestamp_value", "timestamp"),
    "price": ("price", "string"),
}

# Spark's default JSON timestamp format truncates to milliseconds.
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_DATE_SCHEMA = ", ".join(f"{name} int" for name in DATE_COLUMNS)
# On mounted disks Hadoop writes a hidden checksum file per file, doubling the cost of small files.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class LandedFolder:
    """A date-partitioned landing directory. Rows require a `ts` column, which may be null.

    The defaults suit consumers that expect small JSON Lines files. For bulk data, use Parquet
    with `records_per_file=0` (no limit).

    If `layout` is not set and the directory contains JSON in a legacy layout, reads and appends
    use that layout. Otherwise columns are stored unchanged.
    """

    path: str
    records_per_file: int = RECORDS_PER_FILE
    file_format: str = "json"
    layout: Layout | None = None

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append rows, including late arrivals, to their date partitions. Idempotent per `load`.

        Files are written to a hidden per-load staging directory, then moved to their partitions.
        The empty staging directory remains as a record of the load. Existing files are unchanged.
        """
        spark = df.sparkSession
        staging_dir = f"{self.path}/_loads/{load or uuid.uuid4().hex}"
        if not filesystem.exists(spark, f"{staging_dir}.written"):
            self._write(df, staging_dir)
            filesystem.write_json(spark, f"{staging_dir}.written", {})
        filesystem.move_contents(spark, staging_dir, self.path, len(DATE_COLUMNS))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all rows, with the `schema` columns followed by the date partition columns."""
        return self._read(spark, schema, self.stored_layout(spark))

    def read_range(
        self, spark: SparkSession, schema: str, start: date, end: date
    ) -> DataFrame:
        """Read rows dated from `start` to `end` inclusive, pruning all other partitions."""
        df = self._read(spark, schema, self.stored_layout(spark, start, end))
        return df.where(F.make_date(*DATE_COLUMNS).between(start, end))

    def stored_layout(
        self, spark: SparkSession, start: date = date.min, end: date = date.max
    ) -> Layout | None:
        """Return the configured layout, or detect a legacy one from a record in the date range."""
        if self.layout or self.file_format != "json":
            return self.layout
        paths = (
            path
            for day, path in _iter_date_partitions(spark, self.path)
            if start <= day <= end
        )
        lines = filter(None, (spark.read.text(path).first() for path in paths))
        fields = next((json.loads(line.value) for line in lines), {})
        return next(
            (
                layout
                for layout in (LEGACY_VOLUME_LAYOUT, LEGACY_TICK_LAYOUT)
                if layout["ts"][0] in fields
            ),
            None,
        )

    def with_fixed_layout(self, spark: SparkSession, schema: str) -> LandedFolder:
        """Return a copy with the layout resolved, so later loads of `schema` skip detection."""
        identity_layout = {
            column.name: (column.name, column.dataType.simpleString())
            for column in StructType.fromDDL(schema)
        }
        return replace(self, layout=self.stored_layout(spark) or identity_layout)

    def _write(self, df: DataFrame, path: str) -> None:
        layout = self.stored_layout(df.sparkSession) or {
            c: (c, dtype) for c, dtype in df.dtypes
        }
        fields = (
            F.col(column).cast(dtype).alias(name)
            for column, (name, dtype) in layout.items()
        )
        date_cols = (
            col.alias(name) for name, col in date_partition_columns(F.col("ts")).items()
        )
        # Cache because the rows are counted and sampled before the shuffle.
        with cached(df.select(*fields, *date_cols)) as output_df:
            num_tasks = estimate_num_tasks(df.sparkSession, output_df.count())
            cluster_for_writing(output_df, *DATE_COLUMNS, tasks=num_tasks).write.save(
                path,
                self.file_format,
                mode="overwrite",
                partitionBy=list(DATE_COLUMNS),
                maxRecordsPerFile=self.records_per_file,
                timestampFormat=_MICROSECOND_TIMESTAMP_FORMAT,
                **(_NO_CHECKSUM_OPTIONS if self.records_per_file else {}),
            )

    def _read(
        self, spark: SparkSession, schema: str, layout: Layout | None
    ) -> DataFrame:
        set_utc_timezone(spark)
        # Explicit year paths stop Spark from listing only the files an earlier file sink wrote.
        names = filesystem.list_names(spark, self.path)
        year_paths = [
            f"{self.path}/{name}" for name in names if name.startswith("year=")
        ]
        if not year_paths:
            return no_rows(spark, f"{schema}, {_DATE_SCHEMA}")
        file_schema = ", ".join(map(" ".join, layout.values())) if layout else schema

        def scan(session: SparkSession) -> DataFrame:
            reader = session.read.options(basePath=self.path, mode="FAILFAST")
            return reader.load(
                year_paths, self.file_format, f"{file_schema}, {_DATE_SCHEMA}"
            )

        df = read_small_files(spark, scan)
        if layout is None:
            return df
        columns = (
            _cast_stored_field(column, layout) for column in StructType.fromDDL(schema)
        )
        return df.select(*columns, *DATE_COLUMNS)


def _iter_date_partitions(
    spark: SparkSession, path: str, *date_parts: int
) -> Iterator[tuple[date, str]]:
    """Yield (date, path) for each date partition, listing directories lazily."""
    if len(date_parts) == len(DATE_COLUMNS):
        yield date(*date_parts), path
        return
    for name in filesystem.list_names(spark, path):
        if match := re.fullmatch(
            f"{DATE_COLUMNS[len(date_parts)]}=([1-9][0-9]{{0,3}})", name
        ):
            yield from _iter_date_partitions(
                spark, f"{path}/{name}", *date_parts, int(match[1])
            )


def _cast_stored_field(column: StructField, layout: Layout) -> Column:
    """Cast a stored field to `column`'s type. Missing, invalid or non-finite values become null."""
    source_col = F.col(layout[column.name][0]) if column.name in layout else F.lit(None)
    value = source_col.try_cast(column.dataType)
    cleaned_col = (
        F.when(is_finite(value), value) if column.dataType == DoubleType() else value
    )
    return cleaned_col.alias(column.name)
