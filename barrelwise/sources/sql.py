"""SQL tables backed by an external JDBC database or the Spark catalog."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.operators.ranking import latest_first_order, top_n_per_key
from barrelwise.session import is_single_process, get_jdbc_options, set_utc_timezone
from barrelwise.sources.tables import no_rows, read_table
from barrelwise.workspace import new_scratch_path


@dataclass(frozen=True)
class Equals:
    column: str
    value: str

    def sql(self, name: str, format_literal: Callable) -> str:
        return f"{name} = {format_literal(self.value)}"

    def expression(self) -> Column:
        return F.col(self.column) == self.value


@dataclass(frozen=True)
class InRanges:
    """A predicate matching column values in any of the half-open `ranges` [start, end)."""

    column: str
    ranges: Sequence[tuple]

    def sql(self, name: str, format_literal: Callable) -> str:
        predicates = (
            f"{name} >= {format_literal(low)} AND {name} < {format_literal(high)}"
            for low, high in self.ranges
        )
        return " OR ".join(predicates) or "1 = 0"

    def expression(self) -> Column:
        def format_literal(value: date | int) -> str:
            return f"TIMESTAMP '{value}'" if isinstance(value, date) else str(value)

        return F.expr(self.sql(f"`{self.column}`", format_literal))


Condition = Equals | InRanges

# By default, Spark maps strings to an unbounded type that these databases cannot compare.
_MAX_VARCHAR_BY_DIALECT = {
    "db2": "VARCHAR(32672)",
    "derby": "VARCHAR(32672)",
    "oracle": "VARCHAR(4000)",
}


class SqlTable(Protocol):
    def columns(self, spark: SparkSession) -> list[str]:
        """Return the column names in lowercase."""

    def read(self, spark: SparkSession, where: Condition | None = None) -> DataFrame:
        """Read the table, optionally filtered by `where`."""

    def newest(
        self,
        spark: SparkSession,
        n: int,
        id_column: str,
        where: Condition | None = None,
    ) -> DataFrame:
        """Return the top `n` rows by `ts` descending (nulls last), then by ID descending."""

    def newest_of_each(
        self,
        spark: SparkSession,
        n: int,
        id_column: str,
        key: str,
        values: Sequence[str],
    ) -> DataFrame:
        """Return the latest `n` rows per `key` for a small set of key `values`."""

    def daily_counts(self, spark: SparkSession, time_column: str) -> DataFrame:
        """Return (day, n_rows) for every date that has rows."""

    def text_limit(self, spark: SparkSession, column: str) -> int | None:
        """Return the maximum length of a string column, or None if it is unbounded."""

    def read_after(
        self, spark: SparkSession, id_column: str, last_id: int | None
    ) -> Increment:
        """Read rows whose incrementing ID exceeds `last_id`, or all rows if it is None."""

    def create(self, spark: SparkSession, schema: str) -> None:
        """Create the table if it does not exist."""

    def append_once(self, df: DataFrame, load: str, row_id: Sequence[str] = ()) -> None:
        """Append `df` to the table. Idempotent per `load`.

        Rows must be unique. `row_id` lists columns that are used only to distinguish rows and
        are not stored.
        """


@dataclass(frozen=True)
class Increment:
    """New rows up to the inclusive high-water mark `highest`, which is None if there are none."""

    rows: DataFrame
    highest: int | None


@dataclass(frozen=True)
class JdbcTable:
    """A database table that executors access over JDBC. Timestamps are timezone-naive UTC.

    `options` are Spark JDBC options, such as credentials. Reads are partitioned into `connections`
    ranges of the integer or timestamp `split_column`, and writes use at most that many connections.
    String columns are created as `text_type`, by default the widest type the database can compare.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    connections: int = 8
    text_type: str | None = None

    def columns(self, spark: SparkSession) -> list[str]:
        return [name.lower() for name in self._load(spark, self.name).columns]

    def read(self, spark: SparkSession, where: Condition | None = None) -> DataFrame:
        condition = self._condition(spark, where)
        if self.split_column is None:
            return self._load(spark, self.name, [condition])
        quoted_col = self._column(spark, self.split_column)
        bounds = _compute_partition_bounds(
            partial(self._span, spark, self.split_column, where), self.connections
        )
        predicates = _build_range_predicates(
            quoted_col, [self._literal(spark, bound) for bound in bounds]
        )
        return self._load(
            spark, self.name, [f"({condition}) AND ({pred})" for pred in predicates]
        )

    def newest(
        self,
        spark: SparkSession,
        n: int,
        id_column: str,
        where: Condition | None = None,
    ) -> DataFrame:
        """Return the latest `n` rows, querying null and non-null `ts` separately to use indexes."""
        quoted_ts = self._column(spark, "ts")
        quoted_id = self._column(spark, id_column)
        limit = self._dialect(spark).getLimitClause(n)
        if not limit.startswith("LIMIT"):
            limit = f"OFFSET 0 ROWS FETCH FIRST {int(n)} ROWS ONLY"
        select = f"SELECT * FROM {self.name} WHERE ({self._condition(spark, where)}) AND {quoted_ts} IS"
        non_null_ts_df, null_ts_df = (
            self.read_query(
                spark,
                f"{select} {null_check} ORDER BY {quoted_ts} DESC, {quoted_id} DESC {limit}",
            )
            for null_check in ("NOT NULL", "NULL")
        )
        return (
            non_null_ts_df.union(null_ts_df)
            .orderBy(*latest_first_order(id_column))
            .limit(n)
        )

    def newest_of_each(
        self,
        spark: SparkSession,
        n: int,
        id_column: str,
        key: str,
        values: Sequence[str],
    ) -> DataFrame:
        latest_dfs = (
            self.newest(spark, n, id_column, Equals(key, value))
            for value in set(values)
        )
        return reduce(
            DataFrame.union, latest_dfs, self._load(spark, self.name).limit(0)
        )

    def daily_counts(self, spark: SparkSession, time_column: str) -> DataFrame:
        day = f"CAST({self._column(spark, time_column)} AS DATE)"
        query = (
            f"SELECT {day} AS dated, COUNT(*) AS n_rows FROM {self.name} GROUP BY {day}"
        )
        return self.read_query(spark, query).selectExpr(
            "date(dated) AS day", "bigint(n_rows) AS n_rows"
        )

    def text_limit(self, spark: SparkSession, column: str) -> int | None:
        metadata = self._load(spark, self.name).select(column).schema[0].metadata
        match = re.search(
            r"\(([0-9]+)\)", metadata.get("__CHAR_VARCHAR_TYPE_STRING", "")
        )
        return int(match[1]) if match else None

    def read_query(self, spark: SparkSession, query: str) -> DataFrame:
        """Push a query, such as an indexed top-N, down to the database and return the result."""
        return self._load(spark, f"({query}) asked")

    def read_after(
        self, spark: SparkSession, id_column: str, last_id: int | None
    ) -> Increment:
        new_ids = (
            None if last_id is None else InRanges(id_column, [(last_id + 1, 2**63 - 1)])
        )
        stats = self._span(spark, id_column, new_ids)
        id_range = InRanges(
            id_column, [(stats.lowest, stats.highest + 1)] if stats.rows else []
        )
        return Increment(
            replace(self, split_column=id_column).read(spark, id_range), stats.highest
        )

    def create(self, spark: SparkSession, schema: str) -> None:
        self._save(no_rows(spark, schema), self.name, "ignore")
        self._save(no_rows(spark, "load_name string"), self._ledger, "ignore")

    def append_once(self, df: DataFrame, load: str, row_id: Sequence[str] = ()) -> None:
        """Write to a staging table, then move its rows and record the load in one transaction.

        A failure before that transaction leaves the target table unchanged. DISTINCT removes
        duplicates staged by retried tasks.
        """
        spark = df.sparkSession
        ledger_df = self._load(spark, self._ledger).where(F.col("load_name") == load)
        if not ledger_df.isEmpty():
            return
        staging_table = f"{self.name}_{hashlib.sha256(load.encode()).hexdigest()[:10]}"
        self._save(df, staging_table, "overwrite")
        columns = ", ".join(
            self._quote(spark, name) for name in df.columns if name not in row_id
        )
        with self._transaction(spark) as connection:
            statement = connection.createStatement()
            statement.executeUpdate(
                f"INSERT INTO {self.name} ({columns})"
                f" SELECT {columns} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
            )
            ledger_insert = connection.prepareStatement(
                f"INSERT INTO {self._ledger} VALUES (?)"
            )
            ledger_insert.setString(1, load)
            ledger_insert.executeUpdate()
            statement.executeUpdate(f"DROP TABLE {staging_table}")

    @property
    def _ledger(self) -> str:
        return f"{self.name}_loads"

    def _dialect(self, spark: SparkSession):
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _quote(self, spark: SparkSession, column: str) -> str:
        return self._dialect(spark).quoteIdentifier(column)

    def _column(self, spark: SparkSession, column: str) -> str:
        """Resolve a column name case-insensitively and return its quoted identifier."""
        names = {name.lower(): name for name in self._load(spark, self.name).columns}
        return self._quote(spark, names[column.lower()])

    def _literal(self, spark: SparkSession, value: date | int | str) -> str:
        if isinstance(value, date):
            ts = (
                value
                if isinstance(value, datetime)
                else datetime.fromordinal(value.toordinal())
            )
            return f"{{ts '{ts.isoformat(' ')}'}}"
        return str(self._dialect(spark).compileValue(value))

    def _condition(self, spark: SparkSession, *conditions: Condition | None) -> str:
        format_literal = partial(self._literal, spark)
        predicates = (
            c.sql(self._column(spark, c.column), format_literal)
            for c in conditions
            if c
        )
        return " AND ".join(f"({pred})" for pred in predicates) or "1 = 1"

    def _span(
        self,
        spark: SparkSession,
        column: str,
        where: Condition | None,
        *bounds: datetime | int,
    ) -> _RangeStats:
        quoted_col = self._column(spark, column)
        condition = self._condition(
            spark, where, InRanges(column, [bounds]) if bounds else None
        )
        aggs = f"COUNT({quoted_col}) AS n_rows, MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest"
        stats_df = self.read_query(
            spark, f"SELECT {aggs} FROM {self.name} WHERE {condition}"
        )
        return _RangeStats(
            *_cast_columns_by_type(stats_df, "timestamp", "timestamp_ntz").first()
        )

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        set_utc_timezone(spark)
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        df = spark.read.jdbc(self.url, table, predicates=predicates, properties=options)
        return _cast_columns_by_type(df, "timestamp_ntz", "timestamp")

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        options = {
            "url": self.url,
            "batchsize": 10_000,
            "numPartitions": self.connections,
        }
        text_type = self.text_type or _MAX_VARCHAR_BY_DIALECT.get(
            self.url.split(":")[1]
        )
        column_types = [
            f"`{name}` {text_type}" for name, dtype in df.dtypes if dtype == "string"
        ]
        if text_type and column_types:
            options["createTableColumnTypes"] = ", ".join(column_types)
        writer = (
            _cast_columns_by_type(df, "timestamp", "timestamp_ntz")
            .write.format("jdbc")
            .mode(mode)
        )
        writer.options(**{**options, **self.options}, dbtable=table).save()

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@dataclass(frozen=True)
class CatalogTable:
    """A table or view in the Spark catalog. Tables created here are partitioned by load."""

    name: str
    location: str | None = None

    def columns(self, spark: SparkSession) -> list[str]:
        return [name.lower() for name in self.read(spark).columns]

    def read(self, spark: SparkSession, where: Condition | None = None) -> DataFrame:
        set_utc_timezone(spark)
        # Streaming queries write in their own sessions, so the cached file listing may be stale.
        spark.catalog.refreshTable(self.name)
        df = spark.table(self.name).drop("load_name")
        return df.where(where.expression()) if where else df

    def newest(
        self,
        spark: SparkSession,
        n: int,
        id_column: str,
        where: Condition | None = None,
    ) -> DataFrame:
        return self.read(spark, where).orderBy(*latest_first_order(id_column)).limit(n)

    def newest_of_each(
        self,
        spark: SparkSession,
        n: int,
        id_column: str,
        key: str,
        values: Sequence[str],
    ) -> DataFrame:
        filtered_df = self.read(spark).where(F.col(key).isin(list(values)))
        return top_n_per_key(
            filtered_df, [key], latest_first_order(id_column), n, "recency"
        ).drop("recency")

    def daily_counts(self, spark: SparkSession, time_column: str) -> DataFrame:
        return (
            self.read(spark)
            .groupBy(F.to_date(time_column))
            .count()
            .toDF("day", "n_rows")
        )

    def text_limit(self, spark: SparkSession, column: str) -> int | None:
        return None

    def read_after(
        self, spark: SparkSession, id_column: str, last_id: int | None
    ) -> Increment:
        df = self.read(spark)
        if last_id is not None:
            df = df.where(F.col(id_column) > last_id)
        max_id = df.agg(F.max(id_column)).first()[0]
        return Increment(df.where(F.col(id_column) <= max_id), max_id)

    def create(self, spark: SparkSession, schema: str) -> None:
        options = {"path": self.location} if self.location else {}
        no_rows(spark, f"{schema}, load_name string").write.saveAsTable(
            self.name, "parquet", mode="ignore", partitionBy="load_name", **options
        )

    def append_once(self, df: DataFrame, load: str, row_id: Sequence[str] = ()) -> None:
        spark = df.sparkSession
        output_df = df.select(spark.table(self.name).drop("load_name").columns)
        spark.sql(
            "INSERT OVERWRITE TABLE IDENTIFIER({name}) PARTITION (load_name = {load}) TABLE {rows}",
            name=self.name,
            load=load,
            rows=output_df,
        )


def open_sql_table(
    spark: SparkSession, address: str, split_column: str | None = None
) -> SqlTable:
    """Return a JDBC table for `database:table`, or a Spark catalog table for a plain name.

    Databases are configured with `spark.barrelwise.jdbc.<database>.<option>`: `url`, any other
    JDBC options, and optionally `connections` and `textType`. This keeps credentials out of job
    arguments.
    """
    database, _, name = address.rpartition(":")
    if not database:
        return CatalogTable(name)
    options = get_jdbc_options(spark, database)
    if "url" not in options:
        raise ValueError(f"no url is set for the database {database!r}")
    url = options.pop("url")
    text_type = options.pop("textType", None)
    connections = int(options.pop("connections", JdbcTable.connections))
    return JdbcTable(url, name, options, split_column, connections, text_type)


def scratch_sql_table(spark: SparkSession, prefix: str) -> SqlTable:
    """Return a uniquely named table in the `scratch` database if configured, else the catalog."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    if get_jdbc_options(spark, "scratch"):
        return open_sql_table(spark, f"scratch:{name}")
    return CatalogTable(name, new_scratch_path(spark, prefix))


def open_table_view(spark: SparkSession, data_dir: str, name: str) -> SqlTable:
    """Expose an input table in `data_dir` as a read-only SQL table backed by a temp view."""
    view = f"{name}_{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"
    read_table(spark, data_dir, name).createOrReplaceTempView(view)
    return CatalogTable(view)


def create_embedded_database(spark: SparkSession) -> str:
    """Return the URL of a new in-memory Derby database, for running JDBC jobs without a server."""
    if not is_single_process(spark):
        raise RuntimeError(
            "executors in other processes cannot see an embedded database"
        )
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


class _RangeStats(NamedTuple):
    rows: int
    lowest: datetime | int | None
    highest: datetime | int | None


def _compute_partition_bounds(
    get_stats: Callable[..., _RangeStats], num_partitions: int
) -> list:
    """Return bounds that split a column into at most `num_partitions` ranges of similar row count.

    The largest range is repeatedly bisected, so an outlier costs an iteration but not a connection.
    """
    ranges = [get_stats()]
    target_rows = ranges[0].rows / num_partitions
    for _ in range(4 * num_partitions):
        largest = max(
            (stats for stats in ranges if stats.lowest != stats.highest), default=None
        )
        if largest is None or largest.rows <= 1.25 * target_rows:
            break
        midpoint = largest.highest - (largest.highest - largest.lowest) // 2
        lower = get_stats(largest.lowest, midpoint)
        upper = get_stats(midpoint, largest.highest)
        upper_start = upper.lowest if upper.rows else largest.highest
        i = ranges.index(largest)
        ranges[i : i + 1] = lower, _RangeStats(
            largest.rows - lower.rows, upper_start, largest.highest
        )
    lower_bounds: dict[int, datetime | int] = {}
    for stats, cumulative_rows in zip(
        ranges, accumulate(stats.rows for stats in ranges)
    ):
        lower_bounds.setdefault(
            int((cumulative_rows - stats.rows / 2) // max(target_rows, 1)), stats.lowest
        )
    return list(lower_bounds.values())[1:]


def _build_range_predicates(column: str, bounds: list[str]) -> list[str]:
    """Build disjoint predicates covering all rows. Spark's partitioning rejects TIMESTAMP_NTZ."""
    if not bounds:
        return ["1 = 1"]
    inner = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner,
        f"{column} >= {bounds[-1]}",
    ]


def _cast_columns_by_type(df: DataFrame, from_type: str, to_type: str) -> DataFrame:
    casts = {
        name: F.col(name).cast(to_type)
        for name, dtype in df.dtypes
        if dtype == from_type
    }
    return df.withColumns(casts)
