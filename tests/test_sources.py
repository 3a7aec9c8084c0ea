"""Tests for topics, SQL tables, merge tables and the shared working directory."""

from __future__ import annotations

import uuid
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from barrelwise import filesystem, workspace
from barrelwise.session import (
    JDBC_DATABASES,
    KAFKA_OPTIONS,
    MESSAGES_PER_BATCH,
    setting,
)
from barrelwise.sources.sql import (
    CatalogTable,
    JdbcTable,
    InRanges,
    create_embedded_database,
    open_sql_table,
)
from barrelwise.sources.stored import MergeTable
from barrelwise.sources.tables import SCHEMAS, no_rows
from barrelwise.sources.topics import (
    FolderTopic,
    KafkaTopic,
    to_envelopes,
    from_kafka,
    open_topic,
    to_kafka,
)
from barrelwise.sources.volume_csv import (
    FIELDS,
    HEADER_LINE,
    parse_deliveries,
    read_deliveries,
    read_drop_folder,
)
from tests.compare import assert_rows
from tests.support import create_df, stop_at, utc


def test_kafka_options_use_earliest_offsets_limit_batch_size_and_tolerate_data_loss(
    spark,
):
    ssl_setting = setting(spark, f"{KAFKA_OPTIONS}.kafka.security.protocol", "SSL")
    with ssl_setting, setting(spark, MESSAGES_PER_BATCH, 7):
        topic = open_topic(spark, "kafka://one:9092,two:9092/feeds")
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "feeds",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "7",
        "failOnDataLoss": "false",
    }
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        open_topic(spark, "kafka://one:9092")


def test_new_kafka_consumer_starts_at_timestamp_with_fallback_to_latest():
    options = KafkaTopic("one:9092", "feeds", messages_per_batch=5).read_options(
        utc("2024-01-01")
    )
    assert "startingOffsets" not in options
    assert options["startingTimestamp"] == "1704067200000"
    assert options["startingOffsetsByTimestampStrategy"] == "latest"
    assert options["maxOffsetsPerTrigger"] == "5"


def test_kafka_column_mapping_round_trips(spark):
    sent_df = to_kafka(
        to_envelopes(
            create_df(spark, "k string, v string", [("É", "{}")]), "v", key="k"
        )
    )
    kafka_df = sent_df.selectExpr(
        "*", "3 AS partition", "9L AS offset", "now() AS timestamp"
    )
    received_df = from_kafka(kafka_df)
    assert received_df.dtypes == no_rows(spark, SCHEMAS["feed_messages"]).dtypes
    assert_rows(received_df.drop("appended_at"), [(3, 9, "É".encode(), b"{}")])


def test_folder_topic_publishes_idempotently_with_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for load_id in ("b-1", "a", "b-1"):
        topic.publish(
            to_envelopes(create_df(spark, "v string", [(load_id,)]), "v"), load_id
        )
    messages = topic.read(spark).orderBy("msg_offset").collect()
    assert [(m.msg_key, m.msg_value) for m in messages] == [
        (None, b"b-1"),
        (None, b"a"),
    ]


@pytest.mark.parametrize("column", ["id", "ts"])
def test_partitioned_jdbc_read_returns_all_rows(spark, column):
    schema = "id bigint, ts timestamp"
    rows = [(n, utc("2024-01-01") + timedelta(seconds=n * 7.5)) for n in range(-5, 50)]
    table = JdbcTable(
        create_embedded_database(spark), "t", split_column=column, connections=4
    )
    table.create(spark, schema)
    assert table.read(spark).isEmpty()
    table.append_once(create_df(spark, schema, [*rows, (None, None)]), "first")
    assert_rows(table.read(spark), [*rows, (None, None)])
    assert table.read(spark).selectExpr("spark_partition_id()").distinct().count() == 4


def test_jdbc_partitions_stay_balanced_with_filters_and_outliers(spark):
    def get_partition_sizes(df) -> list[int]:
        return [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]

    schema = "id bigint, ts timestamp"
    start = utc("2024-01-01")
    rows = [(n, start + timedelta(hours=n)) for n in range(959)] + [
        (959, utc("9999-12-31"))
    ]
    table = JdbcTable(
        create_embedded_database(spark), "t", split_column="ts", connections=4
    )
    table.create(spark, schema)
    table.append_once(create_df(spark, schema, rows), "first")
    assert get_partition_sizes(table.read(spark)) == pytest.approx([240] * 4, abs=2)
    day_filter = InRanges("ts", [(date(2024, 1, 9), date(2024, 1, 10))])
    assert get_partition_sizes(table.read(spark, day_filter)) == [6] * 4
    assert get_partition_sizes(table.read_after(spark, "id", 939).rows) == [5] * 4


@pytest.mark.parametrize("task_bytes", [3000, 2**27])
def test_csv_records_match_across_whole_file_split_and_delivery_reads(
    spark, tmp_path, task_bytes
):
    lines = ["\t", "  ", "", "2024-01-01,5,A\rB,c", "wide" + "," * 21_000, HEADER_LINE]
    lines += [f"{number},1,é,c" for number in range(900)]
    (tmp_path / "long.csv").write_bytes(
        "\r\n".join(["\ufeffany first line", *lines]).encode()
    )
    (tmp_path / "half.csv").write_text("\n".join(["", *lines[6:206]]), encoding="utf-8")
    (tmp_path / "short.csv").write_text(f"{HEADER_LINE}\nlast\n")
    numbered_rows = [
        (str(number), "1", "é", "c") for number in (*range(900), *range(200))
    ]
    single_field_rows = [(text, None, None, None) for text in ("\t", "wide", "last")]
    expected = [
        ("2024-01-01", "5", "A\rB", "c"),
        HEADER_LINE.split(","),
        *single_field_rows,
        *numbered_rows,
    ]
    with setting(spark, "spark.sql.files.maxPartitionBytes", task_bytes):
        with setting(spark, "spark.sql.files.openCostInBytes", 1):
            records_df = read_drop_folder(spark, str(tmp_path))
            assert_rows(records_df, expected)
            num_partitions = (
                records_df.select(F.spark_partition_id()).distinct().count()
            )
    assert (num_partitions > 3) == (task_bytes == 3000)
    assert_rows(
        parse_deliveries(read_deliveries(spark, str(tmp_path))).select(*FIELDS),
        expected,
    )


def test_jdbc_append_is_idempotent_after_crash_and_duplicate_staging(spark):
    table = JdbcTable(create_embedded_database(spark), "t")
    table.create(spark, "curr string")
    df = create_df(spark, "curr string, n int", [("DLR", 1), ("DLR", 2)])
    with stop_at(JdbcTable, "_transaction"):
        table.append_once(df, "it's monday", row_id=["n"])
    assert table.read(spark).isEmpty()
    for _ in range(2):
        table.append_once(df.union(df), "it's monday", row_id=["n"])
    assert_rows(table.read(spark), [("DLR",), ("DLR",)])


def test_databases_resolve_from_config_and_repr_hides_credentials(spark):
    prefix = f"{JDBC_DATABASES}.risk"
    # The URL and password are dummy test values.
    with setting(spark, f"{prefix}.url", "jdbc:x://h"), setting(
        spark, f"{prefix}.password", "pw1"
    ):
        table = open_sql_table(spark, "risk:main.readings")
    assert table == JdbcTable("jdbc:x://h", "main.readings", {"password": "pw1"})
    assert "pw1" not in repr(table)
    assert open_sql_table(spark, "readings") == CatalogTable("readings")
    with pytest.raises(ValueError, match="no url"):
        open_sql_table(spark, "risk:readings")


def test_merge_rewrites_only_affected_partitions_and_rejects_stale_writer(
    spark, tmp_path
):
    table = MergeTable(str(tmp_path), "k string, n int", part="k")
    table.merge(
        create_df(spark, table.schema, [("a", 1), (None, 2)]), lambda old, new: new
    )
    stale_snapshot = table.snapshot(spark)
    table.merge(
        create_df(spark, table.schema, [("a", 3)]), lambda old, new: old.union(new)
    )
    assert [path.rpartition("/")[2] for path in table.superseded(spark)] == ["part=a"]
    with pytest.raises(FileExistsError):
        stale_snapshot.replace([], create_df(spark, table.schema, [("a", 9)]))
    assert_rows(table.read(spark), [("a", 1), ("a", 3), (None, 2)])


def test_merge_is_idempotent_regardless_of_load_age(spark, tmp_path):
    table = MergeTable(str(tmp_path), "n int")
    stream_id = uuid.uuid4()
    committed_ids = [f"2024-{number}" for number in range(500)]
    filesystem.write_commit(spark, f"{tmp_path}/commits", 1, {"loads": committed_ids})
    for load_id in (
        f"{stream_id}-0",
        f"{stream_id}-700",
        f"{stream_id}-0",
        committed_ids[0],
        "2023-1",
    ):
        table.merge(
            create_df(spark, "n int", [(1,)]), lambda old, new: old.union(new), load_id
        )
    assert table.read(spark).count() == 3
    assert table.snapshot(spark).loads == [*committed_ids, f"{stream_id}-700", "2023-1"]


def test_read_latest_commit_returns_highest_version(spark, tmp_path):
    assert filesystem.read_latest_commit(spark, str(tmp_path)) == (0, {})
    for version in range(1, 10):
        filesystem.write_commit(spark, str(tmp_path), version, {"n": version})
        assert filesystem.read_latest_commit(spark, str(tmp_path)) == (
            version,
            {"n": version},
        )


def test_materialize_writes_to_shared_folder(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        workspace.shared_folder(spark).removeprefix("file:") in f for f in files
    )


def test_cleanup_removes_only_files_created_in_scope(spark):
    existing_df = workspace.materialize(spark.range(3))
    with workspace.tidy(spark):
        files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and not any(filesystem.exists(spark, file) for file in files)
    assert existing_df.count() == 3


def test_cleanup_removes_intermediates_and_keeps_result_until_outer_scope_exits(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(workspace.materialize(spark.range(3)))
        return intermediate_dfs[0].where("id > 0")

    with workspace.tidy(spark):
        result_df = workspace.materialize_with_cleanup(spark, build)
        assert not any(
            filesystem.exists(spark, file) for file in intermediate_dfs[0].inputFiles()
        )
        assert result_df.count() == 2
    assert not any(filesystem.exists(spark, file) for file in result_df.inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert workspace.shared_folder(configured_spark) == "hdfs:///work"
