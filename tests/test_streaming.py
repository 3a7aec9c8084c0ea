"""Test that streaming jobs produce the same tables regardless of batching, restarts and replays."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest

from barrelwise import filesystem
from barrelwise.equivalent_sql import load_equivalent_sql
from barrelwise.plans.feeds.decode import MESSAGE_ID_COLUMNS
from barrelwise.plans.prices.archive import run_compaction
from barrelwise.plans.volumes.records import VolumeMode, landed_schema
from barrelwise.plans.volumes.rollups import read_landed_totals
from barrelwise.session import FILES_PER_BATCH, setting
from barrelwise.sources.landed import LandedFolder
from barrelwise.sources.sql import (
    JdbcTable,
    create_embedded_database,
    scratch_sql_table,
)
from barrelwise.sources.tables import SCHEMAS, read_table, stream_parquet, stream_table
from barrelwise.sources.topics import FolderTopic
from barrelwise.sources.volume_csv import HEADER_LINE, parse_deliveries
from barrelwise.streaming import (
    alerts,
    landing,
    market,
    midrates,
    prices,
    routing,
    snapshots,
    tail,
)
from barrelwise.streaming.drop_folder import DropFolder
from barrelwise.streaming.queries import pages_to_market_table
from barrelwise.streaming.runner import CATCH_UP, await_queries
from barrelwise.streaming.volumes import (
    start_folder_totals_stream,
    start_weekly_totals_stream,
    weekly_totals_table,
)
from tests import page_model
from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support import add_file, create_df, group_by, load_rows, stop_at, utc


def remove_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in checkpoint.rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_batches_with_replay(tmp_path: Path, table: str, rows: list, run) -> None:
    """Process rows with `run` in two batches, replaying the first before the second."""
    add_file(tmp_path / "input", table, rows[: len(rows) // 2])
    run()
    remove_last_commit(tmp_path / "checkpoint")
    add_file(tmp_path / "input", table, rows[len(rows) // 2 :])
    run()


@pytest.fixture
def messages(awkward_dir) -> list:
    rows = load_rows(awkward_dir, "feed_messages")
    return Random(3).sample(rows, len(rows))


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(f"{tmp_path}/input")


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return f"{tmp_path}/checkpoint"


def expected_rejects(awkward_dir: str, passed_over: str) -> list[tuple]:
    statement = f"""
        SELECT partition_id, msg_offset, msg_value
        FROM ({load_equivalent_sql("feed_routing")}) JOIN feed_messages USING (partition_id, msg_offset)
        WHERE route = 'rejects' AND shape <> '{passed_over}'
    """
    return collect_rows(run_sql(statement, awkward_dir))


@pytest.mark.parametrize(
    ("name", "job", "read"),
    [
        ("feed_routing", routing.route_feeds, routing.read_routes),
        (
            "stream_snapshot_dedupe",
            snapshots.keep_unique_quotes,
            snapshots.read_unique_quotes,
        ),
        ("stream_price_bars", prices.keep_bars, prices.read_bars),
        ("stream_feed_sessions", prices.keep_sessions, prices.read_sessions),
        ("stream_latest_rates", prices.keep_latest_rates, prices.read_latest_rates),
        ("stream_local_price", prices.keep_local_prices, prices.read_local_prices),
    ],
)
def test_topic_jobs_match_sql_after_replay(
    spark, awkward_dir, tmp_path, messages, topic, output, checkpoint, name, job, read
):
    def run():
        await_queries(job(spark, topic, output, checkpoint, CATCH_UP))

    run_batches_with_replay(tmp_path, "feed_messages", messages, run)
    assert_matches_sql(read(spark, output), load_equivalent_sql(name), awkward_dir)


def test_deduplication_keeps_earliest_quote_when_it_arrives_late(
    spark, tmp_path, output, checkpoint
):
    for offset, day in [(2, "2024-01-03"), (1, "2024-01-02")]:
        quote = json.dumps(
            {"Mata Uang": "DLR", "Tanggal": "2024-01-01", "Middle Rate": offset}
        )
        add_file(
            tmp_path / "input",
            "feed_messages",
            [(0, offset, utc(day), None, quote.encode())],
        )
    rate_limited_topic = FolderTopic(f"{tmp_path}/input", files_per_batch=1)
    await_queries(
        snapshots.keep_unique_quotes(
            spark, rate_limited_topic, output, checkpoint, CATCH_UP
        )
    )
    assert_rows(
        snapshots.read_unique_quotes(spark, output).select("mid_rate"), [(1.0,)]
    )


def test_replay_skips_expired_segment(spark, tmp_path, topic, output, checkpoint):
    def run():
        await_queries(
            landing.land_ticks(
                spark, topic, sink, f"{tmp_path}/bad", checkpoint, CATCH_UP
            )
        )

    sink = LandedFolder(output)
    for price in (1, 2):
        tick = json.dumps({"timestamp": "2024-01-01", "price": price}).encode()
        add_file(
            tmp_path / "input",
            "feed_messages",
            [(0, price, utc("2024-01-01"), None, tick)],
        )
    with stop_at(LandedFolder, "append"):
        run()
    (tmp_path / "input/0.parquet").unlink()
    run()
    assert_rows(sink.read(spark, SCHEMAS["price_ticks"]).select("price"), [(2.0,)])


def test_batch_limit_defers_files_without_data_loss(
    spark, scattered_dir, output, checkpoint
):
    source = FolderTopic(f"{scattered_dir}/feed_messages.parquet")
    with setting(spark, FILES_PER_BATCH, 2):
        await_queries(routing.route_feeds(spark, source, output, checkpoint, CATCH_UP))
    assert len(list(Path(output, "ticks").glob("load=*"))) == 2
    routes_df = routing.read_routes(spark, output)
    assert_matches_sql(routes_df, load_equivalent_sql("feed_routing"), scattered_dir)


@pytest.mark.parametrize("kind", ["jdbc", "catalog"])
def test_quotes_are_loaded_exactly_once(
    spark, awkward_dir, tmp_path, messages, topic, checkpoint, kind
):
    rejects_path = f"{tmp_path}/rejects"
    jdbc_table = JdbcTable(create_embedded_database(spark), "midrate")
    target = jdbc_table if kind == "jdbc" else scratch_sql_table(spark, "midrate")

    def run():
        await_queries(
            midrates.load_midrates(
                spark, topic, target, rejects_path, checkpoint, CATCH_UP
            )
        )

    run_batches_with_replay(tmp_path, "feed_messages", messages, run)
    loaded_df = target.read(spark).withColumnRenamed("timestamp", "ts")
    assert_matches_sql(loaded_df, load_equivalent_sql("midrate_load"), awkward_dir)
    rejects_df = spark.read.parquet(rejects_path).select(
        *MESSAGE_ID_COLUMNS, "msg_value"
    )
    assert_rows(rejects_df, expected_rejects(awkward_dir, passed_over="tick"))


def test_long_currency_is_loaded_or_rejected_without_failing_stream(
    spark, tmp_path, topic, checkpoint
):
    quotes = [
        {"Mata Uang": "x" * n, "Tanggal": "2024-01-01", "Middle Rate": 1}
        for n in (2000, 40_000)
    ]
    rows = [
        (0, n, utc("2024-01-01"), None, json.dumps(q).encode())
        for n, q in enumerate(quotes)
    ]
    add_file(tmp_path / "input", "feed_messages", rows)
    target = JdbcTable(create_embedded_database(spark), "midrate")
    rejects_path = f"{tmp_path}/rejects"
    await_queries(
        midrates.load_midrates(spark, topic, target, rejects_path, checkpoint, CATCH_UP)
    )
    assert_rows(target.read(spark).selectExpr("length(curr)"), [(2000,)])
    assert_rows(
        spark.read.parquet(rejects_path).select("msg_offset", "reason"),
        [(1, "long_currency")],
    )


def expected_market_rows(data_dir: str) -> list[tuple]:
    observations = [
        ("fx", q.currency, None, q.fetched_at, q.mid_rate)
        for q in page_model.quotes(data_dir)
    ]
    observations += [
        ("tick", o.symbol, None, o.fetched_at, o.price)
        for o in page_model.offers(data_dir)
    ]
    observations += [
        ("policy", None, *decision) for decision in page_model.decision_rows(data_dir)
    ]
    normalized = [
        (k, n, day or ts.date(), ts.replace(microsecond=0), x)
        for k, n, day, ts, x in observations
    ]
    daily_groups = group_by(
        (row for row in normalized if row[4] is not None), lambda row: row[:3]
    )
    return [
        (*key, len(rows), *max(row[3:] for row in rows)[::-1])
        for key, rows in daily_groups.items()
    ]


def test_pages_are_loaded_into_market_table(spark, data_dir):
    assert_rows(pages_to_market_table(spark, data_dir), expected_market_rows(data_dir))


def test_market_stages_run_and_replay_independently(
    spark, awkward_dir, tmp_path, topic, output, checkpoint
):
    def run(*page_types: str, table: str | None = None) -> None:
        page_streams = {
            t: stream_table(spark, awkward_dir, market.PAGE_TABLES[t])
            for t in page_types
        }
        market.run_market_pipeline(
            spark, page_streams, topic, table, f"{tmp_path}/bad", checkpoint, CATCH_UP
        )

    run("policy", table=output)
    remove_last_commit(tmp_path / "checkpoint")
    run("fx", "policy", "tick")
    run(table=output)
    assert_rows(
        market.market_table(output).read(spark), expected_market_rows(awkward_dir)
    )
    for source in ("messages", *market.PAGE_TABLES.values()):
        reasons = {
            row.reason
            for row in spark.read.parquet(f"{tmp_path}/bad/{source}").collect()
        }
        assert reasons and None not in reasons


def test_currency_pipeline_stages_replay_idempotently(
    spark, awkward_dir, tmp_path, output, checkpoint
):
    target = scratch_sql_table(spark, "midrate")
    quotes_topic = FolderTopic(f"{tmp_path}/topic")

    def run():
        pages_df = stream_parquet(spark, f"{tmp_path}/input", "fx_pages")
        midrates.run_currency_path(
            pages_df, quotes_topic, target, output, checkpoint, CATCH_UP
        )

    run_batches_with_replay(
        tmp_path, "fx_pages", load_rows(awkward_dir, "fx_pages"), run
    )
    quotes = list(page_model.quotes(awkward_dir))
    expected = [
        (q.fetched_at.replace(microsecond=0), q.mid_rate, q.currency) for q in quotes
    ]
    assert_rows(target.read(spark), expected)
    null_key_df = quotes_topic.read(spark).where("msg_key IS NULL")
    assert null_key_df.select(*MESSAGE_ID_COLUMNS).distinct().count() == len(quotes)


def test_currency_pipeline_stages_run_concurrently_until_stopped(
    spark, awkward_dir, topic, output, checkpoint
):
    target = scratch_sql_table(spark, "live")
    pages_df = stream_table(spark, awkward_dir, "fx_pages")
    with ThreadPoolExecutor(1) as pool:
        args = pages_df, topic, target, output, checkpoint, "1 second"
        future = pool.submit(midrates.run_currency_path, *args)
        try:
            while len(spark.streams.active) < 2 and not future.done():
                time.sleep(0.1)
            for query in spark.streams.active * 2:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert target.read(spark).count() == len(list(page_model.quotes(awkward_dir)))


def test_weekly_totals_recover_after_restart(
    spark, awkward_dir, tmp_path, output, checkpoint
):
    def run():
        records_df = parse_deliveries(
            stream_parquet(spark, f"{tmp_path}/input", "volume_files")
        )
        await_queries(
            start_weekly_totals_stream(records_df, output, checkpoint, CATCH_UP)
        )

    run_batches_with_replay(
        tmp_path, "volume_files", load_rows(awkward_dir, "volume_files"), run
    )
    totals_df = weekly_totals_table(output).read(spark)
    assert_matches_sql(
        totals_df, load_equivalent_sql("stream_weekly_volumes"), awkward_dir
    )


def test_alerts_recover_from_crashes_before_and_after_commit(
    spark, awkward_dir, tmp_path, output, checkpoint
):
    def run():
        readings_df = stream_parquet(spark, f"{tmp_path}/input", "kri_readings")
        rules_df = read_table(spark, awkward_dir, "kri_rules")
        await_queries(
            alerts.start_alert_stream(
                readings_df, rules_df, output, checkpoint, CATCH_UP
            )
        )

    rows = load_rows(awkward_dir, "kri_readings")
    run_batches_with_replay(tmp_path, "kri_readings", rows[:620], run)
    add_file(tmp_path / "input", "kri_readings", rows[620:])
    with stop_at(filesystem, "write_commit"):
        run()
    run()
    events_df = alerts.alert_table(output).read(spark)
    assert_matches_sql(
        events_df, load_equivalent_sql("stream_breach_transitions"), awkward_dir
    )


def test_alert_stream_fails_on_out_of_order_readings(
    spark, tmp_path, output, checkpoint
):
    rules_df = create_df(spark, "kri_rules", [("k", 1.0, None, None)])
    for reading_id in (2, 1):
        row = (reading_id, "k", utc("2024-01-01"), 1.5 * reading_id - 1, None)
        add_file(tmp_path / "input", "kri_readings", [row])
        os.utime(
            tmp_path / f"input/{2 - reading_id}.parquet", (0, time.time() - reading_id)
        )
    readings_df = stream_parquet(
        spark, f"{tmp_path}/input", "kri_readings", files_per_batch=1
    )
    with pytest.raises(Exception, match="out of order"):
        await_queries(
            alerts.start_alert_stream(
                readings_df, rules_df, output, checkpoint, CATCH_UP
            )
        )
    assert_rows(alerts.alert_table(output).read(spark).select("reading_id"), [(2,)])


def test_consumer_keeps_original_start_position_on_restart(
    spark, tmp_path, topic, output, checkpoint
):
    def publish_messages(*entries):
        rows = [
            (partition, offset, utc(day), None, b"x")
            for partition, offset, day in entries
        ]
        add_file(tmp_path / "input", "feed_messages", rows)

    publish_messages((0, 1, "2024-01-02"), (0, 2, "2023-12-31"), (0, 7, "2024-01-01"))
    await_queries(
        tail.follow_topic(spark, topic, output, checkpoint, CATCH_UP, utc("2024-01-01"))
    )
    publish_messages((0, 8, "2023-12-30"), (1, 0, "2024-01-05"))
    await_queries(
        tail.follow_topic(spark, topic, output, checkpoint, CATCH_UP, utc("2024-02-01"))
    )
    assert_rows(
        tail.read_received(spark, output).select(*MESSAGE_ID_COLUMNS),
        [(0, 7), (0, 8), (1, 0)],
    )


def drop(tmp_path: Path, filename: str, *lines: str) -> str:
    folder = tmp_path / "drop"
    folder.mkdir(exist_ok=True)
    (folder / filename).write_text(
        "\r\n".join([HEADER_LINE, *lines]), encoding="utf-8-sig"
    )
    return str(folder)


def test_volume_files_are_ingested_once_and_partitioned_by_event_date(
    spark, tmp_path, output, checkpoint
):
    sink = LandedFolder(output)
    folder = drop(
        tmp_path, "a.csv", *['2024-01-01,12.75,"A, ""B""",c'] * 201, "", "junk"
    )
    await_queries(landing.land_volumes(spark, folder, sink, checkpoint, CATCH_UP))
    remove_last_commit(tmp_path / "checkpoint")
    drop(tmp_path, "late.csv", "2023-12-31 23:59:59,5,,c,extra")
    a_month_ago = time.time() - 30 * 86400
    os.utime(f"{folder}/late.csv", (a_month_ago, a_month_ago))
    for _ in range(2):
        await_queries(landing.land_volumes(spark, folder, sink, checkpoint, CATCH_UP))

    on_time_rows = [
        (datetime(2024, 1, 1), Decimal("12.75000"), 'A, "B"', 2024, 1, 1)
    ] * 201
    late_row = (
        datetime(2023, 12, 31, 23, 59, 59),
        Decimal("5.00000"),
        None,
        2023,
        12,
        31,
    )
    assert_rows(
        sink.read(spark, landed_schema()), [*on_time_rows, late_row, (None,) * 6]
    )
    files = Path(output, "year=2024/month=1/day=1").glob("*.json")
    assert sorted(len(file.read_text().splitlines()) for file in files) == [1, 200]


def test_strict_ingestion_keeps_headers_and_omits_nulls(
    spark, tmp_path, output, checkpoint
):
    folder = drop(tmp_path, "a.csv", "2024-01-01,12.0,A,c", "2024-01-01,12,B,c")
    sink = LandedFolder(output)
    options = {"mode": VolumeMode.STRICT, "header": False}
    await_queries(
        landing.land_volumes(spark, folder, sink, checkpoint, CATCH_UP, **options)
    )
    lines = "".join(
        file.read_text() for file in Path(output).rglob("*.json")
    ).splitlines()
    midnight = "2024-01-01T00:00:00.000000Z"
    assert sorted(map(json.loads, lines), key=len) == [
        {"province": "Province"},
        {"ts": midnight, "province": "A"},
        {"ts": midnight, "volume": 12, "province": "B"},
    ]


def test_redelivered_file_is_ingested_once_per_delivery(
    spark, tmp_path, output, checkpoint
):
    def run():
        await_queries(
            landing.land_volumes(
                spark, folder, sink, checkpoint, CATCH_UP, files_per_batch=1
            )
        )

    sink = LandedFolder(output)
    filename = "a [1] 50%.csv"
    folder = drop(tmp_path, filename, "2024-01-01,1,A,c")
    run()
    drop(tmp_path, filename, "2024-01-01,2,A,c", "2024-01-02,3,A,c")
    drop(tmp_path, "b.csv", "2024-01-01,4,A,c")
    # The fourth rename is a batch's second date partition, so the batch is left half written.
    with stop_at(filesystem, "rename", call=4):
        run()
    run()
    assert_rows(
        sink.read(spark, landed_schema()).select("volume"), [(1,), (2,), (3,), (4,)]
    )


def test_driver_collects_at_most_one_batch_of_deliveries(spark, tmp_path, checkpoint):
    def collect_spy(df):
        row_counts.append(len(collected := original_collect(df)))
        return collected

    def process_batch(batch_df, load_id):
        volumes_by_load[load_id] = sorted(
            row.volume for row in original_collect(batch_df)
        )

    for number in range(5):
        folder = drop(tmp_path, f"{number}.csv", f"2024-01-01,{number},A,c")
        os.utime(f"{folder}/{number}.csv", (1000, 1000))
    df_class = type(spark.range(0))
    row_counts = []
    volumes_by_load = {}
    original_collect = df_class.collect
    with patch.object(df_class, "collect", collect_spy):
        await_queries(
            DropFolder(folder, files_per_batch=2).watch(
                spark, process_batch, checkpoint, CATCH_UP
            )
        )
    assert list(volumes_by_load.values()) == [["0", "1"], ["2", "3"], ["4"]]
    assert max(row_counts) == 2


def test_resumes_from_checkpoint_with_inline_file_list(
    spark, tmp_path, output, checkpoint
):
    for number in (1, 2, 3):
        folder = drop(tmp_path, f"{number}.csv", f"2024-01-01,{number},A,c")
        os.utime(f"{folder}/{number}.csv", (1000, 1000))
    for number in (1, 2):
        commit = {"files": [(f"file:{folder}/{number}.csv", 1_000_000)]}
        filesystem.write_commit(spark, f"{checkpoint}/deliveries", number, commit)
    sink = LandedFolder(output)
    await_queries(landing.land_volumes(spark, folder, sink, checkpoint, CATCH_UP))
    assert_rows(sink.read(spark, landed_schema()).select("volume"), [(2,), (3,)])


def test_weekly_totals_count_redelivered_file_once_per_delivery(
    spark, tmp_path, output, checkpoint
):
    for volume in (1, 2, None):
        if volume:
            folder = drop(tmp_path, "a.csv", f"2024-01-01,{volume},A,c")
        await_queries(
            start_folder_totals_stream(
                spark, DropFolder(folder), output, checkpoint, CATCH_UP
            )
        )
    totals_df = weekly_totals_table(output).read(spark)
    assert_rows(totals_df.select("reports", "total_volume"), [(2, 3)] * 7)


def test_legacy_archives_support_appends_reporting_and_compaction(
    spark, tmp_path, topic, checkpoint
):
    legacy_lines = {
        "volumes": '{"timestamp":"2024-01-01T00:00:00.000Z","Volume":7,"Province":"A"}\n',
        "ticks": '{"timestamp_value":"2024-01-01T05:00:00.000Z","price":"61.5"}\n',
    }
    for name, line in legacy_lines.items():
        (tmp_path / name / "_spark_metadata").mkdir(parents=True)
        (tmp_path / name / "year=2024/month=1/day=1").mkdir(parents=True)
        (tmp_path / name / "year=2024/month=1/day=1/old.json").write_text(line)
    tick = json.dumps({"timestamp": "2024-01-01 05:00:00", "price": 61.5}).encode()
    add_file(
        tmp_path / "input", "feed_messages", [(0, 1, utc("2024-01-02"), b"CRUDE", tick)]
    )
    folder = drop(tmp_path, "a.csv", "2024-01-01,5,A,c", "2024-01-01,1.5,A,c")
    volumes_sink, ticks_sink = (
        LandedFolder(f"{tmp_path}/{name}") for name in legacy_lines
    )
    await_queries(
        landing.land_volumes(spark, folder, volumes_sink, f"{checkpoint}/v", CATCH_UP),
        landing.land_ticks(
            spark, topic, ticks_sink, f"{tmp_path}/bad", f"{checkpoint}/t", CATCH_UP
        ),
    )

    day = date(2024, 1, 1)
    assert_rows(read_landed_totals(spark, volumes_sink, day, day), [(day, "A", 3, 12)])
    compacted_df = run_compaction(spark, ticks_sink, f"{tmp_path}/compacted")
    assert_rows(compacted_df, [(None, datetime(2024, 1, 1, 5), 61.5, 2, 2024, 1, 1)])
    (new_file,) = (tmp_path / "ticks").glob("year=*/*/*/part-*.json")
    assert json.loads(new_file.read_text()) == {
        "timestamp_value": "2024-01-01T05:00:00.000000Z",
        "price": "61.5",
    }
    assert new_file.with_name("old.json").read_text() == legacy_lines["ticks"]


def test_ingestion_jobs_default_to_30_minute_trigger(
    spark, tmp_path, topic, output, checkpoint
):
    folder = drop(tmp_path, "a.csv", "2024-01-01,1,A,c")
    sink = LandedFolder(output)
    ticks_query = landing.land_ticks(
        spark, topic, sink, f"{tmp_path}/bad", f"{checkpoint}/ticks"
    )
    volumes_query = landing.land_volumes(spark, folder, sink, f"{checkpoint}/volumes")
    try:
        while volumes_query.isActive and not volumes_query.lastProgress:
            time.sleep(0.1)
        assert not volumes_query.awaitTermination(1)
        assert sink.read(spark, landed_schema()).count() == 1
        for query in (ticks_query, volumes_query):
            assert query._jsq.streamingQuery().trigger().intervalMs() == 30 * 60 * 1000
    finally:
        ticks_query.stop()
        volumes_query.stop()
