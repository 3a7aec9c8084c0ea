"""Batch table maintenance jobs: out-of-order batches, failure recovery and idempotency."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from barrelwise import filesystem
from barrelwise.equivalent_sql import load_equivalent_sql
from barrelwise.plans.currencies.upsert import KeyedMidrates
from barrelwise.plans.indicators.export import ReadingsExport
from barrelwise.plans.policy.history import PolicyHistory
from barrelwise.plans.policy.queries import policy_rate_periods
from barrelwise.plans.prices import archive
from barrelwise.plans.volumes import quality
from barrelwise.plans.volumes.maintenance import CurrentVolumes, DailyTotals
from barrelwise.plans.volumes.records import landed_schema
from barrelwise.plans.volumes.rollups import read_landed_totals
from barrelwise.sources import stored
from barrelwise.sources.landed import LandedFolder
from barrelwise.sources.sql import JdbcTable, create_embedded_database
from barrelwise.sources.tables import read_table, read_tables
from barrelwise.sources.volume_csv import HEADER_LINE, parse_deliveries
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support import create_df, stop_at, utc, write_tables


def split_overlapping_batches(df, column: str) -> list:
    """Split a DataFrame into two batches that share some rows."""
    return [
        df.where(f"{column} % 2 = 1"),
        df.where(f"{column} % 2 = 0 OR {column} % 3 = 0"),
    ]


def test_delivery_merge_is_order_independent(spark, awkward_dir, tmp_path):
    current = CurrentVolumes(str(tmp_path))
    first, second = split_overlapping_batches(
        read_table(spark, awkward_dir, "volume_files"), "file_id"
    )
    current.merge(first)
    with stop_at(filesystem, "write_commit"):
        current.merge(second)
    current.merge(second)
    current.merge(first)
    assert current.table.snapshot(spark).version == 2
    assert_matches_sql(
        current.read(spark), load_equivalent_sql("volume_redelivery_merge"), awkward_dir
    )


def test_empty_redelivery_permanently_deletes_rows(spark, tmp_path):
    current = CurrentVolumes(str(tmp_path))
    original = (1, "a.csv", utc("2024-01-01"), f"{HEADER_LINE}\n2024-01-01,1,P,C")
    for delivery, row_count in [
        (original, 1),
        ((2, "a.csv", utc("2024-01-02"), ""), 0),
        (original, 0),
    ]:
        current.merge(create_df(spark, "volume_files", [delivery]))
        assert current.read(spark).count() == row_count


def test_daily_totals_count_each_file_once_and_skip_unaffected_partitions(
    spark, awkward_dir, tmp_path
):
    totals = DailyTotals(str(tmp_path))
    totals.initialize(read_table(spark, awkward_dir, "volume_rows"))
    unaffected_partition = totals.totals.snapshot(spark).folders["2023-11-25"]
    first, second = split_overlapping_batches(
        read_table(spark, awkward_dir, "volume_files"), "file_id"
    )
    with stop_at(filesystem, "write_commit", call=2):
        totals.refresh(first)
    totals.refresh(second)
    totals.refresh(first)
    assert_matches_sql(
        totals.read(spark), load_equivalent_sql("volume_daily_refresh"), awkward_dir
    )
    assert totals.totals.snapshot(spark).folders["2023-11-25"] == unaffected_partition

    version = totals.totals.snapshot(spark).version
    totals.refresh(first.union(second))
    assert totals.totals.snapshot(spark).version == version


def test_quote_upsert_is_order_independent(spark, awkward_dir, tmp_path):
    midrates = KeyedMidrates(str(tmp_path))
    rates, messages = read_tables(spark, awkward_dir, "midrates", "feed_messages")
    for batch in split_overlapping_batches(messages, "msg_offset"):
        midrates.initialize(rates)
        midrates.upsert(batch)
    assert_matches_sql(
        midrates.read(spark), load_equivalent_sql("midrate_upsert"), awkward_dir
    )


def test_invalid_rates_are_quarantined(spark, tmp_path):
    rows = [(utc("2024-01-01"), 1.0, "DLR"), (utc("2024-01-02"), math.nan, "DLR")]
    midrates = KeyedMidrates(f"{tmp_path}/keyed")
    midrates.initialize(
        read_table(spark, write_tables(tmp_path, midrates=rows), "midrates")
    )
    assert_rows(midrates.set_aside.read(spark), rows[1:])


def test_policy_crawl_load_is_order_independent(spark, awkward_dir, tmp_path):
    history = PolicyHistory(str(tmp_path))
    for crawl in split_overlapping_batches(
        read_table(spark, awkward_dir, "policy_pages"), "page_id"
    ):
        history.load_crawl(crawl)
    assert_rows(
        history.read(spark), collect_rows(policy_rate_periods(spark, awkward_dir))
    )


def test_validation_accounts_for_every_record_even_when_run_twice(
    spark, awkward_dir, tmp_path
):
    deliveries = read_table(spark, awkward_dir, "volume_files")
    folder = str(tmp_path)
    for _ in range(2):
        quality.run_quarantine(deliveries, folder, "monday")
    tables = quality.accepted_table(folder), quality.quarantine_table(folder)
    record_keys = [
        row[:2] for table in tables for row in collect_rows(table.read(spark))
    ]
    assert_rows(parse_deliveries(deliveries).select("file_id", "line_no"), record_keys)


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    ticks, pages = read_tables(spark, awkward_dir, "price_ticks", "quote_pages")
    folder = f"{tmp_path}/archive"
    ticks.write.parquet(folder)
    inserted = archive.backfill(folder, pages).select(ticks.columns)
    assert archive.backfill(folder, pages).isEmpty() and not inserted.isEmpty()
    assert_rows(spark.read.parquet(folder), collect_rows(ticks.union(inserted)))


@pytest.fixture
def landed_ticks(spark, tmp_path) -> LandedFolder:
    ts = utc("2024-01-01 10:00:00.123456")
    ticks = [("A", ts, 0.1 + 0.2)] * 5 + [
        ("", ts, math.nan),
        (None, None, -math.inf),
    ] * 2
    landed = LandedFolder(f"{tmp_path}/landed", records_per_file=2)
    landed.append(create_df(spark, "price_ticks", [*ticks, (None, None, None)]))
    return landed


def test_compaction_deduplicates_and_preserves_values(spark, tmp_path, landed_ticks):
    ts = datetime(2024, 1, 1, 10, 0, 0, 123456)
    null_partition = (None, None, None)
    with stop_at(filesystem, "write_commit"):
        archive.run_compaction(spark, landed_ticks, f"{tmp_path}/compact")
    compacted = archive.run_compaction(spark, landed_ticks, f"{tmp_path}/compact")
    expected = [
        ("A", ts, 0.1 + 0.2, 5, 2024, 1, 1),
        ("", ts, math.nan, 2, 2024, 1, 1),
        (None, None, -math.inf, 2, *null_partition),
        (None, None, None, 1, *null_partition),
    ]
    assert_rows(compacted, expected)
    assert len(compacted.inputFiles()) == 2


def test_lossy_compaction_is_not_committed(spark, tmp_path, landed_ticks, monkeypatch):
    folder = f"{tmp_path}/compact"
    before = collect_rows(archive.run_compaction(spark, landed_ticks, folder))
    monkeypatch.setattr(stored, "cluster_for_writing", lambda df, *_: df.limit(1))
    with pytest.raises(archive.CompactionError):
        archive.run_compaction(spark, landed_ticks, folder)
    assert_rows(archive.compacted_table(folder).read(spark), before)


def test_date_range_report_prunes_partitions(spark, tmp_path):
    days = ["2023-01-01", "2023-12-30", "2023-12-31", "2024-01-01", "2024-12-31"]
    landed = LandedFolder(f"{tmp_path}/landed")
    rows = [(day and utc(day), Decimal(2), "P") for day in [*days, None]]
    landed.append(create_df(spark, landed_schema(), rows))
    for file in Path(landed.path).rglob("*.json"):
        if not any(day in file.read_text() for day in days[2:4]):
            # Corrupted on purpose: reading this file would fail the job.
            file.write_text("not JSON")
    start_date = date(2023, 12, 31)
    end_date = date(2024, 1, 1)
    expected = [(day, "P", 1, Decimal("2.00000")) for day in (start_date, end_date)]
    assert_rows(read_landed_totals(spark, landed, start_date, end_date), expected)


def test_incremental_export_writes_each_reading_exactly_once(spark, tmp_path):
    source = JdbcTable(create_embedded_database(spark), "readings")
    export = ReadingsExport(str(tmp_path))
    days = ["2024-01-02", None, "2024-01-02", "2024-01-03", "2020-01-01", "2024-01-03"]
    rows = [(7 * n, "k", day and utc(day), 1.0, " é ") for n, day in enumerate(days)]

    def insert(new_rows):
        readings = create_df(spark, "kri_readings", new_rows)
        readings_ntz = readings.withColumn("ts", readings["ts"].cast("timestamp_ntz"))
        readings_ntz.write.jdbc(source.url, source.name, mode="append")

    insert([])
    export.run(spark, source)
    assert export.read(spark).isEmpty()
    insert(rows[:2])
    export.run(spark, source)
    insert(rows[2:4])
    with stop_at(filesystem, "write_commit"):
        export.run(spark, source)
    assert export.read(spark).count() == 2
    insert(rows[4:])
    for _ in range(2):
        export.run(spark, source)
    assert_rows(export.read(spark), [(*row, row[2] and row[2].date()) for row in rows])
