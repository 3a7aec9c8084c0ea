"""End-to-end tests that run jobs through the CLI and check their output."""

from __future__ import annotations

import json
import re
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from barrelwise import cli
from barrelwise.catalog import get_all_queries
from barrelwise.plans.currencies.upsert import KeyedMidrates
from barrelwise.plans.indicators.daily_summary import (
    read_latest_summaries,
    run_daily_summary,
)
from barrelwise.plans.indicators.digests import run_watchlist_digest
from barrelwise.plans.indicators.export import ReadingsExport
from barrelwise.plans.indicators.queries import DIGEST_TEMPLATE
from barrelwise.plans.indicators.steps import outbox_contents, rendered_digest
from barrelwise.plans.indicators.templates import run_templated_digests
from barrelwise.plans.policy.history import PolicyHistory
from barrelwise.plans.volumes.maintenance import CurrentVolumes, DailyTotals
from barrelwise.session import FILES_PER_BATCH, JDBC_DATABASES, setting
from barrelwise.sources.outbox import Outbox
from barrelwise.sources.sql import (
    JdbcTable,
    create_embedded_database,
    open_sql_table,
    scratch_sql_table,
)
from barrelwise.sources.tables import SCHEMAS, read_table, table_path
from barrelwise.sources.topics import FolderTopic
from barrelwise.sources.volume_csv import HEADER_LINE
from barrelwise.streaming import alerts, market, prices, routing, snapshots, tail
from tests.compare import assert_rows, collect_rows
from tests.support import create_df, utc, write_tables


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


@pytest.fixture
def drop_folder(tmp_path) -> Path:
    directory = tmp_path / "drop"
    directory.mkdir()
    lines = [
        HEADER_LINE,
        "2024-01-01,12.75,P,Alda",
        '2024-01-02,30,P,"Bo, Pier "',
        "x,n/a,Q,Cy",
    ]
    (directory / "a.csv").write_text("\n".join(lines), encoding="utf-8-sig")
    return directory


def pages(tmp_path: Path, table: str, *documents: str | None) -> str:
    symbol = ("CRUDE",) if table == "quote_pages" else ()
    rows = [
        (n, *symbol, "url", utc("2024-03-09 07:45:10.900"), x)
        for n, x in enumerate(documents)
    ]
    return table_path(write_tables(tmp_path, **{table: rows}), table)


def box(*rows: str) -> str:
    cells = ("".join(f"<td>{cell}</td>" for cell in row.split("|")) for row in rows)
    return f"<div id='a.b'><table><tbody><tr>{'</tr><tr>'.join(cells)}</tr></tbody></table></div>"


def test_volume_report(run, drop_folder, tmp_path, caplog, capsys):
    for _ in range(2):
        run("volume-report", drop_folder, tmp_path / "report")
    (report_file,) = (tmp_path / "report").rglob("*.csv")
    assert report_file.read_text() == 'city,max_volume\nAlda,12\n"Bo, Pier ",30\nCy,\n'
    assert (
        "3 rows, 4 columns (ts string, volume string, province string," in caplog.text
    )
    assert re.findall(r"volume (\w+) at", caplog.text)[:3] == ["None", "12", "30"]
    assert re.search(r"total +\|NULL +\|42", capsys.readouterr().out)


def test_volume_files_are_landed_validated_and_merged(
    spark, run, drop_folder, tmp_path
):
    run(
        "land-volumes",
        drop_folder,
        tmp_path / "landed",
        tmp_path / "c1",
        "--trigger",
        "catch-up",
    )
    run(
        "volume-range",
        tmp_path / "landed",
        "2024-01-01",
        "2024-01-01",
        tmp_path / "range",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/range"), [(date(2024, 1, 1), "P", 1, 12.75)]
    )
    run("validate-volumes", drop_folder, tmp_path / "valid", "monday")
    quarantined = spark.read.parquet(f"{tmp_path}/valid/quarantine")
    assert_rows(quarantined.select("reason"), [("bad_time",)])
    run("merge-deliveries", drop_folder, tmp_path / "current")
    assert CurrentVolumes(f"{tmp_path}/current").read(spark).count() == 3
    run("refresh-totals", drop_folder, tmp_path / "totals")
    assert DailyTotals(f"{tmp_path}/totals").read(spark).count() == 2


def test_publishes_valid_quotes_and_writes_rejects_with_reasons(spark, run, tmp_path):
    header = "Mata Uang|Nilai|Kurs Jual|Kurs Beli"
    table = box(header, "DLR |1|9.500,50|9.400,00", "A|1", " |1|1|1", "B|1|-|1")
    pages_path = pages(tmp_path, "fx_pages", table, None, table.replace("a.b", "axb"))
    run(
        "publish-quotes",
        pages_path,
        tmp_path / "topic",
        tmp_path / "bad",
        "x",
        "--container-id=a.b",
    )
    (message,) = FolderTopic(f"{tmp_path}/topic").read(spark).collect()
    assert message.msg_key is None
    assert json.loads(message.msg_value) == {
        "Mata Uang": "DLR",
        "Nilai": "1",
        "Kurs Jual": 9500.5,
        "Kurs Beli": 9400,
        "Middle Rate": 9450.25,
        "Tanggal": "2024-03-09 07:45:10",
    }
    rejects = spark.read.parquet(f"{tmp_path}/bad").select(
        "page_id", "row_no", "reason"
    )
    bad_rows = [(0, 3, "short_row"), (0, 4, "no_currency"), (0, 5, "bad_amount")]
    assert_rows(rejects, [*bad_rows, (1, None, "blank_page"), (2, None, "no_table")])


def test_every_quote_page_is_published_or_rejected(spark, run, tmp_path):
    span = "<span class='p'>{}</span>".format
    pages_path = pages(
        tmp_path, "quote_pages", span("71.25"), span("n/a") + span(1), "<p>", ""
    )
    run(
        "publish-ticks",
        pages_path,
        tmp_path / "topic",
        tmp_path / "bad",
        "x",
        "--span-class",
        "p",
    )
    published = (
        FolderTopic(f"{tmp_path}/topic").read(spark).select("msg_key", "msg_value")
    )
    assert_rows(
        published, [(b"CRUDE", b'{"timestamp":"2024-03-09 07:45:10","price":"71.25"}')]
    )
    rejects = spark.read.parquet(f"{tmp_path}/bad").select("page_id", "reason")
    assert_rows(rejects, [(1, "bad_price"), (2, "no_price_span"), (3, "blank_page")])


def test_policy_export_includes_page_id_and_row_number(run, tmp_path, caplog):
    pages_path = pages(tmp_path, "policy_pages", box("\n1\n|7 Maret 2023"), "<p>")
    run(
        "export-policy-rates",
        pages_path,
        tmp_path / "out",
        "x",
        "--container-id",
        "a.b",
    )
    output_json = "".join(
        file.read_text() for file in (tmp_path / "out/records").rglob("*.json")
    )
    expected = {
        "page_id": 0,
        "row_no": 1,
        "Tanggal": "7 Maret 2023",
        "Middle Rate": None,
    }
    assert json.loads(output_json) == expected
    assert "1 pages have no history rows" in caplog.text


@pytest.fixture
def risk_views(spark):
    """Register risk temp views with 12 entries: entry 11 has no city, even IDs are in breach."""
    cities = {11: None, 12: "<A & B>"}
    entries = [
        (
            n,
            f"k{n % 2}",
            utc("2024-01-01") + timedelta(hours=n),
            float(n),
            cities.get(n, "C"),
        )
        for n in range(1, 13)
    ]
    rules = [("k0", 12.0, None, "a@example.org"), ("k1", 12.0, None, "b@example.org")]
    create_df(spark, "kri_watchlist", entries).createOrReplaceTempView("watchlist")
    create_df(spark, "kri_readings", entries).createOrReplaceTempView("readings")
    create_df(spark, "kri_rules", rules).createOrReplaceTempView("rules")


def test_digest_lists_oldest_first_and_overwrites_only_its_date(
    spark, run, risk_views, tmp_path
):
    def run_digest(day: str, recipient: str, *options: str) -> None:
        tables = "watchlist", "readings", "rules"
        run("watchlist-digest", *tables, day, recipient, tmp_path, *options)

    run_digest("2024-02-01", "old@example.org")
    run_digest("2024-02-02", "desk@example.org", "--breaches-only")
    run_digest("2024-02-01", "desk@example.org")
    full_digest, breach_digest = (
        Outbox(str(tmp_path)).read(spark).orderBy("report_date").collect()
    )
    assert full_digest.recipient == "desk@example.org"
    assert full_digest.subject == "Risk indicators, 01 February, 2024"
    assert re.findall("<th>(.*?)</th>", full_digest.html) == [
        "No",
        "Value",
        "City",
        "Date",
    ]
    assert (
        "<td>9</td><td>12.00</td><td>&lt;A &amp; B&gt;</td><td>2024-01-01 12:00:00"
        in full_digest.html
    )
    value_pattern = re.compile(r"(\d+)\.00")
    assert list(map(int, value_pattern.findall(full_digest.html))) == [
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        12,
    ]
    assert list(map(int, value_pattern.findall(breach_digest.html))) == [
        4,
        6,
        8,
        10,
        12,
    ]


def test_rerun_without_breaches_removes_digests_for_that_date(
    spark, run, risk_views, tmp_path
):
    for day in ("2024-02-01", "2024-02-02"):
        run("breach-digests", "readings", "rules", day, tmp_path)
    create_df(spark, "kri_rules", []).createOrReplaceTempView("rules")
    run("breach-digests", "readings", "rules", "2024-02-02", tmp_path)
    pending_emails = (
        Outbox(str(tmp_path)).read(spark).select("report_date", "recipient")
    )
    assert_rows(pending_emails, [(date(2024, 2, 1), "a@example.org")])


def test_outbox_contains_rendered_rows(spark, data_dir):
    (email,) = outbox_contents(spark, data_dir).collect()
    assert (
        f"<tbody>{rendered_digest(spark, data_dir).first().rows_html}</tbody>"
        in email.html
    )


def test_daily_summary_spans_databases_and_restates_late_rows(spark, run, risk_views):
    schema = "timestamp timestamp, midrate double, curr string"
    with (
        setting(spark, f"{JDBC_DATABASES}.market.url", create_embedded_database(spark)),
        setting(
            spark, f"{JDBC_DATABASES}.reports.url", create_embedded_database(spark)
        ),
    ):
        rates = open_sql_table(spark, "market:midrate")
        rates.create(spark, schema)
        for run_date, hour in [("2024-01-02", 1), ("2024-01-03", 3), ("2024-01-03", 3)]:
            row = (utc(f"2024-01-01 0{hour}:00"), float(hour), "DLR")
            rates.append_once(create_df(spark, schema, [row]), run_date)
            run(
                "daily-summary",
                "market:midrate",
                "readings",
                "reports:summary",
                run_date,
            )
        target = open_sql_table(spark, "reports:summary")
    # Only the rates table received a new row, so the two indicators are not restated.
    assert target.read(spark).count() == 4
    latest = read_latest_summaries(spark, target).select(
        "series", "observations", "close_value"
    )
    assert_rows(latest, [("DLR", 2, 3.0), ("k0", 6, 12.0), ("k1", 6, 11.0)])


def create_jdbc_table(spark, name: str, rows: list[tuple]) -> JdbcTable:
    table = JdbcTable(
        create_embedded_database(spark), name, split_column=SCHEMAS[name].split()[0]
    )
    table.create(spark, SCHEMAS[name])
    table.append_once(create_df(spark, name, rows), "opening")
    return table


def test_next_summary_includes_rows_arriving_months_late(spark):
    january = utc("2024-01-10")
    may = utc("2024-05-01")
    rates = create_jdbc_table(
        spark, "midrates", [(january, 1.0, "DLR"), (utc("2024-03-01"), 2.0, "DLR")]
    )
    initial_rows = [(1, "k", january, 1.0, "C"), (2, "k", may, 5.0, "C")]
    readings = create_jdbc_table(spark, "kri_readings", initial_rows)
    target = scratch_sql_table(spark, "days")
    run_daily_summary(spark, rates, readings, target, date(2024, 5, 1))
    rates.append_once(create_df(spark, "midrates", [(january, 3.0, "DLR")]), "late")
    readings.append_once(
        create_df(spark, "kri_readings", [(3, "k", january, 9.0, "C")]), "late"
    )
    for day in (2, 3):
        run_daily_summary(spark, rates, readings, target, date(2024, 5, day))
    assert_rows(
        read_latest_summaries(spark, target).selectExpr(
            "month(summary_date)",
            "series",
            "observations",
            "high_value",
            "day(run_date)",
        ),
        [
            (1, "DLR", 2, 3.0, 2),
            (3, "DLR", 1, 2.0, 1),
            (1, "k", 2, 9.0, 2),
            (5, "k", 1, 5.0, 2),
        ],
    )


def test_digests_fetch_at_most_ten_rows_per_jdbc_query(spark, risk_views, tmp_path):
    rows = [
        (n, "it's", utc("2024-01-01") + timedelta(hours=n), 1.0, "C")
        for n in range(100)
    ]
    tables = [
        create_jdbc_table(spark, name, rows)
        for name in ("kri_watchlist", "kri_readings")
    ]
    email_args = ("a@example.org", Outbox(str(tmp_path)))
    day = date(2024, 1, 2)
    row_counts = []

    def read_query_spy(table, session, query, read_query=JdbcTable.read_query):
        row_counts.append(read_query(table, session, query).count())
        return read_query(table, session, query)

    with patch.object(JdbcTable, "read_query", read_query_spy), patch.object(
        JdbcTable, "read", None
    ):
        digest_lines = run_watchlist_digest(
            spark, *tables, open_sql_table(spark, "rules"), day, *email_args
        )
        templated_digests = run_templated_digests(
            spark, tables[0], DIGEST_TEMPLATE, *email_args, [day]
        )
    assert row_counts == [10, 0] * 3
    assert_rows(
        digest_lines.select("entry_id", "history_rows"),
        [(n, 10) for n in range(90, 100)],
    )
    assert templated_digests.first().entry_ids == list(range(38, 48))


def test_templates_render_and_rerun_overwrites_only_its_dates(
    spark, run, risk_views, tmp_path
):
    def render(template: str, recipient: str, *options: str) -> None:
        template_path.write_text(template, encoding="utf-8")
        run(
            "templated-digests",
            "watchlist",
            template_path,
            recipient,
            outbox.path,
            *options,
        )

    template_path = tmp_path / "page.html"
    outbox = Outbox(f"{tmp_path}/outbox")
    prefix = "<!-- <i class='content-row'> -->\n%s <TABLE class='a content-row'><tr><th>é</th></tr>"
    render(
        f"{prefix}</TABLE>{{date}}",
        "a@example.org",
        "--first=2023-12-31",
        "--last=2024-01-02",
    )
    render("<b class=content-row>", "b@example.org", "--first=2024-01-01")
    previous_day, rerun_day, next_day = (
        outbox.read(spark).orderBy("report_date").collect()
    )
    assert previous_day.html == f"{prefix}</TABLE>31 December, 2023"
    assert rerun_day.recipient == "b@example.org" and rerun_day.html.count("<tr>") == 9
    assert (
        next_day.html
        == f"{prefix}{rerun_day.html.partition('>')[2]}</TABLE>02 January, 2024"
    )
    with pytest.raises(ValueError, match="content-row"):
        render("<p class='content-rows'></p>", "a@example.org")


def test_empty_redelivery_deletes_rows_for_that_file(spark, run, drop_folder, tmp_path):
    (drop_folder / "b c.csv").write_text(f"{HEADER_LINE}\n2024-01-01,1,P,Alda")
    for expected_files in (["a.csv", "b c.csv"], ["a.csv"]):
        run("merge-deliveries", drop_folder, tmp_path / "table")
        current_volumes = CurrentVolumes(f"{tmp_path}/table").read(spark)
        assert (
            sorted({row.file_name for row in current_volumes.collect()})
            == expected_files
        )
        (drop_folder / "b c.csv").write_text("")


def test_point_in_time_totals_are_independent_of_load_order(spark, run, tmp_path):
    for load_date, volume in [
        ("2024-03-01", "5"),
        ("2024-01-02", "1"),
        ("2024-03-01", "5"),
    ]:
        input_dir = write_tables(
            tmp_path, volume_rows=[("2024-01-01", volume, None, "c", utc(load_date))]
        )
        run(
            "revise-totals",
            table_path(input_dir, "volume_rows"),
            tmp_path / "table",
            load_date,
        )
    for day, expected in [
        ("2024-01-01", []),
        ("2024-02-29", [(1, 1)]),
        ("2024-03-01", [(2, 6)]),
    ]:
        run("totals-as-known", tmp_path / "table", day, tmp_path / day)
        assert_rows(
            spark.read.parquet(f"{tmp_path}/{day}").drop("day", "province"), expected
        )


def test_files_per_batch_setting_limits_batch_size_for_one_run(
    spark, run, drop_folder, tmp_path
):
    (drop_folder / "b.csv").write_text(f"{HEADER_LINE}\n2024-01-01,1,P,Alda")
    paths = drop_folder, tmp_path / "out", tmp_path / "checkpoint"
    run("--set", "filesPerBatch=1", "land-volumes", *paths, "--trigger=catch-up")
    assert len(list((tmp_path / "checkpoint/deliveries").glob("*.json"))) == 2
    assert spark.read.json(f"{tmp_path}/out").count() == 4
    assert spark.conf.get(FILES_PER_BATCH, None) is None


@pytest.fixture
def run_on_tables(spark, run, awkward_dir, drop_folder, tmp_path):
    """Yield a function that runs commands on the edge-case tables and returns the output path.

    Commands are separated by semicolons.
    """
    paths = {name: table_path(awkward_dir, name) for name in SCHEMAS} | {
        "data": awkward_dir,
        "drop": drop_folder,
        "out": f"{tmp_path}/out",
        "other": tmp_path / "other",
        "checkpoint": f"{tmp_path}/checkpoint --trigger=catch-up",
    }

    def run_commands(commands: str) -> str:
        for command in commands.format(**paths).split("; "):
            run(*command.split())
        return paths["out"]

    for name in ("readings", "rules"):
        read_table(spark, awkward_dir, f"kri_{name}").createOrReplaceTempView(name)
    with setting(spark, f"{JDBC_DATABASES}.db.url", create_embedded_database(spark)):
        yield run_commands


def loaded_rates(spark, _):
    return open_sql_table(spark, "db:rates").read(spark)


# Query name -> (job command that must write the same rows, reader for the job's output).
QUERY_EQUIVALENT_JOBS = {
    "price_landing": (
        "land-ticks {feed_messages} {out} {other} {checkpoint} --file-format=parquet",
        lambda spark, out: spark.read.parquet(out),
    ),
    "midrate_load": (
        "load-midrates {feed_messages} db:rates {out} {checkpoint}",
        loaded_rates,
    ),
    "fx_pages_to_table": (
        "currency-path {fx_pages} {out} db:rates {other} {checkpoint}",
        loaded_rates,
    ),
    "pages_to_market_table": (
        "market-path {other} {drop} {checkpoint} --table={out}"
        " --fx-pages={fx_pages} --policy-pages={policy_pages} --quote-pages={quote_pages}",
        lambda spark, out: market.market_table(out).read(spark),
    ),
    "feed_routing": (
        "route-feeds {feed_messages} {out} {checkpoint}",
        routing.read_routes,
    ),
    "topic_tail": (
        "tail-topic {feed_messages} {out} {checkpoint} --joined-at=2024-01-01",
        tail.read_received,
    ),
    "stream_snapshot_dedupe": (
        "unique-quotes {feed_messages} {out} {checkpoint}",
        snapshots.read_unique_quotes,
    ),
    "stream_price_bars": (
        "price-bars {feed_messages} {out} {checkpoint}",
        prices.read_bars,
    ),
    "stream_feed_sessions": (
        "feed-sessions {feed_messages} {out} {checkpoint}",
        prices.read_sessions,
    ),
    "stream_latest_rates": (
        "latest-rates {feed_messages} {out} {checkpoint}",
        prices.read_latest_rates,
    ),
    "stream_local_price": (
        "local-prices {feed_messages} {out} {checkpoint}",
        prices.read_local_prices,
    ),
    "stream_breach_transitions": (
        "breach-alerts {kri_readings} rules {out} {checkpoint}",
        lambda spark, out: alerts.alert_table(out).read(spark),
    ),
    "midrate_upsert": (
        "upsert-midrates {feed_messages} {out} --opening-rates={midrates}",
        lambda spark, out: KeyedMidrates(out).read(spark),
    ),
    "policy_rate_periods": (
        "merge-policy-crawl {policy_pages} {out}",
        lambda spark, out: PolicyHistory(out).read(spark),
    ),
    "readings_incremental_export": (
        "export-readings readings {out}",
        lambda spark, out: ReadingsExport(out).read(spark),
    ),
}


@pytest.mark.parametrize("query", QUERY_EQUIVALENT_JOBS)
def test_job_output_matches_query_result(spark, run_on_tables, awkward_dir, query):
    command, read_output = QUERY_EQUIVALENT_JOBS[query]
    expected = collect_rows(get_all_queries()[query](spark, awkward_dir))
    assert expected
    assert_rows(read_output(spark, run_on_tables(command)), expected)


@pytest.mark.parametrize(
    "command",
    [
        "weekly-volumes {drop} {out} {checkpoint}",
        "continue-archives {other}/volumes {other}/ticks {drop} {feed_messages} {out} {checkpoint}",
        "land-ticks {feed_messages} {other} {drop} {checkpoint}; compact-ticks {other} {out}",
        "query wire_prices {data} --output={out}; backfill-ticks {out} {quote_pages}",
        "republish-ticks {price_ticks} {out} monday",
    ],
    ids=lambda command: command.split("; ")[-1].split()[0],
)
def test_other_jobs_accept_arguments_and_write_output(run_on_tables, command):
    files = Path(run_on_tables(command)).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) > 0


def test_queries_run_by_name(spark, run, awkward_dir, tmp_path):
    run("query", "volume_profile", awkward_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5
    with pytest.raises(SystemExit, match="volume_profile"):
        run("query", "nonsense", awkward_dir)
