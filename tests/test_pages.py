"""Data extracted from pages matches a reference implementation built on a real HTML parser."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone
from itertools import groupby, pairwise, permutations
from statistics import fmean

from pyspark.sql import functions as F

from barrelwise.equivalent_sql import load_equivalent_sql
from barrelwise.plans.currencies.queries import fx_cross_rates, fx_spreads
from barrelwise.plans.pages import queries, steps
from barrelwise.plans.pages.extract import filter_accepted, fx_quotes
from barrelwise.plans.policy.queries import (
    policy_change_fx_response,
    policy_rate_periods,
)
from barrelwise.plans.prices.queries import quote_backfill_merge
from barrelwise.sources.tables import read_table
from barrelwise.streaming.queries import fx_pages_to_table
from tests import page_model as model
from tests.compare import assert_rows, collect_rows, run_sql
from tests.support import group_by, load_rows


def truncate_to_seconds(ts):
    return ts.replace(microsecond=0)


def priced_offers(data_dir):
    return [offer for offer in model.offers(data_dir) if offer.price is not None]


def with_parsed_json(df) -> list[tuple]:
    return [(*row[:-1], json.loads(row[-1])) for row in collect_rows(df)]


def quote_message(quote) -> dict:
    return {
        "Mata Uang": quote.currency,
        "Nilai": quote.unit,
        "Kurs Jual": quote.sell,
        "Kurs Beli": quote.buy,
        "Middle Rate": quote.mid_rate,
        "Tanggal": str(truncate_to_seconds(quote.fetched_at)),
    }


def policy_message(row) -> dict:
    return {"Tanggal": row.cells[0], "Middle Rate": row.cells[1]}


def tick_message(offer) -> dict:
    return {
        "timestamp": str(truncate_to_seconds(offer.fetched_at)),
        "price": offer.text,
    }


def test_fx_midrates(spark, data_dir):
    expected = [
        (*q[:-1], truncate_to_seconds(q.fetched_at), quote_message(q))
        for q in model.quotes(data_dir)
    ]
    assert_rows(with_parsed_json(queries.fx_midrates(spark, data_dir)), expected)


def test_policy_rate_history(spark, data_dir):
    expected = [
        (*r[:2], *r.cells, policy_message(r)) for r in model.policy_records(data_dir)
    ]
    assert_rows(
        with_parsed_json(queries.policy_rate_history(spark, data_dir)), expected
    )


def test_quote_ticks(spark, data_dir):
    expected = [
        (
            offer.page_id,
            offer.symbol,
            truncate_to_seconds(offer.fetched_at),
            offer.price,
            tick_message(offer),
        )
        for offer in priced_offers(data_dir)
    ]
    assert_rows(with_parsed_json(queries.quote_ticks(spark, data_dir)), expected)


def test_merge_feeds(spark, data_dir):
    quotes = [
        (
            "fx",
            *quote[:2],
            None,
            str(truncate_to_seconds(quote.fetched_at)),
            quote_message(quote),
        )
        for quote in model.quotes(data_dir)
    ]
    records = [
        ("policy", *row[:2], None, row.cells[0], policy_message(row))
        for row in model.policy_records(data_dir)
    ]
    ticks = [
        (
            "tick",
            tick.page_id,
            1,
            tick.symbol,
            str(truncate_to_seconds(tick.fetched_at)),
            tick_message(tick),
        )
        for tick in priced_offers(data_dir)
    ]
    assert_rows(
        with_parsed_json(queries.merge_feeds(spark, data_dir)), quotes + records + ticks
    )


def test_fx_pages_are_loaded_into_sql_table(spark, data_dir):
    expected = [
        (truncate_to_seconds(q.fetched_at), q.mid_rate, q.currency)
        for q in model.quotes(data_dir)
    ]
    assert_rows(fx_pages_to_table(spark, data_dir), expected)


def test_layout_audit(spark, data_dir):
    extractors = {
        "fx": lambda html: model.table(html, "fx"),
        "policy": lambda html: model.table(html, "history"),
        "quote": model.price_span,
    }
    expected = []
    for source, extract in extractors.items():
        pages_by_day = group_by(
            load_rows(data_dir, f"{source}_pages"), lambda page: page.fetched_at.date()
        )
        for day, pages in pages_by_day.items():
            blank = sum(not page.html for page in pages)
            matched = sum(extract(page.html) is not None for page in pages)
            expected.append(
                (source, day, len(pages), blank, matched, len(pages) - blank - matched)
            )
    assert_rows(queries.page_layout_audit(spark, data_dir), expected)


def test_caption_staleness(spark, data_dir):
    expected = []
    for page, caption in model.captions(data_dir):
        caption_date = model.long_date(caption)
        age = caption_date and (page.fetched_at.date() - caption_date).days
        is_stale = caption_date and age > 1
        expected.append(
            (
                page.page_id,
                caption,
                caption_date,
                truncate_to_seconds(page.fetched_at),
                age,
                is_stale,
            )
        )
    assert_rows(queries.fx_caption_staleness(spark, data_dir), expected)


def test_spreads(spark, data_dir):
    valid_quotes = (
        quote for quote in model.quotes(data_dir) if quote.sell > 0 and quote.buy > 0
    )
    expected = []
    for key, quotes in group_by(
        valid_quotes, lambda q: (q.currency, q.fetched_at.date())
    ).items():
        spreads = [
            10000 * (q.sell - q.buy) / q.mid_rate for q in quotes if q.sell >= q.buy
        ]
        stats = [agg(spreads) if spreads else None for agg in (min, fmean, max)]
        expected.append((*key, len(quotes), len(quotes) - len(spreads), *stats))
    assert_rows(fx_spreads(spark, data_dir), expected)


def test_cross_rates(spark, data_dir):
    rates_by_day = {}
    for quote in sorted(model.quotes(data_dir), key=lambda q: (q.fetched_at, *q[:2])):
        unit = model.parse_number(quote.unit.strip()) or 0
        if min(unit, quote.sell, quote.buy) > 0:
            rates_by_day.setdefault(quote.fetched_at.date(), {})[quote.currency] = (
                quote.mid_rate / unit
            )
    expected = [
        (day, base, target, rates[base] / rates[target])
        for day, rates in rates_by_day.items()
        for base, target in permutations(rates, 2)
    ]
    assert_rows(fx_cross_rates(spark, data_dir), expected)


def test_policy_rate_periods(spark, data_dir):
    runs = [
        list(run)
        for _, run in groupby(model.decisions(data_dir), key=lambda pair: pair[1])
    ]
    expected = [
        (
            run[0][0],
            next_run and next_run[0][0],
            run[0][1],
            len(run),
            prev_run and run[0][1] - prev_run[0][1],
        )
        for prev_run, run, next_run in zip([None, *runs], runs, [*runs[1:], None])
    ]
    assert_rows(policy_rate_periods(spark, data_dir), expected)


def test_currency_response_to_policy_changes(spark, data_dir):
    distinct_rates = set(load_rows(data_dir, "midrates"))
    valid_rates = (
        r for r in distinct_rates if None not in r and 0 < r.midrate < math.inf
    )
    decisions = model.decisions(data_dir)
    week = timedelta(days=7)
    expected = []
    for curr, rates in group_by(valid_rates, lambda rate: rate.curr).items():
        for (_, old_rate), (day, new_rate) in pairwise(decisions):
            before = [r.midrate for r in rates if day - week <= r.ts.date() < day]
            after = [r.midrate for r in rates if day <= r.ts.date() < day + week]
            if new_rate != old_rate and before and after:
                means = fmean(before), fmean(after)
                expected.append(
                    (day, curr, new_rate - old_rate, *means, means[1] / means[0])
                )
    assert_rows(policy_change_fx_response(spark, data_dir), expected)


def test_backfill(spark, data_dir):
    def truncate_to_hour(ts):
        return ts.replace(minute=0, second=0, microsecond=0)

    ticks = (tick for tick in load_rows(data_dir, "price_ticks") if None not in tick)
    existing_keys = {
        (tick.symbol, truncate_to_hour(tick.ts))
        for tick in ticks
        if 0 < tick.price < math.inf
    }
    expected = []
    for offer in sorted(
        priced_offers(data_dir), key=lambda o: (o.fetched_at, o.page_id)
    ):
        merge_key = offer.symbol, truncate_to_hour(offer.fetched_at)
        if offer.price > 0 and merge_key not in existing_keys:
            existing_keys.add(merge_key)
            expected.append(
                (
                    *merge_key,
                    offer.page_id,
                    truncate_to_seconds(offer.fetched_at),
                    offer.price,
                )
            )
    assert_rows(quote_backfill_merge(spark, data_dir), expected)


def test_quote_feed_divergence(spark, data_dir):
    ticks = (
        row
        for row in collect_rows(run_sql(load_equivalent_sql("valid_ticks"), data_dir))
        if row[2] > 0
    )
    ticks_by_symbol = group_by(ticks, lambda tick: tick[0])
    expected = []
    for offer in priced_offers(data_dir):
        ts, comparison = truncate_to_seconds(offer.fetched_at), (None,) * 4
        if prior_ticks := [
            tick[1:3] for tick in ticks_by_symbol.get(offer.symbol, []) if tick[1] <= ts
        ]:
            feed_ts, feed_price = max(prior_ticks)
            deviation = offer.price / feed_price - 1
            is_recent = ts - feed_ts <= timedelta(hours=1)
            comparison = (
                feed_ts,
                feed_price,
                deviation,
                abs(deviation) > 0.02 if is_recent else None,
            )
        if offer.price > 0:
            expected.append((offer.page_id, offer.symbol, ts, offer.price, *comparison))
    assert_rows(queries.quote_feed_divergence(spark, data_dir), expected)


def test_exchange_rate_steps(spark, awkward_dir):
    rows = model.fx_rows(awkward_dir)
    quotes = list(model.quotes(awkward_dir))
    padded_rows = [(*row[:2], *model.pad_cells(row.cells, 4)) for row in rows]
    data_rows = [row for row in padded_rows if (row[4] or "").strip() != "Kurs Jual"]
    expected_by_step = {
        steps.fx_table_cells: [(*row[:2], row.cells) for row in rows],
        steps.fx_table_captions: [
            (p.page_id, text) for p, text in model.captions(awkward_dir)
        ],
        steps.fx_named_cells: padded_rows,
        steps.fx_data_rows: data_rows,
        steps.fx_currency_codes: [
            (*row[:2], row[2] and row[2].strip()) for row in data_rows
        ],
        steps.fx_amounts: [
            (*row[:2], *map(model.amount, row[4:])) for row in data_rows
        ],
        steps.fx_mid_rates: [(*q[:2], q.sell, q.buy, q.mid_rate) for q in quotes],
        steps.fx_capture_times: [
            (
                *q[:2],
                truncate_to_seconds(q.fetched_at),
                truncate_to_seconds(q.fetched_at) - timedelta(1),
            )
            for q in quotes
        ],
    }
    for step, expected in expected_by_step.items():
        assert_rows(step(spark, awkward_dir), expected)


def test_policy_steps(spark, awkward_dir):
    rows = [(*row[:2], row.cells) for row in model.history_rows(awkward_dir)]
    assert_rows(steps.policy_table_cells(spark, awkward_dir), rows)
    single_line_cells = [
        (*row[:2], [cell for cell in row[2] if "\n" not in cell]) for row in rows
    ]
    assert_rows(steps.policy_data_cells(spark, awkward_dir), single_line_cells)
    records = [(*row[:2], *row.cells) for row in model.policy_records(awkward_dir)]
    assert_rows(steps.policy_rows(spark, awkward_dir), records)


def test_quote_page_steps(spark, awkward_dir):
    offers = list(model.offers(awkward_dir))
    assert_rows(
        steps.quote_price_texts(spark, awkward_dir),
        [(o.page_id, o.text) for o in offers],
    )
    prices = steps.quote_prices(spark, awkward_dir).selectExpr(
        "page_id", "price", "isnull(reason)"
    )
    assert_rows(prices, [(o.page_id, o.price, o.price is not None) for o in offers])
    published = with_parsed_json(steps.published_ticks(spark, awkward_dir))
    assert_rows(
        published, [(o.symbol, tick_message(o)) for o in priced_offers(awkward_dir)]
    )


def test_missing_fetch_time_defaults_to_same_current_timestamp_for_all_rows(
    spark, awkward_dir
):
    pages = read_table(spark, awkward_dir, "fx_pages")
    started_at = truncate_to_seconds(datetime.now(timezone.utc).replace(tzinfo=None))
    for undated_pages in (
        pages.drop("fetched_at"),
        pages.withColumn("fetched_at", F.lit(None)),
    ):
        ((captured_at,),) = set(
            collect_rows(
                filter_accepted(fx_quotes(undated_pages)).select("captured_at")
            )
        )
        assert started_at <= captured_at < started_at + timedelta(minutes=10)
