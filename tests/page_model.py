"""Unoptimized reference implementation of page parsing, using the standard library HTML parser."""

from __future__ import annotations

import re
from collections import namedtuple
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from html.parser import HTMLParser

from barrelwise.functions.times import MONTH_NAMES
from tests.support import load_rows

TableRow = namedtuple("TableRow", "page_id row_no fetched_at cells")
Quote = namedtuple("Quote", "page_id row_no currency unit sell buy mid_rate fetched_at")
Offer = namedtuple("Offer", "page_id symbol fetched_at text price")


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def all(self, *tags: str) -> Iterator[Element]:
        for child in self.children:
            if isinstance(child, Element):
                if child.tag in tags:
                    yield child
                yield from child.all(*tags)

    def first(self, tag: str, attributes: dict | None = None) -> Element | None:
        required = (attributes or {}).items()
        return next(
            (node for node in self.all(tag) if required <= node.attributes.items()),
            None,
        )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Element("document")]

    def handle_starttag(self, tag, attrs) -> None:
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "input", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag) -> None:
        if self.open[-1].tag == tag:
            self.open.pop()

    def handle_data(self, data) -> None:
        if self.open[-1].tag != "script":
            self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def parse_number(text: str | None) -> float | None:
    is_number = text and re.fullmatch(r" *[+-]?[0-9]{1,12}(\.[0-9]+)? *", text)
    return float(text) if is_number else None


def amount(text: str | None) -> float | None:
    return parse_number((text or "").strip().replace(".", "").replace(",", "."))


def long_date(text: str | None) -> date | None:
    parts = re.fullmatch(r"([0-9]{1,2}) (\w+) ([0-9]{4})", text or "")
    try:
        return parts and date(
            int(parts[3]), MONTH_NAMES.index(parts[2]) + 1, int(parts[1])
        )
    except ValueError:
        return None


def table(html: str | None, div_id: str) -> Element | None:
    container = parse(html).first("div", {"id": div_id})
    return container and container.first("table")


def price_span(html: str | None) -> Element | None:
    return parse(html).first("span", {"class": "px(a) big"})


def _table_rows(
    data_dir: str, name: str, div_id: str, body_only: bool
) -> Iterator[TableRow]:
    for page in load_rows(data_dir, name):
        table_element = table(page.html, div_id) or Element("table")
        sections = table_element.all("tbody") if body_only else [table_element]
        for row_no, row in enumerate(
            (row for section in sections for row in section.all("tr")), 1
        ):
            cells = [cell.text for cell in row.all("td", "th")]
            yield TableRow(page.page_id, row_no, page.fetched_at, cells)


def fx_rows(data_dir: str) -> list[TableRow]:
    return list(_table_rows(data_dir, "fx_pages", "fx", body_only=False))


def history_rows(data_dir: str) -> list[TableRow]:
    return list(_table_rows(data_dir, "policy_pages", "history", body_only=True))


def pad_cells(cells: list, length: int) -> list:
    return (cells + [None] * length)[:length]


def quotes(data_dir: str) -> Iterator[Quote]:
    for row in fx_rows(data_dir):
        currency, unit, *rate_cells = pad_cells(row.cells, 4)
        sell, buy = map(amount, rate_cells)
        if sell is not None and buy is not None and currency.strip():
            mid_rate = (sell + buy) / 2
            yield Quote(
                *row[:2], currency.strip(), unit, sell, buy, mid_rate, row.fetched_at
            )


def policy_records(data_dir: str) -> Iterator[TableRow]:
    for row in history_rows(data_dir):
        if cells := [cell for cell in row.cells if "\n" not in cell]:
            yield row._replace(cells=pad_cells(cells, 2))


def decision_rows(data_dir: str) -> Iterator[tuple]:
    """Yield (decision date, fetch time, percentage) for each valid record, in fetch order."""
    for row in sorted(
        policy_records(data_dir), key=lambda row: (row.fetched_at, *row[:2])
    ):
        day = long_date(row.cells[0].strip())
        rate = (row.cells[1] or "").strip()
        percent = (
            parse_number(rate[:-1].strip().replace(",", "."))
            if rate.endswith("%")
            else None
        )
        if day and percent is not None:
            yield day, row.fetched_at, percent


def decisions(data_dir: str) -> list[tuple[date, float]]:
    return sorted({day: percent for day, _, percent in decision_rows(data_dir)}.items())


def offers(data_dir: str) -> Iterator[Offer]:
    for page in load_rows(data_dir, "quote_pages"):
        span = price_span(page.html)
        text = span.text.strip() if span else None
        yield Offer(
            page.page_id, page.symbol, page.fetched_at, text, parse_number(text)
        )


def captions(data_dir: str) -> Iterator[tuple]:
    for page in load_rows(data_dir, "fx_pages"):
        if container := parse(page.html).first("div", {"id": "fx"}):
            yield page, pad_cells(
                [span.text.strip() for span in container.all("span")], 2
            )[1]
