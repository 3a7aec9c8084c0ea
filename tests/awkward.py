"""Generate small input tables with many edge cases. All data is synthetic, and much of it is
deliberately malformed. Each table is skewed so that one key holds about half of the rows.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from random import Random

from barrelwise.functions.times import MONTH_NAMES
from barrelwise.sources.volume_csv import HEADER_LINE
from tests.support import utc

NON_FINITE = [None, math.nan, math.inf, -math.inf]
PROVINCES = ["North", "north", "South, Bay", 'The "Flats"', " East", "", None]
CITIES = [
    "Alda",
    "ALDA",
    "Alda\xa0",
    " alda\t",
    "Éze",
    "éze",
    "Bo",
    "𝒵ed",
    "ｚ",
    " ",
    "",
    None,
]
ODD_TIMES = [
    *(None, "", "n/a", "2023-02-30", "0000-01-01", "2023-1-5", "2023-12-01T10:00:00"),
    *(
        "2023-12-01 24:00:00",
        "2023-12-01 10:00",
        "2023-12-01\t",
        " 2023-12-31 23:59:59 ",
    ),
    *("1969-12-31 23:59:59", "2024-02-29"),
]
ODD_NUMBERS = [
    *(
        None,
        "",
        "-",
        "NaN",
        "1e3",
        "1,5",
        ".5",
        "5.",
        "7\t",
        "١٢",
        "1234567890123",
        " 12 ",
        "+7",
    ),
    *(
        "0",
        "-0.4",
        "-12.75",
        "12.0",
        "0.000005",
        "-0.000005",
        "2147483647.9",
        "2147483648",
    ),
    *("-2147483648", "999999999999.999995", "1." + "3" * 45),
]
ODD_PAYLOADS = [
    *(
        None,
        b"",
        b"\xff\xfe{}",
        b"[1]",
        b'"ping"',
        b"null",
        b"7",
        b"{}",
        b'"{}"',
        b'{"a": 1} x',
    ),
    b'{"timestamp": "2024-01-01", "pri',
    b"{'timestamp': '2024-01-01', 'price': 1}",
    b'{"timestamp": "2024-01-01", "price": 1}, {}',
    b'[{"timestamp": "2024-01-01", "price": 1}]',
    b'{"Timestamp": "2024-01-01", "Price": 1}',
    b'{"inner": {"timestamp": "2024-01-01", "price": 1}}',
    b' {"price": 1e2, "malformed": "x", "timestamp": "2024-01-01"}\n',
    b'{"timestamp": "2024-01-01", "price": 1, "Tanggal": null, "Middle Rate": null}',
    b'{"Tanggal": "7 Maret 2023", "Middle Rate": "7.25 %"}',
    json.dumps(json.dumps('{"timestamp": "2024-01-01", "price": 1}')).encode(),
]


class _EdgeCaseGenerator(Random):
    def mostly(self, default, alternatives, probability: float = 0.9):
        return default if self.random() < probability else self.choice(alternatives)

    def time(self, start: str, days: int) -> datetime:
        """Return a timestamp on or near a coarse grid, so ties and exact 24-hour gaps are common."""
        step = timedelta(minutes=30 if days < 10 else 360)
        timestamp = utc(start) + step * self.randrange(timedelta(days=days) // step)
        return timestamp + timedelta(
            microseconds=self.mostly(0, [-1, 1, 1_500_000], 0.8)
        )

    def time_text(self, start: str, days: int) -> str | None:
        text = f"{self.time(start, days):%Y-%m-%d %H:%M:%S}"
        return self.mostly(self.mostly(text, [text[:10]], 0.7), ODD_TIMES)

    def volume_fields(self, start: str, days: int) -> list:
        volume = self.mostly(
            f"{self.gauss(500, 20):.{self.choice([0, 2, 7])}f}", ODD_NUMBERS, 0.8
        )
        location = self.mostly(
            ("North", "Alda"), [(self.choice(PROVINCES), self.choice(CITIES))], 0.4
        )
        return [self.time_text(start, days), volume, *location]

    def csv_line(self) -> str:
        def format_field(field: str | None) -> str:
            text = field or ""
            quoted = '"' + text.replace('"', '""') + '"'
            return quoted if set(text) & set(',"') else self.mostly(text, [quoted])

        fields = [*map(format_field, self.volume_fields("2023-12-23", 17)), "extra"]
        return self.mostly(
            ",".join(fields[: self.mostly(4, [1, 3, 5])]), ["", " ", HEADER_LINE]
        )

    def csv_file(self) -> str:
        lines = [
            HEADER_LINE,
            *(self.csv_line() for _ in range(self.choice([0, 3, 20, 60]))),
        ]
        newline = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", "\N{BYTE ORDER MARK}"])
            + newline.join(lines)
            + self.choice(["", newline])
        )

    def payload(self) -> bytes | None:
        number = round(self.uniform(60, 63), 1)
        value = self.mostly(
            self.choice([number, str(number)]), [*ODD_NUMBERS, True, [1], -3], 0.8
        )
        timestamp = self.time_text("2023-12-30", 4)
        currency = self.mostly("DLR", ["AVK", "dlr", "DLR ", "", None, 5], 0.5)
        tick = {"timestamp": timestamp, "price": value}
        quote = {
            "Mata Uang": currency,
            "Nilai": "1",
            "Middle Rate": value,
            "Tanggal": timestamp,
        }
        text = json.dumps(
            self.choice([tick, quote]), separators=self.mostly(None, [(",", ":")])
        )
        return self.mostly(
            self.mostly(text, [json.dumps(text)], 0.7).encode(), ODD_PAYLOADS, 0.85
        )

    def cell(self, text: str) -> str:
        inner_html = self.mostly(
            text,
            [
                f" {text}&nbsp;",
                f"<b>{text}</b>&#xA0;",
                f"<div><a title='a > <td>'>{text}</a></div>",
                f"{text}<!-- </td> -->",
                f"\n{text}",
                f"{text}&#10;",
                f"<script>'<td>'</script>{text}",
            ],
            0.7,
        )
        start_tag = self.mostly("td", ["TD", "th", 'td title="x>y"'], 0.7)
        return f"<{start_tag}>{inner_html}</{start_tag[:2]}>"

    def row(self, *texts: str) -> str:
        row = (
            "<tr>\n"
            + "".join(map(self.cell, texts[: self.mostly(9, [0, 1, 3])]))
            + "</tr>"
        )
        return self.mostly(row, [f"<!-- {row} -->"], 0.95)

    def page(self, div_id: str, content: str) -> str | None:
        decoy = "<table><tbody><tr><td>ZZZ</td><td>1</td><td>1</td><td>1</td></tr></tbody></table>"
        matching_tags = [
            f"DIV class='a' ID = '{div_id}'",
            f"div id={div_id}",
            f'div t=">" id="{div_id}"',
        ]
        nonmatching_tags = [
            f'div id="{div_id.upper()}"',
            f'div id="{div_id}2"',
            f"div t=' id=\"{div_id}\"'",
        ]
        start_tag = self.mostly(
            self.mostly(f'div id="{div_id}"', matching_tags, 0.5), nonmatching_tags
        )
        html = (
            f"<!DOCTYPE html><script>1 < 2; '<div id=\"{div_id}\">'</script>1 < 2"
            f'<div data-id="{div_id}">{decoy}</div><!-- <div id="{div_id}"> -->'
            f"<{start_tag}>{self.mostly(content, ['', '<table></table>'])}</div>"
            f'<span>x</span>{decoy}<div id="{self.choice([div_id, "end"])}">{decoy}</div>'
        )
        return self.mostly(html, [None, "", "<html><he"])

    def long_date(self, start: str, days: int) -> str:
        date = self.time(start, days)
        edge_cases = [
            "31 April 2023",
            "7 maret 2023",
            "7  Maret 2023",
            "07 Maret 2023",
            "",
        ]
        return self.mostly(
            f"{date.day} {MONTH_NAMES[date.month - 1]} {date.year}", edge_cases
        )

    def fx_page(self) -> str | None:
        def random_rate() -> str:
            return self.mostly(
                f"9.4{self.randrange(10, 30)},50", ["0", "-1,5", "n/a", "1,2,3", ""]
            )

        codes = [
            "DLR",
            "DLR",
            "AVK",
            "BRQ",
            "dlr",
            "",
            "A&amp;amp;B&euro;&#x1F600;&nosuch;",
        ]
        rows = [self.row("Mata Uang", "Nilai", "Kurs Jual", "Kurs Beli")] + [
            self.row(
                code,
                self.mostly("1", ["100", "0", "x"], 0.7),
                random_rate(),
                random_rate(),
                "link",
            )
            for code in codes
        ]
        self.shuffle(rows)
        caption = f"<span> {self.long_date('2023-12-27', 6)}&nbsp;</span>"
        spans = self.mostly(
            f"<span>Rates</span>{caption}", [f"<span>A{caption}</span>", ""], 0.7
        )
        return self.page("fx", f"<div>{spans}</div><table>{''.join(rows)}</table>")

    def policy_page(self) -> str | None:
        rates = [
            "7.25 %",
            "7,25%",
            "7.250&nbsp;&percnt;",
            "7.5 %",
            "-0.5 %",
            "7.5",
            "n/a",
        ]
        rows = (
            self.row(
                "\n1\n", self.long_date("2023-01-01", 30), self.choice(rates), "View"
            )
            for _ in range(6)
        )
        table = (
            f"<thead>{self.row('Date', 'Rate')}</thead><tbody>{''.join(rows)}</tbody>"
        )
        return self.page(
            "history", f"<table>{table}<tfoot>{self.row('end')}</tfoot></table>"
        )

    def quote_page(self) -> str | None:
        edge_case_prices = [*ODD_NUMBERS[1:], "<span>6</span>1"]
        price = self.mostly(f"{self.uniform(60, 63):.2f}", edge_case_prices, 0.7)
        span = "<span class='{}'>{}</span>".format
        edge_case_classes = ["px(a) bigger", "PX(A) BIG", "big px(a)", "pxa big"]
        html = (
            f"<script>\"{span('px(a) big', 1)}\"</script><!--{span('px(a) big', 2)}-->"
            f"<span data-class='px(a) big'>3</span>{span(self.mostly('px(a) big', edge_case_classes), price)}"
        )
        return self.mostly(html + self.mostly("", [span("px(a) big", 4)]), [None, ""])

    def observation(self, names: list, start: str, days: int) -> tuple:
        """Return a (name, timestamp, value) tuple. The first entry in `names` is the hot key."""
        value = self.mostly(
            round(self.gauss(100, 3)) * 1.0, [*NON_FINITE, 0.0, -5.0, 900.25], 0.94
        )
        timestamp = self.mostly(
            self.time(start, days), [None, utc("1969-12-31 23:59:59.500")], 0.98
        )
        return self.mostly(names[0], [*names, None], 0.4), timestamp, value

    def reading(self, start: str, days: int) -> tuple:
        city = self.mostly("Alda", ["Bo", "A<b> & C", "Éze", "", None], 0.6)
        return (
            *self.observation([*(f"k{n}" for n in range(12)), ""], start, days),
            city,
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    gen = _EdgeCaseGenerator(seed)
    symbols = ["CRUDE", "crude", "LIGHT", ""]
    currencies = ["DLR", "AVK", "dlr", "𝒵", "ｚ"]
    periods = [("2022-12-20", 60, 700), ("2023-09-25", 12, 200), ("2023-12-31", 1, 400)]

    def generate_series(names: list) -> list[tuple]:
        rows = [
            gen.observation(names, day, days)
            for day, days, n in periods
            for _ in range(n)
        ]
        constant_rows = [("FLAT", utc(f"2023-01-0{day}"), 0.1) for day in range(1, 7)]
        return [*rows, *rows[:40], *constant_rows, ("LATE", utc("2024-03-01"), 1.0)]

    def random_arrival_time() -> datetime:
        return gen.time("2023-12-30", 4)

    def random_recipient() -> str | None:
        return gen.mostly("a@example.org", [None, "b@example.org"], 0.7)

    readings = [
        gen.reading(day, 12) for day in ("2023-09-25", "2024-01-22") for _ in range(600)
    ]
    readings += [
        ("old", utc("2024-01-25"), 1.0, "Bo"),
        ("older", utc("2024-01-24"), 1.0, "Bo"),
    ]
    readings += [
        ("k1", utc("9999-12-31"), 900.0, "Bo"),
        ("k2", utc("0001-01-01"), 100.0, "Bo"),
    ]
    rule_types = [
        "Higher Better",
        "Lower Better",
        "higher better",
        "Higher Better ",
        None,
    ]
    thresholds = {"k7": None, "k8": math.nan, "k9": math.inf, "k6": -5.0}
    indicators_with_rules = [
        *(f"k{n}" for n in range(11)),
        "",
        "old",
        "older",
        "unread",
    ]
    keys = [b"CRUDE", b"CRUDE", b"CRUDE", "É".encode(), b"", b"\xff", None]
    return {
        "volume_files": [
            (
                n,
                f"f{gen.randrange(16)}.csv",
                random_arrival_time(),
                gen.mostly(gen.csv_file(), [""]),
            )
            for n in range(28)
        ],
        "volume_rows": [
            (*gen.volume_fields("2023-11-20", 20), random_arrival_time())
            for _ in range(900)
        ]
        + [
            (*gen.volume_fields("2023-09-01", 3), random_arrival_time())
            for _ in range(30)
        ]
        * 2,
        "feed_messages": [
            (
                gen.mostly(0, [1, 2], 0.5),
                2**33 + n,
                random_arrival_time(),
                gen.choice(keys),
                gen.payload(),
            )
            for n in range(900)
        ]
        + [
            (3, n, utc("2024-01-01"), None, payload)
            for n, payload in enumerate(ODD_PAYLOADS)
        ],
        "price_ticks": generate_series(symbols),
        "midrates": [
            (timestamp, value, name)
            for name, timestamp, value in generate_series(currencies)
        ],
        "fx_pages": [
            (n, "url", random_arrival_time(), gen.fx_page()) for n in range(80)
        ],
        "policy_pages": [
            (n, "url", random_arrival_time(), gen.policy_page()) for n in range(60)
        ],
        "quote_pages": [
            (n, gen.choice(symbols), "url", random_arrival_time(), gen.quote_page())
            for n in range(200)
        ],
        "kri_readings": [(2**33 + n, *reading) for n, reading in enumerate(readings)],
        "kri_watchlist": [(n, *gen.reading("2024-01-31", 1)) for n in range(80)],
        "kri_rules": [
            (
                name,
                thresholds.get(name, 100.0),
                gen.choice(rule_types),
                random_recipient(),
            )
            for name in indicators_with_rules
        ],
    }
