"""Generate a small fleet dataset with a high proportion of edge cases.

All data is synthetic, including the corrupt values. Timestamps fall on a coarse grid so that rides and tasks often
tie. The data is skewed: one vehicle, one QR code, one delivered key, one lookup and one duplicated request each
account for about a third of their table.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

from kerbside.schemas import FEEDS, Feed
from tests.building import at, padded, write_fleet

VEHICLES = [
    padded(name)
    for name in ("v", "V", "é", "😀", "￮", 'say "hi", ok', *map(str, range(24)))
] + ["CODE01", ""]
CODES = [f"CODE{number:02}" for number in range(60)] + ["code01", "😀😀😀😀😀😀"]

BAD_TEXT = {
    "text": [None, "", "short", " " + padded("x"), "x" * 4000, "😀" * 10],
    "timestamp": [
        None,
        "",
        "2024",
        "12:30",
        "2024-04-31 10:00:00 UTC",
        "2023-02-29 10:00:00 UTC",
        "2024-04-01 24:00:00 UTC",
        "2024-04-01 23:59:60 UTC",
        "0000-01-01 00:00:00 UTC",
        "2024-04-01 10:00:00.1234567 UTC",
        "2024-04-01 10:00:00. UTC",
        "2024-04-01T10:00:00 UTC",
        "2024-04-01 10:00:00",
        "2024-04-01 10:00:00 UTC ",
        "２０２４-04-01 10:00:00 UTC",
    ],
    "decimal": [
        "",
        "1,5",
        "1e3",
        "+1",
        ".5",
        "5.",
        " 1",
        "NaN",
        "١",
        "1" * 21,
        "0." + "1" * 19,
        "-",
    ],
}
BAD_LINES = [
    "",
    "\r",
    "a,b",
    '"open,b,c,d',
    'a"b,c,d,e',
    '"a"b,c,d,e',
    "," * 12,
    ' "a",b,c,d,e',
]


class EdgeCaseFleet:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.line_ids = count(1, 3)

    def write(self, folder: Path) -> str:
        row_counts = {"deployment": 110, "pickup": 90, "ride": 600}
        stored = {
            feed: [
                self._record(feed, number) for number in range(row_counts[feed.name])
            ]
            for feed in FEEDS
        }
        tables = {feed.table.name: rows for feed, rows in stored.items()}
        tables |= {
            feed.staging_name: self._deliveries(feed, stored[feed], faulty_days={1, 4})
            for feed in FEEDS
        }
        tables["csv_lines"] = [
            line for feed in FEEDS for line in self._files(feed, stored[feed])
        ]
        tables["csv_lines"].append(
            (next(self.line_ids), date(2024, 5, 1), "Ride", "not,a,known,feed")
        )
        tables["qr_codes"] = [
            (code, self._skewed(VEHICLES)) for code in self.random.sample(CODES, 25)
        ]
        tables["lookup_requests"] = self._requests()
        return write_fleet(
            folder,
            **{
                name: self.random.sample(rows, len(rows))
                for name, rows in tables.items()
            },
        )

    def _skewed(self, values: list):
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def _time(self) -> datetime:
        hours = 12 * self.random.randrange(24) + self.random.choice([0, 0, 0, 1, 2])
        return at(hours) + timedelta(
            microseconds=self.random.choice([0, 0, 0, 0, 0, 1, -1, 250_000])
        )

    def _coordinate(self, centre: str) -> Decimal | None:
        choice = self.random.choice
        jittered = (
            Decimal(centre)
            + Decimal(self.random.randrange(-6, 6)) / 500
            - choice([0, 0, Decimal("1e-18")])
        )
        return choice(
            [jittered] * 40 + [None, Decimal(0), Decimal("146.25"), Decimal("-0.001")]
        )

    def _record(self, feed: Feed, number: int) -> tuple:
        choice = self.random.choice
        # Each feed omits a few vehicles, and record IDs are reused across feeds.
        vehicle = self._skewed(
            [
                name
                for index, name in enumerate(VEHICLES)
                if (index + 1) % (len(feed.columns) + 3)
            ]
        )
        key = padded(f"{'kKé'[number % 3]}{number // 3}")
        start = self._time()
        end = start + timedelta(
            minutes=choice([0, -0.5, -720, 7.25, 11, 23, 60, 720, 1440, 4320])
        )
        if feed.name == "deployment":
            return key, vehicle, start, end
        if feed.name == "pickup":
            return (
                key,
                vehicle,
                CODES[VEHICLES.index(vehicle) + choice([0, 0, 0, 1, -1])],
                start,
                end,
            )
        origin = (self._coordinate("48.5"), self._coordinate("-2.5"))
        destination = choice(
            [origin, *[(self._coordinate("48.5"), self._coordinate("-2.5"))] * 4]
        )
        amount = choice(
            [
                None,
                *map(
                    Decimal,
                    ("0", "-1.5", "2", "2", "2", "3.25", "7", "1.000000000000000001"),
                ),
            ]
        )
        return key, vehicle, start, end, *origin, *destination, amount

    def _as_text(self, value) -> str | None:
        if isinstance(value, datetime):
            formatted = f"{value:%Y-%m-%d %H:%M:%S.%f}"
            return (
                self.random.choice([formatted, formatted.rstrip("0").rstrip(".")])
                + " UTC"
            )
        if isinstance(value, Decimal):
            return self.random.choice([f"{value:f}", f"{value:.18f}"])
        return value

    def _deliveries(
        self, feed: Feed, stored: list[tuple], faulty_days: set[int]
    ) -> list[tuple]:
        record_numbers = list(range(len(stored) + 50, len(stored) - 15, -1))
        rows = []
        for day in range(6):
            records = [
                self._record(feed, self._skewed(record_numbers)) for _ in range(25)
            ] + self.random.sample(stored, 3)
            raw_rows = [
                [*map(self._as_text, record)]
                for record in records
                if len(record[1]) == 20
            ]
            raw_rows += [
                raw_rows[0],
                feed.columns,
                [None, *raw_rows[1][1:]],
                [feed.key] + [None] * (len(feed.columns) - 1),
            ]
            if day in faulty_days:
                raw_rows += [
                    self._corrupted(feed, self.random.choice(raw_rows))
                    for _ in range(60)
                ]
            self.random.shuffle(raw_rows)
            rows += [
                (date(2024, 4, 6) + timedelta(days=2 * day), *raw_row)
                for raw_row in raw_rows
            ]
        # Give later deliveries lower line IDs, since line IDs only define the order within a delivery.
        return [(next(self.line_ids), *row) for row in reversed(rows)]

    def _corrupted(self, feed: Feed, raw_row: list) -> list:
        corrupted_row = list(raw_row)
        for index in self.random.sample(
            range(len(raw_row)), self.random.choice([1, 1, 2, 3])
        ):
            corrupted_row[index] = self.random.choice(
                BAD_TEXT[feed.table.fields[index].kind]
            )
        return corrupted_row

    def _files(self, feed: Feed, stored: list[tuple]) -> list[tuple]:
        def format_field(value: str | None, always_quote: bool) -> str:
            if value is None:
                return ""
            needs_quotes = always_quote or not value or set(value) & set('",')
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        def format_line(day: date, raw_row: list) -> str:
            return ",".join(
                format_field(value, always_quote=day.day % 4 == 0) for value in raw_row
            ) + "\r" * (day.day > 10)

        faulty_days = {"deployment": {1}, "pickup": {2}, "ride": {5}}[feed.name]
        lines = [
            (line_id, day, feed.name, format_line(day, raw_row))
            for line_id, day, *raw_row in self._deliveries(feed, stored, faulty_days)
            if (feed.name, day) != ("pickup", date(2024, 4, 12))
        ]
        if feed.name != "ride":
            lines += [
                (next(self.line_ids), date(2024, 4, 6), feed.name, bad_line)
                for bad_line in BAD_LINES
            ]
        return lines

    def _requests(self) -> list[tuple]:
        lookups = [
            *VEHICLES,
            *CODES,
            None,
            "",
            " CODE01",
            padded("unknown"),
            "x" * 5000,
        ]
        endpoints = ["api"] * 5 + ["report"] * 4 + ["API"]
        requests = [
            (
                request_id,
                self._time(),
                self.random.choice(endpoints),
                self._skewed(lookups),
            )
            for request_id in range(400)
        ]
        return requests + self.random.sample(requests, 20) + [requests[0]] * 200
