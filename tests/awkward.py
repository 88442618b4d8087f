"""Generate small, randomized raw tables with a high rate of edge cases.

All rows, including the malformed CSV lines, are synthetic. Values are drawn from small pools, so
ties, duplicates, overlaps and boundary cases occur naturally.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

from tests.tables import day, write_source

START = date(2024, 9, 23)
DAYS = 175

MEMBER_IDS = [0, -7, 2**53 + 1, 2**53 + 2, 2**63 - 1, *range(100, 125)]
PLANS = ["free", "free", "pro", "pro", "enterprise", "Pro", "free ", "", "a-b", "a"]
CHANNELS = ["organic", "organic", "paid", "social", "", "c", "b-c", "bouche-à-oreille"]
# The last two values sort differently by code point than by UTF-16 code unit.
FEATURES = ["log", "log", "log_photo", "Log", "", " ", "null", 'a,"b"\\', "ｈome", "🎉"]
EVENT_NAMES = ["open", "open", "start", "start", "complete", "share", "photo_open", ""]
DEVICES = ["phone", "phone", "web", "web ", ""]
# Distinct rows that collide on the insert ID (events) or the hyphenated cohort key (members).
KEY_COLLISION_EVENTS = [
    (101, START, "log_photo", "open", "2024-10-01"),
    (101, START, "log", "photo_open", "2024-10-01"),
    (102, START, "log_photo", "open", "2024-10-01"),
    (102, START, "log", "photo_open", "2025-03-01"),
]
KEY_COLLISION_MEMBER_ROWS = [(101, "a-b", "c", START), (102, "a", "b-c", START)]
OUTLIER_DATES = [date(1969, 12, 28), date(2000, 1, 1), date(2026, 2, 28)]

# Sessions cluster around the year boundary and the DST transitions in the test time zone.
SESSION_DAYS = [
    date(2024, 11, 2),
    date(2024, 11, 3),
    date(2024, 12, 31),
    date(2025, 3, 9),
]
SESSION_SECONDS = [-60, 0, 0.000001, 59.5, 1800, 1800, 3600, 5400.25, 86400, 200000]

CSV_HEADERS = [
    "member_id,event_date,feature,event_name",
    '"event_name","feature","extra","event_date","member_id"',
    "member_id,event_date,feature,event_name,feature",
    "member_id,event_date,feature",
    'member_id,"event_date,feature,event_name',
    "",
]
CSV_VALUES = {
    "member_id": ["100", "101", "102", "0100", " ", "null"],
    "event_date": [
        *(str(day(offset, START)) for offset in range(40, 60)),
        *(
            "2024-02-29",
            "1969-12-31T23:59:59",
            "2025-03-09T02:30:00",
            "2024-11-04T00:10:00Z",
        ),
        *("2024-11-04T00:10:00+05:30", "2024-11-04T23:10:00-08:00"),
        *(
            "2023-02-29",
            "2024-13-01",
            "2024-1-01",
            "2024-11-04 ",
            "04/11/2024",
            "２０２４-11-04",
        ),
        *(
            "2024-11-04T24:00:00",
            "2024-11-04T10:00",
            "2024-11-04Z",
            "2024-11-04T10:00:60",
            "",
        ),
    ],
    "feature": FEATURES,
    "event_name": EVENT_NAMES,
}
MALFORMED_CSV_LINES = [
    "",
    " ",
    ",,,",
    '1,"2',
    '1,2024-11-04,a"b,open',
    '1,2024-11-04,"a"b,open',
    "1,2",
]


def write_edge_case_source(source_dir: Path, seed: int) -> str:
    """Generate all raw tables and write them to `source_dir`."""
    generator = _EdgeCaseGenerator(seed)
    return write_source(
        source_dir,
        members=generator.rows(70, generator.listing) + KEY_COLLISION_MEMBER_ROWS,
        feature_events=generator.rows(1500, generator.event) + KEY_COLLISION_EVENTS,
        daily_metrics=generator.rows(900, generator.metrics),
        sessions=generator.rows(300, generator.session),
        subscriptions=generator.rows(150, generator.subscription),
        experiment_assignments=generator.rows(90, generator.assignment),
        event_csv_lines=generator.csv_files(),
        erasure_requests=[
            (member_id,) for member_id in (100, 100, 2**53 + 1, 107, 124, 999, None)
        ],
    )


class _EdgeCaseGenerator(random.Random):
    def rows(self, n: int, row_factory: Callable[[], tuple]) -> list[tuple]:
        rows = [row_factory() for _ in range(n)]
        return rows + self.choices(rows, k=n // 8)

    def listing(self) -> tuple:
        member_id = self._pick(MEMBER_IDS[:-3])
        signup_date = self._date()
        return (
            member_id,
            self._pick(PLANS),
            self._pick(CHANNELS),
            signup_date,
            self._loaded(signup_date),
        )

    def event(self) -> tuple:
        member_id = self._member()
        event_date = (
            self._date() if self.random() < 0.5 else day(self.randrange(40, 52), START)
        )
        return (
            member_id,
            event_date,
            self._pick(FEATURES),
            self._pick(EVENT_NAMES),
            self._loaded(event_date),
        )

    def metrics(self) -> tuple:
        metric_date = self._date()
        return (
            self._member(),
            metric_date,
            self._pick([0, -1]),
            self._pick([400]),
            self._loaded(metric_date),
        )

    def session(self) -> tuple:
        start = datetime.combine(self.choice(SESSION_DAYS), time())
        start += timedelta(minutes=30 * self.choice([*range(8), *range(44, 48)]))
        end = start + timedelta(seconds=self.choice(SESSION_SECONDS))
        return (
            self._member(),
            self._pick([start]),
            self._pick([end]),
            self._pick(DEVICES),
        )

    def subscription(self) -> tuple:
        start = day(10 * self.randrange(-1, 16), START)
        end = self.choice(
            [None, *(day(days, start) for days in (-1, 0, 9, 9, 10, 19, 90))]
        )
        auto_renew = self._pick([True, False])
        return self._member(), self._pick(PLANS), self._pick([start]), end, auto_renew

    def assignment(self) -> tuple:
        variant = self._pick(["control", "control", "Control", "treatment_a"])
        assigned_date = self._pick([day(offset, START) for offset in (0, 30, 31, 150)])
        return (
            self._member(),
            self._pick(["one", "two", "three"]),
            variant,
            assigned_date,
        )

    def csv_files(self) -> list[tuple]:
        rows = [("only a header.csv", 1, CSV_HEADERS[0])]
        for file_index, header in enumerate(CSV_HEADERS):
            records = [
                self._record(header) for _ in range(400 if file_index == 0 else 30)
            ]
            records += [header, *MALFORMED_CSV_LINES, *records[:5]]
            self.shuffle(records)
            line_no = 0
            for line in [header, *records]:
                line_no += self.choice([1, 1, 1, 4000])
                rows.append((f"_{file_index} ü+%.csv", line_no, line))
        return rows

    def _record(self, header: str) -> str:
        def generate_field(name: str) -> str:
            value = self.choice(CSV_VALUES.get(name.strip('"'), ["x"]))
            needs_quotes = '"' in value or "," in value or self.random() < 0.2
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        return ",".join(map(generate_field, header.split(",")))

    def _pick(self, values: Sequence):
        return None if self.random() < 0.06 else self.choice(values)

    def _member(self) -> int | None:
        return 100 if self.random() < 1 / 3 else self._pick(MEMBER_IDS)

    def _date(self) -> date | None:
        in_range_dates = [day(self.randrange(DAYS), START)]
        return self._pick(OUTLIER_DATES if self.random() < 0.02 else in_range_dates)

    def _loaded(self, record_date: date | None) -> datetime:
        offset = (
            self.randrange(DAYS)
            if record_date in (None, *OUTLIER_DATES)
            else (record_date - START).days
        )
        offset = min(offset + self.choice([0, 0, 0, 1, 7, 8, 14, 60]), DAYS - 5)
        return datetime.combine(
            day(offset, START), self.choice([time(), time(23, 59, 59, 999999)])
        )
