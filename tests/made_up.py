"""Builders for test extracts. All names, addresses and texts are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starwright.sources.extracts import SCHEMAS, get_extract_location

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(10,2)": pa.decimal128(10, 2),
}

EXTRACT_DATES = [date(2025, 1, day) for day in range(1, 8)]
OPEN_END_DATE = date(9999, 12, 31)


def write_extracts(folder: Path, **tables: list[tuple]) -> str:
    """Write extracts, leaving unspecified tables empty. Dates, timestamps and decimals may be passed as strings."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        columns = {}
        for index, (column, sql_type) in enumerate(
            field.split() for field in schema.split(", ")
        ):
            columns[column] = pa.array(
                [row[index] for row in tables.get(name, [])]
            ).cast(_ARROW_TYPES[sql_type])
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def write_filtered_extracts(
    folder: Path, source: str, **limits: tuple[str, date]
) -> str:
    """Copy extracts, filtering each named table by its (column, inclusive upper bound) pair."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        filters = [(limits[name][0], "<=", limits[name][1])] if name in limits else None
        pq.write_table(
            pq.read_table(get_extract_location(source, name), filters=filters),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_extracts_through_date(folder: Path, source: str, through: date) -> str:
    """Copy extracts, filtering the daily tables to extract dates on or before `through`."""
    limits = {
        name: ("extract_date", through) for name in SCHEMAS if name.endswith("_daily")
    }
    return write_filtered_extracts(folder, source, **limits)


def write_multi_file_extracts(
    folder: Path, source: str, file_slices: dict[str, slice]
) -> str:
    """Copy extracts, writing each daily table as a folder with one Parquet file per row slice."""
    for name in SCHEMAS:
        table = pq.read_table(get_extract_location(source, name))
        location = folder / f"{name}.parquet"
        if name.endswith("_daily"):
            location.mkdir(parents=True, exist_ok=True)
            for file_name, row_slice in file_slices.items():
                pq.write_table(table[row_slice], location / f"{file_name}.parquet")
        else:
            folder.mkdir(exist_ok=True)
            pq.write_table(table, location)
    return str(folder)


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    """Write each file's content to its relative path under `folder`."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


class _CollisionGenerator(random.Random):
    """Generates low-cardinality random data to trigger every kind of tie and collision."""

    # The last two sort differently by code point than by UTF-16 code unit.
    TEXTS = [
        "a",
        "A",
        "a ",
        "",
        " ",
        "UNKNOWN",
        "NA",
        "é",
        "é",
        'x,"y"\n\\',
        "～",
        "\U0001f600",
    ]
    # The first two fall in the DST gap and overlap of the test time zone.
    ODD_TIMES = [
        datetime(2024, 9, 8, 0, 30),
        datetime(2024, 4, 6, 23, 30),
        datetime(1970, 1, 1),
        datetime(2009, 12, 31, 23, 59, 59, 999999),
        datetime(2010, 1, 1),
    ]

    def maybe(self, value, probability=0.9):
        return value if self.random() < probability else None

    def text(self):
        return self.maybe(
            self.choice(self.TEXTS[:2] if self.random() < 0.6 else self.TEXTS)
        )

    def past(self):
        if self.random() < 0.1:
            return self.choice(self.ODD_TIMES)
        days_back = self.randrange(3) if self.random() < 0.4 else self.randrange(800)
        return datetime(2024, 12, 31) - timedelta(days_back) + self._time_of_day()

    def recent(self):
        if self.random() < 0.05:
            return self.choice(
                [datetime(2030, 12, 31, 23), datetime(2031, 1, 1), datetime(2052, 1, 3)]
            )
        return (
            self.past()
            if self.random() < 0.3
            else datetime(2025, 1, self.randint(1, 8)) + self._time_of_day()
        )

    def _time_of_day(self):
        return timedelta(seconds=self.choice([0, 0, 25_500, 25_500.25, 86_399.000001]))

    def hot(self, max_id):
        """Sample a skewed ID, where ID 1 is a hot key that gets about a third of all samples."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id)

    def deliveries(self, ids, probability):
        return [
            (key, day)
            for key in ids
            for day in EXTRACT_DATES
            if self.random() < probability
        ]

    def account(self, key, timestamp_fn):
        colliding_emails = [f" USER{key + 1}@example.com", "none@example.com", "", "É"]
        email = self.choice([f"user{key}@example.com"] * 4 + colliding_emails)
        return (
            key,
            self.text(),
            self.maybe(email, 0.95),
            self.maybe(self.past(), 0.95),
            self.maybe(timestamp_fn(), 0.95),
        )

    def content(self, key, timestamp_fn):
        created_at = self.maybe(timestamp_fn())
        updated_at = created_at if self.random() < 0.4 else self.maybe(timestamp_fn())
        return (
            key,
            self.maybe(self.hot(100)),
            self.text(),
            self.text(),
            self.text(),
            created_at,
            updated_at,
        )

    def attribute(self, max_id, timestamp_fn):
        name = self.choice(
            ["Categoría", "Duración"] * 4 + ["Idioma", "categoría", "Duración", None]
        )
        minutes = Decimal(
            self.choice(
                ["0", "-1", "-1.5", "0.49", "10", "10.5", "11", "11.5", "99999999.99"]
            )
        )
        return (
            self.hot(max_id),
            name,
            self.text(),
            self.maybe(minutes),
            self.maybe(timestamp_fn()),
        )

    def start(self, timestamp_fn):
        plan_ids = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 77, -1]
        return (
            self.hot(100),
            self.maybe(self.choice(plan_ids)),
            self.maybe(timestamp_fn().date()),
        )

    def plan(self, key, day):
        created_at, updated_at = (
            datetime(2022, 1, self.choice([1, 1, 1, 2]), 0, 0, 0, 120_000)
            for _ in range(2)
        )
        return (
            key,
            self.choice(["Plan"] * 5 + ["plan"]),
            self.choice([key // 2] * 5 + [3]),
            created_at,
            updated_at,
            day,
        )

    def product_version(self, key):
        start = date(2024, 6, 26) + timedelta(self.randrange(9))
        end = self.choice(
            [start + timedelta(self.choice([-3, -1, -1, 0, 0, 0, 1, 2]))] * 10
            + [OPEN_END_DATE, None]
        )
        categories = ["a", None, None, "UNKNOWN"]
        return (
            key,
            self.hot(120),
            self.text(),
            self.choice(categories),
            start,
            end,
            self.choice("0001x"),
        )

    def product(self, key):
        return key, self.text(), self.choice(["a", "A", None, "UNKNOWN"])

    def on_any_day(self, row):
        return *row, self.choice(EXTRACT_DATES)

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [self.choice(rows)] * 30
        self.shuffle(rows)
        return rows


def write_high_collision_extracts(folder: Path, seed: int) -> str:
    rng = _CollisionGenerator(seed)
    base_rows = {
        "subscription_extracts": [
            rng.plan(key, date(2024, 12, 31)) for key in range(1, 8)
        ]
        + [rng.plan(key, day) for key, day in rng.deliveries(range(2, 9), 0.6)],
        "accounts_historical": [rng.account(key, rng.past) for key in range(1, 71)],
        "accounts_daily": [
            (*rng.account(key, rng.recent), day)
            for key, day in rng.deliveries(range(1, 91), 0.35)
        ],
        "contents_historical": [rng.content(key, rng.past) for key in range(1, 301)],
        "contents_daily": [
            (*rng.content(key, rng.recent), day)
            for key, day in rng.deliveries(range(1, 451), 0.2)
        ],
        "content_attributes_historical": [
            rng.attribute(320, rng.past) for _ in range(900)
        ],
        "content_attributes_daily": [
            rng.on_any_day(rng.attribute(480, rng.recent)) for _ in range(900)
        ],
        "accounts_subscription_historical": [rng.start(rng.past) for _ in range(400)],
        "accounts_subscription_daily": [
            rng.on_any_day(rng.start(rng.recent)) for _ in range(250)
        ],
        "stg_products": [rng.product(key) for key in range(1, 140) if key % 7],
    }
    versions = [rng.product_version(key) for key in rng.sample(range(1, 10_000), 600)]
    tables = {name: rng.with_copies(rows) for name, rows in base_rows.items()}
    return write_extracts(folder, dim_products=versions, **tables)
