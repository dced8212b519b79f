"""Tests for dialect detection and loading of CSV files from unknown sources. All file contents are synthetic."""

import csv
import io
import itertools
from datetime import date, datetime

import pytest

from starwright.plans.landing import INFERRED_TABLES, csv_inferred_load, inferred_table
from starwright.quality.deliveries import csv_dialect_detection
from starwright.session import session_settings
from starwright.sources.csv_files import LandingZone
from starwright.sources.csv_inference import (
    DATE_FORMATS,
    DELIMITERS,
    QUOTES,
    detect_dialects,
    get_parse_candidates,
)
from starwright.sources.extracts import base_table
from tests.csv_by_hand import read_files
from tests.made_up import write_files
from tests.support import assert_same_rows, source_rows

SPANISH = "¿Qué canción oyó el pingüino? Mañana habrá más música en el jardín"
RUSSIAN = "Съешь ещё этих мягких французских булок да выпей чаю"
SAMPLE_TEXT_BY_ENCODING = {
    "utf-8": SPANISH,
    "utf-16le": SPANISH,
    "utf-16be": "Plain letters only",
    "iso-8859-1": SPANISH,
    "cp1252": "Le cœur déçu – “très tôt” pour 5 €",
    "cp850": SPANISH,
    "mac-roman": SPANISH,
    "cp1250": "Zażółć gęślą jaźń, są ściśle związane",
    "iso-8859-2": "Příliš žluťoučký kůň úpěl ďábelské ódy",
    "cp1254": "Pijamalı hasta yağız şoföre çabucak güvendi",
    "cp1251": RUSSIAN,
    "koi8-r": RUSSIAN,
    "cp866": RUSSIAN,
    "cp1253": "Ξεσκεπάζω την ψυχοφθόρα βδελυγμία",
}
TIMESTAMPS = [datetime(2025, 1, 8, 7, 5), datetime(2024, 12, 31, 23, 59)]


def _to_csv_bytes(rows, encoding, delimiter, quote, date_format):
    timestamp_format = (
        date_format.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")
        + " %H:%M:%S"
    )
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=delimiter, quotechar=quote)
    writer.writerow(["number", "remark", "amount", "sent"])
    writer.writerows([*row[:-1], row[-1].strftime(timestamp_format)] for row in rows)
    return buffer.getvalue().encode(encoding)


@pytest.fixture
def foreign(extracts_of):
    """Return a landing directory with one file per dialect, and a mapping of each path to its dialect and rows."""
    date_formats = itertools.cycle(DATE_FORMATS)
    files = {}
    for i, (encoding, delimiter, quote) in enumerate(
        itertools.product(SAMPLE_TEXT_BY_ENCODING, DELIMITERS, QUOTES)
    ):
        rows = [
            (1, SAMPLE_TEXT_BY_ENCODING[encoding], 2.5, TIMESTAMPS[0]),
            (2, 'it\'s; "a",\tb|c\nd', -3.0, TIMESTAMPS[1]),
        ]
        files[f"{i}/remarks.csv"] = (
            encoding,
            delimiter,
            quote,
            next(date_formats),
        ), rows
    return (
        extracts_of(
            csv_files=[
                (path, _to_csv_bytes(rows, *dialect))
                for path, (dialect, rows) in files.items()
            ]
        ),
        files,
    )


def test_every_dialect_is_detected(spark, foreign):
    source, files = foreign
    expected = [
        (path, *dialect, False, 4, 2, 2) for path, (dialect, _) in files.items()
    ]
    assert_same_rows(csv_dialect_detection(spark, source), expected)


def test_rows_round_trip_through_every_dialect(spark, foreign, warehouse, target):
    source, files = foreign
    assert_same_rows(
        csv_inferred_load(spark, source, target),
        [("remarks", len(files), 2 * len(files), 0)],
    )
    loaded_df = warehouse.read(inferred_table("remarks"))
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "string",
        "bigint",
        "string",
        "double",
        "timestamp_ntz",
    ]
    assert_same_rows(
        loaded_df, [(path, *row) for path, (_, rows) in files.items() for row in rows]
    )


def test_large_file_is_split_and_detection_uses_trailing_records(
    spark, tmp_path, warehouse, target
):
    rows = [(i, "plain", 0.5, TIMESTAMPS[0]) for i in range(80)]
    rows += [
        (i, 'it\'s; "a",\tb|c\n\nd\ne', -3.0, TIMESTAMPS[0]) for i in range(80, 160)
    ]
    delimiter_quote_pairs = itertools.cycle(itertools.product(DELIMITERS, QUOTES))
    files = {}
    for encoding, (delimiter, quote) in zip(
        SAMPLE_TEXT_BY_ENCODING, delimiter_quote_pairs
    ):
        last_row = (160, SAMPLE_TEXT_BY_ENCODING[encoding], 2.5, TIMESTAMPS[1])
        files[f"{encoding}/remarks.csv"] = (encoding, delimiter, quote, "MM/dd/yyyy"), [
            *rows,
            last_row,
        ]
    files["small/remarks.csv"] = ("cp850", ";", '"', "MM/dd/yyyy"), [
        (0, SPANISH, 2.5, TIMESTAMPS[1])
    ]
    source = write_files(
        tmp_path / "in",
        {
            path: _to_csv_bytes(file_rows, *dialect)
            for path, (dialect, file_rows) in files.items()
        },
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        candidates_df = get_parse_candidates(LandingZone(spark, source))
        csv_inferred_load(spark, source, target)
    assert candidates_df.filter("length(text) > 2500").isEmpty()
    expected = [
        (path, *dialect, False, 4, len(file_rows), len(file_rows))
        for path, (dialect, file_rows) in files.items()
    ]
    assert_same_rows(detect_dialects(candidates_df).drop("date_formats"), expected)
    loaded_df = warehouse.read(inferred_table("remarks"))
    assert_same_rows(
        loaded_df,
        [(path, *row) for path, (_, file_rows) in files.items() for row in file_rows],
    )


def test_inferred_load_is_lossless_and_does_not_write_base_tables(
    spark, extracts_of, warehouse, target
):
    rows = [
        (
            "12345678901234567890",
            "00123",
            "9007199254740993",
            "2025-01-08 07:05:00.1234567",
            "0.25",
            "0",
        ),
        (
            "12345678901234567891",
            "7",
            "0.5",
            "2025-01-08 07:05:00",
            "10",
            "9007199254740993",
        ),
    ]
    text = "\n".join(map(",".join, ["abcdef", *rows]))
    csv_inferred_load(
        spark, extracts_of(csv_files=[("accounts_daily.csv", text.encode())]), target
    )
    loaded_df = warehouse.read(inferred_table("accounts_daily")).select(*"abcdef")
    assert_same_rows(
        loaded_df, [(*row[:4], float(row[4]), int(row[5])) for row in rows]
    )
    assert not warehouse.has(base_table("accounts_daily"))


def test_ambiguous_date_is_resolved_from_other_files_or_quarantined(
    spark, extracts_of, warehouse, target
):
    dates_by_path = {
        "us/orders.csv": "01/02/2025",
        "us/old/orders.csv": "01/03/2025",
        "us/visits.csv": "01/31/2025",
        "de/orders.csv": "31/01/2025",
        "ca/orders.csv": "12/31/2025",
        "unknown/visits.csv": "01/04/2025",
        "unknown/orders.csv": "01/02/2025\n05/05/2025",
    }
    files = [
        (path, f"day\n{date_text}".encode())
        for path, date_text in dates_by_path.items()
    ]
    csv_inferred_load(spark, extracts_of(csv_files=files), target)
    order_dates = [
        date(2025, *month_day)
        for month_day in ((1, 2), (1, 3), (1, 31), (12, 31), (5, 5))
    ]
    assert_same_rows(
        warehouse.read(inferred_table("orders")).select("day"), zip(order_dates)
    )
    assert_same_rows(
        warehouse.read(inferred_table("visits")).select("day"),
        zip([date(2025, 1, 31), date(2025, 1, 4)]),
    )
    quarantined_df = warehouse.read(INFERRED_TABLES.quarantine)
    assert_same_rows(
        quarantined_df, [("unknown/orders.csv", "ambiguous_date", "01/02/2025")]
    )


def test_undetermined_dialect_options_use_defaults_or_are_flagged(spark, extracts_of):
    files = [
        ("empty.csv", b""),
        ("single.csv", b"name\nO'Brien\n"),
        ("either.csv", b"a;day\n1;01/02/2025\n2\n"),
    ]
    assert_same_rows(
        csv_dialect_detection(spark, extracts_of(csv_files=files)),
        [
            ("empty.csv", "utf-8", ",", '"', None, False, 0, 0, 0),
            ("single.csv", "utf-8", ",", '"', None, False, 1, 1, 1),
            ("either.csv", "utf-8", ";", '"', "dd/MM/yyyy", True, 2, 2, 1),
        ],
    )


def test_detects_dialects_of_realistic_deliveries(spark, large_sample):
    files = read_files(
        {
            row["file_path"]: row["file_bytes"]
            for row in source_rows(large_sample, "csv_files")
        }
    )
    detected_df = csv_dialect_detection(spark, large_sample)
    assert_same_rows(
        detected_df.select(
            "file_path", "encoding", "delimiter", "quote", "columns", "records"
        ),
        [
            (file.path, file.encoding, ",", '"', len(file.header), len(file.records))
            for file in files
        ],
    )
