"""Tests comparing the CSV jobs with Python's codecs and parser. The edge-case and corrupt files are synthetic."""

import codecs
import csv
import io
import logging
import random
from collections import Counter, defaultdict
from hashlib import md5
from pathlib import Path

import pytest

from starwright.plans.landing import (
    CONVERSIONS,
    append_files,
    csv_contents_read,
    csv_folder_load,
    csv_reencode_utf8,
    csv_rejected_records,
    landing_accounts_merge,
)
from starwright.quality.deliveries import csv_preview, csv_schema_inference
from starwright.session import session_settings
from starwright.sources.csv_files import LandingZone, decode_csv_files
from starwright.sources.csv_records import LARGE_FILE_BYTES, split_records
from starwright.sources.extracts import DELIVERED_COLUMNS, base_table
from starwright.sources.file_tasks import copy_as_utf8
from starwright.sources.ledgers import QUARANTINE
from starwright.streaming.landing import stream_csv_ingest
from tests.csv_by_hand import decode, read_files, read_packed_files
from tests.made_up import write_files
from tests.merges_by_hand import merge_account_records
from tests.support import assert_same_rows, get_physical_plan, run_spec_query

_BOM_ENCODINGS = ("utf-8", "utf-16le", "utf-16be")
_TIMESTAMP = "2025-01-08 07:05:00"
_EDGE_CASE_CONTENTS_CSV = (
    "\n\ntitle,content_id,extra,created_at\r\n"
    f'"a, ""b""\r\n\r\nc\\",1,x,{_TIMESTAMP}.250\r'
    f' ñ ,"2","",{_TIMESTAMP}.1234567\n\n'
    '"""",-3,,\n""\n   \n'
    f"no id,,,{_TIMESTAMP}\nshort,4\nlong,5,,,\n"
    "padded, 6,,\nsigned,+7,,\nfraction,8.0,,\nhuge,9223372036854775808,,\nleast,-9223372036854775808,,\n"
    'broken,"9\n",,\nboth,,,2025-02-30 00:00:00\n'
    "day,10,,2025-01-08\nmidnight,11,,2025-01-08 24:00:00\nzone,12,,2025-01-08 07:05:00Z\n"
    '5" disk,13,,2024-09-08 00:30:00\nagain,13,,0001-01-01 00:00:00\nagain,13,,0001-01-01 00:00:00'
)


def _build_large_csv() -> bytes:
    rng, buffer = random.Random(0), io.StringIO()
    descriptions = ("".join(rng.choices('ab ,"\n', k=60)) for _ in range(16_000))
    csv.writer(buffer).writerows(
        [
            ("content_id", "description"),
            *enumerate(descriptions),
            (0, '"x",\n' * 30_000),
        ]
    )
    assert len(buffer.getvalue()) > LARGE_FILE_BYTES
    return buffer.getvalue().encode()


EDGE_CASE_FILES = {
    "plain/contents_daily.csv": _EDGE_CASE_CONTENTS_CSV.encode(),
    "same bytes/contents_daily.csv": _EDGE_CASE_CONTENTS_CSV.encode(),
    "latin/contents_daily.csv": _EDGE_CASE_CONTENTS_CSV.encode("latin-1"),
    "little/contents_daily.csv": codecs.BOM_UTF16_LE
    + _EDGE_CASE_CONTENTS_CSV.encode("utf-16le"),
    "big/contents_daily.csv": codecs.BOM_UTF16_BE
    + _EDGE_CASE_CONTENTS_CSV.replace("ñ", "\U0001f600").encode("utf-16be"),
    "stray/contents_daily.csv": codecs.BOM_UTF8
    + b"content_id,title\n1,a\xff\xe2\x82b\n",
    "large/contents_daily.csv": _build_large_csv(),
    "contents_daily.csv": b"content_id\n",
    "old_contents_daily.csv": b"content_id\n1\n",
    "año 100%/subscriptions_daily.csv": b"",
    "blank/subscriptions_daily.csv": b"\n",
    "quota/subscriptions_daily.csv": b"subscription_id,max_contents_per_month\n1,2147483647\n2,2147483648\n",
    "content_attributes_daily.csv": b"content_id,decimal_value\n1,-1.5\n2,1.500\n3,1.005\n4,100000000\n5,.5\n6,1e2\n",
    "kinds.csv": f"a,b,c,d,e,f\n1,1,2025-01-08,2025-01-08,1,\n-2,2.5,2024-02-29,{_TIMESTAMP},2025-01-08,\n\t x \n".encode(),
    "empty.csv": codecs.BOM_UTF8,
    "_site/contents_daily.csv": b"content_id\n21\n",
    "_site/.old [1]/contents_daily.csv": b"content_id\n22\n",
    "_site/subscriptions_daily.csv": b"",
    "_site=2/contents_daily.csv": b"content_id\n23\n",
    "plain/_extra.csv": b"content_id\n24\n",
    "_site/.extra.csv": b"content_id\n25\n",
    "_SUCCESS": b"",
    "notes.txt": b"content_id\n1\n",
    "contents_daily.CSV": b"content_id\n1\n",
    "contents_daily.csv.tmp": b"content_id\n1\n",
}


@pytest.fixture(scope="module", params=["realistic_packed", "odd_loose"])
def landing(request, sample, tmp_path_factory):
    """Return a landing folder and its files as parsed by the reference implementation."""
    if request.param == "odd_loose":
        return write_files(
            tmp_path_factory.mktemp("landing") / "the inbox", EDGE_CASE_FILES
        ), read_files(EDGE_CASE_FILES)
    return sample, read_packed_files(sample)


def assert_base_tables_match_files(warehouse, files):
    for table in {file.table for file in files}:
        stored_df = warehouse.read(base_table(table))
        rows = [
            {**row, "file_path": file.path}
            for file in files
            if file.table == table
            for row in file.accepted
        ]
        assert {name for row in rows for name in row} <= set(stored_df.columns)
        assert_same_rows(
            stored_df, [[row.get(name) for name in stored_df.columns] for row in rows]
        )
    quarantined_df = warehouse.read(QUARANTINE).select("file_path", "reason")
    assert_same_rows(
        quarantined_df,
        [(file.path, reason) for file in files for reason in file.reasons],
    )


def build_conversion_record(path, encoding, text):
    data = codecs.BOM_UTF8 + text.encode()
    return path, encoding, text.count("\ufffd"), len(data), md5(data).hexdigest()


def get_converted_folder(warehouse):
    return Path(warehouse.snapshot().notes(CONVERSIONS)["folder"].removeprefix("file:"))


def test_reencoding_writes_utf8_files_and_is_idempotent(
    spark, landing, warehouse, target
):
    source, files = landing
    converted_df = csv_reencode_utf8(spark, source, target)
    assert_same_rows(
        converted_df,
        [
            build_conversion_record(file.path, file.encoding, file.text)
            for file in files
        ],
    )
    folder = get_converted_folder(warehouse)
    written_files = {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }
    assert written_files == {
        file.path: codecs.BOM_UTF8 + file.text.encode() for file in files
    }
    assert_same_rows(
        csv_reencode_utf8(spark, str(folder)).drop("source_encoding"),
        converted_df.drop("source_encoding"),
    )


def test_file_metrics_use_partial_aggregation_outside_write_task(spark, tmp_path):
    # The corrupt text is synthetic test data.
    texts = ["é\ufffd\n", "", "\ufffd😀\ufffd\n"]
    parts = [("a.csv", "utf-8", part_no, text) for part_no, text in enumerate(texts)]
    parts = spark.createDataFrame(
        parts[::-1],
        "file_path STRING, source_encoding STRING, part_no LONG, text STRING",
    )
    converted_df = copy_as_utf8(parts, str(tmp_path))
    assert "partial_sum(octet_length(" in get_physical_plan(converted_df)
    assert_same_rows(
        converted_df, [build_conversion_record("a.csv", "utf-8", "".join(texts))]
    )


def test_decoding_random_bytes_matches_python(spark, extracts_of):
    rng = random.Random(0)
    boms = [b"", codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE]
    edge_bytes = b"\x00\r\na\x80\x90\xa0\xbb\xbf\xc0\xc3\xd8\xdb\xdc\xdf\xe0\xed\xef\xf0\xf4\xfd\xfe\xff"
    files = {
        f"{n}.csv": rng.choice(boms)
        + bytes(rng.choices(edge_bytes, k=rng.randrange(9)))
        for n in range(4000)
    }
    expected = [
        build_conversion_record(path, *decode(data)) for path, data in files.items()
    ]
    assert_same_rows(
        csv_reencode_utf8(spark, extracts_of(csv_files=list(files.items()))), expected
    )


def test_reencoding_prevents_path_traversal(spark, extracts_of, warehouse, target):
    csv_reencode_utf8(
        spark,
        extracts_of(csv_files=[("../../up.csv", b"a"), ("/top.csv", b"a")]),
        target,
    )
    written_paths = list(Path(target).parent.rglob("*.csv"))
    assert len(written_paths) == 2
    assert all(
        path.is_relative_to(get_converted_folder(warehouse)) for path in written_paths
    )


def test_folder_load_is_idempotent(spark, landing, warehouse, target, caplog):
    source, files = landing
    counts = defaultdict(Counter)
    for file in files:
        counts[file.table].update(
            files=1, loaded=len(file.accepted), rejected=len(file.reasons)
        )
    with caplog.at_level(logging.INFO, logger="starwright"):
        csv_folder_load(spark, source, target)
    assert "first rows of contents_daily" in caplog.text
    assert_same_rows(
        csv_folder_load(spark, source, target),
        [(name, *stats.values()) for name, stats in counts.items()],
    )
    assert_base_tables_match_files(warehouse, files)


def test_content_files_are_read_by_header_name(spark, landing):
    source, files = landing
    rows = (
        (file.path, row)
        for file in files
        if file.table == "contents_daily"
        for row in file.accepted
    )
    expected = [
        (path, *map(row.get, DELIVERED_COLUMNS["contents_daily"])) for path, row in rows
    ]
    assert_same_rows(csv_contents_read(spark, source), expected)


def test_rejected_records_are_counted_by_their_first_reason(spark, landing):
    source, files = landing
    expected = Counter((file.path, reason) for file in files for reason in file.reasons)
    assert {reason for _, reason in expected} == {
        "field_count",
        "bad_value",
        "missing_id",
    }
    assert_same_rows(
        csv_rejected_records(spark, source),
        [(*key, count) for key, count in expected.items()],
    )


def test_column_types_are_inferred_from_all_values(spark, landing):
    source, files = landing
    assert_same_rows(
        csv_schema_inference(spark, source),
        [row for file in files for row in file.inferred_columns()],
    )


def test_preview_shows_first_five_lines(spark, landing):
    source, files = landing
    expected = [
        (file.path, line_no, line.strip(" \t\n"))
        for file in files
        for line_no, line in enumerate(io.StringIO(file.text).readlines()[:5], start=1)
    ]
    assert_same_rows(csv_preview(spark, source), expected)


def test_stream_ingests_each_file_exactly_once(spark, landing, warehouse, target):
    source, files = landing
    stream_csv_ingest(spark, source, target)
    log_df = stream_csv_ingest(spark, source, target)
    assert_same_rows(
        log_df,
        [
            (file.path, file.table, len(file.accepted), len(file.reasons))
            for file in files
        ],
    )
    assert_base_tables_match_files(warehouse, files)


@pytest.mark.parametrize("task_bytes", ["23", "150"])
def test_files_split_across_tasks_load_same_rows(
    spark, tmp_path, warehouse, task_bytes
):
    files = {
        path: data
        for path, data in EDGE_CASE_FILES.items()
        if len(data) < LARGE_FILE_BYTES
    }
    files["wide_letters.csv"] = ("content_id,word\n" + "1,é€\U0001f600\n" * 40).encode()
    files["latin_at_last.csv"] = files["wide_letters.csv"] + b"2,\xf1"
    files["stray_quote.csv"] = (
        b'content_id,title\n0,a 5" disk\n' + b'1,"two\nlines"\n' * 30
    )
    files["only_header.csv"] = b"x" * 200
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        parts_df = LandingZone(spark, write_files(tmp_path / "landing", files)).parts()
    assert parts_df.filter("file_path = 'wide_letters.csv'").count() > 2
    with warehouse.release() as release:
        append_files(release, parts_df)
    assert_base_tables_match_files(warehouse, read_files(files))


@pytest.mark.parametrize("task_bytes", ["9", "40"])
def test_results_are_independent_of_split_size_for_any_quoting_and_encoding(
    spark, tmp_path, task_bytes
):
    rng = random.Random(task_bytes)
    fragments = [
        "a",
        ",",
        "\n",
        "\r\n",
        '"',
        '""',
        '5" disk',
        '"x\ny"',
        '"\n\n\n\n\n\n"',
        "ñ",
        "\u0a00\u0100\u0a0a😊",
    ]
    encodings = [
        (b"", "utf-8"),
        (b"", "latin-1"),
        *(("\ufeff".encode(codec), codec) for codec in _BOM_ENCODINGS),
    ]
    files = {
        f"{i} {{é}}+.csv": bom
        + "".join(rng.choices(fragments, k=rng.randrange(25))).encode(codec, "replace")
        for i, (bom, codec) in enumerate(encodings * (int(task_bytes) // 4))
    }
    source = write_files(tmp_path / "landing", files)

    def collect_results():
        records_df = split_records(
            decode_csv_files(LandingZone(spark, source).parts()).select(
                "file_path", "text"
            )
        )
        records_df = records_df.filter("record IS NOT NULL").selectExpr(
            "file_path", "to_json(header)", "record"
        )
        return [
            df.toArrow()
            for df in (
                records_df,
                csv_preview(spark, source),
                csv_reencode_utf8(spark, source),
            )
        ]

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        split_results = collect_results()
    for actual, expected in zip(split_results, collect_results(), strict=True):
        assert_same_rows(actual, expected)


def test_stream_resumes_after_batch_load_with_schema_evolution(
    spark, tmp_path, warehouse, target
):
    landing_path = write_files(tmp_path / "landing", {"1/pets.csv": "account_id\n1\n"})
    csv_folder_load(spark, landing_path, target)
    for path, text in {
        "2/pets.csv": "kind,account_id\ncat,2\n",
        "3/pets.csv": "account_id\n3\n",
    }.items():
        stream_csv_ingest(
            spark, write_files(tmp_path / "landing", {path: text}), target
        )
    expected = [
        ("1/pets.csv", 1, None),
        ("2/pets.csv", 2, "cat"),
        ("3/pets.csv", 3, None),
    ]
    assert_same_rows(warehouse.read(base_table("pets")), expected)


def test_folder_load_preserves_log_entries_for_other_tables(
    spark, extracts_of, warehouse, target
):
    pets_source = extracts_of(csv_files=[("pets.csv", b"account_id\n1\nx\n")])
    csv_folder_load(spark, pets_source, target)
    toys_summary_df = csv_folder_load(
        spark, extracts_of(csv_files=[("toys.csv", b"account_id\n2\n")]), target
    )
    assert_same_rows(toys_summary_df, [("toys", 1, 1, 0)])
    assert_same_rows(warehouse.read(QUARANTINE), [("pets.csv", "bad_value", "x")])
    stream_csv_ingest(spark, pets_source, target)
    assert_same_rows(warehouse.read(base_table("pets")), [("pets.csv", 1)])


def test_malformed_quotes_and_headers_do_not_affect_other_records(
    spark, extracts_of, warehouse, target
):
    files = [
        ("quotes.csv", b'account_id,b\n"open,1,2\n3,4\n'),
        ("headless/quotes.csv", b"5,6\n7,8\n"),
        ("names.csv", b"account_id,a,A,,file_path,x.`y z\n0,1,2,3,4,5\n"),
    ]
    csv_folder_load(spark, extracts_of(csv_files=files), target)
    assert_same_rows(warehouse.read(base_table("quotes")), [("quotes.csv", 3, "4")])
    assert_same_rows(
        warehouse.read(base_table("names")), [("names.csv", 0, "1", "2", "3", "4", "5")]
    )
    assert_same_rows(
        warehouse.read(QUARANTINE),
        [
            ("quotes.csv", "field_count", '"open,1,2'),
            ("headless/quotes.csv", "missing_id", "7,8"),
        ],
    )


def test_empty_landing_folder_loads_nothing(spark, empty):
    assert csv_folder_load(spark, empty).isEmpty()
    assert stream_csv_ingest(spark, empty).isEmpty()


def test_landing_accounts_merge_is_idempotent(spark, sample, target):
    versions = run_spec_query(sample, "dim_accounts_load").to_pylist()
    account_files = (
        file for file in read_packed_files(sample) if file.table == "accounts_daily"
    )
    merge_account_records(
        versions, [row for file in account_files for row in file.accepted]
    )
    for _ in range(2):
        merged_df = landing_accounts_merge(spark, sample, target)
        assert_same_rows(
            merged_df,
            [[version[name] for name in merged_df.columns] for version in versions],
        )
