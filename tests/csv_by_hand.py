"""Reference CSV reader built on Python's codecs and csv modules, used to validate the Spark jobs."""

import codecs
import csv
import io
import re
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from tests.support import source_rows

csv.field_size_limit(1 << 30)

_BOMS = {
    codecs.BOM_UTF8: ("utf-8-bom", "utf-8"),
    codecs.BOM_UTF16_LE: ("utf-16le", "utf-16le"),
    codecs.BOM_UTF16_BE: ("utf-16be", "utf-16be"),
}

# Maps each data type to its (regex pattern, converter, integer range bound).
_TYPES = {
    "bigint": (r"-?\d+", int, 2**63),
    "int": (r"-?\d+", int, 2**31),
    "double": (r"-?\d+(\.\d+)?", float, None),
    "decimal": (r"-?0*\d{1,8}(\.\d\d?0*)?", Decimal, None),
    "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat, None),
    "time": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?", datetime.fromisoformat, None),
    "timestamp": (
        r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d+)?)?",
        datetime.fromisoformat,
        None,
    ),
    "string": (r"(?s).*", str, None),
}


def decode(data: bytes) -> tuple[str, str]:
    for bom, (name, codec) in _BOMS.items():
        if data.startswith(bom):
            encoding = name
            text = data[len(bom) :].decode(codec, "replace")
            break
    else:
        try:
            encoding, text = "utf-8", data.decode()
        except UnicodeDecodeError:
            encoding, text = "iso-8859-1", data.decode("latin-1")
    return encoding, re.sub("\r\n?", "\n", text)


def parse_value(text: str, data_type: str):
    """Parse the text as the given data type, returning None if it is invalid or out of range."""
    pattern, convert, bound = _TYPES[data_type]
    if not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        value = convert(text)
    except ValueError:
        return None
    return value if bound is None or -bound <= value < bound else None


def _get_declared_type(column: str) -> str:
    column_types = {
        "start_date": "date",
        "decimal_value": "decimal",
        "max_contents_per_month": "int",
    }
    return column_types.get(column) or {"_id": "bigint", "_at": "time"}.get(
        column[-3:], "string"
    )


@dataclass
class ReferenceCsvFile:
    path: str
    encoding: str
    text: str

    def __post_init__(self):
        self.table = self.path.rpartition("/")[2].removesuffix(".csv")
        self.header, *self.records = [
            row for row in csv.reader(io.StringIO(self.text)) if row
        ] or [[]]
        results = [self._read(record) for record in self.records]
        self.accepted = [result for result in results if isinstance(result, dict)]
        self.reasons = [result for result in results if isinstance(result, str)]

    def _read(self, record: list[str]) -> dict | str:
        if len(record) != len(self.header):
            return "field_count"
        non_empty_fields = [
            (name, text) for name, text in zip(self.header, record, strict=True) if text
        ]
        row = {
            name: parse_value(text, _get_declared_type(name))
            for name, text in reversed(non_empty_fields)
        }
        if None in row.values():
            return "bad_value"
        id_columns = [
            name
            for name in ("content_id", "account_id", "subscription_id")
            if name in self.header
        ]
        return row if id_columns and id_columns[0] in row else "missing_id"

    def inferred_columns(self):
        for index, name in enumerate(self.header):
            values = [
                record[index]
                for record in self.records
                if len(record) == len(self.header) and record[index]
            ]
            candidates = ("bigint", "double", "date", "timestamp") if values else ()
            valid_types = (
                dtype
                for dtype in candidates
                if all(parse_value(text, dtype) is not None for text in values)
            )
            yield self.path, index + 1, name, next(valid_types, "string"), len(values)


def read_files(files: dict[str, bytes]) -> list[ReferenceCsvFile]:
    return [
        ReferenceCsvFile(path, *decode(data))
        for path, data in files.items()
        if path.endswith(".csv")
    ]


def read_packed_files(source: str) -> list[ReferenceCsvFile]:
    return read_files(
        {
            row["file_path"]: row["file_bytes"]
            for row in source_rows(source, "csv_files")
        }
    )
