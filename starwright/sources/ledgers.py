"""Audit tables that track quarantined records, loaded files and files applied to the star schema."""

from pyspark.sql.types import DateType, LongType, StringType

from starwright.sources.tables import Table, optional, required

_FILE_PATH = required(
    "file_path", StringType(), "The file's path inside the landing folder"
)

QUARANTINE = Table(
    "csv_quarantine",
    (
        _FILE_PATH,
        required(
            "reason",
            StringType(),
            "Why the record can't be loaded, such as field_count or bad_value",
        ),
        required("record", StringType(), "The record's text as it was delivered"),
    ),
    key=(),
)

LOAD_LOG = Table(
    "csv_load_log",
    (
        _FILE_PATH,
        required("table_name", StringType(), "The base table that the file belongs to"),
        required(
            "rows_loaded", LongType(), "Records of the file that are in that table"
        ),
        required(
            "rows_rejected", LongType(), "Records of the file that are in quarantine"
        ),
    ),
    key=("file_path",),
)

LOAD_DATES = Table(
    "csv_load_dates",
    (
        _FILE_PATH,
        optional(
            "load_date",
            DateType(),
            "The day of delivery that was given when the file was loaded",
        ),
    ),
    key=("file_path",),
)

APPLIED_FILES = Table("star_applied_files", (_FILE_PATH,), key=("file_path",))
