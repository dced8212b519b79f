"""Strict parsing of typed values from strings.

Spark's casts accept padding, partial dates and time zone suffixes. Here a value must match the expected format
exactly, so that upstream format drift is detected instead of silently coerced.
"""

from pyspark.sql import Column

_INTEGER_PATTERN = r"-?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Expected format per type, e.g. 12, 12.5, 2025-01-08 and 2025-01-08 07:05:00 with optional fractional seconds.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": rf"{_INTEGER_PATTERN}(\.[0-9]+)?",
    "decimal(10,2)": rf"{_INTEGER_PATTERN}(\.[0-9]{{1,2}}0*)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?",
}


def is_parsable(text: Column, sql_type: str) -> Column:
    """Return whether a string matches the expected format for `sql_type` and can be cast to it."""
    return (
        text.rlike(rf"\A{_TYPE_PATTERNS[sql_type]}\z")
        & text.try_cast(sql_type).isNotNull()
    )
