"""Parse the text of CSV files into typed records.

Spark's CSV reader assumes one encoding and one column order for all files, and reads a multiline file in a
single task. Formats vary between delivered files, so they are parsed with built-in string functions
instead. Large files are split into chunks that are distributed across the cluster.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.parsing import is_parsable

# Files above this size are split into chunks of up to RECORDS_PER_CHUNK records.
LARGE_FILE_BYTES = 1 << 20
RECORDS_PER_CHUNK = 5000

# Column types by exact name or by suffix; all other columns are strings.
TYPES_BY_NAME = {
    "start_date": "date",
    "decimal_value": "decimal(10,2)",
    "max_contents_per_month": "int",
}
TYPES_BY_SUFFIX = {"_id": "bigint", "_at": "timestamp_ntz"}
# The first of these columns present in a file is its ID column. If none is present, its records have no ID.
ID_COLUMNS = ("content_id", "account_id", "subscription_id")

# A field is either quoted, with embedded quotes doubled, or runs to the next delimiter. An improperly
# closed quote is therefore literal text, and corrupts one record rather than the rest of the file.
_FIELD_PATTERN = r"(?>[Q](?:[^Q]++|[Q][Q])*+[Q](?![^D\n])|[^D\n]*+)"
# Fast path: most lines contain no quotes and are matched without parsing their fields.
_RECORD_PATTERN = (
    rf"(?>[^Q\n]++(?![^\n])|(?=[^\n]){_FIELD_PATTERN}(?:[D]{_FIELD_PATTERN})*+)"
)
_CHUNK_PATTERN = rf"(?:{_RECORD_PATTERN}\n*+){{1,{RECORDS_PER_CHUNK}}}+"
# An open quoted field must end at the next unescaped quote; otherwise it is treated as unquoted.
_TO_UNESCAPED_QUOTE_PATTERN = r"(?:[^Q]++|[Q][Q])*+[Q]"
_CLOSING_QUOTE_PATTERN = rf"{_TO_UNESCAPED_QUOTE_PATTERN}(?![^D\n])"


@dataclass(frozen=True)
class Dialect:
    """A single-character delimiter and quote, held as column expressions so they can vary per file."""

    delimiter: Column
    quote: Column

    @classmethod
    def standard(cls) -> "Dialect":
        """Return the RFC 4180 dialect."""
        return cls(F.lit(","), F.lit('"'))

    def pattern(self, template: str) -> Column:
        """Build a regex from a template, replacing D with the delimiter and Q with the quote character."""
        return F.replace(
            F.replace(F.lit(template), F.lit("D"), self.delimiter),
            F.lit("Q"),
            self.quote,
        )

    def fields(self, record: Column) -> Column:
        """Split a record into its fields, without their enclosing quotes."""

        def unquote(field: Column) -> Column:
            is_quoted = (
                field.startswith(self.quote)
                & field.endswith(self.quote)
                & (field != self.quote)
            )
            inner_text = field.substr(F.lit(2), F.length(field) - 2)
            return F.when(
                is_quoted, F.replace(inner_text, F.repeat(self.quote, 2), self.quote)
            ).otherwise(field)

        raw_fields = F.regexp_extract_all(
            F.concat(self.delimiter, record), self.pattern(f"[D]({_FIELD_PATTERN})")
        )
        simple_split = F.split(record, self.pattern(r"\D"))
        return F.when(
            record.contains(self.quote), F.transform(raw_fields, unquote)
        ).otherwise(simple_split)

    def first_record(self, text: Column) -> Column:
        """Return the first record in `text`, or null if there is none."""
        return F.regexp_substr(text, self.pattern(_RECORD_PATTERN))

    def may_close_a_field(self, text: Column) -> Column:
        """Return whether a quoted field opened before `text` would close properly in it; null if it stays open."""
        has_unescaped_quote = F.rlike(
            text, self.pattern(rf"\A{_TO_UNESCAPED_QUOTE_PATTERN}")
        )
        return F.when(
            has_unescaped_quote,
            F.rlike(text, self.pattern(rf"\A{_CLOSING_QUOTE_PATTERN}")),
        )

    def first_sure_record_start(self, lines: Column, may_close_later: Column) -> Column:
        """Return the offset of the first line guaranteed to start outside a quoted field, or null if there is none."""
        offset = F.length(
            F.regexp_extract_all(
                lines, self.pattern(rf"\A(?:{_CLOSING_QUOTE_PATTERN}[^\n]*+\n?)*+"), 0
            )[0]
        )
        return F.when(
            ~may_close_later
            | self.may_close_a_field(F.substr(lines, offset + 1)).isNotNull(),
            offset,
        )


def split_records(texts_df: DataFrame, dialect: Dialect | None = None) -> DataFrame:
    """Explode each file's `text` into rows of `header`, `record` and `fields`, keeping the other columns.

    Empty lines are skipped. A file without records produces one row with null `record` and `fields`.
    """
    dialect = dialect or Dialect.standard()
    text = F.col("text")
    passthrough_columns = [name for name in texts_df.columns if name != "text"]
    is_large = F.octet_length(text) > LARGE_FILE_BYTES
    chunks = F.when(
        is_large, F.regexp_extract_all(text, dialect.pattern(_CHUNK_PATTERN), 0)
    ).otherwise(F.array(text))
    chunks_df = (
        texts_df.withColumn("header", dialect.first_record(text))
        .select(
            *passthrough_columns,
            "header",
            F.posexplode_outer(chunks).alias("piece_no", "text"),
        )
        .repartition(F.hash("file_path", "piece_no", "text"))
        .withColumn("header", dialect.fields(F.col("header")))
    )

    def parse_record(record: Column) -> Column:
        return F.struct(record.alias("record"), dialect.fields(record).alias("fields"))

    records = F.regexp_extract_all(text, dialect.pattern(_RECORD_PATTERN), 0)
    data_records = F.filter(
        records, lambda _, index: (index > 0) | (F.col("piece_no") > 0)
    )
    # Parse fields inside the generator so that filters on them can't be pushed down and repeat the parsing.
    return chunks_df.select(
        *passthrough_columns,
        "header",
        F.inline_outer(F.transform(data_records, parse_record)),
    )


def get_declared_types(columns: Iterable[str]) -> dict[str, str]:
    """Return the SQL type of each column, based on its name."""

    def get_sql_type(name: str) -> str:
        suffix_matches = (
            sql_type
            for suffix, sql_type in TYPES_BY_SUFFIX.items()
            if name.endswith(suffix)
        )
        return TYPES_BY_NAME.get(name) or next(suffix_matches, "string")

    return {name: get_sql_type(name) for name in columns}


def _get_field(name: str) -> Column:
    """Return a record's first field with the given header name, or null if the header lacks it."""
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))


def _matches_column_type(name: Column, value: Column) -> Column:
    is_valid = F.when(value == "", True)
    for column, sql_type in TYPES_BY_NAME.items():
        is_valid = is_valid.when(name == column, is_parsable(value, sql_type))
    for suffix, sql_type in TYPES_BY_SUFFIX.items():
        is_valid = is_valid.when(name.endswith(suffix), is_parsable(value, sql_type))
    return is_valid.otherwise(True)


def field_count_reason() -> Column:
    """Return 'field_count' if a record's field count differs from its header's, otherwise null."""
    return F.when(F.array_size("fields") != F.array_size("header"), "field_count")


def rejection_reason(required_columns: Sequence[str] = ()) -> Column:
    """Return the first reason a record fails validation, or null if it passes. The ID is always required."""
    reason = (
        field_count_reason()
        .when(
            F.array_contains(
                F.zip_with("header", "fields", _matches_column_type), False
            ),
            "bad_value",
        )
        .when(
            F.coalesce(*(_get_field(name) for name in ID_COLUMNS), F.lit("")) == "",
            "missing_id",
        )
    )
    for name in required_columns:
        reason = reason.when(
            F.coalesce(_get_field(name), F.lit("")) == "", f"missing_{name}"
        )
    return F.when(F.col("fields").isNotNull(), reason)


def cast_valid_records(records_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return `file_path` and the given columns, cast to their SQL types, for records with no rejection `reason`."""
    values = (
        F.nullif(_get_field(name), F.lit("")).try_cast(sql_type)
        for name, sql_type in types.items()
    )
    valid_df = records_df.filter("fields IS NOT NULL AND reason IS NULL")
    return valid_df.select("file_path", *values).toDF(
        *_deduplicate_column_names(["file_path", *types])
    )


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores until each name is non-empty and unique, ignoring case as Spark does."""
    seen: dict[str, str] = {}
    for name in names:
        unique_name = name
        while not unique_name or unique_name.lower() in seen:
            unique_name += "_"
        seen[unique_name.lower()] = unique_name
    return list(seen.values())
