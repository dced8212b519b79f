"""Infer the character set, delimiter, quote character, date format and column types of CSV files.

Inference uses each file's full text rather than a sample, so later rows can't contradict it. Large files are
processed in parts and the results are aggregated.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.charsets import detect_charsets, recode_from_latin1
from starwright.functions.encodings import FALLBACK_ENCODING
from starwright.functions.parsing import is_parsable
from starwright.operators.rows import keep_last
from starwright.operators.skew import join_lookup
from starwright.sources.csv_files import LandingZone, table_name
from starwright.sources.csv_records import Dialect, split_records, field_count_reason
from starwright.sources.folders import materialize
from starwright.sources.large_files import join_to_parts, align_parts_to_records

# Candidates for files of unknown format. Ties go to the earliest entry.
DELIMITERS = [",", ";", "\t", "|"]
QUOTES = ['"', "'"]
DATE_FORMATS = [
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "dd-MM-yyyy",
    "MM-dd-yyyy",
    "dd.MM.yyyy",
]

# The inferred types, narrowest first, and the SQL types they are stored as.
INFERRED_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "string": "string",
}

# Patterns for values that parse as a type but lose information when cast to it.
_LOSSY_CAST_PATTERNS = {
    "bigint": r"\A(?:0[0-9]|-0)",
    "double": r"\A-?0[0-9]|[1-9](?:\.?[0-9]){15}",
    "timestamp": r"\.[0-9]{6}0*[1-9]",
}

# The columns that identify a parse candidate: one file in one dialect.
_PARSE_CANDIDATE_KEY = ("file_path", "delimiter", "quote")

_DATE_PART_PATTERNS = {
    "yyyy": "(?<y>[0-9]{4})",
    "MM": "(?<m>0[1-9]|1[0-2])",
    "dd": "(?<d>0[1-9]|[12][0-9]|3[01])",
    ".": r"\.",
}


def _date_pattern(date_format: str) -> str:
    """Return a regex for a date in `date_format` that fills its field or is followed by a time."""
    date_regex = re.sub(
        r"yyyy|MM|dd|\.", lambda part: _DATE_PART_PATTERNS[part.group()], date_format
    )
    return rf"\A{date_regex}(?=\z|[ T][0-9]{{1,2}}:)"


def _narrowest_type_rank(value: Column) -> Column:
    """Return the index in INFERRED_TYPES of the first type a value parses as, or null for null input."""
    *non_string_types, _ = INFERRED_TYPES.values()
    # Values that sort after the digits can only be strings, so most text skips the regex checks.
    narrowest = F.when(value.isNull(), None).when(value >= ":", len(non_string_types))
    for rank, sql_type in enumerate(non_string_types):
        narrowest = narrowest.when(is_parsable(value, sql_type), rank)
    return narrowest.otherwise(len(non_string_types))


def infer_column_types(records: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the narrowest `inferred_type` for each group's non-empty cells, and their count as `filled_values`.

    `is_lossless` is false if casting to that type would lose information, such as leading zeros or precision.
    Cells can be grouped by `position`, `column_name` and any column of `records`. Records whose field count
    differs from their header's are ignored.
    """
    validated = records.withColumn(
        "fields", F.expr("IF(array_size(fields) = array_size(header), fields, NULL)")
    )
    # A plain explode would imply a filter on the header, and Catalyst would decode each file again to push it down.
    exploded = validated.selectExpr(
        "*", "posexplode_outer(header) AS (index, column_name)"
    ).filter("index IS NOT NULL")
    cells = exploded.selectExpr(
        "*", "index + 1 AS position", "nullif(get(fields, index), '') AS value"
    )
    grouped = cells.withColumn("rank", _narrowest_type_rank(F.col("value"))).groupBy(
        *group_by
    )
    # Bigint widens to double and date to timestamp. A mix of numeric and temporal values falls back to string.
    type_names = list(INFERRED_TYPES)
    is_mixed = (F.min("rank") < type_names.index("date")) & (
        F.max("rank") >= type_names.index("date")
    )
    inferred_type = F.when(
        ~is_mixed, F.get(F.lit(type_names), F.max("rank"))
    ).otherwise("string")
    parsable_value = F.when(F.col("rank") < type_names.index("string"), F.col("value"))
    loss_checks = (
        F.when(inferred_type == name, F.bool_or(parsable_value.rlike(pattern)))
        for name, pattern in _LOSSY_CAST_PATTERNS.items()
    )
    is_lossless = ~F.coalesce(*loss_checks, F.lit(False))
    return grouped.agg(
        inferred_type.alias("inferred_type"),
        F.count("rank").alias("filled_values"),
        is_lossless.alias("is_lossless"),
    )


def _dialect_from_columns() -> Dialect:
    return Dialect(F.col("delimiter"), F.col("quote"))


def _get_candidate_dialects(texts: DataFrame) -> DataFrame:
    """Return each file's candidate `delimiter` and `quote` pairs, along with its number of `parts`."""

    def starts_any_field(char: Column) -> Column:
        # Match the quote character first so the lookbehind runs only where one occurs.
        return F.rlike(
            "text", F.concat(char, F.lit(rf"(?<![^\n{''.join(DELIMITERS)}].)"))
        )

    first_line = F.col("first_line")
    part_candidates = texts.withColumn(
        "first_line", F.regexp_extract("text", r"[^\n]+", 0)
    ).select(
        "file_path",
        F.when(first_line != "", F.col("part_no")).alias("filled_part_no"),
        F.filter(F.lit(DELIMITERS), lambda char: first_line.contains(char)).alias(
            "delimiters"
        ),
        F.filter(
            F.lit(QUOTES), lambda char, index: (index == 0) | starts_any_field(char)
        ).alias("quotes"),
    )
    file_candidates = part_candidates.groupBy("file_path").agg(
        F.expr("count(*) AS parts"),
        F.expr("min_by(delimiters, filled_part_no) AS in_header"),
        F.expr("array_distinct(flatten(collect_set(quotes))) AS quotes"),
    )
    delimiters = F.when(F.size("in_header") > 0, F.col("in_header")).otherwise(
        F.lit(DELIMITERS[:1])
    )
    with_delimiter = file_candidates.withColumn("delimiter", F.explode(delimiters))
    return with_delimiter.select(
        "file_path", "parts", "delimiter", F.explode("quotes").alias("quote")
    )


def get_parse_candidates(landing: LandingZone) -> DataFrame:
    """Decode each CSV file with its detected `encoding`, once per candidate dialect. Most files have only one.

    Large files are split into parts numbered by `part_no`. Each part's `text` holds the header and complete records.
    """
    texts = materialize(landing.texts(unmarked_utf16=True), "texts")
    charsets = detect_charsets(
        texts.filter(F.col("source_encoding") == FALLBACK_ENCODING)
    )
    dialects = _get_candidate_dialects(texts).join(charsets, "file_path", "left")
    candidates = join_to_parts(texts, dialects, ["file_path"]).select(
        *_PARSE_CANDIDATE_KEY,
        F.coalesce("charset", "source_encoding").alias("encoding"),
        "parts",
        "part_no",
        recode_from_latin1(F.col("text"), F.col("charset")).alias("text"),
    )
    if texts.filter("part_no > 0").isEmpty():
        return candidates
    return candidates.filter("parts = 1").unionByName(
        align_parts_to_records(candidates.filter("parts > 1"), _dialect_from_columns())
    )


def _count_dates(date_format: str) -> Column:
    return F.sum(
        F.array_size(
            F.filter("date_like", lambda field: field.rlike(_date_pattern(date_format)))
        )
    )


def detect_dialects(candidates: DataFrame) -> DataFrame:
    """Select each file's dialect from `get_parse_candidates`, preferring field counts that match the header."""
    date_like = F.filter("fields", lambda field: field.rlike(r"\A[0-9]{2,4}[-/.]"))
    records = split_records(candidates, _dialect_from_columns()).withColumn(
        "date_like", date_like
    )
    candidate_stats = records.groupBy(*_PARSE_CANDIDATE_KEY, "encoding").agg(
        F.expr("coalesce(max(array_size(header)), 0) AS columns"),
        F.expr("count(record) AS records"),
        F.expr("count_if(array_size(fields) = array_size(header)) AS even_records"),
        F.expr("count_if(record <> array_join(fields, delimiter)) AS quoted_records"),
        F.array(*(_count_dates(date_format) for date_format in DATE_FORMATS)).alias(
            "date_votes"
        ),
    )
    score = F.expr(
        "struct(columns > 1, try_divide(even_records, records), quoted_records, columns)"
    )
    delimiter_rank = F.array_position(F.lit(DELIMITERS), F.col("delimiter"))
    quote_rank = F.array_position(F.lit(QUOTES), F.col("quote"))
    best_dialects = keep_last(
        candidate_stats, ["file_path"], F.struct(score, -delimiter_rank, -quote_rank)
    )
    max_votes = F.nullif(F.array_max("date_votes"), F.lit(0))
    best_date_formats = F.filter(
        F.lit(DATE_FORMATS), lambda _, index: F.get("date_votes", index) == max_votes
    )
    return best_dialects.select(
        "file_path",
        "encoding",
        "delimiter",
        "quote",
        F.get(best_date_formats, 0).alias("date_format"),
        (F.array_size(best_date_formats) > 1).alias("date_format_is_ambiguous"),
        "columns",
        "records",
        "even_records",
        best_date_formats.alias("date_formats"),
    )


def _resolve_date_formats(dialects: DataFrame) -> DataFrame:
    """Narrow each file's `date_formats` to one when related files with unambiguous dates agree on it.

    Scopes are checked in order: files in the same folder, files in the parent folder, then files of the same table.
    """
    folder = F.regexp_replace("file_path", r"[^/]*\z", "")
    scopes = [folder, F.regexp_replace(folder, r"[^/]*/\z", ""), table_name()]
    formats_by_scope = (
        dialects.filter("size(date_formats) = 1")
        .select(F.explode(F.array(*scopes)).alias("circle"), "date_format")
        .groupBy("circle")
        .agg(F.collect_set("date_format").alias("shown"))
    )
    resolved = dialects
    common_formats = F.array_intersect("date_formats", "shown")
    for scope in scopes:
        joined = join_lookup(
            resolved.withColumn("circle", scope), formats_by_scope, ["circle"]
        )
        narrowed = F.when(F.array_size(common_formats) == 1, common_formats).otherwise(
            F.col("date_formats")
        )
        resolved = joined.withColumn("date_formats", narrowed).drop("shown")
    return resolved


def _normalize_dates(date_format: Column) -> Column:
    """Return `fields` with dates in `date_format` rewritten as yyyy-MM-dd."""
    patterns = F.map_from_arrays(
        F.lit(DATE_FORMATS), F.lit([_date_pattern(fmt) for fmt in DATE_FORMATS])
    )
    pattern = F.try_element_at(patterns, date_format)
    normalized = F.transform(
        "fields",
        lambda field: F.regexp_replace(field, pattern, F.lit("${y}-${m}-${d}")),
    )
    return F.when(date_format != DATE_FORMATS[0], normalized).otherwise(F.col("fields"))


def parse_with_detected_dialects(landing: LandingZone) -> DataFrame:
    """Parse each CSV file with its detected dialect and normalize its dates to yyyy-MM-dd.

    A record gets a rejection `reason` if it has the wrong number of fields or a date that is still ambiguous.
    """
    candidates = get_parse_candidates(landing)
    dialects = _resolve_date_formats(
        materialize(detect_dialects(candidates), "dialects")
    )
    selected = join_to_parts(
        candidates,
        dialects.select(*_PARSE_CANDIDATE_KEY, "date_formats"),
        _PARSE_CANDIDATE_KEY,
    )
    records = split_records(
        selected.select(*_PARSE_CANDIDATE_KEY, "date_formats", "text"),
        _dialect_from_columns(),
    )
    fields, alternate_fields = (
        _normalize_dates(F.get("date_formats", index)) for index in (0, 1)
    )
    is_ambiguous = (F.size("date_formats") > 1) & (fields != alternate_fields)
    reason = F.coalesce(field_count_reason(), F.when(is_ambiguous, "ambiguous_date"))
    return records.select(
        "file_path", "header", "record", fields.alias("fields"), reason.alias("reason")
    )
