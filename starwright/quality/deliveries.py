"""Pre-load inspection of incoming CSV files: previews, schema inference and dialect detection.

For these jobs, `source` is the landing zone directory.
"""

from pyspark.sql import DataFrame, SparkSession

from starwright.jobs import job
from starwright.sources.csv_files import LandingZone, decode_csv_files
from starwright.sources.csv_inference import (
    detect_dialects,
    infer_column_types,
    get_parse_candidates,
)
from starwright.sources.csv_records import split_records

PREVIEW_LINES = 5


@job
def csv_preview(
    spark: SparkSession, source: str, lines: int = PREVIEW_LINES
) -> DataFrame:
    """Return the first lines of each CSV file, trimmed, to verify that it decodes before loading."""
    terminated_text = r"IF(text = '' OR endswith(text, '\n'), text, text || '\n')"
    # Drop the last split element: it holds the remaining text, or the empty string after the final newline.
    return (
        LandingZone(spark, source)
        .texts()
        .filter(f"part_no < {lines}")
        .selectExpr(
            "file_path",
            "part_no",
            rf"split({terminated_text}, '\n', {lines + 1}) AS cuts",
        )
        .selectExpr(
            "file_path",
            "part_no",
            "posexplode(slice(cuts, 1, size(cuts) - 1)) AS (index, line)",
        )
        .selectExpr(
            "file_path",
            "row_number() OVER (PARTITION BY file_path ORDER BY part_no, index) AS line_no",
            r"btrim(line, ' \t') AS line",
        )
        .filter(f"line_no <= {lines}")
    )


@job
def csv_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each file's column types from all its values, to load files with no declared schema or detect drift."""
    records = split_records(
        decode_csv_files(LandingZone(spark, source).parts()).select("file_path", "text")
    )
    return infer_column_types(records, ["file_path", "position", "column_name"]).drop(
        "is_lossless"
    )


@job
def csv_dialect_detection(spark: SparkSession, source: str) -> DataFrame:
    """Detect each CSV file's encoding, delimiter, quote character and date format from its full text.

    `even_records` counts the `records` whose field count matches the header's in that dialect. The date format is
    null if there are no dates, and ambiguous if another format, such as month-first, fits equally well.
    """
    return detect_dialects(get_parse_candidates(LandingZone(spark, source))).drop(
        "date_formats"
    )
