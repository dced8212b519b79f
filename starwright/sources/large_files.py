"""Read files that are too large for one task, using Spark's splittable text source.

The source returns each split's lines as raw bytes. These are reassembled into parts, then decoded and parsed with
the same expressions as small files, so results never depend on file size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starwright.functions.encodings import (
    FALLBACK_ENCODING,
    UTF8_BOM,
    UTF16_BOMS,
    decode_text,
    normalize_line_endings,
    ensure_utf16_bom,
)
from starwright.sources.csv_records import Dialect
from starwright.sources.folders import escape_glob, materialize

_BOMS = {"utf-8-bom": UTF8_BOM, **UTF16_BOMS}


def _file_window(*order_by: Column | str) -> WindowSpec:
    return Window.partitionBy("file_path").orderBy(*order_by)


def _concat_in_order(values: Column | str, *order_by: str) -> Column:
    """Return an aggregate expression that concatenates strings sorted by `order_by`."""
    return F.array_join(
        F.sort_array(
            F.collect_list(F.struct(*order_by, F.concat(values).alias("value")))
        )["value"],
        "",
    )


def _describe_splits(lines_df: DataFrame, detect_bomless_utf16: bool) -> DataFrame:
    """Return each split with its file's `source_encoding` and the `part_no` it belongs to.

    The text source strips the UTF-8 BOM and the trailing line feed, so both are inferred from the file size. In
    UTF-16, a line feed byte may be half of another character, in which case it isn't a valid part boundary.
    """
    first_line = F.min_by("line", "line_no").cast("binary")
    splits_df = lines_df.groupBy("file_path", "file_size", "split").agg(
        F.expr("sum(octet_length(line) + 1) AS size"),
        F.expr("bool_and(is_valid_utf8(line)) AS is_utf8"),
        F.left(
            ensure_utf16_bom(first_line) if detect_bomless_utf16 else first_line,
            F.lit(2),
        ).alias("mark"),
        F.left(first_line, F.lit(1)).alias("head"),
        F.expr("max_by(substr(binary(line), -1), line_no) AS tail"),
    )
    split_window = _file_window("split")
    dropped_bytes = F.col("file_size") - F.sum("size").over(_file_window()) + 1
    encoding = F.when(dropped_bytes >= len(UTF8_BOM), "utf-8-bom")
    for name, bom in UTF16_BOMS.items():
        encoding = encoding.when(F.first("mark").over(split_window) == bom, name)
    encoding = encoding.when(F.bool_and("is_utf8").over(_file_window()), "utf-8")
    metadata_df = splits_df.withColumns(
        {
            "source_encoding": encoding.otherwise(FALLBACK_ENCODING),
            "is_last": F.lead("split").over(split_window).isNull(),
            "ends_with_line_feed": dropped_bytes % len(UTF8_BOM) == 1,
            "offset": F.sum("size").over(split_window) - F.col("size"),
            "tail_before": F.lag("tail").over(split_window),
        }
    )
    is_line_start = """offset > 0 AND CASE source_encoding
        WHEN 'utf-16le' THEN offset % 2 = 1 AND head = X'00'
        WHEN 'utf-16be' THEN offset % 2 = 0 AND tail_before = X'00'
        ELSE true END"""
    part_no = F.count_if(F.expr(is_line_start)).over(split_window).alias("part_no")
    return metadata_df.select(
        "file_path",
        "split",
        "source_encoding",
        part_no,
        "is_last",
        "ends_with_line_feed",
    )


def read_line_parts(
    spark: SparkSession, paths: Sequence[str], detect_bomless_utf16: bool = False
) -> DataFrame:
    """Read files as decoded, line-aligned parts: `file_path` (a URI), `source_encoding`, `part_no` and `text`."""
    lines_df = spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
    )
    splits_df = materialize(_describe_splits(lines_df, detect_bomless_utf16), "splits")
    line_with_lf = F.concat("line", F.lit("\n"))
    parts = (
        lines_df.join(splits_df, ["file_path", "split"])
        .groupBy("file_path", "source_encoding", "part_no", "ends_with_line_feed")
        .agg(
            _concat_in_order(line_with_lf, "split", "line_no")
            .cast("binary")
            .alias("data"),
            F.bool_or("is_last").alias("is_last"),
        )
    )
    data = F.expr(
        "IF(is_last AND NOT ends_with_line_feed, left(data, length(data) - 1), data)"
    )
    encoding = F.col("source_encoding")
    is_first = F.col("part_no") == 0
    # A UTF-16LE line feed spans the part boundary, so move its second byte back to the preceding part.
    realigned = F.concat(
        F.substr(data, F.when(is_first, 1).otherwise(2)),
        F.expr("IF(is_last, X'', X'00')"),
    )
    bom = F.coalesce(
        *(F.when(encoding == name, F.lit(bom)) for name, bom in _BOMS.items()),
        F.lit(b"")
    )
    data_with_bom = F.concat(
        F.when(
            is_first & encoding.isin(*UTF16_BOMS) & F.startswith(data, bom), F.lit(b"")
        ).otherwise(bom),
        F.when(encoding == "utf-16le", realigned).otherwise(data),
    )
    text = normalize_line_endings(decode_text(F.col("data"), encoding)).alias("text")
    return parts.withColumn("data", data_with_bom).select(
        "file_path", "source_encoding", "part_no", text
    )


def join_to_parts(
    parts: DataFrame, files_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join file-level rows to each part, via part numbers so a file's text isn't shuffled to one partition."""
    part_metadata_df = parts.select(*join_keys, "part_no").join(
        files_df, list(join_keys)
    )
    return parts.join(
        materialize(part_metadata_df, "file-parts"), [*join_keys, "part_no"]
    )


def align_parts_to_records(parts: DataFrame, dialect: Dialect) -> DataFrame:
    """Realign line-aligned parts so each `text` contains the file's header followed by complete records.

    All columns except `part_no` and `text` form the file key, so a file can be read in several dialects at once. Each
    boundary advances to the first line guaranteed to start outside a quoted field, regardless of the preceding text.
    """
    file_keys = [name for name in parts.columns if name not in ("part_no", "text")]
    part_keys = [*file_keys, "part_no"]
    text = F.col("text")
    preceding, following = (
        Window.partitionBy(*file_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order_by in (F.asc("part_no"), F.desc("part_no"))
    )

    def add_window_column(df: DataFrame, name: str, window_expr: Column) -> DataFrame:
        """Add a window column, materialized so the planner knows it is small and can avoid shuffling the text."""
        return df.join(
            materialize(df.select(*part_keys, window_expr.alias(name)), name), part_keys
        )

    parts = materialize(
        parts.withColumn("may_close", dialect.may_close_a_field(text)), "line-parts"
    )
    parts = add_window_column(
        parts,
        "closes_later",
        F.last("may_close", ignorenulls=True).over(following).eqNullSafe(True),
    )
    boundary = F.when(F.col("part_no") == 0, 0).otherwise(
        dialect.first_sure_record_start(text, F.col("closes_later"))
    )
    parts = materialize(
        parts.select(*part_keys, "text", boundary.alias("cut")), "cut-parts"
    )

    split_expr = "stack(2, cuts, coalesce(left(text, cut), text), cuts + 1, substr(text, cut + 1)) AS (piece, text)"
    aligned_df = (
        add_window_column(parts, "cuts", F.count("cut").over(preceding))
        .selectExpr(*part_keys, split_expr)
        .groupBy(*file_keys, "piece")
        .agg(_concat_in_order("text", "part_no").alias("text"))
        .withColumnRenamed("piece", "part_no")
    )
    aligned_df = materialize(
        aligned_df.withColumn("first_record", dialect.first_record(text)),
        "record-parts",
    )
    with_header_df = add_window_column(
        aligned_df, "header", F.first("first_record", ignorenulls=True).over(preceding)
    )
    return with_header_df.select(
        *part_keys, F.concat_ws("\n", "header", "text").alias("text")
    )
