"""Discover and decode incoming files, represented as rows of `file_path` and `file_bytes`."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.encodings import (
    UTF8_BOM,
    decode_text,
    detect_encoding,
    normalize_line_endings,
    ensure_utf16_bom,
)
from starwright.operators.rows import union_all, anti_join
from starwright.sources.csv_records import Dialect
from starwright.sources.extracts import SCHEMAS, get_extract_location
from starwright.sources.file_tasks import with_content
from starwright.sources.folders import Folder, escape_glob
from starwright.sources.large_files import read_line_parts, align_parts_to_records

PACKED_FILES = "csv_files"

_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.csv",
}


def _uri_to_path(uri_column: str) -> Column:
    """Convert a column of URIs to Hadoop's path string format."""
    return F.expr(
        f"regexp_replace(url_decode(replace({uri_column}, '+', '%2B')), '^([a-z]+):///', '$1:/')"
    )


class LandingZone:
    """Reader for a landing folder that identifies files by relative `file_path` and skips those in `loaded`.

    Files are either stored individually ("loose"), at any depth and under any name, or as rows of the `packed`
    table, which avoids the small files problem.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        loaded: DataFrame | None = None,
        packed: str = PACKED_FILES,
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._loaded = loaded
        self._packed = get_extract_location(self._folder.uri, packed)
        self._fits_a_task = (
            F.col("length")
            <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        self.is_packed = self._folder.has(f"{packed}.parquet")

    def texts(self, unmarked_utf16: bool = False) -> DataFrame:
        """Return each CSV file's `source_encoding` and `text`, splitting large loose files at line boundaries.

        Parts are numbered by `part_no`. With `unmarked_utf16`, UTF-16 is detected even without a byte order mark.
        """
        files = self._whole_files()
        if unmarked_utf16:
            files = files.withColumn(
                "file_bytes", ensure_utf16_bom(F.col("file_bytes"))
            )
        decoded = (
            decode_csv_files(files).drop("file_bytes").withColumn("part_no", F.lit(0))
        )
        return union_all([decoded, *self._large_texts(unmarked_utf16)])

    def parts(self) -> DataFrame:
        """Return one row per file, splitting loose files too large for one task into parts that repeat the header."""
        return union_all([self._whole_files(), *self._large_parts()])

    def stream(self, max_batch_bytes: int) -> DataFrame:
        """Stream loose files as they arrive, excluding those that are empty, hidden or too large for one task."""
        file_stream = self._spark.readStream.load(
            self._folder.uri, maxBytesPerTrigger=max_batch_bytes, **_BINARY_FILE_OPTIONS
        )
        return self._as_delivered(file_stream.filter(self._fits_a_task))

    def unstreamed_parts(self) -> DataFrame:
        """Return the `parts` of the loose files that `stream` excludes."""
        hidden_folders, _ = self._hidden
        hidden_folder_files = self._load(hidden_folders).filter(self._fits_a_task)
        return union_all(
            [self._with_unlisted(hidden_folder_files), *self._large_parts()]
        )

    @cached_property
    def _hidden(self) -> tuple[list[str], list[str]]:
        return self._folder.hidden_from_spark()

    @cached_property
    def _loose(self) -> DataFrame:
        hidden_folders, _ = self._hidden
        return self._load([self._folder.uri, *hidden_folders])

    def _load(self, folders: list[str]) -> DataFrame:
        return self._spark.read.load(
            [escape_glob(folder) for folder in folders], **_BINARY_FILE_OPTIONS
        )

    def _whole_files(self) -> DataFrame:
        if self.is_packed:
            return self._new(
                self._spark.read.schema(SCHEMAS[PACKED_FILES]).parquet(self._packed)
            )
        return self._with_unlisted(self._loose.filter(self._fits_a_task))

    def _with_unlisted(self, files: DataFrame) -> DataFrame:
        """Add the empty and hidden files that Spark's reader skips, then exclude files already loaded."""
        file_dfs = [files, self._empty_files()]
        if hidden_paths := [path for path in self._hidden[1] if path.endswith(".csv")]:
            file_dfs.append(
                with_content(
                    self._spark.createDataFrame(pa.table({"path": hidden_paths}))
                )
            )
        return self._new(union_all(map(self._as_delivered, file_dfs)))

    def _empty_files(self) -> DataFrame:
        """Return zero-byte files, which Spark lists but emits no rows for. Reuses Spark's listing inside the JVM."""
        jvm = self._spark._jvm
        uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._loose._jdf.inputFiles()
        )
        listing = self._spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        listed_paths = DataFrame(listing.toDF(), self._spark).select(
            _uri_to_path("value").alias("path")
        )
        return listed_paths.join(
            self._loose.select("path"), "path", "left_anti"
        ).withColumn("content", F.lit(b""))

    def _large_texts(self, unmarked_utf16: bool = False) -> list[DataFrame]:
        """Return the parts of any new large files. Paths are collected because Spark's reader needs a list."""
        if self.is_packed:
            return []
        large_files = self._loose.filter(~self._fits_a_task).select(
            "path", self._relative(F.col("path"))
        )
        if not (paths := [row.path for row in self._new(large_files).collect()]):
            return []
        texts = read_line_parts(self._spark, paths, unmarked_utf16)
        return [
            texts.withColumn("file_path", self._relative(_uri_to_path("file_path")))
        ]

    def _large_parts(self) -> list[DataFrame]:
        file_bytes = F.concat(F.lit(UTF8_BOM), F.col("text").cast("binary")).alias(
            "file_bytes"
        )
        aligned_parts = (
            align_parts_to_records(texts, Dialect.standard())
            for texts in self._large_texts()
        )
        return [parts.select("file_path", file_bytes) for parts in aligned_parts]

    def _relative(self, path: Column) -> Column:
        return F.substr(path, F.lit(len(self._folder / "") + 1)).alias("file_path")

    def _as_delivered(self, files: DataFrame) -> DataFrame:
        return files.select(
            self._relative(F.col("path")), F.col("content").alias("file_bytes")
        )

    def _new(self, files: DataFrame) -> DataFrame:
        return (
            files
            if self._loaded is None
            else anti_join(files, self._loaded, ["file_path"])
        )


def table_name() -> Column:
    """Return a CSV file's table name: its base name without the extension."""
    return F.regexp_extract(
        F.substring_index("file_path", "/", -1), r"(?s)(.*)\.csv\z", 1
    )


def decode_csv_files(files: DataFrame) -> DataFrame:
    """Filter to '.csv' files and add their `source_encoding` and decoded `text` with LF line endings."""
    file_bytes = F.col("file_bytes")
    with_encoding = files.filter("endswith(file_path, '.csv')").withColumn(
        "source_encoding", detect_encoding(file_bytes)
    )
    return with_encoding.withColumn(
        "text",
        normalize_line_endings(decode_text(file_bytes, F.col("source_encoding"))),
    )
