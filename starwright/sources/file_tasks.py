"""Executor-side file I/O through Arrow, for two cases that Spark has no source or sink for.

These are writing files to explicit paths, and reading files that Spark treats as hidden because of their names.
"""

import codecs
import hashlib
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return Arrow's file system and path for a Hadoop path."""
    return FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://"))


@contextmanager
def _open_atomic_output(file_system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so a killed task attempt can't corrupt another attempt's output."""
    # Object stores have no folders, and an object becomes visible only once it is complete.
    has_folders = file_system.type_name in ("local", "hdfs")
    folder = path.rpartition("/")[0]
    write_path = f"{folder}/.{uuid.uuid4().hex}" if has_folders else path
    if has_folders:
        file_system.create_dir(folder)
    with file_system.open_output_stream(write_path, compression=None) as stream:
        yield stream
    if has_folders:
        file_system.move(write_path, path)


def _write_copies(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(location)
    all_parts = (part for batch in batches for part in batch.to_pylist())
    checksums = []
    for file_path, parts in groupby(all_parts, itemgetter("file_path")):
        # Paths come from senders, so escape ".." to prevent path traversal.
        segments = (
            "%2E%2E" if segment == ".." else segment
            for segment in file_path.split("/")
            if segment
        )
        digest = hashlib.md5()
        with _open_atomic_output(file_system, "/".join([root, *segments])) as stream:
            for data in chain(
                [codecs.BOM_UTF8], (part["text"].encode() for part in parts)
            ):
                digest.update(data)
                stream.write(data)
        checksums.append({"file_path": file_path, "utf8_md5": digest.hexdigest()})
    yield from pa.Table.from_pylist(checksums).to_batches()


def copy_as_utf8(texts_df: DataFrame, location: str) -> DataFrame:
    """Return one row per file in `Landing.texts`; evaluation writes each under `location` as UTF-8 with a BOM.

    A file's parts are streamed in order. Task retries are idempotent, writing the same bytes to the same paths.
    Only the write and checksum depend on order; sizes and replacement characters are counted per part.
    """
    # Per-file overhead isn't reflected in data size, so set the number of partitions explicitly.
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts_df = texts_df.select("file_path", "part_no", "text")
    sorted_df = parts_df.repartition(num_partitions, "file_path").sortWithinPartitions(
        "file_path", "part_no"
    )
    checksums_df = sorted_df.mapInArrow(
        partial(_write_copies, location=location), "file_path STRING, utf8_md5 STRING"
    )
    counts_df = texts_df.groupBy("file_path", "source_encoding").agg(
        F.sum(F.regexp_count("text", F.lit(_REPLACEMENT_CHAR))).alias(
            "replacement_chars"
        ),
        (F.sum(F.octet_length("text")) + len(codecs.BOM_UTF8)).alias("utf8_size"),
    )
    return counts_df.join(checksums_df, "file_path")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        file_system, path = _resolve_file_system(uri)
        with file_system.open_input_file(path) as file:
            yield pa.record_batch({"path": [uri], "content": [file.read()]})


def with_content(files_df: DataFrame) -> DataFrame:
    """Return each file's `path` with its `content`."""
    return files_df.mapInArrow(_read_files, "path STRING, content BINARY")
