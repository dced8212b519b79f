"""Helpers for reading a corpus, building document keys and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.skew import join_lookup
from starwright.session import session_settings
from starwright.sources.folders import Folder, materialize

DOC_KEY_SCHEMA = "doc STRUCT<doc_id: LONG, digest: LONG>"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20
_WIDE_ROW_PARQUET_OPTIONS = {
    # Readers buffer thousands of rows from a row group at once, regardless of row width.
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    # Large binary values don't repeat, are never filtered on, and often compress poorly.
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Executors hold several off-heap copies of each batch. The setting is not restored because evaluation is lazy.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return the `doc` key: a struct of document id and text hash. It is never null and joins even if the id is null."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    ).alias("doc")


def select_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select the document key and `text` as UTF-8 bytes, the format that task code expects."""
    use_small_batches(docs.sparkSession)
    return docs.select(document_key(), text_bytes().alias("text"))


def select_keyed_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the document key, `extra_columns`, and all input columns nested in `row` to avoid name collisions."""
    return docs.select(document_key(), *extra_columns, F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in the `doc` column of `rejected`."""
    rejected_keys = stored(rejected.select("doc").distinct(), "rejected")
    return join_lookup(
        select_keyed_rows(docs), rejected_keys, ["doc"], "left_anti"
    ).select("row.*")


def document_fold(num_folds: int) -> Column:
    """Assign a fold from 0 to `num_folds` - 1 using the CRC-32 of the document id as a string; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows in shared scratch space and clean up the upstream shuffle files immediately.

    A multi-step job then only needs enough local disk for its largest step.
    """
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


def _write_and_reload_wide(
    rows: DataFrame, folder: Folder, partition_by: str | None = None
) -> DataFrame:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**_WIDE_ROW_PARQUET_OPTIONS).parquet(
            folder / "rows", partitionBy=partition_by, compression="zstd"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder / "rows")


def materialize_wide(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Like `stored`, but tuned for rows with large binary values."""
    return _write_and_reload_wide(
        rows, Folder.scratch(rows.sparkSession, label), partition_by
    )


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize_wide`, but delete the written data when the `with` block exits."""
    with Folder.brief_scratch(rows.sparkSession, label) as folder:
        yield _write_and_reload_wide(rows, folder)


def hash_sample(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """Return up to `size` rows with the lowest key hashes. The sample is independent of partitioning.

    A pre-filter keeps about 2 * `size` rows, which bounds the final task's input regardless of the total row count.
    """
    key_hash = F.xxhash64(*key)
    candidates = rows.filter(
        key_hash / 2.0**64 + 0.5 <= 2 * size / max(rows.count(), 1)
    )
    return candidates.orderBy(key_hash).limit(size)


def explode_range(count: int | Column) -> Column:
    """Return a generator column that emits one row for each integer from 0 to `count` - 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))


def hash_partition_id(num_partitions: int | Column, *columns: str) -> Column:
    """Assign a partition id by hashing `columns`, so the assignment is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_partitions)).cast("int")
