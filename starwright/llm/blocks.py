"""Hash partitioning of large numbers of narrow rows by key, for vectorized tasks.

For a row of a few numbers, per-row overhead dominates the cost of shuffling and sorting. A *block* is a single row
that packs many such rows whose keys hash to the same partition id, `part`. Each column is stored as one binary value,
which Spark copies without deserializing. The column name is suffixed with the element type: `int`, `long` or
`double`. Values are never null.

A step that feeds another grouping should call `pack_by_key` on its own output. Two Python operators in one stage need
two workers per task. These workers outlive the stage, and each later loads its own copy of any broadcast data.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starwright.llm.tasks import HASH_MULTIPLIER, mark_run_starts

Columns = dict[str, np.ndarray]

_PACK_BUFFER_BYTES = 6 << 20
_DTYPES = {
    "int": np.dtype(np.int32),
    "long": np.dtype(np.int64),
    "double": np.dtype(np.float64),
}
_SPARK_TYPES = {dtype: type_name for type_name, dtype in _DTYPES.items()}


def block_schema(**types: str) -> str:
    return ", ".join(
        [
            "part INT",
            *(f"{name}_{type_name} BINARY" for name, type_name in types.items()),
        ]
    )


def get_column_types(rows: DataFrame) -> dict[str, str]:
    return {field.name: field.dataType.typeName() for field in rows.schema}


def columns_of(rows: pa.Table) -> Columns:
    return {name: rows[name].to_numpy() for name in rows.column_names}


def taken(rows: Columns, indices: np.ndarray) -> Columns:
    return {name: values.take(indices) for name, values in rows.items()}


def hash_range_index(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to one of `num_buckets` equal-width ranges."""
    bucket_ids = hashes.view(np.uint64) >> 32
    bucket_ids *= num_buckets
    bucket_ids >>= 32
    return bucket_ids.astype(np.min_scalar_type(num_buckets))


def _mix_keys(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) * HASH_MULTIPLIER


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct int64 keys, the permutation that groups equal keys, and each group's start offset in it.

    Keys are ordered by partition for any partition count, so `pack_by_key` reads them sequentially.
    """
    # Sorting values is several times faster than argsort, so store each key's index in the low bits of its hash.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = _mix_keys(keys)
    order &= ~index_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    keys = keys.take(order)
    # Keys whose hashes differ only in those bits may still be interleaved.
    hashes = _mix_keys(keys)
    if (hashes[1:] < hashes[:-1]).any():
        exact_order = np.argsort(hashes, kind="stable")
        keys = keys.take(exact_order)
        order = order.take(exact_order)
    starts = np.flatnonzero(mark_run_starts(keys))
    return keys.take(starts), order, starts


def pack_by_partition(rows: Columns, partition_ids: np.ndarray) -> pa.Table:
    """Pack rows into one block per non-empty partition, given each row's partition id."""
    order = np.argsort(partition_ids, kind="stable")
    sizes = np.bincount(partition_ids)
    non_empty_ids = np.flatnonzero(sizes).astype(np.int32)
    row_offsets = np.append(0, np.cumsum(sizes[non_empty_ids]))
    blocks = {"part": non_empty_ids}
    for name, values in taken(rows, order).items():
        _, offsets_buffer = pa.array(
            row_offsets * values.itemsize, pa.int32()
        ).buffers()
        buffers = [None, offsets_buffer, pa.py_buffer(values)]
        blocks[f"{name}_{_SPARK_TYPES[values.dtype]}"] = pa.Array.from_buffers(
            pa.binary(), len(non_empty_ids), buffers
        )
    return pa.table(blocks)


def pack_by_key(rows: Columns, key: str, parts: int) -> pa.Table:
    """Hash-partition rows on the long column `key`, returning one block per non-empty partition."""
    return pack_by_partition(rows, hash_range_index(_mix_keys(rows[key]), parts))


def _binary_data_buffer(array: pa.Array) -> pa.Buffer:
    """Return the data of a binary array without nulls, which Arrow stores contiguously."""
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64 if pa.types.is_large_binary(array.type) else np.int32
    )
    return data_buffer[offsets[array.offset] : offsets[array.offset + len(array)]]


def unpack(blocks: pa.Table) -> Columns:
    """Unpack blocks into NumPy columns. If block types are mixed, each populates only its own columns."""
    rows = {}
    for column in blocks.drop_columns("part").column_names:
        name, type_name = column.rsplit("_", 1)
        data = b"".join(
            _binary_data_buffer(chunk)
            for chunk in blocks[column].drop_null().chunks
            if len(chunk)
        )
        rows[name] = np.frombuffer(data, _DTYPES[type_name])
    return rows


def count_rows(blocks: DataFrame) -> int:
    """Return the total number of rows packed in the blocks."""
    column = blocks.columns[-1]
    return (blocks.select(F.sum(F.length(column))).first()[0] or 0) // _DTYPES[
        column.rsplit("_", 1)[1]
    ].itemsize


def _pack_batches(
    batches: Iterable[pa.RecordBatch],
    read: Callable[[pa.Table], Columns],
    key: str,
    parts: int,
) -> Iterator[pa.RecordBatch]:
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PACK_BUFFER_BYTES:
            yield from pack_by_key(
                read(pa.Table.from_batches(buffered_batches)), key, parts
            ).to_batches()
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield from pack_by_key(
            read(pa.Table.from_batches(buffered_batches)), key, parts
        ).to_batches()


def read_blocks(
    source: DataFrame,
    read: Callable[[pa.Table], Columns],
    schema: str,
    key: str,
    parts: int,
) -> DataFrame:
    """Apply `read` to each chunk of `source` and pack the output into blocks."""
    return source.mapInArrow(
        partial(_pack_batches, read=read, key=key, parts=parts), schema
    )


def read_partitioned_blocks(
    source: DataFrame,
    read: Callable[[pa.Table], Columns],
    schema: str,
    key: str,
    parts: int,
) -> GroupedData:
    """Build blocks with `read_blocks` and group them by partition to co-locate equal keys."""
    return read_blocks(source, read, schema, key, parts).groupBy("part")


def partition_into_blocks(rows: DataFrame, key: str, parts: int) -> GroupedData:
    """Pack numeric rows without nulls into blocks and group them by partition to co-locate equal keys."""
    return read_partitioned_blocks(
        rows, columns_of, block_schema(**get_column_types(rows)), key, parts
    )
