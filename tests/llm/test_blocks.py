from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm.blocks import group_keys, pack_by_key, pack_by_partition, unpack
from starwright.llm.tasks import HASH_MULTIPLIER


@pytest.mark.parametrize("size", [0, 1, 2, 1024, 5000])
def test_group_keys_separates_hashes_differing_only_in_low_bits(size):
    hashes = np.random.default_rng(1).integers(0, 7, size, np.uint64)
    keys = (hashes * np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))).view(np.int64)
    distinct_keys, order, starts = group_keys(keys)
    counts = np.diff(starts, append=size)
    assert sorted(zip(distinct_keys, counts, strict=True)) == sorted(
        Counter(keys).items()
    )
    assert np.array_equal(keys[order], np.repeat(distinct_keys, counts))
    assert sorted(order) == list(range(size))


@pytest.mark.parametrize("parts", [1, 7, 256, 1000])
def test_pack_by_key_preserves_grouped_key_order(parts):
    keys, _, _ = group_keys(np.arange(-5000, 5000))
    blocks = pack_by_key({"key": keys}, "key", parts)
    assert blocks["part"].to_pylist() == list(range(parts))
    assert np.array_equal(unpack(blocks)["key"], keys)


@pytest.mark.parametrize("cell", [pa.binary(), pa.large_binary()])
def test_unpack_respects_slice_bounds_for_mixed_blocks(cell):
    partition_ids = np.array([2, 0, 1, 2])
    packed_tables = [
        pack_by_partition({"count": np.arange(4, dtype=np.int32)}, partition_ids),
        pack_by_partition({"weight": np.arange(4) / 2}, partition_ids),
    ]
    blocks = pa.concat_tables(packed_tables, promote_options="default")
    blocks = blocks.cast(
        pa.schema({"part": pa.int32(), "count_int": cell, "weight_double": cell})
    )
    for table in blocks, blocks.combine_chunks():
        columns = unpack(table.slice(1, 4))
        assert (columns["count"].tolist(), columns["weight"].tolist()) == (
            [2, 0, 3],
            [0.5, 1.0],
        )
