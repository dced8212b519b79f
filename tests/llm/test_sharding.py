import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from starwright.llm.queries import shard_assignment
from starwright.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.made_up import read_corpus_rows
from tests.support import assert_same_rows


def reference_shard(doc_id, num_shards):
    key = 42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
    shard = next_shard = 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_shards_are_determined_by_doc_id_and_slots_are_contiguous(spark, corpus):
    result_df = shard_assignment(spark, corpus)
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text, _ in read_corpus_rows(corpus, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text) + 16,
            zlib.crc32(text),
            "key",
            reference_shard(doc_id, 40),
            reference_shard(doc_id, 41),
        )
        for doc_id, text in texts
    ]
    assert_same_rows(result_df.drop("slot"), expected)
    slots_by_shard = defaultdict(list)
    for row in result_df.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_jump_hash_stays_balanced_and_moves_keys_only_to_new_shard(shards):
    keys = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    before = jump_hash(keys, shards)
    after = jump_hash(keys, shards + 1)
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) == pytest.approx(len(keys) / (shards + 1), rel=0.06)


@pytest.mark.usefixtures("as_if_large")
def test_slots_are_independent_of_partitioning_and_written_in_order(frame, tmp_path):
    docs_df = frame("documents", [(i % 200, f"text {i}") for i in range(600)])
    sharded_df = assign_shards(docs_df, 3)
    assert_same_rows(assign_shards(docs_df.repartition(7), 3), sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, row_count in Counter(row.shard for row in sharded_df.collect()).items():
        assert pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "slot"
        ].to_pylist() == list(range(row_count))
