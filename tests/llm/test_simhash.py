import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from starwright.llm.queries import near_duplicates
from starwright.llm.simhash import drop_near_duplicates, cluster_fingerprints
from tests.llm.made_up import generate_text, read_corpus_rows
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    unvisited = set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            component += neighbours
            unvisited -= neighbours
        yield frozenset(component)


def test_near_duplicate_clusters_match_brute_force_reference(spark, corpus):
    docs = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text, _ in read_corpus_rows(corpus, "documents")
    ]
    expected = []
    for component in reference_components([fingerprint for _, fingerprint in docs], 2):
        members = [doc for doc in docs if doc[1] in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    assert_same_rows(near_duplicates(spark, corpus), expected)


@pytest.mark.parametrize(
    "max_distance, segment_bits, block_size",
    [(2, 2, 1000), (2, 32, 7), (3, 8, 4), (1, 4, 2)],
)
def test_clustering_links_all_pairs_within_max_distance(
    spark, max_distance, segment_bits, block_size
):
    rng = random.Random(segment_bits)
    fingerprints = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(20))]
    for _ in range(400):
        bit_masks = rng.sample(
            [-(2**63), *(1 << bit for bit in range(63))], rng.randint(1, 4)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(bit_masks))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint LONG"
    )
    clusters = defaultdict(set)
    for row in cluster_fingerprints(
        fingerprints_df, max_distance, segment_bits, block_size
    ).collect():
        clusters[row.component].add(row.fingerprint)
    expected = {
        component
        for component in reference_components(fingerprints, max_distance)
        if len(component) > 1
    }
    assert set(map(frozenset, clusters.values())) == expected


@pytest.mark.usefixtures("as_if_large")
def test_drop_near_duplicates_keeps_one_row_per_cluster(frame):
    rng = random.Random(1)
    long_text = generate_text(rng, 3000)
    short_text = generate_text(rng, 50)
    rows = [
        (doc_id, long_text + " tail" * (doc_id % 2), "a") for doc_id in range(5, 100)
    ]
    rows += [
        (None, long_text, "b"),
        (2, short_text, "c"),
        (2, short_text, "c"),
        (None, "alone", None),
    ]
    assert_same_rows(
        drop_near_duplicates(frame("documents", rows)), [rows[0], *rows[-2:]]
    )
