"""Small helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier that spreads low bits upward: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WORD_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
# How many bits of eight bytes lie beyond the end of a range, by how many of its bytes are left.
_SURPLUS_BITS = np.arange(64, -1, -8).astype(np.uint64)


def tokenize_whitespace(text: bytes) -> list[bytes]:
    """Return what lies between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def tokenize_alphanumeric(text: bytes) -> list[bytes]:
    """Return the runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values ^= values >> 32
        values *= HASH_MULTIPLIER
    values ^= values >> 29
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty range of some bytes, for all ranges at once and eight bytes a step."""
    eights = np.ndarray(len(data), "<u8", data + bytes(7), strides=1)

    def step(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        values = eights[at]
        values <<= _SURPLUS_BITS.take(left, mode="clip")
        values += left.view(np.uint64) * HASH_MULTIPLIER
        return _mix_bits(values)

    sizes = ends - starts
    hashes = step(starts, sizes)
    longer = np.flatnonzero(sizes > 8)
    which, nth = expand_group_indices((sizes[longer] - 1) // 8)
    which, offset = longer[which], 8 * (nth + 1)
    np.add.at(hashes, which, step(starts[which] + offset, sizes[which] - offset))
    return hashes


def cuts(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges whose sizes, apart from the last item's, sum to under `limit`."""
    part = (np.cumsum(sizes) - sizes) // limit
    return pairwise([*np.flatnonzero(mark_run_starts(part)).tolist(), len(sizes)])


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about `max_bytes` of `text`, which bounds a task's memory."""
    for batch in batches:
        for first, end in cuts(pc.binary_length(batch["text"]).to_numpy(), max_bytes):
            yield batch.slice(first, end - first)
    # Workers outlive their tasks, and Arrow would keep what this one has freed.
    pa.default_memory_pool().release_unused()


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Mark the values that differ from the one before, and the first."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes laid end to end, return each member's group and its place in that group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[groups]
