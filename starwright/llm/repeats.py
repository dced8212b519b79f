"""Exact substring deduplication of a corpus using a sparse suffix array.

A *window* is a substring of the minimum length. Each window selects an *anchor* among its first bytes based only on
content (a minimizer; Roberts et al., 2004), so identical windows select the same offset and share a *core*: the bytes
starting at the anchor that any such window must contain. Adjacent windows usually select the same anchor, and together
they form a *segment* (the `piece` column). Only segments whose core occurs more than once are extracted and shuffled
by core. Each task sorts the suffixes that start at the anchors and the reversed prefixes that end there; a window is a
duplicate if another segment matches it far enough in both directions. Hashes are used only to route the work; matches
are determined by comparing bytes.

To handle skew, the segments of a hot core are salted across many tasks. Each task resolves its local duplicates and
forwards one copy of each distinct segment, split into narrower segments with longer cores, until no hot cores remain.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.corpus import (
    DOC_KEY_SCHEMA,
    select_keyed_bytes,
    hash_partition_id,
    stored,
)
from starwright.llm.suffix_sort import sort_suffixes
from starwright.llm.tasks import (
    HASH_MULTIPLIER,
    expand_group_indices,
    mark_run_starts,
    chunk_text_batches,
)
from starwright.operators.rows import union_all
from starwright.operators.skew import join_lookup

_LOCATION_SCHEMA = f"{DOC_KEY_SCHEMA}, start INT, end INT, anchor INT, core LONG"
_CHUNK_BYTES = 2 << 20
_WINDOW_BATCH_SIZE = 1 << 18
_SEGMENT_BATCH_SIZE = 4096
_NARROWING = 6


class _Shape(NamedTuple):
    """Minimizer settings: window `length` in bytes, number of anchor offsets (`choices`) and core hash `seed`."""

    length: int
    choices: int
    seed: int = 0

    @property
    def core_length(self) -> int:
        return self.length - self.choices + 1

    def cores(self, text: bytes, anchors: np.ndarray) -> np.ndarray:
        size, seed = self.core_length, self.seed
        hashes = [
            xxhash.xxh64_intdigest(text[anchor : anchor + size], seed)
            for anchor in anchors.tolist()
        ]
        return np.array(hashes, np.uint64).view(np.int64)

    def narrowed(self) -> "_Shape":
        return _Shape(self.length, math.ceil(self.choices / _NARROWING), self.seed + 1)


def _location_columns(
    docs: pa.Array,
    start: np.ndarray,
    end: np.ndarray,
    anchor: np.ndarray,
    core: np.ndarray,
) -> dict:
    positions = {"start": start, "end": end, "anchor": anchor}
    return {
        "doc": docs,
        **{name: values.astype(np.int32) for name, values in positions.items()},
        "core": core,
    }


def _find_window_anchors(text: bytes, shape: _Shape) -> np.ndarray:
    """Return each window's anchor: the leftmost candidate that minimizes the hash of the core's first eight bytes."""
    num_cores = len(text) - shape.core_length + 1
    core_prefixes = np.ndarray(num_cores, "<u8", text + bytes(7), strides=1) << 8 * max(
        8 - shape.core_length, 0
    )
    minimizers = (core_prefixes * HASH_MULTIPLIER) >> 32 << 32 | np.arange(
        num_cores, dtype=np.uint64
    )
    width = 1
    while step := min(width, shape.choices - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    return minimizers.astype(np.int32)


def _split_into_segments(text: bytes, offset: int, shape: _Shape) -> np.ndarray:
    """Return the start, end, anchor, core hash and `run_end` of a text's segments, as a five-row array.

    Periodic text produces runs of identical segments. Only the first is returned, with `run_end` at the end of the run.
    """
    anchors = _find_window_anchors(text, shape)
    start = np.flatnonzero(mark_run_starts(anchors))
    end = np.append(start[1:], len(anchors)) + shape.length - 1
    anchor = anchors[start]
    core = shape.cores(text, anchor)
    is_run_start = mark_run_starts(core)
    for index in np.flatnonzero(~is_run_start).tolist():
        is_run_start[index] = (
            text[start[index] : end[index]] != text[start[index - 1] : end[index - 1]]
        )
    run_end = end[np.append(is_run_start[1:], True)]
    return np.array(
        [
            start[is_run_start] + offset,
            end[is_run_start] + offset,
            anchor[is_run_start] + offset,
            core[is_run_start],
            run_end + offset,
        ]
    )


def _locate_segments(
    batches: Iterator[pa.RecordBatch], shape: _Shape
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        rows, segment_arrays = [], []
        for row, text in enumerate(chunk["text"].to_pylist()):
            for offset in range(0, len(text) - shape.length + 1, _WINDOW_BATCH_SIZE):
                rows.append(row)
                segment_arrays.append(
                    _split_into_segments(
                        text[offset : offset + _WINDOW_BATCH_SIZE + shape.length - 1],
                        offset,
                        shape,
                    )
                )
        if segment_arrays:
            *location, run_end = np.concatenate(segment_arrays, axis=1)
            docs = chunk["doc"].take(
                np.repeat(rows, [segments.shape[1] for segments in segment_arrays])
            )
            yield pa.record_batch(
                _location_columns(docs, *location)
                | {"run_end": run_end.astype(np.int32)}
            )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        texts, rows = (
            chunk["text"].to_pylist(),
            expand_group_indices(pc.list_value_length(chunk["places"]).to_numpy())[0],
        )
        locations = pa.RecordBatch.from_struct_array(chunk["places"].flatten())
        ranges = zip(
            rows.tolist(),
            locations["start"].to_pylist(),
            locations["end"].to_pylist(),
            strict=True,
        )
        segments = pa.array(
            [texts[row][start:end] for row, start, end in ranges], pa.binary()
        )
        yield locations.add_column(0, "doc", chunk["doc"].take(rows)).append_column(
            "piece", segments
        )


def _rebatch_by_core(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments, sorted by core, into small batches. Only salted cores may be split across batches."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), _SEGMENT_BATCH_SIZE):
            segments = pa.concat_batches(
                [*pending, batch.slice(offset, _SEGMENT_BATCH_SIZE)]
            )
            last_group_start = np.flatnonzero(
                mark_run_starts(segments["core"].to_numpy())
            )[-1]
            num_ready = (
                len(segments) if segments["parts"][-1].as_py() > 1 else last_group_start
            )
            pending = [segments.slice(num_ready)] if num_ready < len(segments) else []
            if num_ready:
                yield segments.slice(0, num_ready)
    yield from pending


def _common_prefix_ids(
    symbols: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray,
    prefix_lengths: np.ndarray,
) -> np.ndarray:
    """Sort suffixes and, for each prefix length, assign the same ID to those in a group that share that prefix."""
    order, lcp = sort_suffixes(
        symbols * (np.arange(symbols.shape[1]) < lengths[:, None]), group_sizes
    )
    prefix_ids = np.empty((len(order), len(prefix_lengths)), np.int32)
    prefix_ids[order] = np.cumsum(lcp[:, None] < prefix_lengths, axis=0, dtype=np.int32)
    return prefix_ids


class _SegmentBatch:
    """A batch of concatenated segments. A window is identified by its segment and the anchor's offset in the window."""

    def __init__(self, batch: pa.RecordBatch, shape: _Shape):
        self.batch, self.shape = batch, shape
        self.contents = batch["piece"].to_pylist()
        self.text = b"".join(self.contents)
        start, end, self.anchor = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("start", "end", "anchor")
        )
        self.before, self.after = self.anchor - start, end - self.anchor
        self.at = np.cumsum(end - start) - self.after

    def _windows(self, segment_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        min_offsets = self.shape.length - self.after[segment_ids]
        group_ids, index_in_group = expand_group_indices(
            self.before[segment_ids] - min_offsets + 1
        )
        return segment_ids[group_ids], min_offsets[group_ids] + index_in_group

    def _extents(
        self,
        segment_ids: np.ndarray,
        anchor_offsets: np.ndarray,
        is_run_start: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the segment ID of each marked run of windows, and its start and end relative to the anchor."""
        return (
            segment_ids[is_run_start],
            -anchor_offsets[np.roll(is_run_start, -1)],
            self.shape.length - anchor_offsets[is_run_start],
        )

    def _rows(
        self,
        segment_ids: np.ndarray,
        *relative_offsets: np.ndarray,
        core: np.ndarray,
        contents: list,
    ) -> pa.RecordBatch:
        locations = _location_columns(
            self.batch["doc"].take(segment_ids),
            *(self.anchor[segment_ids] + offset for offset in relative_offsets),
            core,
        )
        return pa.record_batch(locations | {"piece": pa.array(contents, pa.binary())})

    def repeats(self) -> pa.RecordBatch:
        """Return the range covered by each segment's duplicate windows, with a null `piece`.

        The windows all contain the anchor, so the range is contiguous.
        """
        length = self.shape.length
        choices = self.shape.choices
        symbols = np.pad(
            np.frombuffer(self.text, np.uint8).astype(np.uint16) + 1,
            (choices, length + 1),
        )
        suffixes = sliding_window_view(symbols, length + 1)[self.at + choices]
        prefixes = sliding_window_view(symbols, choices)[self.at, ::-1]
        group_sizes = np.diff(
            np.flatnonzero(mark_run_starts(self.batch["core"].to_numpy())),
            append=len(self.batch),
        )
        forward_ids = _common_prefix_ids(
            suffixes, self.after, group_sizes, length - np.arange(choices)
        )
        backward_ids = _common_prefix_ids(
            prefixes, self.before, group_sizes, np.arange(choices)
        )

        segment_ids, anchor_offsets = self._windows(np.arange(len(self.batch)))
        radix = len(self.batch) + 1
        window_keys = (
            anchor_offsets * radix + forward_ids[segment_ids, anchor_offsets]
        ) * radix + backward_ids[segment_ids, anchor_offsets]
        _, key_indices, key_counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        is_duplicate = key_counts[key_indices] > 1
        segment_ids, start, end = self._extents(
            segment_ids[is_duplicate],
            anchor_offsets[is_duplicate],
            mark_run_starts(segment_ids[is_duplicate]),
        )
        return self._rows(
            segment_ids,
            start,
            end,
            start,
            core=np.zeros(len(segment_ids), np.int64),
            contents=[None] * len(segment_ids),
        )

    def unsettled(self) -> pa.RecordBatch:
        """Deduplicate the segments of salted cores and split them into narrower segments for the next iteration."""
        next_shape = self.shape.narrowed()
        salted_ids = np.flatnonzero(self.batch["parts"].to_numpy() > 1).tolist()
        distinct_segments = {
            (self.contents[index], self.before[index]): index for index in salted_ids
        }
        segment_ids, anchor_offsets = self._windows(
            np.array(list(distinct_segments.values()), np.int64)
        )
        is_run_start = mark_run_starts(segment_ids) | (
            anchor_offsets % next_shape.choices == 0
        )
        new_anchor = -(
            anchor_offsets[is_run_start] // next_shape.choices * next_shape.choices
        )
        segment_ids, start, end = self._extents(
            segment_ids, anchor_offsets, is_run_start
        )
        base = self.at[segment_ids]
        contents = [
            self.text[low:high]
            for low, high in zip(
                (base + start).tolist(), (base + end).tolist(), strict=True
            )
        ]
        return self._rows(
            segment_ids,
            start,
            end,
            new_anchor,
            core=next_shape.cores(self.text, base + new_anchor),
            contents=contents,
        )


def _compare_segments(
    batches: Iterator[pa.RecordBatch], shape: _Shape
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_core(batches):
        segments = _SegmentBatch(batch, shape)
        yield segments.repeats()
        yield segments.unsettled()


def _filter_shared_cores(segments: DataFrame, group_size: int) -> DataFrame:
    """Keep the segments whose core occurs more than once, adding `parts`, the number of salt buckets the core needs."""
    shared_cores = segments.groupBy("core").count().filter("count > 1")
    salt_counts = shared_cores.select(
        "core", F.ceil(F.col("count") / group_size).cast("int").alias("parts")
    )
    return join_lookup(segments, stored(salt_counts, "shared-cores"), ["core"], "inner")


def _find_repeated_ranges(
    texts: DataFrame, min_bytes: int, group_size: int
) -> DataFrame:
    """Return ranges (`doc`, `start`, `end`) whose union is exactly the bytes in duplicate windows."""
    shape = _Shape(min_bytes, choices=min_bytes * 3 // 4 + 1)
    locations = stored(
        texts.mapInArrow(
            partial(_locate_segments, shape=shape), f"{_LOCATION_SCHEMA}, run_end INT"
        ),
        "anchors",
    )
    ranges = [
        locations.filter("run_end > end").selectExpr("doc", "start", "run_end AS end")
    ]

    location = F.struct("start", "end", "anchor", "core", "parts")
    candidates = (
        _filter_shared_cores(locations, group_size)
        .groupBy("doc")
        .agg(F.collect_set(location).alias("places"))
    )
    candidates = join_lookup(
        texts, stored(candidates, "wanted-pieces"), ["doc"], "inner"
    )
    segments = candidates.mapInArrow(
        _extract_segments, f"{_LOCATION_SCHEMA}, parts INT, piece BINARY"
    )
    while True:
        partitioned = segments.repartition(
            "core", hash_partition_id(F.col("parts"), "doc", "start")
        ).sortWithinPartitions("core")
        results = partitioned.mapInArrow(
            partial(_compare_segments, shape=shape), f"{_LOCATION_SCHEMA}, piece BINARY"
        )
        results = stored(results, "compared-pieces")
        ranges.append(results.filter("piece IS NULL").select("doc", "start", "end"))
        unresolved = results.filter("piece IS NOT NULL")
        if unresolved.isEmpty():
            return union_all(ranges)
        segments = _filter_shared_cores(unresolved, group_size)
        shape = shape.narrowed()


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        all_spans, cleaned_texts = [], []
        for text, ranges in zip(
            chunk["text"].to_pylist(), chunk["ranges"].to_pylist(), strict=True
        ):
            merged_spans = []
            for span in ranges or ():
                if merged_spans and span["start"] <= merged_spans[-1]["end"]:
                    merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
                else:
                    merged_spans.append(span)
            bounds = [
                0,
                *(bound for span in merged_spans for bound in span.values()),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
            all_spans.append(merged_spans)
        columns = [
            chunk["doc"],
            pa.array(all_spans, chunk["ranges"].type),
            pa.array(cleaned_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, names=["doc", "spans", "kept"])


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, group_size: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document; substrings never span
    documents. Returns `doc`, `spans` (the maximal removed byte ranges, end-exclusive) and `kept` (the remaining bytes,
    which may split a multi-byte character) for each document. `group_size` is the approximate number of segments per
    core sent to one task, and doesn't affect the result.

    Nothing is removed from null, empty or shorter texts. A duplicate row counts as another occurrence of its text.
    """
    if min_bytes < 1 or group_size < 2:
        raise ValueError("min_bytes must be at least 1, and group_size at least 2")
    texts = select_keyed_bytes(docs)
    ranges = _find_repeated_ranges(texts, min_bytes, group_size)
    ranges = ranges.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges")
    )
    texts_with_ranges = join_lookup(texts, stored(ranges, "repeated-ranges"), ["doc"])
    return texts_with_ranges.mapInArrow(
        _remove_ranges,
        f"{DOC_KEY_SCHEMA}, spans ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY",
    )
