"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is split into segments of a few megabytes of documents each, whose words are numbered consecutively. A
posting row holds a term's positions in one segment, so even the most frequent term produces no oversized row or group.
A phrase is routed only to the segments that contain its rarest term. There, its posting lists are intersected
shortest first, each shifted by the term's offset in the phrase.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.corpus import (
    DOC_KEY_SCHEMA,
    explode_range,
    select_keyed_bytes,
    hash_partition_id,
    stored,
)
from starwright.llm.tasks import (
    tokenize_alphanumeric,
    cuts,
    expand_group_indices,
    chunk_text_batches,
)
from starwright.operators.skew import join_lookup

_POSTINGS_SCHEMA = (
    f"segment LONG, term BINARY, frequency INT, positions ARRAY<INT>, {DOC_KEY_SCHEMA}"
)
_MATCHES_SCHEMA = f"{DOC_KEY_SCHEMA}, phrase STRING, start LONG, end LONG"

# Sentinel term for document entries, never a real token. Position is the document's start and frequency its length.
_DOCUMENT_TERM = ""
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_CANDIDATE_BATCH_SIZE = 1 << 20


def tokenize(text: Column) -> Column:
    """Split text into index tokens: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def _entries(
    segment_id: int,
    terms: pa.Array,
    frequencies: np.ndarray,
    positions: pa.Array,
    docs: pa.Array,
) -> pa.RecordBatch:
    columns = [
        np.full(len(terms), segment_id),
        terms,
        frequencies.astype(np.int32),
        positions,
        docs,
    ]
    return pa.record_batch(
        columns, names=["segment", "term", "frequency", "positions", "doc"]
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, chunk in enumerate(
        chunk_text_batches(batches, segment_bytes), first_segment_id
    ):
        doc_tokens = [
            pa.array(tokenize_alphanumeric(text.as_py()), pa.binary())
            for text in chunk["text"]
        ]
        lengths = np.array([len(tokens) for tokens in doc_tokens])
        starts = pa.ListArray.from_arrays(
            np.arange(len(chunk) + 1), (np.cumsum(lengths) - lengths).astype(np.int32)
        )
        yield _entries(
            segment_id,
            pa.repeat(_DOCUMENT_TERM.encode(), len(chunk)),
            lengths,
            starts,
            chunk["doc"],
        )

        encoded = pa.concat_arrays(doc_tokens).dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        positions_by_term = (
            np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
            & _POSITION_MASK
        )
        frequencies = np.bincount(term_ids)
        positions = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(frequencies)), positions_by_term.astype(np.int32)
        )
        yield _entries(
            segment_id,
            encoded.dictionary,
            frequencies,
            positions,
            pa.nulls(len(frequencies), chunk["doc"].type),
        )


class _IndexSegment:
    """An in-memory index segment, laid out for vectorized search over many phrases."""

    def __init__(self, entries: pa.Table):
        is_document = pc.field("term") == _DOCUMENT_TERM
        documents = entries.filter(is_document & (pc.field("frequency") > 0))
        starts = pc.list_flatten(documents["positions"]).to_numpy()
        self.docs = documents["doc"].take(np.argsort(starts))
        self.starts = np.sort(starts)

        postings = entries.filter(~is_document)
        self.terms = postings["term"].combine_chunks()
        # Append an empty posting list to represent all terms missing from this segment.
        self.sizes = np.append(postings["frequency"].to_numpy(), 0)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        keys = np.repeat(np.arange(len(self.sizes)) << _POSITION_BITS, self.sizes)
        self.keys = np.append(
            keys | pc.list_flatten(postings["positions"]).to_numpy(),
            np.iinfo(np.int64).max,
        )

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or `_POSITION_MASK` if there is none."""
        base = term_ids << _POSITION_BITS
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + min_positions)] - base,
            _POSITION_MASK,
        )

    def intersect(
        self, term_ids: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start and end of every match of equal-length phrases, given as rows of term IDs."""
        offsets_by_rarity = np.argsort(self.sizes[term_ids], axis=1)
        rarest_terms = term_ids[np.arange(len(term_ids)), offsets_by_rarity[:, 0]]
        rows, index_in_group = expand_group_indices(
            self.sizes[rarest_terms] * (slop + 1)
        )
        rarest_positions = (
            self.keys[self.offsets[rarest_terms[rows]] + index_in_group // (slop + 1)]
            & _POSITION_MASK
        )
        starts = (
            rarest_positions - offsets_by_rarity[rows, 0] - index_in_group % (slop + 1)
        )
        candidates = np.unique((rows << _POSITION_BITS | starts)[starts >= 0])
        rows = candidates >> _POSITION_BITS
        starts = candidates & _POSITION_MASK
        for offsets in offsets_by_rarity.T:
            expected = starts + offsets[rows]
            in_range = self.next_position(
                term_ids[rows, offsets[rows]], expected
            ) <= expected + slop * (offsets[rows] > 0)
            rows, starts = rows[in_range], starts[in_range]
        # Each term is within `slop` of its expected position. Now enforce term order and the total slop.
        ends = starts
        for offset, terms_at_offset in enumerate(term_ids.T):
            ends = self.next_position(terms_at_offset[rows], ends) + 1
            within_slop = ends - starts <= offset + 1 + slop
            rows = rows[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        return rows, starts, ends

    def matches(self, phrases: pa.Table, slop: int) -> Iterator[pa.Table]:
        lengths = pc.list_value_length(phrases["words"]).to_numpy()
        for length in np.unique(lengths):
            phrase_group = phrases.filter(lengths == length)
            term_ids = pc.index_in(
                pc.list_flatten(phrase_group["words"]), self.terms
            ).fill_null(len(self.terms))
            term_ids = term_ids.to_numpy().astype(np.int64).reshape(-1, length)
            for batch_start, batch_end in cuts(
                self.sizes[term_ids].min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
            ):
                rows, starts, ends = self.intersect(
                    term_ids[batch_start:batch_end], slop
                )
                start_doc, end_doc = (
                    np.searchsorted(self.starts, [starts, ends - 1], side="right") - 1
                )
                columns = {
                    "doc": self.docs.take(start_doc),
                    "phrase": phrase_group["phrase"].take(batch_start + rows),
                }
                positions = {
                    "start": starts - self.starts[start_doc],
                    "end": ends - self.starts[start_doc],
                }
                yield pa.table(columns | positions).filter(start_doc == end_doc)


def _search_segment(entries: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    if not len(phrases):
        columns = {
            "doc": entries["doc"].type,
            "phrase": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
        return pa.schema(columns).empty_table()
    return pa.concat_tables(_IndexSegment(entries).matches(phrases, slop))


@dataclass(frozen=True)
class PositionalIndex:
    """An index backed by materialized `entries`. To persist it, write them as Parquet and wrap them again on read."""

    entries: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, segment_bytes: int = 3 << 20) -> "PositionalIndex":
        """Index every word of every document, without a shuffle. Each segment covers about `segment_bytes` of text."""
        entries = select_keyed_bytes(docs).mapInArrow(
            partial(_build_postings, segment_bytes=segment_bytes), _POSTINGS_SCHEMA
        )
        return cls(
            stored(entries.withColumn("term", F.col("term").cast("string")), "index")
        )

    def documents(self) -> DataFrame:
        """Return `doc` and `n_words` for each indexed row."""
        doc_entries = self.entries.filter(F.col("term") == _DOCUMENT_TERM)
        return doc_entries.select(
            "doc", F.col("frequency").cast("long").alias("n_words")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_size: int = 200_000
    ) -> DataFrame:
        """Return every match of the texts in the `phrase` column, as `doc`, `phrase`, `start` and `end`.

        A match contains the phrase's words in order within one document, with at most `slop` other words in between.
        Positions are zero-based word offsets; `end` is exclusive and the earliest for its `start`. Matches may overlap.
        A task holds one segment and at most about `block_size` phrases.

        Null phrases and those without words match nothing. Phrases are deduplicated, while a duplicate document
        matches once per copy.
        """
        phrases = (
            phrases.select("phrase")
            .distinct()
            .withColumn("words", tokenize(F.col("phrase")))
        )
        phrases = stored(
            phrases.filter("phrase IS NOT NULL AND size(words) > 0"), "phrases"
        )
        terms = phrases.select(
            F.explode(F.array_append("words", _DOCUMENT_TERM)).alias("term")
        ).distinct()
        entries = join_lookup(
            self.entries, stored(terms, "terms"), ["term"], "left_semi"
        )
        frequencies = stored(
            entries.groupBy("term").agg(F.sum("frequency").alias("frequency")),
            "frequencies",
        )

        phrase_terms = join_lookup(
            phrases.select("phrase", F.explode("words").alias("term")),
            frequencies,
            ["term"],
        )
        rarest_terms = phrase_terms.groupBy("phrase").agg(
            F.min(F.struct("frequency", "term"))["term"].alias("term")
        )
        routed_phrases = join_lookup(
            entries.select("term", "segment"),
            stored(rarest_terms, "rarest"),
            ["term"],
            "inner",
        )

        num_blocks = phrases.count() // block_size + 1
        routed_phrases = routed_phrases.withColumns(
            {
                "words": tokenize(F.col("phrase")),
                "block": hash_partition_id(num_blocks, "phrase"),
            }
        )
        # Re-alias the columns to avoid ambiguous references, as both sides of the cogroup derive from `entries`.
        routed_phrases = routed_phrases.select(
            *(
                F.col(name).alias(name)
                for name in ("segment", "block", "phrase", "words")
            )
        )
        return (
            entries.withColumn("block", explode_range(num_blocks))
            .groupBy("segment", "block")
            .cogroup(routed_phrases.groupBy("segment", "block"))
            .applyInArrow(
                lambda segment, phrase_block: _search_segment(
                    segment, phrase_block, slop
                ),
                _MATCHES_SCHEMA,
            )
        )
