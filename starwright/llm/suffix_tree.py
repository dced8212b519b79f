"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, "The power of amnesia", 1996).

The tree's states are variable-length contexts. A context's parent drops its first word, and the root is empty.
The root is a unigram model with add-one smoothing. Every other state discounts each of its counts by one and assigns
the freed mass, its *escape* probability, to its parent's distribution. A token is predicted by the longest state that
is a suffix of the preceding words.

Each step from the root to that state multiplies the token's probability by the state's escape probability, and by
another factor if the token followed that context at least twice. A text's log probability is therefore a sum of
weights of n-grams (a context followed by a token), which can be stored in a table of any size. So can the states: a
context is itself the n-gram that ends one token earlier, and its escape is an additional weight for that n-gram.

Most long n-grams occur once and have no weight. A single-hash Bloom filter of the repeated n-grams (`sieve`) drops
most of these before the shuffles. It has no false negatives, so its size affects performance but not the result.

Tokens, n-grams and texts are identified by 64-bit hashes. N-grams are shuffled in blocks, and the partition count
(`parts`) scales with their number. The tree is also stored in blocks, partitioned by scoring pass (`wave`). Passes
run sequentially to limit peak disk usage.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starwright.llm.blocks import (
    Columns,
    block_schema,
    partition_into_blocks,
    columns_of,
    count_rows,
    group_keys,
    pack_by_key,
    pack_by_partition,
    read_blocks,
    read_partitioned_blocks,
    hash_range_index,
    taken,
    unpack,
)
from starwright.llm.corpus import (
    select_keyed_bytes,
    stored,
    stored_briefly,
    materialize_wide,
)
from starwright.llm.tasks import hash_spans, mark_run_starts, chunk_text_batches
from starwright.operators.rows import union_all
from starwright.operators.skew import join_lookup

# End-of-text token. It is uppercase, so it can't match any lowercased word.
_END_TOKEN = "E"
_ROOT_HASH = 0
_ROTATION_BITS = 7
_CHUNK_BYTES = 4 << 20
# N-grams are extracted in subchunks that fit in the CPU cache.
_SUBCHUNK_BYTES = 1 << 18
# Bloom filter cells are 64 bits wide, and the cell count must be a power of two.
_MAX_SIEVE_CELLS = 1 << 21
_TOKENS_PER_PART = 1_500_000
# Estimate used to size the stages that count the tokens.
_BYTES_PER_TOKEN = 8
# 32-bit counts are enough: they cover a single chunk, which has under 2**31 bytes of text.
_COUNTS_SCHEMA = block_schema(gram="long", token="long", count="int")
_NGRAMS_SCHEMA = block_schema(
    gram="long", parent_gram="long", count="long", probability="double"
)
# Blocks for one tree depth: states, which have a parent, and their n-grams that occur at least twice.
_NODES_SCHEMA = block_schema(gram="long", count="long", weight="double", parent="long")
_WEIGHTS_SCHEMA = "gram LONG, count LONG, weight DOUBLE"
# Maps each per-text sum computed in pass 0 to the SQL expression for a unigram's contribution.
_ROOT_TERMS = {
    "score": "weight",
    "base_score": "weight",
    "n_known": "1D",
    "n_tokens": "0D",
}


def _estimate_num_partitions(docs: DataFrame, num_tokens: int) -> int:
    """Estimate the partition count needed for each partition's n-grams to fit in a task's memory."""
    return max(
        num_tokens // _TOKENS_PER_PART + 1,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _collect_sum(df: DataFrame, column: str | Column) -> int:
    return int(df.select(F.sum(column)).first()[0] or 0)


def _rotate_hashes(hashes: np.ndarray, times: int) -> np.ndarray:
    bits = hashes.view(np.uint64)
    shift = times * _ROTATION_BITS % 64
    rotated = bits << shift
    rotated |= bits >> -shift % 64
    return rotated.view(np.int64)


def _ngram_hash(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    ngram = _rotate_hashes(context, 1)
    ngram ^= token
    return ngram


def _tokenize(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the token count of each text."""
    terminated = pc.binary_join_element_wise(
        "", pc.ascii_lower(texts["text"].view(pa.string())), _END_TOKEN, "", " "
    )
    cumulative_bytes = np.cumsum(pc.binary_length(terminated).to_numpy())
    data = terminated.buffers()[2].slice(0, cumulative_bytes[-1]).to_pybytes()
    codes = np.frombuffer(data, np.uint8)
    is_space = codes - ord("\t") <= ord("\r") - ord("\t")
    is_space |= codes == ord(" ")
    # The data starts with a space, after which word and whitespace runs alternate.
    starts, ends = np.flatnonzero(mark_run_starts(is_space))[1:].reshape(-1, 2).T
    cumulative_tokens = np.searchsorted(starts, cumulative_bytes)
    return hash_spans(data, starts, ends).view(np.int64), np.diff(
        cumulative_tokens, prepend=0
    )


def _merge_bitmap_cells(blocks: pa.Table) -> pa.Table:
    rows = unpack(blocks)
    cell_idx, cells = pd.factorize(rows["cell"])
    bits = np.zeros(len(cells), np.int64)
    np.bitwise_or.at(bits, cell_idx, 1 << rows["bit"])
    return pa.table({"cell": cells, "bits": bits})


def _build_bloom_filter(
    df: DataFrame,
    extract_ngrams: Callable[[pa.Table], np.ndarray],
    count: int,
    parts: int,
) -> np.ndarray:
    """Build a single-hash Bloom filter of the `count` n-grams that `extract_ngrams` reads from `df`."""
    num_cells = min(1 << (count // 4).bit_length(), _MAX_SIEVE_CELLS)

    def compute_bit_positions(table: pa.Table) -> Columns:
        ngrams = extract_ngrams(table)
        return {"cell": (ngrams >> 6) & (num_cells - 1), "bit": ngrams & 63}

    positions = read_partitioned_blocks(
        df, compute_bit_positions, block_schema(cell="long", bit="long"), "cell", parts
    )
    cells = _collect_to_pandas(
        positions.applyInArrow(_merge_bitmap_cells, "cell LONG, bits LONG"), "cell"
    )
    bitmap = np.zeros(num_cells, "<i8")
    bitmap[cells.index] = cells["bits"]
    return bitmap


def _might_contain(sieve: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    byte_offsets = ngrams >> 3
    byte_offsets &= sieve.nbytes - 1
    return (
        (sieve.view(np.uint8).take(byte_offsets) >> (ngrams.astype(np.uint8) & 7)) & 1
    ).view(bool)


def _candidate_ngrams(
    texts: pa.RecordBatch, depth: int, sieve: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and last tokens of the n-grams at `depth` that may occur at least twice in training.

    A candidate's (n-1)-gram prefix and suffix must both pass `sieve`, the Bloom filter for the previous depth.
    """
    tokens, lengths = _tokenize(texts)
    lower_order = tokens
    for offset in range(1, depth):
        lower_order = _ngram_hash(lower_order[:-1], tokens[offset:])
    in_filter = _might_contain(sieve.value, lower_order)
    is_candidate = np.zeros(len(tokens), bool)
    is_candidate[:-depth] = in_filter[:-1] & in_filter[1:]
    # Exclude n-grams that would cross the boundary into the next text.
    is_candidate[
        np.cumsum(lengths) - np.minimum.outer(np.arange(1, depth + 1), lengths)
    ] = False
    starts = np.flatnonzero(is_candidate)
    last_tokens = tokens[depth:].take(starts)
    return _ngram_hash(lower_order.take(starts), last_tokens), last_tokens


def _map_subchunks(
    run: pa.RecordBatch, step: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]
) -> list[np.ndarray]:
    """Apply `step` to each subchunk of `run` and concatenate the corresponding output arrays."""
    return list(
        map(
            np.concatenate,
            zip(*map(step, chunk_text_batches([run], _SUBCHUNK_BYTES)), strict=True),
        )
    )


def _count_tokens_locally(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        tokens, _ = _map_subchunks(chunk, _tokenize)
        unigrams, counts = np.unique(tokens, return_counts=True)
        yield from pack_by_key(
            {"gram": unigrams, "count": counts}, "gram", parts
        ).to_batches()


def _sum_by(key: str, rows: Columns) -> Columns:
    keys, order, starts = group_keys(rows[key])
    return {key: keys} | {
        name: np.add.reduceat(rows[name].take(order), starts)
        for name in rows
        if name != key
    }


def _aggregate_token_counts(texts: DataFrame) -> DataFrame:
    parts = _estimate_num_partitions(
        texts, _collect_sum(texts, F.length("text")) // _BYTES_PER_TOKEN
    )
    return (
        texts.mapInArrow(
            partial(_count_tokens_locally, parts=parts),
            block_schema(gram="long", count="long"),
        )
        .groupBy("part")
        .applyInArrow(
            lambda blocks: pa.table(_sum_by("gram", unpack(blocks))),
            "gram LONG, count LONG",
        )
    )


def _count_candidate_ngrams(
    batches: Iterator[pa.RecordBatch], depth: int, sieve: Broadcast, parts: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        ngrams, tokens = _map_subchunks(
            chunk, partial(_candidate_ngrams, depth=depth, sieve=sieve)
        )
        ngrams, order, starts = group_keys(ngrams)
        counts = np.diff(starts, append=len(order)).astype(np.int32)
        totals = {
            "gram": ngrams,
            "token": tokens.take(order.take(starts)),
            "count": counts,
        }
        yield from pack_by_key(totals, "gram", parts).to_batches()


def _filter_repeated_transitions(blocks: pa.Table, parts: int) -> pa.Table:
    rows = unpack(blocks)
    ngrams, order, starts = group_keys(rows["gram"])
    counts = np.add.reduceat(rows["count"].take(order), starts, dtype=np.int64)
    repeated = np.flatnonzero(counts > 1)
    token = rows["token"][order[starts[repeated]]]
    transitions = {
        "context": _rotate_hashes(ngrams[repeated] ^ token, -1),
        "token": token,
        "count": counts[repeated],
    }
    return pack_by_key(transitions, "context", parts)


def _count_transitions(
    texts: DataFrame, depth: int, sieve: Broadcast, parts: int
) -> DataFrame:
    """Count the tokens that follow each `depth`-word context across all texts, given the contexts' Bloom filter.

    Returns blocks partitioned by context. Transitions seen only once are dropped, as their discounted count is zero.
    """
    counts = texts.mapInArrow(
        partial(_count_candidate_ngrams, depth=depth, sieve=sieve, parts=parts),
        _COUNTS_SCHEMA,
    )
    schema = block_schema(context="long", token="long", count="long")
    return counts.groupBy("part").applyInArrow(
        lambda blocks: _filter_repeated_transitions(blocks, parts), schema
    )


def _transition_ngram_hashes(transitions: pa.Table) -> np.ndarray:
    rows = unpack(transitions)
    return _ngram_hash(rows["context"], rows["token"])


def _inner_join(rows: Columns, lookup: Columns, key: str) -> Columns:
    """Inner join `rows` with `lookup` on `key`. If hashes collide in `lookup`, use the first matching row."""
    keys = pd.Index(lookup.pop(key))
    if not keys.is_unique:
        is_first = ~keys.duplicated()
        keys, lookup = keys[is_first], {
            name: values[is_first] for name, values in lookup.items()
        }
    lookup_idx = keys.get_indexer(rows[key])
    matched_idx = np.flatnonzero(lookup_idx >= 0)
    return taken(rows, matched_idx) | taken(lookup, lookup_idx.take(matched_idx))


def _join_context(transitions: pa.Table, lower_order: pa.Table, parts: int) -> pa.Table:
    ngrams = unpack(lower_order)
    contexts = {
        "context": ngrams["gram"],
        "parent": ngrams["parent_gram"],
        "visits": ngrams["count"],
    }
    rows = _inner_join(unpack(transitions), contexts, "context")
    context_idx, _ = pd.factorize(rows["context"])
    rows["retained"] = np.bincount(context_idx, rows["count"] - 1).astype(np.int64)[
        context_idx
    ]
    rows["parent_gram"] = _ngram_hash(rows.pop("parent"), rows["token"])
    return pack_by_key(rows, "parent_gram", parts)


def _join_parent(transitions: pa.Table, lower_order: pa.Table, parts: int) -> pa.Table:
    ngrams = unpack(lower_order)
    parents = {
        "parent_gram": ngrams["gram"],
        "parent_probability": ngrams["probability"],
    }
    return pack_by_key(
        _inner_join(unpack(transitions), parents, "parent_gram"), "context", parts
    )


def _join_lower_order_ngrams(
    transitions: DataFrame, lower_order: GroupedData, parts: int
) -> DataFrame:
    """Join transitions with the (n-1)-grams in `lower_order` to add context counts and parent probabilities.

    Both the input and output transitions are in blocks partitioned by context.
    """
    types = dict.fromkeys(
        ("context", "token", "count", "visits", "retained", "parent_gram"), "long"
    )
    context_schema = block_schema(**types)
    output_schema = block_schema(**types, parent_probability="double")
    return (
        transitions.groupBy("part")
        .cogroup(lower_order)
        .applyInArrow(
            lambda left, right: _join_context(left, right, parts), context_schema
        )
        .groupBy("part")
        .cogroup(lower_order)
        .applyInArrow(
            lambda left, right: _join_parent(left, right, parts), output_schema
        )
    )


def _smooth_transitions(linked: pa.Table) -> Columns:
    """Unpack the joined transitions and add the derived `gram`, `escape` and smoothed `probability` columns."""
    rows = unpack(linked)
    escape = 1 - rows["retained"] / rows["visits"]
    probability = (rows["count"] - 1) / rows["visits"] + escape * rows[
        "parent_probability"
    ]
    return rows | {
        "gram": _ngram_hash(rows["context"], rows["token"]),
        "escape": escape,
        "probability": probability,
    }


def _to_ngram_columns(linked: pa.Table) -> Columns:
    rows = _smooth_transitions(linked)
    return {
        name: rows[name] for name in ("gram", "parent_gram", "count", "probability")
    }


def _assign_scoring_pass(ngrams: np.ndarray, depth: int, max_depth: int) -> np.ndarray:
    """Return the scoring pass for each n-gram at `depth`.

    Pass 0 handles unigrams. All other n-grams are hash-partitioned across `max_depth` further passes to balance the
    load: the depths vary widely in size, and the largest pass determines peak disk usage.
    """
    return (
        hash_range_index(ngrams, max_depth) + 1
        if depth
        else np.zeros(len(ngrams), np.uint8)
    )


def _prune_states(
    transitions: pa.Table,
    parents: pa.Table,
    min_gain: float,
    depth: int,
    max_depth: int,
) -> pa.Table:
    """Keep the contexts that reach `min_gain` or appear in `parents`, along with their n-grams.

    Gain is a context's KL divergence from its parent in nats, times its visits, divided by its stored transitions.
    """
    rows = _smooth_transitions(transitions)
    context_idx, contexts = pd.factorize(rows["context"])
    context_row = np.empty(len(contexts), np.int64)
    context_row[context_idx] = np.arange(len(context_idx))
    escapes = rows["escape"]
    parent_prob = rows["parent_probability"]
    prob = rows["probability"]
    visits = rows["visits"][context_row]
    escape = escapes[context_row]
    parent = _rotate_hashes(
        rows["parent_gram"][context_row] ^ rows["token"][context_row], -1
    )
    stored_divergence = np.bincount(context_idx, prob * np.log(prob / parent_prob))
    backoff_divergence = (
        escape * (1 - np.bincount(context_idx, parent_prob)) * np.log(escape)
    )
    gain = visits * (stored_divergence + backoff_divergence) / np.bincount(context_idx)
    keep_mask = (gain >= min_gain) | pd.Index(contexts).isin(unpack(parents)["parent"])
    states = {
        "gram": contexts,
        "count": visits,
        "weight": np.log10(escape),
        "parent": parent,
    }
    ngrams = {
        "gram": rows["gram"],
        "count": rows["count"],
        "weight": np.log10(prob / (escapes * parent_prob)),
    }
    states = taken(states, np.flatnonzero(keep_mask))
    ngrams = taken(ngrams, np.flatnonzero(keep_mask[context_idx]))
    # A state is keyed by its context, which is an n-gram at the previous depth.
    state_blocks = pack_by_partition(
        states, _assign_scoring_pass(states["gram"], depth - 1, max_depth)
    )
    ngram_blocks = pack_by_partition(
        ngrams, _assign_scoring_pass(ngrams["gram"], depth, max_depth)
    )
    return pa.concat_tables([state_blocks, ngram_blocks], promote_options="default")


def _build_nodes(
    linked: DataFrame,
    children: DataFrame,
    min_gain: float,
    depth: int,
    max_depth: int,
    parts: int,
) -> DataFrame:
    """Return the contexts that pass the divergence test or are parents of states in `children`, and their n-grams."""
    parents = children.select("part", "parent_long").dropna()
    cogrouped = linked.groupBy("part").cogroup(
        read_partitioned_blocks(
            parents, unpack, block_schema(parent="long"), "parent", parts
        )
    )
    nodes = cogrouped.applyInArrow(
        lambda left, right: _prune_states(left, right, min_gain, depth, max_depth),
        _NODES_SCHEMA,
    )
    return materialize_wide(nodes, "nodes", partition_by="part").withColumn(
        "depth", F.lit(depth)
    )


def _unpack_node_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for blocks in map(pa.table, batches):
        for block_idx, depth in enumerate(blocks["depth"]):
            rows = unpack(blocks.slice(block_idx, 1).drop_columns("depth"))
            num_rows = len(rows["gram"])
            parent = (
                rows["parent"]
                if len(rows["parent"])
                else pa.nulls(num_rows, pa.int64())
            )
            yield pa.record_batch(
                rows | {"parent": parent, "depth": pa.repeat(depth, num_rows)}
            )


def _collect_to_pandas(df: DataFrame, index_col: str) -> pd.DataFrame:
    return pd.DataFrame(columns_of(df.toArrow())).set_index(index_col)


def _iter_ngram_occurrences(
    tokens: np.ndarray, wave: int, sieves: Sequence[Broadcast]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and hashes of the n-grams in scoring pass `wave` (>= 1) that may have a weight.

    An n-gram that crosses into the next text has an end token in its context, so it never matches one in the tree.
    """
    ngrams, max_depth = tokens, len(sieves) - 1
    for depth in range(1, max_depth + 1):
        lower_order = ngrams
        ngrams = _ngram_hash(ngrams[:-1], tokens[depth:])
        # Bloom filter lookups cost far more than hashing, so only probe the n-grams that passed the previous check.
        starts = np.flatnonzero(_assign_scoring_pass(ngrams, depth, max_depth) == wave)
        for bloom_filter, hashes in (
            (sieves[depth], ngrams),
            (sieves[depth - 1], lower_order),
            (sieves[depth - 1], lower_order[1:]),
        ):
            starts = starts.compress(
                _might_contain(bloom_filter.value, hashes.take(starts))
            )
        yield starts, ngrams.take(starts)


def _sum_columns_for_pass(wave: int) -> list[str]:
    """Return the names of the columns that a scoring pass sums for each text."""
    return ["score"] if wave else list(_ROOT_TERMS)


def _filter_common_weights(
    batches: Iterator[pa.RecordBatch], min_count: float
) -> Iterator[pa.RecordBatch]:
    for blocks in map(pa.table, batches):
        rows = unpack(blocks)
        yield pa.record_batch(taken(rows, np.flatnonzero(rows["count"] >= min_count)))


def _compute_rare_terms(blocks: pa.Table, wave: int, min_count: float) -> Columns:
    """Return each rare non-root node's contribution to the sums of a scoring pass."""
    rows = unpack(blocks)
    rare_idx = np.flatnonzero(rows["count"] < min_count)
    terms = dict.fromkeys(_sum_columns_for_pass(wave), np.zeros(len(rare_idx)))
    return (
        {"gram": rows["gram"].take(rare_idx)}
        | terms
        | {"score": rows["weight"].take(rare_idx)}
    )


def _score_common_ngrams(
    batches: Iterator[pa.RecordBatch],
    wave: int,
    sieves: Sequence[Broadcast],
    common: Broadcast,
    parts: int,
) -> Iterator[pa.RecordBatch]:
    """Yield two kinds of blocks for a scoring pass: rare n-gram occurrences and per-text sums of common n-grams.

    Each rare `gram` carries the digest of its source text in the `user` column.
    """
    common_ngrams = common.value.index
    weights = np.append(common.value["weight"], 0.0)
    base_weights = np.append(common.value["base"], 0.0)

    def score_subchunk(texts: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ngrams, lengths = _tokenize(texts)
        text_idx = np.repeat(np.arange(len(texts)), lengths)
        if wave:
            positions, ngrams = map(
                np.concatenate,
                zip(*_iter_ngram_occurrences(ngrams, wave, sieves), strict=True),
            )
            text_idx = text_idx.take(positions)
        lookup_idx = common_ngrams.get_indexer(ngrams)
        sums = [np.bincount(text_idx, weights.take(lookup_idx), len(texts))]
        if wave == 0:
            # Every token seen in training has a positive root weight.
            base = base_weights.take(lookup_idx)
            text_starts = np.cumsum(lengths) - lengths
            sums += [
                np.add.reduceat(base, text_starts),
                np.add.reduceat(base > 0, text_starts),
                lengths,
            ]
        rare_idx = np.flatnonzero(lookup_idx < 0)
        # Sort by text so that repeated digests are adjacent and compress well.
        rare_idx = rare_idx[np.argsort(text_idx[rare_idx], kind="stable")]
        digests = texts["doc"].field("digest").to_numpy()
        return (
            digests[text_idx[rare_idx]],
            ngrams[rare_idx],
            digests,
            *(values.astype(float) for values in sums),
        )

    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        source_digests, ngrams, digests, *sums = _map_subchunks(chunk, score_subchunk)
        rare_blocks = pack_by_key(
            {"user": source_digests, "gram": ngrams}, "gram", parts
        )
        totals = _sum_by(
            "digest",
            dict(zip(_sum_columns_for_pass(wave), sums, strict=True), digest=digests),
        )
        yield from pa.concat_tables(
            [rare_blocks, pack_by_key(totals, "digest", parts)],
            promote_options="default",
        ).to_batches()


def _score_rare_ngrams(blocks: pa.Table, terms: pa.Table, parts: int) -> pa.Table:
    """Combine one partition's common n-gram sums and rare n-gram terms into blocks of per-text totals."""
    common = unpack(blocks)
    occurrences = {"digest": common.pop("user"), "gram": common.pop("gram")}
    rare = _inner_join(occurrences, _sum_by("gram", unpack(terms)), "gram")
    return pack_by_key(
        _sum_by(
            "digest", {name: np.append(common[name], rare[name]) for name in common}
        ),
        "digest",
        parts,
    )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree. `tokens` and `vocabulary` are the training corpus's total and distinct token counts.

    `root` holds each token's `gram`, `count` and `weight`. `blocks` holds all other nodes, with their `depth` and their
    scoring pass as `part`. Both grow with the corpus. `sieves` holds one Bloom filter per depth, starting at the root.
    """

    tokens: int
    vocabulary: int
    root: DataFrame
    blocks: DataFrame
    sieves: Sequence[Broadcast]

    @property
    def nodes(self) -> DataFrame:
        """The `states` and the `weights` in one table."""
        non_root = self.blocks.mapInArrow(
            _unpack_node_rows, f"{_WEIGHTS_SCHEMA}, parent LONG, depth INT"
        )
        return union_all(
            [
                self.root.selectExpr("*", "bigint(NULL) AS parent", "0 AS depth"),
                non_root,
            ]
        )

    @property
    def states(self) -> DataFrame:
        """The contexts retained after pruning, with the columns `context`, `parent`, `visits`, `escape` and `depth`."""
        return self.nodes.where("parent IS NOT NULL").selectExpr(
            "gram AS context",
            "parent",
            "count AS visits",
            "pow(10, weight) AS escape",
            "depth",
        )

    @property
    def weights(self) -> DataFrame:
        """The n-grams of the root and of the states, with the columns `gram`, `depth`, `count` and `weight`."""
        return self.nodes.where("parent IS NULL").select(
            "gram", "depth", "count", "weight"
        )

    def score(self, docs: DataFrame, common_grams: int = 1_000_000) -> DataFrame:
        """Return each document's log10 probability under the tree (`score`) and the unigram model (`base_score`).

        The other columns are `doc`, `n_tokens` and `n_known`, the number of in-vocabulary tokens. Out-of-vocabulary
        tokens share one extra vocabulary entry. A null or empty text consists of just the end token.

        N-grams and states that occur at least once per `common_grams` training tokens are broadcast, which is at most
        that many per depth. The rest are joined in a shuffle, and are too rare to cause hot keys. The threshold doesn't
        affect the result.
        """
        texts = select_keyed_bytes(docs)
        weights = self.blocks.drop("parent_long", "depth")
        min_count = self.tokens / common_grams
        is_common = F.col("count") >= min_count
        common_non_root = weights.mapInArrow(
            partial(_filter_common_weights, min_count=min_count), _WEIGHTS_SCHEMA
        )
        common = (
            self.root.where(is_common)
            .selectExpr("*", "weight AS base")
            .unionByName(common_non_root.selectExpr("*", "0D AS base"))
            .groupBy("gram")
            .agg(
                F.max("count").alias("count"),
                *(F.sum(name).alias(name) for name in ("weight", "base")),
            )
        )
        # Put the most frequent n-grams first so that most lookups hit on the first probe and stay in the CPU cache.
        common = docs.sparkSession.sparkContext.broadcast(
            _collect_to_pandas(common, "gram").sort_values("count")[::-1]
        )

        def run_scoring_pass(wave: int, num_tokens: int) -> DataFrame:
            """Sum one pass's weights for each distinct text. Materializing the sums frees disk for the next pass."""
            parts = _estimate_num_partitions(docs, max(self.tokens, num_tokens))
            sum_types = dict.fromkeys(_sum_columns_for_pass(wave), "double")
            read_terms = partial(
                read_blocks,
                schema=block_schema(gram="long", **sum_types),
                key="gram",
                parts=parts,
            )
            rare_terms = read_terms(
                weights.where(F.col("part") == wave),
                partial(_compute_rare_terms, wave=wave, min_count=min_count),
            )
            if wave == 0:
                term_exprs = (f"{term} AS {name}" for name, term in _ROOT_TERMS.items())
                rare_terms = rare_terms.unionByName(
                    read_terms(
                        self.root.where(~is_common).selectExpr("gram", *term_exprs),
                        columns_of,
                    )
                )
            score_common = partial(
                _score_common_ngrams,
                wave=wave,
                sieves=self.sieves,
                common=common,
                parts=parts,
            )
            schema = ", ".join(
                ["digest LONG", *(f"{name} DOUBLE" for name in sum_types)]
            )
            totals = (
                texts.mapInArrow(
                    score_common,
                    block_schema(user="long", gram="long", digest="long", **sum_types),
                )
                .groupBy("part")
                .cogroup(rare_terms.groupBy("part"))
                .applyInArrow(
                    lambda left, right: _score_rare_ngrams(left, right, parts),
                    block_schema(digest="long", **sum_types),
                )
                .groupBy("part")
                .applyInArrow(
                    lambda blocks: pa.table(_sum_by("digest", unpack(blocks))), schema
                )
            )
            return stored(totals, "wave-sums")

        keys = stored(
            texts.select("doc", "doc.digest", F.length("text").alias("size")),
            "scored-keys",
        )
        root_totals = run_scoring_pass(
            0, _collect_sum(keys, "size") // _BYTES_PER_TOKEN
        )
        num_tokens = _collect_sum(root_totals, "n_tokens")
        totals = (
            union_all(
                [
                    root_totals,
                    *(
                        run_scoring_pass(wave, num_tokens)
                        for wave in range(1, len(self.sieves))
                    ),
                ]
            )
            .groupBy("digest")
            .agg(*(F.sum(name).alias(name) for name in _sum_columns_for_pass(0)))
            .join(keys.groupBy("digest").agg(F.count("*").alias("repeats")), "digest")
            .selectExpr(
                "digest",
                *(f"{name} / repeats AS {name}" for name in _sum_columns_for_pass(0)),
            )
        )
        oov_baseline = F.col("n_tokens") * -math.log10(
            self.tokens + self.vocabulary + 1
        )
        return join_lookup(keys, stored(totals, "text-totals"), ["digest"]).select(
            "doc",
            F.col("n_tokens").cast("long").alias("n_tokens"),
            F.col("n_known").cast("long").alias("n_known"),
            (oov_baseline + F.col("base_score")).alias("base_score"),
            (oov_baseline + F.col("score")).alias("score"),
        )


def fit_suffix_tree(
    docs: DataFrame, max_depth: int = 3, min_gain: float = 0.5
) -> SuffixTree:
    """Fit a tree on all documents. Text is split on ASCII whitespace, with A-Z lowercased and an end token appended.

    A context of up to `max_depth` words is a candidate if some token follows it at least twice; any other context has
    the same distribution as its parent. A candidate becomes a state if its divergence from its parent gains at least
    `min_gain` nats per stored transition, or if it is a suffix of a longer state.

    Duplicate rows are all counted. Empty input produces a root-only tree that gives every token probability 1.
    """
    texts = select_keyed_bytes(docs).select("text")
    broadcast = docs.sparkSession.sparkContext.broadcast
    counts = stored(_aggregate_token_counts(texts), "token-counts")
    num_tokens, vocab_size = (
        counts.select(F.sum("count"), F.count("*")).fillna(0).first()
    )
    probability = ((F.col("count") + 1) / (num_tokens + vocab_size + 1)).alias(
        "probability"
    )
    root = counts.select(
        "gram",
        F.lit(_ROOT_HASH).cast("long").alias("parent_gram"),
        "count",
        probability,
    )
    parts = _estimate_num_partitions(docs, num_tokens)
    repeated = root.where("count > 1").select("gram")
    bloom_filters = [
        broadcast(
            _build_bloom_filter(
                repeated,
                lambda table: table["gram"].to_numpy(),
                repeated.count(),
                parts,
            )
        )
    ]

    def build_levels(lower_order: GroupedData, depth: int) -> list[DataFrame]:
        """Return the nodes of each level from `depth` onward. A level's transitions are released after pruning."""
        if depth > max_depth:
            empty_columns = (
                f"X'' AS {name}"
                for name in ("gram_long", "count_long", "weight_double", "parent_long")
            )
            return [root.limit(0).selectExpr(*empty_columns, "0 AS part", "0 AS depth")]
        with ExitStack() as stack:
            with stored_briefly(
                _count_transitions(texts, depth, bloom_filters[-1], parts),
                "transitions",
            ) as transitions:
                joined = stack.enter_context(
                    stored_briefly(
                        _join_lower_order_ngrams(transitions, lower_order, parts),
                        "grams",
                    )
                )
                bloom_filters.append(
                    broadcast(
                        _build_bloom_filter(
                            transitions,
                            _transition_ngram_hashes,
                            count_rows(transitions),
                            parts,
                        )
                    )
                )
            deeper_levels = build_levels(
                read_partitioned_blocks(
                    joined, _to_ngram_columns, _NGRAMS_SCHEMA, "gram", parts
                ),
                depth + 1,
            )
            return [
                _build_nodes(
                    joined, deeper_levels[0], min_gain, depth, max_depth, parts
                ),
                *deeper_levels,
            ]

    root_weights = counts.selectExpr("gram", "count", "log10(count + 1) AS weight")
    return SuffixTree(
        num_tokens,
        vocab_size,
        root_weights,
        union_all(build_levels(partition_into_blocks(root, "gram", parts), 1)),
        bloom_filters,
    )
