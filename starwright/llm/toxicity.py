"""Toxicity scoring with FTRL-Proximal logistic regression (McMahan et al., "Ad click prediction", 2013).

Features are 64-bit hashes of a text's unigrams, bigrams, and skip-grams that skip one or two words. They are counted
by label across all examples, and each example is encoded as a sparse vector of its discriminative features. A single
task trains on these vectors, so each feature's gradients accumulate over all examples against the L1 penalty. The
resulting model is sparse enough to broadcast, so scoring needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.corpus import (
    explode_range,
    hash_sample,
    stored,
    text_bytes,
    use_small_batches,
)
from starwright.llm.tasks import (
    HASH_MULTIPLIER,
    tokenize_alphanumeric,
    mark_run_starts,
    chunk_text_batches,
    hash_words,
)
from starwright.operators.rows import union_all

_SKIP_GRAM_DISTANCES = (1, 2, 3)
# The intercept feature is present in every text. It has the smallest hash, so it always sorts first.
_INTERCEPT = np.zeros(1, np.uint64)
# Feature count of a text of about 300 words.
_TYPICAL_FEATURE_COUNT = 1100
_SMOOTHING_FEATURES = 100
# Features are several times larger than their text, so they are counted one slice of the hash space at a time.
_NUM_SLICES = 3


class FtrlParams(NamedTuple):
    """FTRL hyperparameters. The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients))."""

    alpha: float = 0.7
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    epochs: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Solve the proximal step. A weight is zero unless abs(z) exceeds `l1`.

        As in the paper, `z` is the adjusted sum of gradients and `n` is the sum of squared gradients.
        """
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def _extract_features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct feature hashes of a text."""
    words = hash_words(
        tokenize_alphanumeric(text.decode(errors="replace").casefold().encode())
    )
    pairs = [
        (words[:-offset] * np.uint64(2 * offset + 1) + words[offset:]) * HASH_MULTIPLIER
        for offset in _SKIP_GRAM_DISTANCES
    ]
    features = np.sort(np.concatenate([_INTERCEPT, words, *pairs]))
    return features[mark_run_starts(features)]


def _length_weight(num_features: int) -> float:
    """Return a length normalization factor that upweights short texts but never downweights long ones."""
    return max(
        1.0,
        math.sqrt(
            (_TYPICAL_FEATURE_COUNT + _SMOOTHING_FEATURES)
            / (num_features + _SMOOTHING_FEATURES)
        ),
    )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


def _emit_features(
    batches: Iterator[pa.RecordBatch], own_slice: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard in chunk_text_batches(batches, shard_bytes):
        doc_features = [_extract_features(text.as_py()) for text in shard["text"]]
        features = np.concatenate(doc_features)
        labels = np.repeat(shard["toxic"].to_numpy(), list(map(len, doc_features)))
        in_slice = features % _NUM_SLICES == own_slice
        yield pa.record_batch(
            {"feature": features[in_slice].view(np.int64), "toxic": labels[in_slice]}
        )


def _count_shared_features(examples: DataFrame, shard_bytes: int) -> DataFrame:
    """Return total (`texts`) and `toxic` example counts for the intercept and each feature in multiple examples."""

    def count_slice(own_slice: int) -> DataFrame:
        emit_features = partial(
            _emit_features, own_slice=own_slice, shard_bytes=shard_bytes
        )
        return (
            examples.mapInArrow(emit_features, "feature LONG, toxic INT")
            .groupBy("feature")
            .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
            .where("texts > 1 OR feature = 0")
        )

    return union_all(
        [stored(count_slice(own_slice), "features") for own_slice in range(_NUM_SLICES)]
    )


def _compute_feature_scales(feature_counts: DataFrame) -> pd.Series:
    """Return each feature's scale: its absolute log odds ratio for the label, minus the standard error.

    With this scaling (based on Wang and Manning, "Baselines and bigrams", 2012), the few discriminative words in a
    long text are learned faster than the thousands of others. Features without a positive scale can't get a weight
    and are dropped. The intercept comes first.
    """
    toxic_count, total_count = (
        feature_counts.select(F.sum("toxic"), F.sum("texts")).fillna(0).first()
    )
    toxic_rate = (toxic_count + 1) / (total_count + 2)
    clean = F.col("texts") - F.col("toxic") + 2 * (1 - toxic_rate)
    toxic = F.col("toxic") + 2 * toxic_rate
    scale = F.abs(F.log(toxic / clean * (1 - toxic_rate) / toxic_rate)) - F.sqrt(
        1 / toxic + 1 / clean
    )
    scales = feature_counts.select(
        "feature", F.when(F.col("feature") == 0, 1.0).otherwise(scale).alias("value")
    )
    selected = scales.where("value > 0").toArrow()
    return pd.Series(
        selected["value"].to_numpy(), selected["feature"].to_numpy().view(np.uint64)
    ).sort_index()


def _vectorize_examples(
    batches: Iterator[pa.RecordBatch], evidence: Broadcast, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode each text as its length weight and its feature indices into `evidence`, the broadcast feature scales."""
    for shard in chunk_text_batches(batches, shard_bytes):
        indices = [
            evidence.value.index.get_indexer(_extract_features(text.as_py())).astype(
                np.int32
            )
            for text in shard["text"]
        ]
        encoded = {
            "present": [idx[idx >= 0] for idx in indices],
            "emphasis": [_length_weight(len(idx)) for idx in indices],
        }
        yield pa.record_batch(
            {"order": shard["order"], "toxic": shard["toxic"], **encoded}
        )


def _train_ftrl(
    batches: Iterator[pa.RecordBatch],
    evidence: Broadcast,
    ftrl: FtrlParams,
    prior: float,
) -> Iterator[pa.RecordBatch]:
    """Run FTRL over a stream of vectorized examples, keeping only two accumulators per feature."""
    features = evidence.value.index.to_numpy()
    scales = evidence.value.to_numpy()
    z = np.zeros(len(features))
    n = np.zeros(len(features))
    for batch in batches:
        columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("present", "emphasis", "toxic")
        )
        for indices, length_weight, label in zip(*columns, strict=True):
            values = np.append(1, scales[indices[1:]] * length_weight)
            n_old = n[indices]
            weights = ftrl.weights(z[indices], n_old)
            gradient = (_sigmoid(prior + weights @ values) - label) * values
            n[indices] = n_new = n_old + gradient**2
            z[indices] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / ftrl.alpha * weights
            )
    weights = ftrl.weights(z, n) * scales
    yield pa.record_batch(
        {
            "feature": features[weights != 0].view(np.int64),
            "weight": weights[weights != 0],
        }
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model whose nonzero weights are broadcast as a Series indexed by feature hash."""

    weights: Broadcast

    def score(self) -> Column:
        """Return the probability that `text` is toxic. A null or empty text is scored by the intercept alone."""
        broadcast_weights = self.weights

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_index = broadcast_weights.value.index
            weights = np.append(broadcast_weights.value.to_numpy(), 0.0)
            for texts in batches:
                doc_weights = (
                    weights[feature_index.get_indexer(_extract_features(text.as_py()))]
                    for text in texts
                )
                margins = (
                    w[0] + w[1:].sum() * _length_weight(len(w)) for w in doc_weights
                )
                yield pa.array(map(_sigmoid, margins), pa.float64())

        return toxicity(text_bytes())

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold."""
        return docs.where(self.score() < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled ids by hash and return their distinct texts and labels."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") > 0).cast("int").alias("toxic"))
        .dropna()
    )
    matched_labels = stored(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labels",
    )
    sample = hash_sample(matched_labels, max_examples, "doc_id")
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return stored(texts.select("text", "toxic").distinct(), "examples")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_weights: int = 1_000_000,
    shard_bytes: int = 12 << 20,
    ftrl: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Train a classifier on the documents that `labels` (`doc_id`, `toxic`) marks as toxic (1) or clean (0).

    At most `max_examples` labelled documents are used. Each task hashes up to about `shard_bytes` of text at a time,
    which doesn't affect the result. The model keeps the top `max_weights` weights by magnitude to bound the broadcast
    size; the L1 penalty usually leaves far fewer.

    Label rows containing a null are ignored, an id with conflicting labels is toxic, and examples are deduplicated.
    With too little training data, every text scores the smoothed toxic rate, which is 1/3 if there are no examples.
    """
    use_small_batches(docs.sparkSession)
    examples = _sample_training_examples(docs, labels, max_examples)
    total_count, toxic_count = (
        examples.select(F.count("*"), F.sum("toxic")).fillna(0).first()
    )
    prior = math.log((toxic_count + 1) / (total_count - toxic_count + 2))
    scales = docs.sparkSession.sparkContext.broadcast(
        _compute_feature_scales(_count_shared_features(examples, shard_bytes))
    )
    vectorize = partial(_vectorize_examples, evidence=scales, shard_bytes=shard_bytes)
    weights_df = (
        examples.withColumn("order", F.xxhash64("toxic", "text"))
        .mapInArrow(
            vectorize, "order LONG, toxic INT, present ARRAY<INT>, emphasis DOUBLE"
        )
        .repartition(1)
        .withColumn("epoch", explode_range(ftrl.epochs))
        .sortWithinPartitions("epoch", "order")
        .mapInArrow(
            partial(_train_ftrl, evidence=scales, ftrl=ftrl, prior=prior),
            "feature LONG, weight DOUBLE",
        )
    )
    top_weights = (
        stored(weights_df, "weights")
        .orderBy(F.abs("weight").desc(), "feature")
        .limit(max_weights)
        .toArrow()
    )
    weights = pd.Series(
        top_weights["weight"].to_numpy(),
        top_weights["feature"].to_numpy().view(np.uint64),
    )
    weights = weights.add(pd.Series([prior], _INTERCEPT), fill_value=0)
    return ToxicityModel(docs.sparkSession.sparkContext.broadcast(weights))
