"""Predict categories for unlabelled content items from their title and description.

The model is naive Bayes, stored as (word, category) rows so it scales with both. Each category's word frequencies
are interpolated with the global frequencies (Jelinek-Mercer smoothing). This performs far better than additive
smoothing on sparse vocabularies, and means unseen (word, category) pairs contribute nothing to the score.

Frequent words occur in nearly every category, so a join would fan out each text by the number of categories. Their
rows are broadcast and summed map-side instead. Only words that don't fit in the broadcast are joined.
"""

import sys
from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.jobs import job
from starwright.model import CATEGORY
from starwright.operators.attributes import pivot_attributes
from starwright.operators.skew import join_lookup
from starwright.sources.extracts import Extracts
from starwright.sources.folders import materialize

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEST_START_DATE = date(2024, 10, 1)

# Smoothing weight of the global word distribution in each category's word frequencies.
COMMON_SHARE = 0.3
# Scores are scaled to integers so that sums don't depend on aggregation order.
_LOG_SCORE_SCALE = 10_000
# Sentinel token appended once to every content item, so its count is the number of items per category.
_FALLBACK_TOKEN = ""
# Approximate number of category scores or word scores that a task processes at a time.
_MAX_SCORE_CELLS = 1 << 18


def _tokenize_content() -> Column:
    """Tokenize the title and description, and append the fallback token."""
    tokens = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "title", "description")), F.lit(r"[^\s\p{Punct}]+"), 0
    )
    return F.array_append(tokens, _FALLBACK_TOKEN)


def _scaled_log_score(ratio: Column) -> Column:
    return F.round(_LOG_SCORE_SCALE * F.ln(ratio)).cast("long")


def _fit_naive_bayes(train_df: DataFrame) -> DataFrame:
    """Return the log score (`points`) of each observed word and category (`proposal`), with the category's `prior`.

    `of_word` is the word's total count across all categories.
    """
    tokens_df = train_df.select(
        F.explode(_tokenize_content()).alias("word"),
        F.col("category").alias("proposal"),
    )
    counts_df = materialize(
        tokens_df.groupBy("word", "proposal").count(), "word-counts"
    )
    is_word = F.col("word") != _FALLBACK_TOKEN
    categories_df = counts_df.groupBy("proposal").agg(
        _scaled_log_score(F.sum(F.when(~is_word, F.col("count")))).alias("prior"),
        F.sum("count").alias("in_category"),
    )
    word_totals_df = counts_df.groupBy("word").agg(F.sum("count").alias("of_word"))
    pairs_df = join_lookup(
        join_lookup(counts_df.filter(is_word), word_totals_df, ["word"]),
        categories_df,
        ["proposal"],
        origin=counts_df,
    )
    lift = (
        F.expr("count / in_category / of_word")
        * counts_df.selectExpr("sum(count)").scalar()
    )
    word_score = _scaled_log_score(1 + lift * (1 - COMMON_SHARE) / COMMON_SHARE).alias(
        "points"
    )
    # Among categories that share no words with an item, only the one with the highest prior can be predicted.
    top_category_df = categories_df.orderBy(F.desc("prior"), F.desc("proposal")).limit(
        1
    )
    fallback_df = top_category_df.select(
        F.lit(_FALLBACK_TOKEN), "proposal", "prior", F.lit(0), F.lit(None)
    )
    return materialize(
        pairs_df.select("word", "proposal", "prior", word_score, "of_word").union(
            fallback_df
        ),
        "category-model",
    )


def _split_by_frequency(
    model_df: DataFrame, row_budget: int
) -> tuple[DataFrame, DataFrame]:
    """Split the model into frequent words (up to `row_budget` rows, plus the fallback row) and rare words."""
    frequency_bucket = F.floor(4 * F.log2("of_word"))
    threshold = 0
    for bucket, row_count in sorted(
        model_df.groupBy(frequency_bucket.alias("level")).count().dropna().collect(),
        reverse=True,
    ):
        row_budget -= row_count
        if row_budget < 0:
            threshold = bucket + 1
            break
    is_rare = (frequency_bucket < threshold).eqNullSafe(True)
    return model_df.filter(~is_rare).drop("of_word"), model_df.filter(is_rare).drop(
        "of_word"
    )


def _with_rare_word_scores(
    contents_df: DataFrame, common: DataFrame, rare_df: DataFrame
) -> DataFrame:
    """Add a `rare` column with each content item's rare-word scores, summed per category."""
    if rare_df.isEmpty():
        return contents_df.withColumn(
            "rare",
            F.lit(None).cast("ARRAY<STRUCT<proposal STRING, prior LONG, points LONG>>"),
        )
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_df = contents_df.withColumn("content", F.struct("content_id"))
    tokens_df = keyed_df.select("content", F.explode(_tokenize_content()).alias("word"))
    tokens_df = materialize(
        tokens_df.join(
            F.broadcast(common.select("word").distinct()), "word", "left_anti"
        ),
        "rare-words",
    )
    rare_scores_df = (
        join_lookup(tokens_df, rare_df, ["word"], "inner")
        .repartition("content")
        .groupBy("content", "proposal", "prior")
        .agg(F.sum("points").alias("points"))
        .groupBy("content")
        .agg(F.collect_list(F.struct("proposal", "prior", "points")).alias("rare"))
    )
    return join_lookup(
        keyed_df, materialize(rare_scores_df, "rare-points"), ["content"], skewed=False
    )


def _build_word_index(common: DataFrame) -> tuple[pa.RecordBatch, pa.Table]:
    """Return an inverted index from word to category indices and scores, and the category table it refers to."""
    model_table = common.toArrow()
    categories = model_table.group_by(["proposal", "prior"]).aggregate([])
    indexed_table = model_table.append_column(
        "number", pc.index_in(model_table["proposal"], categories["proposal"])
    )
    word_index = indexed_table.group_by("word", use_threads=False).aggregate(
        [("number", "list"), ("points", "list")]
    )
    return (
        pa.record_batch(
            {
                name: word_index[name].combine_chunks()
                for name in word_index.column_names
            }
        ),
        categories,
    )


def _argmax_categories(
    batch: pa.RecordBatch, word_index: pa.RecordBatch, categories: pa.Table
) -> pa.ChunkedArray:
    """Return each row's top-scoring category; ties go to the one that sorts last. `words` indexes into `word_index`."""
    rare_scores = pa.Table.from_struct_array(batch["rare"].flatten())
    candidates = pa.concat_tables(
        [categories, rare_scores.drop_columns("points")], promote_options="default"
    )
    candidates = (
        candidates.group_by(["proposal", "prior"], use_threads=False)
        .aggregate([])
        .sort_by([("proposal", "descending")])
    )
    if not len(candidates):
        return pa.chunked_array([pa.nulls(len(batch), candidates["proposal"].type)])
    scores = np.tile(candidates["prior"].to_numpy(), len(batch))

    def get_column_indices(table: pa.Table) -> np.ndarray:
        return pc.index_in(table["proposal"], candidates["proposal"]).to_numpy()

    def get_row_offsets(name: str) -> np.ndarray:
        return np.repeat(
            np.arange(len(batch)) * len(candidates),
            batch[name].value_lengths().fill_null(0),
        )

    np.add.at(
        scores,
        get_row_offsets("rare") + get_column_indices(rare_scores),
        rare_scores["points"].to_numpy(),
    )
    word_ids = batch["words"].flatten()
    row_offsets = get_row_offsets("words")
    column_indices = get_column_indices(categories)
    chunk_size = _MAX_SCORE_CELLS // len(candidates) + 1
    for start in range(0, len(word_ids), chunk_size):
        category_indices, word_scores = (
            word_index[name].take(word_ids[start : start + chunk_size])
            for name in ("number_list", "points_list")
        )
        chunk_offsets = np.repeat(
            row_offsets[start : start + chunk_size],
            category_indices.value_lengths().fill_null(0),
        )
        np.add.at(
            scores,
            chunk_offsets + column_indices.take(category_indices.flatten()),
            word_scores.flatten().to_numpy(),
        )
    return candidates["proposal"].take(scores.reshape(len(batch), -1).argmax(axis=1))


def _predict_batches(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    word_index, categories = common.value
    for batch in batches:
        flat_word_ids = pc.index_in(batch["words"].values, word_index["word"])
        word_ids = pa.ListArray.from_arrays(batch["words"].offsets, flat_word_ids)
        encoded_batch = batch.drop_columns("words").append_column("words", word_ids)
        chunk_size = (
            _MAX_SCORE_CELLS
            // (
                len(categories)
                + len(batch["rare"].flatten().field("proposal").unique())
                + 1
            )
            + 1
        )
        for start in range(0, len(encoded_batch), chunk_size):
            chunk = encoded_batch.slice(start, chunk_size)
            predictions = _argmax_categories(
                chunk, word_index, categories
            ).combine_chunks()
            yield chunk.drop_columns(["words", "rare"]).append_column(
                "predicted_category", predictions
            )


def predict_categories(
    contents_df: DataFrame, max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Return each content's `predicted_category`, learned from the rows whose `split` is 'train'.

    `contents` has one row per `content_id`. Up to `common_rows` rows of the model are broadcast and the others are
    joined, which doesn't affect the result.
    """
    passthrough_cols = ("content_id", "split", "category")
    contents_df = materialize(
        contents_df.select(*passthrough_cols, "title", "description"), "contents"
    )
    common_df, rare_df = _split_by_frequency(
        _fit_naive_bayes(contents_df.filter("split = 'train'")), max_broadcast_rows
    )
    tokenized_df = _with_rare_word_scores(contents_df, common_df, rare_df).select(
        *passthrough_cols, _tokenize_content().alias("words"), "rare"
    )
    predict = partial(
        _predict_batches,
        common=contents_df.sparkSession.sparkContext.broadcast(
            _build_word_index(common_df)
        ),
    )
    return tokenized_df.mapInArrow(
        predict,
        contents_df.selectExpr(
            *passthrough_cols, "category AS predicted_category"
        ).schema,
    )


@job
def category_prediction(
    spark: SparkSession, source: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict categories for all historical content. Labelled items from `test_from` onward form the test set."""
    extracts = Extracts.at(spark, source)
    contents_df = extracts["contents_historical"].dropDuplicates(["content_id"])
    categories_df = pivot_attributes(
        extracts["content_attributes_historical"], "content_id", {"category": CATEGORY}
    )
    split = F.when(F.col("category").isNull(), "unlabelled").when(
        F.to_date("created_at") < test_from, "train"
    )
    labelled_df = contents_df.join(categories_df, "content_id", "left")
    return predict_categories(labelled_df.withColumn("split", split.otherwise("test")))
