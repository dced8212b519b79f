"""Reports that run each operator with its production settings on the full tables in a corpus directory.

The directory contains `documents` and, as needed, `labels`, `benchmark` and `embeddings`, each as NAME.parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.corpus import (
    document_key,
    document_fold,
    read_table,
    stored,
    text_bytes,
)
from starwright.llm.credentials import STRONG_RULES, find_credentials
from starwright.llm.decontamination import find_contamination
from starwright.llm.licence_texts import UNKNOWN
from starwright.llm.licences import fit_licence_classifier
from starwright.llm.max_score import quantize, top_k
from starwright.llm.mixing import cyclic_weights, plan_mix
from starwright.llm.positional_index import PositionalIndex
from starwright.llm.repeats import remove_repeats
from starwright.llm.sharding import assign_shards, shard_for_key
from starwright.llm.simhash import near_duplicate_groups
from starwright.llm.suffix_tree import fit_suffix_tree
from starwright.llm.toxicity import fit_toxicity
from starwright.operators.skew import join_lookup

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WINDOW_WORDS = 10
NUM_SHARDS = 40
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
TOXICITY_THRESHOLD = 0.5


def _is_toxicity_holdout() -> Column:
    return document_fold(5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the toxicity training labels, excluding the 20% held out for evaluation."""
    return read_table(spark, corpus_dir, "labels").filter(~_is_toxicity_holdout())


def secret_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's strong credential findings by kind, and list all its findings as kind:start:end.

    `base_sha256` is the hash of the list of strong findings only, and `n_linked` counts the weak findings.
    """
    docs = read_table(spark, corpus_dir, "documents")
    finding = F.struct(
        "start",
        "rule",
        "kind",
        "weak",
        F.concat_ws(":", "kind", "start", "end").alias("label"),
    )
    findings = (
        find_credentials(docs)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(finding)).alias("parts"))
    )
    scanned_docs = join_lookup(
        docs.select(document_key()), stored(findings, "findings"), ["doc"]
    )
    return scanned_docs.withColumn("parts", F.coalesce("parts", F.array())).selectExpr(
        "doc.doc_id",
        *(
            f"bigint(size(filter(parts, part -> part.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in STRONG_RULES
        ),
        "sha2(array_join(filter(parts, part -> NOT part.weak).label, ','), 256) AS base_sha256",
        "array_join(parts.label, ',') AS spans",
        "bigint(size(filter(parts, part -> part.weak))) AS n_linked",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Plan a same-size mix with round-robin source weights of 5, 2 and 1, and report the words `taken` per document."""
    docs = read_table(spark, corpus_dir, "documents")
    mix_plan = plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), max_repeats=MAX_REPEATS
    )
    columns = [
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    ]
    return mix_plan.allocations().selectExpr(*columns)


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a suffix tree model trained on six of seven folds; the other is marked `held_out`."""
    docs = read_table(spark, corpus_dir, "documents")
    is_holdout = document_fold(7).eqNullSafe(2)
    tree = fit_suffix_tree(docs.filter(~is_holdout))
    return (
        tree.score(docs)
        .withColumn("doc_id", F.col("doc.doc_id"))
        .withColumns(
            {"held_out": is_holdout, "train_tokens": F.lit(tree.tokens).cast("long")}
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )


def licence_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's confirmed licence `families`, with the most probable as `licence` (`unknown` if none).

    `n_unconfirmed` counts the paragraphs that are classified as a licence but match no template. Duplicate rows are
    reported once.
    """
    docs = read_table(spark, corpus_dir, "documents")
    finding = F.when(
        F.col("family") != UNKNOWN,
        F.struct("probability", "family", "paragraph", "confirmed"),
    )
    return (
        fit_licence_classifier(docs)
        .classify(docs)
        .groupBy("doc")
        .agg(
            (F.max("paragraph") + 1).alias("n_paragraphs"),
            F.collect_set(finding).alias("findings"),
        )
        .withColumn(
            "confirmed", F.expr("filter(findings, finding -> finding.confirmed)")
        )
        .selectExpr(
            "doc.doc_id",
            f"coalesce(array_max(confirmed).family, '{UNKNOWN}') AS licence",
            "array_max(confirmed).probability AS probability",
            "array_join(array_sort(array_distinct(confirmed.family)), ',') AS families",
            "bigint(n_paragraphs) AS n_paragraphs",
            "bigint(size(confirmed)) AS n_confirmed",
            "bigint(size(findings) - size(confirmed)) AS n_unconfirmed",
        )
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and hash the matching item IDs."""
    index = PositionalIndex.build(read_table(spark, corpus_dir, "documents"))
    return find_contamination(
        index, read_table(spark, corpus_dir, "benchmark"), WINDOW_WORDS
    ).selectExpr(
        "doc.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shard_assignment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign every document to one of 40 shards by its ID, and report its assignment if one shard were added.

    `size` is the text length in bytes plus 16 bytes of record framing.
    """
    return assign_shards(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 16).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 others by inner product, after quantizing to steps of 1/64."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    vectors = embeddings.select(
        F.col("vec_id").alias("id"), quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k(
        vectors.filter("id % 20 = 0"), vectors, k=20, skip_own_id=True
    ).withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove all duplicate passages of 200 bytes or more, and report what is removed and retained per document."""
    removed_bytes = F.expr(
        "aggregate(spans, 0L, (bytes, span) -> bytes + span.`end` - span.start)"
    )
    cleaned_docs = remove_repeats(
        read_table(spark, corpus_dir, "documents"), min_bytes=200
    ).withColumn("n_removed", removed_bytes)
    return cleaned_docs.selectExpr(
        "doc.doc_id",
        "length(kept) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents into connected components, linking those whose SimHash fingerprints differ by at most 2 bits."""
    groups = near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc.doc_id", fingerprint, "leader.doc_id AS component_id")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the labels of the `held_out` 20%."""
    docs = read_table(spark, corpus_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, corpus_dir))
    scored_docs = docs.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), model.score().alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
