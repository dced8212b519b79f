"""Build sharded training data from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory containing the `labels` and
`benchmark` tables. Every stage except the last preserves the input schema, including extra columns, and empty input
produces empty output. Null text is treated as empty, and IDs may be null or duplicated.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starwright.llm import queries
from starwright.llm.corpus import read_table, stored
from starwright.llm.decontamination import drop_contaminated
from starwright.llm.mixing import cyclic_weights, plan_mix
from starwright.llm.sharding import assign_shards, write_shards
from starwright.llm.simhash import drop_near_duplicates
from starwright.llm.toxicity import fit_toxicity
from starwright.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. If there are no labels, keep all documents."""
    return fit_toxicity(docs, queries.read_training_labels(spark, sf_dir)).keep_clean(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Empty texts form a single cluster."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with `benchmark`. Duplicate rows are kept or dropped together."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), queries.WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving IDs. Null counts as its own source."""
    return plan_mix(
        docs,
        cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        max_repeats=queries.MAX_REPEATS,
    ).take(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Copies of a document get the same shard but distinct slots."""
    return assign_shards(docs, queries.NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
