"""Mix sources to target weights using hash-threshold sampling, without sorting the documents.

Each document has a deterministic sampling hash. A source is repeated in full as many times as fits in its target, and
the remainder is filled with the documents whose hash is below a threshold. The threshold comes from a histogram of
word counts by hash prefix, in which only the boundary bucket is refined. Since the hashes don't depend on the
budget, the mix for a smaller budget is a subset of the mix for a larger one.

Sources are kept as DataFrame rows throughout, so there is no limit on their number.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.corpus import document_key, select_keyed_rows, stored, text_or_empty
from starwright.operators.rows import union_all
from starwright.operators.skew import join_lookup

_DRAW_BITS = 60
_BUCKET_BITS = 12
# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc"), 64 - _DRAW_BITS)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: document `sizes`, plus `quotas` per source and budget that determine each document's copies."""

    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def _with_copies(self, df: DataFrame, quotas: DataFrame) -> DataFrame:
        copies = F.col("passes") + (
            _sampling_hash(self.seed) < F.col("threshold")
        ).cast("int")
        return join_lookup(df, quotas, ["origin"], "inner").withColumn("copies", copies)

    def allocations(self) -> DataFrame:
        """Return one row per document and budget, with its `size` and `copies` and its source's size and `target`."""
        columns = [
            "doc",
            "origin.source",
            "budget",
            "size",
            "source_size",
            "target",
            "copies",
        ]
        return self._with_copies(self.sizes, self.quotas).select(*columns)

    def take(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the sampled document rows, one per copy. `budget` must be one of the planned budgets."""
        rows = self._with_copies(
            select_keyed_rows(docs, _source_join_key()),
            self.quotas.filter(F.col("budget") == budget),
        )
        return rows.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle` round-robin, in code point order with nulls last."""
    sort_order = F.col("source").asc_nulls_last()
    sources = docs.select(F.col("source").cast("string")).distinct()
    indexed_sources = (
        sources.repartitionByRange(sort_order)
        .sortWithinPartitions(sort_order)
        .withColumns(
            {
                "part": F.spark_partition_id(),
                "place": F.monotonically_increasing_id() % (1 << _ROW_BITS),
            }
        )
    )
    indexed_sources = stored(indexed_sources, "sources")
    # One row per shuffle partition.
    offsets = (
        indexed_sources.groupBy("part")
        .count()
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS before")
    )
    weight_index = ((F.col("before") + F.col("place")) % len(weight_cycle)).cast("int")
    weight = F.lit([float(value) for value in weight_cycle])[weight_index]
    return indexed_sources.join(F.broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def _allocate_budget(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate a budget by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = F.least(cap, F.col("weight") * level)
            return sources.withColumns(
                {"budget": F.lit(float(budget)), "target": target}
            )
        level = next_level


def _find_boundary_buckets(
    hashed_docs: DataFrame, searches: DataFrame, remaining_bits: int
) -> DataFrame:
    """Narrow each search's hash `prefix` to the first bucket where the cumulative word count exceeds `wanted`."""
    prefixed_docs = hashed_docs.withColumn(
        "prefix", F.shiftright("draw", remaining_bits)
    )
    histogram = (
        join_lookup(
            prefixed_docs,
            searches.select("origin", "budget", "prefix", "wanted"),
            ["origin", "prefix"],
            "inner",
        )
        .groupBy(
            "origin",
            "budget",
            "wanted",
            F.shiftright("draw", remaining_bits - _BUCKET_BITS).alias("prefix"),
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("origin", "budget").orderBy("prefix")
    ) - F.col("words")
    return histogram.withColumn("wanted", F.col("wanted") - preceding_words).filter(
        "wanted >= 0 AND wanted < words"
    )


def _find_sampling_thresholds(
    hashed_docs: DataFrame, remainders: DataFrame
) -> DataFrame:
    """For each source and budget, find the hash threshold whose sample comes closest to `wanted` words."""
    searches = remainders.withColumn("prefix", F.lit(0).cast("long"))
    resolved = []
    for remaining_bits in range(_DRAW_BITS, 0, -_BUCKET_BITS):
        boundaries = stored(
            _find_boundary_buckets(hashed_docs, searches, remaining_bits), "boundaries"
        )
        resolved.append(boundaries.filter("low = high"))
        searches = boundaries.filter("low < high")
        if searches.isEmpty():
            break
    return union_all(resolved).selectExpr(
        "origin", "budget", "low + IF(2 * wanted >= words, 1, 0) AS threshold"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: float = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan the copies of each document so that word counts per source follow `weights` (`source`, `weight`).

    A budget is a multiple of the corpus word count, with words delimited by ASCII whitespace. Each target is capped at
    `max_repeats` times its source's word count; the excess is redistributed to the other sources by weight. Documents
    are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. A source with no positive weight or no words gets no allocation, and duplicate
    weight entries are summed. Empty texts have size 0. Duplicate rows are all counted and, because they share a
    sampling hash, are included or excluded together.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )
    sizes = stored(
        docs.select(document_key(), _source_join_key(), word_count.alias("size")),
        "sizes",
    )
    weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
    )
    sources = stored(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "source-sizes"
    )

    targets = union_all(
        _allocate_budget(sources, budget, max_repeats)
        for budget in dict.fromkeys(budgets)
    )
    target_words = "CAST(round(target) AS LONG)"
    words_per_pass = "greatest(source_size, 1)"
    targets = targets.selectExpr(
        "*",
        f"{target_words} DIV {words_per_pass} AS passes",
        f"{target_words} % {words_per_pass} AS wanted",
    )
    thresholds = _find_sampling_thresholds(
        sizes.filter("size > 0").withColumn("draw", _sampling_hash(seed)),
        targets.filter("wanted > 0"),
    )
    quotas = (
        targets.join(thresholds, ["origin", "budget"], "left")
        .fillna({"threshold": 0})
        .drop("wanted")
    )
    return MixPlan(sizes, stored(quotas, "quotas"), seed)
