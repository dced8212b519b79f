"""Benchmark contamination detection for a training corpus, using its positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.corpus import stored, text_or_empty, exclude_documents
from starwright.llm.positional_index import PositionalIndex, tokenize
from starwright.operators.skew import join_lookup


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one (`item_id`, `phrase`) row per distinct sliding window of words in each benchmark item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, tokenize(text_or_empty()).alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return items.select("item_id", F.explode(phrases).alias("phrase")).distinct()


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into `spans`."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "words"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("words")).alias("spans"))
    )


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Report each indexed document's overlap with `benchmark` (`item_id`, `text`).

    Searches for every window of `window_words` consecutive words in an item; a shorter item is a single window.
    Up to `slop` extra words may appear within a match, and they also count as matched.

    Columns: `doc`, `n_words`, `spans` (merged ranges of matched words, end exclusive), `n_hit` (the number of words
    in those spans) and `items` (the sorted ids of the matched items, as strings).

    Null or empty text has no words, so such items match nothing. Rows that share an `item_id` count as one item,
    and a null id is treated as an empty string. If the benchmark is empty, no document is contaminated.
    """
    windows = stored(_windows(benchmark, window_words), "windows")
    matches = stored(index.search(windows, slop), "matches")
    item_matches = join_lookup(
        matches.select("doc", "phrase").distinct(),
        windows,
        ["phrase"],
        "inner",
        origin=matches,
    )
    items_by_doc = item_matches.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    hits = stored(_merge_match_spans(matches).join(items_by_doc, "doc"), "hits")
    return (
        join_lookup(index.documents(), hits, ["doc"])
        .withColumns({name: F.coalesce(name, F.array()) for name in ("spans", "items")})
        .withColumn(
            "n_hit",
            F.expr(
                "aggregate(spans, 0L, (words, span) -> words + span.`end` - span.start)"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the documents in which `find_contamination` finds any benchmark match."""
    report = find_contamination(
        PositionalIndex.build(docs), benchmark, window_words, slop
    )
    return exclude_documents(docs, report.filter("n_hit > 0"))
