"""Licence scanning with a trained paragraph classifier, using only Spark SQL functions.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts its licence family, or `unknown`.
L1 regularization keeps the model small enough to inline in the query, so scanning needs no join or shuffle. The
probabilities are calibrated on held-out examples, and a prediction is confirmed if the paragraph also contains most
of one of the family's templates.
"""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.corpus import (
    document_key,
    hash_sample,
    hash_partition_id,
    stored,
    text_or_empty,
)
from starwright.llm.licence_texts import FAMILIES, UNKNOWN, labelled_examples

CLASSES = (UNKNOWN, *FAMILIES)

# A paragraph ends at a blank line, or with a line that ends a sentence. Lines wrapped in mid-sentence stay together.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n|[.!?][ \r]\n)\s*+|[ \t\r]*+\n\s*+)"
_CALIBRATION_FOLDS = 5
_TEMPERATURES = [0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0]
_UNKNOWN_OFFSETS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = F.posexplode(F.split("whole", _PARAGRAPH_END)).alias(
        "paragraph", "text"
    )
    return docs.select(document_key(), text_or_empty().alias("whole")).select(
        "doc", paragraphs
    )


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Add a `grams` column with the lowercase word unigrams and bigrams of `text`."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    bigrams = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda word, next_word: F.concat_ws(" ", word, next_word),
    )
    return (
        paragraphs.withColumn("words", words)
        .withColumn("grams", F.concat("words", bigrams))
        .drop("words")
    )


def _extract_ngrams(text: str) -> list[str]:
    """Return the distinct n-grams of a built-in text, matching those produced by `_with_ngrams`."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({*words, *map(" ".join, zip(words, words[1:], strict=False))})


def _sql_array_literal(values: Iterable[float | str]) -> str:
    return f"array({', '.join(repr(value) if isinstance(value, str) else f'{value}D' for value in values)})"


def _template_ngram_map() -> Column:
    """Return a map literal from each family to the n-grams of each of its names and notices."""
    entries = (
        f"'{name}', array({', '.join(_sql_array_literal(_extract_ngrams(text)) for text in family.names + family.notices)})"
        for name, family in FAMILIES.items()
    )
    return F.expr(f"map({', '.join(entries)})")


def _max_containment(templates: Column) -> Column:
    """Return the highest fraction of any template's n-grams found in the paragraph."""
    return F.array_max(
        F.transform(
            templates,
            lambda template: F.size(F.array_intersect("grams", template))
            / F.size(template),
        )
    )


def _with_odds(paragraphs: DataFrame) -> DataFrame:
    """Add the softmax numerators (`odds`) and their sum (`all_odds`) from `logits`, `temperature` and `unknown_offset`."""
    shifted_logit = "logit - top_logit + IF(class = 0, unknown_offset, 0)"
    return (
        paragraphs.withColumn("top_logit", F.array_max("logits"))
        .withColumn(
            "odds",
            F.expr(
                f"transform(logits, (logit, class) -> exp(({shifted_logit}) / temperature))"
            ),
        )
        .withColumn(
            "all_odds", F.expr("aggregate(odds, 0D, (so_far, own) -> so_far + own)")
        )
    )


@dataclass(frozen=True)
class LicenceClassifier:
    """Linear classifier over `CLASSES`. Each logit is the class intercept plus the weights of the distinct n-grams present."""

    intercepts: list[float]
    weights: dict[str, list[float]]
    temperature: float = 1.0
    unknown_offset: float = 0.0

    def _with_logits(self, paragraphs: DataFrame) -> DataFrame:
        weights = F.expr(
            f"map({', '.join(f'{ngram!r}, {_sql_array_literal(coefs)}' for ngram, coefs in self.weights.items())})"
        )
        known_ngrams = F.expr(
            f"array_distinct(filter(grams, gram -> gram IN ({', '.join(map(repr, self.weights))})))"
        )

        def add_weights(logits: Column, ngram: Column) -> Column:
            return F.zip_with(
                logits, weights[ngram], lambda logit, weight: logit + weight
            )

        return paragraphs.withColumn(
            "logits",
            F.aggregate(
                known_ngrams, F.expr(_sql_array_literal(self.intercepts)), add_weights
            ),
        )

    def calibrated(self, held_out: DataFrame) -> "LicenceClassifier":
        """Return a copy with the temperature and unknown-class offset that minimize held-out log loss in a grid search."""
        grid = (
            self._with_logits(held_out)
            .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
            .withColumn("unknown_offset", F.explode(F.lit(_UNKNOWN_OFFSETS)))
        )
        loss = F.sum(-F.log(F.col("odds")[F.col("label")] / F.col("all_odds")))
        losses = (
            _with_odds(grid)
            .groupBy("temperature", "unknown_offset")
            .agg(F.round(loss, 6).alias("loss"))
        )
        best = losses.orderBy("loss", "temperature", "unknown_offset").first()
        return replace(
            self, temperature=best.temperature, unknown_offset=best.unknown_offset
        )

    def classify(
        self,
        docs: DataFrame,
        min_probability: float = 0.5,
        min_containment: float = 0.8,
    ) -> DataFrame:
        """Predict licence families, returning one row per paragraph of each document.

        Columns: `doc`, `paragraph` (0-based), `text`; `family`, which is `unknown` unless the top probability exceeds
        `min_probability`; that class's `probability`; `containment`, the fraction of the family's best-matching template
        found in the paragraph; and `confirmed`, whether that fraction is at least `min_containment`.

        Null or empty text yields one unknown paragraph. Each paragraph is assigned one family, with ties broken by
        the order of `CLASSES`.
        """
        calibration = {
            "temperature": F.lit(self.temperature),
            "unknown_offset": F.lit(self.unknown_offset),
        }
        scored = _with_odds(
            self._with_logits(_with_ngrams(_split_paragraphs(docs))).withColumns(
                calibration
            )
        )
        top_label = F.array_position("odds", F.array_max("odds")).cast("int") - 1
        label = F.when(
            F.array_max("odds") / F.col("all_odds") > min_probability, top_label
        ).otherwise(0)
        return (
            scored.withColumn("label", label)
            .withColumn("family", F.lit(list(CLASSES))[F.col("label")])
            .withColumn(
                "probability", F.col("odds")[F.col("label")] / F.col("all_odds")
            )
            .withColumn(
                "containment",
                F.coalesce(
                    _max_containment(_template_ngram_map()[F.col("family")]), F.lit(0.0)
                ),
            )
            .withColumn(
                "confirmed",
                (F.col("family") != UNKNOWN)
                & (F.col("containment") >= min_containment),
            )
            .select(
                "doc",
                "paragraph",
                "text",
                "family",
                "probability",
                "containment",
                "confirmed",
            )
        )


def _load_builtin_examples(spark: SparkSession) -> DataFrame:
    """Return the `grams` and `label` of the built-in examples, which are inlined in the query as a single literal."""
    examples = json.dumps(
        [
            {"text": text, "label": CLASSES.index(family)}
            for text, family in labelled_examples()
        ]
    )
    parsed = F.from_json(F.lit(examples), "ARRAY<STRUCT<text: STRING, label: INT>>")
    return _with_ngrams(spark.tvf.inline(parsed)).select("grams", "label")


def _sample_background_examples(docs: DataFrame, size: int) -> DataFrame:
    """Hash-sample up to `size` paragraphs as `unknown` examples, excluding any that resemble a template."""
    sample = stored(
        _with_ngrams(hash_sample(_split_paragraphs(docs), size, "doc", "paragraph")),
        "background",
    )
    multiword_templates = F.filter(
        F.flatten(F.map_values(_template_ngram_map())),
        lambda template: F.size(template) > 1,
    )
    return sample.filter(_max_containment(multiword_templates) < 0.5).select(
        "grams", F.lit(0).alias("label")
    )


def fit_licence_classifier(
    docs: DataFrame, background_size: int = 2000, l1: float = 1e-4
) -> LicenceClassifier:
    """Train on the built-in examples plus up to `background_size` corpus paragraphs labelled `unknown`.

    The vocabulary is limited to n-grams from the built-in examples, which bounds the model size for any corpus. One
    example in five is held out for calibration. If the corpus is empty, only the built-in examples are used.
    """
    vocabulary = sorted(
        {ngram for text, _ in labelled_examples() for ngram in _extract_ngrams(text)}
    )
    examples = _load_builtin_examples(docs.sparkSession).unionByName(
        _sample_background_examples(docs, background_size)
    )
    # The training set is small, so write it as a single sorted file to make the fit deterministic.
    examples = stored(
        examples.repartition(1).sortWithinPartitions("label", "grams"),
        "licence-examples",
    )
    is_held_out = hash_partition_id(_CALIBRATION_FOLDS, "grams") == 0

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=l1, elasticNetParam=1, standardization=False
    )
    model = regression.setMaxIter(60).fit(
        vectorizer.transform(examples.filter(~is_held_out))
    )
    ngram_coefs = zip(
        vocabulary, model.coefficientMatrix.toArray().T.tolist(), strict=True
    )
    weights = {ngram: coefs for ngram, coefs in ngram_coefs if any(coefs)}
    return LicenceClassifier(
        model.interceptVector.toArray().tolist(), weights
    ).calibrated(examples.filter(is_held_out))
