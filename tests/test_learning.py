"""Tests for model performance on held-out data, look-ahead leakage and edge-case input."""

import logging
import random
from datetime import date, datetime

import numpy as np
import pytest

from starwright.learning.categories import category_prediction, predict_categories
from starwright.learning.forecasts import creation_volume_forecast
from starwright.learning.segments import MEASURES, account_activity_segments
from starwright.learning.upgrades import fit_upgrade_probability, upgrade_propensity
from starwright.session import session_settings
from tests.made_up import write_filtered_extracts
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    get_shuffle_bytes,
    to_tuples,
)

MODELS = {
    category_prediction: ("content_splits", "predicted_category"),
    upgrade_propensity: ("upgrade_outcomes", "score"),
    creation_volume_forecast: ("forecast_actuals", "forecast"),
    account_activity_segments: ("account_activity", "segment"),
}


@pytest.mark.parametrize("data", ["tangled", "empty"])
@pytest.mark.parametrize("model", MODELS)
def test_predictions_are_non_null_and_other_columns_match_spec(
    spark, request, model, data
):
    source = request.getfixturevalue(data)
    spec_name, prediction_col = MODELS[model]
    result = model(spark, source).toArrow()
    assert_matches_spec(result.drop_columns(prediction_col), source, spec_name)
    assert result[prediction_col].null_count == 0


def test_category_prediction_beats_majority_class_on_test_split(spark, sample):
    contents = category_prediction(spark, sample).toPandas()
    train, test = (contents[contents.split == split] for split in ("train", "test"))
    assert len(test) >= 500
    assert set(contents.predicted_category) <= set(train.category)
    assert (test.predicted_category == test.category).mean() >= (
        test.category == train.category.mode()[0]
    ).mean() + 0.3


@pytest.mark.parametrize(
    ("created_at", "predicted"), [("2024-01-01", "Food"), ("2024-12-01", None)]
)
def test_predicts_sole_training_category_or_null_without_training_data(
    spark, extracts_of, created_at, predicted
):
    source = extracts_of(
        contents_historical=[
            (content_id, 1, None, None, "video", created_at, created_at)
            for content_id in (1, 2)
        ],
        content_attributes_historical=[(1, "Categoría", "Food", None, created_at)],
    )
    assert_same_rows(
        category_prediction(spark, source).select("predicted_category"),
        [(predicted,)] * 2,
    )


def test_category_prediction_handles_many_rare_classes(spark, extracts_of):
    train_labels = [0] * 2000 + list(range(1, 250))
    contents = [(label, "2024-01-01") for label in train_labels] + [
        (label, "2024-12-01") for label in range(250)
    ]
    source = extracts_of(
        contents_historical=[
            (n, 1, f"on w{label}", "", "video", day, day)
            for n, (label, day) in enumerate(contents)
        ],
        content_attributes_historical=[
            (n, "Categoría", f"c{label}", None, day)
            for n, (label, day) in enumerate(contents)
        ],
    )
    assert (
        category_prediction(spark, source)
        .where("split = 'test' AND category = predicted_category")
        .count()
        == 250
    )


def generate_random_contents(spark, num_rows, words, categories):
    """Return synthetic contents with skewed word frequencies. The first row has a null content_id."""
    rng = random.Random(1)
    rows = [
        (
            content_id or None,
            "train" if content_id % 3 else "test",
            f"c{rng.randrange(categories)}",
            " ".join(
                f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(words))
            ),
            None,
        )
        for content_id in range(num_rows)
    ]
    schema = "content_id LONG, split STRING, category STRING, title STRING, description STRING"
    return spark.createDataFrame(rows, schema)


def test_contents_are_not_shuffled_per_category(spark):
    contents_df = generate_random_contents(spark, 3000, words=40, categories=60)
    bytes_before = get_shuffle_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert len(predict_categories(contents_df).collect()) == 3000
    assert get_shuffle_bytes(spark) - bytes_before < 2_000_000


@pytest.mark.parametrize("common_rows", [0, 100])
def test_joined_and_broadcast_words_give_same_predictions(spark, common_rows):
    contents_df = generate_random_contents(spark, 300, words=12, categories=20)
    assert_same_rows(
        predict_categories(contents_df, common_rows), predict_categories(contents_df)
    )


def test_upgrade_model_fits_with_one_example_per_class(spark):
    train_df = spark.sql(
        "VALUES (2.0D, 3.0D, true), (-2.0D, 3.0D, false) AS examples(pressure, tenure, upgraded)"
    )
    probabilities = dict(
        to_tuples(train_df.select("upgraded", fit_upgrade_probability(train_df)))
    )
    assert probabilities[True] > 0.5 > probabilities[False]


def test_upgraded_accounts_score_higher_without_leakage(spark, large_sample, tmp_path):
    scored = upgrade_propensity(spark, large_sample).toPandas()
    assert scored.score.between(0, 1).all()
    num_positive = scored.upgraded.sum()
    num_negative = (~scored.upgraded).sum()
    assert min(num_positive, num_negative) >= 100
    assert (
        scored.score.rank()[scored.upgraded].mean() - (num_positive + 1) / 2
    ) / num_negative >= 0.65

    source_at_cutoff = write_filtered_extracts(
        tmp_path,
        large_sample,
        contents_historical=("created_at", datetime(2024, 9, 30, 23, 59, 59, 999_999)),
        accounts_subscription_historical=("start_date", date(2024, 9, 30)),
    )
    scores_at_cutoff = dict(
        to_tuples(
            upgrade_propensity(spark, source_at_cutoff).select("account_id", "score")
        )
    )
    assert scores_at_cutoff == dict(zip(scored.account_id, scored.score, strict=True))


def test_forecast_beats_baseline_without_leakage(spark, large_sample, tmp_path, caplog):
    with caplog.at_level(logging.INFO, logger="starwright"):
        result = creation_volume_forecast(spark, large_sample).toPandas()
    assert "error of the forecast" in caplog.text
    assert result.baseline.min() >= 100
    assert (result.forecast - result.actual).abs().sum() <= 0.7 * (
        result.baseline - result.actual
    ).abs().sum()

    cutoff = ("created_at", datetime(2024, 12, 3, 23, 59, 59, 999_999))
    source_at_cutoff = write_filtered_extracts(
        tmp_path, large_sample, contents_historical=cutoff
    )
    forecast_at_cutoff = dict(
        to_tuples(
            creation_volume_forecast(spark, source_at_cutoff).select(
                "calendar_date", "forecast"
            )
        )
    )
    assert forecast_at_cutoff == dict(
        zip(result.calendar_date, result.forecast, strict=True)
    )


def test_four_segments_explain_most_variance(spark, sample):
    accounts = account_activity_segments(spark, sample).toPandas()
    features = np.log1p(accounts[list(MEASURES)])
    within_cluster_sse = (
        ((features - features.groupby(accounts.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(accounts.segment) == {0, 1, 2, 3}
    assert (
        within_cluster_sse <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert accounts.groupby(list(MEASURES)).segment.nunique().max() == 1
