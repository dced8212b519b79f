"""The content dimension: title and description are SCD type 1; content type, category and duration are type 2.

Each content item comes from two sources: a content row and any number of name-value attribute rows. A
daily extract may contain either without the other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import BEGINNING_OF_TIME, END_OF_TIME
from starwright.functions.keys import DEFAULT_KEY, hash_key
from starwright.jobs import job
from starwright.model import (
    CATEGORY,
    CONTENT_HISTORY,
    DIM_CONTENTS,
    DURATION,
    rejects_of,
)
from starwright.operators.attributes import pivot_attributes
from starwright.operators.rows import literal_rows, union_all
from starwright.operators.scd import (
    RejectionRule,
    ColumnGetter,
    adds_version,
    closes_version,
    differs_as_known_text,
    differs_with_nulls,
    old,
)
from starwright.operators.screening import Screen
from starwright.operators.skew import join_lookup, prefilter_by_keys
from starwright.session import run_in_parallel
from starwright.sources.extracts import Extracts, delivery_order, get_entity_tables
from starwright.sources.folders import materialize
from starwright.sources.warehouse import Release, Warehouse

DAILY_TABLES = ("contents_daily", "content_attributes_daily")
TRACKED_ATTRIBUTES = {"category": CATEGORY, "duration": DURATION}
TEXT_COLUMNS = ("title", "description", "content_type")
CONTENT_COMPLETENESS_RULES = Screen.requiring(
    "title", "content_type", "created_at", "updated_at"
)
_REQUIRED_VERSION_COLUMNS = ("title", "content_type", "updated_at")
_VERSION_COMPLETENESS_RULES = Screen.requiring(*_REQUIRED_VERSION_COLUMNS)

STAGED_CHANGES = "content_change_set"
_CHANGED_VALUES = ("content_id", *TEXT_COLUMNS, *TRACKED_ATTRIBUTES, "updated_at")
_CHANGE_SET_COLUMNS = (*_CHANGED_VALUES, "existing_key", "change_flag", "scd_type")

# Null placeholders for key hashing: text and duration in the initial load, and any column in a delta.
_INITIAL_KEY_NULL_TEXT = ""
_INITIAL_KEY_NULL_DURATION = "-1.00"
_DELTA_KEY_NULL_VALUE = "NA"


def round_to_minutes(duration: Column | str) -> Column:
    """Round a decimal duration half away from zero; a plain cast would truncate it."""
    return F.round(duration).cast("int")


def first_contents(extracts: Extracts) -> DataFrame:
    """Return the initial load: one current version for each valid content item in the historical extract."""
    contents = CONTENT_COMPLETENESS_RULES.accepted(
        extracts["contents_historical"]
    ).dropDuplicates(["content_id"])
    attributes = pivot_attributes(
        extracts["content_attributes_historical"], "content_id", TRACKED_ATTRIBUTES
    )
    surrogate_key = hash_key(
        "content_id",
        "title",
        F.coalesce("description", F.lit(_INITIAL_KEY_NULL_TEXT)),
        "content_type",
        F.coalesce("category", F.lit(_INITIAL_KEY_NULL_TEXT)),
        F.coalesce(F.col("duration").cast("string"), F.lit(_INITIAL_KEY_NULL_DURATION)),
        "created_at",
        "updated_at",
    )
    members = contents.join(attributes, "content_id", "left")
    keyed = members.withColumns(
        {"content_key": surrogate_key, "duration": round_to_minutes("duration")}
    )
    return CONTENT_HISTORY.first_versions(keyed)


def aggregate_content_deltas(
    contents: DataFrame, attributes: DataFrame, by: Sequence[str] = ("content_id",)
) -> DataFrame:
    """Aggregate the daily rows into one delta per content item, or per content item and extract.

    Text columns come from the latest content row, whose extract date is `sent_on`, and attributes take their
    maximum values. `only_category` and `only_duration` indicate whether all attribute rows are for that
    attribute, and are null if there are none. Unioning both sources lets one aggregation replace a full outer join.
    """
    content_values = contents.selectExpr(
        *by, *TEXT_COLUMNS, "updated_at", "extract_date AS sent_on"
    )
    attribute_values = attributes.select(
        *by,
        F.col("created_at").alias("set_at"),
        *(
            attribute.value.alias(name)
            for name, attribute in TRACKED_ATTRIBUTES.items()
        ),
        *(
            attribute.is_named.alias(f"is_{name}")
            for name, attribute in TRACKED_ATTRIBUTES.items()
        ),
    )
    return (
        union_all([content_values, attribute_values])
        .groupBy(*by)
        .agg(
            F.expr("max(sent_on) AS sent_on"),
            *(F.expr(f"max_by({name}, sent_on) AS {name}") for name in TEXT_COLUMNS),
            *(F.expr(f"max({name}) AS {name}") for name in TRACKED_ATTRIBUTES),
            *(
                F.expr(f"bool_and(is_{name}) AS only_{name}")
                for name in TRACKED_ATTRIBUTES
            ),
            F.expr("coalesce(max_by(updated_at, sent_on), max(set_at)) AS updated_at"),
        )
    )


def get_daily_content_delta(
    extracts: Extracts, by: Sequence[str] = ("content_id",)
) -> DataFrame:
    return aggregate_content_deltas(
        extracts["contents_daily"], extracts["content_attributes_daily"], by
    )


def _delta_key(incoming: ColumnGetter, current: ColumnGetter) -> Column:
    """Return a new version's surrogate key: a hash of the incoming values, falling back to the stored ones.

    Values can revert to an earlier state. To avoid a collision, the hash includes the previous version's key
    if that version also came from a delta, as indicated by a null `created_at`.
    """
    values = (
        F.coalesce(
            incoming(name).cast("string"),
            current(name).cast("string"),
            F.lit(_DELTA_KEY_NULL_VALUE),
        )
        for name in (*TEXT_COLUMNS, *TRACKED_ATTRIBUTES)
    )
    previous_key = F.coalesce(
        F.when(current("created_at").isNull(), current("content_key")), F.lit("")
    )
    return hash_key(incoming("content_id"), *values, previous_key)


def classify_content_change(
    incoming: ColumnGetter = F.col, current: ColumnGetter = old
) -> dict[str, Column]:
    """Classify a delta against the content item's current version and return the change columns.

    A missing text column keeps its stored value. If the delta has a row for any other attribute, an attribute
    takes the greater of its incoming and stored values, which can mask a decrease. `duration` isn't rounded yet.
    """
    values = {name: F.coalesce(incoming(name), current(name)) for name in TEXT_COLUMNS}
    for name in TRACKED_ATTRIBUTES:
        values[name] = F.when(incoming(f"only_{name}"), incoming(name)).otherwise(
            F.greatest(incoming(name), current(name))
        )
    return {
        "content_id": incoming("content_id"),
        **values,
        "updated_at": incoming("updated_at"),
        "existing_key": current("content_key"),
        **CONTENT_HISTORY.classification(values.get, current),
        "content_key": _delta_key(incoming, current),
        "created_at": F.lit(None).cast("timestamp_ntz"),
        "valid_from": incoming("updated_at").cast("date"),
    }


def incomplete(change: ColumnGetter, current: ColumnGetter) -> Column:
    """Return a rejection reason if the change would add a version with a null in a required column."""
    missing_reasons = (
        F.when(change(name).isNull(), f"missing_{name}")
        for name in _REQUIRED_VERSION_COLUMNS
    )
    return F.when(adds_version(change), F.coalesce(*missing_reasons))


def incomplete_or_backdated(change: ColumnGetter, current: ColumnGetter) -> Column:
    """Extend `incomplete` to reject a new version that starts before the current one and would overlap older ones."""
    is_backdated = closes_version(change) & (
        change("valid_from") < current("valid_from")
    )
    return F.coalesce(
        incomplete(change, current), F.when(is_backdated, "before_current_version")
    )


def classify_contents(
    delta: DataFrame, current: DataFrame, rejection_rule: RejectionRule = incomplete
) -> DataFrame:
    """Return the change set of a delta against the current versions; rejected changes have a non-null `reason`."""
    change = classify_content_change()
    classified = CONTENT_HISTORY.pair(delta, current).withColumns(change)
    return classified.select(*change, rejection_rule(F.col, old).alias("reason"))


def _prepare_changes(changes: DataFrame, reason: Column) -> DataFrame:
    """Round durations to the dimension's precision and flag rejected changes as unchanged."""
    change_flag = F.when(reason.isNull(), F.col("change_flag")).otherwise("S")
    return changes.withColumns(
        {"duration": round_to_minutes("duration"), "change_flag": change_flag}
    )


def _get_rejected_changes(changes: DataFrame) -> DataFrame:
    return changes.filter("reason IS NOT NULL").selectExpr(
        *_CHANGED_VALUES, "reason", "'daily' AS load"
    )


def get_rejected_initial_contents(extracts: Extracts) -> DataFrame:
    return CONTENT_COMPLETENESS_RULES.rejected(
        extracts["contents_historical"]
    ).withColumn("load", F.lit("historical"))


def _get_affected_initial_contents(extracts: Extracts) -> DataFrame:
    """Return the initial versions of content items in the daily extracts; others are prefiltered out if possible."""
    affected_ids = union_all(
        extracts[name].select("content_id") for name in DAILY_TABLES
    )
    return first_contents(
        extracts.altered(
            lambda _, df: prefilter_by_keys(df, affected_ids, ["content_id"])
        )
    )


def derive_contents(extracts: Extracts) -> DataFrame:
    """Return the dimension with the daily delta applied, in a single pass and without persisting anything."""
    paired = CONTENT_HISTORY.pair_all(
        get_daily_content_delta(extracts), first_contents(extracts)
    )
    changes = _prepare_changes(
        paired.withColumns(classify_content_change()), incomplete(F.col, old)
    )
    return DIM_CONTENTS.with_default_member(CONTENT_HISTORY.apply_paired(changes))


def _temporary_version_key(is_later_version: Column) -> Column:
    """Return a short key that is unique as long as a content item has at most one version after the initial load."""
    return F.coalesce(
        F.concat("content_id", F.when(is_later_version, "+").otherwise("")),
        F.lit(DEFAULT_KEY),
    )


def content_outline(extracts: Extracts) -> DataFrame:
    """Return a lightweight dimension with short keys and blank titles and descriptions, the bulk of its size.

    Their text affects only key values, and rejection depends only on whether they are null. The result has the
    same versions as the full dimension and yields the same fact counts at a fraction of the cost.
    """
    blank_columns = {"title": F.expr("left(title, 0)"), "description": F.lit("")}
    pruned = extracts.altered(
        lambda name, df: (
            df.withColumns(blank_columns)
            if name in get_entity_tables("contents")
            else df
        )
    )
    return derive_contents(pruned).withColumn(
        "content_key", _temporary_version_key(F.col("created_at").isNull())
    )


def content_lifetimes(extracts: Extracts) -> DataFrame:
    """Return one placeholder version per content item spanning its full validity range, for counting facts only.

    Versions are contiguous, so a fact matches a placeholder if and only if it would match an actual version.
    """
    initial_load = CONTENT_COMPLETENESS_RULES.accepted(extracts["contents_historical"])
    valid_delta = _VERSION_COMPLETENESS_RULES.accepted(
        get_daily_content_delta(extracts)
    )
    start_dates = initial_load.select(
        "content_id", F.lit(BEGINNING_OF_TIME).alias("valid_from")
    ).union(valid_delta.select("content_id", F.to_date("updated_at")))
    lifetimes = start_dates.groupBy("content_id").agg(
        F.min("valid_from").alias("valid_from")
    )
    members = lifetimes.withColumns(
        {
            "content_key": _temporary_version_key(F.lit(False)),
            "valid_to": F.lit(END_OF_TIME),
        }
    )
    return union_all(
        [members, literal_rows(extracts.spark, [(DEFAULT_KEY,)], "content_key")]
    )


def get_rejected_contents(extracts: Extracts, dimension: DataFrame) -> DataFrame:
    """Return the historical rows and daily changes that `derive_contents` excluded from the stored `dimension`.

    A rejected change leaves its content item unchanged, so it can be reported without recomputing the initial load.
    """
    current = dimension.filter(CONTENT_HISTORY.is_current)
    reject_candidates = _VERSION_COMPLETENESS_RULES.rejected(
        get_daily_content_delta(extracts)
    ).drop("reason")
    # An existing version can fill in any missing value except `updated_at`.
    existing_ids = current.select("content_id")
    has_updated_at = "updated_at IS NOT NULL"
    reject_candidates = join_lookup(
        reject_candidates,
        existing_ids,
        ["content_id"],
        "left_anti",
        has_updated_at,
        skewed=False,
    )
    changes = classify_contents(
        materialize(reject_candidates, "doubtful-changes"), current
    )
    return union_all(
        [get_rejected_initial_contents(extracts), _get_rejected_changes(changes)]
    )


def write_initial_contents(release: Release, extracts: Extracts) -> None:
    initial_load = DIM_CONTENTS.with_default_member(first_contents(extracts))
    release.replace_all(
        {
            DIM_CONTENTS: initial_load,
            rejects_of(DIM_CONTENTS): get_rejected_initial_contents(extracts),
        }
    )


def merge_contents(
    release: Release, delta: DataFrame, rejection_rule: RejectionRule = incomplete
) -> DataFrame:
    """Stage a delta's change set against the stored dimension, then upsert and return only the affected items."""
    dimension = release.read(DIM_CONTENTS)
    current = dimension.filter(CONTENT_HISTORY.is_current)
    changes = release.replace(
        STAGED_CHANGES, classify_contents(delta, current, rejection_rule)
    )
    upserted, _ = run_in_parallel(
        release.spark,
        lambda: release.upsert(
            DIM_CONTENTS,
            CONTENT_HISTORY.apply(
                dimension, _prepare_changes(changes, F.col("reason"))
            ),
        ),
        lambda: release.append(
            rejects_of(DIM_CONTENTS), _get_rejected_changes(changes)
        ),
    )
    return upserted


@job
def dim_contents_initial(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the content dimension from the historical extract, including each item's category and duration."""
    with Warehouse(spark, target).release() as release:
        write_initial_contents(release, Extracts.at(spark, source))
    return release.read(DIM_CONTENTS)


@job
def dim_contents_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the content dimension and merge all daily extracts into it as one delta."""
    extracts = Extracts.at(spark, source)
    with Warehouse(spark, target).release() as release:
        write_initial_contents(release, extracts)
        merge_contents(release, get_daily_content_delta(extracts))
    return release.read(DIM_CONTENTS)


@job
def content_change_set(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the daily change set, classifying each content item as insert, update or unchanged, with its SCD type."""
    extracts = Extracts.at(spark, source)
    changes = classify_contents(
        get_daily_content_delta(extracts), _get_affected_initial_contents(extracts)
    )
    return (
        Warehouse(spark, target)
        .store(STAGED_CHANGES, changes)
        .select(*_CHANGE_SET_COLUMNS)
    )


@job
def content_change_set_null_safe(spark: SparkSession, source: str) -> DataFrame:
    """Classify content changes, including the null-to-value changes and decreases that `content_change_set` misses."""
    extracts = Extracts.at(spark, source)
    text_values = {
        name: F.coalesce(name, old(name)) for name in (*TEXT_COLUMNS, "category")
    }
    values = {
        **text_values,
        "duration": F.coalesce(round_to_minutes("duration"), old("duration")),
    }
    comparisons = {
        **dict.fromkeys(text_values, differs_as_known_text),
        "duration": differs_with_nulls,
    }
    flags = CONTENT_HISTORY.classification(values.get, old, comparisons)
    paired = CONTENT_HISTORY.pair(
        get_daily_content_delta(extracts), _get_affected_initial_contents(extracts)
    )
    return paired.withColumns(
        {**values, "existing_key": old("content_key"), **flags}
    ).select(*_CHANGE_SET_COLUMNS)


@job
def content_attributes_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per content item with its latest category and duration and its count of other attributes."""
    attributes = Extracts.at(spark, source).pooled("content_attributes")
    is_untracked = ~(CATEGORY.is_named | DURATION.is_named)
    candidates = {
        name: F.when(
            attribute.value.isNotNull(),
            F.struct(delivery_order(), attribute.value.alias("value")),
        )
        for name, attribute in TRACKED_ATTRIBUTES.items()
    }
    return attributes.groupBy("content_id").agg(
        *(
            F.max(candidate)["value"].alias(name)
            for name, candidate in candidates.items()
        ),
        F.count_distinct(F.when(is_untracked, F.col("attribute_name"))).alias(
            "other_attributes"
        ),
    )
