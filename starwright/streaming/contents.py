"""Streaming loads from the daily content and attribute changes."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starwright.jobs import job
from starwright.model import DIM_ACCOUNTS, DIM_CONTENTS, FACT_CONTENT_CREATION
from starwright.operators.rows import union_all, semi_join, anti_join
from starwright.operators.skew import deduplicate_if_skewed
from starwright.plans.contents import TRACKED_ATTRIBUTES
from starwright.plans.facts import (
    CONTENT_CREATION,
    CALENDAR_DATE_RULES,
    get_creation_events,
    with_valid_date_key,
)
from starwright.plans.star import DerivedStar
from starwright.session import run_in_parallel
from starwright.sources.extracts import Extracts
from starwright.sources.folders import materialize
from starwright.sources.tables import Star, Table, optional, required
from starwright.sources.warehouse import Release, Warehouse
from starwright.streaming.loader import StreamLoad

_CONTENT_ID = required(
    "content_id", LongType(), "The content's id in the source system"
)
_LATEST_VALUE_FIELDS = (
    optional("account_id", LongType(), "Newest creator that was sent"),
    optional("title", StringType(), "Newest title that was sent"),
    optional("description", StringType(), "Newest description that was sent"),
    optional("content_type", StringType(), "Newest type that was sent"),
)
_VALUE_COLUMNS = [column.name for column in _LATEST_VALUE_FIELDS]
_RECENCY_TYPE = StructType(
    [
        StructField("updated_at", TimestampNTZType()),
        StructField("extract_date", DateType()),
    ]
)

LATEST_CONTENTS = Table(
    "contents_latest",
    (
        _CONTENT_ID,
        *_LATEST_VALUE_FIELDS,
        optional(
            "updated_at", TimestampNTZType(), "Latest time of change that was sent"
        ),
        *(
            optional(
                f"{name}_as_of",
                _RECENCY_TYPE,
                f"Time and delivery of the row behind {name}",
            )
            for name in _VALUE_COLUMNS
        ),
    ),
    key=("content_id",),
    clustered_by="content_id",
)

STREAMED_CREATIONS = Table(
    "fact_content_creation_streamed",
    (_CONTENT_ID, *FACT_CONTENT_CREATION.fields),
    key=("content_id", *FACT_CONTENT_CREATION.key),
)

CREATION_EVENTS = Table(
    "streamed_creation_events",
    (
        _CONTENT_ID,
        optional("account_id", LongType(), "The creator, known or not"),
        required("day", DateType(), "The day of creation"),
        *FACT_CONTENT_CREATION.fields_named("date_key"),
    ),
    key=("content_id", "account_id", "day"),
)

HISTORICAL_CONTENTS = Table(
    "historical_content_ids",
    (_CONTENT_ID,),
    key=("content_id",),
    clustered_by="content_id",
)

_EVENT_COLUMNS = ("content_id", "content_type", "created_at", "updated_at")
COUNTED_EVENTS = Table(
    "hourly_activity_ledger",
    DIM_CONTENTS.fields_named(*_EVENT_COLUMNS),
    _EVENT_COLUMNS,
    clustered_by="content_id",
)

HOURLY_ACTIVITY = Table(
    "hourly_content_activity",
    (
        required(
            "hour_start",
            TimestampNTZType(),
            "Start of the clock hour in which the changes were made",
        ),
        optional("content_type", StringType(), "Kind of content, exactly as sent"),
        required("creations", LongType(), "Contents created"),
        required("edits", LongType(), "Other changes"),
    ),
    key=("hour_start", "content_type"),
)

PAIRED_CHANGES = Table(
    "content_changes_paired",
    (
        _CONTENT_ID,
        required("extract_date", DateType(), "The delivery"),
        required("sides", StringType(), "What it brought: content, attributes or both"),
        optional("title", StringType(), "Title in the content row"),
        optional("content_type", StringType(), "Type in the content row"),
        optional("category", StringType(), "Greatest category in the attribute rows"),
        optional(
            "duration",
            DecimalType(10, 2),
            "Greatest duration in the attribute rows, in minutes",
        ),
        optional(
            "updated_at",
            TimestampNTZType(),
            "Time of the content row, else of the last attribute row",
        ),
        optional("sent_at", TimestampNTZType(), "Time of the content row"),
        optional("set_at", TimestampNTZType(), "Time of the last attribute row"),
    ),
    key=("content_id", "extract_date"),
)


class LatestContentsStream(StreamLoad):
    """Maintains the latest non-null value of each column per content item.

    Each value is stored with its update time and extract date, so the result is independent of batch order.
    """

    table = LATEST_CONTENTS

    def initialize(self, release: Release) -> None:
        historical_df = (
            self.extracts.historical_only()
            .pooled("contents")
            .dropDuplicates(["content_id"])
        )
        release.replace(self.table, self._with_recency(historical_df))

    def merge(self, release: Release, batch_df: DataFrame) -> None:
        existing_df = semi_join(release.read(self.table), batch_df, self.table.key)
        candidates_df = union_all([existing_df, self._with_recency(batch_df)])
        latest_df = candidates_df.groupBy("content_id").agg(
            F.expr("max(updated_at) AS updated_at"),
            *(
                F.expr(f"max_by({name}, {name}_as_of) AS {name}")
                for name in _VALUE_COLUMNS
            ),
            *(F.expr(f"max({name}_as_of) AS {name}_as_of") for name in _VALUE_COLUMNS),
        )
        release.upsert(self.table, latest_df)

    def _with_recency(self, df: DataFrame) -> DataFrame:
        as_of_exprs = (
            f"IF({name} IS NULL, NULL, struct(updated_at, extract_date)) AS {name}_as_of"
            for name in _VALUE_COLUMNS
        )
        return df.selectExpr("content_id", *_VALUE_COLUMNS, "updated_at", *as_of_exprs)


class CreationFactStream(StreamLoad):
    """Appends creation facts for new content, including late arrivals, using point-in-time dimension lookups.

    The source events are retained so that the facts can be rebuilt if the dimensions change between runs.
    """

    table = STREAMED_CREATIONS

    @cached_property
    def _star(self) -> Star:
        return DerivedStar(self.extracts, self.warehouse.snapshot()).pin(
            DIM_CONTENTS, DIM_ACCOUNTS
        )

    def _facts(self, events_df: DataFrame) -> DataFrame:
        return CONTENT_CREATION.with_keys(events_df, self._star).select(
            *self.table.columns
        )

    def initialize(self, release: Release) -> None:
        release.clear(self.table)
        release.clear(CREATION_EVENTS)
        release.replace(
            HISTORICAL_CONTENTS,
            self.extracts["contents_historical"].select("content_id").distinct(),
        )

    def prepare(self, release: Release) -> None:
        dim_versions = [
            release.files(table) or self.extracts.version
            for table in (DIM_CONTENTS, DIM_ACCOUNTS)
        ]
        if (
            release.notes(CREATION_EVENTS).get("dimensions", dim_versions)
            != dim_versions
        ):
            release.replace(
                self.table,
                self._facts(release.read(CREATION_EVENTS)).distinct(),
                keep_notes=True,
            )
        release.note(CREATION_EVENTS, dimensions=dim_versions)

    def merge(self, release: Release, batch_df: DataFrame) -> None:
        incoming_df = deduplicate_if_skewed(get_creation_events(batch_df))
        # Materialize the new events so Spark knows they are small and avoids shuffling the dimensions.
        events_df = materialize(
            anti_join(incoming_df, release.read(HISTORICAL_CONTENTS), ["content_id"]),
            "events",
        )

        def append_new_rows(table: Table, df: DataFrame) -> None:
            release.append(
                table,
                df.subtract(semi_join(release.read(table), events_df, ["content_id"])),
            )

        run_in_parallel(
            self.spark,
            lambda: append_new_rows(
                self.table, self._facts(with_valid_date_key(events_df))
            ),
            lambda: append_new_rows(CREATION_EVENTS, with_valid_date_key(events_df)),
            lambda: self.set_aside(release, CALENDAR_DATE_RULES.rejected(events_df)),
        )


class HourlyActivityStream(StreamLoad):
    """Counts creations and edits per hour and content type. A ledger deduplicates events, however late they arrive."""

    table = HOURLY_ACTIVITY

    def initialize(self, release: Release) -> None:
        release.clear(self.table)
        release.clear(COUNTED_EVENTS)

    def merge(self, release: Release, batch_df: DataFrame) -> None:
        counted_df = semi_join(release.read(COUNTED_EVENTS), batch_df, ["content_id"])
        new_events_df = release.append(
            COUNTED_EVENTS,
            batch_df.select(*_EVENT_COLUMNS)
            .filter("updated_at IS NOT NULL")
            .subtract(counted_df),
        )
        # Avoid date_trunc: it converts through the session time zone, where DST gaps skip some hours.
        hour_start = F.expr(
            "CAST(DATE(updated_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(updated_at))"
        )
        deltas_df = new_events_df.groupBy(
            hour_start.alias("hour"), F.col("content_type").alias("type")
        ).agg(
            F.count("*").alias("events"),
            F.expr("count_if(updated_at = created_at) AS created"),
        )
        joined_df = deltas_df.join(
            release.read(self.table),
            F.expr("hour = hour_start AND type <=> content_type"),
            "left",
        )
        totals_df = joined_df.selectExpr(
            "hour AS hour_start",
            "type AS content_type",
            "coalesce(creations, 0) + created AS creations",
            "coalesce(edits, 0) + events - created AS edits",
        )
        release.upsert(self.table, totals_df)


class PairedChangesStream(StreamLoad):
    """Combines content rows with the attribute rows from the same extract date.

    A stream-stream join would emit unmatched rows only after the watermark, and would drop later matches.
    Upserting the union of both streams writes each row immediately and updates it when its match arrives.
    """

    table = PAIRED_CHANGES

    def transform(self, *streams: DataFrame) -> DataFrame:
        contents_df, attributes_df = streams
        attribute_cols = (
            attribute.value.alias(name)
            for name, attribute in TRACKED_ATTRIBUTES.items()
        )
        key_cols = self.table.key
        set_at = F.col("created_at").alias("set_at")
        content_changes_df = contents_df.selectExpr(
            *key_cols,
            "'content' AS sides",
            "title",
            "content_type",
            "updated_at AS sent_at",
        )
        return union_all(
            [
                content_changes_df,
                attributes_df.select(
                    *key_cols,
                    F.lit("attributes").alias("sides"),
                    set_at,
                    *attribute_cols,
                ),
            ]
        )

    def merge(self, release: Release, batch_df: DataFrame) -> None:
        key_cols = self.table.key
        existing_df = semi_join(release.read(self.table), batch_df, key_cols).select(
            *batch_df.columns
        )
        max_exprs = (
            F.max(name).alias(name)
            for name in batch_df.columns
            if name not in (*key_cols, "sides")
        )
        sides_expr = F.expr("IF(min(sides) = max(sides), min(sides), 'both') AS sides")
        merged_df = (
            existing_df.union(batch_df).groupBy(*key_cols).agg(sides_expr, *max_exprs)
        )
        release.upsert(
            self.table,
            merged_df.withColumn("updated_at", F.coalesce("sent_at", "set_at")),
        )


@job
def stream_contents_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each content item's latest values from a stream. Nulls and stale rows never overwrite a value."""
    loader = LatestContentsStream(Warehouse(spark, target), Extracts.at(spark, source))
    return (
        loader.catch_up("contents_daily")
        .read(LATEST_CONTENTS)
        .select("content_id", *_VALUE_COLUMNS, "updated_at")
    )


@job
def stream_content_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append creation facts from the content stream. There is no high-water mark, so late events are also loaded."""
    loader = CreationFactStream(Warehouse(spark, target), Extracts.at(spark, source))
    return loader.catch_up("contents_daily").read(STREAMED_CREATIONS)


@job
def stream_hourly_content_activity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain creation and edit counts per hour and content type from a stream with duplicate and late rows."""
    loader = HourlyActivityStream(Warehouse(spark, target), Extracts.at(spark, source))
    return loader.catch_up("contents_daily").read(HOURLY_ACTIVITY)


@job
def stream_content_attribute_join(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage content and attribute changes as one row per content item and extract date, keeping unmatched rows."""
    loader = PairedChangesStream(Warehouse(spark, target), Extracts.at(spark, source))
    return (
        loader.catch_up("contents_daily", "content_attributes_daily")
        .read(PAIRED_CHANGES)
        .drop("sent_at", "set_at")
    )
