"""Loaders for the three fact tables. Each row holds three dimension keys, resolved as of the event date."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_key
from starwright.functions.keys import DEFAULT_KEY, packed_key, unpacked_key
from starwright.model import (
    ACCOUNT_HISTORY,
    CONTENT_HISTORY,
    DIM_ACCOUNTS,
    DIM_CONTENTS,
    DIM_SUBSCRIPTIONS,
    FACT_CONTENT_CREATION,
    FACT_SUBSCRIPTION_FIRST_SEEN,
    FACT_SUBSCRIPTION_SNAPSHOT,
    HISTORIES,
    in_calendar,
    rejects_of,
)
from starwright.operators.constraints import foreign_key_checks, enforce_checks
from starwright.operators.lookup import (
    filter_above_high_water_mark,
    high_water_mark,
    with_member_key,
    with_version_key,
)
from starwright.operators.rows import union_all, semi_join, anti_join
from starwright.operators.screening import Screen
from starwright.operators.skew import HotKeySampler, join_lookup
from starwright.sources.extracts import LOAD_TYPES, Extracts
from starwright.sources.folders import materialize
from starwright.sources.tables import Star, Table
from starwright.sources.warehouse import Release

CALENDAR_DATE_RULES = Screen(
    {"missing_date": "day IS NOT NULL", "outside_calendar": in_calendar("day")}
)
_PLAN_START_COLUMNS = ("account_id", "subscription_id", "start_date")


def with_valid_date_key(events: DataFrame) -> DataFrame:
    """Keep events whose `day` is within the calendar range, and add their `date_key`."""
    return CALENDAR_DATE_RULES.accepted(events).withColumn("date_key", date_key("day"))


def _filter_by_event_dates(loaded: DataFrame, events: DataFrame) -> DataFrame:
    """Push a filter on the event dates down to the fact scan. The calendar size bounds the number of keys collected."""
    date_keys = [row.date_key for row in events.select("date_key").distinct().collect()]
    return loaded.filter(F.col("date_key").isin(date_keys))


class _PackedStar:
    """Star schema wrapper that packs the surrogate keys of the versioned dimensions, since those are the large ones."""

    def __init__(self, star: Star):
        self._star = star

    def read(self, table: Table) -> DataFrame:
        df = self._star.read(table)
        return (
            df.withColumns({key: packed_key(key) for key in table.key})
            if table in HISTORIES
            else df
        )


class FactLoad(ABC):
    """Base fact loader that loads all historical events, then the daily events above the high-water mark."""

    table: Table
    # The source entity and the keys to sample for skew.
    entity: str
    probed_keys: tuple[tuple[str, ...], ...]

    @abstractmethod
    def events(self, extracts: Extracts, load_type: str) -> DataFrame:
        """Return the source rows of the 'historical' or 'daily' load, with each row's fact date in `day`."""

    @abstractmethod
    def _look_up(
        self, events: DataFrame, star: Star, sampler: HotKeySampler
    ) -> DataFrame:
        """Look up the dimension keys for `with_keys`."""

    def with_keys(
        self, events: DataFrame, star: Star, source: Extracts | None = None
    ) -> DataFrame:
        """Add dimension keys to events that have a `date_key`. The result may or may not be deduplicated.

        All events from the same `source` share its hot key sampler.
        """
        sampler = (
            source.probe(self.entity, *self.probed_keys)
            if source
            else HotKeySampler(events, *self.probed_keys)
        )
        return self._look_up(events, star, sampler)

    def triples(
        self, events: DataFrame, star: Star, source: Extracts | None = None
    ) -> DataFrame:
        """Build fact rows from events that have a `date_key`, deduplicated on the three dimension keys."""
        fact_df = (
            self.with_keys(events, _PackedStar(star), source)
            .select(*self.table.columns)
            .distinct()
        )
        packed_keys = [
            key
            for dimension in self.table.references
            if dimension in HISTORIES
            for key in dimension.key
        ]
        return fact_df.withColumns({key: unpacked_key(key) for key in packed_keys})

    def historical(self, extracts: Extracts, star: Star) -> DataFrame:
        """Return the fact rows of the historical load."""
        return self.triples(
            with_valid_date_key(self.events(extracts, "historical")), star, extracts
        )

    def additions(self, extracts: Extracts, loaded: DataFrame, star: Star) -> DataFrame:
        """Return the daily fact rows to append to `loaded`."""
        return self.triples(
            filter_above_high_water_mark(
                with_valid_date_key(self.events(extracts, "daily")), loaded, "date_key"
            ),
            star,
            extracts,
        )

    def lacking(self, events: DataFrame, loaded: DataFrame, star: Star) -> DataFrame:
        """Return the events' fact rows missing from `loaded`, ignoring the high-water mark to include late arrivals."""
        candidates = materialize(self.triples(events, star), "fact-candidates")
        return anti_join(
            candidates, _filter_by_event_dates(loaded, candidates), self.table.key
        )

    def historical_mark(self, extracts: Extracts) -> Column:
        """Return the high-water mark after the historical load. This requires no dimension lookups."""
        return high_water_mark(
            with_valid_date_key(self.events(extracts, "historical")), "date_key"
        )

    def loaded_events(self, extracts: Extracts) -> DataFrame:
        """Return the historical events and the daily events above the high-water mark, each with a valid `date_key`."""
        historical, daily = (
            with_valid_date_key(self.events(extracts, load_type))
            for load_type in LOAD_TYPES
        )
        return historical.unionByName(
            filter_above_high_water_mark(daily, historical, "date_key")
        )

    def derive(self, extracts: Extracts, star: Star) -> DataFrame:
        """Compute the fact table from the historical and daily loads without writing anything."""
        return self.triples(self.loaded_events(extracts), star, extracts)

    def rejected(self, extracts: Extracts) -> DataFrame:
        return CALENDAR_DATE_RULES.rejected(
            union_all(self.events(extracts, load_type) for load_type in LOAD_TYPES)
        )

    def append_daily(
        self, release: Release, extracts: Extracts, star: Star
    ) -> DataFrame:
        """Append the new daily rows to the fact table and return them. Idempotent: a rerun appends nothing."""
        return release.append(
            self.table, self.additions(extracts, release.read(self.table), star)
        )

    def write(self, release: Release, extracts: Extracts, star: Star) -> None:
        """Write the historical load and the rejected rows, append the daily load, and validate all foreign keys."""
        historical = self.historical(extracts, star)
        release.replace_all(
            {self.table: historical, rejects_of(self.table): self.rejected(extracts)}
        )
        self.append_daily(release, extracts, star)
        enforce_checks(
            self.table,
            foreign_key_checks(release.read(self.table), self.table.references, star),
        )


class ContentCreationLoad(FactLoad):
    """Loads the fact table that records which account created which content on which date."""

    table = FACT_CONTENT_CREATION
    entity = "contents"
    probed_keys = (("content_id",), ("account_id",))

    def events(self, extracts: Extracts, load_type: str) -> DataFrame:
        return get_creation_events(extracts[f"contents_{load_type}"]).withColumn(
            "source_table", F.lit(f"contents_{load_type}")
        )

    def _look_up(
        self, events: DataFrame, star: Star, sampler: HotKeySampler
    ) -> DataFrame:
        creations = events.select("content_id", "account_id", "day", "date_key")
        # Salting can't spread identical rows. Deduplicating leaves at most one row per content ID per extract.
        creations = creations.distinct() if sampler.hot(["content_id"]) else creations
        keyed_df = with_version_key(
            creations,
            star.read(DIM_CONTENTS),
            CONTENT_HISTORY,
            "day",
            events,
            skewed=False,
        )
        return with_version_key(
            keyed_df, star.read(DIM_ACCOUNTS), ACCOUNT_HISTORY, "day", events, sampler
        )

    def lacking(self, events: DataFrame, loaded: DataFrame, star: Star) -> DataFrame:
        # Every edit repeats the creation event, whose stored version keys may differ from those a lookup returns now.
        versions = semi_join(
            star.read(DIM_CONTENTS).select("content_key", "content_id"),
            events,
            ["content_id"],
        )
        versions = materialize(versions, "touched-versions")
        existing_df = join_lookup(
            _filter_by_event_dates(loaded, events), versions, ["content_key"], "inner"
        )
        new_events = materialize(
            events.join(existing_df, ["content_id", "date_key"], "left_anti"),
            "new-creations",
        )
        return super().lacking(new_events, loaded, star)


def get_creation_events(contents: DataFrame) -> DataFrame:
    return contents.selectExpr("content_id", "account_id", "DATE(created_at) AS day")


def _get_plan_start_events(extracts: Extracts, load_type: str) -> DataFrame:
    name = f"accounts_subscription_{load_type}"
    return extracts[name].selectExpr(
        *_PLAN_START_COLUMNS, "start_date AS day", f"'{name}' AS source_table"
    )


def _with_plan_and_account_keys(
    events: DataFrame, extra_column: str, star: Star, sampler: HotKeySampler
) -> DataFrame:
    """Add plan and account keys to plan starts, keeping `extra_column`. Neither key depends on the fact date."""
    starts = events.select(*_PLAN_START_COLUMNS, extra_column)
    starts = starts.distinct() if sampler.hot(_PLAN_START_COLUMNS) else starts
    plans = star.read(DIM_SUBSCRIPTIONS)
    with_plan_key = with_member_key(
        starts, plans, "subscription_id", "subscription_key", events, sampler
    )
    return with_version_key(
        with_plan_key,
        star.read(DIM_ACCOUNTS),
        ACCOUNT_HISTORY,
        "start_date",
        events,
        sampler,
    )


class _PlanStartLoad(FactLoad):
    """Base loader for fact tables built from subscription plan start events."""

    entity = "accounts_subscription"
    probed_keys = (_PLAN_START_COLUMNS, ("subscription_id",), ("account_id",))

    def events(self, extracts: Extracts, load_type: str) -> DataFrame:
        return self._filed(_get_plan_start_events(extracts, load_type), load_type)

    def _filed(self, starts: DataFrame, load_type: str) -> DataFrame:
        """Return all plan starts of one load with their fact date in `day`, which defaults to the start date."""
        return starts

    def _look_up(
        self, events: DataFrame, star: Star, sampler: HotKeySampler
    ) -> DataFrame:
        return _with_plan_and_account_keys(events, "date_key", star, sampler)

    def _wanted(self, daily: DataFrame, loaded: DataFrame) -> DataFrame:
        """Filter the daily rows to those that should be appended to `loaded`."""
        return filter_above_high_water_mark(daily, loaded, "date_key")

    def from_keyed_starts(self, starts: DataFrame) -> DataFrame:
        """Compute the same result as `derive` from both loads' plan starts, with resolved keys and `source_table`."""

        def build_fact_rows(load_type: str) -> DataFrame:
            df = starts.filter(
                F.col("source_table") == f"{self.entity}_{load_type}"
            ).withColumn("day", F.col("start_date"))
            return (
                with_valid_date_key(self._filed(df, load_type))
                .select(*self.table.columns)
                .distinct()
            )

        historical, daily = map(build_fact_rows, LOAD_TYPES)
        return historical.unionByName(self._wanted(daily, historical))


class SubscriptionSnapshotLoad(_PlanStartLoad):
    """Loads the fact table that records which account has which plan.

    Historical data has no daily snapshots, so all of it forms one initial snapshot on its latest start date.
    """

    table = FACT_SUBSCRIPTION_SNAPSHOT

    def _filed(self, starts: DataFrame, load_type: str) -> DataFrame:
        if load_type == "daily":
            return starts
        return starts.withColumn("day", starts.selectExpr("max(start_date)").scalar())


class SubscriptionFirstSeenLoad(_PlanStartLoad):
    """Loads plan starts by start date. The daily load filters on unseen account versions, not a high-water mark."""

    table = FACT_SUBSCRIPTION_FIRST_SEEN

    def _wanted(self, daily: DataFrame, loaded: DataFrame) -> DataFrame:
        return _filter_unseen(daily, loaded)

    def additions(self, extracts: Extracts, loaded: DataFrame, star: Star) -> DataFrame:
        return _filter_unseen(
            self.triples(
                with_valid_date_key(self.events(extracts, "daily")), star, extracts
            ),
            loaded,
        )

    def lacking(self, events: DataFrame, loaded: DataFrame, star: Star) -> DataFrame:
        # Once materialized, the candidate set is known to be small and can filter the fact table at scan time.
        return _filter_unseen(
            materialize(self.triples(events, star), "fact-candidates"), loaded
        )

    def derive(self, extracts: Extracts, star: Star) -> DataFrame:
        historical = self.historical(extracts, star)
        return historical.unionByName(self.additions(extracts, historical, star))


def _filter_unseen(candidates: DataFrame, loaded: DataFrame) -> DataFrame:
    # Many accounts map to the default member, so its rows count as seen only if all three keys match.
    join_key = F.expr(
        f"IF(account_key = '{DEFAULT_KEY}', concat_ws('/', subscription_key, date_key), account_key)"
    )
    candidates, existing_df = (
        df.withColumn("sighting", join_key) for df in (candidates, loaded)
    )
    return anti_join(candidates, existing_df, ["sighting"]).drop("sighting")


CONTENT_CREATION = ContentCreationLoad()
SUBSCRIPTION_SNAPSHOT = SubscriptionSnapshotLoad()
SUBSCRIPTION_FIRST_SEEN = SubscriptionFirstSeenLoad()
FACT_LOADS = {
    loader.table: loader
    for loader in (CONTENT_CREATION, SUBSCRIPTION_SNAPSHOT, SUBSCRIPTION_FIRST_SEEN)
}


class DerivedFacts:
    """Fact tables derived from extracts against a shared set of dimensions. Reads are thread-safe.

    Plan starts are joined to the dimensions and materialized once, on the first read of a subscription fact.
    """

    def __init__(self, extracts: Extracts, dimensions: Star):
        self._extracts = extracts
        self._dimensions = dimensions
        self._starts: DataFrame | None = None
        self._resolving = threading.Lock()

    def read(self, table: Table) -> DataFrame:
        loader = FACT_LOADS[table]
        if isinstance(loader, _PlanStartLoad):
            return loader.from_keyed_starts(self._keyed_starts())
        return loader.derive(self._extracts, self._dimensions)

    def _keyed_starts(self) -> DataFrame:
        with self._resolving:
            if self._starts is None:
                events = union_all(
                    _get_plan_start_events(self._extracts, load_type)
                    for load_type in LOAD_TYPES
                )
                sampler = self._extracts.probe(
                    _PlanStartLoad.entity, *_PlanStartLoad.probed_keys
                )
                keyed_df = _with_plan_and_account_keys(
                    events, "source_table", self._dimensions, sampler
                )
                self._starts = materialize(
                    keyed_df.drop("account_id", "subscription_id"), "keyed-starts"
                )
        return self._starts
