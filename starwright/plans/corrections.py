"""Correction jobs for cases the standard loads miss: late-arriving rows, early-arriving facts and changed keys.

Each job operates on the tables published in its target, loading any missing tables first.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import date_key
from starwright.functions.keys import DEFAULT_KEY, hash_key
from starwright.jobs import job
from starwright.model import (
    ACCOUNT_HISTORY,
    CONTENT_HISTORY,
    DIM_ACCOUNTS,
    DIM_CONTENTS,
    DIM_SUBSCRIPTIONS,
    FACT_CONTENT_CREATION,
    FACT_SUBSCRIPTION_FIRST_SEEN,
    FACTS,
    in_calendar,
)
from starwright.operators.constraints import foreign_key_checks, enforce_checks
from starwright.operators.lookup import remap_keys, with_version_key_or_first
from starwright.operators.rows import union_all, anti_join
from starwright.operators.skew import deduplicate_if_skewed
from starwright.plans.accounts import ACCOUNT_COMPLETENESS_RULES
from starwright.plans.facts import (
    CONTENT_CREATION,
    SUBSCRIPTION_FIRST_SEEN,
    with_valid_date_key,
)
from starwright.plans.star import DerivedStar
from starwright.plans.subscriptions import (
    merge_plans,
    exclude_default_plan,
    write_initial_plans,
)
from starwright.session import run_in_parallel
from starwright.sources.extracts import Extracts
from starwright.sources.tables import Star, Table
from starwright.sources.warehouse import Release, Warehouse

LATE_CREATIONS = "late_creations"
DEFAULT_KEYED_CREATIONS = "default_keyed_creations"
PLAN_KEY_MAP = "dim_subscriptions_key_map"
INFERRED_ACCOUNTS = "inferred_accounts"

_CREATION_KEY_COLUMNS = FACT_CONTENT_CREATION.columns


def _with_nearest_keys(
    events: DataFrame, star: Star, source_df: DataFrame
) -> DataFrame:
    keyed = with_version_key_or_first(
        events, star.read(DIM_CONTENTS), CONTENT_HISTORY, "day", source_df, skewed=False
    )
    return with_version_key_or_first(
        keyed, star.read(DIM_ACCOUNTS), ACCOUNT_HISTORY, "day", source_df
    )


def _write_findings(
    release: Release, name: str, findings: DataFrame, target_table: Table, star: Star
) -> DataFrame:
    """Write and return a correction's findings, also writing the table to be corrected if it doesn't exist yet."""
    release.replace_all(
        {name: findings}
        if release.has(target_table)
        else {name: findings, target_table: star.read(target_table)}
    )
    return release.read(name)


def late_creations(extracts: Extracts, star: Star) -> DataFrame:
    """Return the content items that first arrived in a daily extract and were never dated after the high-water mark."""
    daily = extracts["contents_daily"].selectExpr(
        "content_id", "account_id", "extract_date", "DATE(created_at) AS day"
    )
    contents = daily.groupBy("content_id").agg(
        F.min_by("account_id", "extract_date").alias("account_id"),
        F.min_by("day", "extract_date").alias("day"),
        F.min("extract_date").alias("first_sent"),
        F.max(F.when(F.expr(in_calendar("day")), date_key("day"))).alias("latest_key"),
    )
    dropped = with_valid_date_key(contents).filter(
        F.col("latest_key") <= CONTENT_CREATION.historical_mark(extracts)
    )
    late_events = _with_nearest_keys(
        anti_join(dropped, extracts["contents_historical"], ["content_id"]), star, daily
    )
    return late_events.selectExpr(
        "content_id", *_CREATION_KEY_COLUMNS, "datediff(first_sent, day) AS days_late"
    )


def default_keyed_creations(extracts: Extracts, star: Star) -> DataFrame:
    """Return the loaded creation events that have a default key, with their original and corrected keys."""
    events = CONTENT_CREATION.loaded_events(extracts)
    keyed = _with_nearest_keys(
        deduplicate_if_skewed(events.drop("source_table")), star, events
    )
    default_keyed = keyed.filter(
        f"'{DEFAULT_KEY}' IN (strict_content_key, strict_account_key)"
    ).distinct()
    return default_keyed.selectExpr(
        "content_id",
        "account_id",
        "date_key",
        "strict_content_key AS old_content_key",
        "content_key AS new_content_key",
        "strict_account_key AS old_account_key",
        "account_key AS new_account_key",
    )


def merge_plans_and_rekey(release: Release, daily: DataFrame) -> DataFrame:
    """Overwrite the stored plans, update the foreign keys in all stored facts, and return the old-to-new key map."""

    def select_keys(dimension: DataFrame, alias: str) -> DataFrame:
        return exclude_default_plan(dimension).selectExpr(
            "subscription_id", f"subscription_key AS {alias}"
        )

    old_keys = select_keys(release.read(DIM_SUBSCRIPTIONS), "old_key")
    new_keys = select_keys(merge_plans(release, daily), "new_key")
    compared = old_keys.join(new_keys, "subscription_id").withColumn(
        "key_changed", F.expr("old_key <> new_key")
    )
    key_map = release.replace(PLAN_KEY_MAP, compared)

    def rekey(fact: Table) -> None:
        rekeyed = release.replace(
            fact,
            remap_keys(release.read(fact), "subscription_key", key_map),
            keep_notes=True,
        )
        enforce_checks(fact, foreign_key_checks(rekeyed, [DIM_SUBSCRIPTIONS], release))

    if not key_map.filter("key_changed").isEmpty():
        facts = [
            fact
            for fact in FACTS
            if DIM_SUBSCRIPTIONS in fact.references and release.has(fact)
        ]
        run_in_parallel(release.spark, *(partial(rekey, fact) for fact in facts))
    return key_map


def find_unknown_accounts(extracts: Extracts) -> DataFrame:
    """Return the accounts referenced by content items or subscriptions that have no complete account record."""

    def count_references(
        entity: str, date_expr: str, id_column: str, alias: str
    ) -> DataFrame:
        by_account = extracts.pooled(entity).groupBy("account_id")
        return by_account.agg(
            F.expr(f"min({date_expr}) AS first_seen"),
            F.count_distinct(id_column).alias(alias),
        )

    references = union_all(
        [
            count_references("contents", "DATE(created_at)", "content_id", "contents"),
            count_references(
                "accounts_subscription", "start_date", "subscription_id", "plans"
            ),
            ACCOUNT_COMPLETENESS_RULES.accepted(extracts.pooled("accounts")).selectExpr(
                "account_id", "true AS is_known"
            ),
        ]
    )
    accounts = references.groupBy("account_id").agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr("coalesce(sum(contents), 0) AS contents"),
        F.expr("coalesce(sum(plans), 0) AS plans"),
        F.expr("count(is_known) AS account_rows"),
    )
    unknown_accounts = accounts.filter("account_id IS NOT NULL AND account_rows = 0")
    surrogate_key = hash_key(F.lit("inferred account "), "account_id")
    return unknown_accounts.select(
        "account_id",
        surrogate_key.alias("account_key"),
        "first_seen",
        "contents",
        "plans",
    )


@job
def fact_content_late_backfill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill the content fact table with creation events that arrived after their date was loaded, and return them.

    An event that predates the first version of its content item or account is assigned that version.
    """
    extracts = Extracts.at(spark, source)
    with Warehouse(spark, target).release() as release:
        star = DerivedStar(extracts, release.base).pin(DIM_CONTENTS, DIM_ACCOUNTS)
        late_events = _write_findings(
            release,
            LATE_CREATIONS,
            late_creations(extracts, star),
            FACT_CONTENT_CREATION,
            star,
        )
        missing_facts = anti_join(
            late_events.select(*_CREATION_KEY_COLUMNS).distinct(),
            release.read(FACT_CONTENT_CREATION),
            _CREATION_KEY_COLUMNS,
        )
        release.append(FACT_CONTENT_CREATION, missing_facts)
    return late_events


@job
def fact_default_key_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rekey content facts from the default member to the first version they predate, and return the key changes."""
    extracts = Extracts.at(spark, source)
    with Warehouse(spark, target).release() as release:
        star = DerivedStar(extracts, release.base).pin(DIM_CONTENTS, DIM_ACCOUNTS)
        findings = default_keyed_creations(extracts, star)
        creations = _write_findings(
            release, DEFAULT_KEYED_CREATIONS, findings, FACT_CONTENT_CREATION, star
        )
        old_keys, new_keys = (
            creations.select(
                f"{prefix}_content_key", f"{prefix}_account_key", "date_key"
            ).toDF(*_CREATION_KEY_COLUMNS)
            for prefix in ("old", "new")
        )
        # Several content items can share a default-keyed fact row, so it is reinserted if any still maps to it.
        unaffected_facts = anti_join(
            release.read(FACT_CONTENT_CREATION),
            old_keys.union(new_keys),
            _CREATION_KEY_COLUMNS,
        )
        release.replace(
            FACT_CONTENT_CREATION,
            unaffected_facts.union(new_keys.distinct()),
            keep_notes=True,
        )
    return creations.filter(
        "old_content_key <> new_content_key OR old_account_key <> new_account_key"
    )


@job
def fact_subscription_rekey(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the plan delta and rekey the stored facts in one release, returning each plan's keys and fact row count."""
    extracts = Extracts.at(spark, source)
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        if not release.has(DIM_SUBSCRIPTIONS):
            write_initial_plans(release, extracts)
        if not release.has(FACT_SUBSCRIPTION_FIRST_SEEN):
            historical_facts = SUBSCRIPTION_FIRST_SEEN.historical(
                extracts, DerivedStar(extracts, release)
            )
            release.replace(FACT_SUBSCRIPTION_FIRST_SEEN, historical_facts)
    with warehouse.release() as release:
        key_map = merge_plans_and_rekey(release, extracts["subscriptions_daily"])
    counts = (
        release.read(FACT_SUBSCRIPTION_FIRST_SEEN)
        .groupBy(F.col("subscription_key").alias("new_key"))
        .count()
    )
    return key_map.join(counts, "new_key", "left").selectExpr(
        *key_map.columns, "coalesce(count, 0) AS fact_rows"
    )


@job
def inferred_account_members(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add inferred members to the dimension for accounts that are referenced before they arrive, and return them.

    An inferred member has its own key and ID, and the default member's other values until a merge adds a version.
    """
    extracts = Extracts.at(spark, source)
    with Warehouse(spark, target).release() as release:
        star = DerivedStar(extracts)
        inferred = _write_findings(
            release,
            INFERRED_ACCOUNTS,
            find_unknown_accounts(extracts),
            DIM_ACCOUNTS,
            star,
        )
        missing_accounts = anti_join(
            inferred, release.read(DIM_ACCOUNTS), ["account_id"]
        )
        release.append(DIM_ACCOUNTS, DIM_ACCOUNTS.filled_from_default(missing_accounts))
    return inferred
