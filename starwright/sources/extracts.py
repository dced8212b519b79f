"""Read the transactional system's extracts with declared schemas.

Each entity has two tables: `<entity>_historical` is one full extract, and `<entity>_daily` holds the
subsequent deltas, each tagged with its `extract_date`. Plans, accounts and contents have one version per
ID and extract, though any row may have exact duplicates.
"""

import uuid
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import BEGINNING_OF_TIME
from starwright.operators.rows import keep_last, union_all
from starwright.operators.skew import HotKeySampler, join_lookup
from starwright.session import run_in_parallel
from starwright.sources.folders import Folder, materialize
from starwright.sources.ledgers import LOAD_DATES, LOAD_LOG
from starwright.sources.warehouse import Snapshot, Warehouse

LOAD_TYPES = ("historical", "daily")

_TIMESTAMPS = "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"

ENTITY_SCHEMAS = {
    "subscriptions": f"subscription_id BIGINT, subscription_name STRING, max_contents_per_month INT, {_TIMESTAMPS}",
    "accounts": f"account_id BIGINT, account_name STRING, email STRING, {_TIMESTAMPS}",
    "contents": (
        f"content_id BIGINT, account_id BIGINT, title STRING, description STRING, content_type STRING, {_TIMESTAMPS}"
    ),
    "content_attributes": (
        "content_id BIGINT, attribute_name STRING, string_value STRING, decimal_value DECIMAL(10,2), "
        "created_at TIMESTAMP_NTZ"
    ),
    "accounts_subscription": "account_id BIGINT, subscription_id BIGINT, start_date DATE",
}
ENTITY_ID_COLUMNS = {
    "subscriptions": "subscription_id",
    "accounts": "account_id",
    "contents": "content_id",
}
# Files with no known date are treated as the earliest daily extract.
_DEFAULT_EXTRACT_DATE = BEGINNING_OF_TIME + timedelta(1)

# Plans arrive as full daily snapshots, all stored in one table; the earliest is the historical extract.
PLAN_LISTS = "subscription_extracts"
PAIRED_ENTITIES = [entity for entity in ENTITY_SCHEMAS if entity != "subscriptions"]

# Schemas of the Parquet tables in an extracts folder.
SCHEMAS = {
    **{f"{entity}_historical": ENTITY_SCHEMAS[entity] for entity in PAIRED_ENTITIES},
    **{
        f"{entity}_daily": f"{ENTITY_SCHEMAS[entity]}, extract_date DATE"
        for entity in PAIRED_ENTITIES
    },
    PLAN_LISTS: f"{ENTITY_SCHEMAS['subscriptions']}, extract_date DATE",
    "stg_products": "product_id BIGINT, description STRING, category STRING",
    "dim_products": (
        "product_key BIGINT, product_id BIGINT, description STRING, category STRING, "
        "valid_from DATE, valid_to DATE, valid_now STRING"
    ),
    "csv_files": "file_path STRING, file_bytes BINARY",
}

# Expected columns of the delivered CSV files, by file name.
DELIVERED_COLUMNS = {
    f"{entity}_{load_type}": tuple(column.split()[0] for column in schema.split(", "))
    for entity, schema in ENTITY_SCHEMAS.items()
    for load_type in LOAD_TYPES
}


def get_entity_tables(*entities: str) -> list[str]:
    """Return the names of the entities' historical and daily tables."""
    return [f"{entity}_{load_type}" for entity in entities for load_type in LOAD_TYPES]


def get_extract_location(folder: str, name: str) -> str:
    """Return the path of an extract within an extracts folder."""
    return f"{folder}/{name}.parquet"


def base_table(name: str) -> str:
    """Return the warehouse table name for a CSV file name, prefixed to avoid collisions with other tables."""
    return f"base_{name}"


def delivery_order() -> Column:
    """Return a sort key that orders historical and daily rows by delivery, with the historical extract first."""
    return F.expr("coalesce(unix_date(extract_date), -2147483648)")


def _is_daily(name: str) -> bool:
    return name.endswith("_daily")


def read_base_table(loaded: Snapshot, name: str) -> DataFrame:
    """Read a base table. A daily table that hasn't arrived yet is empty; a missing historical table is an error."""
    if _is_daily(name) and not loaded.has(base_table(name)):
        return _empty_base_table(loaded.spark, name)
    return loaded.read(base_table(name))


def _empty_base_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.schema(
        f"file_path STRING, {ENTITY_SCHEMAS[name.rpartition('_')[0]]}"
    ).parquet()


def get_file_extract_dates(loaded: Snapshot) -> DataFrame:
    """Return each loaded file's `extract_date`: the first date in its path, else its load date, else the default."""
    files_df = loaded.read(LOAD_LOG).select("file_path")
    dates = [
        F.expr(
            "try_cast(regexp_substr(file_path, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)"
        )
    ]
    if loaded.has(LOAD_DATES):
        files_df = files_df.join(loaded.read(LOAD_DATES), "file_path", "left")
        dates = [*dates, "load_date"]
    return files_df.select(
        "file_path",
        F.coalesce(*dates, F.lit(_DEFAULT_EXTRACT_DATE)).alias("extract_date"),
    )


def _as_extract(name: str, base_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Convert a base table to an extract, limiting daily rows to `files_df` (see `get_file_extract_dates`).

    Entities with an ID are deduplicated per ID and extract, preferring rows without nulls, then the latest.
    """
    entity = name.rpartition("_")[0]
    columns = DELIVERED_COLUMNS[name]
    date_keys = ["extract_date"] * _is_daily(name)
    df = base_df.select("file_path", *columns)
    df = (join_lookup(df, files_df, ["file_path"], "inner") if date_keys else df).drop(
        "file_path"
    )
    if entity not in ENTITY_ID_COLUMNS:
        return df
    is_complete = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
    return keep_last(
        df,
        [ENTITY_ID_COLUMNS[entity], *date_keys],
        F.struct(is_complete, "updated_at", F.struct(*columns)),
    )


class Extracts:
    """Source tables by name, each opened lazily on first access.

    Tables are read from Parquet files in `folder`, read from the warehouse snapshot `loaded`, or derived.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        folder: Folder | None = None,
        loaded: Snapshot | None = None,
    ):
        self.spark = spark
        self.loaded = loaded
        self._open_table = cache(open_table)
        self._folder = folder
        self._probes: dict[tuple, HotKeySampler] = {}

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Extracts":
        """Return the extracts in a folder: files named `<table>.parquet`, or the base tables of a warehouse."""
        snapshot = Warehouse(spark, folder).snapshot()
        if any(snapshot.has(base_table(name)) for name in DELIVERED_COLUMNS):
            return cls._published_in(snapshot)

        def open_table(name: str) -> DataFrame:
            if name not in get_entity_tables("subscriptions"):
                return spark.read.schema(SCHEMAS[name]).parquet(
                    get_extract_location(folder, name)
                )
            plans_df = open_table(PLAN_LISTS)
            is_first = (
                F.col("extract_date")
                == plans_df.selectExpr("min(extract_date)").scalar()
            )
            return (
                plans_df.filter(~is_first)
                if _is_daily(name)
                else plans_df.filter(is_first).drop("extract_date")
            )

        return cls(spark, open_table, folder=snapshot.root)

    @classmethod
    def of_delivery(cls, loaded: Snapshot, files_df: DataFrame) -> "Extracts":
        """Return the daily extracts for `files_df` (see `get_file_extract_dates`), with empty historical tables."""

        def open_table(name: str) -> DataFrame:
            if not _is_daily(name):
                return _as_extract(
                    name, _empty_base_table(loaded.spark, name), files_df
                )
            # Materialize so the planner knows the delivery is small, regardless of the size of the base tables.
            return materialize(
                _as_extract(name, read_base_table(loaded, name), files_df), name
            )

        delivery = cls(loaded.spark, open_table)
        run_in_parallel(
            loaded.spark,
            *(partial(delivery.__getitem__, name) for name in DELIVERED_COLUMNS),
        )
        return delivery

    @classmethod
    def _published_in(cls, snapshot: Snapshot) -> "Extracts":
        def open_table(name: str) -> DataFrame:
            if name != PLAN_LISTS:
                return _as_extract(
                    name,
                    read_base_table(snapshot, name),
                    get_file_extract_dates(snapshot),
                )
            historical_df, daily_df = map(
                open_table, get_entity_tables("subscriptions")
            )
            return historical_df.withColumn(
                "extract_date", F.lit(BEGINNING_OF_TIME)
            ).unionByName(daily_df)

        return cls(snapshot.spark, open_table, loaded=snapshot)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @cached_property
    def version(self) -> str:
        """A fingerprint that two sets of extracts share only if they are known to hold the same data."""
        if self.loaded:
            fingerprint = str(
                [self.loaded.files(base_table(name)) for name in DELIVERED_COLUMNS]
            )
        else:
            fingerprint = self._folder.stamp() if self._folder else uuid.uuid4().hex
        return uuid.uuid5(uuid.NAMESPACE_URL, fingerprint).hex

    def location(self, name: str) -> str:
        """Return a table's Parquet path for use as a streaming source. Derived tables are written out first."""
        if self._folder:
            return get_extract_location(self._folder.uri, name)
        location = Folder.scratch(self.spark, name) / "rows"
        self[name].write.parquet(location)
        return location

    def probe(self, entity: str, *keys: tuple[str, ...]) -> HotKeySampler:
        """Return the hot key sampler for an entity's historical and daily tables, shared by all their readers."""
        return self._probes.setdefault(
            (entity, keys), HotKeySampler(self.pooled(entity), *keys)
        )

    def pooled(self, entity: str) -> DataFrame:
        """Return the union of an entity's historical and daily rows; historical rows have a null `extract_date`."""
        return union_all(self[name] for name in get_entity_tables(entity))

    def altered(self, transform: Callable[[str, DataFrame], DataFrame]) -> "Extracts":
        """Return a view of the extracts with `transform(name, df)` applied to each table."""
        return Extracts(self.spark, lambda name: transform(name, self[name]))

    def historical_only(self) -> "Extracts":
        """Return a view in which the daily tables are empty."""
        return self._with_daily_rows("false")

    def delivered(
        self, after: date | None = None, through: date | None = None
    ) -> "Extracts":
        """Return a view with the daily tables filtered to `after < extract_date <= through`."""
        bounds = [
            f"extract_date {op} DATE '{day}'"
            for op, day in ((">", after), ("<=", through))
            if day
        ]
        return self._with_daily_rows(" AND ".join(bounds) or "true")

    def extract_dates(self, daily_tables: Iterable[str]) -> list[date]:
        """Return the distinct extract dates across the given tables, oldest first."""
        dates_df = union_all(
            self[name].select("extract_date") for name in daily_tables
        ).distinct()
        return sorted(row.extract_date for row in dates_df.collect())

    def _with_daily_rows(self, condition: str) -> "Extracts":
        return self.altered(
            lambda name, df: df.filter(condition) if _is_daily(name) else df
        )
