"""The content platform's star schema (four dimensions and three fact tables), plus the product dimension."""

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from starwright.functions.dates import BEGINNING_OF_TIME, END_OF_TIME
from starwright.functions.keys import DEFAULT_KEY
from starwright.operators.attributes import Attribute
from starwright.operators.scd import CurrentFlag, VersionedDimension
from starwright.sources.tables import Table, optional, required

# Date range of the calendar dimension; fact dates must fall within it.
CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Placeholder values shown in reports for default members.
NOT_APPLICABLE = "No Aplica"
NO_EMAIL = "na@example.com"

# Attributes stored in the content dimension. Names must match the source spelling exactly.
CATEGORY = Attribute("Categoría", "string_value")
DURATION = Attribute("Duración", "decimal_value")

VALIDITY_COLUMNS = (
    required("valid_from", DateType(), "First day on which the version holds"),
    optional(
        "valid_to",
        DateType(),
        "Last day on which the version holds; 9999-12-31 while it is current",
    ),
    required(
        "is_current", BooleanType(), "Whether this is the member's newest version"
    ),
)
_ALWAYS_VALID = {
    "valid_from": BEGINNING_OF_TIME,
    "valid_to": END_OF_TIME,
    "is_current": True,
}

DIM_SUBSCRIPTIONS = Table(
    "dim_subscriptions",
    (
        required(
            "subscription_key",
            StringType(),
            "Hash of all other columns; changes when the plan is overwritten",
        ),
        required("subscription_id", LongType(), "The plan's id in the source system"),
        required("subscription_name", StringType(), "Name of the plan (type 1)"),
        required(
            "max_contents_per_month",
            IntegerType(),
            "Contents an account may create per month (type 1)",
        ),
        required(
            "created_at",
            TimestampNTZType(),
            "When the plan was created in the source system",
        ),
        required(
            "updated_at",
            TimestampNTZType(),
            "When the source system last changed the plan",
        ),
    ),
    key=("subscription_key",),
    default_member={
        "subscription_key": DEFAULT_KEY,
        "subscription_id": -1,
        "subscription_name": NOT_APPLICABLE,
        "max_contents_per_month": 0,
        "created_at": BEGINNING_OF_TIME,
        "updated_at": BEGINNING_OF_TIME,
    },
)

DIM_ACCOUNTS = Table(
    "dim_accounts",
    (
        required(
            "account_key",
            StringType(),
            "Hash that identifies this version of the account",
        ),
        optional(
            "account_id",
            LongType(),
            "The account's id in the source system; null in the default member",
        ),
        required("account_name", StringType(), "Name of the account (type 2)"),
        required("email", StringType(), "Email address of the account (type 2)"),
        optional(
            "created_at",
            TimestampNTZType(),
            "When the account was created in the source system",
        ),
        optional(
            "updated_at",
            TimestampNTZType(),
            "When the source system made the change behind this version",
        ),
        *VALIDITY_COLUMNS,
    ),
    key=("account_key",),
    clustered_by="account_id",
    default_member={
        "account_key": DEFAULT_KEY,
        "account_name": NOT_APPLICABLE,
        "email": NO_EMAIL,
        **_ALWAYS_VALID,
    },
)

DIM_CONTENTS = Table(
    "dim_contents",
    (
        required(
            "content_key",
            StringType(),
            "Hash that identifies this version; overwrites don't change it",
        ),
        optional(
            "content_id",
            LongType(),
            "The content's id in the source system; null in the default member",
        ),
        required("title", StringType(), "Title of the content (type 1)"),
        optional("description", StringType(), "Description of the content (type 1)"),
        required(
            "content_type",
            StringType(),
            "Kind of content, such as video or audio (type 2)",
        ),
        optional(
            "category", StringType(), "Subject, from the content's attributes (type 2)"
        ),
        optional(
            "duration",
            IntegerType(),
            "Length in whole minutes, from the content's attributes (type 2)",
        ),
        optional(
            "created_at",
            TimestampNTZType(),
            "When the content was created; null in versions from deltas",
        ),
        optional(
            "updated_at",
            TimestampNTZType(),
            "When the source system last changed this version's values",
        ),
        *VALIDITY_COLUMNS,
    ),
    key=("content_key",),
    clustered_by="content_id",
    default_member={
        "content_key": DEFAULT_KEY,
        "title": NOT_APPLICABLE,
        "content_type": DEFAULT_KEY,
        "created_at": BEGINNING_OF_TIME,
        "updated_at": BEGINNING_OF_TIME,
        **_ALWAYS_VALID,
    },
)

DIM_CALENDAR = Table(
    "dim_calendar",
    (
        required("date_key", IntegerType(), "The day as the number yyyyMMdd"),
        required("calendar_date", DateType(), "The day"),
        optional("year", IntegerType(), "Calendar year"),
        optional("month", IntegerType(), "Month of the year, 1 to 12"),
        optional("day", IntegerType(), "Day of the month"),
        optional(
            "weekday",
            StringType(),
            "Day of the week, from 0 for Sunday to 6 for Saturday",
        ),
        optional(
            "is_weekend", BooleanType(), "Whether the day is a Saturday or Sunday"
        ),
        optional("quarter", IntegerType(), "Quarter of the year, 1 to 4"),
    ),
    key=("date_key",),
)

FACT_CONTENT_CREATION = Table(
    "fact_content_creation",
    (
        required(
            "content_key",
            StringType(),
            "The version in dim_contents that held on the day of creation",
        ),
        required(
            "account_key",
            StringType(),
            "The creator's version in dim_accounts on that day",
        ),
        required("date_key", IntegerType(), "The day of creation in dim_calendar"),
    ),
    key=("content_key", "account_key", "date_key"),
    references=(DIM_CONTENTS, DIM_ACCOUNTS, DIM_CALENDAR),
    sorted_by="date_key",
)


def _subscription_fact(name: str, date_key_comment: str) -> Table:
    return Table(
        name,
        (
            required(
                "account_key",
                StringType(),
                "The version in dim_accounts that held when the plan started",
            ),
            required("subscription_key", StringType(), "The plan in dim_subscriptions"),
            required("date_key", IntegerType(), date_key_comment),
        ),
        key=("account_key", "subscription_key", "date_key"),
        references=(DIM_ACCOUNTS, DIM_SUBSCRIPTIONS, DIM_CALENDAR),
        sorted_by="date_key",
    )


FACT_SUBSCRIPTION_SNAPSHOT = _subscription_fact(
    "fact_subscription_snapshot", "The snapshot's day in dim_calendar"
)
FACT_SUBSCRIPTION_FIRST_SEEN = _subscription_fact(
    "fact_subscription_first_seen", "The start day in dim_calendar"
)

DIMENSIONS = (DIM_SUBSCRIPTIONS, DIM_ACCOUNTS, DIM_CONTENTS, DIM_CALENDAR)
FACTS = (
    FACT_CONTENT_CREATION,
    FACT_SUBSCRIPTION_SNAPSHOT,
    FACT_SUBSCRIPTION_FIRST_SEEN,
)
LOAD_ORDER = DIMENSIONS + FACTS

DIM_PRODUCTS = Table(
    "dim_products",
    (
        required(
            "product_key",
            LongType(),
            "Serial number that identifies this version of the product",
        ),
        required("product_id", LongType(), "The product's id in the source system"),
        optional("description", StringType(), "Description of the product (type 1)"),
        optional("category", StringType(), "Category of the product (type 2)"),
        *VALIDITY_COLUMNS[:2],
        required(
            "valid_now", StringType(), "1 in the current version, 0 in closed ones"
        ),
    ),
    key=("product_key",),
)

ACCOUNT_HISTORY = VersionedDimension(
    DIM_ACCOUNTS.columns,
    "account_id",
    "account_key",
    versioned=("account_name", "email"),
)

CONTENT_HISTORY = VersionedDimension(
    DIM_CONTENTS.columns,
    "content_id",
    "content_key",
    versioned=("content_type", "category", "duration"),
    overwritten=("title", "description"),
    stamped=("updated_at",),
)

HISTORIES = {DIM_ACCOUNTS: ACCOUNT_HISTORY, DIM_CONTENTS: CONTENT_HISTORY}

PRODUCT_HISTORY = VersionedDimension(
    DIM_PRODUCTS.columns,
    "product_id",
    "product_key",
    versioned=("category",),
    overwritten=("description",),
    flag=CurrentFlag("valid_now", current="1", closed="0"),
    unbounded_versions=True,
)


def rejects_of(table: Table) -> str:
    """Return the name of the table that stores source rows rejected while loading `table`."""
    return f"{table.name}_rejects"


def has_default_key(table: Table) -> str:
    """Return a SQL predicate matching default members and rows that reference one."""
    hash_keys = (name for name in table.key if name not in DIM_CALENDAR.key)
    return " OR ".join(f"{name} = '{DEFAULT_KEY}'" for name in hash_keys) or "false"


def in_calendar(date_expr: str) -> str:
    """Return a SQL predicate that checks whether `date_expr` is within the calendar dimension's range."""
    return f"{date_expr} BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'"
