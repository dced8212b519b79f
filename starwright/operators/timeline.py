"""Daily time series operators: validity periods, as-of joins and rolling distinct counts.

All inputs must be aggregated to one row per key and day. Each window partition is then bounded by the number
of days, regardless of how many source rows a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import END_OF_TIME


def collapse_to_periods(
    df: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep each key's first row and every row where a tracked column differs from the previous row.

    `is_first` marks the key's first period. `last_day` is the day before the next period starts, or 9999-12-31,
    and `repeats` counts the consecutive duplicates dropped from the period.
    """
    over_clause = f"OVER (PARTITION BY {key} ORDER BY {date_col})"
    unchanged_sql = " AND ".join(
        f"{name} <=> lag({name}) {over_clause}" for name in tracked_cols
    )
    numbered_df = df.selectExpr(
        "*",
        f"row_number() {over_clause} AS _place",
        f"count(*) OVER (PARTITION BY {key}) AS _states",
        f"{unchanged_sql} AS _unchanged",
    )
    return numbered_df.filter("_place = 1 OR NOT _unchanged").selectExpr(
        *df.columns,
        "_place = 1 AS is_first",
        f"coalesce(date_sub(lead({date_col}) {over_clause}, 1), DATE '{END_OF_TIME}') AS last_day",
        f"coalesce(lead(_place) {over_clause}, _states + 1) - _place - 1 AS repeats",
    )


def with_value_as_of(
    df: DataFrame,
    date_col: str,
    changes_df: DataFrame,
    change_date_col: str,
    key: str,
    value_col: str,
) -> DataFrame:
    """As-of join: add the key's latest value on or before each row's date, or null before its first change.

    Rows and changes are unioned and forward-filled per key, so no row matches more than one change.
    """
    left_df = df.selectExpr("*", f"{date_col} AS _day", "true AS _asked")
    right_df = changes_df.selectExpr(
        key, value_col, f"{change_date_col} AS _day", "false AS _asked"
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy("_day", "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline_df = left_df.unionByName(right_df, allowMissingColumns=True)
    filled_df = timeline_df.withColumn(
        value_col, F.last(value_col, ignorenulls=True).over(fill_window)
    )
    return filled_df.filter("_asked").drop("_day", "_asked")


def compute_rolling_distinct(
    activity_df: DataFrame, key: str, amount_col: str, window_days: int
) -> DataFrame:
    """Return the total amount and rolling distinct count (`active_keys`) for every `day` in the input's date range.

    Each row keeps its key active for `window_days` days or until the key's next row. The exact rolling count
    is then a running sum of +1/-1 events at the interval boundaries, which avoids exploding each row across the
    window. Null keys are excluded from the count, but their amounts are included.
    """
    intervals_df = activity_df.selectExpr(
        "day",
        amount_col,
        f"IF({key} IS NULL, 0, 1) AS weight",
        f"least(date_add(day, {window_days}), lead(day) OVER (PARTITION BY {key} ORDER BY day)) AS ends_on",
    )
    changes_df = (
        intervals_df.selectExpr(
            f"stack(2, day, {amount_col}, weight, ends_on, NULL, -weight) AS (day, amount, change)"
        )
        .groupBy("day")
        .agg(F.sum("amount").alias("amount"), F.sum("change").alias("change"))
    )
    # There is only one row per day from here on, so unpartitioned windows are safe.
    last_active_day = "max(IF(amount IS NULL, NULL, day)) OVER ()"
    running_counts_df = changes_df.selectExpr(
        "day AS since",
        "amount",
        "sum(change) OVER (ORDER BY day) AS active_keys",
        f"least(date_sub(lead(day) OVER (ORDER BY day), 1), {last_active_day}) AS until",
    )
    daily_df = running_counts_df.filter("since <= until").withColumn(
        "day", F.explode(F.sequence("since", "until"))
    )
    return daily_df.selectExpr(
        "day", f"IF(day = since, coalesce(amount, 0), 0) AS {amount_col}", "active_keys"
    )
