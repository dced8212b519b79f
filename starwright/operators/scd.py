"""Slowly changing dimensions (SCD): Type 1 (overwrite), Type 2 (versioned) and a per-attribute hybrid of both.

A merge has two phases. The classify phase joins a delta to the current versions, whose columns get the
prefix `old_`, and adds `change_flag` (I: insert, U: update, S: same) and `scd_type` (1 or 2).
The apply phase turns that change set into dimension rows. It expects the change set to hold the values of
the candidate version under the dimension's own column names, including its surrogate key and `valid_from`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import BEGINNING_OF_TIME, END_OF_TIME
from starwright.operators.skew import join_lookup

# Resolves a name to a Column, either a top-level column or a struct field.
ColumnGetter = Callable[[str], Column]
# Returns whether an attribute's new value differs from its old one.
Comparison = Callable[[Column, Column], Column]
# Returns the rejection reason for a classified change, given the current version, or null if it is valid.
RejectionRule = Callable[[ColumnGetter, ColumnGetter], Column]


def old(name: str) -> Column:
    """Return the `old_`-prefixed column of the existing version joined to a change."""
    return F.col(f"old_{name}")


def differs_if_both_known(new_value: Column, old_value: Column) -> Column:
    """Check for inequality. A null on either side yields null, which doesn't count as a change."""
    return new_value != old_value


def differs_with_nulls(new_value: Column, old_value: Column) -> Column:
    """Check for inequality using a null-safe comparison."""
    return ~new_value.eqNullSafe(old_value)


def coalesce_unknown(value: Column | str) -> Column:
    """Replace nulls in a string column with the placeholder 'UNKNOWN'."""
    return F.coalesce(value, F.lit("UNKNOWN"))


def differs_as_known_text(new_value: Column, old_value: Column) -> Column:
    """Check strings for inequality, treating null as the placeholder 'UNKNOWN'."""
    return coalesce_unknown(new_value) != coalesce_unknown(old_value)


def overwrites(change: ColumnGetter = F.col) -> Column:
    """Return whether a classified change is a Type 1 update, which overwrites existing versions in place."""
    return (change("change_flag") == "U") & (change("scd_type") == "1")


def closes_version(change: ColumnGetter = F.col) -> Column:
    """Return whether a classified change is a Type 2 update, which closes the current version."""
    return (change("change_flag") == "U") & (change("scd_type") == "2")


def adds_version(change: ColumnGetter = F.col) -> Column:
    """Return whether a classified change inserts a new version."""
    return (change("change_flag") == "I") | closes_version(change)


def apply_scd_type1(
    target_df: DataFrame, delta_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Upsert a delta into a Type 1 dimension. The delta must have the same columns and one row per key.

    A delta row replaces the entire existing row if any of `compare_cols` differs, and is inserted if its key is new.
    """
    row = F.struct(*target_df.columns)
    joined_df = target_df.select(key, row.alias("stored")).join(
        delta_df.select(key, row.alias("sent")), key, "full"
    )
    unchanged_sql = " AND ".join(
        f"stored.{name} <=> sent.{name}" for name in (key, *compare_cols)
    )
    return joined_df.selectExpr(
        f"IF(sent IS NULL OR ({unchanged_sql}), stored, sent) AS member"
    ).select("member.*")


@dataclass(frozen=True)
class CurrentFlag:
    """The current-version flag column and its values for current and closed versions."""

    name: str = "is_current"
    current: bool | str = True
    closed: bool | str = False


@dataclass(frozen=True)
class VersionedDimension:
    """SCD configuration and merge logic for a versioned dimension.

    A change to a `versioned` (Type 2) attribute closes the current version and inserts a new one. A change only to
    `overwritten` (Type 1) attributes updates them, along with the `stamped` columns, in all versions of the member.

    A member gains at most one version per merge. Set `unbounded_versions` for a dimension written by other
    loaders, where a single member may be a hot key.
    """

    columns: Sequence[str]
    natural_key: str
    surrogate_key: str
    versioned: Sequence[str]
    overwritten: Sequence[str] = ()
    stamped: Sequence[str] = ()
    flag: CurrentFlag = CurrentFlag()
    unbounded_versions: bool = False

    @property
    def compared(self) -> list[str]:
        return [*self.overwritten, *self.versioned]

    @property
    def is_current(self) -> Column:
        return F.col(self.flag.name) == self.flag.current

    def first_versions(self, members_df: DataFrame) -> DataFrame:
        """Build each member's initial version, current and valid for all time so that early facts still match."""
        validity_cols = {"valid_from": F.lit(BEGINNING_OF_TIME), **self._open_end()}
        return members_df.withColumns(validity_cols).select(*self.columns)

    def pair(self, delta_df: DataFrame, current_df: DataFrame) -> DataFrame:
        """Left join a delta to the current versions, added as `old_` columns that are null if there is no match."""
        return join_lookup(
            delta_df, self._as_old(current_df), [self.natural_key], skewed=False
        )

    def pair_all(self, delta_df: DataFrame, current_df: DataFrame) -> DataFrame:
        """Like `pair`, but use a full outer join to also keep versions with no matching delta row."""
        return delta_df.join(self._as_old(current_df), self.natural_key, "full")

    def classification(
        self,
        new: ColumnGetter = F.col,
        stored: ColumnGetter = old,
        comparisons: Mapping[str, Comparison] | None = None,
    ) -> dict[str, Column]:
        """Return `change_flag` and `scd_type`. By default, a null on either side doesn't count as a change."""
        is_changed = {
            name: (comparisons or {}).get(name, differs_if_both_known)(
                new(name), stored(name)
            )
            for name in self.compared
        }
        is_new = stored(self.surrogate_key).isNull()
        return {
            "change_flag": F.when(is_new, "I")
            .when(reduce(or_, is_changed.values()), "U")
            .otherwise("S"),
            "scd_type": F.when(
                reduce(or_, (is_changed[name] for name in self.versioned)), "2"
            ).otherwise("1"),
        }

    def revised_version(
        self, version: ColumnGetter, change: ColumnGetter
    ) -> dict[str, Column]:
        """Return the columns of an existing version after applying a change to its member."""
        values = {name: version(name) for name in self.columns}
        should_overwrite = overwrites(change)
        for name in (*self.overwritten, *self.stamped):
            values[name] = F.when(should_overwrite, change(name)).otherwise(
                values[name]
            )
        should_close = closes_version(change) & (
            values[self.flag.name] == self.flag.current
        )
        values["valid_to"] = F.when(
            should_close, F.date_sub(change("valid_from"), 1)
        ).otherwise(values["valid_to"])
        values[self.flag.name] = F.when(should_close, self.flag.closed).otherwise(
            values[self.flag.name]
        )
        return values

    def added_version(self, change: ColumnGetter) -> dict[str, Column]:
        """Return the columns of the new current version inserted by a change."""
        open_end_cols = self._open_end()
        return {
            name: open_end_cols[name] if name in open_end_cols else change(name)
            for name in self.columns
        }

    def revised(
        self, dim_df: DataFrame, changes_df: DataFrame, keep_others: bool = False
    ) -> DataFrame:
        """Return all existing versions of the members that a change set updates, with the updates applied."""
        fields = (
            "change_flag",
            "scd_type",
            "valid_from",
            *self.overwritten,
            *self.stamped,
        )
        updates_df = changes_df.filter("change_flag <> 'S'").select(
            self.natural_key, F.struct(*fields).alias("change")
        )
        how = "left" if keep_others else "inner"
        versions_df = join_lookup(
            dim_df, updates_df, [self.natural_key], how, skewed=self.unbounded_versions
        )
        return versions_df.withColumns(
            self.revised_version(F.col, F.col("change").getField)
        ).select(*self.columns)

    def added(self, changes_df: DataFrame) -> DataFrame:
        """Return the new versions inserted by a change set."""
        return (
            changes_df.filter(adds_version())
            .withColumns(self._open_end())
            .select(*self.columns)
        )

    def apply(self, dim_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return all versions of the members affected by a staged change set, to be upserted by natural key."""
        return self.revised(dim_df, changes_df).unionByName(self.added(changes_df))

    def apply_paired(self, changes_df: DataFrame) -> DataFrame:
        """Apply an already joined change set, returning both existing and new versions without another join.

        After `pair_all` with an initial load, which has one version per member, this is the full dimension.
        """
        updated = self.revised_version(
            lambda name: F.col(name) if name == self.natural_key else old(name), F.col
        )
        inserted = self.added_version(F.col)
        is_insert = F.col("_added")
        exploded_df = changes_df.withColumn(
            "_added", F.expr("explode(array(false, true))")
        )
        df = exploded_df.filter(
            F.when(is_insert, adds_version()).otherwise(
                old(self.surrogate_key).isNotNull()
            )
        )
        return df.select(
            *(
                F.when(is_insert, inserted[name]).otherwise(updated[name]).alias(name)
                for name in inserted
            )
        )

    def _as_old(self, versions_df: DataFrame) -> DataFrame:
        prefixed_cols = (
            f"{name} AS old_{name}" for name in self.columns if name != self.natural_key
        )
        return versions_df.selectExpr(self.natural_key, *prefixed_cols)

    def _open_end(self) -> dict[str, Column]:
        return {
            "valid_to": F.lit(END_OF_TIME),
            self.flag.name: F.lit(self.flag.current),
        }
