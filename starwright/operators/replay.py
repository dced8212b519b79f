"""Ordered replay of multiple delta extracts onto a versioned dimension, using a single join.

Merging extracts one at a time would scan and shuffle the dimension once per extract. Members are
independent, so each member's deltas are instead collected into a sorted array and folded over its versions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.rows import semi_join
from starwright.operators.scd import (
    VersionedDimension,
    RejectionRule,
    ColumnGetter,
    adds_version,
)

# Builds a classified change from a delta and the version current at that point (all null for a new member).
Proposal = Callable[[ColumnGetter, ColumnGetter], Mapping[str, Column]]

_REJECTIONS_TYPE = "ARRAY<STRUCT<extract_date: DATE, reason: STRING>>"


def _named_struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _evaluate_once(
    struct_col: Column, func: Callable[[ColumnGetter], Column]
) -> Column:
    """Evaluate a struct once and apply `func` to its fields; Spark has no subexpression elimination in lambdas."""
    return F.transform(F.array(struct_col), lambda evaluated: func(evaluated.getField))[
        0
    ]


@dataclass(frozen=True)
class DeltaReplay:
    """Applies deltas to a dimension in order, using the given classification and rejection rules."""

    history: VersionedDimension
    propose: Proposal
    object_to: RejectionRule

    def apply(self, versions: DataFrame, deltas: DataFrame) -> DataFrame:
        """Apply deltas in `extract_date` order and return one row per member in `deltas`.

        In the result, `versions` holds the member's updated versions and `refused` holds the `extract_date` and
        `reason` of each rejected change. Deltas must be unique per member and extract. Each adds at most one
        version, so the size of a member's row is bounded by the number of extracts.
        """
        key = self.history.natural_key
        delta_struct = F.struct(
            "extract_date", *(name for name in deltas.columns if name != "extract_date")
        )
        deltas_by_key = deltas.groupBy(key).agg(
            F.sort_array(F.collect_list(delta_struct)).alias("deltas")
        )
        affected = semi_join(versions, deltas, [key])
        versions_by_key = affected.groupBy(key).agg(
            F.collect_list(F.struct(*self.history.columns)).alias("stored")
        )
        initial_state = _named_struct(
            {
                "versions": F.coalesce("stored", F.array()),
                "refused": F.array().cast(_REJECTIONS_TYPE),
            }
        )
        final_state = F.aggregate("deltas", initial_state, self._after_delta)
        return deltas_by_key.join(versions_by_key, key, "left").select(
            key, F.inline(F.array(final_state))
        )

    def _after_delta(self, state: Column, delta: Column) -> Column:
        def apply_delta(current: ColumnGetter) -> Column:
            change = _named_struct(
                {
                    **self.propose(delta.getField, current),
                    "extract_date": delta["extract_date"],
                }
            )
            return _evaluate_once(
                change, lambda proposed: self._after_change(state, proposed, current)
            )

        flag = self.history.flag
        return _evaluate_once(
            F.get(
                F.filter(state["versions"], lambda v: v[flag.name] == flag.current), 0
            ),
            apply_delta,
        )

    def _after_change(
        self, state: Column, change: ColumnGetter, current: ColumnGetter
    ) -> Column:
        def update_version(version: Column) -> Column:
            return _named_struct(self.history.revised_version(version.getField, change))

        inserts = F.when(
            adds_version(change),
            F.array(_named_struct(self.history.added_version(change))),
        ).otherwise(F.array())
        applied_state = state.withField(
            "versions",
            F.concat(F.transform(state["versions"], update_version), inserts),
        )
        reason = self.object_to(change, current)
        rejection = _named_struct(
            {"extract_date": change("extract_date"), "reason": reason}
        )
        rejected_state = state.withField(
            "refused", F.array_append(state["refused"], rejection)
        )
        return F.when(reason.isNull(), applied_state).otherwise(rejected_state)
