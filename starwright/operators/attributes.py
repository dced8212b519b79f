"""Helpers for attributes stored as entity-attribute-value (EAV) rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Attribute:
    """An EAV attribute, defined by its exact name and the column that stores its value."""

    name: str
    value_column: str

    @property
    def is_named(self) -> Column:
        """Whether the row's `attribute_name` matches this attribute; never null."""
        return F.col("attribute_name").eqNullSafe(self.name)

    @property
    def value(self) -> Column:
        """The row's value if it matches this attribute, otherwise null."""
        return F.when(self.is_named, F.col(self.value_column))


def pivot_attributes(
    df: DataFrame, key: str, attributes: Mapping[str, Attribute]
) -> DataFrame:
    """Pivot the maximum value of each attribute into a column, with one row per key that has any of them.

    Unlike one join per attribute, this shuffles once and can't fan out on duplicate values.
    """
    filtered_df = df.filter(
        F.col("attribute_name").isin(
            [attribute.name for attribute in attributes.values()]
        )
    )
    return filtered_df.groupBy(key).agg(
        *(F.max(attribute.value).alias(name) for name, attribute in attributes.items())
    )
