"""Declared tables: typed and commented columns, keys, references and default members."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


def required(name: str, data_type: DataType, comment: str) -> StructField:
    """Declare a column that validation expects to be filled."""
    return StructField(name, data_type, nullable=False, metadata={"comment": comment})


def optional(name: str, data_type: DataType, comment: str) -> StructField:
    """Declare a column that may be null."""
    return StructField(name, data_type, nullable=True, metadata={"comment": comment})


@dataclass(frozen=True, eq=False)
class Table:
    """The declaration of a stored table.

    `references` lists the tables whose single key column occurs in this one under the same name.
    `default_member` holds the non-null values of the row that stands in for a missing match.
    `clustered_by` names the id whose rows are kept and replaced together. A large table is bucketed by it,
    and should be written from a shuffle on it. `sorted_by` instead orders the rows in each file, so that
    readers who filter on that column can skip most of it.
    """

    name: str
    fields: tuple[StructField, ...]
    key: tuple[str, ...]
    references: tuple["Table", ...] = ()
    default_member: Mapping[str, Any] = field(default_factory=dict)
    clustered_by: str | None = None
    sorted_by: str | None = None

    @property
    def merge_key(self) -> list[str]:
        """The columns by which an upsert replaces stored rows."""
        return [self.clustered_by] if self.clustered_by else list(self.key)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [column.name for column in self.fields if not column.nullable]

    @property
    def schema(self) -> StructType:
        """The schema as stored. Parquet reads every column as nullable, so nulls are left to validation."""
        return StructType(list(self.fields)).toNullable()

    def fields_named(self, *names: str) -> tuple[StructField, ...]:
        """Return some of the declared columns, for use in another table."""
        return tuple(self.fields[self.columns.index(name)] for name in names)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns, in their order and with their types and comments."""
        return rows.to(self.schema)

    def filled_from_default(self, rows: DataFrame) -> DataFrame:
        """Conform rows after giving them the default member's values in the columns they lack."""
        lacking = [name for name in self.columns if name not in rows.columns]
        return self.conform(
            rows.withColumns(
                {name: F.lit(self.default_member.get(name)) for name in lacking}
            )
        )

    def with_default_member(self, rows: DataFrame) -> DataFrame:
        """Return the rows, conformed, together with the default member."""
        return self.conform(rows).union(
            self.filled_from_default(rows.sparkSession.range(0, 1, numPartitions=1))
        )


class Star(Protocol):
    """Anything that gives the rows of declared tables, be they published, staged or derived on the fly."""

    def read(self, table: Table) -> DataFrame: ...
