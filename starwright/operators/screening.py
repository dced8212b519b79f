"""Row-level validation that splits source rows into accepted rows and rejected rows with a reason."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Screen:
    """Validation rules: SQL predicates that a row must satisfy, keyed by rejection reason."""

    conditions: Mapping[str, str]

    @classmethod
    def requiring(cls, *columns: str) -> "Screen":
        """Create a `Screen` that rejects rows with a null in any of the given columns."""
        return cls({f"missing_{name}": f"{name} IS NOT NULL" for name in columns})

    @property
    def reason(self) -> Column:
        """The rejection reason for the first rule that a row fails, or null if it passes all of them."""
        cases = " ".join(
            f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
            for reason, rule in self.conditions.items()
        )
        return F.expr(f"CASE {cases} END")

    def accepted(self, df: DataFrame) -> DataFrame:
        return df.filter(" AND ".join(f"({rule})" for rule in self.conditions.values()))

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail validation, with a `reason` column."""
        invalid_df = df.filter(
            " OR ".join(f"({rule}) IS NOT TRUE" for rule in self.conditions.values())
        )
        return invalid_df.withColumn("reason", self.reason)
