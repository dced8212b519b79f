"""Column profiling in a single table scan."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

# Takes a column name and whether it is a string column; returns SQL aggregates keyed by output column name.
Measures = Callable[[str, bool], Mapping[str, str]]


def profile_columns(table_name: str, df: DataFrame, measures: Measures) -> DataFrame:
    """Return one row per column with `table_name`, `column_name` and its measures, even if `df` is empty."""

    def build_profile_expr(column: str, is_string: bool) -> str:
        fields = ", ".join(
            f"'{name}', {aggregate}"
            for name, aggregate in measures(column, is_string).items()
        )
        return f"named_struct('table_name', '{table_name}', 'column_name', '{column}', {fields})"

    profile_exprs = ", ".join(
        build_profile_expr(column, data_type == "string")
        for column, data_type in df.dtypes
    )
    return df.selectExpr(f"array({profile_exprs}) AS entries").selectExpr(
        "inline(entries)"
    )
