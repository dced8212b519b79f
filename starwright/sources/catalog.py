"""Register Parquet data in the Spark SQL catalog under schema-qualified names.

Each name is a view, so replacing it is atomic for readers and modifies no files.
"""

from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql.types import StructField

from starwright.sources.folders import Folder
from starwright.sources.tables import Table
from starwright.sources.warehouse import Snapshot, Warehouse

_SCHEMA_MARKER_PREFIX = "schema-"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def qualify_table_name(schema: str, name: str) -> str:
    """Return the quoted, schema-qualified table name."""
    return f"{_quote_identifier(schema)}.{_quote_identifier(name)}"


def default_schema(warehouse: Warehouse, role: str) -> str:
    """Return a role's default schema name. Scratch warehouses get a suffix to avoid replacing shared views."""
    return (
        f"starwright_{role}_{warehouse.root.uri[-32:]}"
        if warehouse.is_scratch
        else f"starwright_{role}"
    )


def _create_view(
    warehouse: Warehouse, schema: str, name: str, query: str, columns: str = ""
) -> None:
    schema_location = warehouse.root / f"schemas/{schema}"
    warehouse.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION :home",
        {"home": schema_location},
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {qualify_table_name(schema, name)} {columns} AS {query}"
    )


def register(warehouse: Warehouse, schema: str, name: str, location: str) -> None:
    """Register `schema.name` as a view over Parquet data, creating the schema if it doesn't exist."""
    _create_view(
        warehouse,
        schema,
        name,
        f"SELECT * FROM parquet.{_quote_identifier(Folder(warehouse.spark, location).uri)}",
    )


def _build_published_query(snapshot: Snapshot, table: Table) -> str:
    """Build the merge-on-read query that applies the latest patch for each key to a table's base folders."""
    stored = snapshot.stored(table)
    columns = ", ".join(table.columns)
    null_columns = ", ".join(
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
        for column in table.fields
    )

    def build_union_query(folders: list[str]) -> str:
        sources = (
            f"parquet.{_quote_identifier(snapshot.root / folder)}" for folder in folders
        )
        layers = [
            f"SELECT {columns}, {index} AS _layer FROM {source}"
            for index, source in enumerate(sources)
        ]
        return (
            "("
            + (" UNION ALL ".join(layers) or f"SELECT {null_columns} WHERE false")
            + ")"
        )

    base = f"SELECT {columns} FROM {build_union_query(stored.folders)} AS base"
    if not stored.patches:
        return base
    patches = build_union_query(stored.patches)
    join_condition = " AND ".join(
        f"base.{name} <=> patch.{name}" for name in stored.merge_key
    )
    last_layer = (
        f"max(_layer) OVER (PARTITION BY {', '.join(stored.merge_key)}) AS _last"
    )
    latest_patches = f"SELECT {columns} FROM (SELECT *, {last_layer} FROM {patches}) WHERE _layer = _last"
    return f"{base} LEFT ANTI JOIN {patches} AS patch ON {join_condition} UNION ALL {latest_patches}"


def _column_with_comment_sql(column: StructField) -> str:
    comment = column.metadata["comment"].replace("\\", "\\\\").replace("'", "\\'")
    return f"{column.name} COMMENT '{comment}'"


def register_table_view(warehouse: Warehouse, schema: str, table: Table) -> None:
    """Register a view over the currently published version of a table, including its column comments."""
    columns = f"({', '.join(map(_column_with_comment_sql, table.fields))})"
    _create_view(
        warehouse,
        schema,
        table.name,
        _build_published_query(warehouse.snapshot(), table),
        columns,
    )


def register_table_views(
    warehouse: Warehouse, tables: Iterable[Table], schema: str | None = None
) -> None:
    """Register views in `schema` and every previously registered schema, skipping unpublished tables."""
    markers = Folder(warehouse.spark, warehouse.root / "_exposed")
    if schema and not markers.has(
        marker := _SCHEMA_MARKER_PREFIX + quote(schema, safe="")
    ):
        markers.write_new_text(marker, "")
    schemas = [
        unquote(marker.removeprefix(_SCHEMA_MARKER_PREFIX))
        for marker in markers.names()
    ]
    for table in filter(warehouse.snapshot().has, tables):
        for schema_name in schemas:
            register_table_view(warehouse, schema_name, table)
