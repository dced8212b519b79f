"""A directory of Parquet tables with atomic commits.

Spark writes every change to a new directory. A small numbered JSON manifest under `_releases` then lists the
directories that make up each table, and readers only follow the latest manifest. A failed load therefore
leaves nothing visible to readers and nothing for a retry to clean up, and no stored file is ever
overwritten or deleted.
"""

import dataclasses
import json
import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.operators.rows import overlay, union_all
from starwright.session import run_in_parallel
from starwright.sources.buckets import (
    choose_bucket_count,
    read_bucketed,
    write_bucketed,
)
from starwright.sources.folders import Folder
from starwright.sources.tables import Table

# Each patch adds read overhead, so a table with this many patches is compacted before the next upsert.
MAX_PATCHES = 16
# Likewise, this many appended directories are compacted into one.
MAX_APPENDS = 128
# Much of the star schema consists of hex hash keys, which Spark's default codec can't compress.
_COMPRESSION = "zstd"


class StoredTableConflict(RuntimeError):
    """Raised when a concurrent writer has already published changes to a table that this release modifies."""


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. Rows in `patches` replace earlier rows with the same `merge_key`."""

    schema: dict[str, Any]
    merge_key: list[str] = field(default_factory=list)
    buckets: int = 0
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


def _get_table_name(table: Table | str) -> str:
    return table.name if isinstance(table, Table) else table


class Snapshot:
    """A view of the tables as of one release, isolated from later releases."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        number: int,
        tables: dict[str, StoredTable],
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.tables = tables

    def has(self, table: Table | str) -> bool:
        return _get_table_name(table) in self.tables

    def notes(self, table: Table | str) -> dict[str, Any]:
        """Return a table's load progress metadata, or an empty dict if the table doesn't exist."""
        return self.stored(table).notes if self.has(table) else {}

    def files(self, table: Table | str) -> list[str]:
        """Return a table's data directories (empty if it doesn't exist). The list changes whenever its rows do."""
        return (
            self.stored(table).folders + self.stored(table).patches
            if self.has(table)
            else []
        )

    def stored(self, table: Table | str) -> StoredTable:
        if not self.has(table):
            raise LookupError(
                f"{_get_table_name(table)} is not published in {self.root.uri}"
            )
        return self.tables[_get_table_name(table)]

    def read(self, table: Table | str) -> DataFrame:
        entry = self.stored(table)
        patch_dfs = [self._open(entry, [folder]) for folder in entry.patches]
        return overlay(self._open(entry, entry.folders), patch_dfs, entry.merge_key)

    def _open(self, entry: StoredTable, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        locations = [self.root / folder for folder in folders]
        if entry.buckets:
            (key,) = entry.merge_key
            return union_all(
                read_bucketed(self.spark, location, schema, key, entry.buckets)
                for location in locations
            )
        return self.spark.read.schema(schema).parquet(*locations)


class Release(Snapshot):
    """A transaction whose staged changes are visible only to itself until it is published.

    Tables are identified by a `Table` definition, or by name if the schema comes from the DataFrame.
    Different tables may be written from different threads. `replace`, `append` and `upsert` return the
    input rows read back from storage, so downstream steps don't recompute them.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, base.number, dict(base.tables))
        self.base = base

    @property
    def changes(self) -> dict[str, StoredTable]:
        return {
            name: entry
            for name, entry in self.tables.items()
            if entry != self.base.tables.get(name)
        }

    def clear(self, table: Table) -> None:
        """Create or truncate a table, resetting its progress metadata."""
        self.tables[table.name] = StoredTable(table.schema.jsonValue(), table.merge_key)

    def declare(self, table: Table) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.has(table):
            self.clear(table)

    def replace(
        self, table: Table | str, df: DataFrame, keep_notes: bool = False
    ) -> DataFrame:
        """Overwrite a table. Its progress metadata is reset unless `keep_notes` is set, e.g. for a correction."""
        notes = self.notes(table) if keep_notes else {}
        if isinstance(table, Table):
            self.clear(table)
            self._update(
                table, buckets=choose_bucket_count(df) if table.clustered_by else 0
            )
        else:
            self.tables[table] = StoredTable(df.schema.toNullable().jsonValue())
        self._update(table, folders=[self._write(table, df)], notes=notes)
        return self.read(table)

    def replace_all(self, tables: Mapping[Table | str, DataFrame]) -> None:
        """Overwrite several tables in parallel."""
        run_in_parallel(
            self.spark,
            *(partial(self.replace, table, df) for table, df in tables.items()),
        )

    def append(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Append rows, whose keys must be new to the table. A table identified by name also accepts new columns."""
        if not self.has(table):
            return self.replace(table, df)
        if not isinstance(table, Table):
            df = union_all([self._open(self.stored(table), []), df])
            self._update(table, schema=df.schema.toNullable().jsonValue())
        entry = self.stored(table)
        folders = entry.folders
        if len(folders) > MAX_APPENDS:
            folders = [
                folders[0],
                self._write(
                    table, self._in_buckets(table, self._open(entry, folders[1:]))
                ),
            ]
        folder = self._write(table, self._in_buckets(table, df))
        self._update(table, folders=[*folders, folder])
        return self._open(self.stored(table), [folder])

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows, replacing all existing rows that match on the table's `merge_key`.

        Only the input rows are written, so the cost scales with the size of the change rather than the table.
        """
        self.declare(table)
        if len(self.stored(table).patches) >= MAX_PATCHES:
            self._update(
                table,
                folders=[self._write(table, self._in_buckets(table, self.read(table)))],
                patches=[],
            )
        folder = self._write(table, self._in_buckets(table, df))
        self._update(table, patches=[*self.stored(table).patches, folder])
        return self._open(self.stored(table), [folder])

    def replace_slices(
        self, table: Table, df: DataFrame, partition_col: str, values: Iterable[int]
    ) -> None:
        """Overwrite the partitions whose `partition_col` value is in `values` or in `df`, keeping all others."""
        self.declare(table)
        folder = self._new_folder(table)
        table.conform(df).withColumn("slice", F.col(partition_col)).write.parquet(
            self.root / folder, partitionBy="slice"
        )
        written_partitions = Folder(self.spark, self.root / folder).names()
        replaced_partitions = {f"slice={value}" for value in values}.union(
            written_partitions
        )
        retained_folders = [
            path
            for path in self.stored(table).folders
            if path.rpartition("/")[2] not in replaced_partitions
        ]
        self._update(
            table,
            folders=retained_folders
            + [f"{folder}/{name}" for name in written_partitions],
        )

    def note(self, table: Table | str, **notes: Any) -> None:
        """Record progress metadata on a table, to be published atomically with its data."""
        self._update(table, notes={**self.notes(table), **notes})

    def _new_folder(self, table: Table | str) -> str:
        """Return a unique path relative to the root. Table names are sanitized as they may come from file names."""
        return f"tables/{re.sub(r'[^A-Za-z0-9_]', '-', _get_table_name(table))[:100] or '-'}/{uuid.uuid4().hex}"

    def _in_buckets(self, table: Table | str, df: DataFrame) -> DataFrame:
        entry = self.stored(table)
        return df.repartition(entry.buckets, *entry.merge_key) if entry.buckets else df

    def _write(self, table: Table | str, df: DataFrame) -> str:
        entry = self.stored(table)
        folder = self._new_folder(table)
        typed_df = df.to(StructType.fromJson(entry.schema))
        if entry.buckets:
            write_bucketed(
                typed_df,
                self.root / folder,
                *entry.merge_key,
                entry.buckets,
                compression=_COMPRESSION,
            )
        elif isinstance(table, Table) and table.sorted_by:
            typed_df.sortWithinPartitions(table.sorted_by).write.parquet(
                self.root / folder, compression=_COMPRESSION
            )
        else:
            typed_df.write.parquet(self.root / folder, compression=_COMPRESSION)
        return folder

    def _update(self, table: Table | str, **changes: Any) -> None:
        self.tables[_get_table_name(table)] = dataclasses.replace(
            self.stored(table), **changes
        )


class Warehouse:
    """The published tables under one directory. Uses a new scratch directory if no location is given.

    Supports any number of concurrent readers, but only one writer process at a time.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.is_scratch = not location
        self.root = (
            Folder(spark, location) if location else Folder.scratch(spark, "warehouse")
        )
        self._releases = Folder(spark, self.root / "_releases")
        self._publishing = threading.Lock()

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return a snapshot of the given release, defaulting to the latest. Release 0 has no tables."""
        if number is None:
            number = int((self._releases.last_name() or "0").removesuffix(".json"))
        manifest = (
            json.loads(self._releases.read_text(f"{number:010}.json")) if number else {}
        )
        return Snapshot(
            self.spark,
            self.root,
            number,
            {name: StoredTable(**entry) for name, entry in manifest.items()},
        )

    def has(self, table: Table | str) -> bool:
        return self.snapshot().has(table)

    def read(self, table: Table | str) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> Release:
        """Start a release based on the latest snapshot."""
        return Release(self.snapshot())

    def publish(self, release: Release) -> None:
        """Atomically commit a release's changes, making them visible to readers."""
        changes = release.changes
        if not changes:
            return
        with self._publishing:
            latest = self.snapshot()
            conflicts = [
                name
                for name in changes
                if latest.tables.get(name) != release.base.tables.get(name)
            ]
            if conflicts:
                raise StoredTableConflict(
                    f"changed by another writer: {', '.join(conflicts)}"
                )
            manifest = {
                name: dataclasses.asdict(entry)
                for name, entry in {**latest.tables, **changes}.items()
            }
            self._releases.write_new_text(
                f"{latest.number + 1:010}.json", json.dumps(manifest)
            )

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a new release and publish it on exit, unless the `with` block raises."""
        release = self.begin()
        yield release
        self.publish(release)

    def store(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite and publish a table, and return the stored rows."""
        with self.release() as release:
            return release.replace(table, df)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by superseded or failed writes. Only delete them while no jobs are running."""
        entries = self.snapshot().tables.values()
        referenced = {
            folder.split("/")[2]
            for entry in entries
            for folder in entry.folders + entry.patches
        }
        tables_root = Folder(self.spark, self.root / "tables")
        table_dirs = (
            Folder(self.spark, tables_root / name) for name in tables_root.names()
        )
        return [
            table_dir / folder
            for table_dir in table_dirs
            for folder in table_dir.names()
            if folder not in referenced
        ]
