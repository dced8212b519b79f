"""Base class for streaming loads that merge each micro-batch of source files into the warehouse exactly once.

Spark may replay a batch after a failure. The batch ID is therefore published in the same release as its
rows, and batches that are already committed are skipped.

Spark tracks files by path and doesn't detect overwrites. If previously seen files have changed, the load
reprocesses all files under a new checkpoint. This is safe because the loads are idempotent: they keep their
state in warehouse tables and never apply a row twice.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starwright.model import rejects_of
from starwright.sources.extracts import SCHEMAS, Extracts
from starwright.sources.tables import Table
from starwright.sources.warehouse import Release, Snapshot, Warehouse

# A backlog is split into at least MIN_BATCHES batches (given enough files) of at most MAX_BATCH_BYTES each.
MIN_BATCHES = 3
MAX_BATCH_BYTES = 64 << 30


def _summarize_files(
    spark: SparkSession, location: str, cutoff_micros: int
) -> dict[str, int]:
    """Return the total `size`, `newest` mtime, and metadata digests of `all` files and those `seen` by the cutoff."""
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    metadata_df = files_df.selectExpr(
        "length",
        "unix_micros(modificationTime) AS time",
        "xxhash64(path, length, time) AS id",
    )
    digest_exprs = (
        "bit_xor(id) AS all",
        f"bit_xor(IF(time <= {cutoff_micros}, id, 0)) AS seen",
    )
    return (
        metadata_df.selectExpr(
            "sum(length) AS size", "max(time) AS newest", *digest_exprs
        )
        .fillna(0)
        .first()
        .asDict()
    )


class StreamLoad(ABC):
    """A streaming load into a warehouse, bootstrapped from the historical data in `extracts`."""

    # The main target table, whose metadata stores the load's progress.
    table: Table

    def __init__(self, warehouse: Warehouse, extracts: Extracts):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.extracts = extracts

    def initialize(self, release: Release) -> None:
        """Write the initial state of the tables before the first batch."""
        release.clear(self.table)

    def prepare(self, release: Release) -> None:
        """Reconcile the tables with changes made outside the stream since the last run."""

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `merge`."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def merge(self, release: Release, batch_df: DataFrame) -> None:
        """Apply one micro-batch. Must be idempotent: previously processed rows must have no effect."""

    def set_aside(self, release: Release, rejected_df: DataFrame) -> None:
        """Append rows to the rejects table. Once files have been reprocessed, rows already stored are skipped."""
        rejects_table = rejects_of(self.table)
        if release.notes(self.table)["is_reread"] and release.has(rejects_table):
            rejected_df = rejected_df.exceptAll(
                release.read(rejects_table).select(*rejected_df.columns)
            )
        release.append(rejects_table, rejected_df)

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the streaming query. Without a `trigger`, it processes all available data and stops."""
        return (
            self.transform(*streams)
            .writeStream.option(
                "checkpointLocation",
                self.warehouse.root / f"streams/{self._progress()['stream']}",
            )
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._commit)
            .start()
        )

    def catch_up(self, *extract_names: str) -> Snapshot:
        """Process the new and modified files of the given extracts and return the resulting snapshot."""
        locations = [self.extracts.location(name) for name in extract_names]
        streams = []
        for name, location, total_bytes in zip(
            extract_names, locations, self._note_files(locations), strict=True
        ):
            batch_bytes = min(total_bytes // MIN_BATCHES + 1, MAX_BATCH_BYTES)
            reader = self.spark.readStream.options(
                recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
            )
            streams.append(reader.schema(SCHEMAS[name]).parquet(location))
        self.start(*streams).awaitTermination()
        return self.warehouse.snapshot()

    def _progress(self) -> dict:
        """Prepare the tables and return the progress metadata.

        The metadata is stored with the table, so a rebuilt table never reuses a stale checkpoint.
        """
        with self.warehouse.release() as release:
            if "is_reread" not in release.notes(self.table):
                self.initialize(release)
                release.note(
                    self.table, stream=uuid.uuid4().hex, batch=-1, is_reread=False
                )
            self.prepare(release)
        return release.notes(self.table)

    def _note_files(self, locations: Sequence[str]) -> list[int]:
        """Record file digests, switch to a new checkpoint if known files changed, and return each source's size."""
        previous_stats = self._progress().get("files") or [
            {"newest": 0, "all": 0}
        ] * len(locations)
        current_stats = [
            _summarize_files(self.spark, location, old["newest"])
            for location, old in zip(locations, previous_stats, strict=True)
        ]
        with self.warehouse.release() as release:
            if any(
                new["seen"] != old["all"]
                for new, old in zip(current_stats, previous_stats, strict=True)
            ):
                release.note(
                    self.table, stream=uuid.uuid4().hex, batch=-1, is_reread=True
                )
            release.note(
                self.table,
                files=[
                    {"newest": new["newest"], "all": new["all"]}
                    for new in current_stats
                ],
            )
        return [new["size"] for new in current_stats]

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.warehouse.release() as release:
            if batch_id > release.notes(self.table)["batch"]:
                self.merge(release, batch_df)
                release.note(self.table, batch=batch_id)
