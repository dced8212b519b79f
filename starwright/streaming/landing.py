"""Streaming ingestion of CSV files into their base tables."""

from pyspark.sql import DataFrame, SparkSession

from starwright.jobs import job
from starwright.operators.rows import anti_join
from starwright.plans.landing import append_files, read_load_log
from starwright.sources.csv_files import PACKED_FILES, LandingZone
from starwright.sources.extracts import Extracts
from starwright.sources.ledgers import LOAD_LOG
from starwright.sources.warehouse import Release, Warehouse
from starwright.streaming.loader import MAX_BATCH_BYTES, StreamLoad


class LandingStream(StreamLoad):
    """Appends each micro-batch of files to the base tables, the quarantine and the load log.

    Resumes from the load log, so files already ingested by a batch load are skipped.
    """

    table = LOAD_LOG

    def initialize(self, release: Release) -> None:
        release.declare(self.table)

    def merge(self, release: Release, batch_df: DataFrame) -> None:
        append_files(
            release, anti_join(batch_df, read_load_log(release), ["file_path"])
        )


@job
def stream_csv_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest each new CSV file in the landing zone exactly once and return the load log."""
    warehouse = Warehouse(spark, target)
    extracts = Extracts.at(spark, source)
    landing = LandingZone(spark, source)
    loader = LandingStream(warehouse, extracts)
    if landing.is_packed:
        loader.catch_up(PACKED_FILES)
    else:
        loader.start(landing.stream(MAX_BATCH_BYTES)).awaitTermination()
        release = warehouse.begin()
        if append_files(
            release,
            LandingZone(spark, source, read_load_log(release)).unstreamed_parts(),
        ):
            warehouse.publish(release)
    return warehouse.read(LOAD_LOG)
