"""Bucketed Parquet storage, which avoids shuffling a large table in joins on its natural key."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.operators.skew import get_input_bytes

# Below this input size, shuffling a table is cheaper than storing one file per bucket.
MIN_BYTES_SETTING = "spark.starwright.minBucketedBytes"
DEFAULT_MIN_BYTES = 256 << 20


def choose_bucket_count(df: DataFrame) -> int:
    """Return the bucket count for `df`, or 0 if its input is too small to benefit from bucketing.

    The count matches the number of shuffle partitions, so data already shuffled on the key needs no repartitioning.
    """
    conf = df.sparkSession.conf
    if get_input_bytes(df) < int(conf.get(MIN_BYTES_SETTING, str(DEFAULT_MIN_BYTES))):
        return 0
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires the catalog. On exit, drop the table but keep its files."""
    name = f"starwright_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    df: DataFrame, location: str, key: str, num_buckets: int, **options: str
) -> None:
    with _temporary_catalog_table(df.sparkSession) as name:
        df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            name, format="parquet", path=location, **options
        )


def read_bucketed(
    spark: SparkSession, location: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    columns = ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in schema
    )
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    with _temporary_catalog_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {bucket_spec} LOCATION :at",
            {"at": location},
        )
        table = spark.table(name)
    # The aliases add the column comments and drop the temporary table qualifier, which would stop a union
    # of several folders from recognizing that they share the same bucketing.
    return table.select(
        *(
            F.col(column.name).alias(column.name, metadata=column.metadata)
            for column in schema
        )
    )
