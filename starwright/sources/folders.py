"""Folder operations on any Hadoop-compatible file system, and shared scratch space."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._make_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._files.mkdirs(self._make_path(self.uri))

    def has(self, name: str) -> bool:
        return self._files.exists(self._make_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder doesn't exist."""
        return [entry.getPath().getName() for entry in self._entries()]

    def last_name(self) -> str | None:
        """Return the last of `names`, without fetching the others from the JVM."""
        entries = self._entries()
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def stamp(self) -> str:
        """Return a fingerprint of the entries' paths, sizes and modification times, for change detection."""
        return str(
            [
                (str(entry.getPath()), entry.getLen(), entry.getModificationTime())
                for entry in self._entries()
            ]
        )

    def _entries(self) -> Sequence:
        """Return the file statuses of non-hidden entries, which Hadoop sorts by path."""
        return self._files.globStatus(self._make_path(self / "[!._]*")) or []

    def hidden_from_spark(self) -> tuple[list[str], list[str]]:
        """Recursively list the folders and files that Spark's file listing skips because of their names."""
        folders = []
        files = []
        pattern = escape_glob(self.uri)
        while self._files.globStatus(self._make_path(f"{pattern}/*")):
            for entry in self._files.globStatus(self._make_path(f"{pattern}/[._]*")):
                if re.fullmatch(
                    r"(?s)\..*|_(?!metadata|common_metadata)[^=]*",
                    entry.getPath().getName(),
                ):
                    (folders if entry.isDirectory() else files).append(
                        entry.getPath().toString()
                    )
            pattern += "/*"
        return folders, files

    def read_text(self, name: str) -> str:
        """Return the text of a small file."""
        stream = self._files.open(self._make_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Create a small text file atomically; raise FileExistsError if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._make_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self / name)

    def move(self, name: str, destination: str) -> None:
        """Rename an entry within the file system; raise FileExistsError if the destination exists."""
        path = self._make_path(destination)
        if self._files.exists(path) or not self._files.rename(
            self._make_path(self / name), path
        ):
            raise FileExistsError(f"cannot move {self / name} to {destination}")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Folder":
        """Create a scratch folder shared by all executors and deleted when the application exits."""
        folder = cls(
            spark, f"{shared_root(spark)}/starwright-{label}-{uuid.uuid4().hex}"
        )
        folder.create()
        folder._files.deleteOnExit(folder._make_path(folder.uri))
        return folder

    @classmethod
    @contextmanager
    def brief_scratch(cls, spark: SparkSession, label: str) -> Iterator["Folder"]:
        """Create a scratch folder that is deleted when the `with` block exits."""
        folder = cls.scratch(spark, label)
        try:
            yield folder
        finally:
            folder._files.delete(folder._make_path(folder.uri), True)


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starwright-"))
    return sc.getCheckpointDir()


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    location = Folder.scratch(df.sparkSession, label) / "rows"
    df.write.parquet(location, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(location)
