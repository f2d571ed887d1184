"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches Spark output: part files, partition directories, markers and checksums.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._store.exists(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create a directory that is deleted on application exit; fails if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()
        self._store.deleteOnExit(self._path)

    def touch(self, name: str, content: bytes = b"") -> None:
        """Create a small file in the directory, empty by default; fails if the file exists."""
        with closing(
            self._store.create(self._new_path(self._path, name), False)
        ) as stream:
            stream.write(content)

    def names(self, pattern: str) -> list[str]:
        """List the base names of files matching a glob pattern relative to the directory."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def usage(self) -> tuple[int, int]:
        """Return the number of files under the directory and their total size in bytes."""
        summary = self._store.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def move_into(self, parent: "Folder") -> None:
        """Move the directory into ``parent`` on the same file system, keeping its name."""
        parent.create()
        if not self._store.rename(
            self._path, self._new_path(parent._path, self._path.getName())
        ):
            raise OSError(f"could not move {self.uri} into {parent.uri}")

    def holds_only_output(self) -> bool:
        """Return whether the path is a directory containing only Spark output."""
        is_dir = self._store.getFileStatus(self._path).isDirectory()
        return is_dir and len(self._glob("*")) == len(self._glob(_SPARK_OUTPUT_GLOB))

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        return self._store.globStatus(self._new_path(f"{escaped_uri}/{pattern}")) or []


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains anything but Spark output.

    Without this check, Spark would delete the contents of a mistyped path.
    """
    folder = Folder(df.sparkSession, path)
    if folder.exists() and not folder.holds_only_output():
        raise FileExistsError(
            f"{folder.uri} holds more than a job's output and is left alone"
        )
    return df.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static"
    )
