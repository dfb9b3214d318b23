"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def source_folder() -> Column:
    """Return the URI of the folder a row was read from. The path is sliced as bytes to avoid scanning the string."""
    path = F.col("_metadata.file_path").cast("binary")
    name = F.col("_metadata.file_name")
    return F.left(path, F.octet_length(path) - F.octet_length(name) - 1).cast("string")


def new_backup_folder_name() -> str:
    """Return a hidden, timestamped folder name for backing up replaced folders."""
    return f"_superseded/{datetime.now(timezone.utc):%Y-%m-%dT%H%M%S.%f}"


class Folder:
    """A folder on a Hadoop file system. All names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.root).getFileSystem(hadoop_conf)
        self._written: set[str] = set()

    def path(self, name: str = "") -> str:
        return f"{self.root}/{name}" if name else self.root

    def uri(self, name: str = "") -> str:
        """Return a folder's fully qualified URI, in the same format as `source_folder`."""
        qualified_path = self._file_system.makeQualified(self._at(name))
        return self._hadoop_path(qualified_path.toString()).toUri().toString()

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._file_system.isFile(self._at(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus(self._at(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def any_data_file(self, name: str) -> str | None:
        """Return the relative path of one data file in a subfolder, if any, without listing every file."""
        if self.exists(name):
            statuses = self._file_system.listStatusIterator(self._at(name))
            while statuses.hasNext():
                file_name = statuses.next().getPath().getName()
                if not file_name.startswith(("_", ".")):
                    return f"{name}/{file_name}"
        return None

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        partitions: Iterable = (),
    ) -> None:
        """Overwrite a subfolder with `df` as Parquet. Each of `partitions` gets a folder even if it is empty."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        for value in partitions:
            self._file_system.mkdirs(self._at(f"{name}/{partition_by}={value}"))
        self.mark_whole(name)
        self._written.add(name)

    def discard_if_own(self, name: str) -> None:
        """Delete a subfolder, or one of its partitions, only if this instance wrote it."""
        if name in self._written or name.rpartition("/")[0] in self._written:
            self._written.discard(name)
            self._file_system.delete(self._at(name), True)

    def mark_whole(self, name: str) -> None:
        """Create the success marker that lets readers distinguish a complete write from a partial one."""
        marker = f"{name}/{SUCCESS_MARKER}"
        if not self.exists(marker):
            self._file_system.create(self._at(marker)).close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a folder. The destination must not exist."""
        target = self._at(new_name)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._at(name), target
        ):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def exchange(self, name: str, new_name: str, keep_as: str) -> None:
        """Like `move`, but back up an existing destination to `keep_as` and restore it if the move fails."""
        target_exists = self.exists(new_name)
        if target_exists:
            self.move(new_name, keep_as)
        try:
            self.move(name, new_name)
        except BaseException:
            if target_exists:
                self.move(keep_as, new_name)
            raise

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a new hidden staging folder and delete the folder on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield f"{name}/rows"
        finally:
            self._file_system.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
