"""Folders on shared storage, and materialized intermediate results that survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple, Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from martwright.session import has_small_input


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


@dataclass(frozen=True)
class Folder:
    """A folder on any Hadoop file system that the session can access."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Return the folder with a fully qualified path, including the file system scheme."""
        fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
        return Folder(spark, fs.makeQualified(hadoop_path).toString())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, hadoop_path = _get_hadoop_fs_and_path(self.spark, self.path)
        return fs.exists(hadoop_path)

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob; empty if the folder is missing."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_child(self, pattern: str = "*") -> str | None:
        """Return the last of :meth:`children` without fetching the others from the JVM."""
        entries = self._entries(pattern)
        return entries[-1].getPath().getName() if entries else None

    def usage(self) -> StorageUsage:
        """Return the folder's recursive file count and total size in bytes."""
        fs, hadoop_path = _get_hadoop_fs_and_path(self.spark, self.path)
        summary = fs.getContentSummary(hadoop_path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def new_child(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder."""
        return OwnedFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    def _entries(self, pattern: str) -> Sequence[JavaObject]:
        fs, glob = _get_hadoop_fs_and_path(self.spark, f"{self.path}/{pattern}")
        return fs.globStatus(glob) or []


class OwnedFolder(Folder):
    """A folder created by this process, which is the only kind the library moves or deletes."""

    def move_to(self, destination: Folder) -> OwnedFolder:
        """Rename the folder, raising an error if the destination already exists."""
        fs, src_path = _get_hadoop_fs_and_path(self.spark, self.path)
        _, dst_path = _get_hadoop_fs_and_path(self.spark, destination.path)
        if fs.exists(dst_path):
            raise FileExistsError(
                f"{destination.path} exists; is another writer running?"
            )
        if not fs.rename(src_path, dst_path):
            raise OSError(f"could not rename {self.path} to {destination.path}")
        return OwnedFolder(self.spark, destination.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_hadoop_fs_and_path(self.spark, self.path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        fs, hadoop_path = _get_hadoop_fs_and_path(self.spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder for intermediate results, accessible to all executors.

    Uses ``spark.checkpoint.dir``, falling back to a folder in the session's SQL warehouse. The
    warehouse defaults to a local path, which is rejected as a fallback on a cluster.
    """
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Folder.at(spark, path)
    fallback = (
        Folder.at(spark, spark.conf.get("spark.sql.warehouse.dir")) / "checkpoints"
    )
    if (
        fallback.path.startswith("file:")
        and spark.sparkContext.master.split("[")[0] != "local"
    ):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return fallback


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a shared folder that is deleted when the application exits."""
    folder = get_shared_folder(spark).new_child("martwright")
    folder.remove_at_exit()
    return folder


def pin(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame by writing it to the shared folder and reading it back.

    Unlike caching, this truncates the lineage, freezes non-deterministic column values, survives
    executor loss and gives the planner the actual size of the result.
    """
    return _write_and_read(df, create_scratch_folder(df.sparkSession), partition_by)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused, deterministic DataFrame with :func:`pin` unless recomputing is cheaper."""
    return df if has_small_input(df) else pin(df)


@contextmanager
def pinned(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like :func:`pin`, but delete the files when the context exits."""
    folder = create_scratch_folder(df.sparkSession)
    try:
        yield _write_and_read(df, folder, partition_by)
    finally:
        folder.remove()


def temporarily_materialize_if_large(
    df: DataFrame,
) -> AbstractContextManager[DataFrame]:
    """Like :func:`materialize_if_large`, but delete any files when the context exits."""
    return nullcontext(df) if has_small_input(df) else pinned(df)


def _write_and_read(
    df: DataFrame, folder: Folder, partition_by: tuple[str, ...]
) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
