"""Hadoop FileSystem helpers that work on any storage Spark can access."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> set[str]:
    """Return the paths under a folder that match a glob pattern, relative to that folder."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    )
    statuses = fs.globStatus(hadoop_path.suffix(f"/{pattern}"))
    if not statuses:
        return set()
    # Fetch all paths as a single string to avoid several JVM round trips per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    depth = pattern.count("/") + 1
    return {"/".join(path.split("/")[-depth:]) for path in joined_paths.split("\n")}


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text or marker file, creating parent folders as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class ManagedFolder:
    """A uniquely named folder owned by the library, which deletes only folders it owns."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
