"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Process a backlog in micro-batches of this size, so a failure loses at most one batch of work.
BATCH_BYTES = 64 * 2**30

_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*")


def child_path(root: str, name: str) -> str:
    """The path of ``name`` directly below ``root``.

    Sinks replace what they write to, so a name that would lead anywhere else is refused.
    """
    if not root or name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} does not name a folder directly below {root!r}")
    return f"{str(root).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int
) -> DataStreamReader:
    """Create a stream reader that reads every new file in full, about ``batch_bytes`` per trigger.

    ``maxFileAge`` is raised because by default Spark silently skips files over a week older than
    the newest one.
    """
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob for file streams; return other paths unchanged."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return path
    parent_dir, separator, name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}"


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the recursive size of a directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file with the given content. Fails if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Fails if ``new_path`` exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def list_file_metadata(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """List the path, size and modification time of each file visible to a reader of ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    file_metadata = []
    pending = list(fs.globStatus(hadoop_path) or ())
    while pending:
        status = pending.pop()
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            pending += [
                child
                for child in children
                if not _HIDDEN_FILE_PATTERN.fullmatch(child.getPath().getName())
            ]
        else:
            file_metadata.append(
                (str(status.getPath()), status.getLen(), status.getModificationTime())
            )
    return sorted(file_metadata)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # PySpark has no file system API, so use the Hadoop FileSystem API that backs its readers.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
