"""Directory listing and small text and JSON file I/O for any Hadoop-compatible file system."""

import contextlib
import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

# Use fully qualified names: resolving one package at a time searches every JAR at each step.
_PATH_CLASS = "org.apache.hadoop.fs.Path"
_STREAMS_CLASS = "org.apache.commons.io.IOUtils"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with a scheme and no ``..`` or trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly under ``folder``, excluding hidden entries that Spark ignores."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def find_any_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any entry directly under ``folder``, or ``None`` if there is none."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().toString() if entries.hasNext() else None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path``, creating parent directories if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read the text file at ``path``, or return ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    if fs.getScheme() == "file":
        # Bypass checksum verification so that truncated local files can still be read.
        fs = fs.getRawFileSystem()
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return getattr(spark._jvm, _STREAMS_CLASS).toString(stream, "UTF-8")


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write ``content`` to ``path`` as one JSON object."""
    write_text(spark, path, json.dumps(content))


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read the JSON object at ``path``, or return ``None`` if the file is missing or truncated.

    A partially written JSON object cannot be parsed, so a successful parse also confirms that the
    write completed.
    """
    try:
        return json.loads(read_text(spark, path) or "")
    except json.JSONDecodeError:
        return None


def unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent``."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete only that directory on exit."""
    folder = unique_path(parent, "temporary")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
