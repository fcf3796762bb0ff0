"""Small-file utilities that use the Hadoop FileSystem API to support any path Spark can read."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join path components with single slashes, ignoring trailing slashes on the root."""
    return "/".join([str(root).rstrip("/"), *parts])


def escape_glob(text: str) -> str:
    """Escape Hadoop glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", str(text))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_folder_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the folders directly under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def find_last_file_number(spark: SparkSession, get_path: Callable[[int], str]) -> int:
    """Return the highest file number, or 0 if there are no files.

    Uses binary search instead of a listing, so files must be numbered consecutively from 1.
    """
    low, high = 0, 1
    while exists(spark, get_path(high)):
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if exists(spark, get_path(middle)) else (low, middle)
    return low


def rename(spark: SparkSession, folder: str, name: str, new_name: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, name))
    if not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, join_path(folder, new_name))[1]
    ):
        raise OSError(f"could not rename {name} in {folder}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


class ScratchFolder:
    """A uniquely named temporary folder under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join_path(parent, f"scratch-{uuid.uuid4().hex}")
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
