"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Collection
from typing import ClassVar, Self
from uuid import uuid4

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return _get_path_suffixes(spark, fs.listStatus(hadoop_path), 1)


def list_subfolder_paths(
    spark: SparkSession, folder: str, subfolders: Collection[str]
) -> list[str]:
    """List the paths in `subfolders`, relative to `folder`. Subfolders must have the same depth."""
    if not subfolders:
        return []
    string_utils = _get_jvm_class(spark, "org.apache.hadoop.util.StringUtils")
    joined_paths = "\n".join(f"{folder}/{subfolder}" for subfolder in subfolders)
    fs, _ = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(
        string_utils.stringToPath(string_utils.getStrings(joined_paths, "\n"))
    )
    return _get_path_suffixes(spark, statuses, min(subfolders).count("/") + 2)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI so that other libraries resolve it as Spark does."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a path's modification time in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Atomically create a small text file, such as a progress marker."""
    temp_path = f"{path}.{uuid4().hex}.partial"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write("\n".join(lines).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read a small text file written by `write_lines`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode().splitlines()
    finally:
        stream.close()


def add_record(spark: SparkSession, folder: str, lines: list[str]) -> None:
    """Write a completion record to a uniquely named `.done` file in a folder."""
    write_lines(spark, f"{folder}/{uuid4().hex}.done", lines)


def read_records(spark: SparkSession, folder: str) -> list[list[str]]:
    """Read all completion records written to a folder by `add_record`."""
    names = (name for name in list_names(spark, folder) if name.endswith(".done"))
    return [read_lines(spark, f"{folder}/{name}") for name in names]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, such as a progress marker."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


class ManagedFolder:
    """A folder created by this run. The library never deletes any other kind of path."""

    _made: ClassVar[dict[str, Self]] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self._made[path] = self

    @classmethod
    def made_at(cls, path: str) -> Self | None:
        """Return the folder at `path`, or None if this application did not create it."""
        return cls._made.get(path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._made.pop(self.path, None)

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        self._file_system.deleteOnExit(self._location)


def _get_path_suffixes(spark: SparkSession, statuses, depth: int) -> list[str]:
    """Return the sorted `depth`-segment suffixes, fetched in bulk to avoid per-path JVM calls."""
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in listing.splitlines())


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
