"""Utilities for directory listing and small text file I/O on Hadoop-compatible file systems."""

import re
import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """File metadata: qualified location, bare path, name relative to the listing, size and mtime."""

    location: str
    path: str
    name: str
    size: int
    modified: int

    @property
    def identity(self) -> tuple[str, int, int]:
        """The name, size and modification time that identify this version of the file."""
        return self.name, self.size, self.modified

    @property
    def pattern(self) -> str:
        """The location with glob characters escaped, since Spark readers treat paths as globs."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.location)


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, including its scheme and absolute path."""
    filesystem, path = get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = get_fs_and_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, path = get_fs_and_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def list_files(spark: SparkSession, location: str, prefix: str = "") -> list[FileInfo]:
    """List files recursively, sorted by name, skipping entries that start with ``.`` or ``_``."""
    filesystem, root_path = get_fs_and_path(spark, location)
    files = []
    for status in filesystem.listStatus(root_path):
        entry_location = status.getPath().toString()
        name = entry_location.rpartition("/")[2]
        if name.startswith((".", "_")):
            continue
        if status.isDirectory():
            files += list_files(spark, entry_location, f"{prefix}{name}/")
        else:
            path = re.sub(r"^[^:/]+:(//[^/]*)?", "", entry_location)
            size = status.getLen()
            modified = status.getModificationTime()
            files.append(FileInfo(entry_location, path, prefix + name, size, modified))
    return sorted(files)


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not already exist."""
    filesystem, path = get_fs_and_path(spark, folder)
    filesystem.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = get_fs_and_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file, raising ``FileExistsError`` if it already exists."""
    filesystem, path = get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)
