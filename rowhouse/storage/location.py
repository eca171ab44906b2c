"""A path on any Hadoop-compatible file system, bound to a Spark session."""

from __future__ import annotations

import re
from contextlib import closing
from os import PathLike, fspath

from pyspark.sql import SparkSession


class Location:
    """A file or folder with a ``pathlib.Path``-like API. No method overwrites existing data."""

    def __init__(self, spark: SparkSession, file_system, path) -> None:
        self.spark = spark
        self.file_system = file_system
        self.path = path
        self._uri = path.toString()

    @classmethod
    def of(cls, spark: SparkSession, uri: str | PathLike | Location) -> Location:
        if isinstance(uri, Location):
            return uri
        path = _java_class(spark, "org.apache.hadoop.fs.Path")(fspath(uri))
        file_system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if file_system.getUri().getScheme() == "file":
            # Bypass the checksum layer, which would leave a .crc file beside every published file.
            file_system = file_system.getRawFileSystem()
        return cls(spark, file_system, file_system.makeQualified(path))

    def __str__(self) -> str:
        return self._uri

    def __repr__(self) -> str:
        return f"Location({self._uri!r})"

    def __truediv__(self, name: str) -> Location:
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} is not a plain file name")
        child_uri = f"{self._uri.rstrip('/')}/{name}"
        return self._at(_java_class(self.spark, "org.apache.hadoop.fs.Path")(child_uri))

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._at(self.path.getParent())

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, since Spark readers treat paths as globs."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._uri)

    @property
    def mounted_path(self) -> str | None:
        """The local OS path for a ``file:`` location, otherwise None."""
        return self.path.toUri().getPath() if self._uri.startswith("file:") else None

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_folder(self) -> bool:
        return self.file_system.isDirectory(self.path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self.file_system.getContentSummary(self.path).getLength()

    def children(self, hidden: bool = False) -> list[Location]:
        """List entries in name order. Like Spark, skip ``_*`` and ``.*`` entries by default."""
        if not self.exists():
            return []
        entries = (
            self._at(status.getPath())
            for status in self.file_system.listStatus(self.path)
        )
        included = (
            entry
            for entry in entries
            if hidden or not entry.name.startswith(("_", "."))
        )
        return sorted(included, key=str)

    def make_folder(self) -> Location:
        self.file_system.mkdirs(self.path)
        return self

    def move_to(self, target: Location) -> None:
        target.require_absent()
        target.parent.make_folder()
        if not self.file_system.rename(self.path, target.path):
            raise OSError(f"could not move {self} to {target}")

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def require_folder(self) -> Location:
        if not self.is_folder():
            raise FileNotFoundError(f"{self} is not a folder")
        return self

    def read_bytes(self, offset: int = 0, length: int | None = None) -> bytes:
        with closing(self.file_system.open(self.path)) as stream:
            stream.seek(offset)
            return bytes(
                stream.readAllBytes() if length is None else stream.readNBytes(length)
            )

    def write_bytes(self, content: bytes) -> Location:
        with closing(self.file_system.create(self.path, False)) as stream:
            stream.write(content)
        return self

    def _at(self, path) -> Location:
        return Location(self.spark, self.file_system, path)


AnyPath = str | PathLike | Location


def _java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)
