"""Hadoop file system helpers for paths, marker files and small metadata files."""

import posixpath
import re
import uuid
from dataclasses import dataclass
from functools import cached_property, partial
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from chatterlake.session import run_concurrently


@dataclass(frozen=True)
class Location:
    """A file or folder, given as a path or any Hadoop-compatible URI."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.uri.rstrip("/"))

    @property
    def parent(self) -> "Location":
        """The parent folder."""
        return Location(self.spark, posixpath.dirname(self.uri.rstrip("/")) or ".")

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, since Spark readers treat every path as a glob."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    @property
    def qualified(self) -> str:
        """The fully qualified URI, which resolves the same way in every process."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    @property
    def full_path(self) -> str:
        """The fully qualified, unescaped path, as reported by Spark's file readers."""
        return self._file_system.makeQualified(self._path).toString()

    @property
    def arrow_uri(self) -> str:
        """The Arrow-compatible URI, for tasks that open files directly.

        Mount tables such as ``viewfs`` are resolved, and ``s3a`` and ``s3n`` are mapped to ``s3``.
        """
        if not self.exists():
            return f"{self.parent.arrow_uri.rstrip('/')}/{quote(self.name)}"
        resolved = self._file_system.resolvePath(self._path).toUri().toASCIIString()
        return re.sub("^s3[an]:", "s3:", resolved)

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def files(self) -> dict[str, int]:
        """Return the size in bytes of each file directly in this folder, keyed by name."""
        statuses = self._file_system.listStatus(self._path) if self.exists() else ()
        return {
            status.getPath().getName(): status.getLen()
            for status in statuses
            if status.isFile()
        }

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        glob_location = Location(self.spark, self.pattern) / pattern
        matches = self._file_system.globStatus(glob_location._path) or ()
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def touch(self) -> None:
        """Create an empty marker file, overwriting any existing file."""
        self._file_system.create(self._path, True).close()

    def create(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self.parent / f"_{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to an unused path on the same file system."""
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not create {target.uri}")

    def merge_into(
        self, target: "Location", backup_folder: "Location | None" = None
    ) -> None:
        """Move this path, if it exists, to ``target``, recursively merging existing folders.

        On file systems that rename by copying, an interrupted move can leave a file at both paths.
        To resume such a move, pass a ``backup_folder`` to keep the possibly incomplete copies in.
        """
        if not self.exists():
            return
        if not target.exists():
            return self.move_to(target)
        if self._file_system.getFileStatus(self._path).isFile():
            if backup_folder:
                target.move_to(backup_folder / f"{uuid.uuid4().hex}-{target.name}")
            return self.move_to(target)
        moves = [
            partial((self / name).merge_into, target / name, backup_folder)
            for name in self.glob("*")
        ]
        run_concurrently(self.spark, moves)

    def new_folder(self, label: str) -> "TemporaryFolder":
        """Create a uniquely named subfolder."""
        folder = TemporaryFolder(self.spark, (self / f"{label}-{uuid.uuid4().hex}").uri)
        self._file_system.mkdirs(folder._path)
        return folder

    def temporary_folder(self, label: str) -> "TemporaryFolder":
        """Like :meth:`new_folder`, but the folder is deleted when the application exits."""
        folder = self.new_folder(label)
        self._file_system.deleteOnExit(folder._path)
        return folder


class TemporaryFolder(Location):
    """A folder created by this application. Only these folders may be deleted."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
