"""Hadoop file system operations that Spark's readers and writers don't provide."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on local, HDFS or object storage, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._new_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toString()

    @property
    def lists_quickly(self) -> bool:
        """Whether listing is cheap (local or HDFS). On object stores, each listing is an HTTP request."""
        return self._files.getUri().getScheme() in ("file", "hdfs")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def is_empty(self) -> bool:
        """Return whether the folder is missing or has no entries."""
        return not (
            self.exists() and self._files.listStatusIterator(self._location).hasNext()
        )

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in self._glob(pattern)
        ]

    def find_below(self, name_pattern: str) -> list[str]:
        """Recursively find entries whose names match a glob pattern and return their relative paths."""
        matches, prefix = [], ""
        while len(self._glob(f"{prefix}*")):
            matches += self.find(prefix + name_pattern)
            prefix += "*/"
        return matches

    def child(self, name: str) -> "Folder":
        """Return a `Folder` for the child path `name`, which need not exist."""
        return Folder(self._spark, f"{self.path.rstrip('/')}/{name}")

    def temporary_child(self, name: str) -> "Folder":
        """Create a subfolder that is deleted on application exit."""
        child = self._new_child(name)
        child._files.deleteOnExit(child._location)
        return child

    @contextmanager
    def passing_child(
        self, name: str, keep_with: str | None = None
    ) -> Iterator["Folder"]:
        """Create a subfolder and delete it when the context exits, unless it contains the marker `keep_with`."""
        child = self._new_child(name) if keep_with else self.temporary_child(name)
        try:
            yield child
        finally:
            if not (keep_with and child.child(keep_with).exists()):
                child._files.delete(child._location, True)
                child._files.cancelDeleteOnExit(child._location)

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(
            self._files.create(self._new_path(self._location, temp_name), False)
        ) as stream:
            stream.write(bytearray(text.encode()))
        self.move_entry(temp_name, self.child(name).path)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        with closing(self._files.open(self._new_path(self._location, name))) as stream:
            return stream.readAllBytes().decode()

    def move_entry(self, name: str, target: str) -> None:
        """Move an entry to the path `target`, which must not already exist."""
        destination = self._new_path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        if not self._files.rename(self._new_path(self._location, name), destination):
            raise OSError(f"Could not move {name} from {self.path} to {target}.")

    def _new_child(self, name: str) -> "Folder":
        child = self.child(name)
        if child.exists():
            raise FileExistsError(child.path)
        child.create()
        return child

    def _glob(self, pattern: str) -> Sequence:
        escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path.rstrip("/"))
        return self._files.globStatus(self._new_path(f"{escaped_path}/{pattern}")) or ()
