"""Directory operations on any storage Spark supports: HDFS, object stores or local disk."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from copy import copy
from urllib.parse import unquote

from pyspark.sql import SparkSession

# A write needs one move per file, and each move takes several slow requests on an object store.
_MAX_CONCURRENT_MOVES = 16


class Folder:
    """A directory accessed through the Hadoop FileSystem API using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop_path = self._path_class(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> "Folder":
        child = copy(self)
        child.path, child._hadoop_path = f"{self.path}/{name}", self._inside(name)
        return child

    def create(self) -> None:
        if not self._file_system.exists(self._hadoop_path):
            self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._hadoop_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def visible_names(self) -> list[str]:
        """List child names, excluding the hidden entries that readers ignore (dot or underscore prefix)."""
        return [name for name in self.names() if not name.startswith((".", "_"))]

    def paths_at_depth(self, depth: int) -> list[str]:
        """List the relative paths of non-hidden entries at `depth`, such as a table's partition directories."""
        if depth == 1:
            return self.visible_names()
        return [
            f"{name}/{path}"
            for name in self.visible_names()
            for path in self.child(name).paths_at_depth(depth - 1)
        ]

    def first_names(self, paths: Iterable[str]) -> list[str | None]:
        """Return the first non-hidden entry name in each given subdirectory, or None where there is none."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            return list(
                pool.map(
                    lambda path: min(self.child(path).visible_names(), default=None),
                    paths,
                )
            )

    def modified_at(self, name: str) -> int:
        """Return the entry's modification time in epoch milliseconds, according to the file system's clock."""
        return self._file_system.getFileStatus(self._inside(name)).getModificationTime()

    def holds_data(self) -> bool:
        """Return whether this directory contains a file at any depth, ignoring hidden files and directories."""
        return any(
            self._file_system.getFileStatus(self._inside(name)).isFile()
            or self.child(name).holds_data()
            for name in self.visible_names()
        )

    def holds_parquet(self) -> bool:
        """Return whether this directory contains a Parquet file at any depth, including hidden paths."""
        files = self._file_system.listFiles(self._hadoop_path, True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(".parquet"):
                return True
        return False

    @property
    def absolute(self) -> str:
        """The fully qualified path, which resolves to the same location for every reader."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def is_at(self, location: str) -> bool:
        """Return whether `location`, an absolute path or URI, refers to this directory."""
        return self.absolute in (
            self._path_class(candidate).toString()
            for candidate in (location, unquote(location))
        )

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._inside(name))

    def touch(self, name: str) -> None:
        """Create a marker file. It is empty, so it cannot be partially written."""
        self._file_system.create(self._inside(name), True).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to a temporary path, then rename it once complete."""
        temp_path = self._inside(f".{name}")
        with closing(self._file_system.create(temp_path, True)) as stream:
            stream.write(text.encode())
        self._move(temp_path, self._inside(name))

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._inside(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_into(self, target: "Folder", paths: Iterable[str]) -> None:
        """Move `paths` to the same relative paths under `target` without overwriting. Missing paths are skipped."""

        def move_if_exists(path: str) -> None:
            if self._file_system.exists(source := self._inside(path)):
                destination = target._inside(path)
                self._file_system.mkdirs(destination.getParent())
                self._move(source, destination)

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(move_if_exists, paths))

    def move_contents_into(self, target: "Folder") -> None:
        """Move all non-hidden children into `target` without overwriting, preserving the directory structure.

        Safe to retry: calling it again after an interruption moves the remaining files.
        """
        target.create()
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    lambda name: self._move(self._inside(name), target._inside(name)),
                    self.visible_names(),
                )
            )

    def remove(self) -> None:
        """Delete the directory recursively. Use only on unique scratch directories the caller just created."""
        self._file_system.delete(self._hadoop_path, True)

    def _inside(self, name: str):
        return self._path_class(self._hadoop_path, name)

    def _move(self, source, target) -> None:
        if not self._file_system.exists(target):
            if not self._file_system.rename(source, target):
                raise OSError(
                    f"Could not move {source.toString()} to {target.toString()}"
                )
        elif self._file_system.getFileStatus(source).isDirectory():
            for status in self._file_system.listStatus(source):
                self._move(
                    status.getPath(),
                    self._path_class(target, status.getPath().getName()),
                )
