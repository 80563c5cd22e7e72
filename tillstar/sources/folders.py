"""Folder operations on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

# Matches the string representation of a Hadoop FileStatus.
FILE_STATUS_PATTERN = re.compile(r"\{path=(.*?); isDirectory=(true|false);", re.DOTALL)


def literally(path: str) -> str:
    """Escape glob characters in `path`, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[][{},*?\\]", r"\\\g<0>", path)


class Folder:
    """A folder identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._handle = self._hadoop("fs.Path")(path)
        self._fs = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        """The fully qualified path, including scheme and authority, usable from any session."""
        return self._fs.makeQualified(self._handle).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._fs.getContentSummary(self._handle).getLength()

    def files(self) -> list[str]:
        """List relative file paths recursively, including hidden files. Return [] if the folder does not exist."""
        file_paths = []
        pending_dirs = [""] if self.exists() else []
        while pending_dirs:
            prefix = pending_dirs.pop()
            for path, is_dir in FILE_STATUS_PATTERN.findall(
                self._joined(self._fs.listStatus(self._handle.suffix(f"/{prefix}")))
            ):
                relative_path = prefix + path.rpartition("/")[2]
                if is_dir == "true":
                    pending_dirs.append(f"{relative_path}/")
                else:
                    file_paths.append(relative_path)
        return sorted(file_paths)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def make(self) -> None:
        self._fs.mkdirs(self._handle)

    def names(self) -> list[str]:
        """List the names of direct children in sorted order. Return [] if the folder does not exist."""
        if not self.exists():
            return []
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._handle)
        )
        return sorted(
            path.rpartition("/")[2] for path in self._joined(paths).splitlines()
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._handle.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file. Fail if it already exists."""
        stream = self._fs.create(self._handle.suffix(f"/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _joined(self, java_array) -> str:
        """Join a Java array into a newline-delimited string, avoiding a slow Py4J round trip per element."""
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(java_array)
            .mkString("\n")
        )

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")
