"""Path utilities for any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path wrapper for file system operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{child}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._system.makeQualified(self._path).toString()

    def is_same(self, other: SharedPath) -> bool:
        """Return whether both paths resolve to the same fully qualified URI."""
        return self._system.makeQualified(self._path).equals(
            other._system.makeQualified(other._path)
        )

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path does not exist."""
        return (
            self._system.getFileStatus(self._path).getModificationTime()
            if self.exists()
            else None
        )

    def last_change(self) -> int | None:
        """Return the latest modification time of the path or any file under it, or None if it does not exist."""
        if not self.is_folder():
            return self.modified_at()
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.location)
        )
        return max(
            self.modified_at(),
            files_df.selectExpr("max(unix_millis(modificationTime))").first()[0] or 0,
        )

    def largest_file(self) -> int:
        """Return the size in bytes of the file, or of the largest file in the directory."""
        return max(
            (status.getLen() for status in self._system.listStatus(self._path)),
            default=0,
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self, holding: str | None = None) -> list[str]:
        """List entry names in sorted order, optionally only subdirectories containing an entry named `holding`."""
        if not self.exists():
            return []
        entries = [status.getPath() for status in self._system.listStatus(self._path)]
        if holding:
            entries = [
                entry
                for entry in entries
                if self._system.exists(entry.suffix(f"/{holding}"))
            ]
        return sorted(entry.getName() for entry in entries)

    def move_to(self, target: SharedPath) -> None:
        """Rename a directory. To prevent data loss, the target must be absent or an empty directory."""
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            self._system.getUri(), self.spark._jsc.hadoopConfiguration()
        )
        file_context.rename(
            *map(self._system.makeQualified, (self._path, target._path)), options
        )

    def read_bytes(self) -> bytes:
        """Read a small file into memory as bytes."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file into memory as text."""
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        self.write_bytes(text.encode())


class TemporaryFolder(SharedPath):
    """A randomly named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/wardline-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._path, True)
