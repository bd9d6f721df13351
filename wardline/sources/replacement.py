"""Crash-safe Parquet table replacement: a failed or interrupted write leaves the previous version intact."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrameWriter

from wardline.sources.files import SharedPath

COMPLETE_MARKER = "_SUCCESS"
INCOMING_SUFFIX = ".incoming"
# Disable the committer's success marker; this module writes it once all parts of a table are written.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    "partitionOverwriteMode": "static",
}


class ReplaceableFolder:
    """A table directory whose next version is staged in a sibling directory and swapped in once complete.

    Readers are directed to the staged version as soon as it is committed, so an interrupted swap loses no data.
    The next replacement completes the swap, or overwrites any partial output from a failed write.
    """

    def __init__(self, path: SharedPath):
        self._path = path
        self._incoming = SharedPath(path.spark, str(path).rstrip("/") + INCOMING_SUFFIX)

    def current(self) -> SharedPath:
        """Return the path of the latest committed version, or the table path if there is none."""
        return self._incoming if self._is_switching() else self._path

    def replace(
        self,
        writers: Iterable[DataFrameWriter],
        metadata_files: Mapping[str, str] | None = None,
    ) -> None:
        """Stage each writer's output in order, add small `metadata_files` (name to content), then commit and swap."""
        self.finish()
        for index, writer in enumerate(writers):
            writer.mode("append" if index else "overwrite").options(
                **_WRITE_OPTIONS
            ).parquet(str(self._incoming))
        for name, text in {**(metadata_files or {}), COMPLETE_MARKER: ""}.items():
            (self._incoming / name).write_text(text)
        self.finish()

    def finish(self) -> None:
        """Move the committed staging directory to the table path, if a swap is pending."""
        if not self._is_switching():
            return
        if self._path.exists():
            # A partitioned overwrite with an empty DataFrame leaves an empty directory.
            empty_writer = (
                self._path.spark.range(0)
                .selectExpr("id", "id AS part")
                .write.partitionBy("part")
            )
            empty_writer.mode("overwrite").options(**_WRITE_OPTIONS).parquet(
                str(self._path)
            )
        self._incoming.move_to(self._path)

    def _is_switching(self) -> bool:
        return (self._incoming / COMPLETE_MARKER).exists()
