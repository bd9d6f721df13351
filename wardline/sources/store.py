"""A directory of named Parquet tables, each updated by full replacement."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.sources.files import SharedPath
from wardline.sources.replacement import (
    COMPLETE_MARKER,
    INCOMING_SUFFIX,
    ReplaceableFolder,
)
from wardline.sources.scratch import create_scratch_folder

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_SCHEMA_FILE = "_SCHEMA"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class MissingInputError(LookupError):
    """Raised when a required table or column is missing."""


def validate_table_name(table: str) -> str:
    """Validate and return the table name, guarding against path traversal."""
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(
            f"{table!r} is no table name: use letters, digits and underscores."
        )
    return table


class TableStore:
    """A store with one subdirectory per table. A failed or interrupted replacement preserves the existing data.

    Replacement keeps two copies of a table on disk, so compression defaults to zstd unless the session sets a codec.
    Without a `root`, tables are written to scratch space and last until the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.is_temporary = not root
        self.root = SharedPath(spark, root or create_scratch_folder(spark))

    def path(self, table: str) -> str:
        """Return the table's directory, whether or not it exists."""
        return str(self._folder(table).current())

    def written_at(self, table: str) -> int | None:
        """Return the table's last commit time in epoch milliseconds, or None if it does not exist."""
        return (self._folder(table).current() / COMPLETE_MARKER).modified_at()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the committed tables that start with `prefix`."""
        committed = {
            name.removesuffix(INCOMING_SUFFIX)
            for name in self.root.children(holding=COMPLETE_MARKER)
        }
        return sorted(
            name
            for name in committed
            if name.startswith(prefix) and _TABLE_NAME_PATTERN.fullmatch(name)
        )

    def read(self, table: str) -> DataFrame:
        """Read a committed table, using its saved schema if available."""
        table_dir = self._folder(table).current()
        if not (table_dir / COMPLETE_MARKER).exists():
            raise MissingInputError(
                f"There is no complete table {table} in {self.root}."
            )
        reader = self.spark.read
        schema_file = table_dir / _SCHEMA_FILE
        if schema_file.exists():
            reader = reader.schema(
                StructType.fromJson(json.loads(schema_file.read_text()))
            )
        return reader.parquet(str(table_dir))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or fully replace a table and return its new contents. `df` may read from the same table."""
        return self.replace_in_parts(table, [df])

    def replace_in_parts(self, table: str, dfs: Iterable[DataFrame]) -> DataFrame:
        """Replace a table with several DataFrames, consuming each only after the previous one is written."""
        dfs, table_dir = iter(dfs), self._folder(table)
        first_df = next(dfs)
        codec = self.spark.conf.get(_CODEC_SETTING, "zstd")
        writers = (
            df.write.option("compression", codec) for df in chain([first_df], dfs)
        )
        table_dir.replace(writers, {_SCHEMA_FILE: first_df.schema.json()})
        return self.spark.read.schema(first_df.schema).parquet(str(table_dir.current()))

    def _folder(self, table: str) -> ReplaceableFolder:
        return ReplaceableFolder(self.root / validate_table_name(table))
