"""Scratch space for intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardline.session import run_concurrently
from wardline.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Spark local properties are thread-local, and are inherited by threads started with `run_concurrently`.
_SCOPE_PROPERTY = "wardline.scratch.scope"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the enclosing `scratch_scope` or the application exits."""
    return str(TemporaryFolder(spark, _get_parent_folder(spark)))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, invalidating any DataFrames that read it."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir = TemporaryFolder(spark, _get_parent_folder(spark))
    sc.setLocalProperty(_SCOPE_PROPERTY, str(scope_dir))
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        scope_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once for reuse and truncate its lineage.

    The result is written as Parquet. Unlike a checkpoint, this allows column pruning downstream and gives
    Spark accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs) if dfs else []


def has_shared_folder(spark: SparkSession) -> bool:
    """Return whether the session has scratch space accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    return bool(checkpoint_dir) or sc.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return checkpoint_dir
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-"))
    return sc.getCheckpointDir()


def _get_parent_folder(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or get_shared_folder(
        spark
    )
