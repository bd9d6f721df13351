"""Helpers for running NumPy code on executors: distribute this package and limit Arrow batch sizes."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardline.llm.arrays import byte_slices
from wardline.sources.files import TemporaryFolder
from wardline.sources.scratch import get_shared_folder

# Once expanded into NumPy arrays, Spark's default 64 MB batch exceeds the Python worker memory of a small executor.
BATCH_BYTES = 8 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors once per application, and set the Arrow batch size limit if it is unset."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            archive = (
                TemporaryFolder(spark, get_shared_folder(spark))
                / "wardline-workers.zip"
            )
            archive.write_bytes(_zip_library())
            spark.sparkContext.addPyFile(archive.qualified())
            _prepared_contexts.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    block_bytes: int,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` in blocks of about `block_bytes`, sized by its first (binary) argument.

    `func` receives one Arrow array per argument and returns one value per row.
    """
    prepare_workers(spark)

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        block_slices = byte_slices(columns[0], block_bytes)
        values = pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in block_slices]
        )
        # Otherwise Arrow's allocator retains its peak memory for the worker's lifetime, on top of NumPy's usage.
        pa.default_memory_pool().release_unused()
        return values

    return F.arrow_udf(apply_in_blocks, return_type)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
