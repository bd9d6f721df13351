"""Helpers for unioning DataFrames and creating them from literal rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal. Unlike `createDataFrame`, this starts no Python worker."""
    rows_literal = F.from_json(
        F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))
