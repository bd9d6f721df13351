"""Operators that explode rows by integer range, duplicate count or calendar day."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardline.functions.columns import as_column
from wardline.functions.times import (
    DAY,
    HOUR,
    time_block_index,
    block_start,
    truncate_to_day,
    elapsed,
)

CHUNK_ROWS = 16_384


def explode_range(
    df: DataFrame, output_col: str, first: Column | str, last: Column | str
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive, stored in `output_col`.

    Rows with `last` < `first` are dropped. The first chunk of each range is exploded without a shuffle. Any
    remaining chunks are repartitioned to distribute very large ranges across tasks. `df` is read twice, so
    pass a scan or the output of a shuffle, which Spark reuses.
    """
    first_chunk, remaining_chunks = _explode_range_chunks(df, output_col, first, last)
    return first_chunk.union(remaining_chunks)


def count_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of `columns` with its row count as `copies`."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def restore_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times. This is the inverse of `count_duplicates`."""
    return explode_range(df, "_copy", F.lit(1), "copies").drop("_copy", "copies")


def restore_duplicates_in_parts(df: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of `restore_copies` in parts, so that `df` is usually computed only once.

    Write each part before requesting the next. The first write observes the maximum of `copies`, and a second
    part is yielded only if that exceeds `CHUNK_ROWS`.
    """
    observation = Observation()
    first_chunk, _ = _explode_range_chunks(
        df.observe(observation, F.max("copies").alias("copies")),
        "_copy",
        F.lit(1),
        "copies",
    )
    yield first_chunk.drop("_copy", "copies")
    if (observation.get["copies"] or 0) > CHUNK_ROWS:
        _, remaining_chunks = _explode_range_chunks(df, "_copy", F.lit(1), "copies")
        yield remaining_chunks.drop("_copy", "copies")


def split_by_day(periods: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each period into one row per UTC `day`, with the `hours` that fall on that day.

    Both the start day and the end day are included. Periods with inverted or null bounds are dropped.
    """
    days = explode_range(
        periods.filter(f"{start_col} <= {end_col}"),
        "_day",
        time_block_index(start_col, DAY),
        time_block_index(end_col, DAY),
    )
    hours = elapsed(
        f"greatest({start_col}, _midnight)",
        f"least({end_col}, _midnight + INTERVAL 1 DAY)",
        HOUR,
    )
    return days.withColumn("_midnight", block_start("_day", DAY)).select(
        *periods.columns,
        truncate_to_day("_midnight").alias("day"),
        hours.alias("hours"),
    )


def _explode_range_chunks(
    df: DataFrame, output_col: str, first: Column | str, last: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Explode each range, returning its first chunk and its remaining chunks as separate DataFrames."""
    bounds = {
        "_first": as_column(first).cast("long"),
        "_last": as_column(last).cast("long"),
    }
    ranges = df.withColumns(bounds).filter("_first <= _last")
    remaining_chunks = (
        ranges.filter(f"_last - _first >= {CHUNK_ROWS}").withColumn(
            "_first",
            F.expr(f"explode(sequence(_first + {CHUNK_ROWS}, _last, {CHUNK_ROWS}))"),
        )
        # An explicit partition count stops Spark from coalescing the partitions, which are tiny until exploded.
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *df.columns,
            "_first",
        )
    )
    range_values = F.expr(
        f"explode(sequence(_first, least(_first + {CHUNK_ROWS - 1}, _last)))"
    ).alias(output_col)
    return ranges.select(*df.columns, range_values), remaining_chunks.select(
        *df.columns, range_values
    )
