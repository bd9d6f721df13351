"""Rolling time-window aggregates that run in linear time and distribute each key across multiple tasks.

A plain range window processes an entire key in one task and recomputes the frame for every row, which is
quadratic for a dense series. Instead, time is split into blocks whose width divides the window span. Each window
then consists of the head of the current block, zero or more whole blocks, and the tail of the block it starts in:

    block      b-3       b-2       b-1        b
          |.....=====|=========|=========|=====o....|
                 tail     whole blocks     head

Each row is replicated one span later, where it sorts among the rows whose tail may include it. Heads and tails
are then running aggregates within a key and block. Values are never subtracted, so a window of zeros sums to
exactly zero regardless of earlier values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.times import MICROSECOND, time_block_index, add_intervals
from wardline.operators.measures import Measure

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, Measure],
    block_width: timedelta | None = None,
) -> DataFrame:
    """Add one column per measure, aggregated over the rows with the same key in [time - span, time].

    Both bounds are inclusive, and all rows with the same timestamp are included. A key's rows with null timestamps
    form a separate window. Pre-aggregate by timestamp if very many rows may share one.

    `block_width` must divide every span and defaults to their greatest common divisor. Narrower blocks distribute
    a hot key across more tasks, at the cost of more rows for sparse keys.
    """
    spans = [measure.span for measure in measures.values()]
    if not all(span and span > timedelta(0) for span in spans):
        raise ValueError("Every trailing measure needs a positive span.")
    block_width = (
        block_width or math.gcd(*(span // MICROSECOND for span in spans)) * MICROSECOND
    )
    if any(span % block_width for span in spans):
        raise ValueError(f"A block of {block_width} does not divide every span.")

    partition_clause = f"PARTITION BY _block, {', '.join(keys)}"
    preceding_exprs = []
    head_exprs = []
    output_cols = []
    for name, measure in measures.items():
        num_blocks = measure.span // block_width
        preceding_partials = {
            f"_tail_{name}": (f"IF(_hop = {num_blocks}, {measure.column}, NULL)", "")
        }
        if num_blocks > 1:
            preceding_partials[f"_middle_{name}"] = (
                f"IF(_hop > 0 AND _hop < {num_blocks}, _whole.{name}, NULL)",
                _UNBOUNDED_FRAME,
            )
        preceding_exprs += [
            f"{measure.function}({value_expr}) OVER ({partition_clause} ORDER BY _at DESC {frame}) AS {partial_col}"
            for partial_col, (value_expr, frame) in preceding_partials.items()
        ]
        head_exprs.append(
            f"{measure.function}({measure.column}) OVER ({partition_clause} ORDER BY {time_col}) AS _head_{name}"
        )
        output_cols.append(
            measure.combine([*preceding_partials, f"_head_{name}"]).alias(name)
        )

    partials_df = (
        _replicate_for_spans(df, keys, time_col, measures, block_width)
        .selectExpr("*", *preceding_exprs)
        .filter("_hop = 0")
    )
    return partials_df.selectExpr("*", *head_exprs).select(*df.columns, *output_cols)


def _replicate_for_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, Measure],
    block_width: timedelta,
) -> DataFrame:
    """Return each row in its original block (`_hop` 0), plus a copy shifted forward by each distinct span.

    If a span covers whole blocks, one row per block also carries the block-level aggregates (`_whole`) to every
    intermediate block.
    """
    block_offsets = sorted(
        {0, *(measure.span // block_width for measure in measures.values())}
    )
    blocked_df = df.withColumn("_home", time_block_index(time_col, block_width))
    offsets_expr = f"array({', '.join(map(str, block_offsets))})"
    if block_offsets[-1] > 1:
        block_window = f"PARTITION BY _home, {', '.join(keys)} ORDER BY {time_col}"
        block_aggregates = ", ".join(
            f"{measure.function}({measure.column}) OVER ({block_window} {_UNBOUNDED_FRAME}) AS {name}"
            for name, measure in measures.items()
        )
        blocked_df = blocked_df.selectExpr(
            "*",
            f"IF(row_number() OVER ({block_window}) = 1, struct({block_aggregates}), NULL) AS _whole",
        )
        offsets_expr = (
            f"IF(_whole IS NULL, {offsets_expr}, sequence(0, {block_offsets[-1]}))"
        )
    replicated_df = blocked_df.selectExpr(
        "*", f"explode(IF({time_col} IS NULL, array(0), {offsets_expr})) AS _hop"
    )
    return replicated_df.withColumns(
        {
            "_block": F.expr("_home + _hop"),
            "_at": add_intervals(time_col, "_hop", block_width),
        }
    )
