"""Exact order statistics for a small number of very large groups.

Values are counted and bucketed into narrow bands. Group-level windows process one row per band, and values are
sorted only within a band, so no task has to hold an entire group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import any_of
from wardline.operators.expand import count_duplicates

# Bands have a relative width of about 0.1%. Fewer than 3 million bands cover all finite doubles.
BANDS_PER_LOG_UNIT = 1024
# Lower bound on the natural logarithm of the smallest positive double.
_MIN_LOG = -746


def value_band(value_col: str) -> Column:
    """Return a log-scale band index that is monotonically non-decreasing in the value."""
    magnitude = f"coalesce(ln(abs({value_col})) - ({_MIN_LOG}), 0)"
    return F.expr(f"floor(signum({value_col}) * {magnitude} * {BANDS_PER_LOG_UNIT})")


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`. Spark keeps one candidate per key and task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_values_at_ranks(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, str],
) -> DataFrame:
    """Return one row per group with the values at the given 1-based ranks, in ascending order.

    `value_counts` is the output of `count_duplicates` on the keys and a non-null value column, and is read twice.
    Each rank is a SQL expression of the group size `n`, such as `(n + 1) div 2`. Only bands that contain a
    requested rank are sorted.
    """
    banded_df = value_counts.select(
        F.struct(*keys).alias("_group"),
        value_band(value_col).alias("_band"),
        value_col,
        "copies",
    )
    group_window = Window.partitionBy("_group")
    target_bands = (
        banded_df.groupBy("_group", "_band")
        .agg(F.sum("copies").alias("_size"))
        .withColumn("n", F.sum("_size").over(group_window))
        .withColumn(
            "_below",
            F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size"),
        )
        .filter(
            any_of(f"({rank}) - _below BETWEEN 1 AND _size" for rank in ranks.values())
        )
    )
    cumulative_count = F.col("_below") + F.sum("copies").over(
        Window.partitionBy("_group", "_band").orderBy(value_col)
    )
    return (
        banded_df.join(target_bands, ["_group", "_band"])
        .withColumn("_reached", cumulative_count)
        .groupBy("_group")
        .agg(
            *(
                F.expr(f"min(IF(_reached >= ({rank}), {value_col}, NULL))").alias(name)
                for name, rank in ranks.items()
            )
        )
        .select("_group.*", *ranks)
    )


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of each group with a non-null value, averaging the two middle values for even counts."""
    value_counts = count_duplicates(df.filter(F.isnotnull(value_col)), *keys, value_col)
    middle_values = get_values_at_ranks(
        value_counts,
        keys,
        value_col,
        {"_lower": "(n + 1) div 2", "_upper": "n div 2 + 1"},
    )
    return middle_values.select(
        *keys, F.expr("(_lower + _upper) / 2").alias(output_col)
    )


def compute_roc_auc(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute `cases`, `controls` and the exact area under the ROC curve (`auc`) for each group.

    The AUC is the fraction of case-control pairs in which the case scores higher, with ties counting as half, or
    null if there are no pairs. Pairs are counted from ranks, without a cross join. Null scores are ignored.
    """
    by_score = (
        df.filter(F.isnotnull(score_col))
        .groupBy(*keys, score_col)
        .agg(
            F.count_if(label_col).alias("cases"),
            F.count_if(~F.col(label_col)).alias("controls"),
        )
        .withColumn("_band", value_band(score_col))
    )
    cases = F.col("cases").cast("double")
    controls = F.col("controls")
    sum_exprs = [F.sum(name).alias(name) for name in ("cases", "controls", "_wins")]

    running_band_controls = F.sum(controls).over(
        Window.partitionBy(*keys, "_band").orderBy(score_col)
    )
    by_band = (
        by_score.withColumn("_wins", cases * (running_band_controls - controls / 2))
        .groupBy(*keys, "_band")
        .agg(*sum_exprs)
    )

    lower_band_controls = (
        F.sum(controls).over(Window.partitionBy(*keys).orderBy("_band")) - controls
    )
    by_group = (
        by_band.withColumn("_wins", F.col("_wins") + cases * lower_band_controls)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    return by_group.select(
        *keys, "cases", "controls", F.try_divide("_wins", cases * controls).alias("auc")
    )
