"""Sensitivity analyses of the AKI definition: its three criteria, baseline and thresholds."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import is_true
from wardline.functions.times import HOUR, elapsed
from wardline.operators.frames import union_by_name
from wardline.operators.joins import salted_join
from wardline.operators.ranks import compute_exact_median
from wardline.plans.derive import is_baseline_candidate
from wardline.plans.labels import (
    CRITERIA,
    build_creatinine_course,
    has_span_elapsed,
    evaluate_urine_criterion,
    round_for_comparison,
    build_urine_course,
)
from wardline.plans.layers import Layers
from wardline.sources.scratch import materialize
from wardline.studies.onset import IN_STAY

SWEEP_THRESHOLDS = {
    "spike": (0.2, 0.3, 0.4, 0.5),
    "ratio": (1.25, 1.5, 2.0, 3.0),
    "urine": (0.3, 0.4, 0.5, 0.6),
}
SWEEP_DECIMALS = 9


def criteria_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the overlap between the three AKI criteria and the time to onset.

    Returns one row per combination of criteria ever met during a stay, with its share of the labelled stays
    and their exact median time to onset.
    """
    criteria_by_flag = dict(zip(("ever_spike", "ever_ratio", "ever_urine"), CRITERIA))
    stays = materialize(
        Layers.open(spark, data_dir)
        .findings.filter(IN_STAY)
        .groupBy("stay_id", "intime")
        .agg(
            *(
                F.bool_or(is_true(criterion)).alias(flag)
                for flag, criterion in criteria_by_flag.items()
            ),
            elapsed("intime", "min(charttime) FILTER (WHERE is_aki)", HOUR).alias(
                "hours_to_onset"
            ),
        )
    )
    counts = stays.groupBy(*criteria_by_flag).agg(F.count("*").alias("stays"))
    shares = counts.withColumn(
        "share", F.col("stays") / stays.agg(F.count("*")).scalar()
    )
    return shares.join(
        compute_exact_median(
            stays, list(criteria_by_flag), "hours_to_onset", "median_hours_to_onset"
        ),
        list(criteria_by_flag),
        "left",
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the earliest, lowest and nearest creatinine around admission as a stay's baseline.

    `positive_methods` counts the methods whose peak-to-baseline ratio meets the ratio threshold (1.5 by
    default), so a value of 1 or 2 means the choice of baseline changes the result.
    """
    layers = Layers.open(spark, data_dir)
    admissions = layers.periods.select("stay_id", "intime")
    baseline_orderings = {
        "earliest_value": "charttime, valuenum",
        "lowest_value": "valuenum",
        "nearest_value": "abs(charttime - intime), charttime, valuenum",
    }
    ratios = (
        F.when(F.col(name) > 0, F.try_divide("peak_in_stay", name))
        for name in baseline_orderings
    )
    positive_methods = sum(
        is_true(ratio >= layers.definitions.ratio_threshold).cast("int")
        for ratio in ratios
    )
    return (
        salted_join(
            layers.creatinine,
            admissions,
            ["stay_id"],
            spread_by="charttime",
            how="inner",
        )
        .withColumn("eligible", is_baseline_candidate(layers.definitions))
        .groupBy("stay_id")
        .agg(
            F.count_if("eligible").alias("eligible_rows"),
            *(
                F.expr(
                    f"min(IF(eligible, struct({order_by}), NULL)).valuenum AS {name}"
                )
                for name, order_by in baseline_orderings.items()
            ),
            F.expr("max(valuenum) FILTER (WHERE charttime >= intime) AS peak_in_stay"),
        )
        .filter("eligible_rows > 0")
        .withColumn("positive_methods", positive_methods)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive readings and stays at each threshold, with and without rounding.

    The rolling windows are computed once, and all variants are counted in the same pass.
    """
    layers = Layers.open(spark, data_dir)
    definitions = layers.definitions
    creatinine = build_creatinine_course(layers.creatinine, definitions)
    urine = evaluate_urine_criterion(
        build_urine_course(layers.urine, definitions), layers.weighed_stays, definitions
    )
    return union_by_name(
        [
            _count_positives(
                creatinine, {"spike": "rise", "ratio": "ratio"}, operator.ge
            ),
            _count_positives(
                urine.filter(has_span_elapsed(definitions.urine_span)),
                {"urine": "urine_rate"},
                operator.lt,
            ),
        ]
    )


def _count_positives(
    readings: DataFrame,
    criterion_cols: Mapping[str, str],
    compare: Callable[[Column, float], Column],
) -> DataFrame:
    """Count positive rows and stays per criterion, threshold and rounding option.

    `criterion_cols` maps each criterion to the column that is compared with its thresholds.
    """
    variants = [
        (criterion, threshold, decimals)
        for criterion in criterion_cols
        for threshold in SWEEP_THRESHOLDS[criterion]
        for decimals in (None, SWEEP_DECIMALS)
    ]
    row_count = F.col("copies")
    counts_per_stay = readings.groupBy("stay_id").agg(
        *(
            F.sum(
                F.when(
                    compare(
                        round_for_comparison(criterion_cols[criterion], decimals),
                        threshold,
                    ),
                    row_count,
                )
            ).alias(f"rows_{i}")
            for i, (criterion, threshold, decimals) in enumerate(variants)
        )
    )
    totals = [
        F.struct(
            F.lit(criterion).alias("criterion"),
            F.lit(threshold).alias("threshold"),
            F.lit(decimals is not None).alias("rounded"),
            F.expr(f"coalesce(sum(rows_{i}), 0) AS positive_rows"),
            F.expr(f"count(rows_{i}) AS positive_stays"),
        )
        for i, (criterion, threshold, decimals) in enumerate(variants)
    ]
    return counts_per_stay.agg(F.array(*totals).alias("totals")).select(
        F.inline("totals")
    )
