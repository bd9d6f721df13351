"""Stay-level features: history as of admission and aggregates over the first 24 hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import PLAUSIBLE_RANGES, DEFAULT_DEFINITIONS, Definitions
from wardline.functions.codes import family_flag
from wardline.functions.columns import is_non_empty, is_true
from wardline.functions.times import DAY
from wardline.operators.frames import union_by_name
from wardline.operators.joins import interval_join, adaptive_skew_join
from wardline.operators.measures import max_measure, sum_measure
from wardline.operators.running import with_asof_aggregates
from wardline.plans.flatten import parse_conditions
from wardline.plans.layers import Layers

# Maps each first-day column to its aggregate function and measurement kind.
FIRST_DAY_MEASURES = {
    "heart_rate_mean": ("avg", "heart_rate"),
    "heart_rate_max": ("max", "heart_rate"),
    "map_mean": ("avg", "map"),
    "map_min": ("min", "map"),
    "bun_max": ("max", "bun"),
    "creatinine_max": ("max", "creatinine"),
    "urine_total": ("sum", "urine"),
}

# CKD-EPI 2021 constants (Inker et al.) by gender: knot in mg/dL (kappa), exponent below it (alpha), and multiplier.
_EGFR_CONSTANTS = {"F": (0.7, -0.241, 1.012), "M": (0.9, -0.302, 1.0)}
# Minimum eGFR of each KDIGO category, in mL/min/1.73 m^2.
EGFR_CATEGORIES = {"G1": 90, "G2": 60, "G3a": 45, "G3b": 30, "G4": 15, "G5": 0}


def with_comorbidities(stays: DataFrame, comorbidities: DataFrame) -> DataFrame:
    """Join patient comorbidity flags to each stay, regardless of diagnosis time. Unmatched patients get 0."""
    flag_columns = [name for name in comorbidities.columns if name != "patient_id"]
    return adaptive_skew_join(stays, comorbidities, ["patient_id"], "left").fillna(
        0, subset=flag_columns
    )


def with_known_history(
    stays: DataFrame,
    conditions: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Add `known_conditions` and the comorbidity flags, using diagnoses recorded as of each stay's `intime`."""
    code_families = definitions.comorbidities
    diagnoses = (
        parse_conditions(
            conditions, "patient_id", "icd_system", "icd_code", "recorded_at"
        )
        .filter(is_non_empty("patient_id"))
        .select(
            "patient_id",
            F.col("recorded_at").alias("intime"),
            F.lit(1).alias("known_conditions"),
            *(
                family_flag(prefixes).alias(flag)
                for flag, prefixes in code_families.items()
            ),
        )
    )
    measures = {
        "known_conditions": sum_measure("known_conditions"),
        **{flag: max_measure(flag) for flag in code_families},
    }
    stays_with_history = with_asof_aggregates(
        stays, diagnoses, "patient_id", "intime", measures
    )
    return stays_with_history.fillna(0, subset=list(measures))


def comorbidities_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's comorbidity flags as of admission to prevent leakage from later diagnoses."""
    layers = Layers.open(spark, data_dir)
    admissions = layers.periods.select("stay_id", "patient_id", "intime")
    return with_known_history(
        admissions, layers.raw["conditions"], layers.definitions
    ).drop("patient_id", "intime")


def compute_egfr(creatinine_col: str) -> Column:
    """Compute the estimated glomerular filtration rate (eGFR).

    Returns null unless `gender` is F or M, `age` is 18 to 120, and creatinine is within its plausible range.
    """
    creatinine = F.col(creatinine_col)
    age = F.col("age")
    gender_terms = [
        F.when(
            F.col("gender") == gender,
            factor
            * (creatinine / kappa) ** F.when(creatinine < kappa, alpha).otherwise(-1.2),
        )
        for gender, (kappa, alpha, factor) in _EGFR_CONSTANTS.items()
    ]
    is_valid = age.between(18, 120) & creatinine.between(
        *PLAUSIBLE_RANGES["creatinine"]
    )
    return F.when(is_valid, 142 * F.coalesce(*gender_terms) * 0.9938**age)


def baseline_kidney_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's baseline eGFR and KDIGO category, and flag impairment with no matching diagnosis.

    `uncoded_impairment` marks an eGFR below 60 without chronic kidney disease known at admission. Either that
    disease was never coded, or the injury began before the baseline and the labels will understate it.
    """
    layers = Layers.open(spark, data_dir)
    egfr = F.col("filtration_rate")
    category = F.coalesce(
        *(F.when(egfr >= min_egfr, name) for name, min_egfr in EGFR_CATEGORIES.items())
    )
    history = with_known_history(
        layers.periods, layers.raw["conditions"], layers.definitions
    )
    return (
        layers.stays.join(layers.baselines, "stay_id")
        .select(
            "stay_id",
            "baseline_creatinine",
            compute_egfr("baseline_creatinine").alias("filtration_rate"),
        )
        .withColumn("category", category)
        .join(history.select("stay_id", "history_ckd"), "stay_id")
        .withColumn(
            "uncoded_impairment",
            is_true(egfr < EGFR_CATEGORIES["G2"]) & (F.col("history_ckd") == 0),
        )
    )


def union_measurements(
    vitals: DataFrame, creatinine: DataFrame, urine: DataFrame
) -> DataFrame:
    """Union vitals, creatinine and urine in long format: `stay_id`, `charttime`, `kind` and `value`."""
    return union_by_name(
        [
            vitals.selectExpr(
                "stay_id", "charttime", "vital_type AS kind", "valuenum AS value"
            ),
            creatinine.selectExpr(
                "stay_id", "charttime", "'creatinine' AS kind", "valuenum AS value"
            ),
            urine.selectExpr(
                "stay_id", "charttime", "'urine' AS kind", "urine_volume AS value"
            ),
        ]
    )


def aggregate_first_day_measures(
    measurements: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute `FIRST_DAY_MEASURES` for each stay with a reading in its first 24 hours (both bounds inclusive)."""
    admissions = periods.select("stay_id", "intime")
    agg_exprs = [
        F.expr(f"{agg_func}(value) FILTER (WHERE kind = '{kind}')").alias(name)
        for name, (agg_func, kind) in FIRST_DAY_MEASURES.items()
    ]
    first_day = interval_join(
        measurements,
        admissions,
        "stay_id",
        "charttime",
        "intime",
        F.col("intime") + DAY,
    )
    return first_day.groupBy("stay_id").agg(*agg_exprs)


def first_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the derived tables into one wide row per stay that summarises its first 24 hours."""
    layers = Layers.open(spark, data_dir).hold("creatinine")
    measurements = union_measurements(layers.vitals, layers.creatinine, layers.urine)
    static_columns = [
        "gender",
        "age",
        "admission_weight",
        "baseline_creatinine",
        "comorbidity_count",
    ]
    return (
        with_comorbidities(layers.stays, layers.comorbidities)
        .join(layers.baselines, "stay_id", "left")
        .join(
            aggregate_first_day_measures(measurements, layers.periods),
            "stay_id",
            "left",
        )
        .withColumn(
            "comorbidity_count", F.expr(" + ".join(layers.definitions.comorbidities))
        )
        .select("stay_id", *static_columns, *FIRST_DAY_MEASURES)
    )
