"""AKI cohort analyses: incidence, survival and census by care unit, demographics and diagnoses."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.features.admission import (
    union_measurements,
    aggregate_first_day_measures,
    with_comorbidities,
)
from wardline.functions.times import HOUR, truncate_to_day, count_started_intervals
from wardline.operators.expand import count_duplicates, split_by_day
from wardline.operators.frames import create_literal_df
from wardline.operators.joins import broadcast_or_salted_join
from wardline.operators.ranks import compute_roc_auc
from wardline.plans.derive import with_demographics
from wardline.plans.layers import Layers
from wardline.plans.rules import summarize_patient_families
from wardline.sources.scratch import materialize
from wardline.studies.onset import IN_STAY, labelled_stays, get_stays_at_risk

CUBE_DIMENSIONS = ("care_unit", "gender", "age_band", "history_ckd")
MARKERS = (
    "age",
    "admission_weight",
    "heart_rate_max",
    "map_min",
    "bun_max",
    "creatinine_max",
    "urine_total",
)
# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def aki_incidence_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AKI incidence among labelled stays by care unit, gender, age band and chronic kidney disease.

    All subtotals are included. `totals` is the grouping ID as a bit string, with '1' for each rolled-up
    dimension, which distinguishes a subtotal from a null value.
    """
    layers = Layers.open(spark, data_dir)
    stays = with_demographics(labelled_stays(layers.findings), layers.raw["patients"])
    return (
        with_comorbidities(stays, layers.comorbidities)
        .join(layers.periods.select("stay_id", "care_unit"), "stay_id")
        .withColumn("age_band", F.expr("age - pmod(age, 10)"))
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.lpad(F.bin(F.grouping_id()), len(CUBE_DIMENSIONS), "0").alias("totals"),
            F.count("*").alias("stays"),
            F.count_distinct("patient_id").alias("patients"),
            F.count("onset_time").alias("aki_stays"),
        )
        .selectExpr(
            "totals",
            *CUBE_DIMENSIONS,
            "stays",
            "patients",
            "aki_stays",
            "aki_stays / stays AS incidence",
        )
    )


def diagnosis_aki_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AKI odds ratio and 95% confidence interval for each diagnosis family among labelled stays.

    Both add 0.5 to each cell of the 2x2 table (the Haldane-Anscombe correction) to handle zero counts.
    Unexposed counts are derived by subtraction to avoid a cross join of stays and families.
    """
    layers = Layers.open(spark, data_dir)
    rules = layers.raw["diagnosis_rules"]
    patient_stay_counts = materialize(
        labelled_stays(layers.findings)
        .groupBy("patient_id")
        .agg(
            F.count("onset_time").alias("aki"),
            F.count_if(F.isnull("onset_time")).alias("free"),
        )
    )
    totals = patient_stay_counts.selectExpr(
        "coalesce(sum(aki), 0) AS aki", "coalesce(sum(free), 0) AS free"
    ).first()
    exposed = (
        summarize_patient_families(layers.raw["conditions"], rules)
        .join(patient_stay_counts, "patient_id")
        .groupBy("family")
        .agg(F.sum("aki").alias("exposed_aki"), F.sum("free").alias("exposed_free"))
    )
    counts = (
        rules.select("family")
        .distinct()
        .join(exposed, "family", "left")
        .fillna(0)
        .withColumns(
            {
                f"unexposed_{outcome}": totals[outcome] - F.col(f"exposed_{outcome}")
                for outcome in ("aki", "free")
            }
        )
    )
    a, b, c, d = (
        F.col(name) + 0.5
        for name in ("exposed_aki", "exposed_free", "unexposed_aki", "unexposed_free")
    )
    odds_ratio = a * d / (b * c)
    log_margin = Z_95 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    return counts.withColumns(
        {
            "odds_ratio": odds_ratio,
            "ci_low": odds_ratio * F.exp(-log_margin),
            "ci_high": odds_ratio * F.exp(log_margin),
        }
    )


def aki_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AKI-free survival by hour, stratified by chronic kidney disease.

    Uses the Kaplan-Meier estimator over the labelled stays, censored at discharge. Stays are pre-aggregated
    by hour, so the window functions process one row per hour rather than one per stay.
    """
    layers = Layers.open(spark, data_dir)
    stays = labelled_stays(layers.findings)
    stay_hour = count_started_intervals("intime", "coalesce(onset_time, outtime)", HOUR)
    ckd_window = Window.partitionBy("history_ckd")
    return (
        with_comorbidities(stays, layers.comorbidities)
        .groupBy("history_ckd", stay_hour.alias("stay_hour"))
        .agg(
            F.count("onset_time").alias("onsets"),
            F.count_if(F.isnull("onset_time")).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.expr("sum(onsets + censored)").over(
                ckd_window.orderBy(F.desc("stay_hour"))
            ),
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - onsets / at_risk")).over(
                ckd_window.orderBy("stay_hour")
            ),
        )
        .select("history_ckd", "stay_hour", "at_risk", "onsets", "censored", "survival")
    )


def daily_unit_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays, admissions, bed hours and stays with a positive label per care unit and UTC day."""
    layers = Layers.open(spark, data_dir)
    aki_days = (
        layers.findings.filter(f"is_aki AND {IN_STAY}")
        .select("stay_id", truncate_to_day("charttime").alias("day"), "is_aki")
        .distinct()
    )
    return (
        split_by_day(layers.periods, "intime", "outtime")
        .join(aki_days, ["stay_id", "day"], "left")
        .groupBy("care_unit", F.col("day").alias("census_day"))
        .agg(
            F.count("*").alias("stays_present"),
            F.count_if(truncate_to_day("intime") == F.col("day")).alias("admissions"),
            F.sum("hours").alias("bed_hours"),
            F.count("is_aki").alias("aki_stays"),
        )
    )


def find_frequent_combinations(
    patients: DataFrame, min_patients: int = 3, support_denominator: int = 50
) -> DataFrame:
    """Find sets of families shared by at least `min_patients`, with support of at least 1 / `support_denominator`.

    `patients` has one row per patient, with the distinct families in `basket` and a boolean `injured`, and is
    scanned several times. FP-growth mines the frequent itemsets. AKI patients are then counted per distinct
    basket, and each basket is compared only with itemsets whose first family it contains.
    """
    total_patients = patients.count()
    # Subtract 0.5 so that floating-point rounding of the support cannot shift the cutoff.
    count_threshold = (
        max(min_patients, math.ceil(total_patients / support_denominator)) - 0.5
    )
    fp_growth = FPGrowth(
        itemsCol="basket",
        minSupport=count_threshold / max(total_patients, count_threshold),
    )
    itemsets = materialize(
        fp_growth.fit(patients)
        .freqItemsets.filter(F.col("freq") > count_threshold)
        .selectExpr(
            "array_min(items) AS family",
            "sort_array(items) AS families",
            "freq AS patients",
        )
    )
    aki_baskets = count_duplicates(patients.filter("injured"), "basket").withColumn(
        "family", F.explode("basket")
    )
    aki_counts = (
        broadcast_or_salted_join(aki_baskets, itemsets, ["family"], spread_by="basket")
        .filter("forall(families, name -> array_contains(basket, name))")
        .groupBy("families")
        .agg(F.sum("copies").alias("aki_patients"))
    )
    return itemsets.join(aki_counts, "families", "left").select(
        "families",
        F.size("families").alias("set_size"),
        "patients",
        (F.col("patients") / total_patients).alias("support"),
        F.zeroifnull("aki_patients").alias("aki_patients"),
    )


def frequent_family_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of diagnosis families and count the AKI patients for each."""
    layers = Layers.open(spark, data_dir)
    baskets = (
        summarize_patient_families(
            layers.raw["conditions"], layers.raw["diagnosis_rules"]
        )
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_list("family")).alias("basket"))
    )
    aki_patients = (
        layers.findings.filter(f"is_aki AND {IN_STAY}")
        .selectExpr("patient_id", "is_aki AS injured")
        .distinct()
    )
    return find_frequent_combinations(
        materialize(baskets.join(aki_patients, "patient_id", "left"))
    )


def marker_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each first-day marker as a univariate predictor of later AKI.

    `auc` is exact and is not adjusted for direction, so a marker whose low values predict AKI scores below 0.5.
    """
    layers = Layers.open(spark, data_dir).hold("creatinine", "urine")
    measurements = union_measurements(
        layers.vital_values, layers.creatinine, layers.urine
    )
    marker_values = (
        with_demographics(get_stays_at_risk(layers.findings), layers.raw["patients"])
        .join(
            aggregate_first_day_measures(measurements, layers.periods),
            "stay_id",
            "left",
        )
        .unpivot("later_aki", list(MARKERS), "marker", "value")
    )
    markers = create_literal_df(
        spark, ({"marker": marker} for marker in MARKERS), "marker string"
    )
    auc_scores = compute_roc_auc(marker_values, ["marker"], "value", "later_aki")
    return markers.join(auc_scores, "marker", "left").fillna(
        0, subset=["cases", "controls"]
    )
