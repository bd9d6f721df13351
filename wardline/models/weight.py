"""Imputation of missing or implausible admission weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import PLAUSIBLE_RANGES
from wardline.features.course import PATIENT_FEATURES
from wardline.functions.columns import clamp, is_true
from wardline.models.fitting import fit_regression, with_prediction
from wardline.plans.labels import evaluate_aki_criteria
from wardline.plans.layers import Layers
from wardline.sources.scratch import materialize
from wardline.studies.onset import compare_onsets

_AGE = PATIENT_FEATURES["age"]
_MALE = PATIENT_FEATURES["male"]
_WEIGHT_TERMS = {
    "age": _AGE,
    "age_squared": f"pow({_AGE}, 2)",
    "male": _MALE,
    "male_age": f"({_MALE}) * {_AGE}",
}


def with_imputed_weight(stays: DataFrame) -> DataFrame:
    """Add the `imputed`, `predicted_weight` and `weight_used` columns to the cohort.

    Weights from 20 to 350 kg are valid. All others are imputed from a regression on gender and age, fitted to
    the valid weights. If there are no valid weights, the prediction is null. `stays` is read several times.
    """
    flagged_df = stays.withColumn(
        "imputed",
        ~is_true(F.col("admission_weight").between(*PLAUSIBLE_RANGES["weight"])),
    )
    valid_df = flagged_df.filter("NOT imputed")
    mean_weight = valid_df.agg(F.avg("admission_weight")).first()[0]
    if mean_weight is None:
        predicted_df = flagged_df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        predicted_df = with_prediction(
            fit_regression(
                valid_df, _WEIGHT_TERMS, F.col("admission_weight"), mean_weight
            ),
            flagged_df,
        )
    return (
        predicted_df.withColumn(
            "predicted_weight", clamp(F.col("prediction"), *PLAUSIBLE_RANGES["weight"])
        )
        .withColumn(
            "weight_used", F.expr("IF(imputed, predicted_weight, admission_weight)")
        )
        .drop("prediction")
    )


def weight_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or implausible admission weights so that the urine output criterion can be evaluated."""
    stays = with_imputed_weight(Layers.open(spark, data_dir).hold("stays").stays)
    return stays.select(
        "stay_id", "admission_weight", "imputed", "predicted_weight", "weight_used"
    )


def onsets_with_imputed_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare AKI onsets before and after imputation to find those missed or delayed by an invalid weight."""
    all_layers = Layers.open(spark, data_dir).hold("stays")
    imputed_stays = materialize(with_imputed_weight(all_layers.stays).filter("imputed"))
    layers = all_layers.only(imputed_stays).hold("creatinine", "urine")
    charted_criteria, imputed_criteria = (
        evaluate_aki_criteria(
            layers.creatinine, layers.urine, stays, layers.definitions
        )
        for stays in (
            imputed_stays,
            imputed_stays.withColumn("admission_weight", F.col("weight_used")),
        )
    )
    weights = imputed_stays.select("stay_id", "admission_weight", "weight_used")
    return weights.join(compare_onsets(charted_criteria, imputed_criteria), "stay_id")
