"""Measure how many AKI findings are caused by dirty input, which the silver tables use without validation."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import PLAUSIBLE_RANGES
from wardline.functions.codes import has_item
from wardline.functions.columns import is_non_empty
from wardline.operators.joins import adaptive_skew_join
from wardline.plans.derive import match_to_stays
from wardline.plans.flatten import parse_readings
from wardline.plans.incremental import is_not_withdrawn, latest_versions
from wardline.plans.labels import evaluate_aki_criteria
from wardline.plans.layers import Layers
from wardline.studies.onset import compare_onsets

# Conversion factors to kg, mg/dL and mL. A reading without a unit is assumed to be in the standard unit.
UNIT_FACTORS = {
    "weight": {"kg": 1.0, "lb": 0.45359237},
    "creatinine": {"mg/dl": 1.0, "µmol/l": 1 / 88.42, "umol/l": 1 / 88.42},
    "urine": {"ml": 1.0, "l": 1000.0},
}


def convert_to_standard_unit(
    readings_df: DataFrame, measurement_type: str
) -> DataFrame:
    """Convert `valuenum` to the standard unit, dropping readings with an implausible value or unknown unit."""
    factors = [
        F.when(F.lower(F.trim("unit")) == unit, factor)
        for unit, factor in UNIT_FACTORS[measurement_type].items()
    ]
    converted_value = F.col("valuenum") * F.coalesce(
        F.when(F.isnull("unit"), 1.0), *factors
    )
    return readings_df.withColumn("valuenum", converted_value).filter(
        F.col("valuenum").between(*PLAUSIBLE_RANGES[measurement_type])
    )


def build_cleaned_findings(layers: Layers) -> DataFrame:
    """Evaluate the AKI criteria on cleaned readings.

    Items are matched by exact code, and re-sent records are deduplicated. Only the latest version of a lab result
    is used, and it is dropped if that version is withdrawn or recoded to another item. A weight is dropped if its
    patient differs from the stay's patient. Units are standardized, and implausible values are filtered out.
    """
    raw, definitions = layers.raw, layers.definitions

    def load_distinct_readings(
        table: str, item_ids: Collection[str], *extra_columns: str
    ) -> DataFrame:
        matched_df = raw[table].filter(has_item("code", item_ids, whole_codes=True))
        return parse_readings(
            matched_df, "id", "stay_id", "charttime", "valuenum", "unit", *extra_columns
        ).distinct()

    stay_patients_df = layers.periods.selectExpr("stay_id", "patient_id AS owner")
    joined_weights_df = adaptive_skew_join(
        load_distinct_readings("chartevents", definitions.weight_items, "patient_id"),
        stay_patients_df,
        ["stay_id"],
    )
    weights_df = convert_to_standard_unit(
        joined_weights_df.filter(
            "(nullif(patient_id, '') != nullif(owner, '')) IS NOT TRUE"
        ),
        "weight",
    )
    urine_df = convert_to_standard_unit(
        load_distinct_readings("outputevents", definitions.urine_items), "urine"
    )

    is_creatinine = has_item("code", definitions.creatinine_items, whole_codes=True)
    labs_df = raw["labevents"]
    lab_versions_df = adaptive_skew_join(
        labs_df,
        labs_df.filter(is_creatinine).select("id").distinct(),
        ["id"],
        "left_semi",
    )
    lab_columns = (
        "id",
        "code",
        "patient_id",
        "item_code",
        "charttime",
        "valuenum",
        "unit",
        "status",
        "issued_at",
    )
    latest_labs_df = latest_versions(parse_readings(lab_versions_df, *lab_columns))
    creatinine_df = convert_to_standard_unit(
        latest_labs_df.filter(is_not_withdrawn() & is_creatinine), "creatinine"
    )

    mean_weights_df = weights_df.groupBy("stay_id").agg(
        F.avg("valuenum").alias("admission_weight")
    )
    return evaluate_aki_criteria(
        match_to_stays(creatinine_df, layers.periods, definitions).withColumnRenamed(
            "fitting_stay", "stay_id"
        ),
        urine_df.filter(is_non_empty("stay_id")).withColumnRenamed(
            "valuenum", "urine_volume"
        ),
        layers.periods.join(mean_weights_df, "stay_id", "left"),
        definitions,
    )


def onsets_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each labelled stay's AKI onset is lost, gained or moved after cleaning the readings."""
    layers = Layers.open(spark, data_dir)
    return compare_onsets(layers.findings, build_cleaned_findings(layers))
