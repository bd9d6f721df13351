"""DataFrame transformations that build the cohort, measurement series and comorbidity flags.

`periods` is any DataFrame with one row per stay and the columns `stay_id`, `patient_id`, `intime` and `outtime`.
Duplicate rows, zeros and negative values are preserved throughout, and status and unit are ignored.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.definitions import DEFAULT_DEFINITIONS, Definitions
from wardline.functions.codes import family_flags, has_item, match_item_name
from wardline.functions.columns import is_non_empty
from wardline.operators.frames import union_by_name
from wardline.operators.joins import interval_join, adaptive_skew_join
from wardline.plans.flatten import parse_conditions, parse_patients, parse_readings


def select_item_readings(
    raw_df: DataFrame,
    item_codes: Collection[str],
    definitions: Definitions,
    *columns: str,
) -> DataFrame:
    """Select `columns` and `valuenum` from readings that match `item_codes` and have a non-null value.

    The item filter runs on the raw text first, so only matching rows are parsed.
    """
    item_readings = raw_df.filter(has_item("code", item_codes, definitions.whole_codes))
    return parse_readings(item_readings, *columns, "valuenum").filter(
        "valuenum IS NOT NULL"
    )


def match_to_stays(
    readings: DataFrame,
    periods: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
    how: str = "inner",
) -> DataFrame:
    """Interval-join readings to their patient's stays, from admission minus the lookback to discharge.

    Adds `fitting_stay` (the matched stay id) and its `intime`. A reading can match several stays if their
    intervals overlap.
    """
    stays = periods.selectExpr(
        "stay_id AS fitting_stay", "patient_id", "intime", "outtime"
    )
    lookback_start = F.col("intime") - definitions.lookback
    return interval_join(
        readings, stays, "patient_id", "charttime", lookback_start, "outtime", how
    ).drop("outtime")


def filter_within_stay(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep readings charted during the stay they reference, and add its `intime` and `outtime`."""
    stays = periods.select("stay_id", "intime", "outtime")
    return interval_join(readings, stays, "stay_id", "charttime", "intime", "outtime")


def select_weight_readings(
    chart_events: DataFrame, definitions: Definitions = DEFAULT_DEFINITIONS
) -> DataFrame:
    """Select `stay_id` and `valuenum` for every admission weight, regardless of chart time."""
    return select_item_readings(
        chart_events, definitions.weight_items, definitions, "stay_id"
    )


def with_weight(
    stays: DataFrame,
    chart_events: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Add `admission_weight`, the mean of each stay's admission weights."""
    mean_weight = F.avg("valuenum").alias("admission_weight")
    return stays.join(
        select_weight_readings(chart_events, definitions)
        .groupBy("stay_id")
        .agg(mean_weight),
        "stay_id",
        "left",
    )


def with_demographics(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient's `gender` and `age` at `intime` to each stay.

    Age is the difference in calendar years, so it is one too high for admissions before that year's birthday.
    """
    enriched_stays = adaptive_skew_join(
        stays, parse_patients(patients), ["patient_id"], "left"
    )
    return enriched_stays.selectExpr(
        *stays.columns, "gender", "bigint(year(intime) - year(birth_date)) AS age"
    )


def build_stay_cohort(
    patients: DataFrame,
    periods: DataFrame,
    chart_events: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Return every stay with the patient's gender, age and mean admission weight."""
    stays = with_weight(with_demographics(periods, patients), chart_events, definitions)
    return stays.select(
        "stay_id",
        "patient_id",
        "gender",
        "age",
        "intime",
        "outtime",
        "admission_weight",
    )


def build_creatinine_series(
    lab_events: DataFrame,
    periods: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Return one row per creatinine result and matching stay, ignoring the result's encounter reference."""
    results = select_item_readings(
        lab_events, definitions.creatinine_items, definitions, "patient_id", "charttime"
    )
    matched_results = match_to_stays(results, periods, definitions)
    return matched_results.selectExpr(
        "fitting_stay AS stay_id", "patient_id", "charttime", "valuenum"
    )


def build_urine_series(
    output_events: DataFrame, definitions: Definitions = DEFAULT_DEFINITIONS
) -> DataFrame:
    """Return urine volumes with a non-empty `stay_id`. The stay need not exist, and `charttime` may be null."""
    volumes = select_item_readings(
        output_events, definitions.urine_items, definitions, "stay_id", "charttime"
    )
    return volumes.filter(is_non_empty("stay_id")).withColumnRenamed(
        "valuenum", "urine_volume"
    )


def is_baseline_candidate(definitions: Definitions = DEFAULT_DEFINITIONS) -> Column:
    """Return whether `charttime` falls within the baseline window around `intime`."""
    intime = F.col("intime")
    return F.col("charttime").between(
        intime - definitions.lookback, intime + definitions.baseline_grace
    )


def build_creatinine_baselines(
    creatinine: DataFrame,
    periods: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Return each stay's earliest creatinine in the baseline window, breaking ties by lowest value."""
    admissions = periods.select("stay_id", "intime")
    return (
        adaptive_skew_join(creatinine, admissions, ["stay_id"])
        .filter(is_baseline_candidate(definitions))
        .groupBy("stay_id")
        .agg(F.expr("min(struct(charttime, valuenum)).valuenum AS baseline_creatinine"))
    )


def select_vital_readings(
    readings: DataFrame, definitions: Definitions, *columns: str
) -> DataFrame:
    """Filter raw readings to vital signs and select `columns`, `vital_type` and `valuenum`."""
    vital_items = definitions.vital_items
    classified_readings = readings.withColumn(
        "vital_type", match_item_name("code", vital_items, definitions.whole_codes)
    )
    return select_item_readings(
        classified_readings, vital_items.values(), definitions, *columns, "vital_type"
    )


def build_vital_series(
    readings: DataFrame,
    periods: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Build per-stay heart rate, mean arterial pressure and urea nitrogen series from raw chart and lab rows.

    Each reading fans out to one row per matching stay. It keeps its own `stay_id`, falling back to the matched
    stay's when null. An unmatched reading appears once if it has a `stay_id`. Rows with an empty `stay_id` are dropped.
    """
    vitals = select_vital_readings(
        readings, definitions, "patient_id", "stay_id", "charttime"
    )
    return (
        match_to_stays(vitals, periods, definitions, how="left")
        .selectExpr(
            "coalesce(stay_id, fitting_stay) AS stay_id",
            "charttime",
            "valuenum",
            "vital_type",
        )
        .filter("stay_id != ''")
    )


def build_vitals_without_fanout(
    readings: DataFrame,
    periods: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Return the rows of `build_vital_series` without fanning out readings that already have a `stay_id`.

    Only the few readings without an encounter are joined, which avoids a shuffle for nearly all rows.
    """
    encounter_vitals = select_vital_readings(
        readings.filter("encounter IS NOT NULL"), definitions, "stay_id", "charttime"
    )
    time_matched_vitals = build_vital_series(
        readings.filter("encounter IS NULL"), periods, definitions
    )
    return union_by_name(
        [time_matched_vitals, encounter_vitals.filter("stay_id != ''")]
    )


def comorbidity_flags(
    conditions: DataFrame, definitions: Definitions = DEFAULT_DEFINITIONS
) -> DataFrame:
    """Build a 0/1 flag per diagnosis family for each `patient_id` with a diagnosis, including null and empty ids.

    Dates are ignored, so a flag may come from a diagnosis made after a stay.
    """
    diagnoses = parse_conditions(conditions, "patient_id", "icd_system", "icd_code")
    return diagnoses.groupBy("patient_id").agg(*family_flags(definitions.comorbidities))
