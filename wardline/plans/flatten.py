"""Flatten raw records into typed rows. Each input row produces one output row, with no shuffle.

Ids, codes and units are preserved verbatim, and timestamps are normalised to UTC. Malformed values become null
instead of raising. Each field costs a regex evaluation, so the `parse_` functions take the columns to extract.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.cells import (
    extract_entry,
    extract_first_code,
    extract_quantity_value,
    extract_reference_id,
)
from wardline.functions.columns import evaluate_once
from wardline.functions.times import read_time
from wardline.operators.frames import union_by_name
from wardline.sources.raw import OBSERVATION_TABLES, RawTables

Fields = Mapping[str, Callable[[], Column]]

_ENCOUNTER_FIELDS: Fields = {
    "patient_id": lambda: extract_reference_id("subject"),
    "intime": lambda: read_time("period_start"),
    "outtime": lambda: read_time("period_end"),
}
_READING_FIELDS: Fields = {
    "patient_id": lambda: extract_reference_id("subject"),
    "stay_id": lambda: extract_reference_id("encounter"),
    "charttime": lambda: read_time("effectivedatetime"),
    "valuenum": lambda: extract_quantity_value("valuequantity"),
    "unit": lambda: extract_entry("valuequantity", "unit"),
    "item_code": lambda: extract_first_code("code"),
    "issued_at": lambda: read_time("issued"),
}
_CONDITION_FIELDS: Fields = {
    "patient_id": lambda: extract_reference_id("subject"),
    "icd_system": lambda: extract_entry("code", "system"),
    "icd_code": lambda: extract_first_code("code"),
    "recorded_at": lambda: read_time("recordeddate"),
}
_MEDICATION_FIELDS: Fields = {
    "patient_id": lambda: extract_reference_id("subject"),
    "stay_id": lambda: extract_reference_id("context"),
    "drug_code": lambda: extract_first_code("medicationcodeableconcept"),
    "start_time": lambda: read_time("period_start"),
    "end_time": lambda: read_time("period_end"),
    "dose": lambda: extract_quantity_value("dosage"),
    "dose_unit": lambda: extract_entry("dosage", "unit"),
}


def _parse_fields(
    raw_df: DataFrame, field_parsers: Fields, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` in order, parsing those in `field_parsers` and passing the rest through."""
    passthrough_columns = [name for name in columns if name not in field_parsers]
    parsed_fields = evaluate_once(
        **{name: field_parsers[name]() for name in columns if name in field_parsers}
    )
    return raw_df.select(*passthrough_columns, parsed_fields).select(*columns)


def parse_patients(patients: DataFrame) -> DataFrame:
    """Parse patient records into `patient_id`, `gender`, `birth_date` and `death_time`."""
    return patients.select(
        F.col("id").alias("patient_id"),
        "gender",
        read_time("birthdate").alias("birth_date"),
        read_time("deceaseddatetime").alias("death_time"),
    )


def parse_encounters(encounters: DataFrame) -> DataFrame:
    """Parse `stay_id`, `patient_id`, `intime`, `outtime` and `care_unit`. Inverted periods are not corrected."""
    bounds = {f"period_{key}": extract_entry("period", key) for key in ("start", "end")}
    # Few jobs use `care_unit`, so keep it outside `evaluate_once`, where Spark can prune it.
    stays = encounters.withColumns(
        {
            "stay_id": F.col("id"),
            "care_unit": extract_reference_id("location"),
            **bounds,
        }
    )
    return _parse_fields(
        stays, _ENCOUNTER_FIELDS, ["stay_id", *_ENCOUNTER_FIELDS, "care_unit"]
    )


def parse_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Select the requested parsed fields or raw columns from chart, lab or output records.

    Available fields are `patient_id`, `stay_id`, `charttime`, `valuenum`, `unit`, `item_code` and `issued_at`.
    """
    return _parse_fields(readings, _READING_FIELDS, columns)


def parse_conditions(conditions: DataFrame, *columns: str) -> DataFrame:
    """Select the requested parsed fields or raw columns from condition records.

    Available fields are `patient_id`, `icd_system`, `icd_code` and `recorded_at`. Only the first system and
    the first code in each record are extracted; later codings are ignored.
    """
    return _parse_fields(conditions, _CONDITION_FIELDS, columns)


def parse_medications(medications: DataFrame, *columns: str) -> DataFrame:
    """Select the requested parsed fields or raw columns from dose and infusion records.

    Available fields are `patient_id`, `stay_id`, `drug_code`, `start_time`, `end_time`, `dose` and `dose_unit`.
    A record without a period is a single dose, with `effectivedatetime` as both its start and end time.
    """
    single_dose_time = F.when(F.isnull("effectiveperiod"), F.col("effectivedatetime"))
    bounds = {
        f"period_{key}": single_dose_time.otherwise(
            extract_entry("effectiveperiod", key)
        )
        for key in ("start", "end")
    }
    return _parse_fields(medications.withColumns(bounds), _MEDICATION_FIELDS, columns)


def union_observations(
    raw_tables: RawTables, tables: Sequence[str] = OBSERVATION_TABLES
) -> DataFrame:
    """Union the raw observation tables, adding the table name as a `source` column."""
    return union_by_name(
        raw_tables[table].withColumn("source", F.lit(table)) for table in tables
    )


def flatten_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw patient records into typed demographics."""
    return parse_patients(RawTables(spark, data_dir)["patients"])


def flatten_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw encounters into one period per stay, with its patient and care unit."""
    return parse_encounters(RawTables(spark, data_dir)["encounters"])


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union chart, lab and output records into one table of typed readings."""
    return parse_readings(
        union_observations(RawTables(spark, data_dir)), "source", "id", *_READING_FIELDS
    )


def flatten_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one coded diagnosis from every raw condition record."""
    return parse_conditions(
        RawTables(spark, data_dir)["conditions"], "id", *_CONDITION_FIELDS
    )


def flatten_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten single doses and infusions into periods with a drug code and dose."""
    return parse_medications(
        RawTables(spark, data_dir)["medications"], "id", *_MEDICATION_FIELDS
    )
