"""Classify readings and diagnoses using rule tables, so new items and families need no code changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.cells import extract_codes
from wardline.functions.columns import is_non_empty
from wardline.operators.joins import broadcast_or_salted_join
from wardline.operators.ranks import get_first_per_key
from wardline.plans.flatten import parse_conditions, parse_readings, union_observations
from wardline.sources.raw import RawTables
from wardline.sources.scratch import materialize


def with_item_rule(readings_df: DataFrame, item_rules_df: DataFrame) -> DataFrame:
    """Join each raw reading to its matching rule with the lowest `rule_id`, dropping unmatched readings.

    A rule matches if its `item_code` equals any code of the reading. Its `unit` is renamed to `expected_unit`.
    The `code` column has low cardinality, so the rule is resolved once per distinct value, which avoids
    regrouping the readings.
    """
    codes_df = (
        readings_df.select("code")
        .distinct()
        .withColumn("item_code", F.explode(extract_codes("code")))
    )
    rules_df = item_rules_df.withColumnRenamed("unit", "expected_unit")
    matches_df = broadcast_or_salted_join(
        codes_df, rules_df, ["item_code"], spread_by="code"
    )
    rule_lookup_df = materialize(
        get_first_per_key(matches_df, ["code"], ["rule_id"]).drop("item_code")
    )
    return broadcast_or_salted_join(
        readings_df, rule_lookup_df, ["code"], spread_by="id"
    )


def classify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and classify readings using the `item_rules` table, matching exact codes instead of substrings."""
    raw = RawTables(spark, data_dir)
    matched_df = with_item_rule(union_observations(raw), raw["item_rules"])
    return parse_readings(
        matched_df,
        "source",
        "id",
        "charttime",
        "valuenum",
        "unit",
        "rule_id",
        "measure",
    )


def with_family(
    diagnoses_df: DataFrame, diagnosis_rules_df: DataFrame, spread_by: str
) -> DataFrame:
    """Return one row per distinct diagnosis row and matching `family`.

    A diagnosis matches a family if, for any of the family's rules, `icd_system` ends with `system_suffix` and
    `icd_code` starts with `code_prefix`. Codes are truncated to each distinct prefix length to allow an equi-join.
    """
    rules_df = diagnosis_rules_df.select("family", "system_suffix", "code_prefix")
    prefix_lengths = rules_df.agg(F.collect_set(F.length("code_prefix"))).first()[0]
    prefixes = F.array(
        *(F.substring("icd_code", 1, length) for length in sorted(prefix_lengths))
    ).cast("array<string>")
    candidates_df = diagnoses_df.withColumn(
        "code_prefix", F.explode(F.array_distinct(prefixes))
    )
    return (
        broadcast_or_salted_join(candidates_df, rules_df, ["code_prefix"], spread_by)
        .filter("endswith(icd_system, system_suffix)")
        .select(*diagnoses_df.columns, "family")
        .distinct()
    )


def summarize_patient_families(
    conditions_df: DataFrame, diagnosis_rules_df: DataFrame
) -> DataFrame:
    """Return the condition row count and earliest recorded time for each patient and diagnosis family."""
    diagnoses_df = (
        parse_conditions(
            conditions_df, "patient_id", "icd_system", "icd_code", "recorded_at"
        )
        .filter(is_non_empty("patient_id"))
        .groupBy("patient_id", "icd_system", "icd_code")
        .agg(F.count("*").alias("copies"), F.min("recorded_at").alias("recorded_at"))
    )
    return (
        with_family(diagnoses_df, diagnosis_rules_df, spread_by="patient_id")
        .groupBy("patient_id", "family")
        .agg(
            F.sum("copies").alias("condition_rows"),
            F.min("recorded_at").alias("first_recorded"),
        )
    )


def diagnosis_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map patients to the diagnosis families defined in the `diagnosis_rules` table."""
    raw = RawTables(spark, data_dir)
    return summarize_patient_families(raw["conditions"], raw["diagnosis_rules"])
