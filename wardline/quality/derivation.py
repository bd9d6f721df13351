"""Audit which records the silver transformation rules select, drop, duplicate or miss."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.definitions import COMORBIDITIES, NARROW_COMORBIDITIES, Definitions
from wardline.functions.cells import extract_codes
from wardline.functions.codes import family_flag, has_item
from wardline.functions.columns import evaluate_once, is_non_empty, is_true
from wardline.functions.times import HOUR, time_block_index, elapsed
from wardline.operators.expand import count_duplicates
from wardline.operators.frames import create_literal_df, union_by_name
from wardline.plans.derive import match_to_stays
from wardline.plans.flatten import parse_conditions, parse_readings, union_observations
from wardline.plans.labels import evaluate_urine_criterion
from wardline.plans.layers import SILVER_TABLES, Layers
from wardline.sources.raw import RawTables

# Per series, the disposition (`fate`) of a reading with a non-null value, based on its own `stay_id`.
_STAY_RULES = {
    "creatinine": "'per_stay'",
    "urine": "IF(stay_id != '', 'once', 'no_stay')",
    "vitals": "IF(stay_id IS NULL, 'per_named_stay', IF(stay_id != '', 'per_stay_or_once', 'no_stay'))",
}
# The number of silver rows a reading produces, aggregated over its matching stays.
_ROWS_PER_READING_SQL = """CASE fate
    WHEN 'once' THEN 1
    WHEN 'per_stay' THEN count(intime)
    WHEN 'per_named_stay' THEN count_if(fitting_stay != '')
    WHEN 'per_stay_or_once' THEN greatest(count(intime), 1)
    ELSE 0
END"""
_CATEGORY_PREDICATES = {
    "other_item_rows": "fate = 'other_item'",
    "no_value_rows": "fate = 'no_value'",
    "no_stay_rows": "fate NOT IN ('other_item', 'no_value') AND rows_each = 0",
    "kept_rows": "rows_each > 0",
}


def item_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare substring and exact match counts per item ID to reveal false positives from substring matching."""
    layers = Layers.open(spark, data_dir)
    raw, definitions = layers.raw, layers.definitions
    vital_item_ids = tuple(definitions.vital_items.values())
    item_ids_by_source = {
        "chartevents": definitions.weight_items + vital_item_ids,
        "labevents": definitions.creatinine_items + vital_item_ids,
        "outputevents": definitions.urine_items,
    }
    return union_by_name(
        _count_item_matches(source, raw[source], item_ids)
        for source, item_ids in item_ids_by_source.items()
    )


def _count_item_matches(
    source: str, readings_df: DataFrame, item_ids: Collection[str]
) -> DataFrame:
    count_structs = [
        F.struct(
            F.lit(source).alias("source"),
            F.lit(item_id).alias("item_id"),
            F.count_if(F.col("code").contains(item_id)).alias("substring_rows"),
            F.count_if(F.array_contains("codes", item_id)).alias("exact_rows"),
            F.count_if(F.get("codes", 0) == item_id).alias("first_code_rows"),
        )
        for item_id in item_ids
    ]
    matched_df = readings_df.filter(has_item("code", item_ids)).select(
        "code", evaluate_once(codes=extract_codes("code"))
    )
    return matched_df.agg(F.array(*count_structs).alias("counts")).select(
        F.inline("counts")
    )


def comorbidity_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients with each comorbidity flag under narrow, standard and lenient matching.

    Narrow matching uses no prefix lists or ranges. Lenient matching ignores case and dots.
    """
    diagnoses_df = (
        parse_conditions(
            RawTables(spark, data_dir)["conditions"],
            "patient_id",
            "icd_system",
            "icd_code",
        )
        .filter(is_non_empty("patient_id"))
        .selectExpr(
            "*",
            "lower(icd_system) AS folded_system",
            "upper(replace(icd_code, '.', '')) AS folded_code",
        )
    )
    variants = {
        "narrow": (NARROW_COMORBIDITIES, "icd_system", "icd_code"),
        "standard": (COMORBIDITIES, "icd_system", "icd_code"),
        "lenient": (COMORBIDITIES, "folded_system", "folded_code"),
    }
    patient_flags_df = diagnoses_df.groupBy("patient_id").agg(
        *(
            F.max(family_flag(family, system_column, code_column)).alias(
                f"{variant}_{flag}"
            )
            for variant, (families, system_column, code_column) in variants.items()
            for flag, family in families.items()
        )
    )
    count_structs = [
        F.struct(
            F.lit(flag).alias("flag"),
            *(
                F.expr(f"count_if({variant}_{flag} = 1) AS {variant}_patients")
                for variant in variants
            ),
        )
        for flag in COMORBIDITIES
    ]
    return patient_flags_df.agg(F.array(*count_structs).alias("counts")).select(
        F.inline("counts")
    )


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw readings and the three silver time series.

    Each reading is either kept or dropped for having another item, no value or no stay. `extra_rows` counts the
    fan-out from readings that match multiple stays. The raw tables are scanned only once. If a series is stored
    and up to date, `silver_rows` is its actual row count; otherwise it is the count a rebuild would produce.
    """
    layers = Layers.open(spark, data_dir)
    reading_counts_df = _count_readings_by_disposition(layers.raw, layers.definitions)
    fanout_df = (
        match_to_stays(
            reading_counts_df, layers.periods, layers.definitions, how="left"
        )
        .groupBy(*reading_counts_df.columns)
        .agg(F.expr(f"{_ROWS_PER_READING_SQL} AS rows_each"))
    )
    stored_series = [series for series in _STAY_RULES if layers.is_stored(series)]
    stored_count_dfs = [
        getattr(layers, series).selectExpr(
            f"'{series}' AS series", "count(*) AS stored"
        )
        for series in stored_series
    ]
    table_name_rows = [
        {"series": series, "table_name": SILVER_TABLES[series], "copies": 0}
        for series in _STAY_RULES
    ]
    table_names_df = create_literal_df(
        spark,
        table_name_rows,
        "series string, table_name string, copies bigint, stored bigint",
    )
    return (
        union_by_name([fanout_df, table_names_df, *stored_count_dfs])
        .groupBy("series")
        .agg(
            F.expr("max(table_name) AS table_name"),
            F.expr("sum(copies) AS raw_rows"),
            *(
                F.expr(f"sum(IF({predicate}, copies, 0)) AS {category}")
                for category, predicate in _CATEGORY_PREDICATES.items()
            ),
            F.expr("coalesce(max(stored), sum(copies * rows_each), 0) AS silver_rows"),
        )
        .selectExpr(
            "table_name",
            "raw_rows",
            *_CATEGORY_PREDICATES,
            "silver_rows - kept_rows AS extra_rows",
            "silver_rows",
        )
    )


def _count_readings_by_disposition(
    raw: RawTables, definitions: Definitions
) -> DataFrame:
    """Count input readings by `series` and disposition (`fate`).

    `patient_id` and `charttime` are retained only for readings that need to be matched to stays.
    """
    series_inputs = {
        "creatinine": (["labevents"], definitions.creatinine_items),
        "urine": (["outputevents"], definitions.urine_items),
        "vitals": (["chartevents", "labevents"], definitions.vital_items.values()),
    }
    series_structs = [
        F.struct(
            F.when(F.col("source").isin(sources), series).alias("series"),
            (
                F.col("source").isin(sources)
                & is_true(has_item("code", item_ids, definitions.whole_codes))
            ).alias("picked"),
        )
        for series, (sources, item_ids) in series_inputs.items()
    ]
    candidates_df = (
        union_observations(raw)
        .select("*", F.inline(F.array(*series_structs)))
        .filter("series IS NOT NULL")
    )
    # Null out the raw columns of non-matching items to skip regex parsing on those rows.
    raw_columns = ("subject", "encounter", "effectivedatetime", "valuequantity")
    masked_df = candidates_df.withColumns(
        {column: F.expr(f"IF(picked, {column}, NULL)") for column in raw_columns}
    )
    series_cases_sql = " ".join(
        f"WHEN series = '{series}' THEN {rule}" for series, rule in _STAY_RULES.items()
    )
    disposition_sql = f"CASE WHEN NOT picked THEN 'other_item' WHEN valuenum IS NULL THEN 'no_value' {series_cases_sql} END"
    join_key_exprs = (
        f"IF(startswith(fate, 'per_'), {column}, NULL) AS {column}"
        for column in ("patient_id", "charttime")
    )
    dispositions_df = (
        parse_readings(
            masked_df,
            "series",
            "picked",
            "patient_id",
            "stay_id",
            "charttime",
            "valuenum",
        )
        .withColumn("fate", F.expr(disposition_sql))
        .selectExpr("series", "fate", *join_key_exprs)
    )
    return count_duplicates(dispositions_df, *dispositions_df.columns)


def urine_charting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List urine charting gaps longer than six hours, which the urine criterion treats as zero output.

    Each gap includes the volume and criterion result at its end. Such a gap cannot fit within a six-hour
    time block, so only the first and last readings of each block are compared.
    """
    layers = Layers.open(spark, data_dir)
    window_duration = layers.definitions.urine_span
    volumes_df = (
        layers.urine.filter("charttime IS NOT NULL")
        .groupBy("stay_id", "charttime")
        .agg(F.sum("urine_volume").alias("volume"))
    )
    time_blocks_df = volumes_df.groupBy(
        "stay_id", time_block_index("charttime", window_duration)
    ).agg(
        F.min("charttime").alias("charttime"),
        F.max("charttime").alias("last_time"),
        F.min_by("volume", "charttime").alias("span_volume"),
    )
    previous_time = F.lag("last_time").over(
        Window.partitionBy("stay_id").orderBy("charttime")
    )
    # After such a gap, the rolling window contains only the volume charted at the end of the gap.
    gaps_df = time_blocks_df.withColumn("gap_start", previous_time).filter(
        F.col("charttime") > F.col("gap_start") + window_duration
    )
    return evaluate_urine_criterion(
        gaps_df, layers.weighed_stays, layers.definitions
    ).select(
        "stay_id",
        "gap_start",
        F.col("charttime").alias("gap_end"),
        elapsed("gap_start", "charttime", HOUR).alias("gap_hours"),
        F.col("span_volume").alias("volume_after"),
        F.col("criteria_urine_output").alias("flagged_after"),
    )
