"""Data integrity checks: orphaned references, invalid stay periods and linked patient records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import DEFAULT_DEFINITIONS
from wardline.functions.cells import extract_reference_id, extract_reference_ids
from wardline.functions.columns import is_non_empty
from wardline.functions.times import MICROSECOND
from wardline.operators.components import connected_components
from wardline.operators.expand import count_duplicates
from wardline.operators.frames import create_literal_df, union_by_name
from wardline.operators.joins import adaptive_skew_join
from wardline.operators.measures import sum_measure
from wardline.operators.running import with_asof_aggregates
from wardline.plans.layers import Layers
from wardline.sources.raw import RawTables
from wardline.sources.scratch import materialize

# Maps each raw table to its (patient, stay) foreign key columns.
FOREIGN_KEY_COLUMNS = {
    "encounters": ("subject", None),
    "conditions": ("subject", None),
    "chartevents": ("subject", "encounter"),
    "labevents": ("subject", "encounter"),
    "outputevents": (None, "encounter"),
    "medications": ("subject", "context"),
}

_PERIOD_STATUS_SQL = """CASE
    WHEN intime IS NULL THEN 'no_start'
    WHEN outtime IS NULL THEN 'no_end'
    WHEN outtime < intime THEN 'inverted'
    ELSE 'ok'
END"""


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, orphaned and inconsistent patient and stay references.

    `other_patient_rows` counts rows whose patient differs from the patient of the stay they reference.
    """
    raw = RawTables(spark, data_dir)
    parent_keys_df = union_by_name(
        [
            raw["patients"].select(F.lit(True).alias("is_subject"), "id"),
            raw["encounters"].select(
                F.lit(False).alias("is_subject"),
                "id",
                _parse_id("subject").alias("stay_patient"),
            ),
        ]
    ).withColumn("known", F.lit(True))

    references_df = union_by_name(
        _count_references(table, raw[table]) for table in FOREIGN_KEY_COLUMNS
    )
    orphan_condition = "id IS NOT NULL AND known IS NULL"
    metric_exprs = {
        "row_count": "sum(copies)",
        "missing_rows": "sum(IF(id IS NULL, copies, 0))",
        "orphan_rows": f"sum(IF({orphan_condition}, copies, 0))",
        "orphan_ids": f"count(DISTINCT IF({orphan_condition}, id, NULL))",
        "other_patient_rows": "sum(IF(own_patient != stay_patient, copies, 0))",
    }
    metrics_df = (
        adaptive_skew_join(references_df, parent_keys_df, ["is_subject", "id"], "left")
        .groupBy("table_name", "column_name")
        .agg(*(F.expr(expr).alias(name) for name, expr in metric_exprs.items()))
    )

    foreign_keys = [
        {
            "table_name": table,
            "column_name": column,
            "comparable": column == stay_col and patient_col is not None,
        }
        for table, (patient_col, stay_col) in FOREIGN_KEY_COLUMNS.items()
        for column in filter(None, (patient_col, stay_col))
    ]
    return (
        create_literal_df(
            spark,
            foreign_keys,
            "table_name string, column_name string, comparable boolean",
        )
        .join(metrics_df, ["table_name", "column_name"], "left")
        .fillna(0)
        .withColumn(
            "other_patient_rows", F.expr("IF(comparable, other_patient_rows, NULL)")
        )
        .drop("comparable")
    )


def _parse_id(column: str | None) -> Column:
    """Extract the id from a reference column, returning null if the id is empty or `column` is None."""
    return (
        F.nullif(extract_reference_id(column), F.lit(""))
        if column
        else F.lit(None).cast("string")
    )


def _count_references(table: str, df: DataFrame) -> DataFrame:
    """Count rows per foreign key column and (patient, stay) pair, to avoid joining individual readings."""
    patient_col, stay_col = FOREIGN_KEY_COLUMNS[table]
    key_cols = {"own_patient": patient_col, "own_stay": stay_col}
    pairs_df = count_duplicates(
        df.withColumns(
            {alias: _parse_id(column) for alias, column in key_cols.items()}
        ),
        *key_cols,
    )
    map_args = ", ".join(
        f"'{column}', {alias}" for alias, column in key_cols.items() if column
    )
    return pairs_df.selectExpr(
        f"'{table}' AS table_name",
        f"explode(map({map_args})) AS (column_name, id)",
        "own_patient",
        "copies",
    ).withColumn("is_subject", F.expr("column_name = 'subject'"))


def audit_periods(
    periods_df: DataFrame, lookback: timedelta = DEFAULT_DEFINITIONS.lookback
) -> DataFrame:
    """Return each stay's `period_status` and, if 'ok', its overlap counts with the patient's other valid stays.

    `overlapping_stays` uses inclusive bounds; `lookback_stays` also moves both start times back by `lookback`.
    To avoid a self-join, overlaps are counted as stays started by the period's end minus stays ended before its start.
    """
    audited_df = materialize(
        periods_df.withColumn("period_status", F.expr(_PERIOD_STATUS_SQL))
    )
    valid_df = audited_df.filter(
        F.expr("period_status = 'ok'") & is_non_empty("patient_id")
    )
    intime = F.col("intime")
    outtime = F.col("outtime")
    margins = {"overlapping_stays": timedelta(0), "lookback_stays": lookback}

    events_df = union_by_name(
        [
            valid_df.select("patient_id", intime.alias("at"), F.lit(1).alias("begun")),
            valid_df.select(
                "patient_id",
                (outtime + MICROSECOND).alias("at"),
                F.lit(1).alias("ended"),
            ),
        ]
    )
    boundaries = [
        F.struct(
            F.lit(name).alias("margin"),
            F.lit(is_end).alias("is_end"),
            timestamp.alias("at"),
        )
        for name, margin in margins.items()
        for is_end, timestamp in ((False, intime - margin), (True, outtime + margin))
    ]
    boundaries_df = valid_df.select(
        "stay_id", "patient_id", F.inline(F.array(*boundaries))
    )
    running_totals = {"begun": sum_measure("begun"), "ended": sum_measure("ended")}
    asof_df = with_asof_aggregates(
        boundaries_df, events_df, "patient_id", "at", running_totals
    )
    overlap_exprs = (
        f"sum(IF(is_end, begun, -ended)) FILTER (WHERE margin = '{name}') - 1 AS {name}"
        for name in margins
    )
    overlaps_df = asof_df.groupBy("stay_id").agg(*map(F.expr, overlap_exprs))
    return audited_df.join(overlaps_df, "stay_id", "left").selectExpr(
        "stay_id",
        "patient_id",
        "period_status",
        *(
            f"IF(period_status = 'ok', coalesce({name}, 0), NULL) AS {name}"
            for name in margins
        ),
    )


def stay_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays with invalid periods, and stays so close together that readings are assigned to both."""
    layers = Layers.open(spark, data_dir)
    return audit_periods(layers.periods, layers.definitions.lookback)


def resolve_persons(patients_df: DataFrame, encounters_df: DataFrame) -> DataFrame:
    """Map each patient record to a person, defined as a connected component of linked records.

    `person_id` is the smallest patient id in the component. Links to unknown ids are ignored.
    """
    patient_ids_df = patients_df.selectExpr("id AS patient_id")
    links_df = patients_df.select(
        "id", F.explode(extract_reference_ids("link")).alias("patient_id")
    )
    valid_links_df = adaptive_skew_join(
        links_df, patient_ids_df, ["patient_id"], "left_semi"
    )
    components_df = connected_components(
        valid_links_df, "id", "patient_id"
    ).withColumnRenamed("node", "patient_id")
    stay_counts_df = count_duplicates(
        encounters_df.select(extract_reference_id("subject").alias("patient_id")),
        "patient_id",
    )
    members_df = materialize(
        patient_ids_df.join(components_df, "patient_id", "left")
        .join(stay_counts_df, "patient_id", "left")
        .selectExpr(
            "patient_id",
            "coalesce(component, patient_id) AS component",
            "coalesce(copies, 0) AS stays",
        )
    )
    totals_df = members_df.groupBy("component").agg(
        F.min("patient_id").alias("person_id"),
        F.count("*").alias("record_count"),
        F.sum("stays").alias("stay_count"),
    )
    resolved_df = adaptive_skew_join(members_df, totals_df, ["component"])
    return resolved_df.select("patient_id", "person_id", "record_count", "stay_count")


def linked_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked patient records into persons, since joining on patient id misses a person's other records."""
    raw = RawTables(spark, data_dir)
    return resolve_persons(raw["patients"], raw["encounters"])
