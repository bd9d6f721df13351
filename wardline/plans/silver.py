"""Jobs that write the seven silver tables, individually or in a single run.

Each job creates or overwrites its table under `destination` and returns the stored result. If no
destination is given, the table is written to scratch space.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import Definitions
from wardline.operators.frames import union_by_name
from wardline.plans.layers import (
    SILVER_TABLES,
    Layers,
    save_definitions,
    load_definitions,
)
from wardline.plans.table_measures import filled_cells, row_count
from wardline.session import freeing_shuffles, run_concurrently
from wardline.sources.raw import RawTables
from wardline.sources.scratch import scratch_scope
from wardline.sources.store import MissingInputError, TableStore

logger = logging.getLogger(__name__)

_MEASUREMENT_COLUMNS = ("encounter", "effectivedatetime", "valuequantity", "code")
REQUIRED_COLUMNS = {
    "patients": ("id", "gender", "birthdate"),
    "encounters": ("id", "subject", "period"),
    "conditions": ("subject", "code"),
    "chartevents": ("subject", *_MEASUREMENT_COLUMNS),
    "labevents": ("subject", *_MEASUREMENT_COLUMNS),
    "outputevents": _MEASUREMENT_COLUMNS,
}

# Tables depend only on earlier steps, so all tables within a step are written concurrently.
BUILD_STEPS = (
    ("stays", "urine", "comorbidities"),
    ("creatinine",),
    ("baselines",),
    ("labels", "vitals"),
)

# The expression summed as each table's checksum in the build report.
_CHECKSUM_COLUMNS = {
    "silver_stays": "admission_weight",
    "silver_creatinine": "valuenum",
    "silver_urine_output": "urine_volume",
    "silver_aki_baselines": "baseline_creatinine",
    "silver_kdigo_labels": "int(is_aki)",
    "silver_vitals": "valuenum",
}


def check_raw_tables(raw: RawTables) -> None:
    """Validate that the required raw tables and columns exist, raising `MissingInputError` with all missing ones."""

    def find_missing_inputs(table: str) -> list[str]:
        if raw.locate(table) is None:
            return [table]
        actual_columns = {name.lower() for name in raw.as_stored(table).columns}
        return [
            f"{table}.{name}"
            for name in REQUIRED_COLUMNS[table]
            if name not in actual_columns
        ]

    missing_inputs = [
        name
        for names in run_concurrently(raw.spark, find_missing_inputs, REQUIRED_COLUMNS)
        for name in names
    ]
    if missing_inputs:
        raise MissingInputError(
            f"Nothing was derived, because {raw.store.root} lacks {', '.join(missing_inputs)}."
        )


def build_layer(
    raw: RawTables,
    store: TableStore,
    definitions: Definitions | None = None,
    on_stored: Callable[[str], None] | None = None,
    constraints: Mapping[str, Column] | None = None,
) -> dict[str, DataFrame]:
    """Build and write all seven silver tables, each from its stored upstream tables, and return them by name.

    `definitions` defaults to those saved with the raw tables or in the store.
    `on_stored` is called with each table's name as soon as it is written. If it raises, no further steps run.
    A row that violates its table's entry in `constraints` fails the run and leaves the existing table unchanged.
    """
    check_raw_tables(raw)
    definitions = definitions or load_definitions(raw.store, store)
    save_definitions(store, definitions)
    layers = Layers(raw, definitions)

    def write_table(write_task: tuple[str, Iterable[DataFrame]]) -> None:
        table, parts = write_task
        if (constraint := (constraints or {}).get(SILVER_TABLES[table])) is not None:
            parts = (
                _enforce_constraint(df, constraint, SILVER_TABLES[table])
                for df in parts
            )
        setattr(layers, table, store.replace_in_parts(SILVER_TABLES[table], parts))
        logger.info("Stored %s.", SILVER_TABLES[table])
        if on_stored:
            on_stored(SILVER_TABLES[table])

    for step in BUILD_STEPS:
        with freeing_shuffles(store.spark):
            run_concurrently(
                store.spark,
                write_table,
                [(table, layers.parts_to_write(table)) for table in step],
            )
        layers.periods = layers.weighed_stays = layers.stays
    return {
        table_name: getattr(layers, table)
        for table, table_name in SILVER_TABLES.items()
    }


def silver_layer_build(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    definitions: Definitions | None = None,
) -> DataFrame:
    """Rebuild all seven silver tables and report row, distinct key and non-null cell counts and a checksum for each."""
    tables = build_layer(
        RawTables(spark, data_dir), TableStore(spark, destination), definitions
    )
    return union_by_name(
        _compute_table_metrics(table_name, df) for table_name, df in tables.items()
    )


def _enforce_constraint(
    df: DataFrame, constraint: Column, table_name: str
) -> DataFrame:
    """Add a check that fails the query if any row violates `constraint`.

    The check is a column expression because predicate pushdown would apply a filter to rows that are never written.
    """
    key_column = df.columns[0]
    error_expr = F.raise_error(f"A row of {table_name} breaks its constraint.")
    return df.withColumn(
        key_column, F.when(constraint, F.col(key_column)).otherwise(error_expr)
    )


def _compute_table_metrics(table_name: str, df: DataFrame) -> DataFrame:
    key_column, *value_columns = df.columns
    checksum_sql = _CHECKSUM_COLUMNS.get(table_name, " + ".join(value_columns))
    return df.agg(
        F.lit(table_name).alias("table_name"),
        row_count(),
        F.count_distinct(key_column).alias("key_count"),
        filled_cells(df),
        F.expr(f"coalesce(sum(double({checksum_sql})), 0) AS value_sum"),
    )


def _store_table(
    spark: SparkSession,
    data_dir: str,
    destination: str | None,
    table: str,
    *reused_tables: str,
) -> DataFrame:
    raw = RawTables(spark, data_dir)
    store = TableStore(spark, destination)
    with scratch_scope(spark):
        layers = Layers(raw, load_definitions(raw.store, store)).hold(*reused_tables)
        return store.replace_in_parts(
            SILVER_TABLES[table], layers.parts_to_write(table)
        )


def silver_stays(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the stay cohort with gender, age and mean admission weight."""
    return _store_table(spark, data_dir, destination, "stays")


def silver_creatinine(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the creatinine results of each stay, from seven days before admission to discharge."""
    return _store_table(spark, data_dir, destination, "creatinine")


def silver_urine_output(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the urine volumes of each stay."""
    return _store_table(spark, data_dir, destination, "urine")


def silver_aki_baselines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write each stay's baseline: its earliest creatinine from seven days before admission to one day after."""
    return _store_table(spark, data_dir, destination, "baselines")


def silver_kdigo_labels(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write every creatinine and urine reading with the three KDIGO criteria for acute kidney injury."""
    return _store_table(spark, data_dir, destination, "labels", "creatinine")


def silver_vitals(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the heart rate, mean arterial pressure and urea nitrogen of each stay."""
    return _store_table(spark, data_dir, destination, "vitals")


def silver_comorbidities(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write six comorbidity flags per patient, derived from ICD-9 and ICD-10 codes."""
    return _store_table(spark, data_dir, destination, "comorbidities")
