"""Schemas and readers for the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.times import to_timestamp_ntz
from wardline.sources.store import MissingInputError, TableStore

BRONZE_PREFIX = "bronze_"

_READING = ("effectivedatetime", "valuequantity", "code", "issued")

# Expected columns of each extract. All are strings, and names are matched case-insensitively.
RAW_COLUMNS = {
    "patients": ("id", "gender", "birthdate", "deceaseddatetime", "name", "link"),
    "encounters": ("id", "subject", "period", "location"),
    "conditions": ("id", "subject", "code", "recordeddate"),
    "chartevents": ("id", "subject", "encounter", *_READING, "valuestring"),
    "labevents": ("id", "subject", "encounter", *_READING, "status", "valuestring"),
    "outputevents": ("id", "encounter", *_READING),
    "medications": (
        "id",
        "subject",
        "context",
        "effectivedatetime",
        "effectiveperiod",
        "medicationcodeableconcept",
        "dosage",
    ),
}
RAW_TABLES = tuple(RAW_COLUMNS)
OBSERVATION_TABLES = ("chartevents", "labevents", "outputevents")
# Columns that contain a single timestamp.
TIME_COLUMNS = ("effectivedatetime", "issued", "recordeddate", "deceaseddatetime")

SCHEMAS = {
    **{
        table: ", ".join(f"{name} string" for name in columns)
        for table, columns in RAW_COLUMNS.items()
    },
    "extract_lines": "file_name string, line_no bigint, line string",
    "item_rules": "rule_id bigint, item_code string, measure string, unit string, min_value double, max_value double",
    "diagnosis_rules": "rule_id bigint, family string, system_suffix string, code_prefix string",
}


class RawTables:
    """A reader for input tables stored as `bronze_<table>` (written by a refresh) or `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = TableStore(spark, folder)

    def locate(self, table: str) -> str | None:
        """Return the table's path, or None if it does not exist."""
        if self._is_loaded(table):
            return self.store.path(BRONZE_PREFIX + table)
        parquet_path = self.store.root / f"{table}.parquet"
        return str(parquet_path) if parquet_path.exists() else None

    def changed_at(self, table: str) -> int | None:
        """Return the table's modification time in epoch milliseconds, or None if it does not exist."""
        return (
            self.store.written_at(BRONZE_PREFIX + table)
            or (self.store.root / f"{table}.parquet").last_change()
        )

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Missing extract columns are null, and rule columns are cast."""
        if table in RAW_COLUMNS:
            return self._as_text(table)
        columns = map(str.split, SCHEMAS[table].split(", "))
        return self.as_stored(table).selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns)
        )

    def as_stored(self, table: str) -> DataFrame:
        """Read a table with its source columns unchanged."""
        if self._is_loaded(table):
            return self.store.read(BRONZE_PREFIX + table)
        return self.spark.read.parquet(self._require(table))

    def _is_loaded(self, table: str) -> bool:
        return self.store.written_at(BRONZE_PREFIX + table) is not None

    def _as_text(self, table: str) -> DataFrame:
        """Read the expected columns, casting timestamps to UTC strings so jobs see one format for either stored type."""
        if not self._is_loaded(table):
            return self.spark.read.schema(SCHEMAS[table]).parquet(self._require(table))
        bronze_df = self.store.read(BRONZE_PREFIX + table)
        dtypes = {name.lower(): dtype for name, dtype in bronze_df.dtypes}
        utc_cols = {
            name: to_timestamp_ntz(name).cast("string")
            for name in TIME_COLUMNS
            if dtypes.get(name) == "timestamp"
        }
        select_exprs = (
            f"{name if name in dtypes else 'string(NULL)'} AS {name}"
            for name in RAW_COLUMNS[table]
        )
        return bronze_df.withColumns(utc_cols).selectExpr(*select_exprs)

    def _require(self, table: str) -> str:
        path = self.locate(table)
        if path is None:
            raise MissingInputError(
                f"{self.store.root} holds neither {BRONZE_PREFIX}{table} nor {table}.parquet."
            )
        return path
