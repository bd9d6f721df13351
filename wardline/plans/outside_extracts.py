"""Parse CSV extracts from external sites, which may have inconsistent headers and malformed records.

The input has one row per line: `file_name`, `line_no` and `line`. The lowest-numbered line of a file is its
header. Lines are joined to their header with a salted join, so even a single large file is parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import evaluate_once
from wardline.functions.csv_fields import (
    compatible_type_bits,
    preferred_type,
    split_record,
    unquote,
)
from wardline.operators.joins import salted_join
from wardline.operators.measures import sum_measure
from wardline.operators.running import with_running_aggregates
from wardline.session import run_concurrently
from wardline.sources.raw import RawTables
from wardline.sources.scratch import materialize
from wardline.sources.store import TableStore

LAB_COLUMNS = (
    "id",
    "subject",
    "encounter",
    "effectivedatetime",
    "valuequantity",
    "code",
)
RECORDS_TABLE = "outside_records"
QUARANTINE_TABLE = "outside_quarantine"

_BYTE_ORDER_MARK = "\ufeff"
_LINE_STATUS_SQL = """CASE
    WHEN line = header_line THEN 'header'
    WHEN array_size(fields) = array_size(names) THEN 'ok'
    ELSE 'malformed'
END"""


def read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of all files in a directory, numbered from 1 per file. Large files are read in parallel."""
    lines_df = spark.read.text(input_dir).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS position",
        "value AS line",
        "1 AS one",
    )
    aggregates = {"line_no": sum_measure("one")}
    numbered_df = with_running_aggregates(
        materialize(lines_df),
        ["file_name"],
        ["position"],
        F.col("file_block_start"),
        aggregates,
    )
    return numbered_df.select("file_name", "line_no", "line")


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's `header_no`, `header_line` and column `names` (null if the header has invalid quoting)."""
    headers_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line", "line_no").alias("header_line"),
    )
    fields = split_record(F.regexp_replace("header_line", f"^{_BYTE_ORDER_MARK}", ""))
    return materialize(headers_df.withColumn("names", F.transform(fields, unquote)))


def classify_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after each header with the `headers_df` columns, parsed `fields` and a `status`.

    The status is 'header' for a repeated header, 'malformed' if the line or its header has invalid quoting
    or their field counts differ, and 'ok' otherwise.
    """
    return (
        salted_join(
            lines_df.filter("line != ''"),
            headers_df,
            ["file_name"],
            spread_by="line_no",
            how="inner",
        )
        .filter("line_no > header_no")
        .select("*", evaluate_once(fields=split_record(F.col("line"))))
        .withColumn("status", F.expr(_LINE_STATUS_SQL))
    )


def conform_lines(
    lines_df: DataFrame, columns: Sequence[str] = LAB_COLUMNS
) -> DataFrame:
    """Classify each line and extract the target columns, matching header names case-insensitively.

    A value is null if the line is not 'ok', the field is empty or the column is missing from the file.
    """
    lower_names = F.transform("names", lambda name: F.lower(name))
    field_indices = F.array(
        *(
            F.array_position(lower_names, name.lower()).cast("int") - 1
            for name in columns
        )
    )
    classified_df = classify_lines(
        lines_df, parse_file_headers(lines_df).withColumn("places", field_indices)
    )
    raw_fields = {
        name: F.expr(f"IF(status = 'ok', get(fields, places[{index}]), NULL)")
        for index, name in enumerate(columns)
    }
    value_cols = (
        F.nullif(unquote(field), F.lit("")).alias(name)
        for name, field in raw_fields.items()
    )
    return classified_df.select("file_name", "line_no", "line", "status", *value_cols)


def scan_csv_extracts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Conform extracts with different headers to one schema and quarantine malformed records.

    Writes valid records to `outside_records` and malformed lines, unchanged, to `outside_quarantine`.
    Returns the status and parsed columns of every line.
    """
    conformed_df = materialize(
        conform_lines(RawTables(spark, data_dir)["extract_lines"])
    )
    store = TableStore(spark, destination)
    tables = {
        RECORDS_TABLE: conformed_df.filter("status = 'ok'").drop("line", "status"),
        QUARANTINE_TABLE: conformed_df.filter("status = 'malformed'").select(
            "file_name", "line_no", "line"
        ),
    }
    run_concurrently(spark, lambda table: store.replace(table, tables[table]), tables)
    return conformed_df.drop("line")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and column, with the narrowest type that fits all its values in 'ok' lines."""
    headers_df = parse_file_headers(lines_df)
    type_stats_df = (
        classify_lines(lines_df, headers_df)
        .filter("status = 'ok'")
        .select("file_name", F.posexplode("fields").alias("place", "field"))
        .withColumn("value", unquote(F.col("field")))
        .filter("value != ''")
        .groupBy("file_name", "place")
        .agg(
            F.count("*").alias("filled_values"),
            F.bit_and(compatible_type_bits("value")).alias("types"),
        )
    )
    columns_df = headers_df.select(
        "file_name", F.posexplode("names").alias("place", "column_name")
    )
    return columns_df.join(type_stats_df, ["file_name", "place"], "left").select(
        "file_name",
        F.expr("place + 1 AS column_no"),
        "column_name",
        preferred_type(F.col("types")).alias("inferred_type"),
        F.zeroifnull("filled_values").alias("filled_values"),
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each extract from a full scan rather than a sample."""
    return infer_column_types(RawTables(spark, data_dir)["extract_lines"])
