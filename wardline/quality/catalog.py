"""Build a data dictionary of the codes in use, since the extracts do not include one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.cells import (
    extract_codings,
    extract_display_name,
    extract_entry,
    extract_first_code,
)
from wardline.functions.columns import evaluate_once
from wardline.operators.expand import count_duplicates
from wardline.operators.frames import union_by_name
from wardline.sources.raw import OBSERVATION_TABLES, RawTables

CONCEPT_COLUMNS = {
    **dict.fromkeys(("conditions", *OBSERVATION_TABLES), "code"),
    "medications": "medicationcodeableconcept",
}


def code_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every item, diagnosis and drug code in use with its most frequent display name and row count.

    All codings in a cell are included, not just the first. Ties go to the name that sorts first.
    Cells are grouped and counted before parsing, so each distinct value is parsed only once.
    """
    raw = RawTables(spark, data_dir)
    code_keys = ["source", "code_system", "code"]
    concepts_df = union_by_name(
        raw[table].select(F.lit(table).alias("source"), F.col(column).alias("cell"))
        for table, column in CONCEPT_COLUMNS.items()
    )
    coding_fields = evaluate_once(
        code_system=extract_entry("coding", "system"),
        code=extract_first_code("coding"),
        name=extract_display_name("coding"),
    )
    return (
        count_duplicates(concepts_df, "source", "cell")
        .withColumn("coding", F.explode(extract_codings("cell")))
        .select("source", "cell", "copies", coding_fields)
        .filter("code IS NOT NULL")
        .groupBy(*code_keys, "cell", "copies")
        .agg(F.collect_list("name").alias("names"))
        .select(
            *code_keys, "copies", F.posexplode_outer("names").alias("place", "name")
        )
        .groupBy(*code_keys, "name")
        .agg(
            F.sum("copies").alias("uses"),
            F.expr("sum(IF(place > 0, 0, copies)) AS rows"),
        )
        .groupBy(*code_keys)
        .agg(
            F.expr("min(struct(-uses, name)) FILTER (WHERE name IS NOT NULL)")[
                "name"
            ].alias("display"),
            F.sum("rows").alias("row_count"),
        )
    )
