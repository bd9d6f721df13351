"""Test parsing of timestamps, nested cells and CSV fields. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tests.records import make_concept
from wardline.definitions import VITAL_ITEMS
from wardline.functions import cells, codes, csv_fields, times
from wardline.functions.columns import quote_literal


def assert_expression_results(
    spark: SparkSession, expression: Column, cases: dict, input_type: str = "string"
) -> None:
    """Assert that the expression maps each key of `cases`, passed as column `x`, to its expected value."""
    df = spark.createDataFrame(
        [(input_value,) for input_value in cases], f"x {input_type}"
    )
    assert dict(df.select("x", expression).collect()) == cases


def test_timestamps_are_parsed_as_utc(spark):
    cases = {
        "2150-03-01": datetime(2150, 3, 1),
        "  2150-03-01 10:00:00 ": datetime(2150, 3, 1, 10),
        "2150-03-01T10:00:00-05:00": datetime(2150, 3, 1, 15),
        " 2150-03-01T02:00:00+05:30 ": datetime(2150, 2, 28, 20, 30),
        "2150-03-01T10:00:00.1234569999Z": datetime(2150, 3, 1, 10, 0, 0, 123456),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "1500-01-01T00:00:00Z": datetime(1500, 1, 1),
    }
    assert_expression_results(spark, times.read_time("x"), cases)


def test_unsupported_formats_and_invalid_timestamps_are_null(spark):
    invalid_inputs = [
        None,
        "",
        "unknown",
        "now",
        "2150",
        "2150-3-1",
        "2150-02-30",
        "0000-01-01",
        "2150-03-01Z",
        "2150-03-01\n",
        "2150-03-01T10:00",
        "2150-03-01T24:00:00",
        "2150-03-01T10:00:60Z",
        "2150-03-01T10:00:00.",
        "\t2150-03-01",
        "2150-03-01T10:00:00+0500",
        "2150-03-01T10:00:00 UTC",
        "2150-03-01T10:00:00+05:61",
        "２１５０-03-01",
    ]
    assert_expression_results(
        spark, times.read_time("x"), dict.fromkeys(invalid_inputs)
    )


def test_elapsed_time_ignores_daylight_saving(spark):
    cases = {
        datetime(2024, 3, 10, 2, 30): 2.5,
        datetime(2024, 3, 10, 12): 12.0,
        datetime(2024, 3, 9, 23): -1.0,
    }
    assert_expression_results(
        spark,
        times.elapsed("TIMESTAMP_NTZ '2024-03-10'", "x", times.HOUR),
        cases,
        "timestamp_ntz",
    )


def test_extracts_reference_id(spark):
    cases = {
        None: None,
        "{'reference': 'Patient/p1', 'display': 'bed 4/B'}": "p1",
        "{'display': \"n/a, nurse's list\", 'reference':'Patient/007'}": "007",
        "{'reference':\t'Patient/p1/_history/2', 'type': None}": "p1",
        "{'reference': 'https://records.invalid/Patient/p1'}": "",
        "[{'reference': 'urn:p1'}, {'reference': 'Patient/p2'}]": "",
        "{'reference': 'Patient/cut": "",
        "{'Reference': 'Patient/p1'}": "",
    }
    assert_expression_results(spark, cells.extract_reference_id("x"), cases)


def test_extracts_quantity_value(spark):
    cases = {
        "{'value': -5, 'unit': None}": -5.0,
        "{'unit': 'a', 'value':1e-05}": 0.00001,
        "{'value': +.5 , 'estimated': True}": 0.5,
        "{'value': 7.": 7.0,
        "{'value': None, 'low': {'value': 3}}": None,
        **dict.fromkeys(
            [
                None,
                "{'unit': 'a'}",
                "{'value': nan}",
                "{'value': '7'}",
                "{'value': 1..5}",
            ]
        ),
        **dict.fromkeys(
            ["{'value': 1e999}", "{'value': -1e999}", "{'value': 1d}", "{'value': 1 2}"]
        ),
    }
    assert_expression_results(spark, cells.extract_quantity_value("x"), cases)


def test_extracts_quoted_and_unquoted_codes(spark):
    cell = "[{'code': ''}, {'code': 50912}, {'code':'N18.3-x'}]"
    assert_expression_results(
        spark, cells.extract_codes("x"), {cell: ["50912", "N18.3"], "{}": []}
    )
    assert_expression_results(
        spark, cells.extract_first_code("x"), {cell: "50912", "{}": None}
    )


def test_items_match_as_substrings_unless_whole_codes_is_set(spark):
    exact_match = make_concept("50912")
    substring_match = make_concept("150912")
    assert_expression_results(
        spark,
        codes.has_item("x", ["50912"]),
        {exact_match: True, substring_match: True},
    )
    assert_expression_results(
        spark,
        codes.has_item("x", ["50912"], whole_codes=True),
        {exact_match: True, substring_match: False},
    )


def test_item_name_uses_first_listed_match(spark):
    assert_expression_results(
        spark,
        codes.match_item_name("x", VITAL_ITEMS),
        {"51006 220052": "map", "51006": "bun", "1": None},
    )


def test_literals_preserve_quotes_and_backslashes(spark):
    text = "it's a \\n"
    assert_expression_results(spark, F.expr(f"x = {quote_literal(text)}"), {text: True})


def test_csv_records_are_parsed_strictly(spark):
    cases = {
        'a,"b,""c""",,""': ["a", 'b,"c"', "", ""],
        'a"b, "c\\': ['a"b', ' "c\\'],
        '"open,b': None,
        '"closed"late,b': None,
        '"' + '""x' * 20_000 + '"' + "," * 20_000: ['"x' * 20_000, *[""] * 20_000],
    }
    assert_expression_results(
        spark,
        F.transform(csv_fields.split_record(F.col("x")), csv_fields.unquote),
        cases,
    )


def test_infers_narrowest_type(spark):
    cases = {
        "False": "boolean",
        "-12": "bigint",
        "0": "bigint",
        "1" * 19: "double",
        "0.5e-3": "double",
        "2150-02-28": "date",
        "0999-02-28": "date",
        "2150-02-28 10:00:00": "timestamp",
        **dict.fromkeys(
            ["007", "-01.5", " 1", "2150-02-28 ", "2150-02-30", "nan"], "string"
        ),
    }
    assert_expression_results(
        spark, csv_fields.preferred_type(csv_fields.compatible_type_bits("x")), cases
    )
