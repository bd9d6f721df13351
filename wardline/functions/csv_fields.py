"""Strict parsing of single CSV records, and type inference for their values.

`from_csv` silently repairs bad quoting and needs one schema for all rows, so it can neither detect malformed
records nor handle files with different headers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.cells import NUMBER_PATTERN
from wardline.functions.times import DATE_PATTERN, read_time

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# One bit per type, in order of preference. Every value is a valid 'string', so that type needs no bit.
TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}


def split_record(line: Column) -> Column:
    """Split a record into raw fields, preserving quotes. Returns null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(
        terminated.rlike(rf"^(?:{_FIELD_PATTERN},)++\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_record` field and unescape the doubled quotes inside them."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def compatible_type_bits(col_name: str) -> Column:
    """Return the `TYPE_BITS` mask of the types compatible with each value. Aggregate the masks with `bit_and`.

    Values with surrounding spaces or a leading zero, such as the id 007, cannot be cast losslessly and return 0.
    """
    value = F.col(col_name)
    is_timestamp = read_time(col_name).isNotNull()
    return (
        F.when(value != F.trim(value), 0)
        .when(
            value.rlike(rf"^{DATE_PATTERN}\z") & is_timestamp,
            TYPE_BITS["date"] | TYPE_BITS["timestamp"],
        )
        .when(is_timestamp, TYPE_BITS["timestamp"])
        .when(value.rlike(r"^[+-]?0\d"), 0)
        .when(
            value.rlike(r"^[+-]?\d{1,18}\z"), TYPE_BITS["bigint"] | TYPE_BITS["double"]
        )
        .when(value.rlike(rf"^{NUMBER_PATTERN}\z"), TYPE_BITS["double"])
        .when(value.rlike(r"^(?i:true|false)\z"), TYPE_BITS["boolean"])
        .otherwise(0)
    )


def preferred_type(type_mask: Column) -> Column:
    """Return the name of the preferred type in `type_mask`, or 'string' if the mask is 0 or null."""
    candidates = (
        F.when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in TYPE_BITS.items()
    )
    return F.coalesce(*candidates, F.lit("string"))
