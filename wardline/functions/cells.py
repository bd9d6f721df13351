"""Extract fields from the nested cells of raw records.

The cells are single-quoted dictionary strings, not JSON: they contain `None` and `True`, and some are
truncated, which would make `from_json` discard the whole cell. Each extractor therefore matches only its own
key. All take the name of a string column and tolerate malformed input.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.columns import quote_identifier

NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_ID_PATTERN = r"'reference':\s*'[^'/]*+/?+([^'/]*+)[^']*+'"
_CODE_PATTERN = r"'code':\s*'?([A-Za-z0-9.]+)"
# The number is optional so that an unparseable first value is not skipped in favour of a later one.
_VALUE_PATTERN = rf"'value':(?:\s*({NUMBER_PATTERN})\s*(?:[,}}]|\z))?"


def _regexp_extract_sql(col_name: str, pattern: str) -> str:
    return f'regexp_extract({quote_identifier(col_name)}, r"{pattern}", 1)'


def extract_entry(col_name: str, key: str) -> Column:
    """Extract the value of the first `'key': 'text'` entry, or null if it is missing or empty."""
    pattern = rf"'{re.escape(key)}':\s*'([^']*+)'"
    return F.expr(f"nullif({_regexp_extract_sql(col_name, pattern)}, '')")


def extract_reference_id(col_name: str) -> Column:
    """Extract the id from the first `'reference': 'Type/id'` entry.

    Returns null for null input, and an empty string if the reference is missing, has no slash or is an absolute URL.
    """
    return F.regexp_extract(quote_identifier(col_name), _ID_PATTERN, 1)


def extract_reference_ids(col_name: str) -> Column:
    """Extract the ids of all reference entries."""
    return F.regexp_extract_all(quote_identifier(col_name), F.lit(_ID_PATTERN), 1)


def extract_quantity_value(col_name: str) -> Column:
    """Extract the first `'value':` entry as a double, or null if it is not a finite, unquoted decimal number."""
    value_sql = f"try_cast({_regexp_extract_sql(col_name, _VALUE_PATTERN)} AS DOUBLE)"
    return F.expr(f"nullif(nullif({value_sql}, double('inf')), double('-inf'))")


def extract_first_code(col_name: str) -> Column:
    """Extract a concept's first code, quoted or unquoted, or null if it has none."""
    return F.expr(f"nullif({_regexp_extract_sql(col_name, _CODE_PATTERN)}, '')")


def extract_codes(col_name: str) -> Column:
    """Extract all codes of a concept, in order of appearance."""
    return F.regexp_extract_all(quote_identifier(col_name), F.lit(_CODE_PATTERN), 1)


def extract_codings(col_name: str) -> Column:
    """Extract the contents of each innermost dictionary of a concept."""
    return F.regexp_extract_all(quote_identifier(col_name), F.lit(r"\{([^{}]*+)\}"), 1)


def extract_display_name(col_name: str) -> Column:
    """Extract the single- or double-quoted value of the first `'display':` entry, or null if unquoted or empty."""
    quoted = F.regexp_extract(
        quote_identifier(col_name), r"""'display':\s*+('[^']*+'|"[^"]*+")?""", 1
    )
    return F.nullif(F.substring(quoted, 2, F.length(quoted) - 2), F.lit(""))
