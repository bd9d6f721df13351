"""Match measurement items and diagnosis codes against fixed code sets."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.definitions import CodePrefixes
from wardline.functions.cells import extract_codes
from wardline.functions.columns import any_of, quote_literal


def has_item(
    col_name: str, item_ids: Collection[str], whole_codes: bool = False
) -> Column:
    """Check whether a concept contains any of the item ids, as a substring or, with `whole_codes`, an exact code.

    The substring check runs first in both modes because it is cheap and is pushed down to the Parquet scan.
    """
    has_substring = F.expr(
        any_of(
            f"contains({col_name}, {quote_literal(item_id)})" for item_id in item_ids
        )
    )
    return (
        has_substring & F.arrays_overlap(extract_codes(col_name), F.lit(list(item_ids)))
        if whole_codes
        else has_substring
    )


def match_item_name(
    col_name: str, items: Mapping[str, str], whole_codes: bool = False
) -> Column:
    """Return the first name in `items` whose item id matches the concept, or null if none matches."""
    return F.coalesce(
        *(
            F.when(has_item(col_name, [item_id], whole_codes), name)
            for name, item_id in items.items()
        )
    )


def family_flag(
    family: CodePrefixes, system_col: str = "icd_system", code_col: str = "icd_code"
) -> Column:
    """Return 1 if the diagnosis code starts with one of the family's prefixes for its coding system, else 0."""
    conditions = (
        f"endswith({system_col}, {quote_literal(system_suffix)}) AND "
        + any_of(
            f"startswith({code_col}, {quote_literal(prefix)})" for prefix in prefixes
        )
        for system_suffix, prefixes in family.items()
    )
    return F.expr(f"IF({any_of(conditions)}, 1, 0)")


def family_flags(families: Mapping[str, CodePrefixes]) -> list[Column]:
    """Build one aggregate per family, aliased to its name: 1 if any diagnosis in the group matches, else 0."""
    return [F.max(family_flag(family)).alias(name) for name, family in families.items()]
