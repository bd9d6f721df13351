"""Bloom filtering of rows before a shuffle, against a set that may be too large to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.sources.scratch import materialize

# Maximum number of rows to broadcast, each holding one 64-bit word of the filter.
SIEVE_WORDS = 2**19
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_probe, {shift}) & 63))" for shift in (58, 52, 46)
)


class BloomFilter:
    """A Bloom filter over a 64-bit `digest` of each member row, stored as a table of bounded size.

    There are no false negatives, but the false positive rate increases with the number of members. Use it only
    as a pre-filter: matches still need an exact check.
    """

    def __init__(self, members: DataFrame, digest: Column):
        self._word = F.pmod("_probe", F.lit(SIEVE_WORDS))
        digests_by_word = members.select(digest.alias("_probe")).groupBy(
            self._word.alias("_word")
        )
        self._words = F.broadcast(
            materialize(
                digests_by_word.agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits"))
            )
        )

    def mark(self, df: DataFrame, digest: Column, output_col: str) -> DataFrame:
        """Add a boolean column for whether the filter might contain each row's digest, without shuffling `df`."""
        joined_df = df.withColumn("_probe", digest).join(
            self._words, self._word == F.col("_word"), "left"
        )
        might_contain = F.expr(f"(({_BIT_MASK_SQL}) & ~coalesce(_bits, 0L)) = 0")
        return joined_df.withColumn(output_col, might_contain).drop(
            "_probe", "_word", "_bits"
        )
