"""Benchmark contamination detection that tolerates word substitutions, using only built-in Spark functions.

A spaced seed is the hash of the words at the 1 positions of a mask; the 0 positions are wildcards. The masks are
chosen so that every overlap within the substitution limit shares at least one seed. Document seeds are joined to
benchmark seeds, and each hit is then verified by comparing the surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.frames import annotate, row_key, store, anti_join_keys, text_or_empty
from wardline.operators.joins import adaptive_skew_join

# The Bloom filter drops most seeds before the shuffle. It has at most this many 16-byte rows for any benchmark size.
_BLOOM_FILTER_SLOTS = 2**21
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive aligned words with at most `substitutions` mismatches.

    Words are runs of letters and digits, lowercased and compared by 64-bit hash. Positions past the end of either
    text count as substitutions, so by default 13 consecutive matching words are always enough and 12 never are.
    Items shorter than the window are compared in full, with proportionally fewer substitutions. Items shorter than
    every mask are never reported, because their matches are indistinguishable from chance.
    """

    window: int = 16
    substitutions: int = 3
    masks: tuple[str, ...] = ("111111", "11010111", "11101011")

    def __post_init__(self) -> None:
        if not all(
            mask.strip("01") == "" and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask consists of ones and zeros, and begins and ends with a one."
            )
        if self.window > 32 or not _masks_guarantee_hit(
            self.masks, self.window, self.substitutions
        ):
            raise ValueError(
                "The window must be 32 words at most, and the masks must hit every overlap in it."
            )

    def words_needed(self, length: int) -> int:
        """Return the minimum number of matching words for an item of `length` words (at most `window`)."""
        allowed_counts = range(self.substitutions * length // self.window + 1)
        max_substitutions = max(
            (
                count
                for count in allowed_counts
                if _masks_guarantee_hit(self.masks, length, count)
            ),
            default=0,
        )
        return min(length - max_substitutions, self.window - self.substitutions)

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


@cache
def _masks_guarantee_hit(
    masks: tuple[str, ...], length: int, substitutions: int
) -> bool:
    """Return whether at least one seed matches for every placement of the substitutions among `length` words."""
    shifted_masks = [
        int(mask, 2) << shift
        for mask in masks
        for shift in range(length - len(mask) + 1)
    ]
    error_masks = map(
        sum, combinations([1 << pos for pos in range(length)], substitutions)
    )
    return all(
        any(not seed_mask & error_mask for seed_mask in shifted_masks)
        for error_mask in error_masks
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add a `contaminated` flag and each document's `overlaps` with the benchmark items (`item_id`, `text`).

    Each overlap has the `item_id`, the zero-based range [`start`, `end`) of document words spanning all matching
    windows, and the maximum `matched_words` in a single window.

    Null and empty texts never match, on either side. Rows and items with null ids are compared as usual, and rows
    that share an id are evaluated independently. Items that share an id are reported as one.
    """
    overlap = F.struct("item_id", "start", "end", "matched_words")
    overlaps = (
        _find_overlaps(docs, benchmark, rule)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(overlap)).alias("overlaps"))
    )
    return annotate(
        docs,
        row_key(),
        store(overlaps),
        lambda row: {
            "contaminated": row.isNotNull(),
            "overlaps": F.coalesce(row["overlaps"], F.array()),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all input columns."""
    return anti_join_keys(
        docs,
        row_key(),
        store(_find_overlaps(docs, benchmark, rule).select("key").distinct()),
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    min_matches_by_length = F.array(
        *(F.lit(rule.words_needed(length)) for length in range(rule.window + 1))
    )
    item_seeds = store(
        _generate_seeds(benchmark.select("item_id", _word_hashes()), rule)
        .select(
            "seed",
            "item_id",
            _seed_context(rule).alias("item_words"),
            min_matches_by_length[F.least(F.size("words"), F.lit(rule.window))].alias(
                "needed"
            ),
        )
        .distinct()
    )
    bits = _bloom_filter_bits()
    bloom_filter = store(
        item_seeds.groupBy(_bloom_filter_slot().alias("slot")).agg(
            F.bit_or(bits).alias("bits")
        )
    )

    candidate_seeds = (
        _generate_seeds(docs.select(row_key().alias("key"), _word_hashes()), rule)
        .join(
            F.broadcast(bloom_filter),
            (_bloom_filter_slot() == F.col("slot"))
            & (F.col("bits").bitwiseAND(bits) == bits),
        )
        .select("seed", "key", "place", _seed_context(rule).alias("doc_words"))
    )
    return _verify_hits(adaptive_skew_join(candidate_seeds, item_seeds, ["seed"]), rule)


def _word_hashes() -> Column:
    words = F.array_remove(
        F.split(F.lower(text_or_empty()), _WORD_SEPARATOR_PATTERN), ""
    )
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _generate_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode each text into one row per word position (`place`) and mask that fits there, with its `seed` hash."""

    def build_when_clause(mask_idx: int, mask: str) -> str:
        masked_words = ", ".join(
            f"words[place + {offset}]" for offset, bit in enumerate(mask) if bit == "1"
        )
        return f"WHEN mask = {mask_idx} AND place + {len(mask)} <= size(words) THEN xxhash64({mask_idx}, {masked_words})"

    when_clauses = " ".join(
        build_when_clause(mask_idx, mask) for mask_idx, mask in enumerate(rule.masks)
    )
    return (
        texts.withColumn("place", F.expr("explode(sequence(0, size(words)))"))
        .withColumn("mask", F.explode(F.lit(list(range(len(rule.masks))))))
        .withColumn("seed", F.expr(f"CASE {when_clauses} END"))
        .filter("seed IS NOT NULL")
    )


def _bloom_filter_slot() -> Column:
    return F.col("seed").bitwiseAND(_BLOOM_FILTER_SLOTS - 1)


def _bloom_filter_bits() -> Column:
    """Return the three bits that a seed sets in its slot of the blocked Bloom filter."""
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )


def _seed_context(rule: OverlapRule) -> Column:
    """Return the words of all windows containing the seed, padded with nulls before the start of the text."""
    return F.expr(
        f"concat(array_repeat(bigint(NULL), {rule.reach} - place),"
        f" slice(words, greatest(place - {rule.reach}, 0) + 1, least(place, {rule.reach}) + {rule.window}))"
    )


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Verify each seed hit by sliding a window over a match bitmask with one bit per surrounding word."""
    match_mask_sql = " | ".join(
        f"if(get(doc_words, {pos}) = get(item_words, {pos}), {1 << pos}L, 0L)"
        for pos in range(rule.reach + rule.window)
    )
    window_start_sql = f"place - {rule.reach} + shift"
    return (
        hits.selectExpr(
            "key", "item_id", "place", "needed", f"{match_mask_sql} AS agreement"
        )
        .withColumn("shift", F.explode(F.lit(list(range(rule.reach + 1)))))
        .withColumn(
            "agreeing", F.expr(f"shiftright(agreement, shift) & {2**rule.window - 1}L")
        )
        .filter("bit_count(agreeing) >= needed")
        .groupBy("key", "item_id")
        .agg(
            F.expr(
                f"min({window_start_sql} + bit_count((agreeing & -agreeing) - 1)) AS start"
            ),
            F.expr(f"max({window_start_sql} + length(bin(agreeing))) AS end"),
            F.expr("max(bit_count(agreeing)) AS matched_words"),
        )
    )
