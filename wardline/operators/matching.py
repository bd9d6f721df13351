"""Nearest-neighbour matching on a score, for many treatments at once.

Units are ranked by score within each stratum, once for all treatments. The units that received a treatment form
runs of consecutive ranks (gaps and islands), and the units directly below and above a run are its nearest
untreated neighbours. Cost scales with the number of treated units, since untreated units are never enumerated
per treatment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.expand import count_duplicates
from wardline.operators.joins import adaptive_skew_join
from wardline.operators.measures import sum_measure
from wardline.operators.ranks import value_band
from wardline.operators.running import with_running_aggregates
from wardline.sources.scratch import materialize

# Units with tied scores are hashed into this many blocks for ranking.
BLOCKS_PER_TIE = 1024
POSITIONS_PER_BLOCK = 100_000


def match_nearest_untreated(
    units: DataFrame,
    treated_units: DataFrame,
    unit: str,
    treatment: str,
    score: str,
    strata: Sequence[str],
) -> DataFrame:
    """Return one row per treated unit and treatment, with the unit's columns and its match as a `partner` struct.

    The match is the unit in the same stratum with the nearest score that did not receive the treatment, or null
    if there is none. Matching is with replacement.

    Args:
        units: One row per unit, with a finite score and non-null strata. Read twice.
        treated_units: Distinct (unit, treatment) pairs.
    """
    ranked_units = materialize(
        _rank_by_score(units, unit, score, strata).withColumn("_one", F.lit(1))
    )
    group_keys = [treatment, *strata]
    ranked_treated_units = materialize(treated_units.join(ranked_units, unit))
    counted_df = with_running_aggregates(
        ranked_treated_units,
        group_keys,
        ["_place"],
        F.expr(f"_place div {POSITIONS_PER_BLOCK}"),
        {"_count": sum_measure("_one")},
    )
    with_run_ids = counted_df.withColumn("_run", F.expr("_place - _count"))

    neighbours = (
        with_run_ids.groupBy(*group_keys, "_run")
        .agg(F.expr("array(min(_place) - 1, max(_place) + 1) AS _ends"))
        .withColumn("_place", F.explode("_ends"))
        .join(ranked_units, [*strata, "_place"])
        .groupBy(*group_keys, "_run")
        .agg(
            F.min_by(F.struct(*units.columns), "_place").alias("_below"),
            F.max_by(F.struct(*units.columns), "_place").alias("_above"),
        )
    )
    partner = F.expr(
        f"IF(abs(_below.{score} - {score}) <= abs(_above.{score} - {score}), _below, _above) AS partner"
    )
    return adaptive_skew_join(
        with_run_ids, neighbours, [*group_keys, "_run"], "left"
    ).select(treatment, *units.columns, partner)


def _rank_by_score(
    units: DataFrame, unit: str, score: str, strata: Sequence[str]
) -> DataFrame:
    """Add `_place`, each unit's exact rank by score within its stratum. Bands only distribute the sort."""
    tie_keys = [*strata, score, "_tie_block"]
    blocked_df = units.withColumn(
        "_tie_block", F.pmod(F.xxhash64(unit), F.lit(BLOCKS_PER_TIE))
    )
    offset_measures = {"_before": sum_measure("copies")}
    offsets = with_running_aggregates(
        count_duplicates(blocked_df, *tie_keys),
        strata,
        tie_keys[-2:],
        value_band(score),
        offset_measures,
        inclusive=False,
    )
    rank_in_block = F.row_number().over(Window.partitionBy(*tie_keys).orderBy(unit))
    return blocked_df.join(offsets, tie_keys).select(
        *units.columns, (F.zeroifnull("_before") + rank_in_block).alias("_place")
    )
