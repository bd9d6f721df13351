"""Association between first-day drug exposure and subsequent AKI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.times import DAY
from wardline.operators.joins import interval_join
from wardline.plans.flatten import parse_medications
from wardline.plans.layers import Layers
from wardline.sources.scratch import materialize
from wardline.studies.onset import get_stays_at_risk


def get_first_day_exposures(medications: DataFrame, stays: DataFrame) -> DataFrame:
    """Return each row of `stays` once per `drug_code` started in the 24 hours from its `intime`."""
    doses = parse_medications(medications, "stay_id", "drug_code", "start_time").filter(
        "drug_code IS NOT NULL"
    )
    first_day_doses = interval_join(
        doses, stays, "stay_id", "start_time", "intime", F.col("intime") + DAY
    )
    return first_day_doses.drop("start_time").distinct()


def drug_exposure_before_aki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk ratio of subsequent AKI for each drug given on the first day.

    The risk ratio is unadjusted and confounded by severity, since sicker patients receive more drugs.
    See `matched_drug_effect` for an adjusted estimate.
    """
    layers = Layers.open(spark, data_dir)
    at_risk_stays = materialize(
        get_stays_at_risk(layers.findings).select("stay_id", "intime", "later_aki")
    )
    total_stays, total_aki = at_risk_stays.agg(
        F.count("*"), F.count_if("later_aki")
    ).first()
    return (
        get_first_day_exposures(layers.raw["medications"], at_risk_stays)
        .groupBy("drug_code")
        .agg(
            F.count("*").alias("exposed_stays"),
            F.count_if("later_aki").alias("exposed_aki"),
        )
        .withColumns(
            {
                "other_stays": total_stays - F.col("exposed_stays"),
                "other_aki": total_aki - F.col("exposed_aki"),
            }
        )
        .selectExpr(
            "*",
            "(exposed_aki / exposed_stays) / try_divide(nullif(other_aki, 0), other_stays) AS risk_ratio",
        )
    )
