"""Covariate-adjusted effect estimates for acute kidney injury (AKI), using regression and matching."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.features.admission import with_comorbidities
from wardline.models.fitting import fit_classifier, with_risk
from wardline.models.risk import (
    get_admission_terms,
    first_day_inputs,
    get_risk_terms,
    with_admission_inputs,
)
from wardline.operators.frames import create_literal_df
from wardline.operators.logistic import fit_ridge_logistic
from wardline.operators.matching import match_nearest_untreated
from wardline.plans.derive import with_demographics
from wardline.plans.layers import Layers
from wardline.sources.scratch import materialize
from wardline.studies.cohorts import Z_95
from wardline.studies.drugs import get_first_day_exposures
from wardline.studies.onset import labelled_stays

# Maximum difference in predicted risk allowed within a matched pair.
CALIPER = 0.05


def adjusted_aki_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted odds ratios of AKI for age, gender and the six comorbidities.

    Fits a ridge logistic regression on labelled stays with a non-null age, aggregated by covariate pattern.
    Age is centred at 60 and scaled to decades. The result is empty unless both outcomes occur.
    """
    layers = Layers.open(spark, data_dir)
    terms = ["age_decades", "male", *layers.definitions.comorbidities]
    stays = with_demographics(
        labelled_stays(layers.findings), layers.raw["patients"]
    ).filter("age IS NOT NULL")
    pattern_counts = materialize(
        with_comorbidities(stays, layers.comorbidities)
        .withColumns(
            {
                "age_decades": F.expr("(age - 60) / 10"),
                "male": F.expr("int(gender <=> 'M')"),
            }
        )
        .groupBy(*terms)
        .agg(F.count("*").alias("trials"), F.count("onset_time").alias("successes"))
    )
    stay_count, aki_count = pattern_counts.agg(
        F.sum("trials"), F.sum("successes")
    ).first()
    coefficients = (
        fit_ridge_logistic(pattern_counts, terms)
        if aki_count and aki_count < stay_count
        else []
    )
    rows = (
        {"term": term, "odds_ratio": math.exp(coefficient), "stays": stay_count}
        for term, coefficient in zip(["intercept", *terms], coefficients)
    )
    return create_literal_df(
        spark, rows, "term string, odds_ratio double, stays bigint"
    )


def unit_standardized_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each care unit's observed AKI count with the count expected from its case mix.

    Expected counts come from a model fitted on all labelled stays using only demographics, weight and diagnoses
    known at admission, so a unit's own care is not adjusted away. A `z_score` beyond +/-3 is unlikely to be chance.
    """
    layers = Layers.open(spark, data_dir)
    admission_inputs = with_admission_inputs(labelled_stays(layers.findings), layers)
    units = layers.periods.select("stay_id", "care_unit")
    inputs = materialize(
        admission_inputs.join(units, "stay_id").withColumn(
            "aki", F.isnotnull("onset_time")
        )
    )
    # Use weak regularization, since coefficient shrinkage would attribute part of the case mix effect to the units.
    scored = with_risk(
        fit_classifier(inputs, get_admission_terms(layers), "aki", penalty=0.3), inputs
    )
    return scored.groupBy("care_unit").agg(
        F.expr("count(*) AS stays"),
        F.expr("count_if(aki) AS aki_stays"),
        F.expr("sum(risk) AS expected_stays"),
        F.expr("count_if(aki) / sum(risk) AS standardized_ratio"),
        F.expr("(count_if(aki) - sum(risk)) / sqrt(sum(risk * (1 - risk))) AS z_score"),
    )


def estimate_matched_effects(pairs: DataFrame, caliper: float = CALIPER) -> DataFrame:
    """Estimate each drug's risk difference for later AKI between exposed stays and matched controls, with a 95% CI.

    Pairs that share a control (`partner`) are not independent, so the variance is clustered by control. An exposed
    stay with no control within the caliper counts in `exposed_stays` but not in `pairs`. `mean_risk_gap` measures
    match quality.
    """
    within_caliper = F.abs(F.col("risk") - F.col("partner.risk")) <= caliper
    totals_by_control = (
        pairs.withColumn("partner", F.when(within_caliper, F.col("partner")))
        .groupBy("drug_code", "partner.stay_id")
        .agg(
            F.expr("count(*) AS exposed"),
            F.expr("count(partner) AS n"),
            F.expr("count_if(later_aki AND partner IS NOT NULL) AS injured"),
            F.expr("sum(double(later_aki) - double(partner.later_aki)) AS excess"),
            F.expr("sum(abs(risk - partner.risk)) AS gap"),
        )
    )
    risk_diff = "try_divide(sum(excess), sum(n))"
    residual_sum_squares = f"sum(excess * excess) - 2 * {risk_diff} * sum(excess * n) + pow({risk_diff}, 2) * sum(double(n) * n)"
    ci_margin = f"IF(count(stay_id) > 1, {Z_95}D * sqrt(greatest({residual_sum_squares}, 0)) / sum(n), NULL)"
    return totals_by_control.groupBy("drug_code").agg(
        F.expr("sum(exposed) AS exposed_stays"),
        F.expr("sum(n) AS pairs"),
        F.expr("count(stay_id) AS distinct_partners"),
        F.expr("try_divide(sum(injured), sum(n)) AS exposed_risk"),
        F.expr("try_divide(sum(injured - excess), sum(n)) AS partner_risk"),
        F.expr(f"{risk_diff} AS risk_difference"),
        F.expr(f"{risk_diff} - {ci_margin} AS ci_low"),
        F.expr(f"{risk_diff} + {ci_margin} AS ci_high"),
        F.expr("try_divide(sum(gap), sum(n)) AS mean_risk_gap"),
    )


def matched_drug_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each first-day drug's effect on later AKI using matched pairs of stays.

    Every stay at risk after 24 hours gets a predicted risk from all data available by then, excluding drugs (a
    prognostic score; Hansen, 2008). Each exposed stay is matched to the unexposed stay with the nearest risk, with
    exact matching on sex and chronic kidney disease. Unmeasured confounders cannot be adjusted for.
    """
    layers = Layers.open(spark, data_dir)
    inputs = first_day_inputs(layers)
    scored = with_risk(
        fit_classifier(inputs, get_risk_terms(layers), "later_aki"), inputs
    )
    stays = materialize(
        scored.selectExpr(
            "stay_id", "gender <=> 'M' AS male", "history_ckd", "risk", "later_aki"
        )
    )
    exposures = get_first_day_exposures(
        layers.raw["medications"], inputs.select("stay_id", "intime")
    ).drop("intime")
    pairs = match_nearest_untreated(
        stays, exposures, "stay_id", "drug_code", "risk", strata=["male", "history_ckd"]
    )
    return estimate_matched_effects(pairs)
