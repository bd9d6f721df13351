"""Predict acute kidney injury (AKI): once after the first day, and every six hours.

Both models are fitted only on stays admitted before a cutoff and evaluated on later stays. Each saves the
MLlib model `<name>_fitted` and the tables `<name>_scores`, `<name>_evaluation` and `<name>_calibration`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.features.admission import with_known_history
from wardline.features.course import (
    BEDSIDE_FEATURES,
    LAB_FEATURES,
    PATIENT_FEATURES,
    STEP,
    with_course_features,
)
from wardline.functions.columns import is_true
from wardline.functions.times import DAY, HOUR, add_intervals, count_started_intervals
from wardline.models.fitting import (
    HOLD_OUT_FROM,
    fit_classifier,
    is_held_out,
    save_model,
    with_risk,
)
from wardline.operators.expand import explode_range
from wardline.operators.ranks import compute_roc_auc
from wardline.plans.derive import with_demographics
from wardline.plans.layers import Layers
from wardline.session import run_concurrently
from wardline.sources.scratch import materialize
from wardline.sources.store import TableStore
from wardline.studies.onset import labelled_stays, get_stays_at_risk

logger = logging.getLogger(__name__)

WARNING_HORIZON = 12 * HOUR
CALIBRATION_BANDS = 10


def get_admission_terms(layers: Layers) -> dict[str, str]:
    """Return the model terms available at admission: patient features and diagnoses recorded by then."""
    return {
        **PATIENT_FEATURES,
        **{flag: flag for flag in layers.definitions.comorbidities},
    }


def get_risk_terms(layers: Layers) -> dict[str, str]:
    """Return the risk model terms: the admission terms plus bedside and lab features."""
    return {**get_admission_terms(layers), **BEDSIDE_FEATURES, **LAB_FEATURES}


def with_admission_inputs(stays: DataFrame, layers: Layers) -> DataFrame:
    """Add the input columns for `get_admission_terms`. `stays` must already include patient weight."""
    stays_with_demographics = materialize(
        with_demographics(stays, layers.raw["patients"])
    )
    return with_known_history(
        stays_with_demographics, layers.raw["conditions"], layers.definitions
    )


def first_day_inputs(layers: Layers) -> DataFrame:
    """Return the stays at risk after 24 hours, with the `later_aki` label and input columns for `get_risk_terms`."""
    admission_inputs = with_admission_inputs(
        get_stays_at_risk(layers.hold("creatinine", "urine").findings), layers
    )
    return with_course_features(
        admission_inputs.withColumn("step", F.lit(DAY // STEP)), layers
    )


def six_hourly_inputs(layers: Layers) -> DataFrame:
    """Return model inputs and `aki_in_12h` for each labelled stay at every `score_time` before discharge and onset."""
    admission_inputs = with_admission_inputs(
        labelled_stays(layers.hold("creatinine", "urine").findings), layers
    )
    last_step = (
        count_started_intervals("intime", "least(outtime, onset_time)", STEP) - 1
    )
    prediction_points = (
        explode_range(admission_inputs, "step", F.lit(1), last_step)
        .withColumn("score_time", add_intervals("intime", "step", STEP))
        .withColumn(
            "aki_in_12h",
            is_true(F.col("onset_time") <= F.col("score_time") + WARNING_HORIZON),
        )
        .drop("outtime", "onset_time")
    )
    return with_course_features(prediction_points, layers)


def evaluate_scores(scores: DataFrame, label_col: str) -> DataFrame:
    """Compute exact ROC AUC, mean risk, observed event rate and Brier score for the training and held-out splits."""
    label = F.col(label_col).cast("double")
    metrics = scores.groupBy("held_out").agg(
        F.avg("risk").alias("mean_risk"),
        F.avg(label).alias("observed_share"),
        F.avg((F.col("risk") - label) ** 2).alias("brier_score"),
    )
    return compute_roc_auc(scores, ["held_out"], "risk", label_col).join(
        metrics, "held_out"
    )


def compute_calibration(scores: DataFrame, label_col: str) -> DataFrame:
    """Compare predicted and observed risk in ten equal-width bins, separately for the training and held-out splits."""
    bin_start = F.expr(
        f"least(floor(risk * {CALIBRATION_BANDS}), {CALIBRATION_BANDS - 1}) / {CALIBRATION_BANDS}"
    )
    return scores.groupBy("held_out", bin_start.alias("risk_from")).agg(
        F.count("*").alias("scored"),
        F.avg("risk").alias("mean_risk"),
        F.avg(F.col(label_col).cast("double")).alias("observed_share"),
    )


@dataclass(frozen=True)
class RiskTask:
    """A risk prediction task, defined by its output name prefix, input builder, key columns and label column."""

    name: str
    inputs: Callable[[Layers], DataFrame]
    keys: tuple[str, ...]
    outcome: str

    def train(
        self, layers: Layers, store: TableStore, hold_out_from: datetime = HOLD_OUT_FROM
    ) -> DataFrame:
        """Fit on stays admitted before the cutoff, score all stays, and save the model, scores and metrics."""
        dataset = self.inputs(layers).withColumn("held_out", is_held_out(hold_out_from))
        model = fit_classifier(
            dataset.filter("NOT held_out"), get_risk_terms(layers), self.outcome
        )
        scored = with_risk(model, dataset).select(
            *self.keys, "held_out", self.outcome, "risk"
        )
        scores = store.replace(f"{self.name}_scores", scored)

        def write_evaluation() -> None:
            metrics = store.replace(
                f"{self.name}_evaluation", evaluate_scores(scores, self.outcome)
            )
            for row in metrics.filter("held_out").collect():
                logger.info(
                    "Predicting %s for held-out rows: %s", self.outcome, row.asDict()
                )

        write_tasks = [
            write_evaluation,
            lambda: store.replace(
                f"{self.name}_calibration", compute_calibration(scores, self.outcome)
            ),
            lambda: save_model(model, store, f"{self.name}_fitted"),
        ]
        run_concurrently(store.spark, lambda task: task(), write_tasks)
        return scores

    def score(self, layers: Layers, store: TableStore) -> DataFrame:
        """Score new data with the model saved by `train`."""
        model = PipelineModel.load(store.path(f"{self.name}_fitted"))
        return with_risk(model, self.inputs(layers)).select(*self.keys, "risk")


FIRST_DAY_RISK = RiskTask("first_day_risk", first_day_inputs, ("stay_id",), "later_aki")
EARLY_WARNING = RiskTask(
    "early_warning", six_hourly_inputs, ("stay_id", "score_time"), "aki_in_12h"
)


def aki_risk_model(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Train on earlier stays to predict, 24 hours after admission, which patients will develop AKI."""
    return FIRST_DAY_RISK.train(
        Layers.open(spark, data_dir), TableStore(spark, destination)
    )


def aki_early_warning(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Score each stay every six hours for the risk of AKI onset within the next 12 hours."""
    return EARLY_WARNING.train(
        Layers.open(spark, data_dir), TableStore(spark, destination)
    )
