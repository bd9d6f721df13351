"""Creatinine models: next-result forecasting and trajectory clustering."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import PLAUSIBLE_RANGES
from wardline.features.course import (
    BEDSIDE_FEATURES,
    PATIENT_FEATURES,
    completed_steps,
    with_course_features,
)
from wardline.functions.columns import clamp
from wardline.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    elapsed,
    count_full_intervals,
)
from wardline.models.fitting import (
    HOLD_OUT_FROM,
    fit_regression,
    is_held_out,
    with_prediction,
)
from wardline.operators.joins import salted_join, interval_join
from wardline.operators.neighbours import next_within
from wardline.plans.layers import Layers
from wardline.session import run_concurrently
from wardline.sources.scratch import materialize
from wardline.sources.store import TableStore

logger = logging.getLogger(__name__)

TRAJECTORY_DAYS = ("ratio_day1", "ratio_day2", "ratio_day3")
MAX_RATIO = 5.0
CLUSTER_SEEDS = (1, 2, 3)

_STATE_TERMS = {
    **BEDSIDE_FEATURES,
    "level": "ln(current_value)",
    "last_step": "tanh(3 * ln(current_value / creatinine_last))",
    "above_mean": "ln(current_value / creatinine_mean_7d)",
    "above_floor": "ln(current_value / creatinine_min_7d)",
    "urea_ratio": "ln(bun_last / current_value / 15)",
}
# A trend's effect scales with the forecast horizon, so each state term also gets an interaction with `days_ahead`.
_FORECAST_TERMS = {
    **PATIENT_FEATURES,
    **_STATE_TERMS,
    "days_ahead": "days_ahead",
    **{f"{name}_ahead": f"days_ahead * ({sql})" for name, sql in _STATE_TERMS.items()},
}


def consecutive_results(
    creatinine: DataFrame, max_gap: timedelta = 48 * HOUR
) -> DataFrame:
    """Pair the highest plausible result per stay and timestamp with the next one, keeping pairs within `max_gap`."""
    results = (
        creatinine.filter(F.col("valuenum").between(*PLAUSIBLE_RANGES["creatinine"]))
        .groupBy("stay_id", "charttime")
        .agg(F.max("valuenum").alias("current_value"))
    )
    return next_within(
        results, "stay_id", "charttime", "current_value", max_gap
    ).filter("next_time IS NOT NULL")


def next_creatinine_forecast(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    hold_out_from: datetime = HOLD_OUT_FROM,
) -> DataFrame:
    """Forecast each stay's next creatinine result from its clinical course so far.

    A regression fitted on stays admitted before the cutoff predicts the change on the log scale. Writes the
    `forecast_scores` and `forecast_evaluation` tables to `destination`. The latter compares the mean squared log
    error with that of a naive baseline that carries the current value forward.
    """
    layers = Layers.open(spark, data_dir).hold("stays", "creatinine")
    store = TableStore(spark, destination)
    prediction_points = salted_join(
        consecutive_results(layers.creatinine), layers.stays, ["stay_id"], "charttime"
    ).withColumns(
        {
            "step": completed_steps("charttime"),
            "days_ahead": elapsed("charttime", "next_time", DAY),
            "held_out": is_held_out(hold_out_from),
        }
    )
    inputs = with_course_features(prediction_points, layers)

    log_change = F.expr("ln(next_value / current_value)")
    model = fit_regression(
        inputs.filter("NOT held_out"), _FORECAST_TERMS, log_change, expected=0.0
    )
    forecast = clamp(
        F.expr("current_value * exp(prediction)"), *PLAUSIBLE_RANGES["creatinine"]
    )
    output_cols = [
        "stay_id",
        "charttime",
        "current_value",
        "next_time",
        "next_value",
        "held_out",
    ]
    predictions = with_prediction(model, inputs).select(
        *output_cols, forecast.alias("forecast")
    )
    forecasts = store.replace("forecast_scores", predictions)

    metrics = forecasts.groupBy("held_out").agg(
        F.count("*").alias("results"),
        F.expr("avg(pow(ln(forecast / next_value), 2)) AS forecast_error"),
        F.avg(log_change**2).alias("no_change_error"),
    )
    for row in (
        store.replace("forecast_evaluation", metrics).filter("held_out").collect()
    ):
        logger.info("Forecasting creatinine for held-out rows: %s", row.asDict())
    return forecasts


def build_trajectories(
    creatinine: DataFrame, baselines: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute the ratio of peak to baseline creatinine for each of the first three days, clamped to [0, 5].

    Only stays with a positive baseline and a result on all three days are included.
    """
    stays = periods.select("stay_id", "intime").join(
        baselines.filter("baseline_creatinine > 0"), "stay_id"
    )
    window_end = F.col("intime") + (len(TRAJECTORY_DAYS) * DAY - MICROSECOND)
    day_index = count_full_intervals("intime", "charttime", DAY)
    ratio = clamp(F.expr("valuenum / baseline_creatinine"), 0.0, MAX_RATIO)
    return (
        interval_join(creatinine, stays, "stay_id", "charttime", "intime", window_end)
        .groupBy("stay_id")
        .agg(
            *(
                F.max(F.when(day_index == i, ratio)).alias(name)
                for i, name in enumerate(TRAJECTORY_DAYS)
            )
        )
        .dropna()
    )


def with_cluster(
    df: DataFrame, feature_cols: tuple[str, ...], clusters: int
) -> DataFrame:
    """Add `cluster_no` from the lowest-cost k-means run, numbering clusters by the mean of the last feature."""
    if df.isEmpty():
        return df.withColumn("cluster_no", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct points than clusters.
        return KMeans(k=clusters, seed=seed, maxIter=100, solver="row").fit(vectors)

    best_model = min(
        run_concurrently(df.sparkSession, fit_kmeans, CLUSTER_SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    assignments = best_model.transform(vectors)
    cluster_means = dict(
        assignments.groupBy("prediction").agg(F.avg(feature_cols[-1])).collect()
    )
    cluster_rank = (
        F.array_position(
            F.lit(sorted(cluster_means, key=cluster_means.get)), F.col("prediction")
        )
        - 1
    )
    return assignments.select(*df.columns, cluster_rank.cast("int").alias("cluster_no"))


def creatinine_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stays into four groups by creatinine trajectory over their first three days, mildest first."""
    layers = Layers.open(spark, data_dir).hold("creatinine")
    trajectories = materialize(
        build_trajectories(layers.creatinine, layers.baselines, layers.periods)
    )
    return with_cluster(trajectories, TRAJECTORY_DAYS, clusters=4)
