"""AKI onset, recurrence and recovery.

*In-stay labels* are those between a stay's admission and discharge, inclusive. A stay is *labelled* if it has at
least one, and its *onset* is the time of the earliest positive one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.times import DAY, HOUR, MICROSECOND, elapsed
from wardline.operators.joins import salted_join, interval_join
from wardline.operators.measures import max_measure, sum_measure
from wardline.operators.sessions import sessionize
from wardline.operators.thinning import throttle_events
from wardline.plans.labels import by_creatinine, by_urine
from wardline.plans.layers import Layers
from wardline.sources.scratch import materialize

IN_STAY = "charttime BETWEEN intime AND outtime"

_ONSET_CAUSE_SQL = """CASE
    WHEN creatinine_onset = urine_onset THEN 'both'
    WHEN creatinine_onset = onset_time THEN 'creatinine'
    WHEN urine_onset = onset_time THEN 'urine'
END"""

_ONSET_CHANGE_SQL = """CASE
    WHEN onset_time <=> revised_onset_time THEN 'same'
    WHEN revised_onset_time IS NULL THEN 'lost'
    WHEN onset_time IS NULL THEN 'gained'
    WHEN revised_onset_time < onset_time THEN 'earlier'
    ELSE 'later'
END"""


def first_time_where(condition: Column) -> Column:
    """Return an aggregate expression for the earliest `charttime` at which `condition` is true."""
    return F.min(F.when(condition, F.col("charttime")))


def labelled_stays(findings: DataFrame) -> DataFrame:
    """Return one row per labelled stay with its patient, period, weight and `onset_time` (null if no AKI)."""
    by_stay = findings.filter(IN_STAY).groupBy(
        "stay_id", "patient_id", "intime", "outtime"
    )
    onset_time = first_time_where(F.col("is_aki"))
    return by_stay.agg(
        F.max("admission_weight").alias("admission_weight"),
        onset_time.alias("onset_time"),
    )


def get_stays_at_risk(findings: DataFrame, landmark: timedelta = DAY) -> DataFrame:
    """Return the labelled stays that are still ongoing and AKI-free at the landmark time.

    The `later_aki` flag replaces `outtime` and `onset_time`. Restricting to these stays avoids attributing
    pre-existing AKI to first-day exposures.
    """
    return (
        labelled_stays(findings)
        .filter(F.least("outtime", "onset_time") > F.col("intime") + landmark)
        .withColumn("later_aki", F.isnotnull("onset_time"))
        .drop("outtime", "onset_time")
    )


def compare_onsets(findings: DataFrame, revised_findings: DataFrame) -> DataFrame:
    """Return `onset_time`, `revised_onset_time` and the type of `change` for each stay labelled in either input."""
    original = labelled_stays(findings).select("stay_id", "onset_time")
    revised = labelled_stays(revised_findings).selectExpr(
        "stay_id", "onset_time AS revised_onset_time"
    )
    return original.join(revised, "stay_id", "full").withColumn(
        "change", F.expr(_ONSET_CHANGE_SQL)
    )


def describe_onsets(counted_labels: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per stay with its in-stay label counts and the time and cause of onset."""
    in_stay = F.expr(IN_STAY)
    summaries = counted_labels.groupBy("stay_id").agg(
        F.expr(f"sum(copies) FILTER (WHERE {IN_STAY}) AS label_rows"),
        F.expr(f"sum(copies) FILTER (WHERE is_aki AND {IN_STAY}) AS aki_rows"),
        first_time_where(in_stay & by_creatinine()).alias("creatinine_onset"),
        first_time_where(in_stay & by_urine()).alias("urine_onset"),
        F.expr("bool_or(is_aki AND charttime < intime) AS aki_before_admission"),
    )
    return (
        periods.join(summaries, "stay_id", "left")
        .withColumn("onset_time", F.least("creatinine_onset", "urine_onset"))
        .withColumns(
            {
                "hours_to_onset": elapsed("intime", "onset_time", HOUR),
                "onset_cause": F.expr(_ONSET_CAUSE_SQL),
            }
        )
        .fillna({"label_rows": 0, "aki_rows": 0, "aki_before_admission": False})
        .select(
            "stay_id",
            "label_rows",
            "aki_rows",
            "onset_time",
            "hours_to_onset",
            "onset_cause",
            "aki_before_admission",
        )
    )


def aki_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the AKI onset time and triggering criterion, if any, for every stay."""
    layers = Layers.open(spark, data_dir)
    return describe_onsets(layers.counted_labels, layers.periods)


def find_injury_episodes(
    findings: DataFrame, max_gap: timedelta = 48 * HOUR
) -> DataFrame:
    """Sessionize each stay's AKI-positive timestamps into episodes, splitting on gaps longer than `max_gap`.

    Readings outside the stay period are included. Negative readings do not end an episode.
    """
    positive_times = (
        findings.filter("is_aki")
        .groupBy("stay_id", "charttime")
        .agg(
            F.bool_or(by_creatinine()).alias("creatinine"),
            F.bool_or(by_urine()).alias("urine"),
        )
        .withColumn("times", F.lit(1))
    )
    measures = {
        "positive_times": sum_measure("times"),
        "by_creatinine": max_measure("creatinine"),
        "by_urine": max_measure("urine"),
    }
    episodes = sessionize(positive_times, "stay_id", "charttime", max_gap, measures)
    return episodes.withColumnRenamed("session_no", "episode_no")


def aki_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge positive readings that are at most 48 hours apart into AKI episodes."""
    return find_injury_episodes(Layers.open(spark, data_dir).findings)


def find_recoveries(
    onsets: DataFrame,
    creatinine: DataFrame,
    baselines: DataFrame,
    ratio_threshold: float = 1.5,
) -> DataFrame:
    """Find each stay's peak creatinine at or after onset, and its recovery time.

    Recovery is the first result after both the peak and the last elevated result, where elevated means at
    least `ratio_threshold` times the baseline. Stays with no positive baseline, or no result at or after
    onset, are excluded.
    """
    aki_stays = (
        onsets.select("stay_id", "onset_time").dropna().join(baselines, "stay_id")
    )
    results = materialize(
        salted_join(
            creatinine, aki_stays, ["stay_id"], spread_by="charttime", how="inner"
        )
        .filter("charttime >= onset_time AND baseline_creatinine > 0")
        .select("stay_id", "baseline_creatinine", "charttime", "valuenum")
    )
    stay_summaries = results.groupBy("stay_id", "baseline_creatinine").agg(
        F.expr("max(valuenum) AS peak_creatinine"),
        F.expr("min(struct(-valuenum, charttime)).charttime AS peak_time"),
        F.expr(
            f"max(charttime) FILTER (WHERE valuenum / baseline_creatinine >= {ratio_threshold}D) AS last_high_time"
        ),
        F.expr("max(struct(charttime, valuenum)).valuenum AS last_creatinine"),
    )
    is_recovered = F.expr("charttime > greatest(peak_time, last_high_time)")
    return (
        salted_join(
            results.select("stay_id", "charttime"),
            stay_summaries,
            ["stay_id"],
            spread_by="charttime",
        )
        .groupBy(*stay_summaries.columns)
        .agg(first_time_where(is_recovered).alias("recovery_time"))
        .select(
            "stay_id",
            "baseline_creatinine",
            "peak_creatinine",
            "peak_time",
            "recovery_time",
            "last_creatinine",
        )
    )


def aki_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak creatinine after onset and whether kidney function recovered before discharge."""
    layers = Layers.open(spark, data_dir).hold("creatinine")
    return find_recoveries(
        labelled_stays(layers.findings), layers.creatinine, layers.baselines
    )


def replay_alerts(findings: DataFrame, cooldown: timedelta = 12 * HOUR) -> DataFrame:
    """Return one row per simulated alert, with the number of positive timestamps it suppressed.

    Each positive in-stay timestamp raises an alert unless the stay's previous alert is less than `cooldown` old.
    """
    positive_times = materialize(
        findings.filter(f"is_aki AND {IN_STAY}")
        .select("stay_id", "charttime")
        .distinct()
    )
    alerts = throttle_events(positive_times, "stay_id", "charttime", cooldown).toDF(
        "stay_id", "alert_time", "alert_no"
    )
    cooldown_end = F.col("alert_time") + (cooldown - MICROSECOND)
    return (
        interval_join(
            positive_times, alerts, "stay_id", "charttime", "alert_time", cooldown_end
        )
        .groupBy("stay_id", "alert_no", "alert_time")
        .agg(F.expr("count(*) - 1 AS suppressed_times"))
    )


def aki_alert_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the labels as alerts with a 12-hour cooldown to estimate the alert load on staff."""
    return replay_alerts(Layers.open(spark, data_dir).findings)
