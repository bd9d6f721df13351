"""Kidney injury alerts that are raised, updated and retracted as readings arrive, possibly out of order.

The criteria use the same functions as the batch labels, which keeps streaming and batch logic consistent.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import DEFAULT_DEFINITIONS, Definitions
from wardline.functions.times import (
    DAY,
    ZERO_DURATION,
    time_block_index,
    overlapping_blocks,
)
from wardline.operators.frames import union_by_name
from wardline.plans.derive import build_creatinine_series, build_urine_series
from wardline.plans.labels import (
    by_creatinine,
    by_urine,
    build_creatinine_course,
    evaluate_urine_criterion,
    build_urine_course,
)
from wardline.sources.logs import BatchLog
from wardline.sources.partitioned import CopyOnWriteTable
from wardline.streaming.base import StreamJob, StreamSettings


class _TrailingAlerts(StreamJob):
    """Base class for alerts computed from a stay's readings over a trailing window of length `span`.

    A new reading can affect alerts from its own timestamp up to one `span` later. For that stay only, alerts
    on the days in that range are recomputed from the stored readings and replace the existing alerts.
    """

    needs_stays = True
    reading_schema: str
    alert_schema: str

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        stays: DataFrame,
        definitions: Definitions = DEFAULT_DEFINITIONS,
    ):
        super().__init__(spark, settings, definitions)
        self.stays = stays
        self._days = self.by_time("charttime")
        self._readings = BatchLog(
            spark, self.folder("readings"), self.reading_schema, self._days
        )
        self._alerts = CopyOnWriteTable(
            spark, self.folder("alerts"), self.alert_schema, self._days
        )

    @property
    @abstractmethod
    def span(self) -> timedelta:
        """The length of the lookback window."""

    @abstractmethod
    def judge(self, readings_df: DataFrame) -> DataFrame:
        """Evaluate the criteria against the readings and return the resulting alerts."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        span = self.span
        batch_partitions = self._readings.append(batch_df, batch_id)
        new_df = self._readings.read(batch_partitions).filter(
            F.col("batch") == batch_id
        )
        context_df = self._readings.read(
            self._days.around(batch_partitions, span, span)
        )

        affected_days_df = _get_surrounding_days(new_df, ZERO_DURATION, span)
        # Whole days are recomputed, so include readings from one span before the start of the first affected day.
        alerts_df = self.judge(
            _filter_by_days(
                context_df, _get_surrounding_days(new_df, span + DAY, span), "left_semi"
            )
        )

        def replace_affected_alerts(existing_df: DataFrame) -> DataFrame:
            return union_by_name(
                [
                    _filter_by_days(existing_df, affected_days_df, "left_anti"),
                    _filter_by_days(alerts_df, affected_days_df, "left_semi"),
                ]
            )

        self._alerts.revise(
            self._days.around(batch_partitions, ZERO_DURATION, span),
            replace_affected_alerts,
            change_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


def _get_surrounding_days(
    readings_df: DataFrame, lookback: timedelta, lookahead: timedelta
) -> DataFrame:
    days = overlapping_blocks("charttime", DAY, lookback, lookahead)
    return readings_df.select("stay_id", F.explode(days).alias("day")).distinct()


def _filter_by_days(df: DataFrame, days_df: DataFrame, how: str) -> DataFrame:
    return (
        df.withColumn("day", time_block_index("charttime", DAY))
        .join(days_df, ["stay_id", "day"], how)
        .drop("day")
    )


class CreatinineAlerts(_TrailingAlerts):
    """Raise an alert for each creatinine result that meets a criterion, and update it when late results arrive."""

    name = "creatinine_alerts"
    reading_schema = "stay_id string, charttime timestamp_ntz, valuenum double"
    alert_schema = (
        "stay_id string, charttime timestamp_ntz, current_scr double, min_48h double, min_7d double, "
        "criteria_absolute_spike boolean, criteria_relative_rolling boolean"
    )

    @property
    def span(self) -> timedelta:
        return max(self.definitions.spike_span, self.definitions.ratio_span)

    def source(self) -> DataFrame:
        return build_creatinine_series(
            self.arriving("labevents"), self.stays, self.definitions
        ).drop("patient_id")

    def judge(self, readings_df: DataFrame) -> DataFrame:
        positive_df = build_creatinine_course(readings_df, self.definitions).filter(
            by_creatinine()
        )
        return positive_df.withColumnsRenamed(
            {"spike_floor": "min_48h", "ratio_floor": "min_7d"}
        )


class UrineAlerts(_TrailingAlerts):
    """Raise an alert whenever urine output is low, and retract it if late readings make up the shortfall."""

    name = "urine_alerts"
    reading_schema = "stay_id string, charttime timestamp_ntz, urine_volume double"
    alert_schema = (
        "stay_id string, charttime timestamp_ntz, volume_6h double, rate double"
    )

    @property
    def span(self) -> timedelta:
        return self.definitions.urine_span

    def source(self) -> DataFrame:
        return build_urine_series(
            self.arriving("outputevents"), self.definitions
        ).filter("charttime IS NOT NULL")

    def judge(self, readings_df: DataFrame) -> DataFrame:
        positive_df = evaluate_urine_criterion(
            build_urine_course(readings_df, self.definitions),
            self.stays,
            self.definitions,
        ).filter(by_urine())
        return positive_df.withColumnsRenamed(
            {"span_volume": "volume_6h", "urine_rate": "rate"}
        )
