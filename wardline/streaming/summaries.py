"""Incremental aggregates, updated by merging in each micro-batch. Input history is never stored or reprocessed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import DEFAULT_DEFINITIONS, Definitions
from wardline.functions.codes import family_flags
from wardline.functions.times import DAY, HOUR, time_block_index, block_start
from wardline.operators.frames import union_by_name
from wardline.operators.measures import sum_measure
from wardline.operators.ranks import get_first_per_key
from wardline.operators.sessions import sessionize, merge_partial_sessions
from wardline.plans.derive import (
    select_item_readings,
    build_vitals_without_fanout,
    select_vital_readings,
)
from wardline.plans.flatten import parse_conditions
from wardline.sources.logs import MergeOnReadTable
from wardline.sources.partitioned import HashPartitioning, CopyOnWriteTable
from wardline.streaming.base import StreamJob, StreamSettings

_HAS_STAY_AND_TIME = "stay_id != '' AND charttime IS NOT NULL"


class VitalWindows(StreamJob):
    """Aggregate bedside vitals per stay over six-hour sliding windows that start at every even UTC hour."""

    name = "vital_windows"
    _SLIDE = 2 * HOUR
    _FIGURES = {
        "readings": "sum",
        "sum_value": "sum",
        "min_value": "min",
        "max_value": "max",
    }

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        definitions: Definitions = DEFAULT_DEFINITIONS,
    ):
        super().__init__(spark, settings, definitions)
        schema = (
            "stay_id string, vital_type string, window_start timestamp_ntz, readings bigint, sum_value double, "
            "min_value double, max_value double"
        )
        self._windows = CopyOnWriteTable(
            spark, self.folder("windows"), schema, self.by_time("window_start")
        )

    def source(self) -> DataFrame:
        return select_vital_readings(
            self.arriving("chartevents"), self.definitions, "stay_id", "charttime"
        ).filter(_HAS_STAY_AND_TIME)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = batch_df.select(
            "*", F.window("charttime", "6 hours", "2 hours")
        ).selectExpr(
            "stay_id",
            "vital_type",
            "window.start AS window_start",
            "1L AS readings",
            *(
                f"valuenum AS {name}"
                for name in ("sum_value", "min_value", "max_value")
            ),
        )
        affected_partitions = self._windows.partitions_of(partial_aggs)
        self._windows.revise(
            affected_partitions,
            lambda existing: self._combine(union_by_name([existing, partial_aggs])),
            change_id=batch_id,
        )

    def result(self) -> DataFrame:
        windows = self._windows.read().withColumn(
            "sum_value", F.expr("sum_value / readings")
        )
        return windows.withColumnRenamed("sum_value", "mean_value")

    @classmethod
    def _combine(cls, windows: DataFrame) -> DataFrame:
        """Merge partial aggregates per window.

        The keys are larger than the aggregates, so each day's windows for a stay and vital type are packed
        into one row to reduce shuffle size.
        """
        slots_per_day = DAY // cls._SLIDE
        agg_template = ", ".join(
            f"{agg_func}(IF(_slot = {{0}}, {name}, NULL))"
            for name, agg_func in cls._FIGURES.items()
        )
        slot_aggs = [
            F.expr(f"struct({slot}, {agg_template.format(slot)})")
            for slot in range(slots_per_day)
        ]
        return (
            windows.withColumn("_number", time_block_index("window_start", cls._SLIDE))
            .selectExpr(
                "*",
                f"_number div {slots_per_day} AS _day",
                f"_number % {slots_per_day} AS _slot",
            )
            .groupBy("stay_id", "vital_type", "_day")
            .agg(F.array(*slot_aggs).alias("_slots"))
            .select(
                "stay_id",
                "vital_type",
                "_day",
                F.inline("_slots").alias("_slot", *cls._FIGURES),
            )
            .filter("readings > 0")
            .withColumn(
                "window_start",
                block_start(f"_day * {slots_per_day} + _slot", cls._SLIDE),
            )
            .drop("_day", "_slot")
        )


class MonitoringSessions(StreamJob):
    """Sessionize heart rate readings per stay to reveal gaps in monitoring.

    A gap of more than two hours ends a session. A late-arriving reading may merge two sessions.
    """

    name = "monitoring_sessions"
    gap = 2 * HOUR
    _MEASURES = {"readings": sum_measure("readings")}

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        definitions: Definitions = DEFAULT_DEFINITIONS,
    ):
        super().__init__(spark, settings, definitions)
        schema = "stay_id string, first_time timestamp_ntz, last_time timestamp_ntz, readings bigint"
        partitioning = self.by_time("last_time")
        self._sessions = MergeOnReadTable(
            spark,
            self.folder("sessions"),
            schema,
            partitioning,
            self._unite,
            ["stay_id"],
        )

    def source(self) -> DataFrame:
        items = [self.definitions.vital_items["heart_rate"]]
        heart_rates = select_item_readings(
            self.arriving("chartevents"),
            items,
            self.definitions,
            "stay_id",
            "charttime",
        )
        return heart_rates.filter(_HAS_STAY_AND_TIME).withColumn("readings", F.lit(1))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sessions.add(
            sessionize(batch_df, "stay_id", "charttime", self.gap, self._MEASURES),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _unite(self, sessions: DataFrame) -> DataFrame:
        return merge_partial_sessions(sessions, "stay_id", self.gap, self._MEASURES)


class LatestVitals(StreamJob):
    """Maintain the latest value of each vital sign per stay, by event time, from the chart and lab streams.

    A late-arriving older reading never replaces a newer one. Timestamp ties resolve to the lowest value.
    """

    name = "latest_vitals"
    needs_stays = True
    _KEYS = ("stay_id", "vital_type")

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        stays: DataFrame,
        definitions: Definitions = DEFAULT_DEFINITIONS,
    ):
        super().__init__(spark, settings, definitions)
        self.stays = stays
        schema = "stay_id string, vital_type string, charttime timestamp_ntz, valuenum double"
        partitioning = self.by_time("charttime")
        self._board = MergeOnReadTable(
            spark, self.folder("board"), schema, partitioning, self._latest, self._KEYS
        )

    def source(self) -> DataFrame:
        readings = union_by_name(
            [self.arriving("chartevents"), self.arriving("labevents")]
        )
        return build_vitals_without_fanout(
            readings, self.stays, self.definitions
        ).filter(_HAS_STAY_AND_TIME)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._board.add(self._latest(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._board.read()

    def _latest(self, readings: DataFrame) -> DataFrame:
        return get_first_per_key(
            readings, self._KEYS, [F.desc("charttime"), "valuenum"]
        )


class ComorbidityFlags(StreamJob):
    """Incrementally update each patient's comorbidity flags and diagnosis count as diagnoses arrive."""

    name = "comorbidity_flags"

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        definitions: Definitions = DEFAULT_DEFINITIONS,
    ):
        super().__init__(spark, settings, definitions)
        self._families = definitions.comorbidities
        schema = ", ".join(
            [
                "patient_id string",
                "condition_rows bigint",
                *(f"{flag} int" for flag in self._families),
            ]
        )
        partitioning = HashPartitioning("patient_id", settings.buckets)
        self._flags = MergeOnReadTable(
            spark, self.folder("flags"), schema, partitioning, self._combine
        )

    def source(self) -> DataFrame:
        return parse_conditions(
            self.arriving("conditions"), "patient_id", "icd_system", "icd_code"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_flags = batch_df.groupBy("patient_id").agg(
            F.count("*").alias("condition_rows"), *family_flags(self._families)
        )
        self._flags.add(batch_flags, batch_id)

    def result(self) -> DataFrame:
        return self._flags.read()

    def _combine(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("patient_id").agg(
            F.sum("condition_rows").alias("condition_rows"),
            *(F.max(flag).alias(flag) for flag in self._families),
        )
