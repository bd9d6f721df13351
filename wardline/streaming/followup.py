"""Stream-stream outer join of medication doses to their follow-up creatinine results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import DEFAULT_DEFINITIONS, Definitions
from wardline.functions.times import HOUR, MICROSECOND, ZERO_DURATION
from wardline.operators.frames import union_by_name
from wardline.operators.joins import interval_join
from wardline.plans.derive import select_item_readings
from wardline.plans.flatten import parse_medications
from wardline.session import run_concurrently
from wardline.sources.logs import BatchLog
from wardline.sources.partitioned import CopyOnWriteTable
from wardline.streaming.base import StreamJob, StreamSettings

_DOSE_SCHEMA = (
    "dose_id string, patient_id string, drug_code string, start_time timestamp_ntz"
)
_RESULT_SCHEMA = "lab_id string, charttime timestamp_ntz, creatinine double"


class DoseFollowUp(StreamJob):
    """Left join each dose to the patient's creatinine results from the next 48 hours.

    Spark's built-in stream-stream outer join would delay an unmatched dose until the watermark passes and
    drop late data. This job emits the dose immediately and replaces that row when a result arrives. The join
    is incremental: each micro-batch adds only pairs involving its own rows and never recomputes earlier ones.
    """

    name = "dose_followup"
    span = 48 * HOUR

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        definitions: Definitions = DEFAULT_DEFINITIONS,
    ):
        super().__init__(spark, settings, definitions)
        self._days = self.by_time("start_time")
        self._doses = BatchLog(spark, self.folder("doses"), _DOSE_SCHEMA, self._days)
        self._results = BatchLog(
            spark,
            self.folder("results"),
            f"patient_id string, {_RESULT_SCHEMA}",
            self.by_time("charttime"),
        )
        self._pairs = CopyOnWriteTable(
            spark, self.folder("pairs"), f"{_DOSE_SCHEMA}, {_RESULT_SCHEMA}", self._days
        )

    def source(self) -> DataFrame:
        doses = parse_medications(
            self.arriving("medications"), "id", "patient_id", "drug_code", "start_time"
        )
        items = self.definitions.creatinine_items
        results = select_item_readings(
            self.arriving("labevents"),
            items,
            self.definitions,
            "id",
            "patient_id",
            "charttime",
        )
        results = results.withColumnsRenamed({"id": "lab_id", "valuenum": "creatinine"})
        return union_by_name(
            [doses.withColumnRenamed("id", "dose_id"), results]
        ).filter("patient_id != ''")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_to_log(log: BatchLog) -> set[int]:
            return log.append(
                batch_df.filter(F.isnotnull(log.partitioning.time)), batch_id
            )

        dose_partitions, result_partitions = run_concurrently(
            self.spark, append_to_log, [self._doses, self._results]
        )
        affected_partitions = dose_partitions | self._days.around(
            result_partitions, self.span, ZERO_DURATION
        )
        doses = self._doses.read(affected_partitions)
        results = self._results.read(
            self._days.around(affected_partitions, ZERO_DURATION, self.span)
        )

        is_new = F.col("batch") == batch_id
        new_results = results.filter(is_new)
        new_dose_pairs = self._follow(doses.filter(is_new), results, "left")
        prior_dose_pairs = self._follow(doses.filter(~is_new), new_results, "inner")

        def merge_pairs(existing: DataFrame) -> DataFrame:
            unmatched_doses = self._follow(
                existing.filter("charttime IS NULL"), new_results, "left_anti"
            )
            return union_by_name(
                [
                    existing.filter("charttime IS NOT NULL"),
                    unmatched_doses,
                    new_dose_pairs,
                    prior_dose_pairs,
                ]
            )

        self._pairs.revise(affected_partitions, merge_pairs, change_id=batch_id)

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _follow(self, doses: DataFrame, results: DataFrame, how: str) -> DataFrame:
        """Join doses to the patient's results with `charttime` in (`start_time`, `start_time` + `span`]."""
        earliest_start = F.col("charttime") - self.span
        latest_start = F.col("charttime") - MICROSECOND
        dose_events = doses.select("dose_id", "patient_id", "drug_code", "start_time")
        return interval_join(
            dose_events,
            results.drop("batch"),
            "patient_id",
            "start_time",
            earliest_start,
            latest_start,
            how,
        )
