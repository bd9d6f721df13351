"""Incrementally update stored tables from deliveries (batches of new rows), without a full refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import Definitions
from wardline.functions.times import DAY, time_block_index, interval_literal
from wardline.operators.frames import union_by_name
from wardline.operators.joins import salted_join
from wardline.operators.ranks import get_first_per_key
from wardline.plans.derive import (
    build_creatinine_baselines,
    match_to_stays,
    select_item_readings,
    build_urine_series,
)
from wardline.plans.flatten import parse_readings
from wardline.plans.labels import build_kidney_injury_labels
from wardline.plans.layers import Layers
from wardline.sources.logs import MergeOnReadTable
from wardline.sources.partitioned import TimePartitioning, CopyOnWriteTable
from wardline.sources.raw import OBSERVATION_TABLES, RAW_COLUMNS
from wardline.sources.scratch import materialize, materialize_all, scratch_scope

WITHDRAWN_STATUS = "entered-in-error"

_RESULT_SCHEMA = (
    "id string, patient_id string, item_code string, charttime timestamp_ntz, valuenum double, status string, "
    "issued_at timestamp_ntz"
)
_READING_SCHEMA = "kind string, patient_id string, stay_id string, charttime timestamp_ntz, valuenum double, delivery string"
_LABEL_SCHEMA = (
    "stay_id string, charttime timestamp_ntz, current_scr double, baseline_creatinine double, "
    "criteria_absolute_spike boolean, criteria_relative_rolling boolean, criteria_urine_output boolean, "
    "is_aki boolean"
)


class CurrentLabResults:
    """A stored table with the latest version of every lab result.

    Withdrawn results are retained as tombstones so that replaying a delivery cannot restore an older version;
    `read` filters them out. Deliveries can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str, partition_days: int = 1):
        partitioning = TimePartitioning("charttime", partition_days)
        self._table = MergeOnReadTable(
            spark,
            path,
            _RESULT_SCHEMA,
            partitioning,
            latest_versions,
            moving_keys=["id"],
        )

    def apply(self, delivery: DataFrame) -> None:
        """Upsert or soft-delete results by id from a batch of raw lab rows."""
        self._table.add(latest_versions(parse_readings(delivery, *self._table.columns)))

    def read(self) -> DataFrame:
        """Return one row per result, excluding withdrawn results."""
        return self._table.read().filter(is_not_withdrawn())


def is_not_withdrawn() -> Column:
    """Return whether `status` differs from `WITHDRAWN_STATUS`; true for a null status."""
    return ~F.col("status").eqNullSafe(WITHDRAWN_STATUS)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the latest `issued_at`. Ties are broken by column values, not arrival order."""
    tie_breakers = map(
        F.asc_nulls_last, ("status", "valuenum", "charttime", "item_code", "patient_id")
    )
    return get_first_per_key(
        versions, ["id"], [F.desc_nulls_last("issued_at"), *tie_breakers]
    )


class StoredLabels:
    """A stored label table that handles late-arriving readings by recomputing only the affected stays.

    Parsed weights, creatinine results and urine volumes are stored alongside it, partitioned by day, with an index
    of the partitions that hold each stay's readings. An update reads that index, the stay periods and only the
    partitions of the affected stays. Historical raw readings are not rescanned.
    """

    def __init__(self, spark: SparkSession, path: str, partition_days: int = 1):
        self._spark = spark
        self._days = TimePartitioning("charttime", partition_days)
        self._labels = CopyOnWriteTable(spark, path, _LABEL_SCHEMA, self._days)
        self._readings = CopyOnWriteTable(
            spark, f"{path}.readings", _READING_SCHEMA, self._days
        )
        self._stay_days = CopyOnWriteTable(
            spark, f"{path}.days", "stay_id string, charttime timestamp_ntz", self._days
        )

    def rebuild(self, layers: Layers) -> None:
        """Run a full refresh of the labels for all stays."""
        with scratch_scope(self._spark):
            self._readings.replace(
                _parse_label_inputs(layers.raw, layers.definitions, delivery="")
            )
            readings = self._readings.read()
            self._stay_days.replace(self._one_per_day(readings))
            self._labels.replace(
                _compute_labels(readings, layers.periods, layers.definitions)
            )

    def update(
        self,
        layers: Layers,
        batch: Mapping[str, DataFrame],
        delivery: str | None = None,
    ) -> None:
        """Recompute labels for the stays affected by new rows. Idempotent, and safe to retry after an interruption.

        Args:
            layers: Provides the stay periods and definitions.
            batch: Unprocessed rows of `chartevents`, `labevents` and `outputevents`, keyed by table name.
            delivery: Idempotency key for the batch. Defaults to a checksum of the rows, so pass a new key if a
                batch is identical to an earlier one but should not be treated as a replay.
        """
        definitions = layers.definitions
        with scratch_scope(self._spark):
            if not delivery:
                # Materialize first: the checksum adds a second pass over rows that may be filtered from the full history.
                batch_dfs = materialize_all(
                    [
                        batch[table].select(*RAW_COLUMNS[table])
                        for table in OBSERVATION_TABLES
                    ]
                )
                batch = dict(zip(OBSERVATION_TABLES, batch_dfs))
                delivery = _compute_checksum(batch)
            new_readings = materialize(
                _parse_label_inputs(batch, definitions, delivery)
            )
            self._stay_days.merge(self._one_per_day(new_readings), self._one_per_day)
            is_other_delivery = F.col("delivery") != delivery
            self._readings.revise(
                self._readings.partitions_of(new_readings),
                lambda existing: union_by_name(
                    [existing.filter(is_other_delivery), new_readings]
                ),
            )

            referenced_stays = new_readings.filter("stay_id IS NOT NULL").select(
                "stay_id"
            )
            affected_stays = materialize(
                referenced_stays.union(
                    _results(new_readings, layers.periods, definitions).select(
                        "stay_id"
                    )
                ).distinct()
            )
            periods = materialize(
                layers.periods.join(affected_stays, "stay_id", "left_semi")
            )
            labels = materialize(
                _compute_labels(
                    self._readings_of(affected_stays, periods, definitions),
                    periods,
                    definitions,
                )
            )

            def replace_affected_labels(existing: DataFrame) -> DataFrame:
                return union_by_name(
                    [
                        salted_join(
                            existing,
                            affected_stays,
                            ["stay_id"],
                            spread_by="charttime",
                            how="left_anti",
                        ),
                        labels,
                    ]
                )

            # New readings never remove a labelled timestamp, so the new labels' partitions cover all stale labels.
            self._labels.revise(
                self._labels.partitions_of(labels), replace_affected_labels
            )

    def read(self) -> DataFrame:
        """Recover from any interrupted write and return the stored labels."""
        self._labels.recover()
        return self._labels.read()

    def _one_per_day(self, readings: DataFrame) -> DataFrame:
        grouped_readings = readings.filter("stay_id IS NOT NULL").groupBy(
            "stay_id", self._days.number().alias("day")
        )
        return grouped_readings.agg(F.min("charttime").alias("charttime")).drop("day")

    def _readings_of(
        self, stays: DataFrame, periods: DataFrame, definitions: Definitions
    ) -> DataFrame:
        """Read the weights and urine volumes of `stays`, plus all creatinine results in the partitions they cover."""
        partitions = self._readings.partitions_of(
            self._stay_days.read().join(stays, "stay_id", "left_semi")
        )
        partition_width = self._days.days * DAY
        lookback_start = f"intime - {interval_literal(definitions.lookback)}"
        grouped_periods = periods.filter(
            "intime IS NOT NULL AND outtime IS NOT NULL"
        ).groupBy(time_block_index(lookback_start, partition_width))
        partition_ranges = grouped_periods.agg(
            F.max(time_block_index("outtime", partition_width))
        ).collect()
        partitions |= {
            partition
            for partition in self._readings.partitions()
            if any(first <= partition <= last for first, last in partition_ranges)
        }

        candidates = self._readings.read(partitions)
        stay_readings = salted_join(
            candidates.filter("stay_id IS NOT NULL"),
            stays,
            ["stay_id"],
            spread_by="charttime",
            how="left_semi",
        )
        return union_by_name([stay_readings, candidates.filter("kind = 'creatinine'")])


def _parse_label_inputs(
    raw_tables: Mapping[str, DataFrame], definitions: Definitions, delivery: str
) -> DataFrame:
    """Parse the readings needed for labelling. Creatinine is keyed by patient; weight and urine are keyed by stay."""
    readings_by_kind = {
        "weight": select_item_readings(
            raw_tables["chartevents"],
            definitions.weight_items,
            definitions,
            "stay_id",
            "charttime",
        ),
        "creatinine": select_item_readings(
            raw_tables["labevents"],
            definitions.creatinine_items,
            definitions,
            "patient_id",
            "charttime",
        ),
        "urine": build_urine_series(
            raw_tables["outputevents"], definitions
        ).withColumnRenamed("urine_volume", "valuenum"),
    }
    return union_by_name(
        df.withColumns({"kind": F.lit(kind), "delivery": F.lit(delivery)})
        for kind, df in readings_by_kind.items()
    )


def _results(
    readings: DataFrame, periods: DataFrame, definitions: Definitions
) -> DataFrame:
    matched_results = match_to_stays(
        readings.filter("kind = 'creatinine'"), periods, definitions
    )
    return matched_results.selectExpr(
        "fitting_stay AS stay_id", "charttime", "valuenum"
    )


def _compute_labels(
    readings: DataFrame, periods: DataFrame, definitions: Definitions
) -> DataFrame:
    creatinine = materialize(_results(readings, periods, definitions))
    urine = readings.filter("kind = 'urine'").selectExpr(
        "stay_id", "charttime", "valuenum AS urine_volume"
    )
    weights = (
        readings.filter("kind = 'weight'")
        .groupBy("stay_id")
        .agg(F.avg("valuenum").alias("admission_weight"))
    )
    baselines = build_creatinine_baselines(creatinine, periods, definitions)
    return build_kidney_injury_labels(
        creatinine,
        baselines,
        urine,
        periods.join(weights, "stay_id", "left"),
        definitions,
    )


def _compute_checksum(batch: Mapping[str, DataFrame]) -> str:
    row_hashes = union_by_name(
        batch[table].select(
            F.xxhash64(F.to_json(F.array(*RAW_COLUMNS[table])))
            .cast("decimal(20)")
            .alias("hash")
        )
        for table in OBSERVATION_TABLES
    )
    return "{}:{}".format(*row_hashes.agg(F.count("*"), F.sum("hash")).first())


def update_and_report(
    labels: StoredLabels, layers: Layers, batch: Mapping[str, DataFrame]
) -> DataFrame:
    """Update stored labels and report each stay's row count, AKI count and first AKI time before and after."""
    summary_before = materialize(_summarize_labels(labels.read(), "before"))
    labels.update(layers, batch)
    columns = [
        f"{metric}_{suffix}"
        for metric in ("rows", "aki", "first_aki")
        for suffix in ("before", "after")
    ]
    return (
        summary_before.join(
            _summarize_labels(labels.read(), "after"), "stay_id", "full"
        )
        .fillna(0)
        .select("stay_id", *columns)
    )


def _summarize_labels(labels: DataFrame, suffix: str) -> DataFrame:
    return labels.groupBy("stay_id").agg(
        F.count("*").alias(f"rows_{suffix}"),
        F.count_if("is_aki").alias(f"aki_{suffix}"),
        F.expr("min(charttime) FILTER (WHERE is_aki)").alias(f"first_aki_{suffix}"),
    )
