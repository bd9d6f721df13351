"""Unified access to the raw and silver tables for downstream jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import DEFAULT_DEFINITIONS, Definitions
from wardline.operators.expand import restore_duplicates_in_parts
from wardline.operators.frames import create_literal_df
from wardline.operators.joins import salted_join
from wardline.plans import derive, labels
from wardline.plans.flatten import parse_encounters, union_observations
from wardline.sources.raw import RAW_TABLES, RawTables
from wardline.sources.scratch import materialize_all
from wardline.sources.store import TableStore

# Maps each `Layers` attribute to the name of its stored silver table.
SILVER_TABLES = {
    "stays": "silver_stays",
    "creatinine": "silver_creatinine",
    "urine": "silver_urine_output",
    "baselines": "silver_aki_baselines",
    "labels": "silver_kdigo_labels",
    "vitals": "silver_vitals",
    "comorbidities": "silver_comorbidities",
}
DEFINITIONS_TABLE = "definitions"


def load_definitions(*stores: TableStore) -> Definitions:
    """Load the definitions from the first store that has them, falling back to the defaults."""
    for store in stores:
        if store.written_at(DEFINITIONS_TABLE) is not None:
            return Definitions.from_json(store.read(DEFINITIONS_TABLE).first().json)
    return DEFAULT_DEFINITIONS


def save_definitions(store: TableStore, definitions: Definitions) -> None:
    """Save the definitions if they changed. A change invalidates all previously built silver tables."""
    if definitions != load_definitions(store):
        store.replace(
            DEFINITIONS_TABLE,
            create_literal_df(
                store.spark, [{"json": definitions.to_json()}], "json string"
            ),
        )


class Layers:
    """Raw tables and the silver tables derived from them, exposed as lazy DataFrames.

    Assigning a DataFrame to an attribute overrides that table for everything derived afterwards.

    Args:
        raw: The raw tables by name.
        store: Optional store of existing silver tables. A stored table is read instead of recomputed, provided
            it is not older than the store's raw tables and definitions.
    """

    def __init__(
        self,
        raw: RawTables | Mapping[str, DataFrame],
        definitions: Definitions = DEFAULT_DEFINITIONS,
        store: TableStore | None = None,
    ):
        self.raw = raw
        self.definitions = definitions
        self._store = store

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Layers:
        """Open the tables in a data directory, which may be the destination of a refresh."""
        raw = RawTables(spark, data_dir)
        return cls(raw, load_definitions(raw.store), raw.store)

    def is_stored(self, table: str) -> bool:
        """Return whether one of the `SILVER_TABLES` is stored and up to date, so it need not be recomputed."""
        written_at = (
            self._store.written_at(SILVER_TABLES[table]) if self._store else None
        )
        return written_at is not None and written_at >= self._last_change

    def hold(self, *tables: str) -> Layers:
        """Eagerly materialize the given `SILVER_TABLES` for a job that reads them more than once."""
        pending_tables = [table for table in tables if not self.is_stored(table)]
        for table, df in zip(
            pending_tables,
            materialize_all([getattr(self, table) for table in pending_tables]),
        ):
            setattr(self, table, df)
        return self

    def only(self, stays_df: DataFrame) -> Layers:
        """Return new `Layers` that recompute the cohort, creatinine, urine and labels for only these `stay_id` values."""
        stay_ids_df = stays_df.select("stay_id")
        subset = Layers(self.raw, self.definitions)
        subset.periods = self.periods.join(stay_ids_df, "stay_id", "left_semi")
        subset.urine = salted_join(
            subset.urine,
            stay_ids_df,
            ["stay_id"],
            spread_by="charttime",
            how="left_semi",
        )
        return subset

    def parts_to_write(self, table: str) -> Iterable[DataFrame]:
        """Return one of the `SILVER_TABLES` as parts to write sequentially; see `expand.restore_duplicates_in_parts`."""
        if table != "labels":
            return [getattr(self, table)]
        inputs = self.creatinine, self.baselines, self.urine, self.weighed_stays
        return restore_duplicates_in_parts(
            labels.build_distinct_labels(*inputs, self.definitions)
        )

    @cached_property
    def periods(self) -> DataFrame:
        """The patient, period and care unit of each stay. Unlike `stays`, this does not scan `chartevents`."""
        return parse_encounters(self.raw["encounters"])

    @cached_property
    def weighed_stays(self) -> DataFrame:
        """The patient, period and weight of each stay: the subset of `stays` needed by the AKI criteria."""
        if self.is_stored("stays"):
            return self.stays.drop("gender", "age")
        return derive.with_weight(
            self.periods.drop("care_unit"), self.raw["chartevents"], self.definitions
        )

    @cached_property
    def stays(self) -> DataFrame:
        """The stay cohort; see `derive.build_stay_cohort`."""
        return self._stored("stays") or derive.build_stay_cohort(
            self.raw["patients"],
            self.periods,
            self.raw["chartevents"],
            self.definitions,
        )

    @cached_property
    def creatinine(self) -> DataFrame:
        """The creatinine results per stay; see `derive.build_creatinine_series`."""
        return self._stored("creatinine") or derive.build_creatinine_series(
            self.raw["labevents"], self.periods, self.definitions
        )

    @cached_property
    def urine(self) -> DataFrame:
        """The urine volumes per stay; see `derive.build_urine_series`."""
        return self._stored("urine") or derive.build_urine_series(
            self.raw["outputevents"], self.definitions
        )

    @cached_property
    def baselines(self) -> DataFrame:
        """The baseline creatinine per stay; see `derive.build_creatinine_baselines`."""
        return self._stored("baselines") or derive.build_creatinine_baselines(
            self.creatinine, self.periods, self.definitions
        )

    @cached_property
    def labels(self) -> DataFrame:
        """The acute kidney injury (AKI) labels; see `labels.build_kidney_injury_labels`."""
        return self._stored("labels") or labels.build_kidney_injury_labels(
            self.creatinine,
            self.baselines,
            self.urine,
            self.weighed_stays,
            self.definitions,
        )

    @cached_property
    def vitals(self) -> DataFrame:
        """The vital signs per stay; see `derive.build_vital_series`."""
        return self._stored("vitals") or derive.build_vital_series(
            self.chart_and_labs, self.periods, self.definitions
        )

    @cached_property
    def comorbidities(self) -> DataFrame:
        """The comorbidity flags per patient; see `derive.comorbidity_flags`."""
        return self._stored("comorbidities") or derive.comorbidity_flags(
            self.raw["conditions"], self.definitions
        )

    @cached_property
    def chart_and_labs(self) -> DataFrame:
        """The union of the raw `chartevents` and `labevents` tables."""
        return union_observations(self.raw, ("chartevents", "labevents"))

    @cached_property
    def vital_values(self) -> DataFrame:
        """The vital signs for jobs that are insensitive to duplicates; see `derive.build_vitals_without_fanout`."""
        if self.is_stored("vitals"):
            return self.vitals
        return derive.build_vitals_without_fanout(
            self.chart_and_labs, self.periods, self.definitions
        )

    @cached_property
    def counted_labels(self) -> DataFrame:
        """The labels with their duplicate count (`copies`) and the `weighed_stays` columns, for computing row counts."""
        if self.is_stored("labels"):
            return salted_join(
                self.labels.withColumn("copies", F.lit(1)),
                self.weighed_stays,
                ["stay_id"],
                "charttime",
            )
        return labels.counted_labels(
            self.creatinine, self.urine, self.weighed_stays, self.definitions
        )

    @cached_property
    def findings(self) -> DataFrame:
        """The AKI criteria per reading with the `weighed_stays` columns, for jobs that are insensitive to duplicates."""
        if self.is_stored("labels"):
            return self.counted_labels
        return labels.evaluate_aki_criteria(
            self.creatinine, self.urine, self.weighed_stays, self.definitions
        )

    def _stored(self, table: str) -> DataFrame | None:
        return self._store.read(SILVER_TABLES[table]) if self.is_stored(table) else None

    @cached_property
    def _last_change(self) -> int:
        raw = RawTables(self._store.spark, str(self._store.root))
        modified_times = [
            self._store.written_at(DEFINITIONS_TABLE),
            *map(raw.changed_at, RAW_TABLES),
        ]
        return max(modified_at or 0 for modified_at in modified_times)
