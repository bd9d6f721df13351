"""Filter raw records by a set of patients of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.cells import extract_reference_id
from wardline.operators.joins import MAX_BROADCAST_BYTES, adaptive_skew_join
from wardline.operators.sieve import BloomFilter
from wardline.sources.scratch import materialize

# The entity type identified by each table's primary key and by each foreign key column.
_ID_KIND_BY_TABLE = {"patients": "patient", "encounters": "stay"}
_ID_KIND_BY_FOREIGN_KEY = {"subject": "patient", "encounter": "stay", "context": "stay"}
# Broadcast overhead per id, in addition to the string's own bytes.
_BYTES_PER_ID = 16


class PatientRecords:
    """Match raw records to the patients in a `patient_id` column and to the stays whose subject references them.

    A record matches if its primary key or any foreign key identifies one of those patients or stays. Null and empty
    ids never match. The ids are materialized eagerly, so their source tables can be overwritten afterwards.

    To avoid shuffling the much wider records, small id sets are broadcast and large ones use Bloom filters.
    """

    def __init__(self, patients: DataFrame, encounters: DataFrame):
        patient_ids_df = materialize(
            patients.selectExpr("patient_id AS _id").filter("_id != ''").distinct()
        )
        subjects_df = encounters.select(
            "id", extract_reference_id("subject").alias("_id")
        )
        stay_ids_df = adaptive_skew_join(
            subjects_df, patient_ids_df, ["_id"], "left_semi"
        ).selectExpr("id AS _id")
        self._ids = {
            "patient": patient_ids_df,
            "stay": materialize(stay_ids_df.filter("_id != ''").distinct()),
        }
        size_bytes = F.expr(f"coalesce(sum(octet_length(_id) + {_BYTES_PER_ID}), 0)")
        can_broadcast = all(
            ids_df.agg(size_bytes).first()[0] <= MAX_BROADCAST_BYTES
            for ids_df in self._ids.values()
        )
        self._sieves = (
            {}
            if can_broadcast
            else {
                kind: BloomFilter(ids_df, _hash_id())
                for kind, ids_df in self._ids.items()
            }
        )

    def within(self, table: str, df: DataFrame) -> DataFrame:
        """Return the matching rows of a raw table unchanged, including duplicates."""
        return self._marked(table, df).filter("_theirs").drop("_theirs")

    def outside(self, table: str, df: DataFrame) -> DataFrame:
        """Return the non-matching rows of a raw table."""
        return self._marked(table, df).filter("NOT _theirs").drop("_theirs")

    def _marked(self, table: str, df: DataFrame) -> DataFrame:
        columns = {name.lower() for name in df.columns}
        keys = [
            (extract_reference_id(column), kind)
            for column, kind in _ID_KIND_BY_FOREIGN_KEY.items()
            if column in columns
        ]
        if table in _ID_KIND_BY_TABLE:
            keys.append((F.col("id"), _ID_KIND_BY_TABLE[table]))
        return self._sieved(df, keys) if self._sieves else self._joined(df, keys)

    def _sieved(self, df: DataFrame, keys: list[tuple[Column, str]]) -> DataFrame:
        """Flag matches with a Bloom filter, joining only rows that also hit a second filter of its false positives."""
        flagged_df = df.withColumns(
            {"_theirs": F.lit(False), "_doubtful": F.lit(False)}
        )
        flag_updates = {
            "_theirs": F.expr("_theirs OR _passes"),
            "_doubtful": F.expr("_doubtful OR _passes AND _chance"),
        }
        for key, kind in keys:
            bloom_filter = self._sieves[kind]
            candidates_df = (
                bloom_filter.mark(df.select(key.alias("_id")), _hash_id(), "_passes")
                .filter("_passes")
                .distinct()
            )
            false_positive_filter = BloomFilter(
                candidates_df.join(self._ids[kind], "_id", "left_anti"), _hash_id()
            )
            flagged_df = bloom_filter.mark(
                flagged_df.withColumn("_id", key), _hash_id(), "_passes"
            )
            flagged_df = false_positive_filter.mark(
                flagged_df, _hash_id(), "_chance"
            ).withColumns(flag_updates)
            flagged_df = flagged_df.drop("_id", "_passes", "_chance")
        verified_df = self._joined(flagged_df.filter("_doubtful"), keys)
        return (
            flagged_df.filter("NOT _doubtful")
            .unionByName(verified_df)
            .drop("_doubtful")
        )

    def _joined(self, df: DataFrame, keys: list[tuple[Column, str]]) -> DataFrame:
        flagged_df = df.withColumn("_theirs", F.lit(False))
        for key, kind in keys:
            lookup_df = self._ids[kind].withColumn("_known", F.lit(True))
            lookup_df = lookup_df if self._sieves else F.broadcast(lookup_df)
            joined_df = adaptive_skew_join(
                flagged_df.withColumn("_id", key), lookup_df, ["_id"], "left"
            )
            flagged_df = joined_df.withColumn(
                "_theirs", F.coalesce("_known", "_theirs")
            ).drop("_id", "_known")
        return flagged_df


def _hash_id() -> Column:
    return F.xxhash64("_id")
