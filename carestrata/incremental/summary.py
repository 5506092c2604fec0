"""An incrementally maintained patient summary that always matches a full rebuild."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from carestrata.functions.nulls import present
from carestrata.operators.joins import can_broadcast, lookup_join
from carestrata.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys
from carestrata.plans.summary import (
    PATIENT_KEY,
    SUMMARY_KEYS,
    SUMMARY_MEASURES,
    roll_up_totals,
    summarize_totals,
    summary_keys,
    summary_schema,
    visit_totals,
)
from carestrata.storage.patches import MergeKeySpec, as_inserts, as_upserts
from carestrata.storage.tables import COMPACTION_THRESHOLD, Table
from carestrata.storage.warehouse import Warehouse


def filter_to_batch_patients(
    df: DataFrame, batch: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Keep rows whose patient id, including null, occurs in ``batch``. Pass ``hot_keys`` to skip sampling ``df``."""
    # Wrapping the id in a struct makes the join null-safe without changing its hash.
    join_key = struct("patient_id").alias("_id")
    batch_keys = batch.select("patient_id").distinct().select(join_key)
    struct_hot_keys = (
        None if hot_keys is None else replace(hot_keys, columns=("_id",), with_nulls=())
    )
    return lookup_join(
        df.select("*", join_key), batch_keys, ["_id"], "semi", hot=struct_hot_keys
    ).drop("_id")


class IncrementalSummary:
    """Maintain the patient summary across increments, the first of which is usually a full initial load.

    Any patient's rows can be recomputed from two staging tables. One holds the keys of every patient row.
    The other holds visit totals per id, including unregistered ids, so a late-arriving patient can be joined
    to earlier visits without rescanning them. An increment writes only the affected summary rows. All three
    tables are compacted once ``compact_after`` increments have accumulated.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "incremental_summary",
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self._compact_after = compact_after
        self.table = warehouse.analytics.table(name)
        self.table.create_if_missing(
            summary_schema(*SUMMARY_KEYS, *SUMMARY_MEASURES),
            keying=MergeKeySpec(SUMMARY_KEYS),
        )
        self._patients = warehouse.staging.table(f"{name}_patient_rows")
        self._patients.create_if_missing(summary_schema(*SUMMARY_KEYS))
        self._totals = warehouse.staging.table(f"{name}_visit_totals")
        self._totals.create_if_missing(summary_schema(*PATIENT_KEY, *SUMMARY_MEASURES))

    def apply(
        self,
        increment_id: str,
        patients: DataFrame | None = None,
        visits: DataFrame | None = None,
    ) -> bool:
        """Append staged patients, staged visits or both, and recompute the affected patients.

        Writes to all three tables are idempotent, so retrying the same call after a failure at any point
        completes the increment. Returns False if the increment was already applied.
        """
        if patients is None and visits is None:
            raise ValueError("an increment needs patients, visits or both")
        if patients is not None:
            self._patients.append(summary_keys(patients), increment_id)
        if visits is not None:
            self._totals.append(visit_totals(visits), increment_id)
        applied = self.table.patch(
            increment_id, lambda _: self._recomputed(increment_id), self._compact_after
        )
        self._compact()
        return applied

    def _recomputed(self, increment_id: str) -> DataFrame:
        """Build the patch for one increment. Summary rows are inserted or updated, never deleted."""
        if not self.table.batch_ids():
            return as_inserts(
                summarize_totals(
                    self._patients.read(),
                    roll_up_totals(self._totals.read(), PATIENT_KEY),
                )
            )

        def read_increment(table: Table) -> DataFrame:
            return table.read(batch_ids=table.appended_ids() & {increment_id})

        new_patients = read_increment(self._patients)
        new_totals = read_increment(self._totals)
        has_id = present("patient_id")
        affected_ids = (
            new_patients.select("patient_id")
            .union(new_totals.select("patient_id"))
            .filter(has_id)
        )
        # Rows with a null id never match visits, so existing ones do not need recomputing.
        existing_patients = self._patients.read_without(increment_id).filter(has_id)
        # Sample hot keys once for both patient joins. With few ids, the first is a broadcast join and needs no sample.
        hot_keys = (
            None
            if can_broadcast(affected_ids)
            else find_hot_keys(existing_patients.union(new_patients), PATIENT_KEY)
        )
        keys = filter_to_batch_patients(
            existing_patients, affected_ids, hot_keys
        ).unionByName(new_patients)
        # No skew handling is needed: each id has at most one totals row per increment.
        totals = filter_to_batch_patients(
            self._totals.read_without(increment_id), affected_ids, NO_HOT_KEYS
        ).unionByName(new_totals)
        return as_upserts(
            summarize_totals(keys, roll_up_totals(totals, PATIENT_KEY), hot=hot_keys)
        )

    def _compact(self) -> None:
        uncompacted_ids = self._patients.appended_ids() | self._totals.appended_ids()
        # A partially applied increment must remain individually readable until it completes.
        if (
            len(uncompacted_ids) >= self._compact_after
            and uncompacted_ids <= self.table.batch_ids()
        ):
            self._patients.compact()
            self._totals.compact(lambda totals: roll_up_totals(totals, PATIENT_KEY))
