"""Point-in-time history: SCD Type 2 patient versions, as-of joins and historical summaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from carestrata.functions.dates import load_date
from carestrata.functions.nulls import present, zero_if_null
from carestrata.incremental.current import PATIENT_ATTRIBUTES
from carestrata.operators.keyed import max_row_per_key
from carestrata.operators.ordered import asof_join, with_preceding_aggregate
from carestrata.operators.skew import find_hot_keys
from carestrata.plans.staging import STG_PATIENTS
from carestrata.plans.summary import (
    PATIENT_KEY,
    roll_up_totals,
    summarize_totals,
    summary_keys,
    visit_totals,
)

_LOAD_KEY = ["patient_id", "created_at"]
_TRACKED_COLUMNS = ("first_name", "last_name", "gender", "birth_date")


def patient_versions(raw_patients: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a patient's staged attributes were unchanged.

    ``valid_to`` is exclusive and null for the current version. Reverting to earlier values creates a new
    version. Rows with a null id or load time are excluded.
    """
    hot_keys = find_hot_keys(raw_patients.filter(present(*_LOAD_KEY)), PATIENT_KEY)
    loads = _deduplicate_patient_loads(raw_patients).withColumnRenamed(
        "created_at", "valid_from"
    )
    valid_from = col("valid_from")
    attributes = struct(*_TRACKED_COLUMNS)

    version_struct = struct(valid_from, attributes.alias("details"))
    loads = with_preceding_aggregate(
        loads, "previous", F.max, version_struct, PATIENT_KEY, [valid_from], hot_keys
    )
    versions = loads.filter(~attributes.eqNullSafe(col("previous.details"))).drop(
        "previous"
    )
    versions = with_preceding_aggregate(
        versions, "earlier_versions", F.sum, lit(1), PATIENT_KEY, [valid_from], hot_keys
    )
    versions = with_preceding_aggregate(
        versions,
        "valid_to",
        F.min,
        valid_from,
        PATIENT_KEY,
        [valid_from.desc()],
        hot_keys,
    )
    return versions.select(
        "patient_id",
        (zero_if_null("earlier_versions") + 1).cast("int").alias("version_no"),
        *_TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def join_patients_as_of_load(visits: DataFrame, raw_patients: DataFrame) -> DataFrame:
    """Join each visit to the latest patient row loaded at or before it, returning each visit row exactly once."""
    patient_loads = summary_keys(
        _deduplicate_patient_loads(raw_patients), ["created_at"]
    )
    patient_ids = visits.select("patient_id").union(raw_patients.select("patient_id"))
    return asof_join(
        visits,
        patient_loads.withColumnRenamed("created_at", "patient_loaded_at"),
        PATIENT_KEY,
        at="created_at",
        since="patient_loaded_at",
        hot=find_hot_keys(patient_ids, PATIENT_KEY),
    )


def build_summaries_as_of(
    patients: DataFrame, visits: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build a summary for each date from the staged rows loaded before the start of that day.

    Visits are scanned once and aggregated under the earliest as-of date that includes them. Only these
    aggregates are replicated to later dates.
    """
    if not dates:
        raise ValueError("at least one date is needed")
    cutoffs = [lit(day) for day in sorted(set(dates))]

    def with_first_seen(df: DataFrame) -> DataFrame:
        first_seen = coalesce(
            *[when(load_date() < cutoff, cutoff) for cutoff in cutoffs]
        )
        return df.filter(load_date() < cutoffs[-1]).withColumn("first_seen", first_seen)

    def explode_as_of_dates(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("as_of", explode(array(*cutoffs)))
        return exploded.filter(col("as_of") >= col("first_seen")).drop("first_seen")

    totals = explode_as_of_dates(visit_totals(with_first_seen(visits), ["first_seen"]))
    keys = explode_as_of_dates(summary_keys(with_first_seen(patients), ["first_seen"]))
    return summarize_totals(
        keys, roll_up_totals(totals, ["as_of", "patient_id"]), ["as_of"]
    )


def _deduplicate_patient_loads(raw_patients: DataFrame) -> DataFrame:
    """Return one staged row per patient id and load time."""
    return STG_PATIENTS.apply(
        max_row_per_key(
            raw_patients.filter(present(*_LOAD_KEY)), _LOAD_KEY, PATIENT_ATTRIBUTES
        )
    )
