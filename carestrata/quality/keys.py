"""Checks for missing and duplicate keys, which cause the summary to drop or overcount visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from carestrata.functions.measures import (
    amount_sum,
    sum_counts,
    rollup_measures,
    visit_measures,
)
from carestrata.functions.nulls import present, zero_if_null
from carestrata.functions.text import normalize_text
from carestrata.operators.checks import find_duplicate_values
from carestrata.operators.joins import lookup_join
from carestrata.plans.summary import (
    PATIENT_KEY,
    patient_groups,
    registered_ids,
    visit_totals,
)
from carestrata.schemas import TOTAL_AMOUNT_TYPE


def orphans(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Return visits that match no patient, with a ``reason``: ``null_id``, ``near_match`` or ``unknown_id``.

    A near match differs from a patient's id only in case or padding; the smallest such id is suggested.
    """
    normalized_id = normalize_text("patient_id").alias("_folded_id")
    patient_ids = registered_ids(patients)
    suggested_ids = patient_ids.groupBy(normalized_id).agg(
        F.min("patient_id").alias("suggested_patient_id")
    )
    unmatched_visits = lookup_join(visits, patient_ids, PATIENT_KEY, "anti").select(
        "*", normalized_id
    )
    reason = (
        when(col("patient_id").isNull(), "null_id")
        .when(col("suggested_patient_id").isNotNull(), "near_match")
        .otherwise("unknown_id")
    )
    with_suggestions = lookup_join(
        unmatched_visits,
        suggested_ids,
        ["_folded_id"],
        skew_from=visits.select(normalized_id),
    )
    return with_suggestions.select(
        *visits.columns, reason.alias("reason"), "suggested_patient_id"
    )


def reconcile(patients: DataFrame, visits: DataFrame, summary: DataFrame) -> DataFrame:
    """Reconcile totals in five line items: raw - null_patient - unknown_patient + repeated_patient = summary.

    The last item is computed from the given summary, so the equation validates that table.
    """
    patient_counts = (
        patients.filter(present("patient_id")).groupBy("patient_id").count()
    )
    has_id = col("patient_id").isNotNull()
    match_count = zero_if_null("count")
    multipliers = {
        "raw": lit(1),
        "null_patient": (~has_id).cast("int"),
        "unknown_patient": (has_id & (match_count == 0)).cast("int"),
        "repeated_patient": greatest(match_count - 1, lit(0)),
    }
    line_items = [
        struct(
            lit(item).alias("line_item"),
            sum_counts(multiplier * col("total_visits")).alias("total_visits"),
            amount_sum(multiplier * col("total_spent")).alias("total_spent"),
        )
        for item, multiplier in multipliers.items()
    ]
    return (
        visits.groupBy("patient_id")
        .agg(*visit_measures())
        .join(patient_counts, "patient_id", "left")
        .agg(array(*line_items).alias("lines"))
        .select(inline("lines"))
        .unionByName(summary.agg(lit("summary").alias("line_item"), *rollup_measures()))
    )


def repeated_patients(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Report duplicate staged patient ids, which attributes differ, and how much they inflate the summary.

    Rows with identical attributes collapse into one summary row, so they multiply its totals but still
    pass the uniqueness check.
    """

    def has_multiple_values(column: str) -> Column:
        null_safe_value = struct(column)
        return F.min(null_safe_value) != F.max(null_safe_value)

    duplicates = (
        patient_groups(patients.filter(present("patient_id")))
        .groupBy("patient_id")
        .agg(
            F.sum("patient_rows").alias("raw_rows"),
            count("*").alias("summary_rows"),
            has_multiple_values("full_name").alias("name_differs"),
            has_multiple_values("gender").alias("gender_differs"),
            has_multiple_values("birth_date").alias("birth_date_differs"),
        )
        .filter(col("raw_rows") > 1)
    )
    extra_rows = col("raw_rows") - 1
    return duplicates.join(visit_totals(visits), "patient_id", "left").select(
        *duplicates.columns,
        (col("summary_rows") == 1).alias("passes_unique"),
        (extra_rows * zero_if_null("total_visits")).alias("excess_visits"),
        (extra_rows * zero_if_null("total_spent"))
        .cast(TOTAL_AMOUNT_TYPE)
        .alias("excess_spent"),
    )


def repeated_visits(raw_visits: DataFrame) -> DataFrame:
    """Report duplicate visit ids as ``copy`` if their raw rows match except for load time, otherwise ``conflict``."""
    # Duplicate ids are rare, so find them first and compare only their rows.
    duplicate_ids = find_duplicate_values(raw_visits, "visit_id").select("visit_id")
    versions = (
        lookup_join(
            raw_visits.filter(present("visit_id")), duplicate_ids, ["visit_id"], "semi"
        )
        .groupBy(
            "visit_id", "patient_id", "visit_date", "diagnosis_code", "total_amount"
        )
        .agg(
            count("*").alias("copies"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    return versions.groupBy("visit_id").agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
        count_distinct("patient_id").alias("n_patients"),
        when(count("*") == 1, "copy").otherwise("conflict").alias("kind"),
        amount_sum(col("total_amount") * col("copies")).alias("amount_total"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
    )
