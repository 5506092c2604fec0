"""Reporting queries over an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.incremental.current import current_patients
from carestrata.plans.staging import STG_PATIENTS, staged_patients, staged_visits
from carestrata.plans.summary import summarize_inputs
from carestrata.reports import activity, billing, patients
from carestrata.sources.inputs import read_input
from carestrata.storage.scratch import materialize


def diagnosis_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, patients and spend by diagnosis, with subtotals by category and chapter."""
    return activity.spend_by_diagnosis(
        staged_visits(spark, data_dir), read_input(spark, data_dir, "diagnosis_codes")
    )


def spend_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, patients and spend by age at the visit date and current gender, with all subtotals."""
    latest_patients = STG_PATIENTS.apply(
        current_patients(read_input(spark, data_dir, "raw_patients"))
    )
    return activity.spend_by_demographics(
        latest_patients, staged_visits(spark, data_dir)
    )


def monthly_visit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly visits, spend, and active and first-time patients, with year-to-date and prior-year spend."""
    return activity.monthly_trend(staged_visits(spark, data_dir))


def top_diagnoses_per_month(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each month's most frequent diagnoses, with their spend and share of visits."""
    return activity.top_diagnoses(staged_visits(spark, data_dir), places)


def top_spenders(spark: SparkSession, data_dir: str, ranks: int = 100) -> DataFrame:
    """Return the summary rows with the highest spend, including ties."""
    return patients.highest_spend(materialize(summarize_inputs(spark, data_dir)), ranks)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of total spend by patient percentile, highest spend first."""
    return patients.concentration(
        staged_patients(spark, data_dir), staged_visits(spark, data_dir)
    )


def latest_visit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, id, diagnosis and amount of each patient's latest visit."""
    return patients.latest_visits(
        staged_patients(spark, data_dir), staged_visits(spark, data_dir)
    )


def overdue_chronic_patients(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1), days: int = 365
) -> DataFrame:
    """Build a recall list of patients with a chronic diagnosis who are overdue for a visit."""
    codes = read_input(spark, data_dir, "diagnosis_codes")
    visits = staged_visits(spark, data_dir)
    return patients.overdue_chronic(
        staged_patients(spark, data_dir), visits, codes, as_of, days
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find visits with unusually high amounts for their diagnosis, e.g. from a misplaced decimal point."""
    return billing.outliers(staged_visits(spark, data_dir), factor)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative amount to the charge it reverses, or flag it as unmatched."""
    return billing.match_refunds(staged_visits(spark, data_dir))
