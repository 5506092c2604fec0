"""Data quality reports over an input directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.functions.dates import EXTENDED_FORMATS
from carestrata.plans.queries import fct_patient_summary
from carestrata.plans.staging import staged_patients, staged_visits
from carestrata.quality import columns, dates, keys, loads
from carestrata.schemas import RAW_TABLES
from carestrata.sources.inputs import read_input, read_verified_input


def raw_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source schemas, then run all raw data checks and report each result."""
    table_names = ("raw_patients", "raw_visits", "diagnosis_codes")
    return columns.source_report(
        *[read_verified_input(spark, data_dir, name) for name in table_names]
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, blank and distinct counts, and the longest and most frequent values."""
    return columns.column_profile(_read_raw_tables(spark, data_dir))


def try_parse_date(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = EXTENDED_FORMATS
) -> DataFrame:
    """Parse each distinct raw date string with both the staging rule and an extended list of formats."""
    return dates.compare_date_formats(
        dates.count_date_strings(**_read_raw_tables(spark, data_dir)), formats
    )


def unparsed_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date string patterns that staging parses to null, so sources or formats can be fixed."""
    return dates.unparsed_shapes(
        dates.count_date_strings(**_read_raw_tables(spark, data_dir))
    )


def implausible_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits dated after their load date or before the patient's birth date."""
    return dates.implausible_dates(
        staged_patients(spark, data_dir), staged_visits(spark, data_dir)
    )


def orphan_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visits excluded from the summary, with the reason and the likely patient for a malformed id."""
    return keys.orphans(
        read_input(spark, data_dir, "raw_patients"),
        read_input(spark, data_dir, "raw_visits"),
    )


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary and reconcile its totals with the raw totals."""
    summary = fct_patient_summary(spark, data_dir)
    return keys.reconcile(
        staged_patients(spark, data_dir), staged_visits(spark, data_dir), summary
    )


def repeated_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate patient ids and how much they inflate the summary."""
    return keys.repeated_patients(
        staged_patients(spark, data_dir), staged_visits(spark, data_dir)
    )


def repeated_visit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate visit ids, distinguishing exact duplicates from conflicting versions."""
    return keys.repeated_visits(read_input(spark, data_dir, "raw_visits"))


def late_visit_lag(
    spark: SparkSession, data_dir: str, late_after_days: int = 30
) -> DataFrame:
    """Report the lag from visit date to load date by month, which indicates when a month is complete."""
    return loads.load_lag(staged_visits(spark, data_dir), late_after_days)


def open_month_estimates(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 1, 1),
    open_months: int = 12,
) -> DataFrame:
    """Estimate each recent month's completeness and its final row count once late-arriving data is loaded."""
    return loads.month_completeness(staged_visits(spark, data_dir), as_of, open_months)


def daily_load_anomalies(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Compare daily load volumes with the same weekday in prior weeks to detect missing or duplicate loads."""
    return loads.load_anomalies(_read_raw_tables(spark, data_dir), factor)


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, data_dir, name) for name in RAW_TABLES}
