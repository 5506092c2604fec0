"""Patient journey queries over an input directory."""

from pyspark.sql import DataFrame, SparkSession

from carestrata.journeys import diagnoses, timeline
from carestrata.plans.staging import staged_visits
from carestrata.sources.inputs import read_input


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily timeline per patient, with visit gaps, cumulative spend and trailing-year visit counts."""
    return timeline.timeline(staged_visits(spark, data_dir))


def care_episodes(
    spark: SparkSession, data_dir: str, inactivity_days: int = 30
) -> DataFrame:
    """Sessionize each patient's visits into care episodes separated by inactivity gaps, with duration and cost."""
    return timeline.episodes(staged_visits(spark, data_dir), inactivity_days)


def index_visit_windows(
    spark: SparkSession, data_dir: str, period_days: int = 30
) -> DataFrame:
    """Group each patient's visits into fixed windows starting at an index visit, for return measures and bundled costs."""
    return timeline.index_periods(staged_visits(spark, data_dir), period_days)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly patient retention for cohorts defined by month of first visit."""
    return timeline.retention(staged_visits(spark, data_dir))


def return_rate_by_diagnosis(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute the rate of return visits within ``days`` days for each diagnosis."""
    return diagnoses.return_rates(staged_visits(spark, data_dir), days)


def diagnosis_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition probability and mean gap between consecutive diagnoses."""
    return diagnoses.transitions(staged_visits(spark, data_dir))


def comorbidity_pairs(
    spark: SparkSession, data_dir: str, min_patients: int = 5
) -> DataFrame:
    """Return pairs of diagnoses that co-occur in the same patients, with their lift."""
    return diagnoses.comorbidities(staged_visits(spark, data_dir), min_patients)


def frequent_diagnosis_sets(
    spark: SparkSession,
    data_dir: str,
    min_patients: int = 10,
    min_support: float = 0.005,
) -> DataFrame:
    """Find frequent diagnosis itemsets of any size across patients, using only codes in the reference table."""
    codes = read_input(spark, data_dir, "diagnosis_codes")
    return diagnoses.diagnosis_sets(
        staged_visits(spark, data_dir), codes, min_patients, min_support
    )
