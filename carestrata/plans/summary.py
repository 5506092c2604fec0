"""The patient summary: demographics, visit count, total spend and latest visit date per patient.

The result is equivalent to left joining staged patients to staged visits and then aggregating:

* patients without visits are kept, with 0, 0.00 and a null date; visits without a patient are dropped;
* k patient rows that are duplicates after staging produce one row with totals multiplied by k;
* rows with the same id but different attributes remain separate, each with the id's full totals.

Visits are pre-aggregated to one row per patient before the join (Yan and Larson, "Eager Aggregation and Lazy
Aggregation", 1995), so only partial totals are shuffled and a catch-all account cannot skew the join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import DateType, LongType, StructType

from carestrata.functions.measures import rollup_measures, visit_measures
from carestrata.functions.nulls import present
from carestrata.functions.text import full_name
from carestrata.operators.checks import check_report, not_null, unique
from carestrata.operators.joins import many_to_many_join, lookup_join_branches
from carestrata.operators.skew import HotKeys
from carestrata.plans.staging import staged_patients, staged_visits
from carestrata.schemas import TEXT, TOTAL_AMOUNT_TYPE, columns

SUMMARY = "fct_patient_summary"
PATIENT_KEY = ("patient_id",)
SUMMARY_KEYS = ("patient_id", "full_name", "gender", "birth_date")
SUMMARY_MEASURES = ("total_visits", "total_spent", "latest_visit_date")
_SUMMARY_SCHEMA = columns(
    patient_id=TEXT,
    full_name=TEXT,
    gender=TEXT,
    birth_date=DateType(),
    total_visits=LongType(),
    total_spent=TOTAL_AMOUNT_TYPE,
    latest_visit_date=DateType(),
)


def summary_schema(*names: str) -> StructType:
    """Return the schema of the given summary columns."""
    return StructType([_SUMMARY_SCHEMA[name] for name in names])


def patient_summary(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Build the summary from staged patients and staged visits."""
    return summarize_totals(summary_keys(patients), visit_totals(visits))


def summarize_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary from an input directory without publishing anything."""
    return patient_summary(
        staged_patients(spark, data_dir), staged_visits(spark, data_dir)
    )


def visit_totals(visits: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate staged visits into the three summary measures per non-null patient id, registered or not."""
    return (
        visits.filter(present("patient_id"))
        .groupBy(*group_cols, "patient_id")
        .agg(*visit_measures(), F.max("visit_date").alias("latest_visit_date"))
    )


def roll_up_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the three summary measures to one row per key."""
    return totals.groupBy(*keys).agg(
        *rollup_measures(), F.max("latest_visit_date").alias("latest_visit_date")
    )


def summarize_totals(
    keys_df: DataFrame,
    totals: DataFrame,
    group_cols: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join :func:`summary_keys` to :func:`visit_totals` to build one summary per value of ``group_cols``.

    Pass ``hot`` if the hot keys are already known, to avoid sampling ``keys_df``.
    """
    branches = lookup_join_branches(
        keys_df, totals, [*group_cols, "patient_id"], hot=hot
    )
    return reduce(
        DataFrame.union,
        [roll_up_totals(branch, [*group_cols, *SUMMARY_KEYS]) for branch in branches],
    )


def summary_keys(patients: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select the summary's four grouping columns and ``extra_cols`` from staged patients."""
    return patients.withColumn("full_name", full_name()).select(
        *SUMMARY_KEYS, *extra_cols
    )


def patient_groups(patients: DataFrame) -> DataFrame:
    """Return the summary's grouping keys with ``patient_rows``, the number of staged rows in each group."""
    return (
        summary_keys(patients)
        .groupBy(*SUMMARY_KEYS)
        .agg(count("*").alias("patient_rows"))
    )


def registered_ids(patients: DataFrame) -> DataFrame:
    """Return the distinct non-null patient ids."""
    return patients.filter(present("patient_id")).select("patient_id").distinct()


def patient_visits(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Left join staged patients to their visits, producing the detail rows underlying the summary."""
    return many_to_many_join(
        patients.drop("created_at"), visits.drop("created_at"), PATIENT_KEY, "left"
    )


def check_summary_key(model_name: str, summary: DataFrame) -> DataFrame:
    """Check that the summary's patient id is unique and not null, and return the report."""
    return check_report(
        model_name, summary, [unique("patient_id"), not_null("patient_id")]
    )
