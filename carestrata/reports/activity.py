"""Visits, patients and spend by diagnosis, month and demographics.

Visits are pre-aggregated to one row per patient and group, so a catch-all account with many visits
does not skew later stages.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, year

from carestrata.functions.dates import age_in_years, trunc_to_month
from carestrata.functions.measures import (
    floor_div,
    safe_divide,
    rollup_measures,
    visit_measures,
)
from carestrata.functions.nulls import present
from carestrata.functions.text import normalized_diagnosis_code
from carestrata.operators.joins import lookup_join
from carestrata.operators.subtotals import subtotals_with_distinct_count
from carestrata.plans.staging import filter_valid_visit_dates
from carestrata.plans.summary import PATIENT_KEY
from carestrata.sources.codes import join_diagnosis_codes
from carestrata.storage.scratch import materialize

_AGE_BAND_YEARS = 10


def spend_by_diagnosis(visits: DataFrame, codes: DataFrame) -> DataFrame:
    """Roll up totals by code, category and chapter, plus a grand total. Unknown codes are grouped under null."""
    hierarchy_cols = ["chapter", "category", "diagnosis_code"]
    per_patient = (
        join_diagnosis_codes(
            visits.select("patient_id", "visit_id", "total_amount", "diagnosis_code"),
            codes,
        )
        .withColumn("diagnosis_code", col("listed_code"))
        .groupBy(*hierarchy_cols, "patient_id")
        .agg(*visit_measures())
    )
    levels = {
        "code": hierarchy_cols,
        "category": ["chapter", "category"],
        "chapter": ["chapter"],
    }
    return subtotals_with_distinct_count(
        per_patient, "rollup_level", levels, rollup_measures(), "patient_id", "patients"
    )


def spend_by_demographics(current_patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute totals by ten-year age band at the visit date, by gender and by both, plus a grand total.

    ``current_patients`` must have one staged row per id. Visits with no matching patient are excluded.
    """
    age = age_in_years(col("birth_date"), col("visit_date"))
    age_band = (
        (floor_div(age, _AGE_BAND_YEARS) * _AGE_BAND_YEARS)
        .cast("int")
        .alias("age_band")
    )
    demographics = current_patients.select("patient_id", "gender", "birth_date")
    per_patient = (
        lookup_join(
            visits.drop("diagnosis_code", "created_at"),
            demographics,
            PATIENT_KEY,
            "inner",
        )
        .groupBy("patient_id", "gender", age_band)
        .agg(*visit_measures())
    )
    levels = {"both": ["age_band", "gender"], "age": ["age_band"], "gender": ["gender"]}
    return subtotals_with_distinct_count(
        per_patient, "breakdown", levels, rollup_measures(), "patient_id", "patients"
    )


def monthly_trend(visits: DataFrame) -> DataFrame:
    """Compute monthly totals, active and first-time patient counts, and year-to-date and prior-year spend."""
    month = col("visit_month")
    is_first_month = col("patient_id").isNotNull() & (
        month == F.min(month).over(Window.partitionBy("patient_id"))
    )
    ytd_window = Window.partitionBy(year(month)).orderBy(month)
    prior_year_window = (
        Window.partitionBy(F.month(month)).orderBy(year(month)).rangeBetween(-1, -1)
    )
    return (
        filter_valid_visit_dates(visits)
        .groupBy("patient_id", trunc_to_month("visit_date").alias("visit_month"))
        .agg(*visit_measures())
        .withColumn("is_first", is_first_month)
        .groupBy(month)
        .agg(
            *rollup_measures(),
            count("patient_id").alias("patients"),
            count_if("is_first").alias("first_time_patients"),
        )
        .withColumn("spent_year_to_date", F.sum("total_spent").over(ytd_window))
        .withColumn("spent_prior_year", F.max("total_spent").over(prior_year_window))
    )


def top_diagnoses(visits: DataFrame, top_n: int) -> DataFrame:
    """Return each month's most frequent codes, including unknown ones, with their share of its coded visits."""
    aggregated = visits.groupBy(
        trunc_to_month("visit_date").alias("visit_month"), normalized_diagnosis_code()
    ).agg(*visit_measures())
    per_code = materialize(aggregated).filter(present("visit_month", "code"))
    month_totals = per_code.groupBy("visit_month").agg(
        F.sum("total_visits").alias("month_visits")
    )
    # With row_number as the only window function, Spark applies the top-N limit per task before the shuffle.
    code_rank = row_number().over(
        Window.partitionBy("visit_month").orderBy(desc("total_visits"), "code")
    )
    visit_share = safe_divide(col("total_visits"), col("month_visits"))
    return (
        per_code.withColumn("place", code_rank)
        .filter(col("place") <= top_n)
        .join(month_totals, "visit_month")
        .select(
            "visit_month",
            "place",
            "code",
            "total_visits",
            "total_spent",
            visit_share.alias("visit_share"),
        )
    )
