"""Diagnosis analyses over patient histories: return rates, transitions and co-occurrence."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    size,
    struct,
)

from carestrata.functions.measures import safe_divide
from carestrata.functions.nulls import present
from carestrata.functions.text import normalized_diagnosis_code
from carestrata.journeys.timeline import (
    PATIENT_DAY_KEY,
    has_return_visit,
    filter_dated_visits,
)
from carestrata.operators.baskets import frequent_pairs, frequent_itemsets
from carestrata.operators.ordered import with_preceding_aggregate
from carestrata.operators.skew import find_hot_keys
from carestrata.plans.summary import PATIENT_KEY
from carestrata.sources.codes import join_diagnosis_codes
from carestrata.storage.scratch import materialize


def return_rates(visits: DataFrame, days: int) -> DataFrame:
    """Compute return rates per code, counting cases (patient and date) with a visit 1 to ``days`` days later.

    Return visits with any code and with the same code are counted separately.
    """
    dated_visits = filter_dated_visits(visits).select(
        *PATIENT_DAY_KEY, normalized_diagnosis_code()
    )
    days_with_return = (
        dated_visits.select(*PATIENT_DAY_KEY)
        .distinct()
        .withColumn("returned", has_return_visit(days))
        .filter("returned")
    )
    cases = (
        dated_visits.filter(present("code"))
        .distinct()
        .withColumn("same_code", has_return_visit(days, "code"))
    )
    return (
        cases.join(days_with_return, list(PATIENT_DAY_KEY), "left")
        .groupBy("code")
        .agg(
            count("*").alias("cases"),
            count("returned").alias("returned"),
            count_if("same_code").alias("returned_same_code"),
        )
        .withColumn("return_rate", safe_divide(col("returned"), col("cases")))
    )


def transitions(visits: DataFrame) -> DataFrame:
    """Compute the count, probability and mean gap of code transitions between a patient's consecutive coded visits."""
    order_cols = ["visit_date", "visit_id", "code"]
    current_visit = struct(*order_cols)
    coded_visits = (
        filter_dated_visits(visits)
        .select(*PATIENT_DAY_KEY, "visit_id", normalized_diagnosis_code())
        .filter(present("code"))
    )
    hot_keys = find_hot_keys(visits.filter(present("patient_id")), PATIENT_KEY)
    from_code_total = F.sum("transitions").over(Window.partitionBy("from_code"))
    return (
        with_preceding_aggregate(
            coded_visits,
            "previous",
            F.max,
            current_visit,
            PATIENT_KEY,
            order_cols,
            hot_keys,
        )
        # Duplicate visits are adjacent in this sort order, so deduplicating here avoids a shuffle.
        .filter(col("previous") != current_visit)
        .groupBy(col("previous.code").alias("from_code"), col("code").alias("to_code"))
        .agg(
            count("*").alias("transitions"),
            avg(datediff("visit_date", "previous.visit_date")).alias("mean_gap_days"),
        )
        .withColumn("probability", safe_divide(col("transitions"), from_code_total))
        .select("from_code", "to_code", "transitions", "probability", "mean_gap_days")
    )


def comorbidities(visits: DataFrame, min_patients: int) -> DataFrame:
    """Return code pairs that co-occur in at least ``min_patients`` patients, with their lift.

    Codes missing from the reference table are included.
    """
    patient_codes, n_patients = _materialize_patient_diagnoses(
        visits.select("patient_id", normalized_diagnosis_code())
    )
    count_cols = ["patients_both", "patients_a", "patients_b"]
    pairs = frequent_pairs(patient_codes, min_patients).toDF(
        "code_a", "code_b", *count_cols
    )
    count_both, count_a, count_b = (col(name).cast("double") for name in count_cols)
    return pairs.withColumn(
        "lift", safe_divide(count_both * n_patients, count_a * count_b)
    )


def diagnosis_sets(
    visits: DataFrame, codes: DataFrame, min_patients: int, min_support: float
) -> DataFrame:
    """Find frequent itemsets of reference codes, of any size, that meet both ``min_patients`` and ``min_support``."""
    matched_visits = join_diagnosis_codes(
        visits.select("patient_id", "diagnosis_code"), codes, "inner"
    )
    patient_codes, n_patients = _materialize_patient_diagnoses(
        matched_visits.select("patient_id", "listed_code")
    )
    min_count = max(min_patients, math.ceil(Fraction(str(min_support)) * n_patients))
    return frequent_itemsets(patient_codes, min_count).select(
        array_join("items", "|").alias("codes"),
        size("items").alias("set_size"),
        col("baskets").alias("patients"),
        safe_divide(col("baskets"), lit(n_patients)).alias("support"),
    )


def _materialize_patient_diagnoses(patient_codes: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct non-null (patient, code) pairs and return them with the distinct patient count."""
    pairs = materialize(
        patient_codes.filter(present(*patient_codes.columns)).distinct()
    )
    return pairs, pairs.select("patient_id").distinct().count()
