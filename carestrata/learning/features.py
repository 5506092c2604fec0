"""Shared feature engineering helpers for demographics and feature vectors."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, floor, lit, nullif, when

from carestrata.functions.dates import age_in_years
from carestrata.functions.text import normalize_text
from carestrata.identity.matching import UNKNOWN_BIRTH_DATE
from carestrata.incremental.current import current_patients
from carestrata.plans.staging import STG_PATIENTS

_MAX_AGE = 100


def get_demographics(raw_patients: DataFrame) -> DataFrame:
    """Return (patient_id, gender, birth_date, is_registered) from each patient's current record."""
    return STG_PATIENTS.apply(current_patients(raw_patients)).select(
        "patient_id",
        "gender",
        nullif("birth_date", lit(UNKNOWN_BIRTH_DATE)).alias("birth_date"),
        lit(True).alias("is_registered"),
    )


def demographic_features(as_of: Column) -> list[Column]:
    """Return demographic features as of a date, for rows left-joined to :func:`get_demographics`."""
    age = age_in_years(col("birth_date"), as_of)
    decade = floor(when(age > _MAX_AGE, _MAX_AGE).otherwise(age) / 10)
    return [
        decade,
        age.isNull(),
        normalize_text("gender").startswith("F"),
        col("is_registered"),
    ]


def assemble_feature_vector(features: Iterable[Column]) -> Column:
    """Build the ``features`` vector column for Spark ML estimators, replacing nulls with 0."""
    numeric_cols = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    return array_to_vector(array(*numeric_cols)).alias("features")
