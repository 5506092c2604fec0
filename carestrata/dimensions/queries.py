"""Queries that build the dimensional model from an input directory in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from carestrata.dimensions.star import StarSchema
from carestrata.incremental.current import current_patients, get_latest_batch_patients
from carestrata.operators.joins import lookup_join
from carestrata.plans.staging import STG_PATIENTS, STG_VISITS, staged_visits
from carestrata.sources.inputs import read_input
from carestrata.storage.warehouse import Warehouse


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, load incremental batches, validate the keys and return visits joined to their dimensions.

    ``first_patient_key`` is the patient's surrogate key before the incremental load, or null if there was none.
    """
    star = StarSchema(Warehouse.scratch(spark))
    codes = read_input(spark, data_dir, "diagnosis_codes")
    patients = STG_PATIENTS.apply(
        current_patients(read_input(spark, data_dir, "raw_patients"))
    )
    star.load("start", patients, staged_visits(spark, data_dir), codes)
    # Wrap the id in a struct for a null-safe join, since the unknown member's id is null.
    null_safe_id = struct("patient_id").alias("id")
    initial_keys = star.patients.read().select(
        null_safe_id, col("patient_key").alias("first_patient_key")
    )

    new_patients = STG_PATIENTS.apply(
        get_latest_batch_patients(read_input(spark, data_dir, "new_patients"))
    )
    star.load(
        "next",
        new_patients,
        STG_VISITS.apply(read_input(spark, data_dir, "new_visits")),
        codes,
    )
    star.check()

    key_mapping = (
        star.patients.read()
        .select(null_safe_id, "patient_key")
        .join(initial_keys, "id")
        .drop("id")
    )
    return lookup_join(
        star.read(), key_mapping, ["patient_key"], skew_from=star.facts.read()
    ).select(
        *(
            "visit_id",
            "patient_key",
            "first_patient_key",
            "patient_id",
            "registered",
            "full_name",
            "gender",
        ),
        *(
            "birth_date",
            "diagnosis_key",
            "diagnosis_code",
            "chapter",
            "date_key",
            "visit_date",
            "total_amount",
        ),
    )
