"""Build extracts from an input directory, write them to scratch storage and read them back."""

import logging
import os
import secrets

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import count

from carestrata.functions.measures import amount_sum
from carestrata.functions.nulls import zero_if_null
from carestrata.plans.summary import summarize_inputs
from carestrata.sharing.export import export_summary, small_groups
from carestrata.sharing.sample import write_sample
from carestrata.sources.inputs import read_input
from carestrata.storage.scratch import create_scratch_folder

SECRET_ENV_VAR = "CARESTRATA_EXPORT_SECRET"

_log = logging.getLogger(__name__)


def pseudonymous_summary_export(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Export the summary without names, ids or exact dates.

    The secret defaults to ``$CARESTRATA_EXPORT_SECRET``. If neither is set, an ephemeral random secret is used.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        _log.warning(
            "%s is not set, so this export's tokens will match no other export",
            SECRET_ENV_VAR,
        )
        secret = secrets.token_hex()
    summary = summarize_inputs(spark, data_dir)
    root = create_scratch_folder(spark, "export")
    return spark.read.parquet(
        export_summary(summary, root / "shared", secret, root / "retired").uri
    )


def export_disclosure_risks(
    spark: SparkSession, data_dir: str, min_patients: int = 5
) -> DataFrame:
    """Find groups in the pseudonymized export that are small enough to risk re-identification."""
    return small_groups(summarize_inputs(spark, data_dir), min_patients)


def sample_patients_with_visits(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a sample of patients with all their records and visits, and return row counts and spend per patient."""
    sample_dir = create_scratch_folder(spark, "sample").uri
    raw_patients = read_input(spark, data_dir, "raw_patients")
    raw_visits = read_input(spark, data_dir, "raw_visits")
    write_sample(raw_patients, raw_visits, sample_dir, fraction, seed)

    def group_by_patient(name: str) -> GroupedData:
        return read_input(spark, sample_dir, name).groupBy("patient_id")

    patient_counts = group_by_patient("raw_patients").agg(
        count("*").alias("patient_rows")
    )
    visit_totals = group_by_patient("raw_visits").agg(
        count("*").alias("visit_rows"), amount_sum().alias("amount_total")
    )
    measures = {name: zero_if_null(name) for name in ("visit_rows", "amount_total")}
    return patient_counts.join(visit_totals, "patient_id", "left").withColumns(measures)
