"""Pseudonymized summary export for analysts who must not see names, ids or exact dates."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, year

from carestrata.functions.text import hmac_sha256
from carestrata.storage.folders import Folder, draft_in


def pseudonymize(summary: DataFrame, secret: str) -> DataFrame:
    """Replace each summary row's id with an HMAC token, drop the name, and generalize dates to years.

    Tokens are stable across exports that use the same secret.
    """
    return summary.select(
        hmac_sha256(col("patient_id"), secret).alias("patient_token"),
        "gender",
        _birth_year(),
        "total_visits",
        "total_spent",
        _latest_visit_year(),
    )


def small_groups(summary: DataFrame, min_patients: int) -> DataFrame:
    """Return the (gender, birth year, latest visit year) groups with fewer than ``min_patients`` patients.

    These quasi-identifiers could be used to re-identify a patient despite tokenization.
    Each row with a null id counts as a separate patient.
    """
    patient_count = count_distinct("patient_id") + count_if(col("patient_id").isNull())
    groups = summary.groupBy("gender", _birth_year(), _latest_visit_year()).agg(
        patient_count.alias("patients")
    )
    return groups.filter(col("patients") < min_patients)


def export_summary(
    summary: DataFrame, export_dir: Folder, secret: str, archive_dir: Folder
) -> Folder:
    """Write the pseudonymized summary to ``<export_dir>/current`` and return that directory.

    The previous export is replaced only after the new one is fully written. It may contain purged patients and
    tokens from an old secret, so it is moved to ``archive_dir``, which must be on the same file system,
    inaccessible to analysts, and cleaned up by a retention job.
    """
    if f"{archive_dir.uri}/".startswith(f"{export_dir.uri}/"):
        raise ValueError("earlier exports must not be kept inside the export folder")
    current_dir = export_dir / "current"
    with draft_in(export_dir) as temp_dir:
        # Sort by token, since the original row order could leak information about patient ids.
        pseudonymize(summary, secret).sortWithinPartitions("patient_token").write.mode(
            "append"
        ).parquet(temp_dir.uri)
        if current_dir.exists():
            (export_dir / current_dir.name).rename(archive_dir / uuid4().hex)
        temp_dir.rename(current_dir)
    return current_dir


def _birth_year() -> Column:
    return year("birth_date").alias("birth_year")


def _latest_visit_year() -> Column:
    return year("latest_visit_date").alias("latest_visit_year")
