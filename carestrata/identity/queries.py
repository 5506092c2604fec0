"""Identity resolution queries over an input directory."""

from pyspark.sql import DataFrame, SparkSession

from carestrata.identity.linkage import link_records
from carestrata.identity.matching import persons, similar_ids
from carestrata.plans.staging import staged_visits
from carestrata.sources.inputs import read_input


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each patient id to a person, including across name changes, and add that person's totals."""
    return persons(
        read_input(spark, data_dir, "raw_patients"), staged_visits(spark, data_dir)
    )


def similar_patient_names(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Return all pairs of patient ids with the same birth date and identical or similar names."""
    return similar_ids(read_input(spark, data_dir, "raw_patients"), max_edits)


def probabilistic_patient_linkage(
    spark: SparkSession, data_dir: str, min_probability: float = 0.1
) -> DataFrame:
    """Estimate match probabilities for id pairs without labels, tolerating errors in names and birth dates."""
    return link_records(read_input(spark, data_dir, "raw_patients"), min_probability)
