"""Deterministic sampling of patients with all their rows, for audits and test builds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from carestrata.operators.joins import lookup_join
from carestrata.plans.summary import PATIENT_KEY, registered_ids
from carestrata.sources.inputs import input_path

_SAMPLE_HASH_BITS = 53


def write_sample(
    raw_patients: DataFrame,
    raw_visits: DataFrame,
    sample_dir: str,
    fraction: float,
    seed: int,
) -> None:
    """Write all raw rows for approximately ``fraction`` of the registered ids to a new input directory.

    Sampling uses a hash of the id and the seed, so it is stable as the tables grow and visits can be
    filtered at scan time, before the join to patients.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    normalized_hash = (
        shiftrightunsigned(xxhash64(lit(seed), "patient_id"), 64 - _SAMPLE_HASH_BITS)
        / 2**_SAMPLE_HASH_BITS
    )
    is_sampled = col("patient_id").isNotNull() & (normalized_hash < fraction)
    patients = raw_patients.filter(is_sampled)
    patients.write.parquet(input_path(sample_dir, "raw_patients"))
    visits = lookup_join(
        raw_visits.filter(is_sampled), registered_ids(patients), PATIENT_KEY, "semi"
    )
    visits.select(*raw_visits.columns).write.parquet(
        input_path(sample_dir, "raw_visits")
    )
