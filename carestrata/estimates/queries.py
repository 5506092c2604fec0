"""Approximate aggregation queries over an input directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carestrata.estimates.patients import (
    active_patients,
    estimate_distinct_patients,
    build_patient_sketches,
)
from carestrata.estimates.values import estimate_amount_quantiles, find_heavy_hitters
from carestrata.plans.staging import staged_visits
from carestrata.storage.warehouse import Warehouse


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HLL sketches per month and diagnosis, then roll them up to estimate distinct patients at each level."""
    sketch_table = Warehouse.scratch(spark).analytics.table("patient_digests")
    sketch_table.replace(build_patient_sketches(staged_visits(spark, data_dir)))
    return estimate_distinct_patients(sketch_table.read())


def approx_active_patients(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = (30, 365)
) -> DataFrame:
    """Estimate distinct patients over rolling windows (30 and 365 days by default) ending on each visit date."""
    return active_patients(staged_visits(spark, data_dir), spans)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of billed amounts, per diagnosis and overall."""
    return estimate_amount_quantiles(staged_visits(spark, data_dir))


def approx_heavy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent patient ids and diagnosis codes in visits, such as catch-all accounts."""
    return find_heavy_hitters(
        staged_visits(spark, data_dir), ["patient_id", "diagnosis_code"]
    )
