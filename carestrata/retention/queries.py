"""Run the retention purge on a scratch warehouse loaded from an input directory."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from carestrata.functions.measures import amount_sum
from carestrata.plans.build import publish_staging, publish_summary
from carestrata.plans.summary import SUMMARY
from carestrata.retention.purge import get_patient_activity, purge_expired
from carestrata.schemas import RAW_TABLES
from carestrata.sources.raw import reload_sources
from carestrata.storage.warehouse import Warehouse


def purge_expired_patients(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Build the warehouse, purge ids last active before ``cutoff``, and return metrics for each remaining id."""
    warehouse = Warehouse.scratch(spark)
    reload_sources(warehouse, data_dir)
    publish_staging(warehouse)
    publish_summary(warehouse)
    purge_expired(warehouse, cutoff)

    patients, visits = map(warehouse.raw.read, RAW_TABLES)
    count_cols = ("patient_rows", "visit_rows", "summary_rows")
    dfs = [
        patients.select("patient_id", lit(1).alias("patient_rows")),
        visits.select("patient_id", lit(1).alias("visit_rows")),
        warehouse.analytics.read(SUMMARY).select(
            "patient_id", lit(1).alias("summary_rows"), "total_spent"
        ),
        get_patient_activity(patients, visits),
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
        .groupBy("patient_id")
        .agg(
            *[count(name).alias(name) for name in count_cols],
            amount_sum("total_spent").alias("summary_spent"),
            F.max("last_active").alias("last_active"),
        )
    )
