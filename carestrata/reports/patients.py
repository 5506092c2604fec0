"""Patient reports: spend rankings, latest visits and overdue follow-ups."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    rank,
    sequence,
    when,
)

from carestrata.functions.measures import amount_sum, ceil_div, floor_div, safe_divide
from carestrata.functions.nulls import present, zero_if_null
from carestrata.operators.joins import lookup_join
from carestrata.operators.keyed import max_row_per_key
from carestrata.operators.ordered import with_preceding_aggregate
from carestrata.plans.staging import filter_valid_visit_dates
from carestrata.plans.summary import PATIENT_KEY, registered_ids, visit_totals
from carestrata.sources.codes import join_diagnosis_codes


def highest_spend(summary: DataFrame, top_n: int) -> DataFrame:
    """Return the rows of a materialized summary with a spend rank of at most ``top_n``, including all ties.

    Only the ``top_n`` highest amounts are ranked in a single partition, regardless of the number of ties.
    """
    spend_desc = desc("total_spent")
    ranked_amounts = (
        summary.select("total_spent")
        .orderBy(spend_desc)
        .limit(top_n)
        .withColumn("spend_rank", rank().over(Window.orderBy(spend_desc)))
        .distinct()
    )
    return lookup_join(summary, ranked_amounts, ["total_spent"], "inner").select(
        "spend_rank", *summary.columns
    )


def concentration(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute spend and cumulative share per percentile bucket of registered patients, highest spend first.

    Patients with equal spend are treated as one range of positions, which is split across the buckets it spans.
    """
    patient_ids = registered_ids(patients)
    n_patients = patient_ids.count()
    by_spend = patient_ids.join(visit_totals(visits), "patient_id", "left").groupBy(
        zero_if_null("total_spent").alias("spent")
    )
    tie_groups = with_preceding_aggregate(
        by_spend.count(), "ahead", F.sum, col("count"), [], [desc("spent")]
    )

    group_start = zero_if_null("ahead")
    bucket = col("top_percent")
    group_end = group_start + col("count")
    bucket_range = sequence(
        ceil_div((group_start + 1) * 100, n_patients),
        ceil_div(group_end * 100, n_patients),
    )
    bucket_start = floor_div((bucket - 1) * n_patients, 100)
    bucket_end = floor_div(bucket * n_patients, 100)
    bucket_totals = (
        tie_groups.withColumn("top_percent", explode(bucket_range))
        .withColumn(
            "patients",
            least(group_end, bucket_end) - greatest(group_start, bucket_start),
        )
        .filter(col("patients") > 0)
        .groupBy(bucket.cast("int").alias("top_percent"))
        .agg(
            F.sum("patients").alias("patients"),
            amount_sum(col("spent") * col("patients")).alias("total_spent"),
            F.min("spent").alias("min_spent"),
        )
    )
    # At most 100 rows remain, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("top_percent")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spend = F.sum("total_spent")
    return bucket_totals.withColumn(
        "cumulative_share",
        safe_divide(spend.over(cumulative_window), spend.over(total_window)),
    )


def latest_visits(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each registered patient with the id, diagnosis and amount of their latest dated visit, if any."""
    order_cols = [
        "visit_date",
        "created_at",
        "visit_id",
        "total_amount",
        "diagnosis_code",
    ]
    latest = max_row_per_key(
        visits.filter(present("patient_id")), PATIENT_KEY, order_cols
    ).filter(present("visit_date"))
    return (
        registered_ids(patients)
        .join(
            latest.withColumnRenamed("visit_date", "latest_visit_date"),
            "patient_id",
            "left",
        )
        .select(
            "patient_id",
            "latest_visit_date",
            "visit_id",
            "diagnosis_code",
            "total_amount",
        )
    )


def overdue_chronic(
    patients: DataFrame,
    visits: DataFrame,
    codes: DataFrame,
    as_of: date,
    threshold_days: int,
) -> DataFrame:
    """Return registered patients with a chronic diagnosis and no visit in the ``threshold_days`` before ``as_of``."""
    valid_visits = filter_valid_visit_dates(
        visits.select("patient_id", "visit_date", "diagnosis_code")
    )
    chronic_code = col("chronic_code")
    last_seen = F.max("last_date")
    return (
        join_diagnosis_codes(valid_visits.filter(col("visit_date") < as_of), codes)
        .groupBy(
            "patient_id",
            when(col("is_chronic"), col("listed_code")).alias("chronic_code"),
        )
        .agg(F.max("visit_date").alias("last_date"))
        .groupBy("patient_id")
        .agg(
            last_seen.alias("last_seen"),
            datediff(lit(as_of), last_seen).alias("days_since"),
            count(chronic_code).alias("chronic_codes"),
            F.max(when(chronic_code.isNotNull(), col("last_date"))).alias(
                "last_chronic_date"
            ),
        )
        .filter((col("chronic_codes") > 0) & (col("days_since") > threshold_days))
        .join(registered_ids(patients), "patient_id")
    )
