"""Per-patient visit timelines, care episodes, index periods and retention cohorts.

Visits are pre-aggregated to one row per patient and day or month, so window partitions and arrays are
bounded by the date range rather than the visit count. Episodes pre-aggregate only the hot keys.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    element_at,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from carestrata.functions.dates import trunc_to_month
from carestrata.functions.measures import safe_divide, rollup_measures, visit_measures
from carestrata.functions.nulls import present
from carestrata.operators.skew import find_hot_keys
from carestrata.plans.staging import filter_valid_visit_dates
from carestrata.schemas import TOTAL_AMOUNT_TYPE

PATIENT_DAY_KEY = ("patient_id", "visit_date")


def filter_dated_visits(visits: DataFrame) -> DataFrame:
    """Return the staged visits with a non-null patient id and a valid visit date."""
    return filter_valid_visit_dates(visits.filter(present("patient_id")))


def patient_days(visits: DataFrame, *extra_measures: Column) -> DataFrame:
    """Aggregate ``total_visits``, ``total_spent`` and any extra measures per patient and visit date."""
    return (
        filter_dated_visits(visits)
        .groupBy(*PATIENT_DAY_KEY)
        .agg(*visit_measures(), *extra_measures)
    )


def patient_date_window(*partition_cols: str) -> WindowSpec:
    """Return a per-patient window ordered by epoch day, so range frames are measured in calendar days."""
    return Window.partitionBy("patient_id", *partition_cols).orderBy(
        unix_date("visit_date")
    )


def days_since_previous(window: WindowSpec | None = None) -> Column:
    """Return the days since the patient's previous row in date order, or null for the first row."""
    return datediff(
        "visit_date", lag("visit_date").over(window or patient_date_window())
    )


def has_return_visit(days: int, *partition_cols: str) -> Column:
    """Flag rows whose next visit is at most ``days`` later. Expects one row per patient and day; never null."""
    return (
        datediff(
            lead("visit_date").over(patient_date_window(*partition_cols)), "visit_date"
        )
        <= days
    ).eqNullSafe(True)


def timeline(visits: DataFrame) -> DataFrame:
    """Return patient days with days since the previous visit, cumulative spend and a rolling 365-day visit count."""
    return patient_days(visits).withColumns(
        {
            "days_since_previous": days_since_previous(),
            "spent_to_date": F.sum("total_spent").over(patient_date_window()),
            "visits_365d": F.sum("total_visits").over(
                patient_date_window().rangeBetween(-364, 0)
            ),
        }
    )


def episodes(visits: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize visits into episodes of care, starting a new one after a gap of more than ``max_gap_days``.

    Few visits share a patient and a day, so pre-aggregating by day adds a shuffle but barely cuts the row count.
    Only hot keys that exceed the in-memory window buffer are pre-aggregated. All other rows are shuffled once.
    """
    buffer_threshold = int(
        visits.sparkSession.conf.get("spark.sql.windowExec.buffer.in.memory.threshold")
    )
    hot_keys = find_hot_keys(
        visits.filter(present("patient_id")),
        ["patient_id"],
        above=max(buffer_threshold, 1),
    )
    is_hot = hot_keys.matches() if hot_keys else lit(False)
    non_hot_visits = filter_dated_visits(visits.filter(~is_hot)).select(
        *PATIENT_DAY_KEY,
        present("visit_id").cast("long").alias("total_visits"),
        col("total_amount").cast(TOTAL_AMOUNT_TYPE).alias("total_spent"),
    )
    # Order by the date column rather than its epoch day so the two windows share one sort.
    window = patient_date_window().orderBy("visit_date")
    gap = col("gap")
    new_episode_flag = when(gap <= max(max_gap_days, 0), 0).otherwise(1)
    return (
        non_hot_visits.unionByName(patient_days(visits.filter(is_hot)))
        .withColumn("gap", days_since_previous(window))
        .withColumn("episode_no", F.sum(new_episode_flag).over(window).cast("int"))
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("visit_date").alias("start_date"),
            F.max("visit_date").alias("end_date"),
            count_if(~gap.eqNullSafe(0)).alias("visit_days"),
            *rollup_measures(),
        )
    )


def index_periods(visits: DataFrame, period_days: int) -> DataFrame:
    """Group visits into non-overlapping periods, each covering an index visit and the next ``period_days``.

    Each period's start depends on the previous period's start, which a window function cannot express.
    Instead, each patient's days are collected into a sorted array and scanned sequentially.
    """
    days = col("days")

    def append_period_start(starts: Column, index: Column) -> Column:
        gap = datediff(
            days[index]["visit_date"], days[element_at(starts, -1)]["visit_date"]
        )
        return when(gap > period_days, array_append(starts, index)).otherwise(starts)

    def slice_period(start: Column, period_index: Column) -> Column:
        end = coalesce(get("starts", period_index + 1), size(days))
        return F.slice(days, start + 1, end - start)

    return (
        patient_days(visits)
        .groupBy("patient_id")
        .agg(
            sort_array(
                collect_list(struct("visit_date", "total_visits", "total_spent"))
            ).alias("days")
        )
        .withColumn(
            "starts",
            aggregate(
                sequence(lit(0), size(days) - 1), array(lit(0)), append_period_start
            ),
        )
        .select(
            "patient_id", explode(transform("starts", slice_period)).alias("period")
        )
        .select(
            "patient_id",
            col("period")[0]["visit_date"].alias("index_date"),
            inline("period"),
        )
        .groupBy("patient_id", "index_date")
        .agg((count("*") - 1).alias("follow_up_days"), *rollup_measures())
    )


def retention(visits: DataFrame) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by month of first visit."""
    month = col("visit_month")
    # Every patient is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    return (
        filter_dated_visits(visits)
        .select("patient_id", trunc_to_month("visit_date").alias("visit_month"))
        .distinct()
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("patient_id")))
        .groupBy(
            "cohort_month",
            months_between(month, "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_patients"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention", safe_divide(col("active_patients"), col("cohort_size"))
        )
    )
