"""Load monitoring: late-arriving data, monthly completeness and daily volume anomalies.

Rows are pre-aggregated by day, so every window partition has at most one row per calendar day.
"""

from collections.abc import Mapping
from datetime import date
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    lit,
    months_between,
    product,
    sequence,
    weekday,
    when,
)

from carestrata.functions.dates import load_date, trunc_to_month
from carestrata.functions.measures import (
    amount_sum,
    sum_counts,
    quantile_position,
    safe_divide,
)
from carestrata.functions.nulls import present
from carestrata.plans.staging import filter_valid_visit_dates
from carestrata.storage.scratch import materialize

_BASELINE_WEEKS = 4


def load_lag(visits: DataFrame, late_after_days: int) -> DataFrame:
    """Return exact quantiles of staged visits' load lag in days, and late-arrival totals, per visit month."""
    lags = (
        filter_valid_visit_dates(visits.filter(present("created_at")))
        .groupBy(
            trunc_to_month("visit_date").alias("visit_month"),
            datediff(load_date(), "visit_date").alias("lag"),
        )
        .agg(count("*").alias("rows"), amount_sum().alias("amount"))
    )
    month_window = Window.partitionBy("visit_month")
    count_cols = {
        "month_rows": F.sum("rows").over(month_window),
        "reached": F.sum("rows").over(month_window.orderBy("lag")),
    }

    def quantile(fraction: Fraction) -> Column:
        return F.min(
            when(
                col("reached") >= quantile_position(col("month_rows"), fraction),
                col("lag"),
            )
        )

    is_late = col("lag") > late_after_days
    return (
        lags.withColumns(count_cols)
        .groupBy("visit_month")
        .agg(
            F.sum("rows").alias("n_rows"),
            quantile(Fraction(1, 2)).alias("median_lag"),
            quantile(Fraction(95, 100)).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
            sum_counts(when(is_late, col("rows"))).alias("late_rows"),
            amount_sum(when(is_late, col("amount"))).alias("late_amount"),
        )
    )


def month_completeness(visits: DataFrame, as_of: date, open_months: int) -> DataFrame:
    """Return loaded and estimated final row counts for the ``open_months`` months before the ``as_of`` month.

    The share of rows at each delay, in months from visit to load, is estimated from all months old enough to
    observe it (the chain-ladder method from claims reserving), so ``open_months`` only filters the output.
    Loads in or after the ``as_of`` month are excluded, and a visit loaded before its month has zero delay.
    Months before the first load do not contribute to the estimate, as none of their rows could arrive on time.
    """
    as_of_month = trunc_to_month(lit(as_of))
    month_cols = trunc_to_month("visit_date").alias("visit_month"), trunc_to_month(
        load_date()
    ).alias("load_month")
    loads = materialize(
        visits.filter(load_date() < as_of_month).groupBy(*month_cols).count()
    )
    counts = (
        loads.withColumn(
            "delay",
            greatest(months_between("load_month", "visit_month").cast("int"), lit(0)),
        )
        .withColumn("age", months_between(as_of_month, "visit_month").cast("int") - 1)
        .filter(col("age") >= 0)
    )
    # For each age in months: cumulative rows loaded by the previous age, divided by those loaded by this age.
    completion_ratio = safe_divide(
        sum_counts(when(col("delay") < col("age"), col("count"))), F.sum("count")
    )
    ratios_by_age = (
        counts.filter(col("visit_month") >= loads.agg(F.min("load_month")).scalar())
        .withColumn("age", explode(sequence("delay", "age")))
        .groupBy("age")
        .agg(completion_ratio.alias("there_before"))
    )
    older_ages_window = Window.orderBy(desc("age")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    completion_factor = coalesce(
        product("there_before").over(older_ages_window), lit(1.0)
    )
    return (
        counts.groupBy("visit_month", "age")
        .agg(F.sum("count").alias("loaded_rows"))
        .join(ratios_by_age, "age", "full")
        .withColumn("loaded_share", completion_factor)
        .filter(present("visit_month") & (col("age") < open_months))
        .select("visit_month", "loaded_rows", "loaded_share")
        .withColumn(
            "expected_rows", safe_divide(col("loaded_rows"), col("loaded_share"))
        )
    )


def load_anomalies(tables: Mapping[str, DataFrame], factor: float) -> DataFrame:
    """Compare each table's load volume per calendar day with the same weekday in the previous four weeks.

    A day is flagged ``low`` or ``high`` if its row count is more than ``factor`` times below or above their mean.
    """
    load_date_dfs = [
        df.filter(present("created_at")).select(
            lit(name).alias("table_name"), load_date().alias("day")
        )
        for name, df in tables.items()
    ]
    next_load_date = lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    daily_counts = (
        reduce(DataFrame.union, load_date_dfs)
        .groupBy("table_name", "day")
        .count()
        .withColumn("quiet_until", coalesce(date_sub(next_load_date, 1), "day"))
        .withColumn("load_date", explode(sequence("day", "quiet_until")))
        .withColumn(
            "row_count", when(col("load_date") == col("day"), col("count")).otherwise(0)
        )
    )
    weekday_window = Window.partitionBy("table_name", weekday("load_date")).orderBy(
        "load_date"
    )
    baseline_window = weekday_window.rowsBetween(-_BASELINE_WEEKS, -1)
    mean = when(
        count("*").over(baseline_window) == _BASELINE_WEEKS,
        avg("row_count").over(baseline_window),
    )
    row_count = col("row_count")
    baseline = col("baseline")
    status = (
        when(baseline.isNull(), "no_baseline")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("normal")
    )
    return daily_counts.select(
        "table_name", "load_date", "row_count", mean.alias("baseline")
    ).withColumn("status", status)
