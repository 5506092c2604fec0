"""Forecasting daily visits per diagnosis chapter."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from carestrata.functions.measures import sum_counts, safe_divide
from carestrata.functions.nulls import zero_if_null
from carestrata.plans.staging import filter_valid_visit_dates
from carestrata.sources.codes import join_diagnosis_codes
from carestrata.storage.scratch import materialize

_YEAR_DAYS = 365.25
_RECENT_DAYS = 56
# Exponential decay: a visit's weight halves every year.
_YEARLY_WEIGHT = 0.5
# Pseudo-count for smoothing: a seasonal factor based on this many visits is shrunk halfway toward 1.
_SEASON_PRIOR_VISITS = 200


def forecast_visits(
    visits: DataFrame, codes: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return daily actual, forecast and baseline visits per listed chapter for ``horizon_days`` from ``cutoff``.

    The forecast is the product of four terms estimated from visits before the cutoff: mean weekly volume over
    the last eight weeks, a seasonal factor from all prior years, the weekday share and the chapter share.
    The full history is used, weighted by recency. The first three terms are pooled across chapters to reduce
    noise from low-volume ones. The baseline is a seasonal naive forecast that repeats the last week.
    """
    day_offset = col("day_no")
    weekday = pmod(day_offset, lit(7)).alias("weekday")
    dated_visits = filter_valid_visit_dates(visits).withColumn(
        "day_no", datediff("visit_date", lit(cutoff))
    )
    daily_counts = materialize(
        join_diagnosis_codes(
            dated_visits.select("visit_id", "diagnosis_code", day_offset),
            codes,
            "inner",
        )
        .groupBy("chapter", day_offset)
        .agg(count("visit_id").alias("visits"))
    )
    history = daily_counts.filter(day_offset < 0).select("*", weekday)
    weighted_visits = F.sum(
        col("visits") * F.pow(lit(_YEARLY_WEIGHT), -day_offset / _YEAR_DAYS)
    )
    recent_total, weighted_total = history.agg(
        sum_counts(when(day_offset >= -_RECENT_DAYS, col("visits"))), weighted_visits
    ).first()
    weekly_volume = (
        recent_total
        * 7
        / _RECENT_DAYS
        * _estimate_seasonal_factor(history, horizon_days)
    )

    def compute_shares(column: str) -> DataFrame:
        return history.groupBy(column).agg(
            safe_divide(weighted_visits, lit(weighted_total)).alias(f"{column}_share")
        )

    last_week = history.filter(day_offset >= -7).select(
        "chapter", "weekday", col("visits").alias("baseline_visits")
    )
    horizon_offsets = explode(sequence(lit(0), lit(horizon_days - 1))).alias("day_no")
    return materialize(
        codes.select("chapter")
        .distinct()
        .select("chapter", horizon_offsets)
        .select("*", weekday)
        .join(daily_counts, ["chapter", "day_no"], "left")
        .join(compute_shares("chapter"), "chapter", "left")
        .join(compute_shares("weekday"), "weekday", "left")
        .join(last_week, ["chapter", "weekday"], "left")
        .select(
            "chapter",
            date_add(lit(cutoff), "day_no").alias("visit_date"),
            zero_if_null("visits").alias("actual_visits"),
            zero_if_null(
                weekly_volume * col("weekday_share") * col("chapter_share")
            ).alias("forecast_visits"),
            zero_if_null("baseline_visits").alias("baseline_visits"),
        )
    )


def _estimate_seasonal_factor(history: DataFrame, horizon_days: int) -> float:
    """Estimate the ratio of daily volume after the cutoff date in prior years to that of the eight weeks before."""
    capped_horizon = min(horizon_days, 52 * 7 - _RECENT_DAYS)
    # Prior-year cutoffs are offset by whole weeks to align weekdays, which shifts them by up to four days.
    years_ago = ceil((-col("day_no") - _RECENT_DAYS - 4) / _YEAR_DAYS).alias(
        "years_ago"
    )
    days_since_anniversary = (
        col("day_no") + F.round(col("years_ago") * _YEAR_DAYS / 7) * 7
    ).alias("since")

    def sum_visits(start: int, length: int) -> Column:
        return sum_counts(
            when(col("since").between(start, start + length - 1), col("visits"))
        )

    weight = F.pow(lit(_YEARLY_WEIGHT), col("years_ago") - 1)
    visits_before, visits_after = (
        history.select("*", years_ago)
        .select("*", days_since_anniversary)
        .filter(col("years_ago") > 0)
        .groupBy("years_ago")
        .agg(
            (weight * sum_visits(-_RECENT_DAYS, _RECENT_DAYS)).alias("before"),
            (weight * sum_visits(0, capped_horizon)).alias("after"),
            (sum_visits(-_RECENT_DAYS, 7) > 0).alias("had_begun"),
        )
        .filter("had_begun")
        .agg(sum_counts("before"), sum_counts("after"))
        .first()
    )
    return (visits_after + _SEASON_PRIOR_VISITS) / (
        visits_before * capped_horizon / _RECENT_DAYS + _SEASON_PRIOR_VISITS
    )


def evaluate(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the sum of squared errors for the forecast and the seasonal naive baseline."""
    prediction_cols = {
        "test_error": "forecast_visits",
        "baseline_error": "baseline_visits",
    }
    errors = [
        sum_counts((col(column) - col("actual_visits")) ** 2).alias(name)
        for name, column in prediction_cols.items()
    ]
    return forecasts.agg(*errors).first().asDict()
