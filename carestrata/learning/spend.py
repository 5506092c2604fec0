"""Predicting each patient's spend in the coming year."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count_if,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    struct,
    var_pop,
    when,
)

from carestrata.functions.measures import amount_sum, log_scale
from carestrata.journeys.timeline import filter_dated_visits
from carestrata.learning.features import (
    demographic_features,
    get_demographics,
    assemble_feature_vector,
)
from carestrata.sources.codes import join_diagnosis_codes
from carestrata.storage.scratch import materialize

_HISTORY_FEATURES = (
    "visits_year",
    "visits_quarter",
    "chronic_visits",
    "spent_year",
    "days_since",
)
_RIDGE = 0.05
_MAX_LOG_SPEND = 40.0


def predict_spend(
    raw_patients: DataFrame, visits: DataFrame, codes: DataFrame, cutoff: date
) -> DataFrame:
    """Return (patient_id, actual_spent, predicted_spent) for the year from ``cutoff``, per previously seen patient.

    Fits a ridge regression to the previous year's log spend, using each patient's history as of one year
    before the cutoff. It then scores the history as of the cutoff, so later visits cannot leak in. The
    prediction is a typical spend rather than the mean, which is dominated by rare, very large bills.
    """
    cutoff_date = lit(cutoff)
    train_cutoff = add_months(cutoff_date, -12)
    histories = materialize(
        join_diagnosis_codes(
            filter_dated_visits(visits).drop("visit_id", "created_at"), codes
        )
        .groupBy("patient_id")
        .agg(
            _aggregate_history(train_cutoff).alias("earlier"),
            _aggregate_history(cutoff_date).alias("now"),
        )
        .filter(col("now.days_since").isNotNull())
        .join(get_demographics(raw_patients), "patient_id", "left")
    )

    def build_examples(history_col: str, as_of: Column) -> DataFrame:
        features = [
            *(log_scale(col(history_col)[name]) for name in _HISTORY_FEATURES),
            *demographic_features(as_of),
        ]
        existing_patients = histories.filter(col(history_col)["days_since"].isNotNull())
        return existing_patients.select(
            "patient_id",
            col(history_col)["spent_next"].alias("actual_spent"),
            assemble_feature_vector(features),
        )

    train_df = build_examples("earlier", train_cutoff).withColumn(
        "label", log_scale("actual_spent")
    )
    if train_df.isEmpty():
        scored = build_examples("now", cutoff_date).withColumn("prediction", lit(0.0))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=_RIDGE)
            .fit(train_df)
            .transform(build_examples("now", cutoff_date))
        )
    log_spend = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_SPEND))
    return scored.select(
        "patient_id", "actual_spent", expm1(log_spend).alias("predicted_spent")
    )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the log-scale mean squared error for the model and the best constant baseline."""
    actual = log_scale("actual_spent")
    mse = avg((log_scale("predicted_spent") - actual) ** 2)
    return (
        predictions.agg(
            mse.alias("test_error"), var_pop(actual).alias("baseline_error")
        )
        .first()
        .asDict()
    )


def _aggregate_history(as_of: Column) -> Column:
    """Aggregate a patient's visits into features from before ``as_of`` and the spend in the year starting then."""
    visit_date = col("visit_date")
    amount = col("total_amount")
    days_ago = datediff(as_of, visit_date)
    in_last_year = days_ago.between(1, 365)
    return struct(
        count_if(in_last_year).alias("visits_year"),
        count_if(days_ago.between(1, 91)).alias("visits_quarter"),
        count_if(in_last_year & col("is_chronic")).alias("chronic_visits"),
        F.sum(when(in_last_year, amount)).alias("spent_year"),
        F.min(when(days_ago >= 1, days_ago)).alias("days_since"),
        amount_sum(
            when((visit_date >= as_of) & (visit_date < add_months(as_of, 12)), amount)
        ).alias("spent_next"),
    )
