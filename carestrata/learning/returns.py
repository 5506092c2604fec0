"""Predicting the probability of a return visit within a follow-up window."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, floor, lit, rint

from carestrata.functions.measures import log_scale
from carestrata.journeys.timeline import (
    PATIENT_DAY_KEY,
    has_return_visit,
    days_since_previous,
    patient_date_window,
    patient_days,
)
from carestrata.learning.features import (
    demographic_features,
    get_demographics,
    assemble_feature_vector,
)
from carestrata.sources.codes import join_diagnosis_codes
from carestrata.storage.scratch import materialize

# Features are coarsely binned so that many patient days collapse into a single weighted training row.
_STEPS_PER_LOG_UNIT = {
    "total_visits": 2,
    "total_spent": 0.5,
    "gap": 1,
    "days_month": 2,
    "days_year": 2,
    "chronic_days_year": 1,
}
_RIDGE = 0.001
_RISK_BINS = 1000


def predict_returns(
    raw_patients: DataFrame,
    visits: DataFrame,
    codes: DataFrame,
    first_day: date,
    last_day: date,
    follow_up_days: int,
) -> DataFrame:
    """Return (patient_id, visit_date, returned, risk) per patient day from ``first_day`` through ``last_day``.

    Trains a logistic regression on patient days whose follow-up window ends before ``first_day``. Features
    use only visits on or before each row's date.
    """
    visit_date = col("visit_date")
    is_training = visit_date < first_day - timedelta(days=follow_up_days)
    is_test = visit_date.between(first_day, last_day)
    features = [
        *[rint(log_scale(name) * steps) for name, steps in _STEPS_PER_LOG_UNIT.items()],
        col("is_chronic"),
        col("gap").isNull(),
        *demographic_features(visit_date),
    ]
    feature_names = [f"feature_{i}" for i in range(len(features))]
    examples = materialize(
        _build_daily_features(visits, codes, follow_up_days)
        .filter(is_training | is_test)
        .join(get_demographics(raw_patients), "patient_id", "left")
        .select(
            *PATIENT_DAY_KEY,
            "returned",
            *[feature.alias(name) for feature, name in zip(features, feature_names)],
        )
    )
    feature_vector = assemble_feature_vector(map(col, feature_names))
    test_df = examples.filter(is_test).select(
        *PATIENT_DAY_KEY, "returned", feature_vector
    )
    train_df = materialize(
        examples.filter(is_training).groupBy(*feature_names, "returned").count()
    )
    if train_df.isEmpty():
        return test_df.select(*PATIENT_DAY_KEY, "returned", lit(0.5).alias("risk"))

    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=_RIDGE, tol=1e-4
    )
    model = estimator.fit(
        train_df.select(
            feature_vector, col("returned").cast("double").alias("label"), "count"
        )
    )
    return model.transform(test_df).select(
        *PATIENT_DAY_KEY, "returned", vector_to_array("probability")[1].alias("risk")
    )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC (with risks binned to 0.001), the mean predicted risk and the observed return rate."""
    bins = (
        predictions.groupBy(floor(col("risk") * _RISK_BINS).alias("bin"))
        .agg(
            count_if("returned").alias("back"),
            count_if(~col("returned")).alias("away"),
            F.sum("risk"),
        )
        .collect()
    )
    n_pos = n_neg = concordant_pairs = risk_sum = 0
    for _, bin_pos, bin_neg, bin_risk in sorted(bins):
        concordant_pairs += bin_pos * (n_neg + bin_neg / 2)
        n_pos = n_pos + bin_pos
        n_neg = n_neg + bin_neg
        risk_sum = risk_sum + bin_risk
    return {
        "area_under_roc": (
            concordant_pairs / (n_pos * n_neg) if n_pos and n_neg else None
        ),
        "mean_risk": risk_sum / (n_pos + n_neg) if bins else None,
        "share_returned": n_pos / (n_pos + n_neg) if bins else None,
    }


def _build_daily_features(
    visits: DataFrame, codes: DataFrame, follow_up_days: int
) -> DataFrame:
    def count_prior_days(lookback_days: int, condition: Column) -> Column:
        return count_if(condition).over(
            patient_date_window().rangeBetween(-lookback_days, -1)
        )

    enriched = join_diagnosis_codes(visits.drop("created_at"), codes)
    return patient_days(
        enriched, bool_or("is_chronic").alias("is_chronic")
    ).withColumns(
        {
            "returned": has_return_visit(follow_up_days),
            "gap": days_since_previous(),
            "days_month": count_prior_days(30, lit(True)),
            "days_year": count_prior_days(365, lit(True)),
            "chronic_days_year": count_prior_days(365, col("is_chronic")),
        }
    )
