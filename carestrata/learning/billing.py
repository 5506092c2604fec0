"""Anomaly detection on patient billing histories."""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    datediff,
    desc,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from carestrata.functions.nulls import zero_if_null
from carestrata.learning.amounts import with_typical_amount
from carestrata.operators.ordered import with_preceding_aggregate
from carestrata.plans.summary import registered_ids
from carestrata.storage.scratch import materialize

BILLING_FEATURES = (
    "volume",
    "pace",
    "markup",
    "markup_spread",
    "refunds",
    "unbilled",
    "unlisted_codes",
    "chronic_share",
)

# Pseudo-count of visits that smooths means toward zero, so a single outlier does not dominate.
_PRIOR_VISITS = 3
# Keeps the covariance matrix invertible when features are constant or collinear.
_RIDGE = 0.01


def rank_billing_anomalies(
    patients: DataFrame, visits: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return ``review_rank``, ``score``, ``main_reason`` and features for each registered patient with visits.

    The score is the Mahalanobis distance, with the mean and covariance estimated from all patients, so
    a rare combination of values scores high even if no single feature is extreme. The main reason is
    the feature with the largest absolute z-score.
    """
    profiles = materialize(
        _build_billing_profiles(visits, codes).join(
            registered_ids(patients), "patient_id"
        )
    )
    mean, covariance = _compute_mean_and_covariance(profiles)
    stddev = np.sqrt(np.where(np.diag(covariance) > 0, np.diag(covariance), 1.0))
    correlation = covariance / np.outer(stddev, stddev) + _RIDGE * np.eye(
        len(BILLING_FEATURES)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(correlation))

    z_scores = [
        (col(feature) - float(mean[i])) / float(stddev[i])
        for i, feature in enumerate(BILLING_FEATURES)
    ]
    whitened = [
        reduce(add, [z * weight for z, weight in zip(z_scores, row) if weight])
        for row in whitening.tolist()
    ]
    reasons = [
        struct(F.abs(z), lit(feature).alias("trait"))
        for feature, z in zip(BILLING_FEATURES, z_scores)
    ]
    scored = profiles.withColumns(
        {
            "score": sqrt(reduce(add, [x**2 for x in whitened])),
            "main_reason": greatest(*reasons)["trait"],
        }
    )
    ranked = with_preceding_aggregate(
        scored, "ahead", F.sum, lit(1), [], [desc("score"), "patient_id"]
    )
    review_rank = (zero_if_null("ahead") + 1).alias("review_rank")
    return ranked.select(
        review_rank,
        "patient_id",
        "score",
        "main_reason",
        "visit_rows",
        *BILLING_FEATURES
    )


def _build_billing_profiles(visits: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute billing features per patient id. Markup is the log ratio of a charge to its code's typical amount."""
    amount = col("total_amount")
    facts = visits.select("patient_id", "visit_date", "diagnosis_code", amount)
    enriched = with_typical_amount(facts, facts.filter(amount > 0), codes)

    row_count = count("*")
    markup = when(amount > 0, log(amount.cast("double") / col("usual_amount")))
    months_active = (
        1 + zero_if_null(datediff(F.max("visit_date"), F.min("visit_date"))) / 30
    )

    def smoothed_mean(value: Column) -> Column:
        return zero_if_null(F.sum(value.cast("double"))) / (row_count + _PRIOR_VISITS)

    return enriched.groupBy("patient_id").agg(
        row_count.alias("visit_rows"),
        log(row_count).alias("volume"),
        log1p(row_count / months_active).alias("pace"),
        smoothed_mean(markup).alias("markup"),
        sqrt(smoothed_mean(markup**2)).alias("markup_spread"),
        smoothed_mean(amount < 0).alias("refunds"),
        smoothed_mean(zero_if_null(amount) == 0).alias("unbilled"),
        smoothed_mean(col("listed_code").isNull()).alias("unlisted_codes"),
        smoothed_mean(col("is_chronic")).alias("chronic_share"),
    )


def _compute_mean_and_covariance(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and covariance matrix, or zeros if there are no patients."""
    means = array(*map(avg, BILLING_FEATURES))
    covariances = array(
        *[
            array(*[covar_pop(*sorted((x, y))) for y in BILLING_FEATURES])
            for x in BILLING_FEATURES
        ]
    )
    mean, covariance = (
        np.nan_to_num(np.array(stat, dtype=float))
        for stat in profiles.agg(means, covariances).first()
    )
    return mean, covariance
