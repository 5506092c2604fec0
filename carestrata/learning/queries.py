"""Queries that train and evaluate models on an input directory.

Evaluation metrics are logged and attached to the result as metadata on the prediction column.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.functions.dates import load_date
from carestrata.learning import amounts, billing, forecast, returns, spend
from carestrata.learning.segments import segment_patients
from carestrata.plans.staging import staged_visits
from carestrata.sources.inputs import read_input

_log = logging.getLogger(__name__)


def patient_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 1, 1),
    segments: int = 5,
) -> DataFrame:
    """Segment patients by visit recency, frequency and spend."""
    return segment_patients(staged_visits(spark, data_dir), as_of, segments)


def next_year_spend_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Return each patient's predicted and actual spend for the year starting at the cutoff."""
    predictions = spend.predict_spend(*_load_inputs(spark, data_dir), cutoff)
    return _attach_metrics(predictions, "predicted_spent", spend.evaluate(predictions))


def return_visit_risk(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 11, 30),
    days: int = 30,
) -> DataFrame:
    """Predict the return visit probability for each patient day in the test period, with the actual outcome."""
    predictions = returns.predict_returns(
        *_load_inputs(spark, data_dir), first_day, last_day, days
    )
    return _attach_metrics(predictions, "risk", returns.evaluate(predictions))


def impute_visit_amounts(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Impute missing amounts and, as a holdout test, estimate the charges not loaded before the cutoff."""
    raw_visits = read_input(spark, data_dir, "raw_visits")
    is_training = load_date() < cutoff
    estimates = amounts.impute_amounts(
        raw_visits, read_input(spark, data_dir, "diagnosis_codes"), is_training
    )
    return _attach_metrics(
        estimates,
        "estimated_amount",
        amounts.evaluate(estimates, raw_visits, is_training),
    )


def daily_visit_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1), days: int = 28
) -> DataFrame:
    """Return forecast and actual daily visits per diagnosis chapter from the cutoff onward, for staff planning."""
    codes = read_input(spark, data_dir, "diagnosis_codes")
    forecasts = forecast.forecast_visits(
        staged_visits(spark, data_dir), codes, cutoff, days
    )
    return _attach_metrics(
        forecasts.drop("baseline_visits"),
        "forecast_visits",
        forecast.evaluate(forecasts),
    )


def unusual_billing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank patients by an anomaly score based on their visits, diagnoses and amounts."""
    return billing.rank_billing_anomalies(*_load_inputs(spark, data_dir))


def _attach_metrics(
    df: DataFrame, prediction_col: str, metrics: dict[str, float | None]
) -> DataFrame:
    _log.info("%s: %s", prediction_col, metrics)
    return df.withMetadata(
        prediction_col,
        {name: value for name, value in metrics.items() if value is not None},
    )


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    raw_patients = read_input(spark, data_dir, "raw_patients")
    codes = read_input(spark, data_dir, "diagnosis_codes")
    return raw_patients, staged_visits(spark, data_dir), codes
