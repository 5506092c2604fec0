"""Model tests: exact columns against reference SQL, holdout accuracy, and data leakage."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import median_low

import numpy as np
import pytest

from carestrata.learning import forecast, queries, returns
from carestrata.plain_sql import with_shared_ctes
from carestrata.plans.staging import staged_visits
from carestrata.sources.inputs import read_input
from tests.support import (
    assert_tables_equal,
    to_multiset,
    run_reference_sql,
    read_inputs,
    run_sql,
    to_tuples,
    write_inputs,
)

# Query name -> (prediction column, reference SQL statement for the remaining columns).
MODELS = {
    "patient_segments": ("segment", "segment_measures"),
    "next_year_spend_model": ("predicted_spent", "actual_spend"),
    "return_visit_risk": ("risk", "actual_returns"),
    "impute_visit_amounts": ("estimated_amount", "visits_to_estimate"),
    "daily_visit_forecast": ("forecast_visits", "actual_daily_visits"),
}


def run_and_validate_query(spark, name, data_dir):
    """Validate a query's exact columns and prediction range; return a pandas DataFrame with metrics in ``attrs``."""
    prediction_col, statement = MODELS[name]
    df = getattr(queries, name)(spark, data_dir)
    result = df.toArrow()
    assert_tables_equal(
        result.drop_columns(prediction_col),
        run_reference_sql(data_dir, "learning", statement),
    )
    result = result.to_pandas()
    result.attrs = df.schema[prediction_col].metadata
    assert (np.isfinite(result[prediction_col]) & (result[prediction_col] >= 0)).all()
    return result


def write_inputs_before_cutoff(cutoff, data_dir, output_dir):
    tables = read_inputs(data_dir)
    parsed_dates = dict(
        to_tuples(run_sql(data_dir, with_shared_ctes("FROM parsed_dates")))
    )
    filtered_visits = [
        row
        for row in tables["raw_visits"]
        if (parsed_dates.get(row[2]) or date.min) < cutoff
    ]
    return write_inputs(output_dir, {**tables, "raw_visits": filtered_visits})


def log_scale(values):
    return np.log1p(values.astype(float).clip(lower=0))


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_models_handle_edge_case_and_empty_inputs(spark, request, folder, name):
    run_and_validate_query(spark, name, request.getfixturevalue(folder))


def test_segments_are_compact_and_converged(spark, medium_dir):
    result = run_and_validate_query(spark, "patient_segments", medium_dir)
    features = log_scale(
        result[["total_visits", "total_spent", "days_since"]]
    ).to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_predicted_spend_beats_constant_baseline(spark, medium_dir):
    result = run_and_validate_query(spark, "next_year_spend_model", medium_dir)
    actual = log_scale(result.actual_spent)
    predicted = log_scale(result.predicted_spent)
    assert ((actual - predicted) ** 2).mean() <= 0.85 * actual.var(ddof=0)
    errors = {
        "test_error": ((actual - predicted) ** 2).mean(),
        "baseline_error": actual.var(ddof=0),
    }
    assert result.attrs == pytest.approx(errors)


def test_future_visits_do_not_leak_into_predicted_spend(spark, small_dir, tmp_path):
    full, truncated = (
        dict(
            to_tuples(
                queries.next_year_spend_model(spark, data_dir).drop("actual_spent")
            )
        )
        for data_dir in (
            small_dir,
            write_inputs_before_cutoff(date(2025, 1, 1), small_dir, tmp_path),
        )
    )
    assert truncated == pytest.approx(full)


def test_return_risk_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    result = run_and_validate_query(spark, "return_visit_risk", medium_dir)
    positives = result.returned.sum()
    negatives = (~result.returned).sum()
    auc = (
        result.risk.rank()[result.returned].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.64 and result.risk.max() <= 1
    assert result.risk.mean() == pytest.approx(result.returned.mean(), abs=0.05)
    metrics = returns.evaluate(spark.createDataFrame(result[["returned", "risk"]]))
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.001)


def test_future_visits_do_not_leak_into_return_risk(spark, small_dir, tmp_path):
    full, truncated = (
        {
            row[:2]: row[3]
            for row in to_tuples(queries.return_visit_risk(spark, data_dir))
        }
        for data_dir in (
            small_dir,
            write_inputs_before_cutoff(date(2025, 2, 1), small_dir, tmp_path),
        )
    )
    assert truncated and truncated == pytest.approx(
        {key: full[key] for key in truncated}
    )


def test_imputed_amounts_beat_median_baseline(spark, medium_dir):
    test = run_and_validate_query(spark, "impute_visit_amounts", medium_dir).query(
        "kind == 'test'"
    )
    training = [
        row[4]
        for row in read_inputs(medium_dir)["raw_visits"]
        if (row[4] or 0) > 0 and is_training_visit(row)
    ]
    amounts = test.total_amount.astype(float)
    baseline = float(np.median(training))
    assert (test.estimated_amount > 0).all()
    assert (amounts - test.estimated_amount).abs().median() <= 0.55 * (
        amounts - baseline
    ).abs().median()
    predictions = {
        "test_error": test.estimated_amount,
        "baseline_error": float(median_low(training)),
    }
    assert test.attrs == pytest.approx(
        {name: median_low((amounts - pred).abs()) for name, pred in predictions.items()}
    )


def is_training_visit(visit):
    return visit[5] is not None and visit[5] < datetime(2025, 7, 1)


def test_holdout_amounts_do_not_leak_into_imputation(spark, small_dir, tmp_path):
    tables = read_inputs(small_dir)
    modified_visits = [
        (
            row
            if is_training_visit(row) or (row[4] or 0) <= 0
            else (*row[:4], Decimal("1.00"), row[5])
        )
        for row in tables["raw_visits"]
    ]
    original, modified = (
        to_multiset(queries.impute_visit_amounts(spark, data_dir).drop("total_amount"))
        for data_dir in (
            small_dir,
            write_inputs(tmp_path, {**tables, "raw_visits": modified_visits}),
        )
    )
    assert original == modified


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    result = run_and_validate_query(spark, "daily_visit_forecast", medium_dir)
    visits = staged_visits(spark, medium_dir)
    codes = read_input(spark, medium_dir, "diagnosis_codes")
    last_week = to_tuples(forecast.forecast_visits(visits, codes, date(2025, 9, 24), 7))
    weekday_counts = {
        (chapter, day.weekday()): count for chapter, day, count, *_ in last_week
    }
    baseline = [
        weekday_counts[chapter, day.weekday()]
        for chapter, day in zip(result.chapter, result.visit_date)
    ]
    errors = [
        ((predictions - result.actual_visits) ** 2).sum()
        for predictions in (result.forecast_visits, baseline)
    ]
    assert errors[0] < 0.75 * errors[1]
    metrics = forecast.evaluate(
        forecast.forecast_visits(visits, codes, date(2025, 10, 1), 28)
    )
    assert [metrics["test_error"], metrics["baseline_error"]] == pytest.approx(errors)


def test_future_visits_do_not_leak_into_forecast(spark, small_dir, tmp_path):
    full, truncated = (
        to_multiset(queries.daily_visit_forecast(spark, data_dir).drop("actual_visits"))
        for data_dir in (
            small_dir,
            write_inputs_before_cutoff(date(2025, 10, 1), small_dir, tmp_path),
        )
    )
    assert full == truncated


def test_forecast_uses_visits_from_all_prior_years(spark, tmp_path):
    def forecast_by_chapter(name, extra_days):
        days = [date(2025, 9, 30) - timedelta(n) for n in range(1300)] * 3
        visits = [
            ("V", "P", str(day), code)
            for code, dates in (("A", days), ("B", extra_days))
            for day in dates
        ]
        codes = [(code, code, code, None, False) for code in "AB"]
        data_dir = write_inputs(
            tmp_path / name, {"raw_visits": visits, "diagnosis_codes": codes}
        )
        return dict(
            to_tuples(
                queries.daily_visit_forecast(spark, data_dir)
                .groupBy("chapter")
                .sum("forecast_visits")
            )
        )

    assert forecast_by_chapter("flat", []) == pytest.approx({"A": 84, "B": 0})
    spike_2023, spike_2022 = (
        forecast_by_chapter(str(year), [date(year, 10, 15)] * 100)
        for year in (2023, 2022)
    )
    assert (
        sum(spike_2023.values()) > sum(spike_2022.values()) > 85
        and spike_2023["B"] > spike_2022["B"] > 0
    )


def test_injected_billing_anomalies_rank_in_top_one_percent(
    spark, medium_dir, tmp_path
):
    tables = read_inputs(medium_dir)
    normal_visits = [
        row for row in tables["raw_visits"][:400] if (row[4] or 0) > 0 and row[4] < 1000
    ][:15]
    days = [str(date(2024, 1, 1) + timedelta(40 * n)) for n in range(15)]
    # These three patients and their visits are synthetic test data.
    anomalies = {
        "INFLATED": [(row[3], row[4] * 20) for row in normal_visits],
        "REFUNDED": [(row[3], -row[4]) for row in normal_visits],
        "UNCODED": [("none", row[4]) for row in normal_visits],
    }
    for patient_id, charges in anomalies.items():
        tables["raw_patients"].append((patient_id,))
        tables["raw_visits"] += [
            (f"{patient_id}{day}", patient_id, day, *charge)
            for day, charge in zip(days, charges)
        ]
    ranking = (
        queries.unusual_billing_patterns(spark, write_inputs(tmp_path, tables))
        .sort("review_rank")
        .toPandas()
    )
    assert (
        list(ranking.review_rank) == list(range(1, len(ranking) + 1))
        and ranking.score.is_monotonic_decreasing
    )
    reasons = dict(zip(ranking.patient_id[: len(ranking) // 100], ranking.main_reason))
    assert [reasons.get(patient_id) for patient_id in anomalies] == [
        "markup",
        "refunds",
        "unlisted_codes",
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_registered_patient_with_visits_is_ranked(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = read_inputs(data_dir)
    expected_ids = {row[0] for row in tables["raw_patients"]} & {
        row[1] for row in tables["raw_visits"]
    } - {None}
    ranking = queries.unusual_billing_patterns(spark, data_dir).toPandas()
    assert (
        sorted(ranking.patient_id) == sorted(expected_ids)
        and np.isfinite(ranking.score).all()
    )
