"""Micro-batch tests for the stream of visits loaded before their patient record. All records are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from carestrata.schemas import RAW_TABLES
from carestrata.session import session_settings
from carestrata.streaming.patients import EARLY_VISITS, start_early_visits
from carestrata.streaming.runner import read_landing_stream
from tests.support import (
    LARGE_SCALE_SETTINGS,
    make_arrow_table,
    assert_tables_equal,
    run_reference_sql,
    count_rows_read,
    stop,
    write_inputs,
)


def timestamp_at_hour(hour):
    return None if hour is None else datetime(2024, 1, 1) + timedelta(hours=hour)


def patient(patient_id, hour):
    return patient_id, None, None, None, None, timestamp_at_hour(hour)


def visit(patient_id, hour, visit_id="V", amount=Decimal("1.50")):
    return visit_id, patient_id, None, None, amount, timestamp_at_hour(hour)


@pytest.fixture
def tables(warehouse):
    return {
        "early": warehouse.analytics.table(EARLY_VISITS),
        "first_loads": warehouse.staging.table(f"{EARLY_VISITS}_first_loads"),
    }


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Provide a function that writes a batch to the landing zone, runs the stream and returns the expected table."""
    landed_rows = {name: [] for name in RAW_TABLES}
    batch_numbers = count()

    def run_batch(patients=(), visits=()):
        batch_number = next(batch_numbers)
        for name, rows in zip(RAW_TABLES, (patients, visits)):
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(rows, RAW_TABLES[name]),
                tmp_path / name / f"{batch_number}.parquet",
            )
            landed_rows[name] += rows
        streams = [
            read_landing_stream(spark, str(tmp_path / name), name)
            for name in RAW_TABLES
        ]
        start_early_visits(warehouse, *streams).awaitTermination()
        return run_reference_sql(
            write_inputs(tmp_path / "delivered", landed_rows),
            "streaming",
            "early_visits",
        )

    return run_batch


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_edge_cases_and_duplicates_match_reference_as_first_load_time_changes(
    spark, warehouse, tables, deliver, settings
):
    edge_case_visits = [
        visit(None, 1),
        visit("P1", None),
        visit("", 1),
        visit("P1", 2, None, None),
        visit("P2", 1),
    ]
    batches = [
        ([], []),
        (
            [patient(None, 9), patient("P2", None)],
            [visit("P1", hour) for hour in (1, 3, 5, 7, 9)] * 2 + edge_case_visits,
        ),
        (
            [patient("P1", 8), patient("P1", 8), patient("P1", 9)],
            [visit("P1", 7), visit("P1", 9)],
        ),
        ([patient("P1", 5), patient("", 2)], [visit("P1", 3), visit("P1", 5)]),
        ([patient("P1", 5), patient("P1", 6), patient("P1", None)], edge_case_visits),
    ]
    with session_settings(spark, settings):
        for batch in batches:
            expected = deliver(*batch)
            assert_tables_equal(warehouse.analytics.read(EARLY_VISITS), expected)
        for table in tables.values():
            table.compact()
        expected = deliver([patient("P1", 3), patient("", 0)])
        assert_tables_equal(warehouse.analytics.read(EARLY_VISITS), expected)


@pytest.mark.parametrize("unwritten", ["early", "first_loads"])
def test_stream_recovers_from_failed_write_to_either_table(
    warehouse, tables, deliver, monkeypatch, unwritten
):
    deliver([patient("P1", 9)], [visit("P1", 1), visit("P1", 7), visit("P2", 1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(tables[unwritten], "patch", stop)
        deliver([patient("P1", 5), patient("P2", 5)], [visit("P1", 2)])
    expected = deliver([patient("P2", 4)], [visit("P1", 3), visit("P1", 6)])
    assert_tables_equal(warehouse.analytics.read(EARLY_VISITS), expected)


def test_stream_fails_when_first_loads_table_is_ahead_of_visits_table(tables, deliver):
    deliver(visits=[visit("P1", 1)])
    tables["first_loads"].merge(f"{EARLY_VISITS}-1", lambda df: df)
    with pytest.raises(StreamingQueryException, match="ahead of"):
        deliver([patient("P1", 5)])


@pytest.mark.usefixtures("at_scale")
def test_batch_scans_stored_visits_only_for_one_sample_and_one_join(
    spark, warehouse, deliver
):
    patient_ids = [f"P{i}" for i in range(4)]
    pending_visits = [
        visit(patient_id, hour) for patient_id in patient_ids for hour in range(250)
    ]
    deliver(visits=pending_visits)
    deliver([patient(patient_id, 1) for patient_id in patient_ids[:2]])
    n_read = count_rows_read(
        spark,
        lambda: deliver([patient(patient_id, 1) for patient_id in patient_ids[2:]]),
    )
    assert len(pending_visits) <= n_read < 2.1 * len(pending_visits)
    assert warehouse.analytics.read(EARLY_VISITS).count() == len(patient_ids)
