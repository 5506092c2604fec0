"""Tests for the retention purge, using hand-written rows. All patient data is synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from carestrata.plans.build import publish_staging, publish_summary
from carestrata.plans.summary import SUMMARY
from carestrata.retention.purge import PURGE_LOG, purge_expired
from carestrata.schemas import RAW_PATIENTS, RAW_VISITS
from carestrata.sources.raw import append_raw, reload_raw
from tests.support import to_multiset, make_df, stop, get_parquet_mtimes

CUTOFF = date(2024, 1, 1)
OLD = datetime(2023, 12, 31, 23, 59, 59)
PATIENTS = [
    (name, "a", "b", None, None, OLD)
    for name in ("GONE", "GONE", "GONE too", "visited", None)
]
PATIENTS.append(("undated", "a", "b", None, None, None))
VISITS = [
    ("V1", "GONE", "junk", None, None, None),
    ("V2", "GONE unregistered", "1900-01-01", None, None, None),
    ("V3", "visited", "2024-01-01", None, None, OLD),
    *[("V4", "visited", "2020-01-01", None, None, OLD)] * 2,
    ("V5", None, "2020-01-01", None, None, OLD),
]


@pytest.mark.parametrize("stopped_at", ["raw_patients", "raw_visits"])
def test_interrupted_purge_completes_on_retry_and_leaves_no_expired_data(
    spark, warehouse, monkeypatch, stopped_at
):
    reload_raw(warehouse, "raw_patients", make_df(spark, PATIENTS, RAW_PATIENTS))
    append_raw(warehouse, "raw_visits", make_df(spark, VISITS, RAW_VISITS), "batch")
    publish_staging(warehouse)
    publish_summary(warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.raw.table(stopped_at), "compact", stop)
        purge_expired(warehouse, CUTOFF)
    assert to_multiset(warehouse.raw.read("raw_visits")) == to_multiset(VISITS)

    for _ in range(2):
        assert purge_expired(warehouse, CUTOFF) == []
        assert to_multiset(warehouse.raw.read("raw_patients")) == to_multiset(
            PATIENTS[3:]
        )
        assert to_multiset(warehouse.raw.read("raw_visits")) == to_multiset(VISITS[2:])
        expected_log = [
            (CUTOFF, "raw_patients", 3),
            (CUTOFF, "raw_visits", 2),
            (CUTOFF, SUMMARY, 2),
        ]
        assert to_multiset(warehouse.analytics.read(PURGE_LOG)) == to_multiset(
            expected_log
        )
        assert not any(
            "GONE" in str(pq.read_table(path).to_pylist())
            for path in get_parquet_mtimes(warehouse.root)
        )

    assert (
        append_raw(warehouse, "raw_visits", make_df(spark, VISITS, RAW_VISITS), "batch")
        is None
    )
    summary_after_purge = to_multiset(warehouse.analytics.read(SUMMARY))
    publish_summary(warehouse)
    assert summary_after_purge == to_multiset(warehouse.analytics.read(SUMMARY))
