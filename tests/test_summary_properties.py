"""Property-based tests comparing the patient summary with a row-by-row reference implementation."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.plans.staging import STG_PATIENTS, STG_VISITS
from carestrata.plans.summary import patient_summary
from carestrata.schemas import RAW_PATIENTS, RAW_VISITS
from carestrata.session import session_settings
from tests.support import LARGE_SCALE_SETTINGS, to_multiset, make_df

DATES = {
    None: None,
    "2024-13-01": None,
    "2024-9-1": date(2024, 9, 1),
    " 2024-10-01": date(2024, 10, 1),
}
MAX_AMOUNT = Decimal("99999999.99")

ids = st.sampled_from(["a", "A", "", None])
names = st.sampled_from(["ß", "ss", " ", None])
dates = st.sampled_from(list(DATES))
amounts = st.none() | st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=2)


def reference_summary(patients, visits):
    visits_by_group = defaultdict(list)
    for patient_id, first_name, last_name, gender, dob in patients:
        full_name = (
            None
            if None in (first_name, last_name)
            else f"{first_name} {last_name}".upper()
        )
        patient_visits = [
            visit
            for visit in visits
            if patient_id is not None and visit[1] == patient_id
        ]
        visits_by_group[patient_id, full_name, gender, DATES[dob]] += patient_visits
    for group_key, rows in visits_by_group.items():
        latest_visit_date = max(
            (DATES[row[2]] for row in rows if DATES[row[2]]), default=None
        )
        yield *group_key, sum(row[0] is not None for row in rows), sum(
            row[4] or 0 for row in rows
        ), latest_visit_date


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    patients=st.lists(
        st.tuples(ids, names, names, st.sampled_from(["F", None]), dates),
        min_size=15,
        max_size=40,
    ),
    visits=st.lists(st.tuples(ids, ids, dates, st.none(), amounts), max_size=40),
    partitions=st.integers(1, 5),
    split_hot_keys=st.booleans(),
)
def test_summary_matches_reference_regardless_of_partitioning(
    spark, patients, visits, partitions, split_hot_keys
):
    staged_patients_df = STG_PATIENTS.apply(
        make_df(spark, patients, RAW_PATIENTS).repartition(partitions)
    )
    staged_visits_df = STG_VISITS.apply(
        make_df(spark, visits, RAW_VISITS).repartition(partitions)
    )
    with session_settings(spark, LARGE_SCALE_SETTINGS if split_hot_keys else {}):
        assert to_multiset(
            patient_summary(staged_patients_df, staged_visits_df)
        ) == to_multiset(reference_summary(patients, visits))
