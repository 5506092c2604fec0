import pytest

from carestrata.dimensions.queries import build_star_schema
from carestrata.dimensions.star import UNKNOWN_KEY, StarSchema
from carestrata.operators.checks import ChecksFailed
from carestrata.plans.staging import STG_PATIENTS, STG_VISITS
from carestrata.schemas import DIAGNOSIS_CODES, RAW_PATIENTS, RAW_VISITS
from carestrata.session import session_settings
from tests.awkward import CODES
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_tables_equal,
    to_multiset,
    run_reference_sql,
    make_df,
    read_inputs,
    stop,
    to_tuples,
)


@pytest.mark.parametrize(
    ("folder", "settings"),
    [("small_dir", {}), ("awkward_dir", LARGE_SCALE_SETTINGS), ("empty_dir", {})],
)
def test_all_visits_join_to_dimensions_on_stable_surrogate_keys(
    spark, request, folder, settings
):
    data_dir = request.getfixturevalue(folder)
    with session_settings(spark, settings):
        result = build_star_schema(spark, data_dir).toArrow()
    key_columns = {
        "patient_key": "patient_id",
        "diagnosis_key": "diagnosis_code",
        "date_key": "visit_date",
    }
    expected = run_reference_sql(data_dir, "dimensions", "visits_with_members")
    assert_tables_equal(
        result.drop_columns([*key_columns, "first_patient_key"]), expected
    )
    for surrogate_key, natural_key in key_columns.items():
        assert not result[surrogate_key].null_count
        assert (
            len(to_multiset(result.select([surrogate_key, natural_key])))
            == len(to_multiset(result.select([surrogate_key])))
            == len(to_multiset(result.select([natural_key])))
        )

    tables = read_inputs(data_dir)
    initial_ids = {
        None,
        *(row[0] for row in tables["raw_patients"]),
        *(row[1] for row in tables["raw_visits"]),
    }
    for patient_id, surrogate_key, initial_key in to_tuples(
        result.select(["patient_id", "patient_key", "first_patient_key"])
    ):
        assert initial_key == (surrogate_key if patient_id in initial_ids else None)


def test_resumed_load_populates_inferred_member_once_and_orphan_fact_fails_check(
    spark, warehouse, monkeypatch
):
    def load_batch(batch_id, patients, visits):
        raw_patients = make_df(spark, patients, RAW_PATIENTS)
        raw_visits = make_df(spark, visits, RAW_VISITS)
        staged = STG_PATIENTS.apply(raw_patients), STG_VISITS.apply(raw_visits)
        return star.load(batch_id, *staged, make_df(spark, CODES, DIAGNOSIS_CODES))

    def read_dim_patient():
        return sorted(
            to_tuples(
                warehouse.analytics.read("dim_patient").select(
                    "patient_key", "patient_id", "full_name"
                )
            )
        )

    # These patient records are synthetic.
    star = StarSchema(warehouse)
    second_batch = ("second", [("late", "b", "c")], [("V2", "idle"), ("V3", "another")])
    load_batch("first", [("idle", "a", "b")], [("V1", "late")])
    assert read_dim_patient() == [
        (UNKNOWN_KEY, None, None),
        (1, "idle", "A B"),
        (2, "late", None),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(star.facts, "append", stop)
        load_batch(*second_batch)
    assert [load_batch(*second_batch), load_batch(*second_batch)] == [True, False]
    assert read_dim_patient()[1:] == [
        (1, "idle", "A B"),
        (2, "late", "B C"),
        (3, "another", None),
    ]
    assert [
        table.read().count() for table in (star.facts, star.diagnoses, star.dates)
    ] == [3, len(CODES) + 1, 1]

    star.facts.append(make_df(spark, [("stray", 77, 0, 0)], star.facts.read().schema))
    with pytest.raises(ChecksFailed, match="patient_key fails relationships 1"):
        star.check()
