import math
from pathlib import Path

import pytest

from carestrata.plans.queries import fct_patient_summary
from carestrata.sharing import queries
from carestrata.sharing.export import export_summary, pseudonymize
from carestrata.sharing.sample import write_sample
from carestrata.sources.inputs import read_input
from carestrata.storage.folders import Folder
from tests.support import (
    assert_tables_equal,
    to_multiset,
    run_reference_sql,
    to_tuples,
    read_column_from_new_files,
)

# Dummy secrets, used only in tests.
SECRET = "first made-up secret"
OTHER_SECRET = "second made-up secret"


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_export_preserves_rows_and_assigns_one_token_per_id(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    export = queries.pseudonymous_summary_export(spark, data_dir, SECRET)
    assert_tables_equal(
        export.drop("patient_token"),
        run_reference_sql(data_dir, "sharing", "export_without_tokens"),
    )
    token_counts = to_multiset(export.select("patient_token"))
    id_counts = to_multiset(
        run_reference_sql(data_dir, "plans", "patient_summary").select([0])
    )
    assert token_counts[(None,)] == id_counts[(None,)]
    assert sorted(token_counts.values()) == sorted(id_counts.values())


def test_export_replaces_previous_and_tokens_are_deterministic_per_secret(
    spark, awkward_dir, tmp_path
):
    summary = fct_patient_summary(spark, awkward_dir)
    root = Folder(spark, str(tmp_path))

    def export_and_read_tokens(secret):
        exported = spark.read.parquet(
            export_summary(summary, root / "shared", secret, root / "retired").uri
        )
        tokens = to_multiset(exported.select("patient_token"))
        assert (
            to_multiset(
                zip(read_column_from_new_files({}, root / "shared", "patient_token"))
            )
            == tokens
        )
        return to_multiset(exported.select("patient_token").dropna())

    original = export_and_read_tokens(SECRET)
    rotated = export_and_read_tokens(OTHER_SECRET)
    rerun = export_and_read_tokens(SECRET)
    assert original == rerun and not original & rotated
    assert not any(
        SECRET.encode() in path.read_bytes()
        for path in Path(tmp_path).rglob("*")
        if path.is_file()
    )


def test_export_rejects_archive_inside_shared_folder(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(ValueError):
        export_summary(spark.range(0), folder, SECRET, folder / "old")


def test_query_plans_do_not_leak_secret(spark, awkward_dir):
    export = pseudonymize(fct_patient_summary(spark, awkward_dir), SECRET)
    export.collect()
    plans = export._jdf.queryExecution().toString().lower()
    assert not any(
        bytes(byte ^ pad for byte in SECRET.encode()).hex() in plans
        for pad in (0, 0x36, 0x5C)
    )


def test_ten_percent_sample_keeps_all_rows_per_patient_and_is_stable_as_tables_grow(
    spark, small_dir, medium_dir
):
    sampled_ids, registered_ids = {}, {}
    for data_dir in (small_dir, medium_dir):
        sample = to_multiset(queries.sample_patients_with_visits(spark, data_dir))
        population = to_multiset(
            run_reference_sql(data_dir, "sharing", "rows_per_registered_id")
        )
        assert sample <= population
        assert (
            abs(len(sample) - len(population) / 10)
            <= 1.2 * math.sqrt(len(population)) + 1
        )
        sampled_ids[data_dir], registered_ids[data_dir] = (
            {row[0] for row in rows} for rows in (sample, population)
        )
    common_ids = registered_ids[small_dir] & registered_ids[medium_dir]
    assert (
        sampled_ids[small_dir] & common_ids
        == sampled_ids[medium_dir] & common_ids
        != set()
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("fraction", [0.5, 1.0])
def test_sample_summary_is_subset_of_full_summary(
    spark, awkward_dir, tmp_path, fraction
):
    raw_dfs = [
        read_input(spark, awkward_dir, name) for name in ("raw_patients", "raw_visits")
    ]
    write_sample(*raw_dfs, str(tmp_path), fraction, seed=1)
    sampled_ids = {
        patient_id
        for patient_id, *_ in to_tuples(
            read_input(spark, str(tmp_path), "raw_patients")
        )
    }
    assert sampled_ids and None not in sampled_ids
    assert to_multiset(read_input(spark, str(tmp_path), "raw_visits")) == to_multiset(
        row for row in to_tuples(raw_dfs[1]) if row[1] in sampled_ids
    )
    full_summary = to_tuples(run_reference_sql(awkward_dir, "plans", "patient_summary"))
    assert to_multiset(fct_patient_summary(spark, str(tmp_path))) == to_multiset(
        row for row in full_summary if row[0] in sampled_ids
    )
