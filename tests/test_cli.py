import shutil
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from carestrata.catalogue import get_all_queries
from carestrata.cli import EXIT_CHECKS_FAILED, main
from carestrata.sharing.queries import SECRET_ENV_VAR
from tests.support import assert_tables_equal, run_reference_sql


@pytest.fixture
def run(spark, tmp_path):
    schemas = [f"{layer}_{uuid4().hex}" for layer in ("raw", "stg", "analytics")]

    def run_command(command, *args):
        schema_by_layer = dict(zip(("raw", "stg", "analytics"), schemas))
        cli_args = [str(arg).format(**schema_by_layer) for arg in args]
        return main(
            [command, str(tmp_path / "warehouse"), *cli_args, "--schemas", *schemas]
        )

    return run_command


def test_end_to_end_from_load_to_export(
    run, awkward_dir, tmp_path, monkeypatch, capsys
):
    assert run("load", awkward_dir) == 0
    for table in ("patients", "visits", "visits"):
        assert (
            run(
                "append",
                f"raw_{table}",
                f"{awkward_dir}/new_{table}.parquet",
                "--batch-id",
                "next",
            )
            == 0
        )
    assert run("build") == EXIT_CHECKS_FAILED
    assert run("build", "--report-only") == 0
    assert (
        run(
            "sql",
            "SELECT * FROM {analytics}.fct_patient_summary",
            "--out",
            tmp_path / "out",
        )
        == 0
    )
    expected = run_reference_sql(awkward_dir, "plans", "patient_summary_after_append")
    assert_tables_equal(pq.read_table(tmp_path / "out"), expected)

    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        run("export", tmp_path / "export")
    # Dummy secret, for testing only.
    monkeypatch.setenv(SECRET_ENV_VAR, "made up")
    assert [run("export", tmp_path / "export") for _ in range(2)] == [0, 0]
    assert len(pq.read_table(tmp_path / "export" / "current")) == len(expected)

    capsys.readouterr()
    run("superseded")
    superseded_names = [line.split("/")[-2] for line in capsys.readouterr().out.split()]
    assert superseded_names == [
        "_retired_exports",
        "check_report",
        "fct_patient_summary",
    ]


def test_warehouse_reopens_and_builds_after_insert_overwrite(
    run, awkward_dir, tmp_path
):
    run("load", awkward_dir)
    run("sql", "INSERT OVERWRITE {raw}.raw_patients (patient_id) VALUES ('HOT')")
    assert run("build") == 0
    assert run("append", "raw_patients", f"{awkward_dir}/new_patients.parquet") == 0
    run("sql", "TABLE {raw}.raw_patients", "--out", tmp_path / "out")
    assert len(pq.read_table(tmp_path / "out")) == 1 + len(
        pq.read_table(f"{awkward_dir}/new_patients.parquet")
    )


def test_purge_lists_superseded_versions_and_star_schema_uses_retained_rows(
    run, awkward_dir, tmp_path, capsys
):
    run("load", awkward_dir)
    assert run("purge", "2027-01-01") == 0
    assert [line.split("/")[-2] for line in capsys.readouterr().out.split()] == [
        "raw_patients",
        "raw_visits",
    ]
    assert run("star") == 0
    counts_sql = "SELECT (SELECT count(*) FROM {raw}.raw_visits) a, (SELECT count(*) FROM {analytics}.fct_visits) b"
    run("sql", counts_sql, "--out", tmp_path / "out")
    (counts,) = pq.read_table(tmp_path / "out").to_pylist()
    assert (
        0
        < counts["a"]
        == counts["b"]
        < len(pq.read_table(f"{awkward_dir}/raw_visits.parquet"))
    )


def test_merge_is_idempotent_per_batch_id(run, awkward_dir, tmp_path):
    run("load", awkward_dir)
    for _ in range(2):
        assert (
            run(
                "merge",
                "current_visits",
                f"{awkward_dir}/new_visits.parquet",
                "--batch-id",
                "next",
            )
            == 0
        )
    run("sql", "TABLE {analytics}.current_visits", "--out", tmp_path / "out")
    assert_tables_equal(
        pq.read_table(tmp_path / "out"),
        run_reference_sql(awkward_dir, "incremental", "merged_visits"),
    )


def test_queries_run_on_warehouse_raw_layer(run, awkward_dir, tmp_path):
    run("load", awkward_dir)
    (raw_layer,) = (tmp_path / "warehouse").glob("raw_*")
    for query_name, reference_name in (
        ("spend_reconciliation", "reconciliation"),
        ("raw_source_checks", "source_check_report"),
    ):
        assert (
            main(
                [
                    "query",
                    query_name,
                    str(raw_layer),
                    "--out",
                    str(tmp_path / query_name),
                ]
            )
            == 0
        )
        assert_tables_equal(
            pq.read_table(tmp_path / query_name),
            run_reference_sql(awkward_dir, "quality", reference_name),
        )


def test_ingested_records_appear_in_staging_view(run, tmp_path, capsys):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "one.jsonl").write_text(
        '{"patient_id": "P1", "first_name": "ané"}\nnot a record\n'
    )
    assert run("load-files", "raw_patients", tmp_path / "drop") == 0
    assert run("sql", "SELECT first_name FROM {stg}.stg_patients") == 0
    assert "ANÉ" in capsys.readouterr().out


def test_stream_processes_available_files_and_terminates(run, awkward_dir, tmp_path):
    (tmp_path / "landing" / "raw_visits").mkdir(parents=True)
    shutil.copy(
        f"{awkward_dir}/raw_visits.parquet", tmp_path / "landing" / "raw_visits"
    )
    assert run("stream", "staged_visits", tmp_path / "landing") == 0
    assert run("compact", "staged_visits") == 0
    assert run("stream", "staged_visits", tmp_path / "landing") == 0
    assert run("sql", "TABLE {stg}.staged_visits", "--out", tmp_path / "out") == 0
    assert_tables_equal(
        pq.read_table(tmp_path / "out"),
        run_reference_sql(awkward_dir, "plans", "staged_visits"),
    )


@pytest.mark.usefixtures("spark")
def test_query_parameters_are_exposed_as_cli_options(awkward_dir, tmp_path):
    output_dir = tmp_path / "out"
    dates = ["2024-06-01", "2025-06-01"]
    assert (
        main(
            [
                "query",
                "summary_at_past_loads",
                awkward_dir,
                "--dates",
                *dates,
                "--out",
                str(output_dir),
            ]
        )
        == 0
    )
    assert sorted(map(str, pq.read_table(output_dir)["as_of"].unique())) == dates


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert get_all_queries().keys() <= set(capsys.readouterr().out.split())
