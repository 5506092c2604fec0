import csv
import io
import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import count, count_distinct

from carestrata.schemas import FILE_LINES, SchemaMismatchError
from carestrata.session import session_settings
from carestrata.sources.deliveries import visit_csv_loader
from carestrata.sources.inputs import input_path, read_verified_input
from carestrata.sources.lines import read_lines
from carestrata.sources.raw import (
    append_raw,
    register_external_source,
    timestamp_literal,
    get_or_create_raw_table,
    read_source,
    reload_raw,
)
from carestrata.sources.records import parse_patient_json, parse_visit_csv
from tests.support import to_multiset, make_df, stop, to_tuples

LOADED_AT = datetime(2026, 4, 1, 12)


def parsed(spark, parse, texts, *columns):
    lines = make_df(
        spark, [("file", n, text) for n, text in enumerate(texts, 2)], FILE_LINES
    )
    records = parse(lines.withColumn("loaded_at", timestamp_literal(LOADED_AT)))
    return [row[1:] for row in sorted(to_tuples(records.select("line_no", *columns)))]


def damaged(line, characters):
    """Many made-up corruptions of a line, each with up to three characters inserted, replaced or cut."""
    rng, variants = random.Random(0), set()
    for _ in range(20_000):
        text = line
        for _ in range(rng.randrange(1, 4)):
            place = rng.randrange(len(text) + 1)
            text = (
                text[:place]
                + rng.choice(["", *characters])
                + text[place + rng.randrange(2) :]
            )
        variants.add(text)
    return sorted(variants)


def delivered(spark, files):
    rows = [
        (name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(["header", *texts], 1)
    ]
    return make_df(spark, rows, FILE_LINES)


def test_append_matches_by_name_coerces_and_stamps(spark, warehouse):
    loaded_at = append_raw(
        warehouse,
        "raw_visits",
        make_df(spark, [("1.005", 7)], "TOTAL_AMOUNT string, visit_id int"),
    )
    given = make_df(
        spark,
        [("a", LOADED_AT), ("b", None)],
        "visit_id string, created_at timestamp_ntz",
    )
    append_raw(warehouse, "raw_visits", given)
    stored = read_source(warehouse, "raw_visits").select(
        "visit_id", "total_amount", "created_at"
    )
    assert to_multiset(stored) == to_multiset(
        [("7", Decimal("1.01"), loaded_at), ("a", None, LOADED_AT), ("b", None, None)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_an_amount_that_does_not_fit_fails_the_whole_append(spark, warehouse, ansi):
    batch = spark.range(99_999_990, 100_000_001).toDF("total_amount")
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="not fit"
    ):
        append_raw(warehouse, "raw_visits", batch)
    assert read_source(warehouse, "raw_visits").isEmpty()


def test_an_unknown_column_is_refused(spark, warehouse):
    with pytest.raises(SchemaMismatchError, match="no column id"):
        append_raw(warehouse, "raw_visits", spark.range(1))


def test_plain_sql_inserts_get_the_load_time_too(spark, warehouse):
    table = get_or_create_raw_table(warehouse, "raw_patients")
    spark.sql(
        f"INSERT INTO {table.name} (patient_id, dob) VALUES ('a', 'n/a'), ('b', NULL)"
    )
    assert to_tuples(
        table.read().agg(count("created_at"), count_distinct("created_at"))
    ) == [(2, 1)]


def test_missing_or_mistyped_sources_are_errors(spark, warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        register_external_source(warehouse, str(tmp_path), "raw_visits")
    spark.range(1).toDF("visit_id").write.parquet(
        input_path(str(tmp_path), "raw_visits")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="visit_id should be string but is bigint; patient_id .* missing",
    ):
        read_verified_input(spark, str(tmp_path), "raw_visits")


def test_an_attached_source_is_not_appended_to(spark, warehouse, awkward_dir):
    register_external_source(warehouse, awkward_dir, "raw_visits")
    with pytest.raises(ValueError):
        append_raw(warehouse, "raw_visits", spark.range(1).toDF("visit_id"))
    assert not read_source(warehouse, "raw_visits").isEmpty()


def test_a_source_that_is_reloaded_after_being_attached_stamps_inserts(
    spark, warehouse, awkward_dir
):
    register_external_source(warehouse, awkward_dir, "raw_visits")
    reload_raw(warehouse, "raw_visits", spark.range(0).toDF("visit_id"))
    spark.sql(
        f"INSERT INTO {warehouse.raw.qualified('raw_visits')} (visit_id) VALUES ('a')"
    )
    assert read_source(warehouse, "raw_visits").first().created_at


def test_csv_fields_come_back_as_they_were_written(spark):
    rng = random.Random(0)
    characters = "a \"\\,\t#'é𝔓;\0\r\ufeff\u2028"
    records = [
        ["".join(rng.choices(characters, k=rng.randrange(5))) for _ in range(4)]
        for _ in range(3000)
    ]
    records.append(['a "long", note ' * 2000, "", "", ""])
    text = io.StringIO()
    for record in records:
        csv.writer(
            text, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow([*record, "1"])
    fields = ["visit_id", "patient_id", "visit_date", "diagnosis_code"]
    found = parsed(
        spark, parse_visit_csv, text.getvalue().split("\r\n")[:-1], "status", *fields
    )
    assert found == [
        ("loaded", *[field or None for field in record]) for record in records
    ]


def test_amounts_are_plain_numbers_that_fit(spark):
    good = {
        "-0.005": "-0.01",
        " +007 ": "7.00",
        "1.004" + "9" * 50: "1.00",
        "0" * 50 + "1": "1.00",
    }
    bad = ["1e2", ".5", "5.", " ", "NaN", "$1", "\t1", "١", "-99999999.995", "9" * 50]
    found = parsed(
        spark,
        parse_visit_csv,
        [f",,,,{amount}" for amount in [*good, *bad]],
        "status",
        "total_amount",
    )
    assert found == [("loaded", Decimal(amount)) for amount in good.values()] + [
        ("bad_amount", None)
    ] * len(bad)


def test_a_json_line_is_exactly_one_strict_object(spark):
    # These lines are broken on purpose.
    broken = [
        '{"dob": NaN}',
        '{"dob": 01}',
        '{"dob": "x",}',
        "{dob: 1}",
        '{"z": "\t"}',
        "{} // note",
    ]
    broken += ["{}{}", '"text"', "1", "{}]", '{},{"patient_id":"0"}]', '{"z": [']
    broken += ['{"z": {"deep": tru}}', " ", "null"]
    assert parsed(spark, parse_patient_json, broken, "status") == [
        ("malformed",)
    ] * len(broken)


def test_damaged_json_is_judged_as_a_strict_parser_judges_it(spark):
    def is_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    lines = damaged('{"dob":"a\\n","x":[1,{"y":""}],"gender":""}', '{}[]":,\\\t1 ')
    lines += ['{"dob":"\\x}', '{}],"values":[{}']
    statuses = parsed(spark, parse_patient_json, lines, "status")
    assert [
        line
        for line, (status,) in zip(lines, statuses)
        if (status == "loaded") != is_object(line)
    ] == []


def test_damaged_csv_that_loads_has_the_fields_that_a_strict_reader_finds(spark):
    lines = damaged('a,"b,""c",,"",1', '", \\a')
    found = parsed(
        spark,
        parse_visit_csv,
        lines,
        "status",
        "visit_id",
        "patient_id",
        "visit_date",
        "diagnosis_code",
    )
    loaded = {
        line: fields
        for line, (status, *fields) in zip(lines, found)
        if status != "malformed"
    }
    assert 100 < len(loaded) < len(lines) - 100
    assert loaded == {
        line: [field or None for field in next(csv.reader([line], strict=True))[:-1]]
        for line in loaded
    }


def test_json_values_keys_and_load_time(spark):
    lines = {
        '{"dob": "a", "dob": "b", "DOB": "c"}': ("b", LOADED_AT),
        '{"dob": "a", "dob": null, "created_at": "junk", "created_at": null}': (
            None,
            None,
        ),
        '{"dob": {"y":[1,true]}, "other": {"created_at": null}}': (
            '{"y":[1,true]}',
            LOADED_AT,
        ),
        json.dumps({"dob": ' "𝔓"\n', "created_at": "2026-01-02 03:04:05"}): (
            ' "𝔓"\n',
            datetime(2026, 1, 2, 3, 4, 5),
        ),
    }
    found = parsed(spark, parse_patient_json, lines, "status", "dob", "created_at")
    assert found == [("loaded", *row) for row in lines.values()]


def test_json_numbers_are_stored_as_written(spark):
    values = [
        "19850612.0",
        "12345678901234567890.123",
        "1e999",
        "-0",
        "1.50E+2",
        '[1.10,{"a-1":-2e0},"3.0, 4"]',
    ]
    lines = [f'{{"x": "\\" 1.0, \\\\", "dob": {value} , "y": 2.0}}' for value in values]
    lines.append(json.dumps({"x": ["long 1, \\"] * 20_000, "dob": "1.0]"}))
    assert parsed(spark, parse_patient_json, lines, "dob") == [
        (value,) for value in [*values, "1.0]"]
    ]
    # These lines are broken on purpose.
    broken = [
        '{"dob": 1.}',
        '{"dob": -}',
        '{"dob": 01.5}',
        '{"dob": 1.5.2}',
        "{1.5: 2}",
        '{"dob": +1}',
        '{"dob": .5}',
    ]
    assert parsed(spark, parse_patient_json, broken, "status") == [
        ("malformed",)
    ] * len(broken)


def test_files_of_one_name_in_different_subfolders_each_load_once(
    spark, warehouse, tmp_path
):
    loader = visit_csv_loader(warehouse)
    for days in ("12", "3"):
        for day in days:
            (tmp_path / f"day={day}").mkdir()
            (tmp_path / f"day={day}" / "visits.csv").write_text(
                f"header\nV{day},,,,1\n"
            )
        loader.load_folder(str(tmp_path))
    stored = loader.loaded_rows().select("file_name", "line_no", "visit_id")
    assert to_multiset(stored) == to_multiset(
        (f"day={day}/visits.csv", 2, f"V{day}") for day in "123"
    )
    assert read_lines(spark, str(tmp_path), loader.outcomes.read()).isEmpty()


def test_whole_files_load_once_or_not_at_all(spark, warehouse):
    files = {"good": ["a,,,,1", "a,,,,1"], "bad": ["b,,,,1", "cut"]}
    visit_csv_loader(warehouse).load(delivered(spark, files), whole_files=True)
    loader = visit_csv_loader(warehouse)
    loader.load(delivered(spark, {**files, "later": ["c,,,,1"]}), whole_files=True)
    assert to_multiset(
        read_source(warehouse, "raw_visits").select("visit_id")
    ) == to_multiset("aac")
    outcomes = [("good", "loaded"), ("bad", "rejected"), ("later", "loaded")]
    assert to_multiset(
        loader.outcomes.read().select("file_name", "status")
    ) == to_multiset(outcomes)
    assert loader.quarantine.read().isEmpty()


def test_a_load_that_stopped_before_recording_is_completed_without_doubling(
    spark, warehouse, monkeypatch
):
    files = {"first": ["a,,,,1", "cut"]}
    loader = visit_csv_loader(warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loader.outcomes, "append", stop)
        loader.load(delivered(spark, files))
    loader.load(delivered(spark, {**files, "second": ["b,,,,1", "c,,,,much"]}))
    assert to_multiset(
        read_source(warehouse, "raw_visits").select("visit_id")
    ) == to_multiset("ab")
    set_aside = [
        ("first", 3, "cut", "malformed"),
        ("second", 3, "c,,,,much", "bad_amount"),
    ]
    assert to_multiset(loader.quarantine.read().drop("loaded_at")) == to_multiset(
        set_aside
    )
    counts = loader.outcomes.read().select("file_name", "records", "bad_records")
    assert to_multiset(counts) == to_multiset([("first", 2, 1), ("second", 2, 1)])


def test_files_load_again_after_the_raw_table_was_reloaded(spark, warehouse):
    loader = visit_csv_loader(warehouse)
    lines = delivered(spark, {"file": ["a,,,,1", "cut"]})
    loader.load(lines)
    reload_raw(warehouse, "raw_visits", make_df(spark, [("b",)], "visit_id string"))
    loader.load(lines)
    assert to_multiset(
        read_source(warehouse, "raw_visits").select("visit_id")
    ) == to_multiset("ab")
    assert loader.outcomes.read().count() == loader.quarantine.read().count() == 1


def test_lines_are_numbered_across_the_blocks_of_a_file(spark, tmp_path):
    files = {
        "long file.csv": [f"line {n}" * (n % 4) for n in range(600)],
        "a+b 5%é.csv": ["", "only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        found = to_multiset(read_lines(spark, str(tmp_path)))
    assert found == to_multiset(
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    )
