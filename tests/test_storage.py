from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col

from carestrata.schemas import SchemaMismatchError
from carestrata.storage.folders import Folder
from carestrata.storage.patches import MergeKeySpec, as_inserts, as_deletes, as_upserts
from carestrata.storage.scratch import (
    CHECKPOINT_DIR_CONF,
    materialize,
    materialize_with_cleanup,
    create_scratch_folder,
)
from carestrata.storage.tables import Table
from carestrata.storage.warehouse import Layer, Warehouse
from tests.support import (
    to_multiset,
    with_failing_row,
    make_df,
    count_rows_read,
    collect_stage_metrics,
    stop,
    to_tuples,
)


def ids(df):
    return sorted(value for (value,) in to_tuples(df))


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    table = warehouse.analytics.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(with_failing_row(spark.range(100)))
    with pytest.raises(InterruptedError):
        table.replace(spark.range(100), audit=stop)
    assert ids(warehouse.analytics.read("numbers")) == ids(table.read()) == [0, 1, 2]


def test_existing_reader_keeps_its_snapshot_after_replace(spark, warehouse):
    table = warehouse.analytics.table("numbers")
    table.replace(spark.range(3))
    snapshot_df = warehouse.analytics.read("numbers")
    table.replace(spark.range(1).selectExpr("'new' AS word"))
    assert ids(snapshot_df) == [0, 1, 2]
    assert to_tuples(warehouse.analytics.read("numbers")) == [("new",)]


def test_batch_writes_are_atomic_and_idempotent(spark, warehouse):
    table = warehouse.raw.table("numbers")
    assert table.append(spark.range(2), "first")
    with pytest.raises(PySparkException):
        table.append(with_failing_row(spark.range(100)), "second")
    assert table.append(spark.range(5, 6), "second")
    assert table.merge("doubling", lambda df: df.selectExpr("2 * id AS id"))
    assert not table.merge("doubling", stop)
    assert not table.append(spark.range(2), "first")
    assert ids(warehouse.raw.read("numbers")) == [0, 2, 10]


def test_patches_insert_upsert_and_delete_by_key_before_and_after_compaction(
    spark, warehouse
):
    def make_keyed_df(*rows):
        return make_df(spark, rows, "key string, n int")

    table = warehouse.analytics.table("keyed")
    table.create_if_missing(make_keyed_df().schema, keying=MergeKeySpec(["key"]))
    steps = [
        (
            as_inserts(make_keyed_df(("a", 1), ("a", 2), (None, 3), ("b", 4))),
            [1, 2, 3, 4],
        ),
        (as_upserts(make_keyed_df(("a", 5), (None, 6), (None, 7))), [4, 5, 6, 7]),
        (
            as_inserts(make_keyed_df(("a", 8))).union(
                as_deletes(make_keyed_df(("b",)))
            ),
            [5, 6, 7, 8],
        ),
        (
            as_deletes(make_keyed_df(("a",))).union(
                as_inserts(make_keyed_df(("a", 9), ("b", 10)))
            ),
            [6, 7, 9, 10],
        ),
        (as_upserts(make_keyed_df((None, 11))), [9, 10, 11]),
    ]
    for index, (patch_df, expected) in enumerate(steps):
        assert table.patch(
            f"p{index}", lambda _, patch_df=patch_df: patch_df, compact_after=3
        )
        assert (
            ids(table.read().select("n"))
            == ids(warehouse.analytics.read("keyed").select("n"))
            == expected
        )
    assert table.appended_ids() == {"p4"} and not table.patch("p1", stop)
    table.replace(spark.range(1))
    assert ids(warehouse.analytics.read("keyed")) == [0]


def test_deletes_are_stored_separately_without_sorting_and_skipped_by_read_written(
    spark, warehouse
):
    table = warehouse.analytics.table("keyed")
    numbers_df = spark.range(0, 100, 1, 1)
    table.replace(numbers_df, keying=MergeKeySpec(["id"]))
    patch_df = as_deletes(numbers_df, stays=col("id") == 7)
    stages = collect_stage_metrics(
        spark, lambda: table.patch("all-but-one", lambda _: patch_df)
    )
    assert [stage.peakExecutionMemory() for stage in stages] == [0]
    assert ids(table.read()) == ids(warehouse.analytics.read("keyed")) == [7]
    assert ids(table.read_written()) == sorted([*range(100), 7])
    assert count_rows_read(spark, table.read_written().collect) == 101


def test_corrupt_table_does_not_block_other_tables_and_can_be_replaced(
    spark, warehouse
):
    for name in ("damaged", "sound"):
        warehouse.raw.table(name).replace(spark.range(2))
    next(
        Path(warehouse.raw.table("damaged").folder.uri.removeprefix("file:")).rglob(
            "_manifest.json"
        )
    ).unlink()
    reopened_layer = Layer(warehouse.root, warehouse.raw.schema)
    reopened_layer.table("damaged").replace(spark.range(1))
    assert [ids(reopened_layer.read(name)) for name in ("damaged", "sound")] == [
        [0],
        [0, 1],
    ]


def test_append_rejects_mismatched_column_types(spark, warehouse):
    table = warehouse.raw.table("numbers")
    table.append(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1).selectExpr("'one' AS id"))


def test_merge_fails_instead_of_overwriting_concurrent_write(spark, warehouse):
    table = warehouse.raw.table("numbers")
    table.replace(spark.range(1))

    def simulate_concurrent_write(df):
        Table(table.name, table.folder).replace(spark.range(2))
        return df

    with pytest.raises(FileExistsError):
        table.merge("slow", simulate_concurrent_write)
    assert ids(table.read()) == [0, 1]


@pytest.mark.parametrize("batch_id", ["../up", "a/b", "a b", "a=b"])
def test_append_rejects_path_unsafe_batch_ids(spark, warehouse, batch_id):
    with pytest.raises(ValueError):
        warehouse.raw.table("numbers").append(spark.range(1), batch_id)


def test_cleanup_only_deletes_versions_from_current_run(spark, warehouse):
    previous_run_table = warehouse.raw.table("numbers")
    previous_run_table.replace(spark.range(0, 1, 1, 1))
    table = Table(previous_run_table.name, previous_run_table.folder)
    for _ in range(7):
        table.replace(spark.range(0, 1, 1, 1))
    assert [int(uri[-8:]) for uri in table.superseded()] == [1, 4, 5, 6, 7]


def test_tables_missing_from_catalog_are_reregistered(spark, warehouse):
    warehouse.raw.table("numbers").append(spark.range(2), "first")
    spark.sql(f"DROP TABLE {warehouse.raw.qualified('numbers')}")
    reopened_layer = Layer(warehouse.root, warehouse.raw.schema)
    assert ids(reopened_layer.read("numbers")) == [0, 1]
    assert reopened_layer.table("numbers").batch_ids() == {"first"}


def test_replace_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.raw.qualified("numbers"))
    with pytest.raises(ValueError):
        warehouse.raw.table("numbers").replace(spark.range(5))
    assert ids(warehouse.raw.read("numbers")) == [0, 1]
    assert not warehouse.raw.table("numbers").exists()


def test_custom_schema_names_are_trimmed_and_not_prefixed(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's a root"), None, "cleaned", "  marts ", default="dev"
    )
    assert [
        warehouse.raw.schema,
        warehouse.staging.schema,
        warehouse.analytics.schema,
    ] == ["dev", "cleaned", "marts"]
    warehouse.analytics.table("numbers").replace(spark.range(1))
    assert ids(spark.table("marts.numbers")) == [0]


def test_empty_schema_name_raises_instead_of_using_default(spark, tmp_path):
    with pytest.raises(PySparkException):
        Warehouse(spark, str(tmp_path), raw="")


def test_reading_unknown_table_raises(warehouse):
    with pytest.raises(AnalysisException):
        warehouse.analytics.read("nothing")
    with pytest.raises(FileNotFoundError):
        warehouse.analytics.table("nothing").read()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = Folder(
        spark, spark.conf.get(CHECKPOINT_DIR_CONF)
    ).uri.removeprefix("file:")
    assert all(
        Path(uri.removeprefix("file://")).is_relative_to(checkpoint_dir)
        for uri in materialized_df.inputFiles()
    )
    assert to_multiset(materialized_df) == to_multiset(spark.range(3))


def test_materialize_with_cleanup_deletes_intermediate_tables(spark):
    def list_checkpoints():
        return set(Folder(spark, spark.conf.get(CHECKPOINT_DIR_CONF)).names())

    input_df = materialize(spark.range(3))
    checkpoints_before = list_checkpoints()
    result_df = materialize_with_cleanup(
        lambda: materialize_with_cleanup(lambda: materialize(input_df)).union(
            materialize(input_df)
        )
    )
    assert (
        len(list_checkpoints() - checkpoints_before) == 1
        and ids(result_df) == [0, 0, 1, 1, 2, 2]
        and ids(input_df) == [0, 1, 2]
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
