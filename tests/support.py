"""Helpers for building small test tables and comparing results regardless of row order."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.operators.skew import HOT_KEY_ROWS_CONF
from carestrata.plain_sql import plain_sql
from carestrata.schemas import INPUT_SCHEMAS
from carestrata.storage.folders import Folder

# Exercise large-scale code paths on small inputs: disable automatic broadcast joins and lower the hot key threshold.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_CONF: "5",
}


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the rows, padding missing trailing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table as Parquet and return the directory. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_inputs(data_dir: str) -> dict[str, list[tuple]]:
    return {
        name: to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))
        for name in INPUT_SCHEMAS
    }


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row, rounding floats to ten significant digits."""
    rows = to_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str, package: str, name: str) -> pa.Table:
    return run_sql(data_dir, plain_sql(package, name))


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def with_failing_row(df: DataFrame) -> DataFrame:
    """Append a row that raises when evaluated, to simulate a failure partway through a write."""
    first_field = df.schema.fields[0]
    error = (
        raise_error("stopped by the test")
        .cast(first_field.dataType)
        .alias(first_field.name)
    )
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(error), allowMissingColumns=True
    )


def stop(*_arguments: object, **_options: object) -> None:
    """Raise InterruptedError to simulate a job being interrupted before the patched step runs."""
    raise InterruptedError("stopped by the test")


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each of its stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in {sid for job in jobs for sid in job.stageIds}
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def get_parquet_mtimes(folder: Folder) -> dict[Path, int]:
    """Map each Parquet file under a local folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder.uri.removeprefix("file:")).rglob("*.parquet")
    }


def read_column_from_new_files(
    mtimes_before: Mapping[Path, int], folder: Folder, column: str
) -> list:
    """Assert that existing Parquet files are unchanged, then return a column's values from the new files."""
    mtimes_after = get_parquet_mtimes(folder)
    assert mtimes_before.items() <= mtimes_after.items()
    return [
        value
        for path in mtimes_after.keys() - mtimes_before.keys()
        for value in pq.read_table(path)[column].to_pylist()
    ]
