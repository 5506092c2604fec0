"""Read input tables from a directory.

An input is either a Parquet file or directory named ``<name>.parquet``, or a versioned table of that name.
A warehouse's raw layer is therefore also a valid input directory for any query.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from carestrata.schemas import INPUT_SCHEMAS, verify_schema
from carestrata.storage.folders import Folder
from carestrata.storage.tables import list_versions


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input stored as plain Parquet."""
    return f"{data_dir}/{name}.parquet"


def locate_input(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input's latest table version, falling back to its plain Parquet path."""
    table_dir = Folder(spark, data_dir) / name
    versions = list_versions(table_dir)
    return (table_dir / versions[-1]).uri if versions else input_path(data_dir, name)


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input exists in ``data_dir``."""
    return Folder(spark, locate_input(spark, data_dir, name)).exists()


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise if the table is missing."""
    return _scan(
        spark.read.schema(INPUT_SCHEMAS[name]), locate_input(spark, data_dir, name)
    )


def read_verified_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_input`, but validate the schema so a missing column raises instead of reading as null."""
    verify_schema(name, _scan(spark.read, locate_input(spark, data_dir, name)).schema)
    return read_input(spark, data_dir, name)


def read_next_batches(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the pending batch for each raw table, dropping the receiver-assigned ``arrival_id``."""
    return {
        "raw_patients": read_input(spark, data_dir, "new_patients").drop("arrival_id"),
        "raw_visits": read_input(spark, data_dir, "new_visits").drop("arrival_id"),
    }


def _scan(reader: DataFrameReader, path: str) -> DataFrame:
    # Subdirectories are batches in a versioned table, but partitions in plain Parquet.
    return reader.parquet(path, recursiveFileLookup=not path.endswith(".parquet"))
