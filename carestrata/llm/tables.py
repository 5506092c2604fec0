"""Readers for the corpus input tables and their reference SQL queries."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from carestrata.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table, including any extra columns."""
    return spark.read.parquet(input_path(data_dir, name))


def read_reference_sql(name: str) -> str:
    """Read ``sql/<name>.sql``, the DuckDB reference implementation of a query. It is not designed to scale."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
