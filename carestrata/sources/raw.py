"""The raw layer: typed tables that store records exactly as received, with a load timestamp."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructField

from carestrata.schemas import (
    TIMESTAMP_NTZ,
    RAW_TABLES,
    SchemaMismatchError,
    verify_schema,
)
from carestrata.sources.inputs import locate_input, read_verified_input
from carestrata.storage.tables import Table
from carestrata.storage.warehouse import Warehouse

# Rows added by a plain SQL INSERT get a load timestamp just like rows loaded by this module.
_COLUMN_DEFAULTS = {"created_at": "localtimestamp()"}


def current_load_time(spark: SparkSession) -> datetime:
    """Return the current timestamp in the session time zone."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat()).cast(TIMESTAMP_NTZ)


def get_or_create_raw_table(warehouse: Warehouse, name: str) -> Table:
    """Return the raw table ``name``, creating an empty one if it does not exist."""
    table = warehouse.raw.table(name)
    if not table.exists() and warehouse.spark.catalog.tableExists(table.name):
        raise ValueError(
            f"{table.name} is maintained outside this warehouse and cannot be appended to"
        )
    table.create_if_missing(RAW_TABLES[name], _COLUMN_DEFAULTS)
    return table


def reload_raw(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Overwrite a raw table with ``df``, so repeated loads do not accumulate rows."""
    warehouse.raw.table(name).replace(
        conform_to_schema(df, name, current_load_time(warehouse.spark)),
        _COLUMN_DEFAULTS,
    )


def append_raw(
    warehouse: Warehouse, name: str, df: DataFrame, batch_id: str | None = None
) -> datetime | None:
    """Atomically append a batch to a raw table and return its load time.

    Rows are not deduplicated, but an already committed ``batch_id`` is skipped and ``None`` is returned.
    """
    loaded_at = current_load_time(warehouse.spark)
    return (
        loaded_at
        if get_or_create_raw_table(warehouse, name).append(
            conform_to_schema(df, name, loaded_at), batch_id
        )
        else None
    )


def append_batches(
    warehouse: Warehouse, batches: Mapping[str, DataFrame], batch_id: str
) -> None:
    """Append to several raw tables. A retry after an interruption appends only the missing batches."""
    for name, df in batches.items():
        append_raw(warehouse, name, df, batch_id)


def reload_sources(warehouse: Warehouse, data_dir: str) -> None:
    """Overwrite both raw tables with copies of the inputs in ``data_dir``."""
    for name in RAW_TABLES:
        reload_raw(
            warehouse, name, read_verified_input(warehouse.spark, data_dir, name)
        )


def register_external_source(warehouse: Warehouse, data_dir: str, name: str) -> None:
    """Register an input as an external raw table, for builds that do not need to modify or copy it."""
    path = locate_input(warehouse.spark, data_dir, name)
    verify_schema(
        name, warehouse.spark.read.parquet(path, recursiveFileLookup=True).schema
    )
    warehouse.raw.attach(name, path, RAW_TABLES[name])


def read_source(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a raw table by name. Raises if the table is missing or lacks a declared column."""
    table = warehouse.raw.table(name)
    if table.exists():
        # Another process may have loaded rows since this session last listed the table's files.
        table.register()
    df = warehouse.raw.read(name)
    verify_schema(name, df.schema)
    return df


def conform_to_schema(df: DataFrame, name: str, loaded_at: datetime) -> DataFrame:
    """Conform ``df`` to a raw table's schema, matching columns by name regardless of order or case.

    A missing ``created_at`` column defaults to ``loaded_at``; a supplied one is kept even if null. Other
    missing columns are null. Unknown columns and values that cannot be cast raise an error.
    """
    schema = RAW_TABLES[name]
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    unknown_columns = sorted(set(source_types) - set(schema.names))
    if unknown_columns:
        raise SchemaMismatchError(f"{name} has no column {', '.join(unknown_columns)}")

    def conform_column(field: StructField) -> Column:
        if field.name not in source_types:
            return (
                timestamp_literal(loaded_at)
                if field.name == "created_at"
                else lit(None).cast(field.dataType)
            )
        return (
            col(field.name)
            if source_types[field.name] == field.dataType
            else _strict_cast(field)
        )

    return df.select(*[conform_column(field).alias(field.name) for field in schema])


def _strict_cast(field: StructField) -> Column:
    """Cast a column to the field's type, failing on invalid values regardless of ANSI mode."""
    source_value = col(field.name)
    cast_value = source_value.try_cast(field.dataType)
    cast_error = raise_error(
        f"a value of {field.name} does not fit {field.dataType.simpleString()}"
    )
    return when(source_value.isNotNull() & cast_value.isNull(), cast_error).otherwise(
        cast_value
    )
