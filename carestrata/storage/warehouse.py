"""The three warehouse layers: raw tables as loaded, staging views that clean them, and analytics tables."""

from __future__ import annotations

import logging
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carestrata.functions.quoting import sql_name, quote_sql_string
from carestrata.storage.folders import Folder
from carestrata.storage.scratch import create_scratch_folder
from carestrata.storage.tables import Table, register_parquet

_log = logging.getLogger(__name__)


class Layer:
    """A catalog schema, created if missing.

    Tables written by earlier sessions are re-registered. A corrupt table is skipped, so the others stay
    usable and it can still be replaced.
    """

    def __init__(self, root: Folder, schema: str):
        self.spark = root.spark
        self.schema = schema
        self.folder = root / schema
        self._tables: dict[str, Table] = {}
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {sql_name(schema)} LOCATION {quote_sql_string(self.folder.uri)}"
        )
        for table in self.stored_tables():
            try:
                table.register()
            except (Py4JJavaError, ValueError, KeyError) as error:
                _log.warning(
                    "%s cannot be opened until it is replaced: %.300s",
                    table.name,
                    error,
                )

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view in this layer."""
        return f"{sql_name(self.schema)}.{sql_name(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view from the catalog. Raises if it does not exist."""
        return self.spark.table(self.qualified(name))

    def table(self, name: str) -> Table:
        """Return the cached handle for writing to a table, which may not exist yet."""
        if name not in self._tables:
            self._tables[name] = Table(self.qualified(name), self.folder / name)
        return self._tables[name]

    def stored_tables(self) -> list[Table]:
        return [
            table for table in map(self.table, self.folder.names()) if table.exists()
        ]

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. It is not materialized, so it always reflects its underlying tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register externally managed Parquet files as a table without copying them."""
        register_parquet(
            self.spark, self.qualified(name), Folder(self.spark, path).uri, schema, {}
        )


class Warehouse:
    """The raw, staging and analytics layers under one root directory.

    Schema names are used as given, with surrounding whitespace stripped. A layer falls back to the
    ``default`` schema only if its name is ``None``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw: str | None = "raw",
        staging: str | None = "stg",
        analytics: str | None = "analytics",
        default: str = "default",
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.raw, self.staging, self.analytics = (
            Layer(
                self.root, default if custom_schema is None else custom_schema.strip()
            )
            for custom_schema in (raw, staging, analytics)
        )

    def stored_tables(self) -> list[Table]:
        return [
            table
            for layer in (self.raw, self.staging, self.analytics)
            for table in layer.stored_tables()
        ]

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with unique schema names. Its files are deleted when the application exits."""
        run_id = uuid4().hex[:12]
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse").uri,
            f"raw_{run_id}",
            f"stg_{run_id}",
            f"analytics_{run_id}",
        )
