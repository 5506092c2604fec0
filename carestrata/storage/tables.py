"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet table in place loses data if the write fails. Instead, every write goes to a hidden
draft directory and is committed by a single rename, as either the next table version or a new batch::

    fct_patient_summary/v00000007/_manifest.json          schema and IDs of already merged batches
                                 /rows/base/              the rows written with this version
                                 /rows/added/batch-<id>/  one directory per appended batch or patch

The catalog entry then points to the latest version's data; for a keyed table it is a merge-on-read view.
The directories are the source of truth, so a table can be reopened without a metastore. Use a single writer per
table, on a file system with atomic directory renames.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from carestrata.functions.quoting import sql_name, quote_sql_string
from carestrata.schemas import verify_schema
from carestrata.storage.folders import Folder, OwnedFolder, draft_in
from carestrata.storage.patches import (
    PATCH_NUMBER_COLUMN,
    MergeKeySpec,
    patch_schema,
    patched_sql,
    drop_tombstones,
    write_patch,
)
from carestrata.storage.scratch import scratch_scope

COMPACTION_THRESHOLD = 50

_MANIFEST_FILE = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{8}")
_ROWS = "rows"
_BASE = "rows/base"
_ADDED = "rows/added"
_BATCH_PREFIX = "batch-"
_PATCHED_VIEW_COMMENT = "stored rows with their patches applied"
# Number of versions written by a process that are retained for in-flight queries.
_RETAINED_VERSIONS = 5


def validate_batch_id(batch_id: str) -> str:
    """Check that ``batch_id`` is safe to use in a directory name and return it."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
        raise ValueError(
            f"a batch id may hold only letters, digits, '_', '.' and '-': {batch_id!r}"
        )
    return batch_id


def list_versions(folder: Folder) -> list[str]:
    """Return the version names in a table directory, oldest first, or an empty list if there is no table."""
    return [name for name in folder.names() if _VERSION_PATTERN.fullmatch(name)]


def register_parquet(
    spark: SparkSession,
    name: str,
    uri: str,
    schema: StructType,
    defaults: Mapping[str, str],
) -> None:
    """Register the Parquet files under ``uri`` as the external table ``name`` without modifying any files."""
    table_type = _require_replaceable(spark, name)
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    elif table_type:
        existing_schema = spark.table(name).schema
        columns_with_defaults = {
            field.name
            for field in existing_schema
            if "CURRENT_DEFAULT" in field.metadata
        }
        if (
            existing_schema.simpleString() == schema.simpleString()
            and columns_with_defaults == set(defaults)
        ):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_sql_string(uri)}")
            return
        spark.sql(f"DROP TABLE {name}")
    columns_ddl = ", ".join(
        f"{sql_name(field.name)} {field.dataType.simpleString()}"
        + (f" DEFAULT {defaults[field.name]}" if field.name in defaults else "")
        for field in schema
    )
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet OPTIONS (recursiveFileLookup true) LOCATION {quote_sql_string(uri)}"
    )


@dataclass(frozen=True)
class _Manifest:
    schema: StructType
    defaults: Mapping[str, str]
    keying: MergeKeySpec | None
    batch_ids: Collection[str] = ()

    @classmethod
    def of(cls, version: Folder) -> "_Manifest":
        content = json.loads(version.read_text(_MANIFEST_FILE))
        keying = content["keying"] and MergeKeySpec(**content["keying"])
        return cls(
            StructType.fromJson(content["schema"]),
            content["defaults"],
            keying,
            content["batch_ids"],
        )

    def write(self, version: Folder) -> None:
        content = {
            **asdict(self),
            "schema": self.schema.jsonValue(),
            "batch_ids": sorted(self.batch_ids),
        }
        version.write_text(_MANIFEST_FILE, json.dumps(content))


class Table:
    """A versioned table, registered in the catalog under the qualified ``name``.

    A table created with a merge key (``keying``) accepts patches; other tables accept appended batches.
    """

    def __init__(self, name: str, folder: Folder):
        self.name = name
        self.folder = folder
        self.spark = folder.spark
        self._written: list[OwnedFolder] = []

    def exists(self) -> bool:
        return bool(list_versions(self.folder))

    def version(self) -> str:
        """Return the name of the latest version."""
        return self._current().name

    def read(
        self, schema: StructType | None = None, batch_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or only the appended batches in ``batch_ids``.

        Pass ``schema`` to read batch columns that are not part of the table schema.
        """
        version = self._current()
        manifest = _Manifest.of(version)
        schema = schema or manifest.schema
        if batch_ids is not None:
            return self._scan(
                schema, *(_batch_folder(version, batch_id) for batch_id in batch_ids)
            )
        if not manifest.keying:
            return self._scan(schema, version / _ROWS)
        query = patched_sql(
            "{base}",
            "{patches}",
            schema.names,
            manifest.keying,
            len(_list_appended_batch_ids(version)),
        )
        base_df = self._scan(schema, version / _BASE)
        patches_df = self._scan(patch_schema(schema), version / _ADDED)
        return self.spark.sql(query, base=base_df, patches=patches_df)

    def read_without(self, batch_id: str) -> DataFrame:
        """Read an unkeyed table, excluding one appended batch."""
        version = self._current()
        other_batches = [
            _batch_folder(version, other_id)
            for other_id in sorted(_list_appended_batch_ids(version) - {batch_id})
        ]
        return self._scan(_Manifest.of(version).schema, version / _BASE, *other_batches)

    def read_written(self) -> DataFrame:
        """Read a keyed table, including rows that patches have replaced or deleted since the last compaction.

        This is a single scan with no join, for callers that can identify stale rows by their values.
        """
        version = self._current()
        return drop_tombstones(
            self._scan(patch_schema(_Manifest.of(version).schema), version / _ROWS)
        )

    def appended_ids(self) -> set[str]:
        """Return the IDs of batches appended to the latest version, which can still be read individually."""
        return _list_appended_batch_ids(self._current())

    def batch_ids(self) -> set[str]:
        """Return the IDs of all batches appended, patched or merged since the table was last replaced."""
        version = self._current()
        return _list_appended_batch_ids(version) | set(_Manifest.of(version).batch_ids)

    def superseded(self) -> list[str]:
        """Return the URIs of earlier versions, which a retention job may delete."""
        return [(self.folder / name).uri for name in list_versions(self.folder)[:-1]]

    def create_if_missing(
        self,
        schema: StructType,
        defaults: Mapping[str, str] | None = None,
        keying: MergeKeySpec | None = None,
    ) -> None:
        """Create an empty table if none exists. ``defaults`` maps columns to SQL default expressions for ``INSERT``."""
        if not self.exists():
            with self._draft() as draft:
                self._publish(
                    draft,
                    self._next_version(),
                    _Manifest(schema, defaults or {}, keying),
                )

    def replace(
        self,
        df: DataFrame,
        defaults: Mapping[str, str] | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        keying: MergeKeySpec | None = None,
    ) -> None:
        """Atomically overwrite the table with ``df``. If the write or ``audit`` raises, the table is unchanged.

        ``audit`` receives the written rows before they are visible to readers (write-audit-publish).
        """
        target = self._next_version()
        with self._draft() as draft:
            df.write.parquet((draft / _BASE).uri)
            if audit:
                audit(self._scan(df.schema, draft / _BASE))
            self._publish(draft, target, _Manifest(df.schema, defaults or {}, keying))

    def append(self, df: DataFrame, batch_id: str | None = None) -> bool:
        """Atomically append ``df``. Returns False without writing if ``batch_id`` is already committed."""
        batch_id = validate_batch_id(batch_id or uuid4().hex)
        self.create_if_missing(df.schema)
        version = self._current()
        target = _batch_folder(version, batch_id)
        manifest = _Manifest.of(version)
        if target.exists() or batch_id in manifest.batch_ids:
            return False
        verify_schema(
            self.name,
            df.schema,
            patch_schema(manifest.schema) if manifest.keying else manifest.schema,
        )
        with self._draft() as draft:
            if manifest.keying:
                write_patch(df, draft.uri)
            else:
                df.write.mode("append").parquet(draft.uri)
            draft.rename(target)
        if manifest.keying:
            self.register()
        else:
            self.spark.catalog.refreshTable(self.name)
        return True

    def patch(
        self,
        batch_id: str,
        build_patch: Callable[[DataFrame], DataFrame],
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> bool:
        """Apply ``build_patch(df)`` to a keyed table. Returns False without writing if ``batch_id`` is already committed.

        Only the patch is written. Once ``compact_after`` patches accumulate, they are compacted into the base.
        """
        version = self._current()
        manifest = _Manifest.of(version)
        patch_ids = _list_appended_batch_ids(version)
        if not manifest.keying:
            raise ValueError(f"{self.name} has no key to patch it by")
        if validate_batch_id(batch_id) in {*patch_ids, *manifest.batch_ids}:
            return False
        with scratch_scope():
            if not (version / _BASE).names():
                return self.merge(
                    batch_id,
                    lambda empty_df: build_patch(empty_df).select(
                        *manifest.schema.names
                    ),
                )
            patch_df = build_patch(self.read()).withColumn(
                PATCH_NUMBER_COLUMN, lit(len(patch_ids) + 1)
            )
            self.append(patch_df.select(*patch_schema(manifest.schema).names), batch_id)
        if len(patch_ids) + 1 >= compact_after:
            self.compact()
        return True

    def merge(self, batch_id: str, transform: Callable[[DataFrame], DataFrame]) -> bool:
        """Rewrite the table as ``transform(df)``. Returns False without writing if ``batch_id`` is already committed.

        The batch ID and the data are committed by the same rename, so a batch is applied exactly once.
        """
        target = self._next_version()
        committed_ids = self.batch_ids()
        if validate_batch_id(batch_id) in committed_ids:
            return False
        manifest = _Manifest.of(self._current())
        merged_df = transform(self.read())
        with self._draft() as draft:
            merged_df.write.parquet((draft / _BASE).uri)
            self._publish(
                draft,
                target,
                replace(
                    manifest,
                    schema=merged_df.schema,
                    batch_ids=committed_ids | {batch_id},
                ),
            )
        return True

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact small batch or patch files into fewer, larger files, preserving the committed batch IDs."""
        self.merge(f"compaction-{uuid4().hex}", transform)

    def discard_own_versions(self, keep: int = 1) -> None:
        """Delete all but the latest ``keep`` versions written by this instance."""
        while len(self._written) > max(keep, 1):
            self._written.pop(0).remove()

    def register(self) -> None:
        """Register the latest version in the catalog."""
        version = self._current()
        manifest = _Manifest.of(version)
        if not manifest.keying:
            register_parquet(
                self.spark,
                self.name,
                (version / _ROWS).uri,
                manifest.schema,
                manifest.defaults,
            )
            return
        base_table, patches_table = (
            f"{self.name.removesuffix('`')}__{suffix}`"
            for suffix in ("base", "patches")
        )
        register_parquet(
            self.spark, base_table, (version / _BASE).uri, manifest.schema, {}
        )
        register_parquet(
            self.spark,
            patches_table,
            (version / _ADDED).uri,
            patch_schema(manifest.schema),
            {},
        )
        if _require_replaceable(self.spark, self.name) == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.name}")
        query = patched_sql(
            base_table,
            patches_table,
            manifest.schema.names,
            manifest.keying,
            len(_list_appended_batch_ids(version)),
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT {quote_sql_string(_PATCHED_VIEW_COMMENT)} AS {query}"
        )

    def _scan(self, schema: StructType, *folders: Folder) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[folder.uri for folder in folders], recursiveFileLookup=True
        )

    def _draft(self) -> AbstractContextManager[OwnedFolder]:
        _require_replaceable(self.spark, self.name)
        return draft_in(self.folder)

    def _publish(self, draft: OwnedFolder, target: Folder, manifest: _Manifest) -> None:
        for subdir in (_BASE, _ADDED):
            (draft / subdir).create()
        manifest.write(draft)
        draft.rename(target)
        self._written.append(draft)
        self.register()
        self.discard_own_versions(_RETAINED_VERSIONS)

    def _current(self) -> Folder:
        versions = list_versions(self.folder)
        if not versions:
            raise FileNotFoundError(
                f"nothing is stored for {self.name} in {self.folder.uri}"
            )
        return self.folder / versions[-1]

    def _next_version(self) -> Folder:
        latest_version = max(
            (int(name[1:]) for name in list_versions(self.folder)), default=0
        )
        return self.folder / f"v{latest_version + 1:08d}"


def _batch_folder(version: Folder, batch_id: str) -> Folder:
    return version / f"{_ADDED}/{_BATCH_PREFIX}{batch_id}"


def _list_appended_batch_ids(version: Folder) -> set[str]:
    return {
        name.removeprefix(_BATCH_PREFIX)
        for name in (version / _ADDED).names(_BATCH_PREFIX)
    }


def _require_replaceable(spark: SparkSession, name: str) -> str | None:
    """Return the catalog type of ``name``: ``EXTERNAL``, ``VIEW`` for a keyed table, or ``None`` if it is missing.

    Raises for any other catalog object, since dropping a managed table would delete its files.
    """
    if not spark.catalog.tableExists(name):
        return None
    catalog_entry = spark.catalog.getTable(name)
    if catalog_entry.tableType != "EXTERNAL" and (
        catalog_entry.tableType,
        catalog_entry.description,
    ) != ("VIEW", _PATCHED_VIEW_COMMENT):
        raise ValueError(f"{name} is taken by a view or a managed table")
    return catalog_entry.tableType
