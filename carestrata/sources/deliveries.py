"""Load delivered files into a raw table exactly once.

Files are identified by name, so a corrected file must be delivered under a new name. Each file's load result is
recorded in ``<table>_files`` and invalid lines are written to ``<table>_quarantine``, both in the raw layer.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when
from pyspark.sql.types import LongType, StructType

from carestrata.functions.nulls import present
from carestrata.operators.joins import lookup_join
from carestrata.schemas import TIMESTAMP_NTZ, RAW_TABLES, TEXT, columns
from carestrata.sources.lines import read_lines
from carestrata.sources.raw import (
    current_load_time,
    timestamp_literal,
    get_or_create_raw_table,
)
from carestrata.sources.records import (
    HEADER,
    LOADED,
    parse_patient_json,
    parse_visit_csv,
)
from carestrata.storage.scratch import materialize, scratch_scope
from carestrata.storage.tables import Table
from carestrata.storage.warehouse import Warehouse

REJECTED = "rejected"

_BATCH_PREFIX = "files-"
_LINEAGE_SCHEMA = columns(file_name=TEXT, line_no=LongType(), loaded_at=TIMESTAMP_NTZ)
_QUARANTINE_SCHEMA = StructType(
    [*_LINEAGE_SCHEMA, *columns(line_text=TEXT, reason=TEXT)]
)
_LOAD_RESULT_SCHEMA = columns(
    file_name=TEXT,
    loaded_at=TIMESTAMP_NTZ,
    records=LongType(),
    bad_records=LongType(),
    first_bad_line=LongType(),
    status=TEXT,
)


class FileLoader:
    """Loads files, given as rows of (file_name, line_no, line_text), into one raw table."""

    def __init__(
        self,
        warehouse: Warehouse,
        table_name: str,
        parse: Callable[[DataFrame], DataFrame],
    ):
        self._parse = parse
        # Lineage columns are stored in the data files but are not part of the raw table's schema.
        self._stored_schema = StructType([*RAW_TABLES[table_name], *_LINEAGE_SCHEMA])
        self._target = get_or_create_raw_table(warehouse, table_name)
        self.quarantine = warehouse.raw.table(f"{table_name}_quarantine")
        self.quarantine.create_if_missing(_QUARANTINE_SCHEMA)
        self.outcomes = warehouse.raw.table(f"{table_name}_files")
        self.outcomes.create_if_missing(_LOAD_RESULT_SCHEMA)

    @scratch_scope()
    def load_folder(self, source_dir: str, whole_files: bool = False) -> None:
        """Recursively :meth:`load` a directory's text files. Already processed files are not copied again."""
        self._forget_if_reloaded()
        self.load(
            read_lines(self.outcomes.spark, source_dir, self.outcomes.read()),
            whole_files,
        )

    @scratch_scope()
    def load(self, lines: DataFrame, whole_files: bool = False) -> None:
        """Load the files that have no recorded load result.

        Valid records are appended and invalid lines are quarantined. With ``whole_files``, any invalid line
        rejects the entire file and none of its lines are stored. Load results are written last, so
        rerunning completes an interrupted load.
        """
        self._forget_if_reloaded()
        batch_id = _BATCH_PREFIX + uuid4().hex
        pending_lines = lookup_join(
            lines, self.outcomes.read().select("file_name"), ["file_name"], "anti"
        )
        timestamped_lines = pending_lines.distinct().withColumn(
            "loaded_at", timestamp_literal(current_load_time(lines.sparkSession))
        )
        is_invalid = ~col("status").isin(LOADED, HEADER)
        records = materialize(
            self._parse(timestamped_lines).withColumn(
                "line_text", when(is_invalid, col("line_text"))
            )
        )

        load_results = records.groupBy("file_name", "loaded_at").agg(
            count_if(col("status") != HEADER).alias("records"),
            count_if(is_invalid).alias("bad_records"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
            when(bool_or(is_invalid) & whole_files, REJECTED)
            .otherwise(LOADED)
            .alias("status"),
        )
        valid_records = records.filter(col("status") == LOADED).select(
            *self._stored_schema.names
        )
        if whole_files:
            load_results = materialize(load_results)
            rejected_files = load_results.filter(col("status") == REJECTED).select(
                "file_name"
            )
            valid_records = lookup_join(
                valid_records, rejected_files, ["file_name"], "anti"
            )
        else:
            invalid_records = (
                records.filter(is_invalid)
                .withColumnRenamed("status", "reason")
                .select(*_QUARANTINE_SCHEMA.names)
            )
            self._append_missing_files(self.quarantine, invalid_records, batch_id)
        self._append_missing_files(self._target, valid_records, batch_id)
        self.outcomes.append(load_results, batch_id)

    def loaded_rows(self) -> DataFrame:
        """Return the raw rows loaded from files, with their file_name, line_no and loaded_at."""
        return self._target.read(self._stored_schema).filter(present("file_name"))

    def line_outcomes(self) -> DataFrame:
        """Return all loaded and quarantined records with their ``status``. Only loaded records have field values."""
        loaded = self.loaded_rows().withColumn("status", lit(LOADED))
        quarantined = self.quarantine.read().select(
            *_LINEAGE_SCHEMA.names, col("reason").alias("status")
        )
        return loaded.unionByName(quarantined, allowMissingColumns=True)

    def _forget_if_reloaded(self) -> None:
        """Reset the load state if a raw table reload discarded the files' rows, so they can be loaded again."""
        if (
            not _filter_file_batch_ids(self.outcomes.batch_ids())
            <= self._target.batch_ids()
        ):
            for table in (self.quarantine, self.outcomes):
                table.replace(table.read().limit(0))

    def _append_missing_files(self, table: Table, df: DataFrame, batch_id: str) -> None:
        """Append ``df``, skipping files that an interrupted load wrote without recording a load result."""
        unrecorded_batch_ids = (
            _filter_file_batch_ids(table.appended_ids()) - self.outcomes.batch_ids()
        )
        if unrecorded_batch_ids:
            stored_files = (
                table.read(_LINEAGE_SCHEMA, unrecorded_batch_ids)
                .select("file_name")
                .distinct()
            )
            df = lookup_join(df, stored_files, ["file_name"], "anti")
        table.append(df, batch_id)


def visit_csv_loader(warehouse: Warehouse) -> FileLoader:
    """Create a loader that ingests CSV files into ``raw_visits``."""
    return FileLoader(warehouse, "raw_visits", parse_visit_csv)


def patient_json_loader(warehouse: Warehouse) -> FileLoader:
    """Create a loader that ingests JSON Lines files into ``raw_patients``."""
    return FileLoader(warehouse, "raw_patients", parse_patient_json)


def _filter_file_batch_ids(batch_ids: set[str]) -> set[str]:
    return {batch_id for batch_id in batch_ids if batch_id.startswith(_BATCH_PREFIX)}
