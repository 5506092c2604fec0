"""Staging models: one cleaned row for every raw row. Nothing is filtered, trimmed or deduplicated."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from carestrata.functions.dates import parse_date_sql
from carestrata.functions.nulls import present
from carestrata.functions.quoting import sql_name
from carestrata.schemas import RAW_TABLES
from carestrata.sources.inputs import read_input
from carestrata.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StagingModel:
    """Column transformations for a raw table, defined in SQL so that DataFrames, streams and views can share them."""

    name: str
    source: str
    rewrites: Mapping[str, str]

    def apply(self, raw_df: DataFrame) -> DataFrame:
        """Apply the staging transformations. Columns not in ``rewrites`` pass through unchanged."""
        return raw_df.selectExpr(*self._select_list(raw_df.columns))

    def publish(self, warehouse: Warehouse) -> None:
        """Create or replace the model's view in the staging layer."""
        select_list = ", ".join(self._select_list(RAW_TABLES[self.source].names))
        warehouse.staging.publish_view(
            self.name,
            f"SELECT {select_list} FROM {warehouse.raw.qualified(self.source)}",
        )

    def _select_list(self, columns: Sequence[str]) -> list[str]:
        return [
            self.rewrites.get(column.lower(), sql_name(column)) for column in columns
        ]


STG_PATIENTS = StagingModel(
    "stg_patients",
    "raw_patients",
    {
        "first_name": "upper(first_name) AS first_name",
        "last_name": "upper(last_name) AS last_name",
        "dob": f"{parse_date_sql('dob')} AS birth_date",
    },
)
STG_VISITS = StagingModel(
    "stg_visits",
    "raw_visits",
    {"visit_date": f"{parse_date_sql('visit_date')} AS visit_date"},
)
STAGING_MODELS = (STG_PATIENTS, STG_VISITS)


def filter_valid_visit_dates(visits: DataFrame) -> DataFrame:
    """Return the staged visits whose date was parsed successfully."""
    # Predicate pushdown copies an expression into every filter on it. A generator blocks this, so the date is parsed once.
    return visits.withColumn("visit_date", explode(array("visit_date"))).filter(
        present("visit_date")
    )


def staged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read patients from ``data_dir``, with names upper-cased and ``dob`` parsed into ``birth_date``."""
    return STG_PATIENTS.apply(read_input(spark, data_dir, STG_PATIENTS.source))


def staged_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read visits from ``data_dir``, with ``visit_date`` parsed."""
    return STG_VISITS.apply(read_input(spark, data_dir, STG_VISITS.source))
