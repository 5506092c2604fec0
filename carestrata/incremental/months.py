"""Staged visits partitioned by month, so reads can prune partitions and late-arriving rows touch few of them.

The layout is ``visit_month=<first day>/batch_id=<id>/``. Visits with a null date go to a separate partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructField, StructType

from carestrata.functions.dates import trunc_to_month
from carestrata.operators.skew import deterministic_salt
from carestrata.schemas import RAW_VISITS, TEXT, columns
from carestrata.storage.folders import Folder, draft_in
from carestrata.storage.tables import validate_batch_id

_STORED_SCHEMA = StructType(
    [
        *(
            StructField(field.name, DateType()) if field.name == "visit_date" else field
            for field in RAW_VISITS
        ),
        *columns(visit_month=DateType(), batch_id=TEXT),
    ]
)


def refresh_month_partitions(
    folder: Folder, visits: DataFrame, batch_id: str
) -> list[str]:
    """Append a batch of staged visits to the corresponding month partitions.

    Existing files are never read or rewritten. Each partition is committed with a single rename and skipped if
    it already contains the batch, so reruns and retries are idempotent. Returns the changed partitions' names.
    """
    batch_dir = f"batch_id={validate_batch_id(batch_id)}"
    # Salted range partitioning gives a small month one file and spreads a large month across many tasks.
    partitioned_visits = (
        visits.withColumns(
            {
                "visit_month": trunc_to_month("visit_date"),
                "_tie": deterministic_salt(visits),
            }
        )
        .repartitionByRange("visit_month", "_tie")
        .drop("_tie")
    )
    with draft_in(folder) as temp_dir:
        partitioned_visits.write.mode("append").partitionBy("visit_month").parquet(
            temp_dir.uri
        )
        pending_months = [
            month
            for month in temp_dir.names("visit_month=")
            if not (folder / f"{month}/{batch_dir}").exists()
        ]
        for month in pending_months:
            (temp_dir / month).rename(folder / f"{month}/{batch_dir}")
    return pending_months


def read_month_partitions(folder: Folder) -> DataFrame:
    """Read the stored visits, including the ``visit_month`` and ``batch_id`` partition columns."""
    return folder.spark.read.schema(_STORED_SCHEMA).parquet(folder.uri)
