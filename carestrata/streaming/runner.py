"""Helpers for reading landing directories as streams and writing streams to warehouse tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from carestrata.schemas import RAW_TABLES
from carestrata.session import session_settings
from carestrata.storage.warehouse import Warehouse

# Keep state that grows with the data on disk (RocksDB), and checkpoint only its changelog after each batch.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Every state partition is checkpointed after every batch, so use few partitions when the state is small.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir`` using the schema of the raw table ``table_name``."""
    reader = spark.readStream.schema(RAW_TABLES[table_name]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(landing_dir)


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], bool],
    trigger_interval: str | None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of ``stream_df`` to ``write_batch``, with a batch id that is stable across replays.

    ``write_batch`` returns False for an already committed batch. The stream polls for new files at
    ``trigger_interval``, e.g. ``"1 minute"``; without an interval it processes the available data and stops.
    The checkpoint is stored in the warehouse under ``stream_name``, alongside the tables it tracks.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # Spark commits aggregation state only when the batch is consumed, so evaluate skipped batches too.
        if (
            not write_batch(batch_df, f"{stream_name}-{epoch_id}")
            and output_mode != "append"
        ):
            batch_df.write.format("noop").mode("append").save()

    checkpoint_dir = warehouse.root / f"_streams/{stream_name}"
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir.uri)
        .foreachBatch(process_batch)
    )
    with session_settings(stream_df.sparkSession, settings or {}):
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()


def start_paired_stream(
    warehouse: Warehouse,
    stream_name: str,
    patients: DataFrame,
    visits: DataFrame,
    write_batch: Callable[[DataFrame, DataFrame, str], bool],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like :func:`start_stream`, but union two streams into one query so that each table has a single writer."""

    def tag_source(df: DataFrame, is_patient: bool) -> DataFrame:
        return df.withColumn("_is_patient", lit(is_patient))

    def split_and_write_batch(batch_df: DataFrame, batch_id: str) -> bool:
        is_patient = col("_is_patient")
        batch_df.persist()
        try:
            new_patients = batch_df.filter(is_patient)
            new_visits = batch_df.filter(~is_patient)
            return write_batch(
                new_patients.select(*patients.columns),
                new_visits.select(*visits.columns),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    combined_df = tag_source(patients, True).unionByName(
        tag_source(visits, False), allowMissingColumns=True
    )
    return start_stream(
        warehouse, stream_name, combined_df, split_and_write_batch, trigger_interval
    )
