"""Read a directory of text files with line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from carestrata.operators.joins import lookup_join
from carestrata.storage.folders import Folder
from carestrata.storage.scratch import materialize


def read_lines(
    spark: SparkSession, source_dir: str, processed_files: DataFrame | None = None
) -> DataFrame:
    """Recursively read text files as (file_name, line_no, line_text) rows, with 1-based line numbers.

    ``file_name`` is the path relative to ``source_dir``. Files in the ``file_name`` column of ``processed_files``
    are skipped. Large files are split into blocks and read in parallel. Lines are numbered within each block,
    and the window that computes each block's offset runs only over the per-block line counts.
    """
    block_keys = ["file_name", "file_block_start"]
    prefix_pattern = (
        rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{0,{Folder(spark, source_dir).depth}}}/"
    )
    # Spark returns the path as a URI, so escape plus signs to keep url_decode from turning them into spaces.
    file_name = url_decode(
        replace(
            regexp_replace("_metadata.file_path", prefix_pattern, ""),
            lit("+"),
            lit("%2B"),
        )
    )
    lines = spark.read.text(source_dir, recursiveFileLookup=True).select(
        file_name.alias("file_name"),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    if processed_files is not None:
        lines = lookup_join(
            lines, processed_files.select("file_name"), ["file_name"], "anti"
        )
    lines = materialize(lines)
    cumulative_line_count = F.sum("block_lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("block_lines"), F.max("position").alias("last_position"))
        .select(
            *block_keys, (cumulative_line_count - col("last_position")).alias("shift")
        )
    )
    line_no = col("position") + col("shift")
    return lookup_join(lines, block_offsets, block_keys, "inner").select(
        "file_name", line_no.alias("line_no"), "line_text"
    )
