"""Detection of hot keys, which have too many rows for a single task.

Treating a key as hot affects only how the work is partitioned, never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id, xxhash64

from carestrata.functions.nulls import present
from carestrata.functions.quoting import sql_name

HOT_KEY_ROWS_CONF = "spark.carestrata.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 200_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Any key beyond this limit has less than 1/10,000 of the rows and gets no skew handling.
_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes for a set of key columns, and the largest key's estimated row count. Falsy if empty.

    ``with_nulls`` is the subset of hashes whose key contains a null.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    most_rows: float
    with_nulls: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        key_sql = ", ".join(map(sql_name, self.columns))
        return expr(
            f"xxhash64({key_sql}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )


NO_HOT_KEYS = HotKeys((), (), 0)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is too large for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], above: float = math.inf
) -> HotKeys:
    """Sample the key columns to find hot keys, including null keys.

    A key is hot if its estimated row count exceeds the configured threshold or ``above``.
    """
    threshold = min(get_hot_key_threshold(df.sparkSession), above)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    top_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key"), present(*keys).alias("is_whole"))
        .agg((count("*") / fraction).alias("rows"))
        .filter(col("rows") > threshold)
        .orderBy(desc("rows"))
        .take(_MAX_HOT_KEYS)
    )
    null_key_hashes = tuple(row.key for row in top_keys if not row.is_whole)
    return HotKeys(
        tuple(keys),
        tuple(row.key for row in top_keys),
        top_keys[0].rows if top_keys else 0,
        null_key_hashes,
    )


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that distributes rows, including exact duplicates from different partitions.

    Unlike a random salt, it does not depend on row order, so a retried task sends every row to the
    same partition.
    """
    return xxhash64(spark_partition_id(), *df.columns)
