"""Running aggregates over ordered groups of any size, and the as-of join built on them.

A window function sorts an entire group in one task. Here, hot groups are range-partitioned by sort order
instead, and each range is windowed independently, seeded with the aggregate of the preceding ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, struct

from carestrata.functions.nulls import present
from carestrata.operators.skew import HotKeys, find_hot_keys, deterministic_salt
from carestrata.session import get_shuffle_partitions
from carestrata.storage.scratch import materialize

# An aggregate function that can also merge its own partial results: F.sum, F.min or F.max.
AggregateFunction = Callable[[Column], Column]


def with_preceding_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: AggregateFunction,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``output_column``: ``agg_func`` of ``value`` over the key's preceding rows, sorted by ``order_by``.

    The result is null for a group's first row. A sum gives running totals and positions; the maximum of a
    struct that starts with the sort columns gives the previous row. Without keys, the whole table is one
    group. Hot keys are sampled from ``df`` unless passed as ``hot``.
    """
    if not keys:
        return _aggregate_by_range(df, output_column, agg_func, value, keys, order_by)
    hot = find_hot_keys(df, keys) if hot is None else hot
    window_agg = agg_func(value).over(_preceding_rows_window(keys, order_by))
    if not hot:
        return df.withColumn(output_column, window_agg)
    non_skewed = df.filter(~hot.matches()).withColumn(output_column, window_agg)
    return non_skewed.unionByName(
        _aggregate_by_range(
            df.filter(hot.matches()), output_column, agg_func, value, keys, order_by
        )
    )


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each row of ``df`` to the latest ``history`` row with the same key and ``since <= at``.

    Ties go to the greatest values of the remaining history columns, in column order. Every row is returned
    once, with nulls if there is no match; null keys and times never match. Both sides are unioned and sorted
    without generating pairs, so the work stays linear even when a key is hot on both sides.
    """
    history_columns = [
        since,
        *(column for column in history.columns if column not in (*keys, since)),
    ]
    versions = history.filter(present(*keys, since)).select(
        *keys,
        col(since).alias(at),
        struct(*history_columns).alias("_known"),
        lit(False).alias("_asks")
    )
    timeline = df.withColumn("_asks", lit(True)).unionByName(
        versions, allowMissingColumns=True
    )
    matched = with_preceding_aggregate(
        timeline, "_match", F.max, col("_known"), keys, [at, "_asks"], hot
    )
    return matched.filter("_asks").select(*df.columns, "_match.*")


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_by_range(
    df: DataFrame,
    output_column: str,
    agg_func: AggregateFunction,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    n_ranges = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so materialize to ensure both branches below see the same ranges.
    partitioned = materialize(
        df.withColumn("_tie", deterministic_salt(df))
        .repartitionByRange(n_ranges, *keys, *order_by, "_tie")
        .select(
            *df.columns, value.alias("_value"), spark_partition_id().alias("_range")
        )
    )
    partition_keys = [*keys, "_range"]
    agg_expr = agg_func(col("_value"))
    seed_rows = (
        partitioned.groupBy(*partition_keys)
        .agg(agg_expr.alias("_value"))
        .withColumns(
            {
                "_value": agg_expr.over(_preceding_rows_window(keys, ["_range"])),
                "_opens": lit(True),
            }
        )
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        # Hash partitioning would assign several ranges to some tasks and leave others idle.
        .repartitionById(n_ranges, "_range")
        .withColumn(
            output_column,
            agg_expr.over(
                _preceding_rows_window(partition_keys, [desc("_opens"), *order_by])
            ),
        )
        .filter(col("_opens").isNull())
        .select(*df.columns, output_column)
    )
