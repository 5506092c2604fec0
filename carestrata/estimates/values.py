"""Quantiles and heavy hitters for visit columns."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

from carestrata.functions.nulls import present
from carestrata.functions.text import normalized_diagnosis_code
from carestrata.operators.quantiles import exact_quantiles
from carestrata.session import get_shuffle_partitions

_PERCENTILES = {"min_amount": 0, "p50": 50, "p90": 90, "p99": 99, "max_amount": 100}

_HEAVY_HITTER_THRESHOLD = 1 / 700
_MAX_ITEMS_TRACKED = 10_000


def estimate_amount_quantiles(visits: DataFrame) -> DataFrame:
    """Compute the count, min, max, p50, p90 and p99 of amounts, per diagnosis code and overall.

    Per-split quantile sketches would have to be merged in a single task for the overall row. Histogram
    bucket counts are used instead because they aggregate in parallel and give exact quantiles.
    """

    def build_group_key(breakdown: str, code: Column) -> Column:
        return struct(
            lit(breakdown).alias("breakdown"), code.cast("string").alias("code")
        )

    total_key = build_group_key("total", lit(None))
    amounts = visits.select(
        explode(
            array(build_group_key("code", normalized_diagnosis_code()), total_key)
        ).alias("group"),
        "total_amount",
    )
    quantiles = {name: Fraction(percent, 100) for name, percent in _PERCENTILES.items()}
    default_total_df = visits.sparkSession.range(0, 1, 1, 1).select(
        total_key.alias("group"), lit(0).alias("n_values")
    )
    return (
        exact_quantiles(amounts, ["group"], "total_amount", quantiles)
        .unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("group.breakdown", "group.code")
        .agg(
            F.max("n_values").alias("n_amounts"),
            *[F.max(name).alias(name) for name in quantiles],
        )
    )


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the most frequent values of each string column with their estimated row counts.

    The frequent-items sketch error is below 0.05% of the column's non-null rows, regardless of row order.
    Values with a frequency above 0.2% are therefore always returned, and those below 0.1% never are.
    """
    return reduce(
        DataFrame.unionByName,
        [_find_column_heavy_hitters(df, column) for column in columns],
    )


def _find_column_heavy_hitters(df: DataFrame, column: str) -> DataFrame:
    max_items = lit(_MAX_ITEMS_TRACKED)
    top_k = call_function("approx_top_k", col(column), max_items, max_items)
    # Merge sketches per group of input partitions so that no single task has to read them all.
    merge_group = pmod(
        spark_partition_id(), lit(get_shuffle_partitions(df.sparkSession))
    )
    return (
        df.filter(present(column))
        .withColumn("merger", merge_group)
        .groupBy("merger")
        .agg(top_k.alias("frequent"))
        .select(
            lit(column).alias("column_name"),
            inline("frequent").alias("heavy_value", "rows"),
        )
        .groupBy("column_name", "heavy_value")
        .agg(F.sum("rows").alias("estimated_rows"))
        .withColumn("n_rows", df.agg(count(column)).scalar())
        .filter(col("estimated_rows") >= col("n_rows") * _HEAVY_HITTER_THRESHOLD)
    )
