"""Exact quantiles of groups too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from carestrata.functions.measures import quantile_position
from carestrata.functions.nulls import present
from carestrata.operators.joins import lookup_join
from carestrata.storage.scratch import materialize

# Each log-scale band has a relative width of about 2%, so fewer than 2,000 bands cover all of decimal(10,2).
_BANDS_PER_LOG_UNIT = 50


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """For each non-null key, return ``n_values`` and each named quantile: the value at rank ``ceil(q * n)``.

    Quantile 0 is the minimum, and null values are ignored. The first pass builds a coarse histogram to find
    the band containing each rank; the second counts occurrences of each value in those bands only. Only the
    aggregated counts are sorted.
    """
    numeric_value = col(column).cast("double")
    band = floor(
        signum(numeric_value) * log1p(F.abs(numeric_value)) * _BANDS_PER_LOG_UNIT
    )
    values = (
        df.select(*keys, column)
        .filter(present(*keys, column))
        .withColumn("_band", band)
    )

    ranks = {
        name: greatest(quantile_position(col("n_values"), q), lit(1))
        for name, q in quantiles.items()
    }
    rank_structs = [
        struct(lit(name).alias("_name"), rank.alias("_position"))
        for name, rank in ranks.items()
    ]
    key_window = Window.partitionBy(*keys)
    target_bands = materialize(
        values.groupBy(*keys, "_band")
        .count()
        .withColumn("n_values", F.sum("count").over(key_window))
        .withColumn(
            "_below", F.sum("count").over(key_window.orderBy("_band")) - col("count")
        )
        .select("*", inline(array(*rank_structs)))
        .withColumn("_position", col("_position") - col("_below"))
        .filter(col("_position").between(1, col("count")))
        .drop("count", "_below")
    )
    return (
        lookup_join(values, target_bands, [*keys, "_band"], "inner")
        .groupBy(*keys, "n_values", "_name", "_position", column)
        .count()
        .withColumn(
            "_reached",
            F.sum("count").over(Window.partitionBy(*keys, "_name").orderBy(column)),
        )
        .filter(col("_reached") >= col("_position"))
        .groupBy(*keys, "n_values")
        .agg(
            *[
                F.min(when(col("_name") == name, col(column))).alias(name)
                for name in quantiles
            ]
        )
    )
