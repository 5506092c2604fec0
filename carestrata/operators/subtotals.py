"""Aggregation at multiple grouping levels in a single table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lit,
    struct,
    when,
)

from carestrata.functions.measures import sum_counts
from carestrata.functions.nulls import present

# Maps each level name to its grouping columns.
GroupingLevels = Mapping[str, Sequence[str]]

_TOTAL_LABEL = "total"


def subtotals(
    df: DataFrame, level_col: str, levels: GroupingLevels, measures: Sequence[Column]
) -> DataFrame:
    """Aggregate ``measures`` at each grouping level and add a ``total`` row, even for empty input.

    ``level_col`` holds each row's level name, which distinguishes a null key from a rolled-up column.
    An all-null placeholder row guarantees that the total exists, so the measures must ignore nulls.
    """
    dimensions = _dimensions(levels)

    def build_group_key(name: str, level: Sequence[str]) -> Column:
        key_fields = [
            when(lit(column in level), col(column)).alias(column)
            for column in dimensions
        ]
        return struct(lit(name).alias(level_col), *key_fields)

    group_keys = array(
        *[
            build_group_key(name, level)
            for name, level in {**levels, _TOTAL_LABEL: ()}.items()
        ]
    )
    total_placeholder = df.sparkSession.range(0, 1, 1, 1).select(
        lit(_TOTAL_LABEL).alias(level_col)
    )
    return (
        df.select(inline(group_keys), *df.drop(*dimensions).columns)
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(level_col, *dimensions)
        .agg(*measures)
    )


def subtotals_with_distinct_count(
    df: DataFrame,
    level_col: str,
    levels: GroupingLevels,
    sums: Sequence[Column],
    distinct_col: str,
    count_col: str,
) -> DataFrame:
    """Compute :func:`subtotals` plus ``count_col``, the exact count of distinct non-null ``distinct_col`` values.

    ``df`` must have one row per ``distinct_col`` value and finest-grained group, and each expression in
    ``sums`` must sum the column it is named after. A regular distinct count would shuffle these rows once
    per level. Instead, one shuffle flags each value's first row in every group, and the flags are summed.
    """
    dimensions = _dimensions(levels)

    def is_first_in_group(level: Sequence[str]) -> Column:
        key = struct(distinct_col, *level)
        sort_cols = [*level, *(column for column in dimensions if column not in level)]
        return present(distinct_col) & ~key.eqNullSafe(
            lag(key).over(Window.partitionBy(distinct_col).orderBy(*sort_cols))
        )

    all_levels = {**levels, _TOTAL_LABEL: ()}
    flags = {
        f"_first_in_{name}": is_first_in_group(level)
        for name, level in all_levels.items()
    }
    preaggregated = (
        df.withColumns(flags)
        .groupBy(*dimensions)
        .agg(*sums, *[count_if(flag).alias(flag) for flag in flags])
    )
    count_for_level = coalesce(
        *[
            when(col(level_col) == name, col(flag))
            for name, flag in zip(all_levels, flags)
        ]
    )
    return subtotals(
        preaggregated,
        level_col,
        levels,
        [*sums, sum_counts(count_for_level).alias(count_col)],
    )


def _dimensions(levels: GroupingLevels) -> list[str]:
    return list(dict.fromkeys(column for level in levels.values() for column in level))
