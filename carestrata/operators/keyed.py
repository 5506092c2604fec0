"""Operators for tables with one row per key: deduplication, upsert change detection and snapshot diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from carestrata.operators.joins import lookup_join


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's maximum row by ``order_by``, breaking ties on the remaining columns. Nulls sort lowest.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    sort_columns = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    max_rows = df.groupBy(*keys).agg(F.max(struct(*sort_columns)).alias("_best"))
    return max_rows.select(*keys, "_best.*").select(*df.columns)


def filter_effective_changes(
    target: DataFrame, changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``changes`` that would modify ``target``. Both must have one row per non-null key.

    A change overwrites all ``value_columns``, even with nulls. The added ``action`` column marks each row as
    ``inserted`` or ``updated``. A small materialized batch is broadcast, so the target is scanned but not shuffled.
    """
    existing = lookup_join(
        target, changes.select(key), [key], "semi", skew_from=changes
    )
    before = col("_before")
    return (
        changes.join(
            existing.select(key, struct(*value_columns).alias("_before")), key, "left"
        )
        .filter(~before.eqNullSafe(struct(*value_columns)))
        .select(
            key,
            *value_columns,
            when(before.isNull(), "inserted").otherwise("updated").alias("action"),
        )
    )


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that were ``added``, ``changed`` or ``removed`` between two snapshots of a table.

    Key comparison is null-safe. Each non-key column is returned as both ``old_<column>`` and ``new_<column>``.
    """
    value_columns = [column for column in new.columns if column not in keys]

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(*keys, struct(*value_columns).alias(f"_{side}")).alias(side)

    before, after = col("_old"), col("_new")
    join_condition = [col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys]
    return (
        pack_values(old, "old")
        .join(pack_values(new, "new"), join_condition, "full")
        .filter(~before.eqNullSafe(after))
        .select(
            *[coalesce(f"new.{key}", f"old.{key}").alias(key) for key in keys],
            when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            *[
                col(f"_{side}")[column].alias(f"{side}_{column}")
                for column in value_columns
                for side in ("old", "new")
            ],
        )
    )
