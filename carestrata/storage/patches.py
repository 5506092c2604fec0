"""Merge-on-read patches for updating a few keys of a large table without rewriting it.

A patch is a numbered, appended batch of inserts, upserts and deletes (tombstones).
Readers drop every row whose key was upserted or deleted by a later patch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import IntegerType, StructType

from carestrata.functions.quoting import sql_name
from carestrata.schemas import TEXT, columns
from carestrata.session import session_settings

PATCH_NUMBER_COLUMN = "_patch"
_EFFECT_COLUMN = "_effect"


@dataclass(frozen=True)
class MergeKeySpec:
    """The merge key columns that patches use to match rows, with null-safe equality.

    ``untouched`` maps columns to SQL expressions that override their values in rows outside the latest patch.
    """

    key: Sequence[str]
    untouched: Mapping[str, str] = field(default_factory=dict)


def as_inserts(df: DataFrame) -> DataFrame:
    """Mark patch rows as inserts, which leave existing rows with the same key in place."""
    return df.withColumn(_EFFECT_COLUMN, lit("add"))


def as_upserts(df: DataFrame, is_new: Column | None = None) -> DataFrame:
    """Mark patch rows as upserts, which replace all existing rows with the same key.

    Rows matching ``is_new`` become inserts, so readers can skip looking up earlier rows for those keys.
    """
    return df.withColumn(
        _EFFECT_COLUMN,
        lit("replace") if is_new is None else when(is_new, "add").otherwise("replace"),
    )


def as_deletes(df: DataFrame, stays: Column | None = None) -> DataFrame:
    """Mark patch rows as tombstones, which delete all existing rows with the same key.

    Rows matching ``stays`` become upserts instead.
    """
    return df.withColumn(
        _EFFECT_COLUMN,
        lit("remove") if stays is None else when(stays, "replace").otherwise("remove"),
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop tombstones and patch metadata columns from base and patch rows read with :func:`patch_schema`."""
    return df.filter(~col(_EFFECT_COLUMN).eqNullSafe("remove")).drop(
        PATCH_NUMBER_COLUMN, _EFFECT_COLUMN
    )


def write_patch(df: DataFrame, uri: str) -> None:
    """Write a patch with tombstones in a separate partition, so scans for other rows can skip those files."""
    flagged_df = df.withColumn("_removes", col(_EFFECT_COLUMN) == "remove")
    # Each task sorts its rows by partition unless the concurrent writer limit exceeds the partition count.
    with session_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        flagged_df.write.mode("append").partitionBy("_removes").parquet(uri)


def patch_schema(schema: StructType) -> StructType:
    """Return the table schema extended with the patch metadata columns."""
    return StructType(
        [
            *schema,
            *columns(**{PATCH_NUMBER_COLUMN: IntegerType(), _EFFECT_COLUMN: TEXT}),
        ]
    )


def patched_sql(
    base: str,
    patches: str,
    column_names: Sequence[str],
    key_spec: MergeKeySpec,
    latest_patch: int,
) -> str:
    """Build a query that applies ``patches``, numbered 1 to ``latest_patch``, to the ``base`` relation."""
    if not latest_patch:
        return f"SELECT * FROM {base}"
    select_exprs = (
        (
            f"IF({PATCH_NUMBER_COLUMN} = {latest_patch}, {sql_name(name)}, {key_spec.untouched[name]}) AS {sql_name(name)}"
            if name in key_spec.untouched
            else sql_name(name)
        )
        for name in column_names
    )
    key_columns = [sql_name(name) for name in key_spec.key]
    return f"""
        SELECT {", ".join(select_exprs)}
        FROM (
            SELECT *, 0 AS {PATCH_NUMBER_COLUMN} FROM {base}
            UNION ALL SELECT * EXCEPT ({_EFFECT_COLUMN}) FROM {patches} WHERE {_EFFECT_COLUMN} <> 'remove'
        ) stored
        ANTI JOIN (
            SELECT {", ".join(key_columns)}, max({PATCH_NUMBER_COLUMN}) AS _last FROM {patches} WHERE {_EFFECT_COLUMN} <> 'add' GROUP BY ALL
        ) changed
        ON {" AND ".join(f"stored.{name} <=> changed.{name}" for name in key_columns)} AND {PATCH_NUMBER_COLUMN} < _last
    """
