"""Equi-joins that are robust to key skew.

Spark's skew join optimization applies only when both sides come directly from a shuffle, which is not the
case once one side has been aggregated on the join key. Hot keys are therefore salted here: their rows are
distributed across many tasks, and the matching rows on the other side are replicated to each of them.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from carestrata.functions.nulls import present
from carestrata.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_hot_key_threshold,
    deterministic_salt,
)
from carestrata.session import get_shuffle_partitions
from carestrata.storage.scratch import materialize

# Salts are hash-partitioned, so balancing the load requires many more salts than tasks.
_SALTS_PER_TASK = 4
_MIN_SALTS = 128


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "left",
    skew_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup`` that has only a few rows per key.

    The lookup is broadcast if it is within the session's broadcast threshold; otherwise a shuffle join is
    used with the hot keys salted. If ``df`` is expensive to compute, pass its source table as ``skew_from``
    to sample hot keys from that instead. If the hot keys are already known, pass them as ``hot`` to skip
    sampling. Null keys never match.
    """
    return reduce(
        DataFrame.unionByName,
        lookup_join_branches(df, lookup, keys, how, skew_from, hot),
    )


def lookup_join_branches(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "left",
    skew_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> list[DataFrame]:
    """Return the result of :func:`lookup_join` as one or two DataFrames with disjoint keys.

    If null keys are hot, their rows bypass the join and form the second branch. Aggregating each branch
    separately lets the first reuse the join's partitioning.
    """
    if can_broadcast(lookup):
        return [df.join(broadcast(lookup), list(keys), how)]
    if hot is None:
        hot = find_hot_keys(df if skew_from is None else skew_from, keys)
    matchable = df.filter(present(*keys)) if hot.with_nulls else df
    is_skewed = len(hot.hashes) > len(hot.with_nulls)
    joined = (
        _salted_join(matchable, lookup, hot, how)
        if is_skewed
        else matchable.join(lookup, list(keys), how)
    )
    if not hot.with_nulls or how in ("inner", "semi"):
        return [joined]
    # The optimizer rewrites a join with an empty relation as a projection.
    return [joined, df.filter(~present(*keys)).join(lookup.limit(0), list(keys), how)]


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join two tables that may both have many rows per key.

    Even a few thousand rows on each side produce too many pairs for one task, which sampling would miss.
    Keys are therefore counted exactly, and any key that produces too many rows is salted on its larger side.
    """
    right = right.filter(present(*keys))
    heavy_keys = _find_heavy_keys(left, right, keys)
    if heavy_keys.isEmpty():
        return left.join(right, list(keys), how)

    def add_salt(df: DataFrame, side: str) -> DataFrame:
        n_salts = coalesce("_salts", lit(1))
        is_replicated = col("_smaller_side").eqNullSafe(side)
        row_salt = array(pmod(deterministic_salt(df), n_salts))
        salt = explode(
            when(is_replicated, sequence(lit(0), n_salts - 1)).otherwise(row_salt)
        )
        annotated = lookup_join(
            df.withColumn("_key", struct(*keys)), heavy_keys, ["_key"]
        )
        return annotated.select(
            *df.columns, is_replicated.alias(f"_{side}_copied"), salt.alias("_salt")
        )

    # A left row is replicated only if its key has matches, so unmatched replicas must not appear in the output.
    is_unmatched_replica = col("_left_copied") & col("_right_copied").isNull()
    joined = add_salt(left, "left").join(
        add_salt(right, "right"), [*keys, "_salt"], how
    )
    return joined.filter(~is_unmatched_replica).drop(
        "_salt", "_left_copied", "_right_copied"
    )


def can_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size of ``rows`` is nothing, or within ``spark.sql.autoBroadcastJoinThreshold``."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return int(str(plan.stats().sizeInBytes())) <= max(
        plan.conf().autoBroadcastJoinThreshold(), 0
    )


def _salted_join(df: DataFrame, lookup: DataFrame, hot: HotKeys, how: str) -> DataFrame:
    n_salts = when(
        hot.matches(), _salt_count(lit(hot.most_rows), df.sparkSession)
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(deterministic_salt(df), n_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*hot.columns, "_salt"], how).drop("_salt")


def _find_heavy_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find keys with too many input or output rows. Each is wrapped in a struct so null keys can be looked up."""
    n_left = count_if("_is_left")
    n_right = count_if(~col("_is_left"))
    n_rows = greatest(n_left, lit(1)).cast("double") * greatest(n_right, lit(1))
    n_salts = _salt_count(col("_rows"), left.sparkSession)
    return materialize(
        left.select(*keys, lit(True).alias("_is_left"))
        .union(right.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(
            n_rows.alias("_rows"),
            when(n_left < n_right, "left").otherwise("right").alias("_smaller_side"),
        )
        .filter(col("_rows") > get_hot_key_threshold(left.sparkSession))
        .select(struct(*keys).alias("_key"), n_salts.alias("_salts"), "_smaller_side")
    )


def _salt_count(n_rows: Column, spark: SparkSession) -> Column:
    n_tasks = least(
        ceil(n_rows / get_hot_key_threshold(spark)), lit(get_shuffle_partitions(spark))
    )
    return greatest(n_tasks * _SALTS_PER_TASK, lit(_MIN_SALTS))
