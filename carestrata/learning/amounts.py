"""Imputation of missing visit amounts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    inline,
    lit,
    log,
    struct,
    when,
)

from carestrata.functions.nulls import present, zero_if_null
from carestrata.operators.joins import lookup_join
from carestrata.operators.quantiles import exact_quantiles
from carestrata.sources.codes import join_diagnosis_codes
from carestrata.storage.scratch import materialize

_MEDIAN = {"median": Fraction(1, 2)}
# Weight of the chapter-level prior in a code's estimate, as a pseudo-count of charges.
_PRIOR_CHARGES = 0.25


def with_typical_amount(
    visits: DataFrame, charges: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add the code lookup columns and ``usual_amount``, the typical cost per diagnosis in positive ``charges``.

    Listed codes use their median charge, which is robust to misplaced decimal points, shrunk toward the
    chapter prior when there are few charges. Null and unlisted codes use the median of their pooled charges.
    """
    # Wrap the code in a struct so the null for unlisted codes works as a regular join key.
    group_key = struct("listed_code").alias("_group")
    keyed_charges = join_diagnosis_codes(
        charges.select("diagnosis_code", "total_amount"), codes
    ).select("*", group_key)
    medians = exact_quantiles(keyed_charges, ["_group"], "total_amount", _MEDIAN)

    # One row per listed code plus one for all unlisted codes, so the lookup table's size bounds these windows.
    listed = codes.select(col("diagnosis_code").alias("listed_code"), "chapter")
    unlisted = codes.sparkSession.range(0, 1, 1, 1).select(lit(None), lit(None))
    groups = (
        listed.union(unlisted)
        .select(group_key, "chapter")
        .join(medians, "_group", "left")
    )
    log_median = log("median")
    weight = zero_if_null("n_values")
    chapter_prior = avg(log_median).over(Window.partitionBy("chapter"))
    prior = coalesce(
        chapter_prior, avg(log_median).over(Window.partitionBy()), lit(0.0)
    )
    log_estimate = (weight * zero_if_null(log_median) + _PRIOR_CHARGES * prior) / (
        weight + _PRIOR_CHARGES
    )
    typical_amounts = materialize(
        groups.select("_group", F.round(exp(log_estimate), 2).alias("usual_amount"))
    )
    return lookup_join(
        join_diagnosis_codes(visits, codes).select("*", group_key),
        typical_amounts,
        ["_group"],
    ).drop("_group")


def impute_amounts(
    raw_visits: DataFrame, codes: DataFrame, is_training: Column
) -> DataFrame:
    """Return visits with a null amount (``missing``) and held-out charges (``test``), with an ``estimated_amount``.

    Trains only on positive amounts where ``is_training`` is true. Existing amounts are left unchanged.
    """
    amount = col("total_amount")
    in_training_set = is_training.eqNullSafe(True)
    kind = when(amount.isNull(), "missing").when(
        (amount > 0) & ~in_training_set, "test"
    )
    target_visits = (
        raw_visits.withColumn("kind", kind).filter(present("kind")).drop("created_at")
    )
    estimates = with_typical_amount(
        target_visits, raw_visits.filter((amount > 0) & in_training_set), codes
    )
    return estimates.select(
        *target_visits.columns, col("usual_amount").alias("estimated_amount")
    )


def evaluate(
    estimates: DataFrame, raw_visits: DataFrame, is_training: Column
) -> dict[str, float | None]:
    """Return the median absolute error on held-out charges for the model and a training-median baseline."""
    amount = col("total_amount").cast("double")
    training_median = _compute_medians(
        raw_visits.filter((amount > 0) & is_training), {"amount": amount}
    )["amount"]
    predictions = {
        "test_error": col("estimated_amount"),
        "baseline_error": lit(training_median).cast("double"),
    }
    errors = {
        name: F.round(F.abs(prediction - amount), 2)
        for name, prediction in predictions.items()
    }
    return _compute_medians(estimates.filter(col("kind") == "test"), errors)


def _compute_medians(
    df: DataFrame, exprs: dict[str, Column]
) -> dict[str, float | None]:
    structs = [
        struct(lit(name).alias("name"), expr.alias("value"))
        for name, expr in exprs.items()
    ]
    medians = exact_quantiles(
        df.select(inline(array(*structs))), ["name"], "value", _MEDIAN
    )
    return dict.fromkeys(exprs) | dict(medians.select("name", "median").collect())
