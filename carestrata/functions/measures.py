"""Measures shared by all reports to keep them consistent with the patient summary."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit, log1p, try_divide

from carestrata.functions.nulls import zero_if_null
from carestrata.schemas import TOTAL_AMOUNT_TYPE


def sum_counts(counts: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return zero_if_null(F.sum(counts))


def amount_sum(amount: Column | str = "total_amount") -> Column:
    """Sum amounts exactly as decimal(38,2), returning 0.00 if there are none."""
    column = col(amount) if isinstance(amount, str) else amount
    return zero_if_null(F.sum(column.cast(TOTAL_AMOUNT_TYPE)))


def visit_measures() -> list[Column]:
    """Return the ``total_visits`` and ``total_spent`` aggregates. Visits with a null id add only to ``total_spent``."""
    return [
        F.count("visit_id").alias("total_visits"),
        amount_sum().alias("total_spent"),
    ]


def rollup_measures() -> list[Column]:
    """Return aggregates that roll up pre-aggregated ``total_visits`` and ``total_spent`` columns."""
    return [
        sum_counts("total_visits").alias("total_visits"),
        amount_sum("total_spent").alias("total_spent"),
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding down without floating-point error."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding up without floating-point error."""
    return floor_div(dividend + divisor - 1, divisor)


def quantile_position(count: Column, quantile: Fraction) -> Column:
    """Return the 1-based rank of a quantile among ``count`` ascending values: ``ceil(quantile * count)``."""
    return ceil_div(count * quantile.numerator, quantile.denominator)


def log_scale(value: Column | str) -> Column:
    """Apply ``ln(1 + max(value, 0))`` to compress heavy-tailed counts and amounts. Nulls map to 0."""
    return log1p(greatest(value, lit(0)).cast("double"))
