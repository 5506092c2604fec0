"""Generic column-level data quality checks and their summary report."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from carestrata.functions.dates import parse_date
from carestrata.functions.measures import sum_counts


class ChecksFailed(RuntimeError):
    """Raised when at least one check finds violations. ``failed`` holds the report rows of those checks."""

    def __init__(self, failed: Sequence[Row]):
        self.failed = list(failed)
        messages = (
            f"{row.model}.{row.column_name} fails {row.check_name} {row.failures} time(s)"
            for row in failed
        )
        super().__init__("; ".join(messages))


@dataclass(frozen=True)
class RowCheck:
    """A check that evaluates each row independently. All row checks on a table share one scan."""

    column: str
    name: str
    broken: Column


@dataclass(frozen=True)
class TableCheck:
    """A check that compares rows. ``count`` aggregates the table to one row with a ``failures`` column."""

    column: str
    name: str
    count: Callable[[DataFrame], DataFrame]


Check = RowCheck | TableCheck


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value that occurs more than once, with its count as ``n_records``."""
    return _value_counts(df, column).filter(col("n_records") > 1)


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(not_null(column).broken)


def unique(column: str) -> Check:
    """Build a check that counts one failure per non-null value that occurs more than once."""
    return TableCheck(
        column,
        "unique",
        lambda df: find_duplicate_values(df, column).agg(
            F.count("*").alias("failures")
        ),
    )


def not_null(column: str) -> Check:
    """Build a check that counts one failure per null."""
    return RowCheck(column, "not_null", col(column).isNull())


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Build a check that counts one failure per row whose non-null value is not in ``values``."""
    return RowCheck(column, "accepted_values", ~col(column).isin(*values))


def parses_as_date(column: str) -> Check:
    """Build a check that counts one failure per row whose non-null value cannot be parsed as a date."""
    return RowCheck(
        column, "parses", col(column).isNotNull() & parse_date(column).isNull()
    )


def relationships(column: str, parent: DataFrame) -> Check:
    """Build a foreign key check that counts one failure per row whose non-null value is not in ``parent[column]``."""

    def count_failures(df: DataFrame) -> DataFrame:
        unmatched = _value_counts(df, column).join(
            parent.select(column).distinct(), column, "anti"
        )
        return unmatched.agg(sum_counts("n_records").alias("failures"))

    return TableCheck(column, "relationships", count_failures)


def check_report(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: model, column_name, check_name, failures and status (``pass`` or ``fail``)."""

    def build_result(check: Check, failures: Column) -> Column:
        return struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            failures.alias("failures"),
        )

    result_dfs = [
        check.count(df).select(array(build_result(check, col("failures"))))
        for check in checks
        if isinstance(check, TableCheck)
    ]
    row_check_results = [
        build_result(check, count_if(check.broken))
        for check in checks
        if isinstance(check, RowCheck)
    ]
    if row_check_results:
        result_dfs.append(df.agg(array(*row_check_results)))
    return (
        reduce(DataFrame.union, result_dfs)
        .toDF("lines")
        .select(lit(model).alias("model"), inline("lines"))
        .withColumn("status", when(col("failures") == 0, "pass").otherwise("fail"))
    )


def require_checks_passed(report: DataFrame) -> None:
    """Raise :class:`ChecksFailed` if any check in the report failed."""
    failed = report.filter(col("status") == "fail").collect()
    if failed:
        raise ChecksFailed(failed)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )
