"""Column-level checks and profiling for the raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, struct, trim, when

from carestrata.functions.measures import sum_counts
from carestrata.functions.nulls import zero_if_null
from carestrata.operators.checks import (
    accepted_values,
    check_report,
    not_null,
    parses_as_date,
    relationships,
    unique,
)
from carestrata.schemas import TEXT


def source_report(
    raw_patients: DataFrame, raw_visits: DataFrame, diagnosis_codes: DataFrame
) -> DataFrame:
    """Return the results of all checks on both raw tables, for review before a build."""
    patient_checks = [
        unique("patient_id"),
        not_null("patient_id"),
        accepted_values("gender", ["M", "F"]),
        parses_as_date("dob"),
    ]
    visit_checks = [
        unique("visit_id"),
        not_null("visit_id"),
        not_null("patient_id"),
        relationships("patient_id", raw_patients),
        parses_as_date("visit_date"),
        relationships("diagnosis_code", diagnosis_codes),
        not_null("total_amount"),
    ]
    patient_report = check_report("raw_patients", raw_patients, patient_checks)
    return patient_report.unionByName(
        check_report("raw_visits", raw_visits, visit_checks)
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact statistics for each column of the given tables.

    Blank count, padded count, maximum length and most frequent value are computed for string columns only.
    """
    profiles = [
        _profile_column(df, column).select(
            lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for table, df in tables.items()
        for column in df.columns
    ]
    return reduce(DataFrame.unionByName, profiles)


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    value, frequency = col("value"), col("count")
    stats = {
        "row_count": sum_counts(frequency),
        "null_count": sum_counts(when(value.isNull(), frequency)),
        "distinct_count": count(value),
        "top_count": zero_if_null(F.max(when(value.isNotNull(), frequency))),
    }
    trimmed = trim(value)
    string_stats = [
        ("blank_count", "bigint", sum_counts(when(trimmed == "", frequency))),
        (
            "padded_count",
            "bigint",
            sum_counts(when((trimmed != "") & (trimmed != value), frequency)),
        ),
        ("max_length", "int", F.max(length(value))),
        (
            "top_value",
            "string",
            F.min(when(value.isNotNull(), struct(-frequency, value)))["value"],
        ),
    ]
    is_string = df.schema[column].dataType == TEXT
    stats |= {
        name: expr if is_string else lit(None).cast(data_type)
        for name, data_type, expr in string_stats
    }
    value_counts = df.groupBy(col(column).alias("value")).count()
    return value_counts.agg(*[expr.alias(name) for name, expr in stats.items()])
