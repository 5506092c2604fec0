"""Checks for date strings that staging cannot parse, and for dates that parse but are implausible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from carestrata.functions.dates import load_date, parse_date
from carestrata.functions.nulls import present
from carestrata.functions.text import text_format_mask
from carestrata.operators.joins import lookup_join
from carestrata.plans.summary import PATIENT_KEY


def count_date_strings(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """Return (source_column, date_text, n_rows) per distinct non-null date string, so each is parsed only once."""

    def count_values(df: DataFrame, column: str) -> DataFrame:
        counts = (
            df.filter(present(column))
            .groupBy(col(column).alias("date_text"))
            .agg(count("*").alias("n_rows"))
        )
        return counts.select(lit(column).alias("source_column"), "*")

    return count_values(raw_patients, "dob").unionByName(
        count_values(raw_visits, "visit_date")
    )


def compare_date_formats(date_strings: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse the output of :func:`count_date_strings` with both the staging defaults and ``formats``."""
    return date_strings.withColumns(
        {
            "default_date": parse_date("date_text"),
            "extended_date": parse_date("date_text", formats),
        }
    )


def unparsed_shapes(date_strings: DataFrame) -> DataFrame:
    """Group the :func:`count_date_strings` rows that staging cannot parse by format mask, such as ``99/99/9999``."""
    return (
        date_strings.filter(parse_date("date_text").isNull())
        .groupBy("source_column", text_format_mask("date_text").alias("shape"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_values"),
            F.min("date_text").alias("example"),
        )
    )


def implausible_dates(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Return staged visits dated after their load date or before the earliest birth date for their patient id."""
    birth_dates = (
        patients.filter(present("patient_id"))
        .groupBy("patient_id")
        .agg(F.min("birth_date").alias("birth_date"))
    )
    visit_cols = ["visit_id", "patient_id", "visit_date", "created_at"]
    visit_date = col("visit_date")
    return (
        lookup_join(visits.select(*visit_cols), birth_dates, PATIENT_KEY)
        .select(
            *visit_cols,
            "birth_date",
            (visit_date > load_date()).eqNullSafe(True).alias("after_load"),
            (visit_date < col("birth_date")).eqNullSafe(True).alias("before_birth"),
        )
        .filter(col("after_load") | col("before_birth"))
    )
