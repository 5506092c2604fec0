"""Enrich visits from the diagnosis code lookup table."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carestrata.functions.text import normalize_text
from carestrata.operators.joins import lookup_join


def join_diagnosis_codes(
    visits: DataFrame, codes: DataFrame, how: Literal["inner", "left"] = "left"
) -> DataFrame:
    """Add ``listed_code``, ``category``, ``chapter`` and ``is_chronic``, all null for an unknown code.

    Case and padding in a visit's code are ignored. An ``inner`` join drops unmatched visits.
    """
    code = col("diagnosis_code")
    code_lookup = codes.select(
        code.alias("_code"),
        code.alias("listed_code"),
        "category",
        "chapter",
        "is_chronic",
    )
    return lookup_join(
        visits.withColumn("_code", normalize_text(code)), code_lookup, ["_code"], how
    ).drop("_code")
