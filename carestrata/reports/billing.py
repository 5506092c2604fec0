"""Billing reports: outlier detection and refund matching."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carestrata.functions.text import normalized_diagnosis_code
from carestrata.operators.joins import lookup_join
from carestrata.operators.ordered import asof_join
from carestrata.operators.quantiles import exact_quantiles
from carestrata.storage.scratch import materialize

_QUARTILES = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}


def outliers(visits: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Return visits billed above ``Q3 + iqr_multiplier * IQR`` of the charges for their diagnosis code."""
    amount = col("total_amount")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    charges = visits.filter(amount > 0).select(
        "visit_id", "patient_id", normalized_diagnosis_code(), amount
    )
    quartiles = materialize(
        exact_quantiles(charges, ["code"], "total_amount", _QUARTILES)
    )
    return (
        lookup_join(charges, quartiles, ["code"], "inner")
        .filter(amount > q3 + (q3 - q1) * Decimal(str(iqr_multiplier)))
        .select(*charges.columns, col("n_values").alias("code_rows"), q1, q3)
    )


def match_refunds(visits: DataFrame) -> DataFrame:
    """Match each negative amount to the patient's latest equal charge on or before its date, if any."""
    amount = col("total_amount")
    join_keys = ["patient_id", "size"]
    transactions = visits.select(
        "visit_id", "patient_id", "visit_date", amount, F.abs(amount).alias("size")
    )
    refunds = materialize(transactions.filter(amount < 0))
    # Refunds are rare, so the semi join leaves few charges for the as-of join to sort.
    candidates = lookup_join(
        transactions.filter(amount > 0),
        refunds.select(*join_keys).distinct(),
        join_keys,
        "semi",
    )
    charge_renames = {"visit_id": "charge_visit_id", "visit_date": "charge_date"}
    charges = materialize(
        candidates.drop("total_amount").withColumnsRenamed(charge_renames)
    )
    return asof_join(
        refunds, charges, join_keys, at="visit_date", since="charge_date"
    ).select(
        "visit_id",
        "patient_id",
        "visit_date",
        "total_amount",
        col("charge_date").isNotNull().alias("matched"),
        "charge_visit_id",
        "charge_date",
    )
