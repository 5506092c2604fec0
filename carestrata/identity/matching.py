"""Rule-based matching of patient ids on exact birth date and exact or fuzzy name."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, nullif

from carestrata.functions.dates import parse_date
from carestrata.functions.measures import amount_sum, sum_counts
from carestrata.functions.text import normalize_text_or_null, full_name
from carestrata.operators.components import connected_components
from carestrata.operators.joins import many_to_many_join, lookup_join
from carestrata.operators.similarity import find_similar_texts
from carestrata.plans.summary import registered_ids, visit_totals
from carestrata.storage.scratch import materialize

# Sentinel value that source systems use for an unknown birth date.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)
IDENTITY_FIELDS = ("first_name", "last_name", "birth_date")


def persons(raw_patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Map each patient id to its person cluster, with the cluster's minimum id, id count and visit totals.

    Ids are linked transitively through records with the same names and birth date.
    """
    identities = materialize(_get_distinct_identities(raw_patients))
    # Linking each id to its identity's minimum id yields the same connected components as linking all pairs.
    canonical_ids = identities.groupBy(*IDENTITY_FIELDS).agg(
        F.min("patient_id").alias("anchor"), count("*").alias("ids")
    )
    edges = lookup_join(
        identities, canonical_ids.filter(col("ids") > 1), IDENTITY_FIELDS, "inner"
    ).select("patient_id", "anchor")
    members = materialize(
        registered_ids(raw_patients)
        .join(
            connected_components(edges).toDF("patient_id", "component"),
            "patient_id",
            "left",
        )
        .join(visit_totals(visits), "patient_id", "left")
        .select(
            "patient_id",
            coalesce("component", "patient_id").alias("component"),
            "total_visits",
            "total_spent",
        )
    )
    totals = members.groupBy("component").agg(
        F.min("patient_id").alias("person_id"),
        count("*").alias("id_count"),
        sum_counts("total_visits").alias("person_visits"),
        amount_sum("total_spent").alias("person_spent"),
    )
    return lookup_join(
        members.select("patient_id", "component"), totals, ["component"], "inner"
    ).drop("component")


def similar_ids(raw_patients: DataFrame, max_edits: int) -> DataFrame:
    """Return all id pairs with the same birth date and full names within an edit distance of ``max_edits``."""
    patient_names = materialize(
        _get_distinct_identities(raw_patients).select(
            "birth_date", full_name().alias("name"), "patient_id"
        )
    )
    duplicate_names = (
        patient_names.groupBy("birth_date", "name").count().filter(col("count") > 1)
    )
    name_pairs = materialize(
        find_similar_texts(patient_names, ["birth_date"], "name", max_edits).union(
            duplicate_names.select("birth_date", "name", "name", lit(0))
        )
    )
    pairs_with_left_id = many_to_many_join(
        name_pairs,
        patient_names.toDF("birth_date", "text_a", "one"),
        ["birth_date", "text_a"],
    )
    id_pairs = many_to_many_join(
        pairs_with_left_id,
        patient_names.toDF("birth_date", "text_b", "other"),
        ["birth_date", "text_b"],
    )
    return (
        id_pairs.filter(col("one") != col("other"))
        .groupBy(
            least("one", "other").alias("patient_id_a"),
            greatest("one", "other").alias("patient_id_b"),
        )
        .agg(F.min("edits").alias("edits"))
    )


def _get_distinct_identities(raw_patients: DataFrame) -> DataFrame:
    """Return distinct non-null combinations of id, names and known birth date, ignoring case and padding."""
    name_cols = [
        normalize_text_or_null(name).alias(name) for name in ("first_name", "last_name")
    ]
    birth_date = nullif(parse_date("dob"), lit(UNKNOWN_BIRTH_DATE)).alias("birth_date")
    return raw_patients.select("patient_id", *name_cols, birth_date).dropna().distinct()
