"""Fuzzy matching rules for names and birth dates, and candidate pair generation for entity resolution.

Each field has its own typo tolerance. Names and full names are compared once per distinct pair of values,
so a frequent name costs no more than a rare one until records are blocked by birth date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    least,
    levenshtein,
    sort_array,
    split,
    struct,
    substring,
)

from carestrata.functions.nulls import present
from carestrata.identity.matching import IDENTITY_FIELDS
from carestrata.operators.joins import lookup_join
from carestrata.operators.similarity import find_similar_texts
from carestrata.storage.scratch import materialize, materialize_with_cleanup

_NAME_FIELDS = ("first_name", "last_name")
_MAX_EDIT_DISTANCE = 2
_MIN_LENGTH_FOR_TWO_EDITS = 5
# (start, length) of the year, month and day in a yyyyMMdd string.
_DATE_PARTS = ((1, 4), (5, 2), (7, 2))


def close_names(one: Column, other: Column) -> Column:
    """Return whether two names differ by one edit, a transposition, or two edits if both have at least five letters."""
    edit_distance = levenshtein(one, other, _MAX_EDIT_DISTANCE)
    lengths = F.length(one), F.length(other)
    allows_two_edits = (least(*lengths) >= _MIN_LENGTH_FOR_TWO_EDITS) | _is_anagram(
        one, other
    )
    return ((edit_distance == 1) & (greatest(*lengths) > 1)) | (
        (edit_distance == 2) & allows_two_edits
    )


def close_dates(one: Column, other: Column) -> Column:
    """Return whether two ``yyyyMMdd`` dates differ by one digit, a transposition within one part, or a day/month swap."""
    digit_mismatches = sum(
        (substring(one, pos, 1) != substring(other, pos, 1)).cast("int")
        for pos in range(1, 9)
    )
    part_mismatches = sum(
        (a != b).cast("int")
        for a, b in zip(_split_date_parts(one), _split_date_parts(other))
    )
    year, month, day = _split_date_parts(one)
    is_transposition = (
        (digit_mismatches == 2) & (part_mismatches == 1) & _is_anagram(one, other)
    )
    return (
        (digit_mismatches == 1)
        | is_transposition
        | ((one != other) & (concat(year, day, month) == other))
    )


def find_similar_identities(identities: DataFrame) -> DataFrame:
    """Return record pairs (``a``, ``b``) for distinct identities with an exact or fuzzy match on every field."""
    complete_identities = identities.filter(present(*IDENTITY_FIELDS))
    full_names = materialize(complete_identities.groupBy(*_NAME_FIELDS).count())
    name_pairs = materialize_with_cleanup(lambda: find_similar_full_names(full_names))

    # Block on year and on month-day, since similar dates share one. The number of possible dates bounds each name's blocks.
    year, month, day = _split_date_parts(col("birth_date"))
    blocking_key = explode(array(year, concat_ws("-", month, day))).alias("date_key")
    left_df = lookup_join(
        complete_identities, name_pairs, _NAME_FIELDS, "inner"
    ).select("other.*", blocking_key, col("record").alias("a"))
    right_df = complete_identities.select(
        *_NAME_FIELDS, blocking_key, col("record").alias("b")
    )
    one = col("a.birth_date")
    other = col("b.birth_date")
    return (
        left_df.join(right_df, [*_NAME_FIELDS, "date_key"])
        .filter((col("a") != col("b")) & ((one == other) | close_dates(one, other)))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def find_similar_full_names(full_names: DataFrame) -> DataFrame:
    """Pair each full name with every ``other`` whose first and last names are both exact or fuzzy matches.

    Each pair appears once, keyed by the name with the lower ``count``. A name pairs with itself if ``count`` exceeds 1.

    Pairs are joined on the more frequent of their first names and the more frequent of their last names. Mapping
    only to more frequent spellings avoids replicating a common name for each of its growing number of misspellings.
    """
    names = materialize(
        full_names.select(explode(array(*_NAME_FIELDS)).alias("name")).distinct()
    )
    candidate_pairs = find_similar_texts(names, [], "name", _MAX_EDIT_DISTANCE)
    similar_pairs = materialize(
        candidate_pairs.filter(close_names(col("text_a"), col("text_b")))
    )
    spelling_lookups = {
        field: materialize(
            _find_more_frequent_spellings(full_names, field, similar_pairs)
        )
        for field in _NAME_FIELDS
    }

    def map_to_frequent_spellings(df: DataFrame, field: str) -> DataFrame:
        joined_df = lookup_join(
            df, spelling_lookups[field], [field], "inner", skew_from=full_names
        )
        return joined_df.withColumn(field, col("commoner")).drop("commoner")

    one, other = (
        full_names.select(*_NAME_FIELDS, struct("count", *_NAME_FIELDS).alias(side))
        for side in ("one", "other")
    )
    first_name_variants = map_to_frequent_spellings(one, "first_name")
    last_name_variants = map_to_frequent_spellings(other, "last_name")
    partially_mapped_pairs = one.unionByName(first_name_variants).join(
        other.unionByName(last_name_variants), list(_NAME_FIELDS)
    )
    fully_mapped_pairs = map_to_frequent_spellings(
        first_name_variants, "last_name"
    ).join(other, list(_NAME_FIELDS))
    return (
        partially_mapped_pairs.unionByName(fully_mapped_pairs)
        .filter((col("one") != col("other")) | (col("one.count") > 1))
        .select(
            least("one", "other").alias("one"),
            greatest("one", "other").dropFields("count").alias("other"),
        )
        .select("one.*", "other")
        .drop("count")
    )


def _find_more_frequent_spellings(
    full_names: DataFrame, field: str, similar_pairs: DataFrame
) -> DataFrame:
    """Map each ``field`` value to every similar value that occurs in more full names, breaking ties lexicographically."""
    name_counts = materialize(full_names.groupBy(col(field).alias("name")).count())
    sort_keys = name_counts.select("name", struct("count", "name"))
    for side in "ab":
        similar_pairs = lookup_join(
            similar_pairs,
            sort_keys.toDF(f"text_{side}", side),
            [f"text_{side}"],
            "inner",
        )
    return similar_pairs.select(
        least("a", "b")["name"].alias(field),
        greatest("a", "b")["name"].alias("commoner"),
    )


def _split_date_parts(yyyymmdd: Column) -> list[Column]:
    return [substring(yyyymmdd, start, length) for start, length in _DATE_PARTS]


def _is_anagram(one: Column, other: Column) -> Column:
    return sort_array(split(one, "")) == sort_array(split(other, ""))
