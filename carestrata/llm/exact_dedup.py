"""Exact copies, found by progressive refinement with built-in functions only.

Texts are grouped by length, the groups with company by a hash of their first bytes, and only the rows
that still have company are hashed in full. No step shuffles a text, and every group is counted inside
each task first, so one text may be a large share of the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)

from carestrata.functions.quoting import sql_name
from carestrata.llm.selection import (
    apply_dedup_decisions,
    text_digest,
    with_bloom_filter,
)
from carestrata.operators.joins import lookup_join
from carestrata.storage.scratch import materialize

PREFIX_BYTES = 256
_RESULT_COLUMNS = ("doc_id", "digest", "keep_id", "group_size", "kept")


def group_exact_duplicates(
    docs: DataFrame, keep: Sequence[str] = (), prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """For every row its ``doc_id``, the ``keep`` columns, and what becomes of it.

    Texts are equal if their bytes are; null equals empty. Of equal texts the row with the largest id is
    ``kept``, ``keep_id`` is that id and ``group_size`` the number of rows. ``digest`` is the SHA-256, or
    null where length and prefix already showed the text to be alone. A null id is the smallest. Repeated
    rows all count, and exactly one row of each group is kept. An empty table gives no rows.
    """
    carried = struct(
        *(sql_name(name) for name in keep if name.lower() not in _RESULT_COLUMNS),
        "doc_id"
    ).alias("row")
    outlined = docs.select(carried, "text", *_fingerprint_columns(prefix_bytes))
    rows = materialize(
        with_bloom_filter(
            outlined, "has_company", _find_duplicate_fingerprints(docs, prefix_bytes)
        ).select(
            "row",
            when(col("has_company"), text_digest()).alias("digest"),
            struct("row.doc_id", monotonically_increasing_id().alias("tie")).alias(
                "claim"
            ),
        )
    )
    hashed = rows.filter(col("digest").isNotNull())
    groups = materialize(
        hashed.groupBy("digest").agg(
            F.max("claim").alias("best"), count("*").alias("group_size")
        )
    )
    alone = rows.filter(col("digest").isNull()).withColumns(
        {"best": col("claim"), "group_size": lit(1)}
    )
    return (
        lookup_join(hashed, groups, ["digest"], "inner")
        .unionByName(alone)
        .select(
            "row.*",
            "digest",
            col("best.doc_id").alias("keep_id"),
            "group_size",
            (col("claim.tie") == col("best.tie")).alias("kept"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """The rows that :func:`exact_groups` keeps, with all their columns unchanged."""
    groups = group_exact_duplicates(docs, prefix_bytes=prefix_bytes)
    return apply_dedup_decisions(docs, groups.filter(col("group_size") > 1))


def _fingerprint_columns(prefix_bytes: int) -> list[Column]:
    content = coalesce("text", lit("")).cast("binary")
    return [
        length(content).alias("length"),
        xxhash64(substring(content, 1, prefix_bytes)).alias("prefix"),
    ]


def _find_duplicate_fingerprints(docs: DataFrame, prefix_bytes: int) -> DataFrame:
    """The pairs of length and prefix hash that more than one row has."""
    # A column store decodes a whole value to give its length, so one scan serves both levels.
    outlines = materialize(docs.select(*_fingerprint_columns(prefix_bytes)))
    lengths = materialize(_find_duplicate_keys(outlines, "length"))
    return _find_duplicate_keys(
        lookup_join(outlines, lengths, ["length"], "semi"), "length", "prefix"
    )


def _find_duplicate_keys(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).count().filter(col("count") > 1).select(*columns)
