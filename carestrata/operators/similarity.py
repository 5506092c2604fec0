"""Edit-distance similarity self-join that avoids an all-pairs comparison.

Each string is *indexed* in the block for its length and *probes* the blocks for the same and slightly
shorter lengths. Only strings that share a block are compared, and oversized blocks are split first. If a
string is divided into k + 1 segments, k edits leave at least one unchanged and near its original position
(Li, Deng, Wang and Feng, "Pass-Join", 2011), so each segment defines a smaller block. The remainders of
two strings that share a segment must also be within k edits, so blocks can be split recursively.
Blocking produces no false negatives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    col,
    concat,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from carestrata.functions.measures import floor_div
from carestrata.functions.nulls import present
from carestrata.operators.joins import lookup_join
from carestrata.storage.scratch import materialize

# Each split multiplies a block's entries, so the size limit grows by this factor to justify another split.
_BLOCK_LIMIT_GROWTH = 2


def find_similar_texts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    max_edits: int,
    block_limit: int = 64,
) -> DataFrame:
    """Return (keys, text_a, text_b, edits) for pairs of distinct strings within ``max_edits``, per key.

    An edit inserts, deletes or replaces one code point, and ``text_a`` sorts before ``text_b``. Blocks
    with more than ``block_limit`` indexed strings are split, which affects only performance.
    """
    texts = (
        df.filter(present(*keys, column))
        .select(*keys, col(column).alias("text"))
        .distinct()
    )
    entries = _build_initial_entries(
        materialize(texts.withColumn("letters", _char_bitmask("text"))), keys, max_edits
    )
    finalized_entries = []
    while True:
        # With at most max_edits characters remaining, all indexed strings in a block match each other.
        index_entries = entries.filter(~col("probes") & (col("width") > max_edits))
        oversized_blocks = materialize(
            index_entries.groupBy("block")
            .count()
            .filter(col("count") > block_limit)
            .select("block")
        )
        if oversized_blocks.isEmpty():
            return _verify_candidates(
                reduce(DataFrame.unionByName, [*finalized_entries, entries]),
                keys,
                max_edits,
            )
        finalized_entries.append(
            lookup_join(entries, oversized_blocks, ["block"], "anti")
        )
        entries = _split_into_segments(
            materialize(
                lookup_join(entries, oversized_blocks, ["block"], "semi").distinct()
            ),
            max_edits,
        )
        block_limit *= _BLOCK_LIMIT_GROWTH


def _char_bitmask(column: str) -> Column:
    """Return a 64-bit mask of the characters in a string. One edit flips at most two bits."""

    def set_bit(mask: Column, char: Column) -> Column:
        return mask.bitwiseOR(
            call_function(
                "shiftleft", lit(1).cast("long"), pmod(F.ascii(char), lit(64))
            )
        )

    return aggregate(split(column, ""), lit(0).cast("long"), set_bit)


def _build_initial_entries(
    texts: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Build the index and probe entries, blocked by key and string length.

    ``width`` is the length of the block's indexed strings, and ``rest`` is the part not yet split.
    """

    def make_entry(is_probe: bool, length_diff: int) -> Column:
        return struct(
            lit(is_probe).alias("probes"), (length("text") - length_diff).alias("width")
        )

    entry_structs = [
        make_entry(False, 0),
        *(make_entry(True, length_diff) for length_diff in range(max_edits + 1)),
    ]
    return (
        texts.select("*", inline(array(*entry_structs)))
        .filter(col("width") >= 0)
        .withColumns({"block": xxhash64(*keys, "width"), "rest": col("text")})
    )


def _split_into_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one entry per segment that it is indexed under or probes for."""
    # Some unchanged segment i has at most i edits before it and at most max_edits - i after it.
    segment_shifts = [
        struct(lit(segment).alias("piece"), lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment = col("piece")
    shift = col("shift")
    remainder = col("rest")
    width = col("width")
    within_edit_limit = F.abs(length(remainder) - width - shift) <= max_edits - segment
    start = floor_div(width * segment, max_edits + 1).cast("int")
    size = floor_div(width * (segment + 1), max_edits + 1).cast("int") - start
    offset = start + shift
    return (
        entries.select("*", inline(array(*segment_shifts)))
        .filter(when(col("probes"), within_edit_limit).otherwise(shift == 0))
        .filter((offset >= 0) & (offset + size <= length(remainder)))
        .withColumns(
            {
                "block": xxhash64(
                    "block", segment, substr(remainder, offset + 1, size)
                ),
                "rest": concat(
                    left(remainder, offset), substr(remainder, offset + size + 1)
                ),
                "width": width - size,
            }
        )
        .select(*entries.columns)
    )


def _verify_candidates(
    entries: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    probe_entries = entries.filter("probes").select("block", *keys, "text", "letters")
    index_entries = entries.filter(~col("probes")).select(
        "block", struct(*keys, "text", "letters").alias("filed")
    )
    probe_text = col("text")
    index_text = col("filed.text")
    candidates = (
        lookup_join(probe_entries, index_entries, ["block"], "inner")
        .filter(
            bit_count(col("letters").bitwiseXOR(col("filed.letters"))) <= 2 * max_edits
        )
        .filter(
            struct(length(probe_text), probe_text)
            > struct(length(index_text), index_text)
        )
    )
    for key in keys:
        candidates = candidates.filter(col(key) == col("filed")[key])
    return (
        candidates.select(
            *keys,
            least(probe_text, index_text).alias("text_a"),
            greatest(probe_text, index_text).alias("text_b"),
            levenshtein(probe_text, index_text, max_edits).alias("edits"),
        )
        .filter(col("edits") >= 0)
        .distinct()
    )
