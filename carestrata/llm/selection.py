"""Filter corpus rows against a table of decisions without shuffling unaffected texts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from carestrata.storage.scratch import materialize

FILTER_WORDS_CONF = "spark.carestrata.keyFilterWords"
_DEFAULT_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3


def text_digest(column: str = "text") -> Column:
    """Return the binary SHA-256 of a text, treating null as empty. Together with ``doc_id`` it forms the row key."""
    return unhex(sha2(coalesce(column, lit("")), 256))


def with_bloom_filter(df: DataFrame, output_col: str, keys: DataFrame) -> DataFrame:
    """Add a boolean ``output_col`` that is false only if the row's key is definitely not in ``keys``.

    Uses a blocked Bloom filter over the columns of ``keys``. The broadcast is capped at
    ``spark.carestrata.keyFilterWords`` 64-bit words; more keys only increase the false positive rate.
    """
    n_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_CONF, str(_DEFAULT_FILTER_WORDS))
    )
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in keys.schema)
    )
    word_index = pmod(shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), lit(n_words))
    bit_positions = [
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn(
        output_col, col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    ).drop("_word", "_bits")


def lookup_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``text`` for rows whose id and digest are in the materialized ``keys``."""
    candidates = with_bloom_filter(
        docs.select("doc_id", "text"), "likely", keys.select("doc_id")
    ).filter("likely")
    keyed_texts = candidates.select(_row_key(text_digest()), "text")
    return keyed_texts.join(keys.select(_row_key(col("digest"))), "key", "semi").select(
        "key.*", "text"
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` rejected by ``decisions`` (``doc_id``, ``digest``, ``kept``).

    Kept rows with the same id and text are deduplicated to the first, ordered by their other columns cast to
    a string. Each such duplicate needs its own decision; any other row without a decision is retained.
    """
    affected_keys = materialize(
        decisions.groupBy(_row_key(col("digest")))
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    flagged = with_bloom_filter(packed, "concerned", affected_keys.select("key.doc_id"))
    tiebreaker = col("row").withField("text", col("row.text").isNull()).cast("string")
    deduplicated = (
        flagged.filter("concerned")
        .groupBy(_row_key(text_digest()))
        .agg(min_by("row", tiebreaker).alias("row"))
        .join(affected_keys.filter(~col("kept")), "key", "anti")
    )
    return (
        flagged.filter(~col("concerned"))
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key``, or return all rows if the input is within the limit."""
    n_rows = df.count()
    if n_rows <= limit:
        return df
    hash_bucket = pmod(xxhash64(key), lit(n_rows))
    # Oversample by 2x so there are enough rows to reach the limit while the sort stays small.
    return (
        df.filter(hash_bucket < 2 * limit + 64)
        .orderBy(hash_bucket, *df.columns)
        .limit(limit)
    )


def _row_key(digest: Column) -> Column:
    # Wrapping the join key in a struct makes the id comparison null-safe.
    return struct("doc_id", digest.alias("digest")).alias("key")
