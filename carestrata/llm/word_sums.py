"""Sum per-word values over each text when the vocabulary is too large to broadcast.

The most frequent words are broadcast. The rest are looked up once per distinct word in each block of texts, with
requests and responses batched into one row per hash bucket. Spark therefore shuffles and sorts one row per block
and bucket instead of one per word occurrence, and no word can become a hot key.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from carestrata.functions.nulls import zero_if_null
from carestrata.llm.blocks import (
    blocks,
    flatten,
    to_list_array,
    lengths_to_offsets,
    find_run_bounds,
    text_or_empty,
)
from carestrata.llm.tokens import most_common_tokens, places_in, split_words, utf8_bytes
from carestrata.storage.scratch import materialize

# Approximate maximum number of words per bucket, counting both vocabulary entries and requested words.
WORDS_PER_BUCKET = 1 << 19
_MIN_BUCKETS = 256
_NUM_HASH_SLOTS = 1 << 22
_LOOKUP_REQUESTS_TYPE = "array<struct<bucket int, first_code int, tokens string>>"
_BYTE_WEIGHTS = np.random.default_rng(0).integers(1 << 64, size=64, dtype=np.uint64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to an integer in [0, 2**31), deterministically across processes."""
    data, offsets = utf8_bytes(words)
    byte_positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_WEIGHTS[byte_positions & 63] * data, out=prefix_sums[1:])
    return (np.diff(prefix_sums[offsets]) >> 33).astype(np.int32)


def sum_over_words(
    df: DataFrame,
    vocab: DataFrame,
    value_columns: Sequence[str],
    max_broadcast_words: int,
    words_per_bucket: int = WORDS_PER_BUCKET,
) -> DataFrame:
    """For each (``row``, ``text``), return ``row``, ``n_words`` and each value column summed over the text's words.

    ``vocab`` must be materialized and have one row for every word in the texts: ``token``, its occurrence count
    ``uses``, its ``hash`` from :func:`hash_words`, and the ``value_columns`` as doubles. ``max_broadcast_words``
    and ``words_per_bucket`` affect only performance.
    """
    common_words = _top_word_per_slot(
        most_common_tokens(vocab, max_broadcast_words)
        .select("token", "uses", "hash", *value_columns)
        .toArrow()
    )
    vocab_size, n_occurrences = vocab.agg(
        count("*"), zero_if_null(F.sum("uses"))
    ).first()
    n_rare_occurrences = n_occurrences - int(common_words["uses"].to_numpy().sum())
    n_buckets = max(
        (vocab_size + n_rare_occurrences) // words_per_bucket + 1, _MIN_BUCKETS
    )
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        common_words.select(["token", "slot", *value_columns])
    )
    partial_sums = materialize(
        _sum_common_words(df, broadcast_vocab, value_columns, n_buckets)
    )
    row_type = to_arrow_type(partial_sums.schema["row"].dataType)

    def lookup_rare_words(requests: pa.Table, entries: pa.Table) -> pa.Table:
        tokens = pc.split_pattern(requests["tokens"], " ")
        indices = places_in(pc.list_flatten(tokens), entries["token"].combine_chunks())
        word_values = np.column_stack(
            [entries[name].to_numpy()[indices] for name in value_columns]
        )
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy()) * len(
            value_columns
        )
        return requests.select(["block", "first_code"]).append_column(
            "found", to_list_array(offsets, word_values.ravel())
        )

    def add_rare_word_sums(block: pa.Table, responses: pa.Table) -> pa.Table:
        word_values = flatten(responses.sort_by("first_code")["found"])[1].reshape(
            -1, len(value_columns)
        )
        offsets, codes = flatten(block["rare"])
        row_indices = np.repeat(np.arange(len(block)), np.diff(offsets))
        rare_sums = (
            np.bincount(row_indices, values[codes], len(block))
            for values in word_values.T
        )
        totals = {
            name: block[name].to_numpy() + rare_sum
            for name, rare_sum in zip(value_columns, rare_sums)
        }
        return pa.table(
            {"row": block["row"].cast(row_type), "n_words": block["n_words"], **totals}
        )

    requests_by_bucket = partial_sums.select("block", inline("questions")).groupBy(
        "bucket"
    )
    vocab_by_bucket = vocab.select(
        (col("hash") % n_buckets).alias("bucket"), "token", *value_columns
    ).groupBy("bucket")
    responses_df = requests_by_bucket.cogroup(vocab_by_bucket).applyInArrow(
        lookup_rare_words, "block long, first_code int, found array<double>"
    )
    by_block = (
        partial_sums.drop("questions")
        .groupBy("block")
        .cogroup(responses_df.groupBy("block"))
    )
    return by_block.applyInArrow(
        add_rare_word_sums, partial_sums.select("row", "n_words", *value_columns).schema
    )


def _top_word_per_slot(words: pa.Table) -> pa.Table:
    """Keep the most frequent word per hash ``slot``, so lookups take one probe. The others are treated as rare."""
    order = np.argsort(-words["uses"].to_numpy())
    slots, first_indices = np.unique(
        words["hash"].to_numpy()[order] % _NUM_HASH_SLOTS, return_index=True
    )
    return (
        words.take(order[first_indices])
        .append_column("slot", pa.array(slots))
        .combine_chunks()
    )


def _sum_common_words(
    df: DataFrame,
    broadcast_vocab: Broadcast,
    value_columns: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Sum each row's values over its common words, and encode its ``rare`` words as codes local to its ``block``.

    The first row of a block holds the lookup requests (``questions``), which list its rare words in code order.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_words = broadcast_vocab.value
        slot_to_index = np.full(_NUM_HASH_SLOTS, -1, np.int32)
        slot_to_index[common_words["slot"].to_numpy()] = np.arange(len(common_words))
        # Rare words map to index -1, so append a zero to exclude them from the sums.
        value_arrays = [
            np.append(common_words[name].to_numpy(), 0.0) for name in value_columns
        ]
        for block_id, block in enumerate(
            blocks(batches), TaskContext.get().partitionId() << 32
        ):
            words = split_words(block["text"])
            hashes, row_indices = hash_words(words.distinct), words.owners
            vocab_indices = slot_to_index[hashes % _NUM_HASH_SLOTS]
            slot_tokens = common_words["token"].take(
                pa.array(vocab_indices, mask=vocab_indices < 0)
            )
            is_rare = (
                pc.not_equal(slot_tokens, words.distinct).fill_null(True).to_numpy()
            )
            vocab_indices[is_rare] = -1
            sums = (
                np.bincount(row_indices, values[vocab_indices][words.codes], len(block))
                for values in value_arrays
            )
            codes = np.zeros(len(vocab_indices), np.int32)
            is_rare_occurrence = is_rare[words.codes]
            codes[is_rare], requests = _build_lookup_requests(
                words.distinct.filter(is_rare), hashes[is_rare] % n_buckets
            )
            columns = {
                "row": block["row"],
                "n_words": words.counts,
                **{
                    name: pa.array(row_sums, pa.float64())
                    for name, row_sums in zip(value_columns, sums)
                },
                "block": np.full(len(block), block_id),
                "rare": to_list_array(
                    lengths_to_offsets(is_rare_occurrence)[words.bounds],
                    codes[words.codes[is_rare_occurrence]],
                ),
                "questions": to_list_array(
                    np.append(0, np.full(len(block), len(requests))), requests
                ),
            }
            yield pa.record_batch(columns)

    values_ddl = ", ".join(f"{name} double" for name in value_columns)
    added_fields = StructType.fromDDL(
        f"n_words long, {values_ddl}, block long, rare array<int>, questions {_LOOKUP_REQUESTS_TYPE}"
    )
    return df.select("row", text_or_empty().alias("text")).mapInArrow(
        process_partition, StructType([df.schema["row"], *added_fields])
    )


def _build_lookup_requests(
    words: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return a code per word and a request per bucket, holding its first code and its space-separated words."""
    order = np.argsort(buckets)
    codes = np.empty_like(order)
    offsets = find_run_bounds(buckets[order]).astype(np.int32)
    codes[order] = np.arange(len(order))
    fields = [
        buckets[order[offsets[:-1]]],
        offsets[:-1],
        pc.binary_join(to_list_array(offsets, words.take(order)), " "),
    ]
    return codes, pa.StructArray.from_arrays(fields, ["bucket", "first_code", "tokens"])
