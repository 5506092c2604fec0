"""Compute each text's word shingle set and count the shingles it shares with the rest of the corpus."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from xxhash import xxh3_64_intdigest

from carestrata.functions.nulls import zero_if_null
from carestrata.llm.blocks import (
    blocks,
    flatten,
    to_list_array,
    lengths_to_offsets,
    find_run_bounds,
    text_or_empty,
)
from carestrata.llm.selection import text_digest
from carestrata.llm.tokens import split_words
from carestrata.session import get_shuffle_partitions

SHINGLE_WIDTH = 5
# An odd multiplier, 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_RANGE = 16 << 20
_RANGES_PER_TASK = 4
_NO_OWNER = -1
_ROSTER_SCHEMA = (
    "roster array<struct<doc_id long, digest binary, n_shingles long, n_shared long>>"
)


def compute_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WIDTH
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of each text's sorted, distinct 64-bit shingle hashes.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts)
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero padding after each text stops windows from crossing into the next and fills a short text's only window.
    text_indices = words.owners
    n_positions = len(words.codes) + width * len(texts)
    positions = np.arange(len(text_indices)) + width * text_indices
    padded = np.zeros(n_positions + width, np.uint64)
    padded[positions] = word_hashes[words.codes]
    window_hashes = np.zeros(n_positions, np.uint64)
    for shift in range(width):
        window_hashes += padded[shift : shift + n_positions]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)

    n_windows = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    is_window_start = np.arange(len(text_indices)) < np.repeat(
        words.bounds[:-1] + n_windows, words.counts
    )
    offsets = lengths_to_offsets(n_windows)
    hashes = window_hashes[positions[is_window_start]].view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return lengths_to_offsets(is_first)[offsets], hashes[is_first[:-1]]


def compute_shingle_stats(docs: DataFrame, width: int = SHINGLE_WIDTH) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``n_shingles`` and ``n_shared`` (shingles also in another row).

    ``n_shared`` is an upper bound: hash collisions cause about 0.1% of unique shingles to count as shared.

    Shuffling one row per shingle would move several times the corpus size. Instead, each block of texts emits one
    packed row per hash range, with six bytes per shingle: the low 32 bits of its hash and its slot (the text's
    index in the block). Shingles are deduplicated within each block to avoid hot keys. Slots with matching hashes
    are then regrouped by block and counted against its per-document stats (``roster``), shuffled as a separate row.
    """
    n_bytes = docs.agg(zero_if_null(F.sum(octet_length("text")))).first()[0]
    n_ranges = max(
        _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession),
        n_bytes // _TEXT_BYTES_PER_RANGE,
    )

    def partition_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(blocks(batches)):
            yield _partition_shingles(
                block,
                TaskContext.get().partitionId() << 32 | block_index,
                width,
                n_ranges,
            )

    return (
        docs.select(
            col("doc_id").cast("long"),
            text_digest().alias("digest"),
            text_or_empty().alias("text"),
        )
        # Sort so that a retried task builds the same blocks regardless of input row order.
        .sortWithinPartitions("digest", "doc_id")
        .mapInArrow(
            partition_blocks,
            f"hash_range long, block long, hashes array<int>, slots array<short>, {_ROSTER_SCHEMA}",
        )
        .groupBy("hash_range")
        .applyInArrow(
            _filter_shared_shingles, f"block long, slots array<short>, {_ROSTER_SCHEMA}"
        )
        .groupBy("block")
        .applyInArrow(
            _count_shared_shingles,
            "doc_id long, digest binary, n_shingles long, n_shared long",
        )
    )


def _partition_shingles(
    block: pa.RecordBatch, block_id: int, width: int, n_ranges: int
) -> pa.RecordBatch:
    offsets, hashes = compute_shingle_sets(block["text"], width)
    order = np.argsort(hashes.view(np.uint64))
    slots = np.repeat(np.arange(len(block), dtype=np.int16), np.diff(offsets))
    hashes = hashes.view(np.uint64)[order]
    slots = slots[order]
    is_repeated = _is_duplicate(hashes)
    counts = [np.diff(offsets), np.bincount(slots[is_repeated], minlength=len(block))]
    doc_stats = pa.StructArray.from_arrays(
        [*block.columns[:2], *counts], ["doc_id", "digest", "n_shingles", "n_shared"]
    )

    run_starts = find_run_bounds(hashes)[:-1]
    hashes = hashes[run_starts]
    slots = np.where(is_repeated[run_starts], _NO_OWNER, slots[run_starts])
    range_ids = (
        (hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    ).astype(np.int64)
    range_offsets = np.append(find_run_bounds(range_ids), len(range_ids))
    n_output_rows = len(range_offsets) - 1
    return pa.record_batch(
        {
            "hash_range": np.append(range_ids[range_offsets[:-2]], -1 - block_id),
            "block": np.full(n_output_rows, block_id),
            "hashes": to_list_array(range_offsets, hashes.astype(np.int32)),
            "slots": to_list_array(range_offsets, slots),
            "roster": to_list_array(
                np.append(np.zeros(n_output_rows, np.int64), len(block)), doc_stats
            ),
        }
    )


def _filter_shared_shingles(parcels: pa.Table) -> pa.Table:
    (offsets, hashes), (_, slots) = flatten(parcels["hashes"]), flatten(
        parcels["slots"]
    )
    order = np.argsort(hashes)
    is_shared = np.empty(len(order), bool)
    is_shared[order] = _is_duplicate(hashes[order])
    is_shared &= slots != _NO_OWNER
    shared_slots = to_list_array(
        lengths_to_offsets(is_shared)[offsets], slots[is_shared]
    )
    return pa.table(
        {"block": parcels["block"], "slots": shared_slots, "roster": parcels["roster"]}
    )


def _count_shared_shingles(parcels: pa.Table) -> pa.Table:
    doc_stats = pa.Table.from_struct_array(parcels["roster"].combine_chunks().flatten())
    cross_block_counts = np.bincount(
        flatten(parcels["slots"])[1], minlength=len(doc_stats)
    )
    return doc_stats.drop_columns("n_shared").append_column(
        "n_shared", [doc_stats["n_shared"].to_numpy() + cross_block_counts]
    )


def _is_duplicate(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[:-1] | equals_previous[1:]
