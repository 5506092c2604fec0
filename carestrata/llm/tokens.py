"""Tokenize blocks of texts and find the most frequent tokens in a corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, regexp_count

from carestrata.llm.blocks import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_COMMON_TOKEN_LENGTH = 48


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a block of texts, in order. Text ``i`` has ``codes[bounds[i] : bounds[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray
    end_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def rows_in(self, table: pa.Table) -> np.ndarray:
        """Return each distinct token's row index in a large lookup table, or -1. Hashes the smaller side."""
        token_indices = places_in(table["token"], self.distinct)
        row_indices = np.full(len(self.distinct), -1)
        row_indices[token_indices[token_indices >= 0]] = np.flatnonzero(
            token_indices >= 0
        )
        return row_indices


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def tokenize_by_mask(
    data: np.ndarray, text_offsets: np.ndarray, token_mask: np.ndarray
) -> Tokens:
    """Return one token per contiguous run of bytes selected by ``token_mask``. Tokens never span two texts."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = token_mask[1:] & token_mask[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(token_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(token_mask & ~is_continuation[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[token_mask]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.string())
    return Tokens(
        distinct,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def split_words(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    return tokenize_by_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def places_in(tokens: pa.Array | pa.ChunkedArray, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each token in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(tokens, value_set=vocabulary).fill_null(-1).to_numpy()


def most_common_tokens(token_counts: DataFrame, limit: int) -> DataFrame:
    """Filter a materialized table of ``token`` and ``uses`` to its most frequent tokens, for broadcasting.

    Returns at most ``limit`` tokens of at most ``MAX_COMMON_TOKEN_LENGTH`` bytes each. The frequency cutoff comes
    from a histogram of the counts, which has at most sqrt(2n) rows for n total token occurrences.
    """
    short_tokens = token_counts.filter(octet_length("token") <= MAX_COMMON_TOKEN_LENGTH)
    histogram = (
        short_tokens.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    excluded_counts = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    return (
        short_tokens.filter(col("uses") > int(excluded_counts[0]))
        if len(excluded_counts)
        else short_tokens
    )
