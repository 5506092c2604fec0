"""Word log-odds between toxic and clean documents, with Dirichlet priors.

A word's prior is the posterior of its longest significant stem, and a stem's prior is the toxic base rate (after
Monroe, Colaresi and Quinn, "Fightin' words", 2008). A rare variant of an insult therefore scores like its stem,
while the counts of a common harmless word outweigh its stem's prior. Each distinct word contributes equally to its
stems, so a single insult, however frequent, does not affect other words with the same prefix.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    max_by,
    pmod,
    transform,
)

from carestrata.functions.nulls import zero_if_null
from carestrata.llm.blocks import blocks, lengths_to_offsets, find_run_bounds
from carestrata.llm.tokens import (
    Tokens,
    most_common_tokens,
    places_in,
    tokenize_by_mask,
    utf8_bytes,
)
from carestrata.storage.scratch import materialize

PRIOR_WEIGHT = 1.0
MAX_ENTRIES = 100_000
_STEM_LENGTHS = range(3, 9)
# Minimum toxic documents per stem, so one long document in a rare language cannot dominate that language's stems.
_MIN_SUPPORT = 3
_COUNTS_SCHEMA = "token string, uses long, toxic long, witnesses long"
# Suffix that marks an entry as a stem; it never occurs in a word.
_STEM_MARKER = "-"
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with their (clean, toxic) counts. Out-of-vocabulary terms score as neutral."""

    entries: pa.Array
    counts: np.ndarray
    prior_counts: np.ndarray
    general_log_odds: float

    def scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-odds relative to the baseline, falling back to its longest known stem."""
        clean, toxic = (self.counts + self.prior_counts).T
        log_odds = np.log(toxic / clean) - self.general_log_odds
        scores = np.zeros(len(words))
        for forms in _iter_word_forms(words):
            indices = places_in(forms, self.entries)
            scores[indices >= 0] = log_odds[indices[indices >= 0]]
        return scores

    def without_example(self, is_toxic: bool) -> "Lexicon":
        """Return a leave-one-out lexicon for scoring the words of a training document with the given label."""
        return replace(
            self, counts=np.maximum(self.counts - [not is_toxic, is_toxic], 0)
        )


def tokenize_alphanumeric(texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return alphanumeric tokens, plus the byte buffer and text boundaries that their offsets refer to.

    The buffer may differ from the original bytes, but code point offsets are preserved.
    """
    data, bounds = utf8_bytes(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    )
    return tokenize_by_mask(data, bounds, _IS_WORD_BYTE[data]), data, bounds


def fit_lexicon(
    examples: DataFrame, prior: float = PRIOR_WEIGHT, max_entries: int = MAX_ENTRIES
) -> Lexicon:
    """Fit a lexicon on a materialized DataFrame with non-null ``text`` and ``is_toxic`` columns.

    Words are counted once per document. ``prior`` is a pseudocount, in documents for words and in distinct words
    for stems. A word or stem is significant if its toxic rate is higher than expected by chance, allowing for
    multiple comparisons. The lexicon contains up to ``max_entries`` significant stems, and up to ``max_entries``
    words that are significant or have a significant stem. It is empty unless both classes are present.
    """
    word_counts = materialize(_aggregate_word_counts(examples))
    n_total, n_toxic, n_tested = word_counts.agg(
        F.sum("uses"), F.sum("toxic"), count_if(col("uses") > 2)
    ).first()
    if not n_toxic or n_toxic == n_total:
        return Lexicon(
            pa.array([], pa.string()), np.zeros((0, 2)), np.zeros((0, 2)), 0.0
        )
    base_rate = n_toxic / n_total
    is_significant = (col("toxic") > base_rate * col("uses")) & (
        _log_likelihood_ratio(base_rate) > log(n_tested + 1)
    )

    stemmed = word_counts.withColumn("stem", explode(_stems(col("token"))))
    contributions = stemmed.withColumns(
        {"token": col("stem"), "uses": lit(1), "toxic": col("toxic") / col("uses")}
    )
    stems = _totals(contributions).filter(
        is_significant & (bit_count("witnesses") >= _MIN_SUPPORT)
    )
    stems = most_common_tokens(materialize(stems), max_entries)
    stem_rates = stems.select(
        "token", (col("toxic") + prior * base_rate) / (col("uses") + prior)
    ).toDF("stem", "rate")

    vocab = materialize(
        stemmed.join(broadcast(stem_rates), "stem")
        .unionByName(word_counts.filter(is_significant), allowMissingColumns=True)
        .groupBy(*word_counts.columns)
        .agg(max_by("rate", F.length("stem")).alias("stem_rate"))
    )
    vocab = most_common_tokens(vocab, max_entries).unionByName(
        stems, allowMissingColumns=True
    )
    entries, *stats = (
        vocab.select("token", "uses", "toxic", coalesce("stem_rate", lit(base_rate)))
        .toArrow()
        .columns
    )
    total, toxic, prior_rates = (column.to_numpy() for column in stats)
    counts = np.column_stack([total - toxic, toxic])
    prior_counts = prior * np.column_stack([1 - prior_rates, prior_rates])
    return Lexicon(
        entries.combine_chunks(), counts, prior_counts, log(base_rate / (1 - base_rate))
    )


def _aggregate_word_counts(examples: DataFrame) -> DataFrame:
    # Each toxic document hashes to one of 64 bits, so a stem's popcount is a lower bound on its document support.
    doc_bit = call_function(
        "shiftleft", col("is_toxic").cast("long"), pmod(F.hash("text"), lit(64))
    )
    return _totals(
        examples.select(doc_bit.alias("witness"), "text").mapInArrow(
            _count_words, _COUNTS_SCHEMA
        )
    )


def _totals(counts: DataFrame) -> DataFrame:
    sums = F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    return counts.groupBy("token").agg(*sums, bit_or("witnesses").alias("witnesses"))


def _stems(word: Column) -> Column:
    lengths = F.filter(lit(list(_STEM_LENGTHS)), lambda length: length < F.length(word))
    return transform(
        lengths, lambda length: concat(left(word, length), lit(_STEM_MARKER))
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a row's observed toxic rate against the base rate."""

    def term(observed: Column, expected_rate: float) -> Column:
        return zero_if_null(observed * F.log(observed / (col("uses") * expected_rate)))

    return term(col("toxic"), base_rate) + term(
        col("uses") - col("toxic"), 1 - base_rate
    )


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield lowercase stems by increasing length, then lowercase words. A stem is null unless its word is longer."""
    words = pc.utf8_lower(words)
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), _STEM_MARKER, ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)
    yield words


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = tokenize_alphanumeric(block["text"])[0]
        lowercased = pc.utf8_lower(words.distinct).dictionary_encode()
        word_doc_keys = np.sort(
            lowercased.indices.to_numpy().astype(np.int64)[words.codes] * len(block)
            + words.owners
        )
        codes, doc_indices = np.divmod(
            word_doc_keys[find_run_bounds(word_doc_keys)[:-1]], len(block)
        )
        bits = block["witness"].to_numpy()[doc_indices]
        bounds = find_run_bounds(codes)
        counts = (
            np.diff(bounds),
            np.diff(lengths_to_offsets(bits != 0)[bounds]),
            np.bitwise_or.reduceat(bits, bounds[:-1]),
        )
        yield pa.record_batch(
            [lowercased.dictionary, *counts],
            names=["token", "uses", "toxic", "witnesses"],
        )
