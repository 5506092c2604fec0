"""Toxicity detection using maximal-scoring segments of per-word log-odds.

Averaging word scores would dilute a single abusive sentence in a long text, and summing them would flag any text
that is long enough. Instead, a linear scan finds every maximal segment, and extreme-value theory gives the
probability that a clean text of the same length contains one scoring as high (Karlin and Altschul, 1990). The
surprisal (-log p) of the significant passages is summed and calibrated to a probability by logistic regression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bool_or,
    broadcast,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    size,
    struct,
    transform,
    when,
)

from carestrata.functions.nulls import zero_if_null
from carestrata.functions.quoting import sql_name
from carestrata.llm.blocks import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    text_or_empty,
)
from carestrata.llm.lexicon import Lexicon, fit_lexicon, tokenize_alphanumeric
from carestrata.llm.segments import Segment, find_maximal_segments
from carestrata.llm.selection import bounded_sample
from carestrata.llm.shingles import compute_shingle_sets
from carestrata.storage.scratch import materialize, scratch_scope

DEFAULT_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 200_000
SIGNIFICANCE_LEVEL = 0.05
# Per-word penalty and minimum segment score, both in natural log-odds.
_WORD_COST, _FLOOR = 0.25, 1.0
# Scores are summed as integer multiples of this unit, so a row's result does not depend on neighbouring rows.
_SCORE_UNIT = 1e-3
# Precision of the Gaussian prior on the logistic regression weights (standard deviation 10).
_PRIOR_PRECISION = 0.01
_RESULT_COLUMNS = ("n_words", "passages", "score")


@dataclass(frozen=True)
class TailDistribution:
    """Segment scores in clean text: ``rate`` segments per word exceed the minimum, with exponential ``decay``."""

    rate: float
    decay: float

    def surprise(self, score: Column, n_words: Column) -> Column:
        """Return the negative log Gumbel p-value of a segment score in a clean text of ``n_words`` words."""
        log_expected = F.log(n_words * self.rate) - self.decay * (score - _FLOOR)
        return -when(log_expected < -20, log_expected).otherwise(
            F.log(-expm1(-exp(log_expected)))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the tail distribution of segment scores in clean text, and logistic calibration parameters."""

    lexicon: Lexicon
    tail: TailDistribution
    slope: float
    intercept: float


@scratch_scope()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    At most ``training_rows`` labelled ids are sampled by hash. Null ids and labels are ignored, and an id with
    both labels is treated as toxic. Exact duplicates and most near-duplicates count once, so their harmless words
    are not learned as toxic. Calibration uses leave-one-out word counts. With no toxic examples every text
    scores 0, and with only toxic examples every text scores nearly 1.
    """
    examples = materialize(_build_training_examples(docs, labels, training_rows))
    lexicon = fit_lexicon(examples)
    clean, toxic = (
        _scan(
            examples.filter(col("is_toxic") == label),
            lexicon.without_example(label),
            ["is_toxic"],
        )
        for label in (False, True)
    )
    scanned = materialize(clean.union(toxic))

    excess = aggregate(
        "passages", lit(0.0), lambda acc, passage: acc + passage["log_odds"] - _FLOOR
    )
    smoothed_sums = (
        zero_if_null(F.sum(column)) + 1
        for column in (size("passages"), excess, "n_words")
    )
    n_segments, total_excess, n_words = (
        scanned.filter(~col("is_toxic")).agg(*smoothed_sums).first()
    )
    tail = TailDistribution(rate=n_segments / n_words, decay=n_segments / total_excess)

    histogram = (
        _with_passage_significance(scanned, tail)
        .groupBy(F.round(_log_evidence(), 3).alias("evidence"), "is_toxic")
        .count()
    )
    observed = histogram.toArrow().sort_by(
        [("evidence", "ascending"), ("is_toxic", "ascending")]
    )
    return ToxicityModel(
        lexicon,
        tail,
        *_fit_logistic_curve(*(column.to_numpy() for column in observed.columns)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns, ``n_words``, significant ``passages`` and a ``score`` from 0 to 1.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``. The score depends
    only on the text, so identical texts score the same even with different or null ids. Null and empty texts score
    like any text with no toxic words. Long texts are not truncated, and an empty input returns no rows.
    """
    passthrough_columns = [name for name in keep if name.lower() not in _RESULT_COLUMNS]
    scored = _with_passage_significance(
        _scan(docs, model.lexicon, passthrough_columns), model.tail
    )
    significant = transform(
        F.filter(
            "passages", lambda passage: passage["surprise"] >= -log(SIGNIFICANCE_LEVEL)
        ),
        lambda passage: passage.withField(
            "p_value", exp(-passage["surprise"])
        ).dropFields("surprise"),
    )
    score = 1 / (1 + exp(-model.slope * _log_evidence() - model.intercept))
    return scored.select(
        *map(sql_name, passthrough_columns),
        "n_words",
        significant.alias("passages"),
        score.alias("score"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`score_toxicity` score is below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(
        docs.select(struct("*").alias("row"), "text"), model, keep=["row"]
    )
    return scored.filter(col("score") < threshold).select("row.*")


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(
            bool_or(col("toxic").cast("boolean")).alias("is_toxic")
        )
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(bounded_sample(doc_labels, "doc_id", limit)), "doc_id"
    )

    def compute_minhash(texts: pa.Array) -> list[np.ndarray]:
        offsets, hashes = compute_shingle_sets(texts)
        return [np.where(np.diff(offsets) > 0, np.append(hashes, 0)[offsets[:-1]], 0)]

    sketched = map_texts(labelled, compute_minhash, "sketch long", ["is_toxic", "text"])
    return (
        sketched.groupBy("sketch", "is_toxic")
        .agg(F.max("text").alias("text"))
        .drop("sketch")
    )


def _scan(docs: DataFrame, lexicon: Lexicon, keep: Sequence[str]) -> DataFrame:
    """Compute each text's ``n_words`` and ``passages``, the maximal segments that score at least ``_FLOOR``."""

    def scan_batch(texts: pa.Array) -> list:
        words, data, text_offsets = tokenize_alphanumeric(texts)
        scores = np.round(
            (lexicon.scores(words.distinct) - _WORD_COST) / _SCORE_UNIT
        ).astype(np.int64)[words.codes]
        prefix_sums = lengths_to_offsets(scores)
        indices = np.flatnonzero(scores > 0)
        candidates = list(
            map(
                Segment,
                *(
                    arr.tolist()
                    for arr in (
                        indices,
                        indices,
                        prefix_sums[indices],
                        prefix_sums[indices + 1],
                    )
                ),
            )
        )
        segments_by_text = [
            [
                seg
                for seg in find_maximal_segments(candidates[start:end])
                if (seg.after - seg.before) * _SCORE_UNIT >= _FLOOR
            ]
            for start, end in pairwise(np.searchsorted(indices, words.bounds).tolist())
        ]
        counts = [len(segments) for segments in segments_by_text]
        first, last, before, after = (
            np.array(
                [seg for segments in segments_by_text for seg in segments], np.int64
            )
            .reshape(-1, 4)
            .T
        )

        continuation_bytes = np.flatnonzero(data >> 6 == 2)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                np.repeat(text_offsets[:-1], counts),
                words.first_bytes[first],
                words.end_bytes[last],
            )
        )
        fields = {
            "start": start - text_start,
            "end": end - text_start,
            "log_odds": (after - before) * _SCORE_UNIT,
        }
        return [
            words.counts,
            to_list_array(
                lengths_to_offsets(counts),
                pa.StructArray.from_arrays(fields.values(), list(fields)),
            ),
        ]

    return map_texts(
        docs,
        scan_batch,
        "n_words long, passages array<struct<start long, end long, log_odds double>>",
        keep,
    )


def _with_passage_significance(scanned: DataFrame, tail: TailDistribution) -> DataFrame:
    def add_surprisal(passage: Column) -> Column:
        return passage.withField(
            "surprise", tail.surprise(passage["log_odds"], col("n_words"))
        )

    return scanned.withColumn("passages", transform("passages", add_surprisal))


def _log_evidence() -> Column:
    """Return log1p of the significant passages' total surprisal, or of the maximum if none is significant."""
    surprisals = col("passages.surprise")
    significant = F.filter(surprisals, lambda x: x >= -log(SIGNIFICANCE_LEVEL))
    total = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
    return log1p(greatest(total, array_max(surprisals)))


def _fit_logistic_curve(
    evidence: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic slope and intercept. A weak Gaussian prior keeps them finite under perfect separation."""
    if not is_toxic.any():
        return 0.0, -np.inf
    features = np.column_stack([evidence, np.ones(len(evidence))])

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds) - is_toxic * log_odds
        ) @ counts + _PRIOR_PRECISION * weights @ weights / 2

    weights = np.zeros(2)
    for _ in range(100):
        predicted = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T @ (
            features * (counts * predicted * (1 - predicted))[:, None]
        ) + _PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (counts * (is_toxic - predicted)) - _PRIOR_PRECISION * weights,
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])
