"""Document likelihood under a subword unigram model, marginalised over all segmentations.

The pieces come from an existing vocabulary and stay fixed. Their probabilities are initialised from the
vocabulary's scores and refined on the training text by expectation maximisation (EM; Kudo, "Subword
regularization", 2018).

No piece spans two words, so a document's marginal probability is the product of those of its words and its end
token. Each distinct word in the corpus therefore needs only one lattice evaluation. Scores of the most frequent
words are then broadcast, and those of rare words are looked up in bulk with a shuffle (see ``word_sums``).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, signum, struct

from carestrata.functions.nulls import zero_if_null
from carestrata.functions.quoting import sql_name
from carestrata.llm.blocks import blocks, map_texts, text_or_empty
from carestrata.llm.lattice import Lattice, WindowedLattice, PieceTrie, iter_lattices
from carestrata.llm.piece_encoding import WORD_START_MARKER, PieceModel
from carestrata.llm.tokens import split_words
from carestrata.llm.word_sums import sum_over_words, hash_words
from carestrata.storage.scratch import materialize

SMOOTHING = 0.1
BROADCAST_WORDS = 1 << 19
# The end-of-text token is counted as a word. The empty string is a safe sentinel because no real word is empty.
_END_TOKEN = ""
_LATTICE_BYTES = 1 << 17
_SUM_COLUMNS = ("n_known", "base_score", "score")
_RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


@dataclass(frozen=True)
class Unigrams:
    """Unigram model over byte pieces, with a space as word marker. The last ``log_probs`` entry is the end token's."""

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> "Unigrams":
        """Build unigrams from the model's pieces, adding every single byte so that any word can be segmented.

        Unigram model scores are log probabilities. BPE model scores are integers (the negated merge ranks)
        and are converted to probabilities using Zipf's law.
        """
        processor = model.processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            i
            for i in range(processor.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in piece_ids])
        if np.all(scores == np.round(scores)):
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 1.0)
        piece_scores = {bytes([byte]): scores.min() for byte in range(256)}
        piece_scores.update(
            zip(
                (
                    processor.id_to_piece(i).replace(WORD_START_MARKER, " ").encode()
                    for i in piece_ids
                ),
                scores,
            )
        )
        log_weights = np.array([*piece_scores.values(), scores.min()])
        return cls(tuple(piece_scores), log_weights - np.logaddexp.reduce(log_weights))


def score_documents(
    docs: DataFrame,
    unigrams: Unigrams,
    learn_from: Column | None = None,
    keep: Sequence[str] = ("doc_id",),
    passes: int = 2,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return each row's ``keep`` columns and log10 probability, training on the rows where ``learn_from`` is true.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended. ``score`` is
    the lattice marginal after ``passes`` EM iterations; with zero passes, the vocabulary's own scores apply.
    ``base_score`` comes from a whole-word baseline with additive smoothing of 0.1. ``n_known`` counts how many
    of the text's ``n_tokens`` occur among the ``train_tokens``.

    Null and empty texts contain only the end token. Training uses all rows by default and excludes those where
    ``learn_from`` is null. Long texts and words are not truncated. Duplicate rows and null ids are counted and
    scored normally. Without training rows the vocabulary's own scores apply, and empty input returns no rows.
    """
    word_counts = materialize(
        count_words(docs, lit(True) if learn_from is None else learn_from)
    )
    train_words = word_counts.filter(col("train_uses") > 0)
    n_train, n_distinct = train_words.agg(
        zero_if_null(F.sum("train_uses")), count("*")
    ).first()
    for _ in range(passes):
        unigrams = run_em_step(unigrams, train_words)
    base_score = log10(
        (col("train_uses") + SMOOTHING) / (n_train + SMOOTHING * (n_distinct + 1))
    )
    word_scores = materialize(
        _with_marginals(word_counts, unigrams).select(
            "token",
            "uses",
            "hash",
            signum("train_uses").alias("n_known"),
            base_score.alias("base_score"),
            "score",
        )
    )
    keep_columns = [
        sql_name(name) for name in keep if name.lower() not in _RESULT_COLUMNS
    ]
    packed_docs = docs.select(
        struct(lit(n_train).cast("long").alias("train_tokens"), *keep_columns).alias(
            "row"
        ),
        "text",
    )
    end_scores = word_scores.filter(
        col("token") == _END_TOKEN
    ).first() or dict.fromkeys(_SUM_COLUMNS, 0.0)
    total_columns = (col("n_words") + 1).alias("n_tokens"), *(
        (col(name) + end_scores[name]).alias(name) for name in _SUM_COLUMNS
    )
    doc_scores = sum_over_words(
        packed_docs, word_scores, _SUM_COLUMNS, broadcast_words
    ).select("row.*", *total_columns)
    return doc_scores.withColumn("n_known", col("n_known").cast("long")).select(
        *keep_columns, *_RESULT_COLUMNS
    )


def count_words(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Count each distinct ``token`` across all rows (``uses``) and across training rows (``train_uses``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block["text"])
            is_train = block["is_marked"].to_numpy(zero_copy_only=False)
            train_codes = words.codes[np.repeat(is_train, words.counts)]
            columns = {
                "token": pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])]),
                "uses": np.append(np.bincount(words.codes), len(block)),
                "train_uses": np.append(
                    np.bincount(train_codes, minlength=len(words.distinct)),
                    is_train.sum(),
                ),
            }
            yield pa.record_batch(columns)

    return (
        docs.select(
            learn_from.eqNullSafe(True).alias("is_marked"),
            text_or_empty().alias("text"),
        )
        .mapInArrow(count_partition, "token string, uses long, train_uses long")
        .groupBy("token")
        .agg(F.sum("uses").alias("uses"), F.sum("train_uses").alias("train_uses"))
    )


def run_em_step(unigrams: Unigrams, word_counts: DataFrame) -> Unigrams:
    """Run one expectation maximisation step over a DataFrame of ``token`` and ``train_uses``."""
    trie = PieceTrie(unigrams.pieces)
    log_probs = unigrams.log_probs

    def compute_expected_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            counts = batch["train_uses"].to_numpy()
            is_end = _is_end_token(batch["token"])
            piece_counts[-1] += counts[is_end].sum()
            for rows, lattice in _iter_word_lattices(trie, batch["token"]):
                piece_counts += lattice.expected_uses(
                    log_probs, np.where(is_end[rows], 0, counts[rows])
                )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = word_counts.select("token", "train_uses").mapInArrow(
        compute_expected_counts, "piece long, uses double"
    )
    piece_ids, piece_counts = (
        partial_counts.groupBy("piece").sum("uses").toArrow().columns
    )
    # Use the previous probabilities as a prior, with a total weight of one count per piece, so none drops to zero.
    weights = np.exp(log_probs) * len(log_probs)
    weights[piece_ids.to_numpy()] += piece_counts.to_numpy()
    return replace(unigrams, log_probs=np.log(weights / weights.sum()))


def _with_marginals(words: DataFrame, unigrams: Unigrams) -> DataFrame:
    trie = PieceTrie(unigrams.pieces)
    log_probs = unigrams.log_probs

    def compute_marginals(tokens: pa.Array) -> list[np.ndarray]:
        log_marginals = np.concatenate(
            [
                lattice.log_marginals(log_probs)
                for _, lattice in _iter_word_lattices(trie, tokens)
            ]
        )
        return [
            np.where(_is_end_token(tokens), log_probs[-1], log_marginals) / log(10),
            hash_words(tokens),
        ]

    return map_texts(
        words,
        compute_marginals,
        "score double, hash int",
        words.columns,
        column="token",
    )


def _iter_word_lattices(
    trie: PieceTrie, words: pa.Array
) -> Iterator[tuple[slice, Lattice | WindowedLattice]]:
    return iter_lattices(trie, pc.utf8_replace_slice(words, 0, 0, " "), _LATTICE_BYTES)


def _is_end_token(tokens: pa.Array) -> np.ndarray:
    return pc.binary_length(tokens).to_numpy() == 0
