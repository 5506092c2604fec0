import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from carestrata.llm.lattice import Lattice, WindowedLattice, PieceTrie, iter_lattices
from carestrata.llm.lm_scoring import Unigrams, score_documents
from carestrata.llm.queries import document_likelihoods
from carestrata.llm.tables import read_table
from carestrata.llm.word_sums import hash_words
from tests.llm.corpora import (
    collect_in_id_order,
    numbered,
    prose,
    make_unigram_model,
    reference_split_words,
)
from tests.support import count_shuffled_rows, to_tuples

PIECES = (
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    "é".encode(),
    "éa".encode(),
)
WEIGHTS = np.random.default_rng(0).random(len(PIECES) + 1) + 0.1
TINY_MODEL = Unigrams(PIECES, np.log(WEIGHTS / WEIGHTS.sum()))


def segmentations(remaining):
    if not remaining:
        return [[]]
    suffixes = (
        (piece_id, remaining[len(piece) :])
        for piece_id, piece in enumerate(PIECES)
        if remaining.startswith(piece)
    )
    return [
        [piece_id, *path]
        for piece_id, suffix in suffixes
        for path in segmentations(suffix)
    ]


def plain_marginal(word, probs):
    return sum(probs[path].prod() for path in segmentations(f" {word}".encode()))


def plain_uses(word_counts, probs):
    piece_counts = np.zeros(len(probs))
    for word, count in word_counts.items():
        for path in segmentations(f" {word}".encode()):
            np.add.at(
                piece_counts,
                path,
                count * probs[path].prod() / plain_marginal(word, probs),
            )
    return piece_counts


def plain_base(texts, training_texts):
    """Return (n_tokens, n_known, train_tokens, base_score) for each text."""
    counts = Counter(
        token
        for text in training_texts
        for token in [*reference_split_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_text = [
        [counts[token] for token in [*reference_split_words(text), None]]
        for text in texts
    ]
    scores = [
        sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts)
        for token_counts in counts_per_text
    ]
    return [
        (len(token_counts), sum(map(bool, token_counts)), counts.total(), score)
        for token_counts, score in zip(counts_per_text, scores)
    ]


@given(st.lists(st.text("abé", max_size=6), min_size=1, max_size=4, unique=True))
def test_forward_backward_matches_brute_force(words):
    lattice = Lattice(PieceTrie(PIECES), pa.array([f" {word}" for word in words]))
    probs = np.exp(TINY_MODEL.log_probs)
    counts = np.arange(1, len(words) + 1)
    assert lattice.log_marginals(TINY_MODEL.log_probs) == pytest.approx(
        [math.log(plain_marginal(w, probs)) for w in words]
    )
    assert lattice.expected_uses(TINY_MODEL.log_probs, counts) == pytest.approx(
        plain_uses(dict(zip(words, counts)), probs)
    )


def test_scores_megabyte_word_without_underflow_or_truncation():
    probs = np.exp(TINY_MODEL.log_probs)
    unit_log_prob = math.log(plain_marginal("xabab", probs) / plain_marginal("", probs))
    actual = Lattice(PieceTrie(PIECES), pa.array(["xabab" * 200_000])).log_marginals(
        TINY_MODEL.log_probs
    )
    assert actual == pytest.approx([200_000 * unit_log_prob])


@given(
    st.lists(st.text("abéx", max_size=60), min_size=1, max_size=4), st.integers(1, 20)
)
def test_windowed_lattices_match_full_lattice(words, window_bytes):
    trie = PieceTrie(PIECES)
    prefixed_words = pa.array([f" {word}" for word in words])
    counts = np.arange(1, len(words) + 1)
    full_lattice = Lattice(trie, prefixed_words)
    lattices = list(iter_lattices(trie, prefixed_words, window_bytes))
    marginals = np.concatenate(
        [lattice.log_marginals(TINY_MODEL.log_probs) for _, lattice in lattices]
    )
    piece_counts = sum(
        lattice.expected_uses(TINY_MODEL.log_probs, counts[rows])
        for rows, lattice in lattices
    )
    assert marginals == pytest.approx(full_lattice.log_marginals(TINY_MODEL.log_probs))
    assert piece_counts == pytest.approx(
        full_lattice.expected_uses(TINY_MODEL.log_probs, counts)
    )


@pytest.mark.parametrize("unit", [b"ab", b"xabab"])
def test_peak_memory_does_not_scale_with_word_length(unit):
    def measure_peak_memory(n_bytes):
        lattice = WindowedLattice(
            PieceTrie(PIECES), unit * (n_bytes // len(unit)), 1000
        )
        tracemalloc.start()
        try:
            piece_counts = lattice.expected_uses(TINY_MODEL.log_probs, np.ones(1))
            assert piece_counts[:-1] @ [
                len(piece) for piece in PIECES
            ] == pytest.approx(n_bytes)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(20_000) < 1.5 * measure_peak_memory(2_000)


def test_unigram_score_marginalizes_over_segmentations(spark):
    probs = {"▁": 0.3, "a": 0.25, "b": 0.2, "▁a": 0.15, "ab": 0.1 - 1e-9, "z": 1e-9}
    unigrams = Unigrams.of(make_unigram_model(probs))
    empty_score, word_score = collect_in_id_order(
        score_documents(numbered(spark, ["", "AB"]), unigrams, passes=0), "score"
    )
    paths = [["▁", "a", "b"], ["▁a", "b"], ["▁", "ab"]]
    assert 10 ** (word_score - empty_score) == pytest.approx(
        sum(math.prod(map(probs.get, path)) for path in paths), rel=1e-5
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("broadcast_words", [0, 3])
def test_scores_match_reference_model_fit_on_training_rows(spark, broadcast_words):
    texts = ["abab ab\nAB éa", "ab ba ab", None, "abab x", "held out: ab baba"]
    probs = np.exp(TINY_MODEL.log_probs)
    piece_counts = plain_uses(
        Counter(word for text in texts[:4] for word in reference_split_words(text)),
        probs,
    ) + probs * len(probs)
    piece_counts[-1] += 4
    fitted_probs = piece_counts / piece_counts.sum()
    expected = [
        math.log10(
            fitted_probs[-1]
            * math.prod(
                plain_marginal(w, fitted_probs) for w in reference_split_words(text)
            )
        )
        for text in texts
    ]

    docs = numbered(spark, texts)
    scored_df = score_documents(
        docs, TINY_MODEL, col("doc_id") < 4, passes=1, broadcast_words=broadcast_words
    )
    rows = np.array(sorted(to_tuples(scored_df)))
    assert rows[:, -1] == pytest.approx(expected)
    assert rows[:, 1:-1] == pytest.approx(np.array(plain_base(texts, texts[:4])))


@pytest.mark.usefixtures("at_scale")
def test_rare_words_are_not_shuffled_once_per_occurrence(spark):
    texts = [
        " ".join(f"w{(n * 7 + position) ** 2 % 4001}" for position in range(5000))
        for n in range(40)
    ]
    rows = []

    def collect_scores():
        rows.extend(
            sorted(
                to_tuples(
                    score_documents(
                        numbered(spark, texts), TINY_MODEL, passes=0, broadcast_words=0
                    )
                )
            )
        )

    assert count_shuffled_rows(spark, collect_scores) < 40 * 5000 / 2
    assert np.array(rows)[:, 1:-1] == pytest.approx(
        np.array(plain_base(texts, texts)), rel=1e-12
    )


def test_hash_collisions_do_not_affect_scores(spark):
    word = f"a{'x' * 63}b"
    colliding_word = f"b{'x' * 63}a"
    texts = [f"{word} {word} a a a", f"{colliding_word} a\0", "a\0\0 a"]
    assert (
        len(set(hash_words(pa.array([word, colliding_word, "a", "a\0", "a\0\0"])))) == 2
    )
    rows = np.array(
        sorted(to_tuples(score_documents(numbered(spark, texts), TINY_MODEL, passes=0)))
    )
    assert rows[:, 1:-1] == pytest.approx(np.array(plain_base(texts, texts)))


def test_training_improves_likelihood_of_held_out_text_but_not_noise(
    spark, piece_model
):
    docs = numbered(
        spark,
        [
            prose("held out", 300),
            "qx7#vw zz9%kj " * 100,
            *(prose(n, 300) for n in range(300)),
        ],
    )
    unigrams = Unigrams.of(piece_model)
    assert np.exp(unigrams.log_probs).sum() == pytest.approx(1)
    scored_dfs = (
        score_documents(docs, unigrams, col("doc_id") > 1, passes=passes)
        for passes in (0, 2)
    )
    before, after = (collect_in_id_order(df, "score") for df in scored_dfs)
    assert after[0] > 0.8 * before[0] and after[1] / 1400 < 2 * after[0] / len(
        prose("held out", 300)
    )


def test_scores_every_edge_case_row(odd_docs, odd_rows):
    rows = to_tuples(
        score_documents(
            odd_docs,
            TINY_MODEL,
            col("doc_id") != 51,
            keep=["text", "score"],
            broadcast_words=50,
        )
    )
    training_texts = [row[1] for row in odd_rows if row[0] not in (51, None)]
    assert Counter(row[0] for row in rows) == Counter(row[1] for row in odd_rows)
    expected = plain_base([row[0] for row in rows], training_texts)
    assert np.array([row[1:-1] for row in rows]) == pytest.approx(np.array(expected))
    assert all(-math.inf < row[-1] < 0 for row in rows)


def test_sample_document_base_scores_match_reference(spark, small_dir):
    docs = sorted(
        to_tuples(read_table(spark, small_dir, "documents").select("doc_id", "text"))
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs]
    expected = plain_base(
        [text for _, text in docs],
        [text for (_, text), is_held_out in zip(docs, held_out) if not is_held_out],
    )
    rows = sorted(to_tuples(document_likelihoods(spark, small_dir)))
    assert [row[1] for row in rows] == held_out
    assert np.array([row[2:-1] for row in rows]) == pytest.approx(
        np.array(expected), rel=1e-12
    )
