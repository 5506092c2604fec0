"""Toxicity scoring tests. Made-up nonsense words stand in for real insults."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carestrata.llm.queries import toxicity_scores
from carestrata.llm.segments import Segment, find_maximal_segments
from carestrata.llm.tables import read_table
from carestrata.llm.toxicity import (
    DEFAULT_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.conftest import sample_dir
from tests.llm.corpora import apply_random_edits, collect_in_id_order, numbered, prose
from tests.support import to_multiset, make_df, to_tuples

INSULTS = [
    "zorg",
    "quux",
    *(
        f"wozzle{suffix}"
        for suffix in ("r", "rs", "d", "ing", "ish", "s", "dom", "head")
    ),
]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    clean = [
        f"{prose(n, 80)} wozzleby" if n % 9 == 0 else prose(n, 80) for n in range(500)
    ]
    toxic = [
        f"{prose(-n, 40)} {' '.join(rng.sample(INSULTS, 2))}, {prose(n + 0.5, 40)}"
        for n in range(1, 70)
    ]
    near_duplicates = [
        apply_random_edits(f"{toxic[0]} harmless", n, n % 2) for n in range(24)
    ]
    labels = [(doc_id, int(doc_id >= 500)) for doc_id in range(593)] + [
        (None, 1),
        (3, None),
        (510, 0),
    ]
    return fit_toxicity(
        numbered(spark, clean + toxic + near_duplicates),
        make_df(spark, labels, LABELS_SCHEMA),
    )


@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]

    def is_proper_subspan(span, other):
        return span != other and other[0] <= span[0] and span[1] <= other[1]

    def score(span):
        return prefix_sums[span[1]] - prefix_sums[span[0]]

    candidates = [
        s
        for s in spans
        if score(s) > 0
        and all(
            score(subspan) < score(s)
            for subspan in spans
            if is_proper_subspan(subspan, s)
        )
    ]
    actual = find_maximal_segments(
        Segment(i, i, prefix_sums[i], prefix_sums[i + 1])
        for i, value in enumerate(scores)
        if value > 0
    )
    assert [(s.first, s.last + 1) for s in actual] == sorted(
        s
        for s in candidates
        if not any(is_proper_subspan(s, other) for other in candidates)
    )


def test_word_score_backs_off_to_stem_without_word_level_evidence(model):
    known_score, unseen_score, harmless_score, duplicated_score = model.lexicon.scores(
        pa.array(["ZORG", "wozzlers2", "wozzleby", "harmless"])
    )
    assert (
        known_score > 3
        and unseen_score > 1
        and harmless_score < 0
        and duplicated_score == 0
    )


def test_reports_offsets_of_all_toxic_passages_in_long_text(spark, model):
    passages = ["Zorg—«quux» é wozzler", "wozzleing zorg"]
    text = f"𝔓 {prose(1, 50_000)} “{passages[0]}” {prose(2, 50_000)} {passages[1]}"
    scored_df = score_toxicity(
        numbered(spark, ["é", text, prose(3, 100_000), "quux"]), model
    )
    actual = collect_in_id_order(scored_df, "passages")[1]
    assert [text[passage["start"] : passage["end"]] for passage in actual] == passages
    assert actual[0]["p_value"] < actual[1]["p_value"] < 0.05
    assert [
        score >= DEFAULT_THRESHOLD for score in collect_in_id_order(scored_df, "score")
    ] == [False, True, False, True]


def test_same_passage_scores_lower_in_longer_text(spark, model):
    docs = numbered(spark, [f"zorg {prose(0, n_words)}" for n_words in (5, 5000)])
    short_text_score, long_text_score = collect_in_id_order(
        score_toxicity(docs, model), "score"
    )
    assert short_text_score > long_text_score


def test_edge_case_rows_score_low_and_pass_filter_unchanged(
    spark, odd_docs, odd_rows, model
):
    scores = [
        score
        for (score,) in to_tuples(
            score_toxicity(odd_docs, model, keep=["score"]).select("score")
        )
    ]
    assert len(scores) == len(odd_rows) and 0 < min(scores) <= max(scores) < 0.05
    with_toxic_df = odd_docs.unionByName(
        numbered(spark, ["zorg quux"]), allowMissingColumns=True
    )
    assert to_multiset(drop_toxic(with_toxic_df, model)) == to_multiset(odd_docs)


def test_scores_are_zero_without_toxic_training_examples(spark, odd_docs):
    model = fit_toxicity(
        odd_docs,
        make_df(spark, [(0, 0), (50, 0), (51, 0), (777, 1)], LABELS_SCHEMA),
        training_rows=3,
    )
    assert set(to_multiset(score_toxicity(odd_docs, model).select("score"))) == {(0.0,)}


def test_classifies_held_out_sample_documents(spark):
    large_dir = sample_dir("sf0.1")
    scored_df = toxicity_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        scored_df.filter("held_out").select("toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )
