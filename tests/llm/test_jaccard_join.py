import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carestrata.llm.blocks import flatten
from carestrata.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from carestrata.llm.shingles import compute_shingle_stats, compute_shingle_sets
from carestrata.llm.tiles import (
    compute_bitmap_signatures,
    overlap_upper_bounds,
    find_tile_links,
)
from tests.llm.corpora import (
    apply_random_edits,
    collect_in_id_order,
    numbered,
    plain_components,
    plain_links,
    prose,
    shingles,
)
from tests.support import to_multiset, to_tuples

ELEMENT_STRATEGY = st.integers(-6, 6).map(lambda n: n * 2**59 + n % 3)
SETS_STRATEGY = st.lists(
    st.sets(ELEMENT_STRATEGY, min_size=1).map(sorted), min_size=1, max_size=9
)


def make_near_duplicate_texts():
    """Build dense, borderline, star and chain clusters, plus texts of increasing length and texts sharing a passage."""
    dense, borderline, star, passage = (
        prose(name, 100) for name in ("dense", "loose", "star", "passage")
    )
    texts = [apply_random_edits(dense, n, 1) for n in range(40)] + [
        apply_random_edits(borderline, n, 2 + n % 2) for n in range(60)
    ]
    texts += [apply_random_edits(star, n, 2) for n in range(30)] + [
        star,
        star.upper(),
        f" {star}\n",
    ]
    chain_words = prose("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        prose("growing", length)
        for length in (7, 8, 10, 13, 16, 20, 34, 44, 100, 132, 176)
    ]
    texts += [f"{passage} {prose(n, n)}" for n in range(5, 45)] + [
        prose(("alone", n), 3 * n) for n in range(1, 20)
    ]
    texts = list(dict.fromkeys(texts))
    random.Random(0).shuffle(texts)
    return texts


@given(st.lists(st.text("aAb \n", max_size=24), max_size=5), st.integers(1, 5))
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts, width):
    offsets, hashes = compute_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [hashes[a:b].tolist() for a, b in pairwise(offsets)]
    expected = [shingles(text, width) for text in texts]
    assert all(doc_hashes == sorted(set(doc_hashes)) for doc_hashes in actual)
    assert [len(set(a) & set(b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@given(SETS_STRATEGY)
def test_bitmap_bounds_never_underestimate_overlap(sets):
    offsets, values = flatten(pa.array(sets))
    signatures = compute_bitmap_signatures(offsets, values)
    sizes = np.diff(offsets)
    upper_bounds = overlap_upper_bounds(signatures[0], sizes[0], signatures, sizes)
    assert all(
        bound >= len(set(sets[0]) & set(candidate))
        for bound, candidate in zip(upper_bounds, sets)
    )


def test_bitmap_bounds_prune_texts_with_half_overlap():
    offsets, hashes = compute_shingle_sets(
        pa.array([f"{prose('shared', 200)} {prose(n, 200)}" for n in range(50)])
    )
    signatures = compute_bitmap_signatures(offsets, hashes)
    sizes = np.diff(offsets)
    assert (
        overlap_upper_bounds(signatures[0], sizes[0], signatures[1:], sizes[1:]).max()
        < 0.7 * sizes[0]
    )


@given(SETS_STRATEGY)
def test_find_tile_links_returns_all_edges_or_spanning_forest(sets):
    columns = {
        "shingles": sets,
        "reach": list(map(len, sets)),
        "label": range(len(sets)),
    }
    tile = pa.table(
        {**columns, "is_left": [True] * len(sets), "is_right": [True] * len(sets)}
    )
    pairs = [
        (a, b, set(sets[a]), set(sets[b])) for b in range(len(sets)) for a in range(b)
    ]
    expected = {
        (a, b)
        for a, b, left, right in pairs
        if 2 * len(left & right) >= len(left | right)
    }
    results = (
        to_tuples(find_tile_links(tile, Fraction(1, 2), spanning))
        for spanning in (False, True)
    )
    all_edges, forest = ([tuple(sorted(row[:2])) for row in links] for links in results)
    components = plain_components(len(sets), expected)
    assert sorted(all_edges) == sorted(expected)
    assert plain_components(len(sets), forest) == components and len(forest) == len(
        sets
    ) - len(set(components))


def test_shingle_stats_count_shingles_shared_with_other_documents(spark):
    sets = [shingles(text) for text in make_near_duplicate_texts()]
    stats_df = compute_shingle_stats(
        numbered(spark, make_near_duplicate_texts())
    ).select("doc_id", "n_shingles", "n_shared")
    shared_counts = [
        len(doc_shingles & set().union(*sets[:n], *sets[n + 1 :]))
        for n, doc_shingles in enumerate(sets)
    ]
    assert to_multiset(stats_df) == to_multiset(
        zip(range(len(sets)), map(len, sets), shared_counts)
    )


@pytest.mark.parametrize(
    ("percent", "width", "tile_sets"), [(75, 5, 1024), (75, 5, 6), (60, 2, 9)]
)
def test_clusters_match_brute_force(spark, percent, width, tile_sets):
    texts = make_near_duplicate_texts() + make_near_duplicate_texts()[:9]
    clusters_df = cluster_near_duplicates(
        numbered(spark, texts), percent / 100, width, tile_sets
    )
    assert collect_in_id_order(clusters_df, "component_id") == plain_components(
        len(texts), plain_links(texts, percent, width)
    )


@pytest.mark.usefixtures("at_scale")
def test_clusters_are_exact_when_all_shingles_are_frequent(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 9)))
        for _ in range(300)
    ]
    clusters_df = cluster_near_duplicates(numbered(spark, texts), width=1, tile_sets=5)
    assert collect_in_id_order(clusters_df, "component_id") == plain_components(
        len(texts), plain_links(texts, width=1)
    )


def test_similar_pairs_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    expected = plain_links(texts)
    assert to_multiset(
        find_similar_pairs(numbered(spark, texts), tile_sets=16)
    ) == to_multiset((*pair, expected[pair]) for pair in expected)
    assert 0.75 in expected.values()


def test_clusters_and_deduplicates_edge_case_rows(odd_docs, odd_rows):
    labels = plain_components(len(odd_rows), plain_links([row[1] for row in odd_rows]))
    ids_by_label = {
        label: {
            row[0] for row, row_label in zip(odd_rows, labels) if row_label == label
        }
        - {None}
        for label in labels
    }
    min_ids = {
        label: min(members, default=None) for label, members in ids_by_label.items()
    }
    clusters_df = cluster_near_duplicates(odd_docs).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert to_multiset(clusters_df) == to_multiset(
        (row[0], len(shingles(row[1])), min_ids[label])
        for row, label in zip(odd_rows, labels)
    )

    deduped_rows = to_tuples(drop_near_duplicates(odd_docs))
    assert to_multiset(row[:1] for row in deduped_rows) == to_multiset(
        (doc_id,) for doc_id in min_ids.values()
    ) and to_multiset(deduped_rows) <= to_multiset(odd_docs)
