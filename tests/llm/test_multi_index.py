import math

import numpy as np
import pytest

from carestrata.llm.codebooks import Codebooks
from carestrata.llm.multi_index import Searcher, build_index
from carestrata.llm.queries import nearest_embeddings
from carestrata.llm.tables import read_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, make_df, to_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def plain_neighbours(rows, queries, k=10):
    ranked = (
        (
            query_id,
            sorted(
                (math.dist(query, vector), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id
            )[:k],
        )
        for query_id, query in queries
    )
    return [
        (query_id, rank, vec_id, distance)
        for query_id, nearest in ranked
        for rank, (distance, vec_id) in enumerate(nearest, 1)
    ]


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_cells_by_distance_yields_each_cell_once_in_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(
        rng.normal(size=(7, 3)), rng.integers(2, size=(9, 2)).astype(float)
    )
    query = rng.normal(size=5)
    cells = list(codebooks.cells_by_distance(query))
    distances = [
        math.dist(query, [*codebooks.first[cell // 9], *codebooks.second[cell % 9]])
        for cell in cells
    ]
    assert sorted(cells) == list(range(63)) and distances == pytest.approx(
        sorted(distances)
    )
    assert codebooks.cells_of(query[None]) == cells[0]


def test_probing_few_cells_gives_high_held_out_recall_on_clustered_data(spark):
    rng = np.random.default_rng(1)
    points = 4 * rng.normal(size=(30, 12))[rng.integers(30, size=3000)] + rng.normal(
        size=(3000, 12)
    )
    rows = list(enumerate(points.tolist()))
    index = build_index(make_df(spark, rows, VECTORS_SCHEMA), sample_values=12 * 500)
    searcher = Searcher(index, shard_values=12 * 200)
    n_cells = searcher.cells_for_recall(
        make_df(spark, rows[:300], VECTORS_SCHEMA), 0.95, tuning_queries=100
    )
    actual = to_tuples(
        searcher.search(make_df(spark, rows[-100:], VECTORS_SCHEMA), n_cells)
    )
    assert index.entries.count() == 3000 and n_cells < index.codebooks.n_cells / 20
    assert recall(actual, plain_neighbours(rows, rows[-100:])) >= 0.9
    assert (
        searcher.search(make_df(spark, rows[-100:], VECTORS_SCHEMA), 1).count() == 1000
    )


def test_probing_all_cells_is_exact_with_invalid_rows_and_skew(spark):
    rng = np.random.default_rng(2)
    rows = [
        (
            n,
            (
                rng.integers(1, 5, size=3).astype(float).tolist()
                if n % 3
                else [1.0, 2.0, 3.0]
            ),
        )
        for n in range(150)
    ]
    rows += [rows[0], rows[0], rows[1]]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
        [1.0, 2.0],
    ]
    invalid_rows = [
        (None, [1.0, 2.0, 3.0]),
        *((-n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, rows + invalid_rows, VECTORS_SCHEMA)
    )
    searcher = Searcher(build_index(vectors), k=4, shard_values=9)
    for n_cells in (10**6, None):
        assert to_multiset(
            searcher.search(vectors, n_cells).drop("cell")
        ) == to_multiset(plain_neighbours(rows, rows[:150], k=4))


@pytest.mark.usefixtures("at_scale")
def test_heavily_duplicated_row_works_as_query_and_neighbour(spark):
    distinct_rows = list(
        enumerate(np.random.default_rng(3).normal(size=(200, 4)).tolist())
    )
    rows = distinct_rows + [distinct_rows[0]] * 100
    vectors = make_df(spark, rows, VECTORS_SCHEMA)
    searcher = Searcher(build_index(vectors))
    assert searcher.search(vectors.filter("vec_id = 0"), 1).count() == 10
    neighbours_df = searcher.search(vectors, None).select("query_id", "rank", "vec_id")
    assert to_multiset(neighbours_df) == to_multiset(
        row[:3] for row in plain_neighbours(rows, distinct_rows)
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = make_df(spark, [(0, [1.0]), (1, [3.0]), (2, [-1.0])], VECTORS_SCHEMA)
    neighbours_df = (
        Searcher(build_index(vectors))
        .search(vectors.filter("vec_id = 0"), 1)
        .drop("cell")
    )
    assert sorted(to_tuples(neighbours_df)) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]


def test_sample_embeddings_reach_target_recall_with_exact_distances(spark, medium_dir):
    rows = to_tuples(
        read_table(spark, medium_dir, "embeddings").select("vec_id", "embedding")
    )
    actual = to_tuples(nearest_embeddings(spark, medium_dir))
    vectors = dict(rows)
    assert (
        recall(
            actual, plain_neighbours(rows, [row for row in rows if row[0] % 100 == 0])
        )
        >= 0.9
    )
    distances = [
        math.dist(vectors[query_id], vectors[neighbour_id])
        for query_id, _, neighbour_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances, rel=1e-14)
