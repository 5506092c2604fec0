"""Test the queries and pipeline on edge-case and empty tables, and against reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from carestrata.catalogue import public_functions
from carestrata.llm import queries
from carestrata.llm.__main__ import main
from carestrata.llm.tables import read_reference_sql, read_table
from carestrata.storage.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    plain_components,
    plain_links,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import (
    assert_tables_equal,
    to_multiset,
    make_df,
    physical_plan,
    to_tuples,
)

QUERIES = public_functions(queries) | {"pipeline": corpus_pipeline.run}
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
EDGE_CASE_ROW_COUNTS = {"page_main_texts": 3, "nearest_embeddings": 2}


@pytest.fixture(scope="module", params=["odd", "empty"])
def runs(spark, request, tmp_path_factory, odd_rows):
    """Yield (is_empty, futures keyed by query name). The jobs are small, so they run concurrently."""
    data_dir = tmp_path_factory.mktemp("corpus")
    is_empty = request.param == "empty"
    tables = {
        "documents": odd_rows,
        "labels": [
            (None, 1, 1),
            (0, None, None),
            (2, 0, 1),
            (2, 0, 0),
            (50, 1, 0),
            (51, 1, 0),
            (6, 1, 0),
            (8, 1, 0),
        ],
        "pages": [(None, None, None), (1, "u", "<p>text"), (1, "u", "<p>text")],
        "embeddings": [
            (None, [1.0]),
            (0, [1.0]),
            (0, [1.0]),
            (100, None),
            (1, [2.0]),
            (1, [2.0]),
        ],
    }
    for name, schema in SCHEMAS.items():
        df = make_df(spark, [] if is_empty else tables[name], schema)
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")

    def run_query(query):
        result = query(spark, str(data_dir))
        assert not re.search("CartesianProduct|NestedLoopJoin", physical_plan(result))
        return result.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield is_empty, {
            name: pool.submit(run_query, QUERIES[name]) for name in reversed(QUERIES)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_case_and_empty_tables(runs, odd_rows, name):
    is_empty, futures = runs
    result = futures[name].result()
    assert len(set(result.column_names)) == result.num_columns
    if is_empty:
        assert len(result) == 0
    elif name in ("pipeline", "source_mixture"):
        assert len(result) > 0 and set(result["doc_id"].to_pylist()) <= {
            row[0] for row in odd_rows
        }
    else:
        assert len(result) == EDGE_CASE_ROW_COUNTS.get(name, len(odd_rows))


@pytest.mark.parametrize("name", ["exact_copy_groups", "near_duplicate_components"])
def test_query_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_tables_equal(
            QUERIES[name](spark, medium_dir),
            connection.sql(read_reference_sql(name)).to_arrow_table(),
        )


def test_cli_writes_query_results(spark, small_dir, tmp_path):
    main(["page_main_texts", small_dir, "--out", str(tmp_path / "out")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        queries.page_main_texts(spark, small_dir)
    )


def test_each_pipeline_stage_transforms_previous_output(spark, small_dir, piece_model):
    tables = [read_table(spark, small_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert tables[-1].dtypes == tables[0].dtypes
        tables.append(materialize(stage(spark, tables[-1], small_dir)))
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = (
        sorted(to_tuples(table)) for table in tables
    )

    labels = dict(
        to_tuples(read_table(spark, small_dir, "labels").select("doc_id", "toxic"))
    )
    assert to_multiset(filtered) < to_multiset(raw) and {
        labels.get(row[0], 1) for row in set(raw) - set(filtered)
    } == {1}
    assert (
        exact_deduped == sorted({row[1]: row for row in filtered}.values()) != filtered
    )
    components = plain_components(
        len(exact_deduped), plain_links([row[1] for row in exact_deduped])
    )
    assert (
        near_deduped
        == [exact_deduped[root] for root in sorted(set(components))]
        != exact_deduped
    )
    n_words_before, n_words_after = (
        sum(len(reference_split_words(row[1])) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert (
        set(mixed) < set(near_deduped)
        and len(set(mixed)) < len(mixed)
        and 0.8 * n_words_before < n_words_after <= n_words_before + 10
    )
    ids = piece_model.processor.encode([row[1] for row in mixed])
    assert encoded == [
        (row[0], row[3], token_ids, len(token_ids), True)
        for row, token_ids in zip(mixed, ids)
    ]
