import re
from collections import Counter

import pytest

from carestrata.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.llm.corpora import documents, collect_in_id_order, numbered
from tests.support import to_multiset, physical_plan, to_tuples


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    texts = ["alone", "abcd-1", "abcd-2", "abcd-2", "wxyz-2", "Abcd-2", "abcd-2 "]
    groups_df = group_exact_duplicates(numbered(spark, texts), prefix_bytes=4)
    assert [
        doc_id
        for doc_id, digest in enumerate(collect_in_id_order(groups_df, "digest"))
        if digest
    ] == [1, 2, 3]
    assert collect_in_id_order(groups_df, "keep_id") == [0, 1, 3, 3, 4, 5, 6]


@pytest.mark.usefixtures("at_scale")
def test_counts_all_hot_key_duplicates_without_python_udfs(spark):
    groups_df = group_exact_duplicates(
        numbered(
            spark, ["hot" if n % 3 == 0 else f"text {n % 250}" for n in range(900)]
        )
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(groups_df))
    hot_key_rows = to_tuples(
        groups_df.where("keep_id = 897").select("group_size", "kept")
    )
    assert Counter(hot_key_rows) == {(300, False): 299, (300, True): 1}


def test_keeps_exactly_one_row_per_text_on_edge_cases(odd_docs, odd_rows):
    ids_by_text = {}
    for doc_id, text, *_ in odd_rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    keep_id_by_text = {
        text: max((n for n in ids if n is not None), default=None)
        for text, ids in ids_by_text.items()
    }

    groups_df = group_exact_duplicates(odd_docs, keep=["text", "kept"])
    actual = to_tuples(
        groups_df.select("text", "doc_id", "keep_id", "group_size", "kept")
    )
    expected = [
        (text, n, keep_id_by_text[text or ""], len(ids_by_text[text or ""]))
        for n, text, *_ in odd_rows
    ]
    assert to_multiset(row[:4] for row in actual) == to_multiset(expected)
    assert to_multiset(
        (text or "", n) for text, n, *_, is_kept in actual if is_kept
    ) == to_multiset(keep_id_by_text.items())

    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns and to_multiset(
        deduplicated_df
    ) <= to_multiset(odd_docs)
    assert to_multiset(
        (text or "", n) for n, text, *_ in to_tuples(deduplicated_df)
    ) == to_multiset(keep_id_by_text.items())


def test_breaks_id_and_text_ties_using_remaining_columns(spark):
    rows = [(1, "same", "fr"), (1, "same", "de"), (1, "same", "en")]
    assert to_tuples(drop_exact_duplicates(documents(spark, rows)).select("lang")) == [
        ("de",)
    ]
