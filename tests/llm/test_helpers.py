import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carestrata.llm.blocks import blocks, map_texts
from carestrata.llm.selection import (
    FILTER_WORDS_CONF,
    bounded_sample,
    with_bloom_filter,
)
from carestrata.llm.tokens import most_common_tokens, split_words, word_count
from carestrata.session import session_settings
from tests.llm.corpora import reference_split_words
from tests.support import to_multiset, make_df, to_tuples


@given(st.lists(st.text(" \t\n\x0b\x1c aBÉ𝔓", max_size=8), max_size=6))
def test_split_words_on_sliced_array_matches_regex_reference(texts):
    result = split_words(pa.array(["cut off", *texts])[1:])
    words = result.distinct.take(result.codes).to_pylist()
    assert [
        words[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ] == [reference_split_words(text) for text in texts]


def test_word_count_matches_reference(odd_docs, odd_rows):
    assert to_multiset(odd_docs.select(word_count())) == to_multiset(
        (len(reference_split_words(row[1])),) for row in odd_rows
    )


def test_blocks_respect_row_and_byte_limits_and_preserve_all_rows():
    texts = [""] * 40_000 + ["x" * (5 << 20)] * 2 + ["y"]
    output_blocks = list(
        blocks(
            [
                pa.record_batch({"text": texts}),
                pa.record_batch({"text": pa.array([], pa.string())}),
            ]
        )
    )
    assert [
        text for block in output_blocks for text in block["text"].to_pylist()
    ] == texts
    assert max(map(len, output_blocks)) == 16_384 and [
        len(block) for block in output_blocks[-2:]
    ] == [1, 1]


def test_map_texts_decodes_invalid_utf8_as_replacement_characters(spark):
    df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert to_tuples(
        map_texts(df, lambda texts: [texts.to_pylist()], "seen string", [])
    ) == [("a�b",)]


@pytest.mark.parametrize(("n_words", "most_passed"), [("1", 3000), ("4096", 320)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, n_words, most_passed
):
    keys_df = make_df(spark, [(None,), *((n,) for n in range(0, 3000, 10))], "id long")
    probe_df = make_df(spark, [(None,), *((n,) for n in range(2999))], "id int")
    with session_settings(spark, {FILTER_WORDS_CONF: n_words}):
        matched_ids = to_multiset(
            with_bloom_filter(probe_df, "likely", keys_df).filter("likely").select("id")
        )
    assert to_multiset(keys_df) <= matched_ids and len(matched_ids) <= most_passed


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        to_multiset(bounded_sample(spark.range(0, 5000, 1, n_partitions), "id", 100))
        for n_partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 100
    )


def test_most_common_tokens_respects_limit(spark):
    token_counts = make_df(
        spark,
        [("x" * 49, 9), ("a", 5), ("b", 3), ("c", 3), ("d", 1)],
        "token string, uses long",
    )
    top_tokens = [
        "".join(
            sorted(
                token for token, _ in to_tuples(most_common_tokens(token_counts, limit))
            )
        )
        for limit in (0, 2, 3, 9)
    ]
    assert top_tokens == ["", "a", "abc", "abcd"]
