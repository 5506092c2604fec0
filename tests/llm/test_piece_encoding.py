import random
from hashlib import sha256
from types import SimpleNamespace

import pytest

from carestrata.llm.piece_encoding import build_chunk_table, decode, encode
from carestrata.llm.queries import piece_round_trip
from carestrata.llm.tables import read_table
from tests.llm.corpora import collect_in_id_order, numbered, make_unigram_model
from tests.support import to_multiset, make_df, to_tuples


@pytest.mark.parametrize("table_chunks", [0, 40, 100_000])
def test_ids_match_sentencepiece_for_any_chunk_table_size(
    spark, piece_model, table_chunks
):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        " ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        " ",
        "\0",
        "the",
        "ing",
        "é",
        "é",
        "梦",
        "𝔓",
        "<s>",
        "1",
        ".",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    actual = collect_in_id_order(
        encode(numbered(spark, texts), piece_model, table_chunks=table_chunks), "ids"
    )
    assert actual == piece_model.processor.encode(texts)


def test_ids_match_sentencepiece_for_unigram_model_that_collapses_spaces(spark):
    rng = random.Random(1)
    model = make_unigram_model({"▁": 0.3, "a": 0.25, "b": 0.2, "▁a": 0.17, "ab": 0.08})
    texts = ["".join(rng.choices("  aabx", k=rng.randrange(12))) for _ in range(500)]
    assert collect_in_id_order(
        encode(numbered(spark, texts), model, table_chunks=10), "ids"
    ) == model.processor.encode(texts)


def test_chunk_table_contains_distinct_chunks(spark, piece_model):
    ids_by_chunk = dict(
        to_tuples(
            build_chunk_table(numbered(spark, ["to be  or to be", "be"]), piece_model)
        )
    )
    assert ids_by_chunk == {
        chunk: piece_model.processor.encode(chunk) for chunk in ("to", "be", " or")
    }


def test_edge_case_rows_round_trip(odd_docs, odd_rows, piece_model):
    encoded_df = encode(odd_docs, piece_model, keep=["doc_id", "ids", "text"])
    decoded_df = decode(encoded_df, piece_model, keep=["doc_id", "text"])
    assert to_multiset(decoded_df) == to_multiset(
        (row[0], (row[1] or "").replace("▁", " ")) for row in odd_rows
    )


def test_decode_ignores_null_ids(spark, piece_model):
    word_ids = piece_model.processor.encode("word")
    encoded_df = make_df(
        spark,
        [(0, None), (1, [None, *word_ids, None]), (2, word_ids)],
        "doc_id long, ids array<int>",
    )
    assert collect_in_id_order(decode(encoded_df, piece_model), "text") == [
        "",
        "word",
        "word",
    ]


def test_rejects_model_with_pieces_spanning_words(odd_docs):
    processor = SimpleNamespace(
        vocab_size=lambda: 1, id_to_piece=lambda _: ["▁of▁the"], normalize="▁{}".format
    )
    with pytest.raises(ValueError, match="spans two words"):
        encode(odd_docs, SimpleNamespace(processor=processor))


def test_sample_document_digests_match_sentencepiece(spark, medium_dir, piece_model):
    def build_expected_row(doc_id, text):
        ids = piece_model.processor.encode(text)
        hash_inputs = ",".join(map(str, ids)), piece_model.processor.decode(ids)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        build_expected_row(*row[:2])
        for row in to_tuples(read_table(spark, medium_dir, "documents"))
    ]
    assert to_multiset(piece_round_trip(spark, medium_dir)) == to_multiset(expected)
