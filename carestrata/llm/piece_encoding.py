"""SentencePiece encoding and decoding, using a lookup table of distinct chunks to encode.

In typical models, no piece contains a whitespace marker after another character. A text can therefore be split
before each run of spaces and encoded by concatenating the ids of its chunks. Chunks repeat heavily across a
corpus, so each distinct chunk is encoded once and its ids are joined back to every occurrence.

The most frequent chunks go in a corpus-wide broadcast table. Rarer chunks are deduplicated and encoded once
per block of texts. Neither join shuffles the texts or their ids.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from carestrata.functions.quoting import sql_name
from carestrata.llm.blocks import (
    blocks,
    flatten,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    text_or_empty,
)
from carestrata.llm.tokens import (
    Tokens,
    most_common_tokens,
    tokenize_by_mask,
    utf8_bytes,
)
from carestrata.storage.scratch import materialize, scratch_scope

WORD_START_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
TABLE_CHUNKS = 1 << 19


class PieceModel:
    """A SentencePiece model serialized to tasks as bytes, so only the driver needs the model file."""

    def __init__(self, proto: bytes):
        self.proto = proto
        self._processor: SentencePieceProcessor | None = None

    @classmethod
    def read(cls, path: str | None = None) -> "PieceModel":
        """Load a model from ``path``, defaulting to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @property
    def processor(self) -> SentencePieceProcessor:
        if self._processor is None:
            self._processor = SentencePieceProcessor(model_proto=self.proto)
        return self._processor

    def __getstate__(self) -> dict:
        return {"proto": self.proto, "_processor": None}


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    table_chunks: int = TABLE_CHUNKS,
) -> DataFrame:
    """Encode each row's text, returning the ``keep`` columns and token ``ids`` without BOS or EOS.

    The ids match SentencePiece's output for the full text regardless of ``table_chunks``, the maximum number of
    chunks in the broadcast table. Null and empty texts produce no ids, and long texts are not truncated.
    Duplicate rows and rows with null ids are encoded normally, and empty input returns no rows. Raises
    ``ValueError`` if the model's pieces can span words.
    """
    encoder = _build_encoder(docs, model, table_chunks)
    return map_texts(docs, lambda texts: [encoder(texts)], "ids array<int>", keep)


def round_trip(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    table_chunks: int = TABLE_CHUNKS,
) -> DataFrame:
    """Encode as in :func:`encode`, then decode the ids into ``decoded``, using one Python worker per task."""
    encoder = _build_encoder(docs, model, table_chunks)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids, _decode_ids(model, ids)]

    return map_texts(docs, encode_and_decode, "ids array<int>, decoded string", keep)


def decode(
    encoded: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning the ``keep`` columns and ``text``.

    A null array decodes to an empty string and null elements are skipped. Out-of-vocabulary ids raise an error.
    """
    keep_cols = [sql_name(name) for name in keep if name.lower() != "text"]
    schema = StructType(
        [*encoded.select(*keep_cols).schema, StructField("text", StringType())]
    )
    input_df = encoded.select(*dict.fromkeys([*keep_cols, sql_name("ids")]))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.columns[: len(keep_cols)], _decode_ids(model, batch["ids"])],
                names=schema.names,
            )

    return input_df.mapInArrow(decode_batches, schema)


def build_chunk_table(
    docs: DataFrame, model: PieceModel, limit: int = TABLE_CHUNKS
) -> DataFrame:
    """Return up to ``limit`` of the most frequent chunks as ``token`` (without the leading marker) and ``ids``."""

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            chunks = _split_chunks(block["text"])
            yield pa.record_batch(
                [chunks.distinct, np.bincount(chunks.codes)], names=["token", "uses"]
            )

    block_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_chunks, "token string, uses long"
    )
    common_chunks = most_common_tokens(
        materialize(block_counts.groupBy("token").agg(F.sum("uses").alias("uses"))),
        limit,
    )
    return map_texts(
        common_chunks,
        lambda chunks: [_encode_chunks(model, chunks)],
        "ids array<int>",
        ["token"],
        column="token",
    )


def _build_encoder(
    docs: DataFrame, model: PieceModel, table_chunks: int
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes a block of texts using a broadcast chunk table built from ``docs``."""
    _validate_word_boundaries(model)
    with scratch_scope():
        chunk_table = (
            build_chunk_table(docs, model, table_chunks).toArrow().combine_chunks()
        )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(chunk_table)

    def encode_block(texts: pa.Array) -> pa.ListArray:
        chunks = _split_chunks(texts)
        table_indices = chunks.rows_in(broadcast_table.value)
        is_rare = table_indices < 0
        cached_ids = (
            broadcast_table.value["ids"]
            .take(table_indices[~is_rare])
            .cast(pa.list_(pa.int32()))
            .chunks
        )
        ids = pa.concat_arrays(
            [*cached_ids, _encode_chunks(model, chunks.distinct.filter(is_rare))]
        )
        code_to_row = (
            np.where(
                is_rare,
                len(ids) - is_rare.sum() + np.cumsum(is_rare),
                np.cumsum(~is_rare),
            )
            - 1
        )
        id_offsets, flat_ids = flatten(ids.take(code_to_row[chunks.codes]))
        return to_list_array(id_offsets[chunks.bounds], flat_ids)

    return encode_block


def _split_chunks(texts: pa.Array) -> Tokens:
    """Split on the first space of each run, dropping that space because the model prepends its own marker."""
    data, offsets = utf8_bytes(texts)
    is_space = data == 0x20
    is_marker_end = is_space.copy()
    first, second, third = WORD_START_MARKER.encode()
    is_marker_end[2:] |= (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_delimiter = is_space
    is_delimiter[1:] &= ~is_marker_end[:-1]
    # Splitting at either end of a text would produce an empty chunk, which gets no marker.
    is_nonempty = np.diff(offsets) > 0
    is_delimiter[offsets[:-1][is_nonempty]] = is_delimiter[
        offsets[1:][is_nonempty] - 1
    ] = False
    return tokenize_by_mask(data, offsets, ~is_delimiter)


def _encode_chunks(model: PieceModel, chunks: pa.Array) -> pa.ListArray:
    ids = (
        model.processor.encode(
            chunks.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        if len(chunks)
        else []
    )
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return to_list_array(
        lengths_to_offsets(lengths),
        np.fromiter(chain.from_iterable(ids), np.int32, lengths.sum()),
    )


def _decode_ids(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    values = ids.flatten()
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    if values.null_count:
        offsets = lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    rows = np.split(values.drop_null().to_numpy(), offsets[1:])[:-1]
    return pa.array(
        [model.processor.decode(row) if len(row) else "" for row in rows], pa.string()
    )


def _validate_word_boundaries(model: PieceModel) -> None:
    processor = model.processor
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if processor.normalize("a") != f"{WORD_START_MARKER}a" or any(
        WORD_START_MARKER in piece.lstrip(WORD_START_MARKER) for piece in pieces
    ):
        raise ValueError(
            "the model must mark the start of every word and have no piece that spans two words"
        )
