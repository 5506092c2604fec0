"""Helpers for applying vectorized functions to a text column in Arrow blocks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from carestrata.functions.quoting import sql_name

_BLOCK_BYTES = 4 << 20
# Per-row overhead added to the text size, which caps a block at 16,384 rows.
_ROW_BYTES = 256

# Takes a block's texts and returns one array or list per output column.
TextFunction = Callable[[pa.Array], Iterable]


def text_or_empty(column: str = "text") -> Column:
    """Sanitize text for Python, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def map_texts(
    df: DataFrame,
    func: TextFunction,
    result_ddl: str,
    keep: Sequence[str],
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to a text column, returning the ``keep`` columns then the ``result_ddl`` columns per row."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_cols = [
        sql_name(name) for name in keep if name.lower() not in result_schema.names
    ]
    schema = StructType([*df.select(*passthrough_cols).schema, *result_schema])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            *passthrough_arrays, texts = block.columns
            result_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(func(texts), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*passthrough_arrays, *result_arrays], names=schema.names
            )

    input_df = df.select(*passthrough_cols, text_or_empty(column))
    return input_df.toDF(
        *(f"column_{i}" for i in range(len(passthrough_cols) + 1))
    ).mapInArrow(process_batches, schema)


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by the byte size of their last (text) column. A single text is never split."""
    for batch in batches:
        for start, end in iter_slices(batch.columns[-1], _BLOCK_BYTES, _ROW_BYTES):
            yield batch.slice(start, end - start)
            # Otherwise Arrow's allocator retains twice what a block needs, using up executor memory overhead.
            pa.default_memory_pool().release_unused()


def iter_slices(
    texts: pa.Array, slice_bytes: int, row_bytes: int = 0
) -> Iterator[tuple[int, int]]:
    """Iterate over (start, end) row ranges of about ``slice_bytes`` each."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + row_bytes
    return pairwise(find_run_bounds((np.cumsum(sizes) - sizes) // slice_bytes).tolist())


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list column, treating null lists as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(column).to_numpy()
