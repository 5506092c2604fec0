"""Euclidean nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised by its own codebook, and the pair of codes is the vector's cell. A query probes
cells in order of summed distance to their centroids, and the candidates found are reranked by exact distance.

For search, the cells are concatenated and split into equal-sized shards, so a large cell spans several. Each query
is routed to the shards that contain its cells. A task loads one shard at a time and streams the queries against it,
so query-candidate pairs are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    least,
    lit,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from carestrata.llm.blocks import (
    flatten,
    to_list_array,
    lengths_to_offsets,
    find_run_bounds,
)
from carestrata.llm.codebooks import Codebooks
from carestrata.llm.selection import bounded_sample
from carestrata.operators.skew import find_hot_keys
from carestrata.session import get_shuffle_partitions
from carestrata.storage.scratch import materialize

SAMPLE_VALUES = 1 << 22
SHARD_VALUES = 1 << 22
MAX_CENTROIDS = 1024
TUNING_QUERIES = 256
_ROWS_PER_CELL = 4
# Each shard returns k rows per query, so sharding only pays off if a shard holds many times that number.
_MIN_ROWS_PER_NEIGHBOUR = 400
_ROUTED_SCHEMA = (
    "shard long, is_query boolean, vec_id long, vector array<double>, cells array<long>"
)
_RESULT_SCHEMA = "query_id long, vec_id long, distance double, cell long"


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks and a materialised DataFrame with the ``vec_id``, ``vector`` and ``cell`` of every valid row."""

    codebooks: Codebooks
    entries: DataFrame


def build_index(
    vectors: DataFrame,
    sample_values: int = SAMPLE_VALUES,
    max_centroids: int = MAX_CENTROIDS,
) -> MultiIndex:
    """Index all valid rows of a DataFrame of ``vec_id`` and ``embedding``.

    The codebooks are fitted on a sample of at most ``sample_values`` scalars: 65,536 vectors of 64 dimensions by
    default. A row is skipped if its id or vector is null, or the vector is empty, all zeros, contains a null or
    non-finite value, or is not of the most common length. Duplicate rows are all indexed. Empty input produces an
    index that returns no results.
    """
    length_counts = (
        _filter_valid_vectors(vectors).groupBy(size("vector").alias("length")).count()
    )
    dimensions, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = _filter_valid_vectors(vectors, dimensions)
    sample = bounded_sample(
        valid_vectors, "vec_id", max(1, sample_values // dimensions)
    ).toArrow()
    n_centroids = min(max_centroids, isqrt(n_rows // _ROWS_PER_CELL) + 1)
    codebooks = Codebooks.fit(_to_matrix(sample["vector"], dimensions), n_centroids)

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(codebooks.cells_of(_to_matrix(batch["vector"], dimensions))),
            )

    return MultiIndex(
        codebooks,
        materialize(
            valid_vectors.mapInArrow(
                assign_cells, "vec_id long, vector array<double>, cell long"
            )
        ),
    )


class Searcher:
    """Searches an index for the ``k`` nearest neighbours, using shards of up to about ``shard_values`` scalars.

    Queries are DataFrames of ``vec_id`` and ``embedding``. Queries that would be invalid for indexing return no
    results, and duplicate query ids keep the lexicographically smallest vector. Rows with the query's own id are
    excluded. Duplicate rows are separate candidates, and ties are broken by the smaller id.
    """

    def __init__(
        self, index: MultiIndex, k: int = 10, shard_values: int = SHARD_VALUES
    ):
        self.codebooks, self.k = index.codebooks, k
        candidates = materialize(_prune_candidates(index.entries, k))
        self._repeated_ids = (
            candidates.groupBy("vec_id")
            .agg(count("*").alias("own_rows"))
            .filter("own_rows > 1")
        )
        cells, counts = candidates.groupBy("cell").count().toArrow().columns
        cell_sizes = np.zeros(self.codebooks.n_cells, np.int64)
        cell_sizes[cells.to_numpy()] = counts.to_numpy()

        spark = candidates.sparkSession
        n_rows = int(cell_sizes.sum())
        n_tasks = get_shuffle_partitions(spark)
        target_rows = max(n_rows // n_tasks, k * _MIN_ROWS_PER_NEIGHBOUR)
        self._shard_rows = shard_rows = (
            min(target_rows, shard_values // self.codebooks.dimensions) + 1
        )
        self._n_tasks = min(n_tasks, n_rows // shard_rows + 1)
        self._layout = broadcast_offsets = spark.sparkContext.broadcast(
            lengths_to_offsets(cell_sizes)
        )

        def assign_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell = batch["cell"].to_numpy()
                offsets = broadcast_offsets.value
                position = offsets[cell] + batch["draw"].to_numpy() % (
                    offsets[cell + 1] - offsets[cell]
                )
                yield _build_routed_batch(
                    batch,
                    position // shard_rows,
                    False,
                    to_list_array(np.arange(len(cell) + 1), cell),
                )

        hashed_candidates = candidates.select(
            "vec_id", "vector", "cell", xxhash64("vec_id", "vector").alias("draw")
        )
        self._placed = hashed_candidates.mapInArrow(assign_shards, _ROUTED_SCHEMA)

    def search(self, queries: DataFrame, n_cells: int | None) -> DataFrame:
        """Return the ``query_id``, ``rank``, ``vec_id``, ``distance`` and ``cell`` of each query's nearest neighbours.

        Each query probes its ``n_cells`` nearest cells, expanding until they contain ``k`` candidates. Pass None to
        run an exact, brute-force search over all rows.
        """
        k, dimensions = self.k, self.codebooks.dimensions
        shard_results = (
            self._placed.union(self._route(queries, n_cells))
            .repartitionById(self._n_tasks, col("shard").cast("int"))
            .sortWithinPartitions(
                "shard", "is_query", when(~col("is_query"), col("cells"))
            )
            .mapInArrow(lambda batches: _rerank(batches, k, dimensions), _RESULT_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "distance", "cell"
        ).filter(col("rank") <= k)

    def cells_for_recall(
        self, queries: DataFrame, recall: float, tuning_queries: int = TUNING_QUERIES
    ) -> int:
        """Return the minimum number of cells to probe to reach ``recall`` on up to ``tuning_queries`` sampled queries."""
        sample = materialize(
            bounded_sample(self._distinct(queries), "vec_id", tuning_queries)
        )
        ground_truth = self.search(
            sample.withColumnRenamed("vector", "embedding"), None
        )
        target_cells = ground_truth.groupBy(col("query_id").alias("vec_id")).agg(
            collect_list("cell").alias("cells")
        )
        codebooks = self.codebooks

        def compute_probe_depths(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for vector, cells in zip(
                    _to_matrix(batch["vector"], codebooks.dimensions),
                    batch["cells"].to_pylist(),
                ):
                    probes = enumerate(codebooks.cells_by_distance(vector), 1)
                    depth_by_cell = dict(
                        islice(
                            ((cell, depth) for depth, cell in probes if cell in cells),
                            len(set(cells)),
                        )
                    )
                    yield pa.record_batch(
                        {"depth": [depth_by_cell[cell] for cell in cells]}
                    )

        depths = np.sort(
            target_cells.join(sample, "vec_id")
            .mapInArrow(compute_probe_depths, "depth long")
            .toArrow()["depth"]
            .to_numpy()
        )
        return int(depths[max(ceil(recall * len(depths)), 1) - 1]) if len(depths) else 1

    def _distinct(self, queries: DataFrame) -> DataFrame:
        return (
            _filter_valid_vectors(queries, self.codebooks.dimensions)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )

    def _route(self, queries: DataFrame, n_cells: int | None) -> DataFrame:
        """Return one row per query and shard with the cells to probe; an empty list means all cells."""
        codebooks = self.codebooks
        broadcast_offsets = self._layout
        shard_rows = self._shard_rows
        k = self.k

        def plan_probes(
            vector: np.ndarray, n_self_matches: int
        ) -> tuple[np.ndarray, pa.Array]:
            offsets = broadcast_offsets.value
            if n_cells is None:
                shards = np.arange(ceil(offsets[-1] / shard_rows))
                return shards, to_list_array(
                    np.zeros(len(shards) + 1, np.int64), shards[:0]
                )
            cell_iter = codebooks.cells_by_distance(vector)
            cells = np.fromiter(islice(cell_iter, max(n_cells, 1)), np.int64)
            while (offsets[cells + 1] - offsets[cells]).sum() < min(
                k + n_self_matches, offsets[-1]
            ):
                cells = np.append(
                    cells, np.fromiter(islice(cell_iter, len(cells)), np.int64)
                )
            cells = np.sort(cells[offsets[cells + 1] > offsets[cells]])
            start_shards = offsets[cells] // shard_rows
            end_shards = (offsets[cells + 1] - 1) // shard_rows + 1
            shards = _concat_ranges(start_shards, end_shards)
            bounds = find_run_bounds(shards)
            return shards[bounds[:-1]], to_list_array(
                bounds, np.repeat(cells, end_shards - start_shards)
            )

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, vector in enumerate(
                    _to_matrix(batch["vector"], codebooks.dimensions)
                ):
                    shards, cells = plan_probes(
                        vector, batch["own_rows"][row].as_py() or 1
                    )
                    yield _build_routed_batch(
                        batch.take(np.full(len(shards), row)), shards, True, cells
                    )

        distinct_queries = self._distinct(queries).join(
            self._repeated_ids, "vec_id", "left"
        )
        # Query rows are small but expensive to process, so Spark must not coalesce these partitions by size.
        repartitioned_queries = distinct_queries.repartition(
            get_shuffle_partitions(queries.sparkSession), xxhash64("vec_id")
        )
        return repartitioned_queries.mapInArrow(route_queries, _ROUTED_SCHEMA)


def _prune_candidates(entries: DataFrame, k: int) -> DataFrame:
    """Drop duplicates that cannot be in any query's top ``k``, so that large duplicate groups do not skew a task.

    Identical vectors tie for every query: only their ``k + 1`` smallest ids can be in a result, each up to ``k`` times.
    """
    if hot_keys := find_hot_keys(entries, ["vec_id"]):
        hot_counts = (
            entries.filter(hot_keys.matches()).groupBy(*entries.columns).count()
        )
        capped_entries = hot_counts.withColumn(
            "copy", explode(sequence(lit(1), least("count", lit(k))))
        )
        entries = entries.filter(~hot_keys.matches()).union(
            capped_entries.select(*entries.columns)
        )
    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    return entries.withColumn("place", duplicate_rank).filter(col("place") <= k + 1)


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = forall("vector", is_finite) & exists("vector", lambda value: value != 0)
    df = df.filter(col("vec_id").isNotNull() & is_valid)
    return df if dimensions is None else df.filter(size("vector") == dimensions)


def _build_routed_batch(
    batch: pa.RecordBatch, shards: np.ndarray, is_query: bool, cells: pa.Array
) -> pa.RecordBatch:
    columns = [
        shards,
        np.full(len(batch), is_query),
        batch["vec_id"],
        batch["vector"],
        cells,
    ]
    return pa.record_batch(
        columns, names=["shard", "is_query", "vec_id", "vector", "cells"]
    )


def _rerank(
    batches: Iterable[pa.RecordBatch], k: int, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest rows per shard. A shard's entries must precede its queries, sorted by cell."""
    loaded_shard = None
    for (shard, is_query), runs in groupby(
        _iter_shard_runs(batches), key=lambda run: run[0]
    ):
        if not is_query:
            entries = pa.Table.from_batches([batch for _, batch in runs])
            ids = entries["vec_id"].to_numpy()
            vectors = _to_matrix(entries["vector"], dimensions)
            loaded_shard = shard
            cells = flatten(entries["cells"])[1]
        elif shard == loaded_shard:
            for _, queries in runs:
                yield _find_nearest_entries(queries, ids, vectors, cells, k)


def _find_nearest_entries(
    queries: pa.RecordBatch,
    ids: np.ndarray,
    vectors: np.ndarray,
    cells: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    query_ids, (bounds, probe_cells) = queries["vec_id"].to_numpy(), flatten(
        queries["cells"]
    )
    cell_starts = np.searchsorted(cells, probe_cells)
    cell_ends = np.searchsorted(cells, probe_cells, side="right")
    nearest_rows, distances = [], []
    for query_id, query, (start, end) in zip(
        query_ids, _to_matrix(queries["vector"], vectors.shape[1]), pairwise(bounds)
    ):
        rows = (
            _concat_ranges(cell_starts[start:end], cell_ends[start:end])
            if end > start
            else np.arange(len(ids))
        )
        rows = rows[ids[rows] != query_id]
        distance = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        top_k = np.lexsort((ids[rows], distance))[:k]
        nearest_rows.append(rows[top_k])
        distances.append(distance[top_k])
    result_query_ids = np.repeat(query_ids, [len(indices) for indices in nearest_rows])
    rows = np.concatenate(nearest_rows)
    columns = [result_query_ids, ids[rows], np.concatenate(distances), cells[rows]]
    return pa.record_batch(columns, names=["query_id", "vec_id", "distance", "cell"])


def _iter_shard_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(find_run_bounds(keys).tolist()):
            yield divmod(int(keys[start]), 2), batch.slice(start, end - start)


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], ends[i])`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return flatten(vectors)[1].reshape(-1, dimensions)
