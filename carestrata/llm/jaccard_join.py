"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Sets are grouped into size bands so that matching sets are in the same or adjacent bands. A tile contains a
bounded partition of one band or two adjacent bands. Within a tile, popcounts give an upper bound on each
overlap before any sorted arrays are intersected (see ``tiles``).

With banding alone, the tile count would be quadratic in the corpus size. Tiles are therefore built only within
buckets derived from the prefix and positional filters, which have no false negatives (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). With shingles sorted by ascending frequency,
a matching pair is found at its first shared shingle, and each set needs enough shingles from that position on.
This suffix length is the ``reach`` column. The bucket key is derived from one set containing the shingle, so
shingles from the same passage share a bucket.

Shingles are compared by 64-bit hash. For two 10,000-word texts, the probability that a collision changes the
count by one shingle is one in 10**11.
"""

from fractions import Fraction
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from carestrata.llm.blocks import to_list_array, map_texts
from carestrata.llm.selection import apply_dedup_decisions, lookup_texts
from carestrata.llm.shingles import (
    SHINGLE_WIDTH,
    compute_shingle_stats,
    compute_shingle_sets,
)
from carestrata.llm.tiles import LINKS_SCHEMA, find_tile_links
from carestrata.operators.components import connected_components
from carestrata.operators.joins import lookup_join
from carestrata.storage.scratch import materialize

THRESHOLD = 0.75
TILE_SETS = 1024
# Each set has weight 1, plus 1 per this many shingles, so tiles of long texts contain fewer sets.
_SHINGLES_PER_WEIGHT = 1024
# Large tiles only reduce replication in all-pairs comparisons, so first-pass tiles are smaller by this factor.
_FIRST_PASS_CUTS = 16


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WIDTH,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``digest``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Each text becomes a set of ``width``-word shingles, with ASCII letters lowercased; a shorter text is a single
    shingle. Two rows are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the row's connected component, and the row with that id is marked ``kept``.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated. Null ids sort
    last, so ``component_id`` is null only if the cluster has no other id. Rows with duplicate ids are still
    linked by text alone; ties within a cluster go to the smaller digest. Rows with the same id and text get
    identical results. Empty input returns no rows. ``tile_sets`` affects only how the work is partitioned.
    """
    join = _SimilarityJoin(docs, threshold, width, tile_sets)
    nodes = join.sets.select("node", "doc_id", "digest").join(
        join.components(), "node", "left"
    )
    labelled = materialize(
        nodes.select(
            "doc_id", "digest", coalesce("component", "node").alias("component")
        )
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    canonical_docs = materialize(
        labelled.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    canonical_by_digest = materialize(
        lookup_join(labelled, canonical_docs, ["component"])
        .select("digest", "first")
        .distinct()
    )

    singletons = join.census.filter(~join.may_link).withColumn("first", sort_key)
    clustered = lookup_join(
        join.census.filter(join.may_link), canonical_by_digest, ["digest"]
    ).unionByName(singletons)
    is_canonical = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("digest") == col("first.digest")
    )
    component_id = col("first.doc_id").alias("component_id")
    return clustered.select(
        "doc_id", "digest", "n_shingles", component_id, is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WIDTH
) -> DataFrame:
    """Return one row per :func:`cluster_near_duplicates` cluster, plus all rows without words, unchanged."""
    return apply_dedup_decisions(
        docs,
        cluster_near_duplicates(docs, threshold, width).filter(col("n_shingles") > 0),
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WIDTH,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` for every matching pair of distinct texts.

    Each text is identified by its smallest id. Unlike clustering, the output is quadratic in the size of a
    near-duplicate group. Edge cases are handled as in :func:`cluster_near_duplicates`.
    """
    join = _SimilarityJoin(docs, threshold, width, tile_sets)
    links = materialize(join.all_links())
    for side in ("one", "other"):
        node_lookup = join.sets.select("node", "doc_id", "size").toDF(
            side, f"{side}_id", f"{side}_size"
        )
        links = lookup_join(links, node_lookup, [side])
    ids = array_sort(array("one_id", "other_id"))
    similarity = col("overlap") / (col("one_size") + col("other_size") - col("overlap"))
    return links.select(
        ids[0].alias("doc_id"), ids[1].alias("other_id"), similarity.alias("similarity")
    )


class _SimilarityJoin:
    """Materialized intermediate tables for a similarity join.

    ``census`` has shingle statistics for every row, ``sets`` assigns a node id to each distinct text with enough
    shared shingles to be a match candidate, and ``entries`` maps each node to its buckets.
    """

    def __init__(self, docs: DataFrame, threshold: float, width: int, tile_sets: int):
        if not 0 < threshold <= 1 or width < 1 or tile_sets < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and width and tile_sets positive"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.tile_sets = tile_sets
        self.census = materialize(compute_shingle_stats(docs, width))
        self.may_link = (col("n_shingles") > 0) & self._is_enough(
            col("n_shared"), col("n_shingles")
        )

        unique_candidates = (
            self.census.filter(self.may_link)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        shingled = map_texts(
            lookup_texts(
                docs.select(col("doc_id").cast("long"), "text"),
                materialize(unique_candidates),
            ),
            lambda texts: [to_list_array(*compute_shingle_sets(texts, width))],
            "shingles array<long>",
            keep=["doc_id", "digest"],
        )
        node_columns = {
            "node": monotonically_increasing_id(),
            "size": size("shingles").cast("long"),
        }
        self.sets = materialize(shingled.withColumns(node_columns))
        self.entries = materialize(self._entries())

    def components(self) -> DataFrame:
        """Return (node, component) for every linked node.

        The first pass partitions large buckets and compares each partition only with itself and the bucket's
        representative sets. This is linear, exhaustive for single-partition buckets, and usually connects an entire
        near-duplicate group. The second pass compares all pairs in the large buckets, except those already
        within a bucket's largest cluster.
        """
        entries = self._unlabelled()
        pairs = self._strip_pairs(entries, max(self.tile_sets // _FIRST_PASS_CUTS, 1))
        clusters = connected_components(
            self._links(_assign_diagonal_tiles(entries, pairs), True).drop("overlap")
        )
        large_buckets = materialize(
            pairs.filter(col("own.parts") > 1).select("bucket").distinct()
        )
        if large_buckets.isEmpty():
            return clusters

        pending = lookup_join(self.entries, large_buckets, ["bucket"], "semi").join(
            clusters, "node", "left"
        )
        labelled = materialize(
            pending.select(
                *self.entries.columns, coalesce("component", "node").alias("label")
            )
        )
        sizes = labelled.groupBy("bucket", "label").count()
        largest = materialize(
            sizes.groupBy("bucket").agg(
                F.max(struct("count", "label"))["label"].alias("largest")
            )
        )
        entries = lookup_join(labelled, largest, ["bucket"]).withColumn(
            "settled", col("label") == col("largest")
        )
        pairs = self._strip_pairs(entries, self.tile_sets)
        if pairs.isEmpty():
            return clusters

        merges = connected_components(
            self._links(_assign_all_tiles(entries, pairs), True).drop("overlap")
        )
        merges = merges.toDF("component", "merged")
        newly_linked = merges.toDF("node", "component").join(clusters, "node", "anti")
        relabelled = lookup_join(clusters, merges, ["component"]).select(
            "node", coalesce("merged", "component")
        )
        return newly_linked.union(relabelled)

    def all_links(self) -> DataFrame:
        """Return the distinct linked node pairs with their overlap."""
        entries = self._unlabelled()
        links = self._links(
            _assign_all_tiles(entries, self._strip_pairs(entries, self.tile_sets)),
            False,
        )
        endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
            "other"
        )
        return links.select(*endpoints, "overlap").distinct()

    def _entries(self) -> DataFrame:
        postings = self.sets.select(
            "node", "size", explode("shingles").alias("shingle")
        )
        bucket_key = F.min(xxhash64("node")).alias("bucket")
        doc_frequencies = postings.groupBy("shingle").agg(
            count("*").alias("holders"), bucket_key
        )
        shared_shingles = materialize(doc_frequencies.filter(col("holders") > 1))
        frequency_window = Window.partitionBy("node").orderBy(
            desc("holders"), desc("bucket")
        )
        # The epsilon prevents rounding from placing sizes whose ratio equals the threshold two bands apart.
        band = floor(F.log("size") / (1e-6 - log(self.threshold)))
        return (
            lookup_join(postings, shared_shingles, ["shingle"], "inner")
            .groupBy("node", "size", "holders", "bucket")
            .count()
            .withColumn("reach", F.sum("count").over(frequency_window))
            .filter(self._is_enough(col("reach"), col("size")))
            .groupBy("node", "size", "bucket")
            .agg(F.max("reach").alias("reach"))
            .withColumn("band", band)
        )

    def _unlabelled(self) -> DataFrame:
        return self.entries.withColumns({"label": col("node"), "settled": lit(False)})

    def _strip_pairs(self, entries: DataFrame, sets_per_partition: int) -> DataFrame:
        """Return candidate strip pairs as ``own`` and ``other``, in both orders.

        A strip is a group of sets with the same ``bucket``, ``band`` and ``settled`` flag. It is split into
        ``parts`` partitions of about ``sets_per_partition`` sets each.
        """
        weight = F.sum(1 + col("size") / _SHINGLES_PER_WEIGHT)
        strip_stats = struct(
            "band",
            "settled",
            ceil(weight / sets_per_partition).alias("parts"),
            count("*").alias("sets"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            bool_or(
                self._is_enough(col("reach"), 2 * col("size") - col("reach"))
            ).alias("has_smaller_partner"),
            F.max(struct(col("reach") / col("size"), "node"))["node"].alias("typical"),
        )
        strips = entries.groupBy("bucket", "band", "settled").agg(
            strip_stats.alias("strip")
        )
        # The collected list stays small: at most two strips per band, and the band count is logarithmic in set size.
        by_bucket = strips.groupBy("bucket").agg(collect_list("strip").alias("strips"))
        own, other = col("own"), col("other")
        max_overlap = least(own["reach"], other["reach"])
        return materialize(
            by_bucket.withColumn("own", explode("strips"))
            .withColumn(
                "other",
                explode(
                    F.filter(
                        "strips", lambda strip: F.abs(strip["band"] - own["band"]) <= 1
                    )
                ),
            )
            .filter(
                ~(own["settled"] & other["settled"])
                & ((own != other) | (own["sets"] > 1))
            )
            .filter(own["has_smaller_partner"] | other["has_smaller_partner"])
            .filter(
                self._is_enough(max_overlap, own["size"] + other["size"] - max_overlap)
            )
            .select("bucket", "own.band", "own.settled", own, other)
        )

    def _links(self, tile_assignments: DataFrame, spanning: bool) -> DataFrame:
        threshold = self.threshold
        tiled_sets = lookup_join(
            tile_assignments, self.sets.select("node", "shingles"), ["node"], "inner"
        )
        return tiled_sets.groupBy("bucket", "tile").applyInArrow(
            lambda tile: find_tile_links(tile, threshold, spanning), LINKS_SCHEMA
        )

    def _is_enough(self, numerator: Column, denominator: Column) -> Column:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )


def _assign_diagonal_tiles(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each set to one tile per strip pair, replicating each strip's representative to all the pair's tiles."""
    n_partitions = greatest("own.parts", "other.parts")
    partition_ids = when(
        col("node") == col("own.typical"), _index_sequence(n_partitions)
    ).otherwise(array(_hash_partition_id(n_partitions)))
    paired = lookup_join(
        entries, pairs, ["bucket", "band", "settled"], "inner"
    ).withColumn("part", explode(partition_ids))
    return _assign_tiles(paired, col("part"), col("part"))


def _assign_all_tiles(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replicate each set to one tile per partition of the other strip."""
    paired = lookup_join(entries, pairs, ["bucket", "band", "settled"], "inner")
    replicated = paired.withColumn("part", explode(_index_sequence(col("other.parts"))))
    return _assign_tiles(replicated, _hash_partition_id(col("own.parts")), col("part"))


def _assign_tiles(
    paired: DataFrame, own_partition: Column, other_partition: Column
) -> DataFrame:
    own_key = array("own.band", col("own.settled").cast("long"), own_partition)
    other_key = array("other.band", col("other.settled").cast("long"), other_partition)
    tile_key = (
        concat(least(own_key, other_key), greatest(own_key, other_key))
        .cast("string")
        .alias("tile")
    )
    side_flags = (own_key <= other_key).alias("is_left"), (own_key >= other_key).alias(
        "is_right"
    )
    return paired.select("bucket", tile_key, *side_flags, "node", "label", "reach")


def _hash_partition_id(n_partitions: Column) -> Column:
    return pmod(xxhash64("node", "bucket"), n_partitions)


def _index_sequence(end: Column) -> Column:
    return sequence(lit(0).cast("long"), end - 1)
