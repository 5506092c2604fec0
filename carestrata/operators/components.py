"""Connected components by iterative graph contraction.

Each iteration merges every node into the minimum of itself and its neighbours under a pseudo-random ordering.
This removes a constant fraction of the nodes regardless of topology, so even a long chain needs only a
logarithmic number of progressively smaller iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from carestrata.operators.joins import lookup_join
from carestrata.storage.scratch import materialize, materialize_with_cleanup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to another node in the two-column ``edge_list``.

    Each component is identified by one of its nodes. The result is materialized.
    """
    return materialize_with_cleanup(lambda: _contract_graph(edge_list))


def _contract_graph(edge_list: DataFrame) -> DataFrame:
    edges = _distinct_edges(edge_list.toDF("one", "other"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_find_min_neighbours(edges, len(mappings)))
        mappings.append(mapping)
        edges = _distinct_edges(
            _relabel_nodes(_relabel_nodes(edges, "one", mapping), "other", mapping)
        )

    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
        if mappings:
            components = materialize(components)
    return components


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    return materialize(
        edges.filter(col("one") != col("other")).select(*endpoints).distinct()
    )


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        # The first iteration uses the natural order: edges often point to the smallest node of their
        # component, which then collapses in a single step.
        priority = xxhash64(endpoint, lit(iteration)) if iteration else lit(0)
        return struct(priority.alias("order"), col(endpoint).alias("node"))

    min_endpoint = least(sort_key("one"), sort_key("other")).alias("first_end")
    endpoints = edges.select(explode(array("one", "other")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("first_end")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    joined = lookup_join(df, mapping.toDF(column, "_merged_into"), [column])
    return joined.withColumn(column, coalesce("_merged_into", column)).select(
        *df.columns
    )
