"""Market basket analysis: frequent pairs and frequent itemsets.

Both operators take ``basket_items``: distinct, non-null (basket, item) rows. They read it several times, so
it should be materialized.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from carestrata.functions.measures import ceil_div
from carestrata.operators.joins import lookup_join
from carestrata.session import get_shuffle_partitions
from carestrata.storage.scratch import materialize, materialize_with_cleanup

_MASK_BITS = 63


def frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_items: int = 256
) -> DataFrame:
    """Return (item_a, item_b, baskets_both, baskets_a, baskets_b) for pairs in at least ``min_support`` baskets.

    A catch-all basket contains nearly every item, so enumerating its pairs would cost more than all other
    baskets combined. A frequent pair must also occur outside the ``min_support - 1`` largest baskets, so
    those are not enumerated: each item gets a membership bitmask for them, and the number of shared bits is
    added to a pair's count. Other large baskets are split into tiles of about ``tile_items`` by
    ``tile_items`` and distributed across tasks.
    """
    basket_items = basket_items.toDF("basket", "item")
    large_baskets = materialize(
        basket_items.groupBy("basket").count().filter(col("count") > tile_items)
    )
    largest_ids = [
        row.basket
        for row in large_baskets.orderBy(desc("count")).take(
            min(max(min_support - 1, 0), _MASK_BITS)
        )
    ]
    bit_cases = [
        when(col("basket") == basket, 1 << index)
        for index, basket in enumerate(largest_ids)
    ]
    basket_bit = coalesce(*bit_cases, lit(0)).cast("long")

    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"), bit_or(basket_bit).alias("mask"))
        .filter(col("baskets") >= min_support)
    )
    items_to_pair = lookup_join(
        basket_items.filter(basket_bit == 0),
        frequent_items.select("item"),
        ["item"],
        "semi",
    )
    pairs = _count_pairs(items_to_pair, large_baskets, tile_items).filter(
        col("count") >= min_support - len(largest_ids)
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            frequent_items.toDF(f"item_{side}", f"baskets_{side}", f"mask_{side}"),
            [f"item_{side}"],
        )
    support = col("count") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    return pairs.select(
        "item_a", "item_b", support.alias("baskets_both"), "baskets_a", "baskets_b"
    ).filter(col("baskets_both") >= min_support)


def frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return (items, baskets) for every sorted itemset, of any size, found in at least ``min_support`` baskets.

    Itemsets grow by one item per pass. Each row pairs a frequent itemset with the subsequent items of a basket
    containing it, so baskets are never grouped by item and only counts are shuffled. Item cardinality must be
    bounded, because a basket's frequent items are collected into a single array.
    """
    return materialize_with_cleanup(
        lambda: _mine_itemsets_by_level(
            basket_items.toDF("basket", "item"), min_support
        )
    )


def _mine_itemsets_by_level(basket_items: DataFrame, min_support: int) -> DataFrame:
    singletons = basket_items.select("basket", array("item").alias("items"), "item")
    levels = [_filter_by_support(singletons, min_support)]
    baskets = (
        lookup_join(singletons, levels[0].select("items"), ["items"], "semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("later"))
    )
    occurrences = _extend_itemsets(
        baskets.select(F.slice("later", 1, 0).alias("items"), "later")
    )
    while not levels[-1].isEmpty():
        candidates = _extend_itemsets(
            materialize(occurrences.filter(size("later") > 0))
        )
        levels.append(_filter_by_support(candidates, min_support))
        occurrences = lookup_join(
            candidates, levels[-1].select("items"), ["items"], "semi"
        )
    return reduce(DataFrame.union, levels)


def _count_pairs(
    basket_items: DataFrame, large_baskets: DataFrame, tile_items: int
) -> DataFrame:
    """Return (item_a, item_b, count). A basket's items are hashed into strips, and each strip pair forms a tile."""
    strip_counts = large_baskets.select(
        "basket", ceil_div(col("count"), tile_items).alias("strips")
    )
    n_strips = coalesce("strips", lit(1))

    def collect_strip_items(strip_column: str) -> Column:
        return collect_list(when(col("strip") == col(strip_column), col("item")))

    tile_keys = ["basket", "low", "high"]
    return (
        lookup_join(basket_items, strip_counts, ["basket"])
        .withColumn("strip", pmod(xxhash64("item"), n_strips))
        .withColumn("partner", explode(sequence(lit(0), n_strips - 1)))
        .withColumns(
            {"low": least("strip", "partner"), "high": greatest("strip", "partner")}
        )
        # Tiles are small relative to the pairs they produce, so AQE must not coalesce these partitions.
        .repartition(get_shuffle_partitions(basket_items.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_strip_items("low").alias("low_items"),
            collect_strip_items("high").alias("high_items"),
        )
        .withColumn("one", explode("low_items"))
        .withColumn("other", explode("high_items"))
        .filter((col("low") != col("high")) | (col("one") < col("other")))
        .groupBy(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
        .count()
    )


def _filter_by_support(candidates: DataFrame, min_support: int) -> DataFrame:
    counts = candidates.groupBy("items").agg(count("*").alias("baskets"))
    return materialize(counts.filter(col("baskets") >= min_support))


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset by one item, producing a row for each item in its ``later`` array."""
    return occurrences.select("*", posexplode("later").alias("place", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("later", col("place") + 2, size("later")).alias("later"),
    )
