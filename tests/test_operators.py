"""Test generic operators against brute-force results, with hot keys split as they would be at scale."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
)

from carestrata.operators.baskets import frequent_pairs, frequent_itemsets
from carestrata.operators.checks import (
    ChecksFailed,
    check_report,
    not_null,
    relationships,
    require_checks_passed,
    unique,
)
from carestrata.operators.components import connected_components
from carestrata.operators.joins import many_to_many_join, lookup_join
from carestrata.operators.keyed import diff_snapshots
from carestrata.operators.ordered import asof_join, with_preceding_aggregate
from carestrata.operators.quantiles import exact_quantiles
from carestrata.operators.similarity import find_similar_texts
from carestrata.operators.skew import find_hot_keys, deterministic_salt
from carestrata.session import session_settings
from tests.support import to_multiset, make_df, to_tuples


def make_skewed_rows(seed, count, hot_keys):
    rng = random.Random(seed)
    return [
        (rng.choice(hot_keys) if rng.random() < 0.6 else f"k{rng.randrange(40)}", n)
        for n in range(count)
    ]


def max_partition_size(df):
    return max(
        count for _, count in to_tuples(df.groupBy(spark_partition_id()).count())
    )


def make_baskets_df(spark, baskets, item_type):
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    return make_df(spark, rows, f"basket int, item {item_type}")


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current = [i]
        for j, right_char in enumerate(right, 1):
            current.append(
                min(
                    previous[j] + 1,
                    current[-1] + 1,
                    previous[j - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def test_sampling_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(900_000).select(greatest("id", lit(299_999)).alias("key"))
    assert to_tuples(df.filter(find_hot_keys(df, ["key"]).matches()).distinct()) == [
        (299_999,)
    ]
    assert not find_hot_keys(spark.range(900_000), ["id"])


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    df = make_df(
        spark, make_skewed_rows(1, 200, ["hot", "unmatched", None]), "key string, n int"
    )
    lookup = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
        "key string, m int",
    )
    assert to_multiset(lookup_join(df, lookup, ["key"], how)) == to_multiset(
        df.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("key", range(-4, 1))
def test_salting_distributes_exact_duplicates_across_partitions(spark, key):
    duplicates = spark.range(0, 6400, 1, 64).select(least("id", lit(key)).alias("key"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_size(
                lookup_join(
                    duplicates, spark.range(-4, 3).toDF("key"), ["key"], "inner"
                )
            )
            < 6400 / 3
        )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_hot_keys_on_either_side_matches_plain_join(spark, how):
    left = make_df(
        spark,
        [*make_skewed_rows(2, 100, ["both", "left", None]), ("right", -1)],
        "key string, n int",
    )
    right = make_df(
        spark, make_skewed_rows(3, 100, ["both", "right", None]), "key string, m int"
    )
    assert to_multiset(many_to_many_join(left, right, ["key"], how)) == to_multiset(
        left.join(right, "key", how)
    )


def test_salt_is_stable_when_task_retry_reorders_rows(spark):
    df = make_df(
        spark, make_skewed_rows(11, 200, ["hot"]), "key string, n int"
    ).repartition(4, "n")
    reordered = df.sortWithinPartitions(desc("n"))
    assert to_multiset(df.select("n", deterministic_salt(df))) == to_multiset(
        reordered.select("n", deterministic_salt(reordered))
    )


def test_key_skewed_only_by_join_fanout_is_split_across_partitions(spark):
    left, right = (
        spark.range(2000).select(least("id", lit(0)).alias("key"), col("id").alias(n))
        for n in "ab"
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert (
            max_partition_size(many_to_many_join(left, right, ["key"]))
            < 2000 * 2000 / 3
        )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    ("fold", "keys"),
    [(F.sum, ["key"]), (F.max, ["key"]), (F.min, ["key"]), (F.sum, [])],
)
def test_preceding_aggregate_matches_plain_window(spark, fold, keys):
    df = make_df(
        spark, make_skewed_rows(4, 300, ["hot", "warm", None]), "key string, n int"
    )
    value = when(~col("n").between(100, 220), F.hash("n"))
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn("so_far", fold(value).over(window))
    assert to_multiset(
        with_preceding_aggregate(df, "so_far", fold, value, keys, [desc("n")])
    ) == to_multiset(expected)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregate_balances_single_group_across_partitions(spark, keys):
    df = spark.range(8000).withColumn("key", least("id", lit(0)))
    assert (
        max_partition_size(
            with_preceding_aggregate(df, "ahead", F.sum, lit(1), keys, ["id"]).filter(
                "ahead = id"
            )
        )
        < 1300
    )


@pytest.mark.usefixtures("at_scale")
def test_asof_join_selects_latest_row_at_or_before_timestamp(spark):
    rng = random.Random(5)
    times = [None, *range(12)]
    rows = [
        (key, rng.choice(times)) for key, _ in make_skewed_rows(6, 300, ["hot", None])
    ]
    notes = [None, "a", "b"]
    history = [
        (key, rng.choice(times[::3]), rng.choice(notes))
        for key, _ in make_skewed_rows(7, 80, ["hot", None])
    ]

    def find_match(key, ts):
        candidates = [
            row[1:]
            for row in history
            if None not in (key, ts, row[1]) and row[0] == key and row[1] <= ts
        ]
        return max(
            candidates, key=lambda row: (row[0], row[1] or ""), default=(None, None)
        )

    left = make_df(spark, rows, "key string, at int")
    right = make_df(spark, history, "key string, since int, note string")
    assert to_multiset(asof_join(left, right, ["key"], "at", "since")) == to_multiset(
        (*row, *find_match(*row)) for row in rows
    )


def test_diff_snapshots_matches_null_keys_and_detects_removals(spark):
    old = make_df(spark, [(None, 1), ("same", None), ("gone", 3)], "key string, n int")
    new = make_df(
        spark, [(None, None), ("same", None), ("new", None)], "key string, n int"
    )
    expected = [
        (None, "changed", 1, None),
        ("gone", "removed", 3, None),
        ("new", "added", None, None),
    ]
    assert to_multiset(diff_snapshots(old, new, ["key"])) == to_multiset(expected)


def test_checks_support_any_table_and_column(spark):
    df = make_df(spark, [(1,), (1,), (1,), (2,), (None,), (None,)], "bed int")
    parent_df = make_df(spark, [(1,), (2,), (None,)], "bed int")
    report = check_report(
        "beds", df, [unique("bed"), not_null("bed"), relationships("bed", parent_df)]
    )
    outcomes = [
        ("unique", 1, "fail"),
        ("not_null", 2, "fail"),
        ("relationships", 0, "pass"),
    ]
    assert to_multiset(report) == to_multiset(
        ("beds", "bed", *outcome) for outcome in outcomes
    )
    with pytest.raises(ChecksFailed) as exc_info:
        require_checks_passed(report)
    assert {row.check_name for row in exc_info.value.failed} == {"unique", "not_null"}


def test_quantiles_are_exact(spark):
    rng = random.Random(8)
    groups = {
        "single": [Decimal("5.00")],
        "equal": [Decimal("0.00")] * 9,
        "narrow": [Decimal(rng.randrange(100_000, 100_300)) / 100 for _ in range(400)],
        "wide": [
            Decimal(rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(11))) / 100
            for _ in range(501)
        ],
    }
    quantiles = {
        "low": Fraction(1, 4),
        "median": Fraction(1, 2),
        "high": Fraction(95, 100),
        "top": Fraction(1),
    }
    rows = [(key, x) for key, values in groups.items() for x in [*values, None]]
    df = make_df(spark, rows, "key string, x decimal(10,2)")
    assert to_multiset(exact_quantiles(df, ["key"], "x", quantiles)) == to_multiset(
        (
            key,
            len(values),
            *[
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ],
        )
        for key, values in groups.items()
    )


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain_edges = [(n, n + 1) for n in range(200)]
    star_edges = [(1500, n) for n in range(1000, 2000)]
    edges = make_df(
        spark, [*chain_edges, *star_edges, (-1, -2), (-5, -5)], "a int, b int"
    )
    members = defaultdict(set)
    for node, component in to_tuples(connected_components(edges)):
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == [
        [-2, -1],
        list(range(201)),
        list(range(1000, 2000)),
    ]


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(0, 2), (1, 2), (2, 2), (2, 1000), (3, 8)]
)
def test_find_similar_texts_matches_brute_force(spark, max_edits, crowd):
    rng = random.Random(max_edits)

    def random_affix():
        return "".join(rng.choices("aб𝔓", k=rng.randrange(4)))

    rows = sorted(
        {
            (
                rng.randrange(2),
                random_affix() + rng.choice(["", "shared stem"]) + random_affix(),
            )
            for _ in range(300)
        }
    )
    pairs = [
        (key, a, b, edit_distance(a, b))
        for (key, a), (other_key, b) in combinations(rows, 2)
        if key == other_key
    ]
    names_df = make_df(spark, [*rows, *rows[:5], (0, None)], "key int, name string")
    actual = find_similar_texts(names_df, ["key"], "name", max_edits, crowd)
    assert to_multiset(actual) == to_multiset(
        pair for pair in pairs if pair[-1] <= max_edits
    )


@pytest.mark.parametrize("min_baskets", [1, 3, 20])
def test_pair_counts_include_largest_baskets(spark, min_baskets):
    rng = random.Random(9)
    baskets = [
        sorted(rng.sample(range(size + 3), size))
        for size in [40, 40, 35, 30, 22, 9, 5, *[4] * 70, 1]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    baskets_df = make_baskets_df(spark, baskets, "int")
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert expected and to_multiset(
        frequent_pairs(baskets_df, min_baskets, tile_items=4)
    ) == to_multiset(expected)


def test_frequent_itemsets_have_no_size_limit(spark):
    rng = random.Random(10)
    baskets = [
        sorted(rng.sample("abcdefghij", rng.randrange(1, 5))) for _ in range(40)
    ] + [list("acdfgj")] * 3
    itemsets = Counter(
        itemset
        for basket in baskets
        for size in range(1, 7)
        for itemset in combinations(basket, size)
    )
    baskets_df = make_baskets_df(spark, baskets, "string")
    actual = [
        (tuple(items), count)
        for items, count in to_tuples(frequent_itemsets(baskets_df, 3))
    ]
    assert to_multiset(actual) == to_multiset(
        (itemset, count) for itemset, count in itemsets.items() if count >= 3
    )
