import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from carestrata.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mixture,
    schedule_mixture,
    solve_exponent,
)
from tests.llm.corpora import documents
from tests.support import to_multiset, to_tuples

SIZES = np.array([1e6, 1e4, 1e2])
N_SOURCES = np.array([1.0, 2.0, 1.0])


def weights(config):
    raw_weights = np.repeat(SIZES, N_SOURCES.astype(int)) ** solve_exponent(
        SIZES, N_SOURCES, config
    )
    return raw_weights / raw_weights.sum()


def entropy(probs):
    return -(probs * np.log(probs)).sum()


def test_bisection_reaches_target_entropy():
    proportional, halfway, uniform = (
        entropy(weights(MixtureConfig(evenness, max_epochs=1e9)))
        for evenness in (0, 0.5, 1)
    )
    assert proportional == pytest.approx(
        entropy(np.array([1e6, 1e4, 1e4, 1e2]) / 1_020_100)
    )
    assert uniform == pytest.approx(np.log(4)) and halfway == pytest.approx(
        (proportional + uniform) / 2
    )


def test_max_epochs_overrides_target_entropy():
    min_weight = weights(MixtureConfig(evenness=1, max_epochs=3, budget=0.5))[-1]
    assert min_weight * 0.5 * 1_020_100 / 100 == pytest.approx(3)
    with pytest.raises(ValueError):
        MixtureConfig(max_epochs=2, budget=3)


@pytest.mark.usefixtures("at_scale")
def test_every_source_fills_its_quota_with_whole_blocks(spark):
    rng = random.Random(0)
    sources = ["hot"] * 1500 + ["middle"] * 300 + [None] * 60
    rows = [
        (doc_id, "", "en", source, rng.randrange(41))
        for doc_id, source in enumerate(sources)
    ]
    rows.append((-1, "", "en", "void", None))
    docs = documents(spark, rows)
    config = MixtureConfig(block_tokens=200)
    plan_df = plan_mixture(docs, config, col("n_chars"))
    schedule_df = schedule_mixture(docs, plan_df, config)
    schedule_rows = schedule_df.collect()
    plan_rows = plan_df.collect()
    assert (
        {row.source for row in plan_rows}
        == {row.source for row in schedule_rows}
        == {"hot", "middle", None}
    )
    assert sum(row.quota for row in plan_rows) == pytest.approx(
        sum(row[4] or 0 for row in rows), abs=2
    )

    for source_plan in plan_rows:
        source_rows = [row for row in schedule_rows if row.source == source_plan.source]
        normalizer = sum(row.source_tokens**row.exponent for row in plan_rows)
        assert source_plan.weight == pytest.approx(
            source_plan.source_tokens**source_plan.exponent / normalizer
        )
        assert (
            source_plan.quota - 40
            < sum(row.n_chars for row in source_rows)
            <= source_plan.quota
            <= 4 * source_plan.source_tokens
        )
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            source_plan.last_epoch,
            source_plan.last_epoch + 1,
        }
        assert len({(row.epoch, row.block) for row in source_rows}) == len(
            {row.position for row in source_rows}
        )

    full_schedule_df = schedule_mixture(
        docs, plan_df.withColumn("last_epoch", lit(1).cast("long")), config
    )
    block_sizes = Counter(
        row.block
        for row in full_schedule_df.filter("source = 'hot' AND epoch = 0").collect()
    )
    sampled_counts = Counter(row.block for row in schedule_rows if row.source == "hot")
    assert (
        len(sampled_counts) < len(block_sizes)
        and sum(sampled_counts[block] < block_sizes[block] for block in sampled_counts)
        <= 1
    )
    assert to_multiset(
        schedule_mixture(docs.repartition(5), plan_df, config)
    ) == to_multiset(schedule_df)


def test_edge_case_rows_are_upsampled_unchanged(odd_docs):
    upsampled_df = mix_sources(odd_docs, MixtureConfig(evenness=0, budget=2))
    assert upsampled_df.columns == odd_docs.columns and to_multiset(
        upsampled_df
    ) == to_multiset(to_tuples(odd_docs) * 2)
