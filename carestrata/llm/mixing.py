"""Temperature mixing: rebalance corpus sources towards uniform weights within a token budget.

A source's weight is its token share raised to an exponent: 1 preserves the corpus distribution and 0 weights
all sources equally. The exponent is found by bisection, given a target entropy and a repetition limit.

Sampling uses block permutations. Each source's documents are hashed into small blocks, every epoch visits
the blocks in a new seeded order, and the last epoch is cut off when the source's token quota is exhausted.
Only that cutoff needs to be stored, so a plan has one row per source and is applied with a lookup join and
a filter.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from carestrata.functions.nulls import zero_if_null
from carestrata.llm.tokens import word_count
from carestrata.operators.joins import lookup_join
from carestrata.operators.ordered import with_preceding_aggregate
from carestrata.storage.scratch import materialize

_BISECTION_ITERATIONS = 60
_SCHEDULE_COLUMNS = ("weight", "epoch", "block", "position")


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for temperature mixing.

    ``evenness`` sets the target entropy, from that of the corpus (0) to that of uniform weights (1). No source is
    sampled for more than ``max_epochs`` epochs, even if this leaves the mixture less even than the target.
    ``budget`` is the mixture size as a multiple of the corpus token count. The ``identity`` columns and the
    ``seed`` are hashed to determine a document's block and sort order.
    """

    evenness: float = 0.75
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 1 << 16
    identity: tuple[str, ...] = ("doc_id", "text")
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.evenness <= 1 or self.block_tokens < 1:
            raise ValueError(
                "evenness must be from 0 to 1, and a block must hold a token"
            )
        if not 0 <= self.budget <= self.max_epochs:
            raise ValueError("the budget must be from 0 to max_epochs times the corpus")


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as the mixture samples it. See :func:`plan_mixture`."""
    return _explode_epochs(
        docs, plan_mixture(docs, config, token_count), config
    ).select("row.*")


def schedule_mixture(
    docs: DataFrame, plan: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return one row per sampled document and epoch, adding its source's ``weight`` and its schedule position.

    ``epoch`` is the zero-based pass over the source. Sorting by ``position`` (roughly 0 to 1) keeps blocks
    contiguous and spreads each source evenly over the run. Input columns with these names are replaced.
    """
    sampled_docs = _explode_epochs(docs.drop(*_SCHEDULE_COLUMNS), plan, config)
    epoch_fraction = _block_order(col("epoch"), config) / 2.0**64 + 0.5
    position = (col("epoch") + epoch_fraction) * try_divide(
        "source_tokens", greatest("quota", lit(1))
    )
    return sampled_docs.withColumn("position", position).select(
        "row.*", *_SCHEDULE_COLUMNS
    )


def plan_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per ``source`` with its ``weight``, token ``quota`` and last-epoch cutoff.

    ``token_count`` gives a document's size and defaults to its word count. A source never exceeds its quota, and
    falls short by less than the size of the cutoff document. Null is treated as a regular source. Null, empty and
    negative sizes count as zero tokens; such documents are sampled with their blocks, but a source with no tokens
    gets no weight. Documents are never truncated. Rows with the same identity are all counted, and are included or
    excluded together. Empty input returns an empty plan.
    """
    size = greatest(
        (word_count() if token_count is None else token_count).cast("long"), lit(0)
    ).alias("tokens")
    doc_sizes = materialize(docs.select(*_sampling_columns(config), size))
    source_totals = doc_sizes.groupBy("origin").agg(
        F.sum("tokens").alias("source_tokens"), count("*").alias("docs")
    )
    quotas = _compute_quotas(
        materialize(source_totals.filter(col("source_tokens") > 0)), config
    )
    cutoffs = _find_quota_cutoffs(
        _with_block(lookup_join(doc_sizes, quotas, ["origin"], "inner")), config
    )
    plan = quotas.join(cutoffs, "origin")
    return materialize(plan.select("origin.source", *plan.columns[1:]))


def solve_exponent(
    token_counts: np.ndarray, n_sources: np.ndarray, config: MixtureConfig
) -> float:
    """Solve for the mixing exponent, given ``n_sources[i]`` sources of size ``token_counts[i]``.

    Entropy and repetition both increase as the exponent decreases, so this returns the largest exponent that
    reaches the target entropy, unless the repetition limit requires a larger one.
    """
    shares = token_counts / (token_counts @ n_sources)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ n_sources)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))) @ n_sources

    target_entropy = entropy(1) + config.evenness * (entropy(0) - entropy(1))
    target_exponent = _bisect_threshold(
        lambda exponent: entropy(exponent) < target_entropy
    )
    min_exponent = _bisect_threshold(
        lambda exponent: config.budget * (weights(exponent) / shares).max()
        <= config.max_epochs
    )
    return max(target_exponent, min_exponent)


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the threshold in [0, 1] at which ``predicate`` becomes true, or 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_quotas(source_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    # Safe to collect: n tokens allow at most sqrt(2n) distinct sizes, regardless of the number of sources.
    size_histogram = (
        source_totals.groupBy("source_tokens")
        .count()
        .toArrow()
        .sort_by("source_tokens")
    )
    token_counts, n_sources = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = (
        solve_exponent(token_counts, n_sources, config) if len(token_counts) else 1.0
    )
    weight = try_divide(
        F.pow("source_tokens", exponent), lit(float(token_counts**exponent @ n_sources))
    )
    quota = least(
        F.round(weight * config.budget * float(token_counts @ n_sources)),
        floor(col("source_tokens") * config.max_epochs),
    )
    return source_totals.select(
        "origin",
        "source_tokens",
        lit(exponent).alias("exponent"),
        weight.alias("weight"),
        quota.cast("long").alias("quota"),
        ceil((col("source_tokens") + col("docs")) / config.block_tokens).alias(
            "n_blocks"
        ),
    ).withColumns(
        {
            "last_epoch": expr("quota DIV source_tokens"),
            "room": expr("quota % source_tokens"),
        }
    )


def _find_quota_cutoffs(
    docs_with_blocks: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Find, for each source, the first document in the last epoch that would exceed the quota."""
    last_epoch_docs = docs_with_blocks.select(
        "origin", "tokens", "room", *_shuffle_sort_keys(col("last_epoch"), config)
    )
    cutoff_blocks = materialize(
        _find_first_overflow(last_epoch_docs, ["origin"], "block_order")
    )
    cutoff_block_docs = lookup_join(
        last_epoch_docs.drop("room"), cutoff_blocks, ["origin", "block_order"], "inner"
    )
    cutoffs = _find_first_overflow(
        cutoff_block_docs, ["origin", "block_order"], "doc_order"
    )
    return cutoffs.select("origin", struct("block_order", "doc_order").alias("stop"))


def _find_first_overflow(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Find each key's first ``order_by`` value where cumulative tokens exceed ``room``, and the quota left before it."""
    token_totals = materialize(
        df.groupBy(*keys, order_by, "room").agg(F.sum("tokens").alias("tokens"))
    )
    running_totals = with_preceding_aggregate(
        token_totals, "spent", F.sum, col("tokens"), keys, [order_by]
    )
    remaining = col("room") - zero_if_null("spent")
    return running_totals.filter((remaining >= 0) & (remaining < col("tokens"))).select(
        *keys, order_by, remaining.alias("room")
    )


def _explode_epochs(
    docs: DataFrame, plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    packed_docs = docs.select(struct("*").alias("row"), *_sampling_columns(config))
    docs_with_plan = _with_block(
        lookup_join(
            packed_docs,
            plan.withColumn("origin", struct("source")),
            ["origin"],
            "inner",
        )
    )
    last_epoch = col("last_epoch")
    n_epochs = last_epoch + (
        (col("room") > 0)
        & (struct(*_shuffle_sort_keys(last_epoch, config)) < col("stop"))
    ).cast("long")
    return docs_with_plan.withColumn(
        "epoch", explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
    )


def _sampling_columns(config: MixtureConfig) -> list[Column]:
    # Wrap the source in a struct to make the join key null-safe.
    return [
        struct("source").alias("origin"),
        xxhash64(lit(config.seed), *config.identity).alias("draw"),
    ]


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn("block", pmod("draw", "n_blocks"))


def _block_order(epoch: Column, config: MixtureConfig) -> Column:
    return xxhash64(lit(config.seed), "origin", epoch, "block")


def _shuffle_sort_keys(epoch: Column, config: MixtureConfig) -> list[Column]:
    return [
        _block_order(epoch, config).alias("block_order"),
        xxhash64("draw", epoch).alias("doc_order"),
    ]
