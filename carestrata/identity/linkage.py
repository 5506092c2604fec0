"""Unsupervised probabilistic record linkage (Fellegi and Sunter, "A Theory for Record Linkage", 1969).

Record pairs are compared field by field, giving each field an agreement level: exact, close or different.
The u-probabilities (level frequencies among non-matches) are estimated from random pairs and adjusted for term
frequency. The m-probabilities (level frequencies among matches) and the match prior are estimated from the
candidate pairs by expectation maximization (EM). Spark generates and counts the pairs; model fitting uses only
the counts of the 256 agreement patterns, bucketed by term frequency adjustment in half-bit steps.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    greatest,
    inline,
    lag,
    least,
    lit,
    log2,
    nullif,
    pmod,
    regexp_replace,
    struct,
    try_divide,
    when,
    xxhash64,
)

from carestrata.functions.dates import EXTENDED_FORMATS, parse_date
from carestrata.functions.nulls import present, zero_if_null
from carestrata.functions.text import normalize_text_or_null
from carestrata.identity.candidates import (
    find_similar_identities,
    close_dates,
    close_names,
)
from carestrata.identity.matching import IDENTITY_FIELDS, UNKNOWN_BIRTH_DATE
from carestrata.operators.joins import lookup_join
from carestrata.storage.scratch import materialize, materialize_with_cleanup

FIELDS = (*IDENTITY_FIELDS, "gender")
AGREEMENT_LEVELS = ("exact", "close", "different")

_BIRTH_FORMATS = (*EXTENDED_FORMATS, "yyyy/M/d", "yyyyMMdd")
_RANDOM_GROUP_SIZE = 16
_PRIOR_PAIRS = 0.5
_EM_ITERATIONS = 100
# Maximum expected aliases per person. With n competing candidates, each probability is capped at _ALIASES / n.
_ALIASES = 3
# Pairs capped below this probability are excluded from training: they do not show how true matches differ.
_LEARNED_FROM = 0.5

# One agreement level per field, in FIELDS order (None if the field is null in either record), optionally
# followed by the term frequency adjustment in bits.
AgreementPattern = tuple[str | float | None, ...]


@dataclass(frozen=True)
class LinkageModel:
    """Match weights in base-2 log odds: a prior, plus an additive weight per field and agreement level."""

    prior_weight: float
    level_weights: Mapping[tuple[str, str], float]

    def probability(self, pattern: AgreementPattern) -> float:
        agreement_weight = sum(
            self.level_weights.get(key, 0.0) for key in zip(FIELDS, pattern)
        )
        return 1 / (
            1
            + 2 ** -(self.prior_weight + agreement_weight + sum(pattern[len(FIELDS) :]))
        )

    def weight_column(self) -> Column:
        """Return the log odds expression for rows with one agreement level per field and a ``rarity`` column."""
        weights = [
            when(col(field) == level, weight)
            for (field, level), weight in self.level_weights.items()
        ]
        return reduce(
            add, map(zero_if_null, weights), self.prior_weight + col("rarity")
        )


def link_records(raw_patients: DataFrame, min_probability: float = 0.1) -> DataFrame:
    """Return candidate id pairs with ``match_probability``, ``match_weight`` and per-field agreement levels.

    Candidates match exactly or closely on first name, last name and birth date, or match exactly on two of
    these while the third is null or different. Ids that share an identity are each paired with its minimum
    id, so the result should be clustered at a chosen probability threshold.

    ``match_weight`` scores the pair in isolation, weighting common values less than rare ones. For a pair
    with a null or different field, the probability is also capped based on how many identities share the
    other two fields. Pairs whose cap is below ``min_probability`` (e.g. among hundreds of people with the
    same name) are omitted; close matches in the same block are still returned.
    """
    records = materialize(_prepare_records(raw_patients))
    canonical_record = F.min(struct("patient_id", *FIELDS)).alias("record")
    identities = materialize(
        records.groupBy(*IDENTITY_FIELDS).agg(
            canonical_record, F.count("*").alias("n_records")
        )
    )
    random_pair_counts = _count_patterns(
        _compare_pairs(_sample_random_pairs(records)), FIELDS
    )

    def build_candidate_comparisons() -> DataFrame:
        pairs = _generate_candidate_pairs(
            records, identities, min(min_probability, _LEARNED_FROM)
        )
        adjusted_pairs = _with_term_frequency_adjustment(
            materialize(_compare_pairs(pairs)),
            identities,
            _estimate_level_probabilities(random_pair_counts),
        )
        id_cols = "a.patient_id", "b.patient_id"
        return adjusted_pairs.withColumns(
            {"patient_id_a": least(*id_cols), "patient_id_b": greatest(*id_cols)}
        ).drop("a", "b")

    candidates = materialize_with_cleanup(build_candidate_comparisons)
    training_pairs = candidates.filter(col("ceiling") >= _LEARNED_FROM)
    weight = fit_model(
        _count_patterns(training_pairs, (*FIELDS, "rarity")), random_pair_counts
    ).weight_column()
    probability = least(
        1 / (1 + F.pow(lit(2.0), -col("match_weight"))), "ceiling"
    ).alias("match_probability")
    agreement_cols = [col(field).alias(f"{field}_agreement") for field in FIELDS]
    return (
        candidates.filter(col("ceiling") >= min_probability)
        .withColumn("match_weight", weight)
        .groupBy("patient_id_a", "patient_id_b")
        .agg(F.max(struct(probability, "match_weight", *agreement_cols)).alias("best"))
        .select("patient_id_a", "patient_id_b", "best.*")
    )


def fit_model(
    candidate_counts: Mapping[AgreementPattern, int],
    random_pair_counts: Mapping[AgreementPattern, int],
) -> LinkageModel:
    """Fit the model by EM, using pattern counts from the candidates and from about one random pair per record."""
    n_records = sum(random_pair_counts.values())
    n_pairs = max(n_records * (n_records - 1) / 2, sum(candidate_counts.values()))
    u_probs = _estimate_level_probabilities(random_pair_counts)
    expected_matches = {
        pattern: count / 2 for pattern, count in candidate_counts.items()
    }
    for _ in range(_EM_ITERATIONS):
        n_matches = sum(expected_matches.values())
        model = LinkageModel(
            math.log2(
                (n_matches + _PRIOR_PAIRS) / (n_pairs - n_matches + _PRIOR_PAIRS)
            ),
            {
                key: math.log2(m_prob / u_probs[key])
                for key, m_prob in _estimate_level_probabilities(
                    expected_matches
                ).items()
            },
        )
        expected_matches = {
            pattern: count * model.probability(pattern)
            for pattern, count in candidate_counts.items()
        }
    return model


def _estimate_level_probabilities(
    pattern_counts: Mapping[AgreementPattern, float],
) -> dict[tuple[str, str], float]:
    """Estimate each agreement level's smoothed probability among pairs where its field is non-null on both sides."""
    counts = Counter(
        {(field, level): _PRIOR_PAIRS for field in FIELDS for level in AGREEMENT_LEVELS}
    )
    for pattern, count in pattern_counts.items():
        counts.update({key: count for key in zip(FIELDS, pattern) if key in counts})
    return {
        (field, level): n / sum(counts[field, lvl] for lvl in AGREEMENT_LEVELS)
        for (field, level), n in counts.items()
    }


def _prepare_records(raw_patients: DataFrame) -> DataFrame:
    """Return distinct records with at least two non-null identity fields, normalizing names to letters and spaces."""
    name_cols = [
        normalize_text_or_null(regexp_replace(name, r"\P{L}+", " ")).alias(name)
        for name in ("first_name", "last_name")
    ]
    birth_date = nullif(parse_date("dob", _BIRTH_FORMATS), lit(UNKNOWN_BIRTH_DATE))
    gender = F.left(normalize_text_or_null("gender"), lit(1))
    return (
        raw_patients.filter(present("patient_id"))
        .select(
            "patient_id",
            *name_cols,
            date_format(birth_date, "yyyyMMdd").alias("birth_date"),
            gender.alias("gender"),
        )
        .dropna(thresh=2, subset=list(IDENTITY_FIELDS))
        .distinct()
    )


def _generate_candidate_pairs(
    records: DataFrame, identities: DataFrame, min_probability: float
) -> DataFrame:
    """Generate record pairs as struct columns ``a`` and ``b``, with their match probability cap in ``ceiling``."""
    # Wrap the fields in a struct to make the join null-safe.
    identity_key = struct(*IDENTITY_FIELDS).alias("identity")
    keyed_records = records.select(
        identity_key, struct("patient_id", *FIELDS).alias("a")
    )
    duplicates = materialize(identities.filter(col("n_records") > 1))
    exact_pairs = lookup_join(
        keyed_records,
        duplicates.select(identity_key, col("record").alias("b")),
        ["identity"],
    ).drop("identity")
    similar_pairs = exact_pairs.unionByName(
        find_similar_identities(identities)
    ).withColumn("ceiling", lit(1.0))
    return similar_pairs.unionByName(_block_on_two_fields(identities, min_probability))


def _block_on_two_fields(identities: DataFrame, min_probability: float) -> DataFrame:
    """Pair identities that share two fields, skipping blocks too large to reach ``min_probability``.

    Fuzzy matches on the third field are excluded to avoid duplicating pairs from :func:`find_similar_identities`.
    """

    def build_blocking_key(excluded_field: str) -> Column:
        first_field, second_field = (
            field for field in IDENTITY_FIELDS if field != excluded_field
        )
        return struct(
            lit(excluded_field).alias("field"),
            col(first_field).alias("one"),
            col(second_field).alias("other"),
        )

    block_keys = ["field", "one", "other"]
    keyed_records = identities.select(
        inline(array(*map(build_blocking_key, IDENTITY_FIELDS))), "record"
    ).filter(present(*block_keys))
    blocks = materialize(
        keyed_records.groupBy(*block_keys)
        .count()
        .filter(col("count") > 1)
        .select(
            *block_keys,
            least(try_divide(lit(_ALIASES), col("count") - 1), lit(1.0)).alias(
                "ceiling"
            ),
        )
        .filter(col("ceiling") >= min_probability)
    )
    block_records = materialize(lookup_join(keyed_records, blocks, block_keys, "inner"))
    right_records = block_records.select(*block_keys, col("record").alias("b"))
    pairs = block_records.withColumnRenamed("record", "a").join(
        right_records, block_keys
    )
    is_similar = coalesce(
        *(
            when(col("field") == field, _is_fuzzy_match(field))
            for field in IDENTITY_FIELDS
        ),
        lit(False),
    )
    return pairs.filter((col("a") < col("b")) & ~is_similar).select("a", "b", "ceiling")


def _with_term_frequency_adjustment(
    comparisons: DataFrame,
    identities: DataFrame,
    u_probs: Mapping[tuple[str, str], float],
) -> DataFrame:
    """Add ``rarity``: the summed log2 ratios of overall to value-specific u-probability, rounded to half a bit."""
    n_identities, adjustments = identities.count(), []
    for field in IDENTITY_FIELDS:
        value_counts = materialize(identities.groupBy(field).count())
        for side in "ab":
            keyed_pairs = comparisons.withColumn("value", col(side)[field])
            comparisons = lookup_join(
                keyed_pairs, value_counts.toDF("value", f"{side}_{field}s"), ["value"]
            ).drop("value")
        level = col(field)
        u_exact = u_probs[field, "exact"]
        u_close = u_probs[field, "close"]
        n_other_identities = greatest(
            greatest(f"a_{field}s", f"b_{field}s") - 2, lit(0)
        )
        # Smooth toward the overall u-probability with a pseudocount of one.
        term_frequency = (n_other_identities + 1) / (n_identities + 1 / u_exact)
        ratio = when(level == "exact", u_exact / term_frequency).when(
            level == "close", least(u_close / term_frequency, lit(1.0))
        )
        adjustments.append(zero_if_null(log2(ratio)))
    return comparisons.select(
        "a",
        "b",
        "ceiling",
        *FIELDS,
        (F.round(2 * sum(adjustments)) / 2).alias("rarity"),
    )


def _sample_random_pairs(records: DataFrame) -> DataFrame:
    """Sample about one pair per record by pairing adjacent rows within small hash buckets."""
    n_buckets = records.count() // _RANDOM_GROUP_SIZE + 1
    row_hash = xxhash64(*records.columns)
    record = struct("patient_id", *FIELDS)
    previous_record = lag(record).over(
        Window.partitionBy(pmod(row_hash, lit(n_buckets))).orderBy(row_hash)
    )
    return records.select(record.alias("a"), previous_record.alias("b"))


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Filter to pairs with different ids and add an agreement level column for each field."""

    def compare_field(field: str) -> Column:
        left = col("a")[field]
        right = col("b")[field]
        is_close = _is_fuzzy_match(field)
        return (
            when(left == right, "exact")
            .when(is_close, "close")
            .when(left != right, "different")
            .alias(field)
        )

    return pairs.filter(col("a.patient_id") != col("b.patient_id")).select(
        "*", *map(compare_field, FIELDS)
    )


def _is_fuzzy_match(field: str) -> Column:
    return (close_dates if field == "birth_date" else close_names)(
        col("a")[field], col("b")[field]
    )


def _count_patterns(
    comparisons: DataFrame, columns: tuple[str, ...]
) -> dict[AgreementPattern, int]:
    counts = comparisons.groupBy(*columns).count().collect()
    return {tuple(row[:-1]): row["count"] for row in sorted(counts, key=str)}
