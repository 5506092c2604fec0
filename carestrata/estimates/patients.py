"""Approximate distinct patient counts from HyperLogLog sketches, which can be merged without rescanning visits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    unix_date,
    when,
    xxhash64,
)

from carestrata.functions.dates import trunc_to_month
from carestrata.functions.measures import sum_counts
from carestrata.functions.text import normalized_diagnosis_code
from carestrata.journeys.timeline import filter_dated_visits
from carestrata.operators.subtotals import subtotals

# 2**14 registers give a standard error of 0.8% and use at most 16 KB.
_HLL_LG_CONFIG_K = 14


def build_patient_sketches(visits: DataFrame) -> DataFrame:
    """Aggregate staged visits into a row count and an HLL sketch of patient ids per month and diagnosis code."""
    return (
        filter_dated_visits(visits)
        .groupBy(
            trunc_to_month("visit_date").alias("visit_month"),
            normalized_diagnosis_code(),
        )
        .agg(*_sketch_aggregates())
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct patients per month and code, per month, per code and overall."""
    grouping_sets = {
        "both": ["visit_month", "code"],
        "month": ["visit_month"],
        "code": ["code"],
    }
    patient_count = hll_sketch_estimate(hll_union_agg("digest"))
    return subtotals(
        sketches,
        "breakdown",
        grouping_sets,
        [sum_counts("n_rows").alias("n_rows"), patient_count.alias("patients")],
    )


def active_patients(visits: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Estimate distinct patients in the ``n``-day rolling window ending on each visit date, as ``patients_<n>d``.

    Dates are partitioned into ``n``-day blocks. Each rolling window is a prefix of its own block plus a
    suffix of the previous block, both computed as cumulative unions. Each daily sketch is therefore merged
    twice per span instead of ``n`` times, and no window frame is longer than a block.
    """
    daily_sketches = (
        filter_dated_visits(visits).groupBy("visit_date").agg(*_sketch_aggregates())
    )
    # Emit each sketch twice: on its visit date and on the day it drops out of the rolling window.
    sketch_events = (
        daily_sketches.withColumn("span", explode(lit(list(spans))))
        .withColumn("expires", explode(lit([False, True])))
        .withColumn(
            "day",
            unix_date("visit_date") + when(col("expires"), col("span")).otherwise(0),
        )
    )
    is_expiry = col("expires")
    sketch = col("digest")
    block_window = Window.partitionBy("span", floor(col("day") / col("span")))
    prefix_window = block_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = block_window.orderBy(desc("day"), is_expiry).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sketch = hll_union_agg(when(~is_expiry, sketch)).over(prefix_window)
    suffix_sketch = hll_union_agg(when(is_expiry, sketch)).over(suffix_window)
    # Skip an empty suffix: a union of zero sketches has fewer registers and would reduce the result's precision.
    rolling_sketch = when(
        hll_sketch_estimate(suffix_sketch) > 0, hll_union(prefix_sketch, suffix_sketch)
    ).otherwise(prefix_sketch)
    return (
        sketch_events.withColumn("patients", hll_sketch_estimate(rolling_sketch))
        .filter(~is_expiry)
        .groupBy("visit_date", "n_rows")
        .agg(
            *[
                F.max(when(col("span") == span, col("patients"))).alias(
                    f"patients_{span}d"
                )
                for span in spans
            ]
        )
    )


def _sketch_aggregates() -> list[Column]:
    # Hash the ids first because the sketch ignores empty strings, which are valid ids.
    return [
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("patient_id"), _HLL_LG_CONFIG_K).alias("digest"),
    ]
