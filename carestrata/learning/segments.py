"""Patient segmentation by visit recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, datediff, lit, stddev_pop, struct

from carestrata.functions.measures import log_scale
from carestrata.learning.features import assemble_feature_vector
from carestrata.plans.staging import filter_valid_visit_dates
from carestrata.plans.summary import visit_totals
from carestrata.storage.scratch import materialize

_MEASURES = ("total_visits", "total_spent", "days_since")


def segment_patients(
    visits: DataFrame, as_of: date, n_segments: int, seed: int = 0
) -> DataFrame:
    """Return each patient's measures before ``as_of`` and a k-means ``segment`` based on their standardized logs."""
    days_since = datediff(lit(as_of), "latest_visit_date")
    totals = visit_totals(
        filter_valid_visit_dates(visits).filter(col("visit_date") < as_of)
    )
    patients = materialize(
        totals.withColumn("days_since", days_since).select("patient_id", *_MEASURES)
    )

    log_measures = [log_scale(measure) for measure in _MEASURES]
    n_patients, *moments = patients.agg(
        count("*"), *[struct(avg(x), stddev_pop(x)) for x in log_measures]
    ).first()
    if not n_patients:
        return patients.withColumn("segment", lit(0))
    standardized = [
        (x - mean) / stddev if stddev else lit(0)
        for x, (mean, stddev) in zip(log_measures, moments)
    ]
    features_df = patients.select("*", assemble_feature_vector(standardized))
    model = KMeans(
        k=n_segments, predictionCol="segment", seed=seed, tol=0.01, maxIter=100
    ).fit(features_df)
    return model.transform(features_df).drop("features")
