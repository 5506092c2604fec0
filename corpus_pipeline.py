"""From raw documents to token ids: drop toxic texts, copies and near copies, mix the sources, and encode.

Usage: ``spark-submit corpus_pipeline.py <input directory> <output directory>``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from carestrata.llm.exact_dedup import drop_exact_duplicates
from carestrata.llm.jaccard_join import drop_near_duplicates
from carestrata.llm.mixing import mix_sources
from carestrata.llm.piece_encoding import PieceModel, round_trip
from carestrata.llm.selection import text_digest
from carestrata.llm.tables import read_table
from carestrata.llm.toxicity import drop_toxic, fit_toxicity
from carestrata.session import build_session
from carestrata.storage.scratch import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled data in ``sf_dir``. Null text is treated as empty."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count. Null counts as a source."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, source, token ``ids``, token count and round-trip flag. Null text is treated as empty."""
    hashed_docs = docs.select("doc_id", "source", "text", text_digest().alias("digest"))
    return round_trip(
        hashed_docs, PieceModel.read(), keep=["doc_id", "source", "digest"]
    ).select(
        "doc_id",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (text_digest("decoded") == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", balance_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
