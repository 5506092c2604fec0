"""Queries that run each corpus operator on its full input table with default parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from carestrata.llm import toxicity
from carestrata.llm.exact_dedup import group_exact_duplicates
from carestrata.llm.html_extraction import extract_main_text
from carestrata.llm.jaccard_join import cluster_near_duplicates
from carestrata.llm.license_scan import UNKNOWN, find_licenses
from carestrata.llm.lm_scoring import Unigrams, score_documents
from carestrata.llm.mixing import MixtureConfig, plan_mixture, schedule_mixture
from carestrata.llm.multi_index import Searcher, build_index
from carestrata.llm.piece_encoding import PieceModel, round_trip
from carestrata.llm.secret_scan import GENERIC_RULES, find_secrets
from carestrata.llm.tables import read_table
from carestrata.llm.tokens import word_count
from carestrata.storage.scratch import materialize

NEIGHBOURS = 10
TARGET_RECALL = 0.97


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest other embeddings, with distances, for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 100 == 0)
    searcher = Searcher(build_index(vectors), NEIGHBOURS)
    neighbours = searcher.search(
        queries, searcher.cells_for_recall(queries, TARGET_RECALL)
    )
    return neighbours.select(
        "query_id", "rank", "vec_id", col("distance").alias("score")
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the log10 probability of each document, holding out 10% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(0, of=10).alias("held_out")
    )
    unigrams = Unigrams.of(PieceModel.read(model_path))
    return score_documents(
        docs, unigrams, learn_from=~col("held_out"), keep=["doc_id", "held_out"]
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"), PieceModel.read(model_path)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mixture, with its position in the training order."""
    docs = read_table(spark, data_dir, "documents")
    stat_cols = word_count().alias("n_tokens"), xxhash64("text").alias("text_hash")
    doc_stats = materialize(docs.select("doc_id", "source", *stat_cols))
    config = MixtureConfig(identity=("doc_id", "text_hash"))
    return schedule_mixture(
        doc_stats, plan_mixture(doc_stats, config, col("n_tokens")), config
    ).drop("text_hash")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of all secrets in each document, plus counts and a digest of the generic-rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(F.filter("secrets", lambda secret: secret["verified"]))
        .cast("long")
        .alias("n_verified"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their spans, and the number of unrecognized legal sentences."""
    spans = transform(
        "licenses",
        lambda match: concat_ws(":", match["name"], match["start"], match["end"]),
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join(array_sort(array_distinct("licenses.name")), ",").alias("licenses"),
        size("licenses").cast("long").alias("n_statements"),
        array_join(spans, ",").alias("spans"),
        array_join("sentences", ",").alias("sentences"),
        size(F.filter("sentences", lambda sentence: sentence == UNKNOWN))
        .cast("long")
        .alias("n_unknown"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its text digest and the id retained from its exact-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    hashed_docs = docs.select(
        "doc_id", "text", sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    )
    return group_exact_duplicates(hashed_docs, keep=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out the labels of 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate connected component."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
