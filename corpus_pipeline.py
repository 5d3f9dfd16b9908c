"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is checkpointed as
Parquet under ``spark.checkpoint.dir`` and read back, so an executor failure recomputes at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm.corpus import read_corpus_table, repartition_for_udf
from nearbite.llm.decontamination import drop_contaminated
from nearbite.llm.jobs import MIN_QUALITY, tokenize_round_trip, training_labels
from nearbite.llm.near_duplicates import drop_near_duplicates
from nearbite.llm.quality import quality_score, train_quality_model
from nearbite.llm.repeated_lines import drop_repeated_lines
from nearbite.sources.tables import locate
from nearbite.workspace import discard, materialize, tidy


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents scoring below ``MIN_QUALITY``."""
    docs = repartition_for_udf(docs)
    return docs.where(
        quality_score(train_quality_model(docs, training_labels(spark, sf_dir)))
        >= MIN_QUALITY
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars`` if present. No documents are dropped."""
    deduped = drop_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(repartition_for_udf(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        repartition_for_udf(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and ``n_tokens``, and whether the tokens decode to the original text."""
    return tokenize_round_trip(
        repartition_for_udf(docs.select("doc_id", "text"))
    ).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", tokenize),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Null text is treated as empty, and an empty input produces an empty result. Rows with the same id are treated as
    one document, and rows with a null id are never considered duplicates. Extra columns pass through unchanged in
    every stage except the last.
    """
    docs = spark.read.parquet(locate(spark, sf_dir, "documents").path)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs
