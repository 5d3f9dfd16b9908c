"""Jobs that run each corpus operator on a data directory's full tables and return one row per document or page."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import byte_pairs
from nearbite.llm.corpus import read_corpus_table, read_texts
from nearbite.llm.decontamination import find_leaks
from nearbite.llm.host_reputation import ALLOW, BLOCK, Rule, classify_urls, with_rules
from nearbite.llm.main_text import with_main_text
from nearbite.llm.near_duplicates import near_duplicate_clusters
from nearbite.llm.quality import quality_score, train_quality_model
from nearbite.llm.repeated_lines import build_keep_bitmaps, with_kept_lines
from nearbite.llm.repeated_spans import remove_repeated_spans
from nearbite.llm.secret_scan import (
    PATTERNS,
    TAGGER_KIND,
    train_secret_tagger,
    with_secrets,
)
from nearbite.sources.tables import InputSource

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# A page is labelled bad if its URL contains any of these words.
SPAM_WORDS = tuple(
    "ads adult bets betting casino escort gambling pills poker porn spam viagra xxx".split()
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIN_QUALITY = 0.5


def contamination_report(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report whether each document contains a benchmark item, with the metrics of its best match."""
    leaks = find_leaks(
        read_texts(spark, data), read_corpus_table(spark, data, "benchmark")
    )
    best_match = F.max(F.struct("lcs_share", "has_answer", "item_id", "cosine")).alias(
        "closest"
    )
    matches = leaks.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), best_match
    )
    doc_ids = read_corpus_table(spark, data, "documents").select("doc_id")
    return doc_ids.join(
        matches.withColumnRenamed("doc_id", "holder"),
        F.expr("doc_id <=> holder"),
        "left",
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "closest.*",
    )


def url_verdicts(
    spark: SparkSession,
    data: InputSource,
    *,
    rules: Sequence[Rule] = URL_RULES,
    spam_words: Sequence[str] = SPAM_WORDS,
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to host reputation.

    Pages are unlabelled, so labels are derived heuristically: a page is bad if a rule blocks it or its URL contains a
    spam word, and good otherwise.
    """
    pages = read_corpus_table(spark, data, "pages").select("page_id", "url")
    is_spam = F.arrays_overlap(
        F.split(F.lower("url"), "[^a-z]+"), F.lit(list(spam_words))
    )
    outcomes = with_rules(pages, rules).select(
        "url", (is_spam | F.col("verdict").eqNullSafe(BLOCK)).alias("bad")
    )
    classified = classify_urls(pages, outcomes, rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def quality_scores(spark: SparkSession, data: InputSource) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` third."""
    documents = read_texts(spark, data)
    model = train_quality_model(documents, training_labels(spark, data))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def secret_report(spark: SparkSession, data: InputSource) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts by kind and a digest of pattern-matched spans."""
    documents = read_texts(spark, data)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return with_secrets(documents, train_secret_tagger(documents)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != TAGGER_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(TAGGER_KIND),
    )


def repeated_span_report(spark: SparkSession, data: InputSource) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that also occur in an earlier document."""
    return remove_repeated_spans(
        read_corpus_table(spark, data, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Extract the main text of every page."""
    pages = with_main_text(read_texts(spark, data, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def repeated_line_report(spark: SparkSession, data: InputSource) -> DataFrame:
    """Summarise line deduplication per document. Lines shared by three or more documents are kept only in the last."""
    documents = read_corpus_table(spark, data, "documents")
    return with_kept_lines(documents, build_keep_bitmaps(documents)).selectExpr(
        "doc_id",
        "kept.n_lines",
        "kept.n_dropped",
        "sha2(kept.text, 256) AS kept_sha256",
    )


def token_report(
    spark: SparkSession, data: InputSource, *, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report the token count and digests of the token IDs and decoded text."""
    return tokenize_round_trip(read_texts(spark, data), rank_file).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_report(spark: SparkSession, data: InputSource) -> DataFrame:
    """Assign each document to a near-duplicate cluster, and flag all but the lowest ID in each as duplicates."""
    return near_duplicate_clusters(read_texts(spark, data)).selectExpr(
        "*", "doc_id != class_id AS is_duplicate"
    )


def tokenize_round_trip(
    documents: DataFrame, rank_file: str | None = None
) -> DataFrame:
    """Add ``token_ids`` and ``decoded``. ``rank_file`` defaults to :data:`RANK_FILE` in ``$TOKENIZER_DIR``."""
    vocabulary = byte_pairs.Vocabulary.load(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return byte_pairs.encode_and_decode(documents, vocabulary)


def training_labels(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the labels of the training split, excluding held-out documents."""
    return read_corpus_table(spark, data, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
