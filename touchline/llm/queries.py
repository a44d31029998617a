"""Named jobs over a folder of Parquet tables (`documents`, `benchmark`, `labels`, `pages`, `embeddings`).

Each job takes a session and the folder and returns a DataFrame; the operators
beside this module do the work and have the wider interfaces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    byte_pairs, decontaminate, jaccard_join, language_mixture, merkle_manifest, pieces, quality_rules,
    rule_classifier, suffix_tree, toxicity, url_filter, warc, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a suffix tree, next to a unigram baseline."""
    return suffix_tree.language_model_scores(_table(spark, folder, "documents"))


def rule_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, and whether it and its host pass."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"))


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, payloads stored once, and read them back."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.page_verdicts(_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    return decontaminate.contamination_report(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled ones."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by learned rules over its statistics."""
    return rule_classifier.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document."""
    return language_mixture.predicted_languages(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, by the model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.with_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model, keep=["doc_id"])


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, checked against texts of which some were changed."""
    return merkle_manifest.document_proofs(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte pair tokens, and the digest of the text they decode to.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = byte_pairs.with_token_ids(_table(spark, folder, "documents").select("doc_id", "text"), model,
                                        keep=["doc_id"])
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return byte_pairs.with_decoded_text(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Leading whitened coordinates of every embedding, with the quality of the fit."""
    return whitening.whitened_embeddings(_table(spark, folder, "embeddings"))
