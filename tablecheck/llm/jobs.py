"""Ready-made corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablecheck.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    line_dedup,
    quality_classifier,
    quality_rules,
    simhash_groups,
    spelling_variants,
    target_sampling,
    token_counts,
    toxicity,
)

#: The tokenizer file that the jobs use, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles."""
    return jaccard_join.near_duplicate_groups(read(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.encoding_digests(read(spark, data_dir, "documents"), tokenizer_path())


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document repeats of the benchmark."""
    return decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def token_counts_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that each context limit keeps."""
    return token_counts.token_count_report(read(spark, data_dir, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, as its text tells."""
    return language_id.document_languages(read(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return quality_rules.judge(read(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with one occurrence left of each group of repeated lines."""
    return line_dedup.remove_repeated_lines(read(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log probability by word counts and by the language model."""
    return language_model.score_texts(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score and verdict."""
    scored = quality_classifier.score_quality(read(spark, data_dir, "documents"))
    return scored.select("doc_id", "quality_score", "good")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, with the places of its toxic words."""
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated word of the documents, with its usual spelling."""
    return spelling_variants.spelling_variants(read(spark, data_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with a rank for those drawn because they look like the benchmark."""
    return target_sampling.draw_like_target(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_copies_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in few bits."""
    return simhash_groups.near_copy_groups(read(spark, data_dir, "documents"))
