"""The text operators applied to the tables in a folder; every job takes ``(spark, root)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_enrich.llm import (
    decontamination,
    language_model,
    license_scan,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
    vector_dedup,
)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold for each document, from the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: their places, counts per kind and a digest to compare runs by."""
    found = _documents(spark, root).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s"))
    return found.select("doc_id", "s.n_assign", "s.n_access", "s.n_hex", "s.base_sha256", "s.spans", "s.n_checked_tokens")


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the line passages that an earlier place already holds."""
    cleaned = line_dedup.remove_repeated_lines(_documents(spark, root).select("doc_id", "text"))
    return cleaned.select("doc.doc_id", "n_removed_lines", F.col("new_text").alias("text"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_documents(spark, root))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, its host's failure rate and whether it is kept."""
    judged = quality_rules.judge(_documents(spark, root).select("doc_id", "source", "text"), keep_text=False)
    return judged.select("doc.doc_id", "measures.*", "base_failed", "kept", "host_failure_rate")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to passages of earlier documents, and a digest of the rest."""
    cut = substring_dedup.remove_repeated_passages(_documents(spark, root))
    return cut.select(F.col("id").alias("doc_id"), "n_words",
                      F.aggregate("removed", F.lit(0), lambda n, span: n + span[1] - span[0]).cast("long").alias("n_removed"),
                      F.sha2("kept_text", 256).alias("kept_sha256"))


def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack(_documents(spark, root), tokenizer_file())


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its alignment score."""
    docs = _documents(spark, root)
    matches = decontamination.benchmark_matches(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.select("doc_id", F.explode(matches).alias("m")).select("doc_id", "m.*")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Learned quality score of every document; a fifth of the documents is held out from learning."""
    scores = quality_classifier.quality_scores(
        _documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"), _fold(F.col("id"), 5) != 0)
    return scores.select(F.col("id").alias("doc_id"), (_fold(F.col("id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def score_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Language-model likelihood of every document; a seventh of the documents is held out from learning."""
    scores = language_model.log_likelihoods(_documents(spark, root), _fold(F.col("id"), 7) != 2)
    return scores.select(F.col("id").alias("doc_id"), (_fold(F.col("id"), 7) == 2).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence families named in every document, with the lines that name them."""
    return license_scan.find_licenses(_documents(spark, root)).withColumnRenamed("id", "doc_id")


def group_near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near duplicates, its group, and whether it stays as the group's only one."""
    groups = vector_dedup.near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
