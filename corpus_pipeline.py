"""Preparation of a training corpus: five stages from raw documents to packed sequences.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder with the tables, and
returns what it keeps. :func:`run` writes every stage's result and reads it again for the
next, so a lost executor costs tasks of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_enrich.llm import decontamination, line_dedup, packing, quality_rules, queries, simhash
from spark_enrich.operators.storage import store


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality_rules.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without repeated line passages; documents of which nothing is left go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    changed = F.col("n_removed_lines") > 0
    replaced = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        replaced["n_chars"] = F.when(changed, F.length("new_text")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    kept = cleaned.where(~changed | (F.btrim("new_text") != ""))
    return kept.select(*[replaced.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
