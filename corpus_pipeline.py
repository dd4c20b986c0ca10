"""Prepare a training corpus: filter, deduplicate, decontaminate and mix a table of documents.

STAGES lists the steps in order. Each takes (spark, docs, root), where docs has the columns of the
documents table and root is the folder of the side tables, and returns a table; run() applies them
one after another, each on the stored result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.llm.jobs import quality_labels
from fadewatch.llm.leaks import contained_items
from fadewatch.llm.mixture import mix_sources
from fadewatch.llm.near_copies import NO_ID, near_copies
from fadewatch.llm.quality import fit_quality, score_quality
from fadewatch.llm.repeats import RESULTS, cut_repeats
from fadewatch.llm.tables import stored

MIN_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text the quality classifier scores below MIN_QUALITY."""
    scored = score_quality(docs, fit_quality(docs, quality_labels(spark, root)))
    return scored.where(F.col("score") >= MIN_QUALITY).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near copies, and of rows that repeat both id and text."""
    kept = near_copies(docs).where("not is_copy").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("kept_id"), F.col("text_key").alias("kept_text"))
    keys = {"kept_id": F.coalesce("doc_id", F.lit(NO_ID)), "kept_text": F.xxhash64(F.coalesce("text", F.lit("")))}
    rows = docs.withColumns(keys).join(kept.distinct(), list(keys), "left_semi")
    return rows.dropDuplicates(list(keys)).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds; n_chars follows the text."""
    return cut_repeats(docs).drop(*RESULTS).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contained_items(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("substring deduplication", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the documents table in root."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
