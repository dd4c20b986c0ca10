"""Jobs over a folder of text tables: documents, labels, pages and benchmark, one Parquet dataset each."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.llm import language_model, web_archives
from fadewatch.llm.alignment import align_tokenizers, load_files
from fadewatch.llm.leaks import contained_items
from fadewatch.llm.merkle import edited_fingerprints
from fadewatch.llm.licenses import Rule, find_licenses, license_rules
from fadewatch.llm.mixture import mix_sources
from fadewatch.llm.near_copies import near_copies
from fadewatch.llm.pieces import load_vocabulary, token_counts
from fadewatch.llm.quality import fit_quality, score_quality
from fadewatch.llm.repeats import cut_repeats
from fadewatch.llm.tables import stored
from fadewatch.llm.toxicity import fit_toxicity, score_toxicity
from fadewatch.llm.whitening import fit_whitening, moments, whiten, whole_vectors


def _table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").select(*columns)


def _fold(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records that are read back from them."""
    pages = _table(spark, root, "pages", "page_id", "url", "html")
    packages = web_archives.write_packages(pages, web_archives.new_folder(pages))
    return web_archives.read_packages(packages, payloads=False)


def piece_counts(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts(_table(spark, root, "documents", "doc_id", "text"), load_vocabulary(vocabulary_path))


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """Quality labels to learn from: those outside fold 0 of 5."""
    return _table(spark, root, "labels", "doc_id", F.col("quality").alias("label")).where(_fold(5) != 0)


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 0 of 5."""
    docs, held_out = _table(spark, root, "documents", "doc_id", "text"), _fold(5) == 0
    scored = score_quality(docs, fit_quality(docs, quality_labels(spark, root)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 1 of 3."""
    docs, held_out = _table(spark, root, "documents", "doc_id", "text"), _fold(3) == 1
    labels = _table(spark, root, "labels", "doc_id", F.col("toxic").alias("label")).where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edit that replaces its last quarter, with their likeness."""
    return edited_fingerprints(_table(spark, root, "documents", "doc_id", "text"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources by the weights 1, 2, 3 takes from each document."""
    return mix_sources(_table(spark, root, "documents", "doc_id", "text", "source"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of each item found."""
    return contained_items(_table(spark, root, "documents", "doc_id", "text"), _table(spark, root, "benchmark", "*"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a language model of the documents outside fold 2 of 7."""
    docs, held_out = _table(spark, root, "documents", "doc_id", "text"), _fold(7) == 2
    folder = language_model.train(docs.where(~held_out | F.col("doc_id").isNull()))
    scored = language_model.score_texts(docs, folder)
    return scored.withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_copies(_table(spark, root, "documents", "doc_id", "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words lie in passages of 50 words that an earlier document holds, and what stays."""
    docs = _table(spark, root, "documents", "doc_id", "text")
    return cut_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def tokenizer_alignment(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common the pairs are that end together."""
    return align_tokenizers(_table(spark, root, "documents", "doc_id", "text"), load_files(tokenizer_folder))


def whitened_embeddings(spark: SparkSession, root: str, components: int = 8) -> DataFrame:
    """The first whitened components of every embedding, a row each, with what they explain.

    Entries are taken as whole steps of 1/1024. deviation is the exact squared distance from the mean, times
    the squared number of vectors, and null where that exceeds a long. identity_error is measured on the result.
    """
    rows = whole_vectors(_table(spark, root, "embeddings", "vec_id", "embedding"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    rows = rows.select("vec_id", steps.alias("steps"))
    model = fit_whitening(rows, "steps", components)
    whitened = stored(whiten(rows, "steps", model), "whitened")
    spread = moments(whitened, "whitened").covariance
    error = float(abs(spread - np.eye(len(spread))).max(initial=0))
    n, total = model.moments.rows, F.lit([int(s) for s in model.moments.total]).cast("array<long>")
    off = F.zip_with("steps", total, lambda x, s: F.try_subtract(F.try_multiply(F.lit(n).cast("long"), x), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    return whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist()).cast("array<double>")[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names: all places of four plain phrases, and the labels of all signatures.

    score is that of the surest match that counts, or of any plain phrase.
    """
    rules = license_rules()
    plain = [Rule(label, phrase, 0.5) for phrase, label in PHRASES.items()]
    found = find_licenses(_table(spark, root, "documents", "doc_id", "text"), rules + plain)
    base = F.filter("matches", lambda m: m["rule"] >= len(rules))
    sure = F.filter("matches", lambda m: (m["counts"] & m["label"].isNotNull()) | (m["rule"] >= len(rules)))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(matches)["label"])), ",")

    return found.select("doc_id", "n_words", base.alias("base"), sure.alias("sure")).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["word"]).alias("first_word"),
        F.array_max(F.col("base")["word"]).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("sure").alias("labels"),
        F.coalesce(F.array_max(F.col("sure")["score"]), F.lit(0.0)).alias("score"),
    )
