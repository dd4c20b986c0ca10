"""Text-scan jobs over the document, page, conversation and registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text_rules as R
from ..functions.text_rules import pseudonym
from ..operators import privacy as P
from ..session import work_path
from ..sources.warehouse import FEATURE_REGISTRY, read_daily_fact, read_table


def _documents(spark, root):
    return P.text_rows(read_table(spark, root, "documents"), "documents", "text", "doc_id")


def _conversations(spark, root):
    return P.text_rows(read_table(spark, root, "conversations"), "conversations", "text", "conv_id", "turn")


def all_text_columns(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "pages")
    return P.union_all([
        _documents(spark, root),
        P.text_rows(pages, "pages", "url", "page_id"),
        P.text_rows(pages, "pages", "html", "page_id"),
        _conversations(spark, root),
        P.text_rows(read_table(spark, root, FEATURE_REGISTRY), "feature_registry", "notes", "feature_name"),
    ])


def privacy_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return P.scan_texts(all_text_columns(spark, root))


def redacted_text_job(spark: SparkSession, root: str) -> DataFrame:
    return P.redacted_texts(P.union_all([_documents(spark, root), _conversations(spark, root)]))


def secret_assignments_job(spark: SparkSession, root: str) -> DataFrame:
    pages = P.text_rows(read_table(spark, root, "pages"), "pages", "html", "page_id")
    return P.secret_assignment_rows(P.union_all([_documents(spark, root), pages, _conversations(spark, root)]))


def forbidden_claims_job(spark: SparkSession, root: str) -> DataFrame:
    return P.claim_rows(P.union_all([_documents(spark, root), _conversations(spark, root)]))


def pseudonymised_ids_job(spark: SparkSession, root: str, prefix: str = "item", digits: int = 12) -> DataFrame:
    ids = read_daily_fact(spark, root).select("content_hash_id").where(F.col("content_hash_id").isNotNull()).distinct()
    return ids.select("content_hash_id", pseudonym(F.col("content_hash_id"), prefix, digits).alias("public_id"))


def text_release_run(spark: SparkSession, root: str, allowed_url_prefixes=("https://www.",),
                     allowed_domains=("example.com", "example.net", "example.org"), out_path: str | None = None) -> DataFrame:
    """Decide for every stored text record whether it may be published, and write both outcomes.

    A record is released when no privacy rule, secret assignment or unsupported claim matches any of its texts.
    Released records are written with their texts, held ones as a list of counts. Returns the counts of all.
    """
    pages = read_table(spark, root, "pages")
    notes = P.text_rows(read_table(spark, root, FEATURE_REGISTRY), "feature_registry", "notes", "feature_name")
    single = P.union_all([_documents(spark, root), _conversations(spark, root), notes]).drop("column_name")
    records = single.withColumn("url", F.lit(None).cast("string")).unionByName(pages.select(
        F.lit("pages").alias("source"), F.col("page_id").cast("string").alias("row_id"),
        F.lit(None).cast("long").alias("turn"), F.col("html").alias("text"), "url"))
    found = records
    for c in ("text", "url"):
        found = P.with_privacy_findings(found, c, f"_{c}", (), allowed_domains, allowed_url_prefixes)
    secrets = R.count_secret_assignments(F.col("text")) + R.count_secret_assignments(F.col("url"))
    claims = sum((R.count_matches(F.col(c), p) for c in ("text", "url") for p in R.CLAIM_PATTERNS), F.lit(0))
    counted = found.select(*records.columns, (F.size("_text") + F.size("_url")).cast("long").alias("privacy_findings"),
                           secrets.cast("long").alias("secret_findings"), claims.cast("long").alias("claim_hits"))
    clean = F.col("privacy_findings") + F.col("secret_findings") + F.col("claim_hits") == 0
    decided = counted.withColumn("released", clean).checkpoint(eager=True)
    path = out_path or work_path(spark, "text_release")
    decided.where("released").write.mode("overwrite").parquet(f"{path}/released")
    decided.where("not released").drop("text", "url").write.mode("overwrite").parquet(f"{path}/held")
    held = spark.read.parquet(f"{path}/held")
    return spark.read.parquet(f"{path}/released").select(held.columns).unionByName(held)


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

PSEUDONYMISED_IDS_SQL = """
SELECT content_hash_id,
       'item_' || lpad(left(CAST(CAST('0x' || substr(md5(content_hash_id), 1, 16) AS UBIGINT) AS VARCHAR), 12),
                       12, '0') AS public_id
FROM (SELECT DISTINCT content_hash_id FROM content_daily_performance WHERE content_hash_id IS NOT NULL)
"""
