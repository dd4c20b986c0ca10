"""Dimension and side-table operators: current page dimension, query windows, integrity.

Joins between facts and dimensions are left to the planner: dimension sides are
not broadcast by hand because the page dimension grows with the warehouse; with
adaptive execution Spark switches a join to broadcast at run time only when the
measured side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def normalise_category(c) -> F.Column:
    """lower(trim(text)) with '-' replaced by '_'; null stays null."""
    return F.regexp_replace(F.lower(F.trim(c)), "-", "_")


def content_current_dimension(dim: DataFrame) -> DataFrame:
    """Newest version of each page: greatest content_updated_date, then greatest word_count.

    A per-page window: a page has a handful of versions, so each group is tiny.
    """
    order = [F.col("content_updated_date").desc_nulls_last(), F.col("word_count").desc_nulls_last(),
             F.col("client_hash_id").asc(), F.col("is_deleted").asc()]
    w = Window.partitionBy("content_hash_id").orderBy(*order)
    newest = dim.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return newest.select("client_hash_id", "content_hash_id",
                         normalise_category(F.col("content_type")).alias("content_type_norm"),
                         "word_count", "content_created_date", "is_deleted")


def query_current_window(q: DataFrame) -> DataFrame:
    """Rows of each page's newest 90-day window (all columns, repeats kept)."""
    w = Window.partitionBy("content_hash_id")
    return q.withColumn("_latest", F.max("window_end").over(w)) \
        .where(F.col("window_end") == F.col("_latest")).drop("_latest")


QUERY_RULES = ("clicks_over_impressions", "parts_over_total", "window_length", "stale_window", "anonymous_query")


def query_fact_validation(q: DataFrame) -> DataFrame:
    """Failing rows and pages per rule; every rule appears, with 0 when nothing fails."""
    w = Window.partitionBy("content_hash_id")
    flagged = q.withColumn("_latest", F.max("window_end").over(w))
    rules = {
        "clicks_over_impressions": (F.col("clicks_90d") > F.col("impressions_90d"))
        | (F.col("clicks_last30") > F.col("impressions_last30"))
        | (F.col("clicks_prev30") > F.col("impressions_prev30")),
        "parts_over_total": (F.col("impressions_last30") + F.col("impressions_prev30")) > F.col("impressions_90d"),
        "window_length": F.datediff(F.col("window_end"), F.col("window_start")) != 89,
        "stale_window": F.col("window_end") < F.col("_latest"),
        "anonymous_query": F.col("query_hash_id").isNull(),
    }
    fails = flagged.select("content_hash_id", F.explode(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])).alias("rule")) \
        .where(F.col("rule").isNotNull())
    counts = fails.groupBy("rule").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_distinct("content_hash_id").alias("pages"))
    names = q.sparkSession.createDataFrame([(r,) for r in QUERY_RULES], "rule string")
    return names.join(counts, "rule", "left").select(
        "rule", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"))


def page_query_summary(current: DataFrame) -> DataFrame:
    """Per page: query rows, anonymous rows, distinct queries, traffic, change and concentration."""
    imp = F.coalesce(F.col("impressions_90d"), F.lit(0))
    g = current.groupBy("client_hash_id", "content_hash_id").agg(
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("query_rows"),
        F.count(F.when(F.col("query_hash_id").isNull(), 1)).alias("anonymous_rows"),
        F.count_distinct("query_hash_id").alias("distinct_queries"),
        F.sum(imp).cast("long").alias("impressions_90d"),
        F.sum(F.coalesce(F.col("clicks_90d"), F.lit(0))).cast("long").alias("clicks_90d"),
        F.sum(F.coalesce(F.col("clicks_last30"), F.lit(0))).cast("long").alias("clicks_last30"),
        F.sum(F.coalesce(F.col("clicks_prev30"), F.lit(0))).cast("long").alias("clicks_prev30"),
        F.max(imp).alias("_top"))
    return g.select(
        "client_hash_id", "content_hash_id", "window_end", "query_rows", "anonymous_rows", "distinct_queries",
        "impressions_90d", "clicks_90d", "clicks_last30", "clicks_prev30",
        ((F.col("clicks_last30") - F.col("clicks_prev30")).cast("double")
         / F.greatest(F.col("clicks_prev30"), F.lit(1)).cast("double")).alias("click_change"),
        (F.coalesce(F.col("_top"), F.lit(0)).cast("double")
         / F.greatest(F.col("impressions_90d"), F.lit(1)).cast("double")).alias("top_query_share"))


def top_queries_per_page(current: DataFrame, n: int = 5) -> DataFrame:
    """The n strongest named queries of each page (repeats of a query merged first, also across clients).

    The per-page ranking window holds at most one page's queries (hundreds), and the
    rank filter lets Spark keep only n rows per page before the final window.
    """
    merged = current.where(F.col("query_hash_id").isNotNull()).groupBy("content_hash_id", "query_hash_id").agg(
        F.min("client_hash_id").alias("client_hash_id"),
        F.sum(F.coalesce(F.col("impressions_90d"), F.lit(0))).cast("long").alias("impressions_90d"),
        F.sum(F.coalesce(F.col("clicks_90d"), F.lit(0))).cast("long").alias("clicks_90d"))
    w = Window.partitionBy("content_hash_id").orderBy(
        F.col("impressions_90d").desc(), F.col("clicks_90d").desc(), F.col("query_hash_id").asc())
    ranked = merged.withColumn("query_rank", F.row_number().over(w).cast("int")).where(F.col("query_rank") <= n)
    return ranked.select("client_hash_id", "content_hash_id", "query_rank", "query_hash_id", "impressions_90d",
                         "clicks_90d")


def referential_integrity(fact: DataFrame, query: DataFrame, dim: DataFrame, clients: DataFrame) -> DataFrame:
    """(source, rule, id_value, rows) for every id missing from its dimension or filed
    under another client; null ids are not checked.

    Each source is first reduced to distinct (client, page) pairs with row counts
    (map-side combined), so the anti- and semi-joins see pairs, not raw rows.
    """
    client_ids = clients.select(F.col("client_hash_id").alias("_cid")).distinct()
    dim_pages = dim.select(F.col("content_hash_id").alias("_pid")).where(F.col("_pid").isNotNull()).distinct()
    dim_pairs = dim.select(F.col("client_hash_id").alias("_pc"), F.col("content_hash_id").alias("_pp")) \
        .where(F.col("_pp").isNotNull()).distinct()
    out = []
    sources = {"content_daily_performance": fact, "content_query_90d": query, "dim_content": dim}
    for name, df in sources.items():
        pairs = df.groupBy("client_hash_id", "content_hash_id").agg(F.count(F.lit(1)).alias("_n"))
        bad_client = pairs.where(F.col("client_hash_id").isNotNull()).join(
            client_ids, F.col("client_hash_id") == F.col("_cid"), "left_anti")
        out.append(bad_client.groupBy(F.col("client_hash_id").alias("id_value")).agg(F.sum("_n").alias("rows"))
                   .select(F.lit(name).alias("source"), F.lit("unknown_client").alias("rule"), "id_value", "rows"))
        if name != "dim_content":
            bad_page = pairs.where(F.col("content_hash_id").isNotNull()).join(
                dim_pages, F.col("content_hash_id") == F.col("_pid"), "left_anti")
            out.append(bad_page.groupBy(F.col("content_hash_id").alias("id_value")).agg(F.sum("_n").alias("rows"))
                       .select(F.lit(name).alias("source"), F.lit("unknown_page").alias("rule"), "id_value",
                               "rows"))
            known = pairs.where(F.col("content_hash_id").isNotNull() & F.col("client_hash_id").isNotNull()).join(
                dim_pages, F.col("content_hash_id") == F.col("_pid"), "left_semi")
            mismatch = known.join(dim_pairs, (F.col("client_hash_id") == F.col("_pc"))
                                  & (F.col("content_hash_id") == F.col("_pp")), "left_anti")
            out.append(mismatch.groupBy(F.col("content_hash_id").alias("id_value")).agg(F.sum("_n").alias("rows"))
                       .select(F.lit(name).alias("source"), F.lit("page_client_mismatch").alias("rule"),
                               "id_value", "rows"))
    res = out[0]
    for f in out[1:]:
        res = res.unionByName(f)
    return res.withColumn("rows", F.col("rows").cast("long"))


def client_access_consistency(fact: DataFrame, clients: DataFrame) -> DataFrame:
    per_client = fact.groupBy("client_hash_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.bool_or(F.coalesce(F.col("client_has_gsc"), F.lit(False))).alias("fact_has_gsc"),
        F.bool_or(F.coalesce(F.col("client_has_ga4"), F.lit(False))).alias("fact_has_ga4"),
        F.count(F.when(F.col("gsc_impressions").isNotNull(), 1)).alias("gsc_metric_rows"),
        F.count(F.when(F.col("ga4_pageviews").isNotNull(), 1)).alias("ga4_metric_rows"))
    j = clients.select("client_hash_id", "has_gsc_access", "has_ga4_access").join(
        per_client, "client_hash_id", "left")
    rows = F.coalesce(F.col("fact_rows"), F.lit(0))
    differs = (~F.col("has_gsc_access").eqNullSafe(F.col("fact_has_gsc"))) \
        | (~F.col("has_ga4_access").eqNullSafe(F.col("fact_has_ga4"))) \
        | (~F.col("has_gsc_access") & (F.col("gsc_metric_rows") > 0)) \
        | (~F.col("has_ga4_access") & (F.col("ga4_metric_rows") > 0))
    return j.select(
        "client_hash_id", rows.cast("long").alias("fact_rows"), "has_gsc_access", "has_ga4_access",
        "fact_has_gsc", "fact_has_ga4",
        F.coalesce(F.col("gsc_metric_rows"), F.lit(0)).alias("gsc_metric_rows"),
        F.coalesce(F.col("ga4_metric_rows"), F.lit(0)).alias("ga4_metric_rows"),
        ((rows > 0) & F.coalesce(differs, F.lit(False))).alias("mismatch"))

