"""Page-level answers for editors: why a page lost clicks, whether a refresh helped, how pages age.

Every function takes a Spark session and the warehouse root folder and returns a lazy DataFrame.
Clicks that are missing or negative count as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import clean_count, round_half_up, safe_div
from ..operators import dimensions as D
from ..operators import labels as lab
from ..operators.current import daily_current_view, gather
from ..operators.ordering import with_position
from ..operators.rankers import heuristic_score
from ..operators.windows import SNAPSHOT_KEY, assign_cutoffs
from ..params import DEFAULT, CutoffGrid, RunParams
from ..sources.warehouse import DIM_CONTENT, QUERY_90D, read_daily_fact, read_table
from .inspection import PAGE_QUERY_SUMMARY_SQL, QUERY_CURRENT_WINDOW_SQL
from .snapshots import CURRENT_VIEW_CTE, LABEL_EXPRESSIONS_SQL, LABELLED_FEATURES_SQL, PRIORITY_QUEUE_SQL, \
    WINDOW_SNAPSHOTS_SQL, snapshots

PAGE = ("client_hash_id", "content_hash_id")
FACTS_START, FACTS_END = dt.date(2025, 1, 27), dt.date(2026, 6, 30)
CHANGE = 0.20  # relative click change from which a page counts as risen or fallen
CANDIDATE_FEATURES = ("engagement_rate_lookback", "ai_referral_share", "content_age_days", "clicks_per_word")


def relative_change(before: Column, after: Column) -> Column:
    """(after - before) / max(before, 1)."""
    return (after - before).cast("double") / F.greatest(before, F.lit(1)).cast("double")


# --- candidate features ---------------------------------------------------------------------

def candidate_feature_table(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Analytics and content features per page snapshot; what was not observed stays null, never 0.

    The sums share one shuffle of the daily rows on (client, page), as the window snapshots do.
    """
    lookback, horizon = params.windows.lookback_days, params.windows.horizon_days
    days = params.grid.dates()
    metrics = ["gsc_clicks", "ga4_engaged_sessions", "ga4_sessions", "sessions_ai"]
    fact = read_daily_fact(spark, root).where(F.col("report_date").between(
        F.lit(days[0] - dt.timedelta(days=lookback)), F.lit(days[-1] + dt.timedelta(days=horizon))))
    columns = [*PAGE, "report_date", "loaded_at", *metrics]
    daily = daily_current_view(gather(fact.select(*columns), *PAGE), columns)
    past = F.col("report_date") <= F.col("cutoff_date")
    sums = assign_cutoffs(daily, params.grid, params.windows).groupBy(
        F.col("client_hash_id").alias("client_id"), F.col("content_hash_id").alias("content_id"), "cutoff_date").agg(
        F.sum(F.when(past, clean_count("gsc_clicks"))).alias("clicks"),
        *[F.sum(F.when(past, F.col(m))).alias(m) for m in metrics[1:]])
    pages = D.content_current_dimension(read_table(spark, root, DIM_CONTENT)).select(
        F.col("content_hash_id").alias("content_id"), "content_created_date", "word_count")

    def share(part: str) -> Column:
        return safe_div(F.coalesce(F.col(part), F.lit(0)), F.col("ga4_sessions"))

    age = F.datediff("cutoff_date", "content_created_date")
    return sums.join(pages, "content_id", "left").select(
        *SNAPSHOT_KEY, share("ga4_engaged_sessions").alias("engagement_rate_lookback"),
        share("sessions_ai").alias("ai_referral_share"),
        F.when(age >= 0, age.cast("double")).alias("content_age_days"),
        safe_div(F.coalesce("clicks", F.lit(0)), F.col("word_count")).alias("clicks_per_word"))


# --- declines and their causes --------------------------------------------------------------

def decline_scope(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Whether a declining page falls alone (PAGE) or with its client's other pages (CLIENT_WIDE).

    The client's change leaves the page itself out: its clicks are taken off the client's sums.
    """
    snap = snapshots(spark, root, params).select(
        *SNAPSHOT_KEY, "clicks", "future_clicks", *lab.label_columns(params.labels)).checkpoint(eager=True)
    group = ["client_id", "cutoff_date"]
    sites = snap.where("future_clicks is not null").groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("clicks").alias("_before"), F.sum("future_clicks").alias("_after"))
    rows = snap.where("is_eligible").join(sites, group, "left")
    counted = F.col("future_clicks").isNotNull()
    own = F.when(counted, F.col("clicks")).otherwise(0), F.coalesce("future_clicks", F.lit(0))
    page = (own[1] - F.greatest("clicks", F.lit(1))) / F.greatest("clicks", F.lit(1))
    site = F.when(F.col("_n") - counted.cast("int") > 0,
                  relative_change(F.col("_before") - own[0], F.col("_after") - own[1]))
    scoped = rows.select(*SNAPSHOT_KEY, "is_declining_label", page.alias("page_change"), site.alias("client_change"))
    return scoped.select(
        "*", (F.col("page_change") - F.col("client_change")).alias("excess_change"),
        F.when(F.col("is_declining_label") == 1, F.when(F.col("client_change") <= -CHANGE, "CLIENT_WIDE")
               .otherwise("PAGE")).alias("decline_scope"))


def click_loss_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Pages that lost clicks in the last 30 days: the part due to fewer searches, the part due to a lower
    click rate, and the query that lost most."""
    names = {"i0": "impressions_prev30", "c0": "clicks_prev30", "i1": "impressions_last30", "c1": "clicks_last30"}
    queries = D.query_current_window(read_table(spark, root, QUERY_90D)).groupBy(*PAGE, "query_hash_id").agg(
        *[F.sum(clean_count(c)).alias(n) for n, c in names.items()])
    change = F.col("c1") - F.col("c0")
    rate = F.coalesce(safe_div(F.col("c0"), F.col("i0")), F.lit(0.0))
    lost = F.when((change < 0) & F.col("query_hash_id").isNotNull(), F.struct(change.alias("clicks"), "query_hash_id"))
    pages = queries.groupBy(*PAGE).agg(
        F.sum(change).alias("click_change"),
        round_half_up(F.sum((F.col("i1") - F.col("i0")) * rate), 6).alias("demand_effect"),
        F.count(F.when(change < 0, 1)).alias("losing_queries"), F.min(lost).alias("top"))
    return pages.where("click_change < 0").select(
        *PAGE, "click_change", "demand_effect", (F.col("click_change") - F.col("demand_effect")).alias("rate_effect"),
        "losing_queries", F.col("top.query_hash_id").alias("top_loss_query"), F.col("top.clicks").alias("top_loss_clicks"))


def query_table_page_ranking(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """All pages ranked by the rule score from their search queries alone, without daily history."""
    current = D.query_current_window(read_table(spark, root, QUERY_90D))
    seen = F.col("avg_position_90d").isNotNull() & (F.col("impressions_90d") > 0)
    pages = current.groupBy(*PAGE).agg(
        F.sum(clean_count("clicks_90d")).alias("clicks"),
        (F.sum(F.when(seen, F.col("avg_position_90d") * F.col("impressions_90d")))
         / F.sum(F.when(seen, F.col("impressions_90d")))).alias("position"))
    scored = heuristic_score(pages, params.rank, "_score").select(
        *PAGE, "clicks", "position", round_half_up(F.col("_score"), 4).alias("priority_score"))
    order = [F.col("priority_score").desc(), F.col("content_hash_id").asc(), F.col("client_hash_id").asc()]
    return with_position(scored, order, "_at").withColumn("priority_rank", (F.col("_at") + 1).cast("int")).drop("_at")


def query_trends(spark: SparkSession, root: str, window_end: dt.date = dt.date(2026, 6, 28)) -> DataFrame:
    """Per page with queries in that window: whether their clicks of the last 30 days went up, down or stayed flat."""
    before, after = (F.sum(F.coalesce(c, F.lit(0))) for c in ("clicks_prev30", "clicks_last30"))
    trends = read_table(spark, root, QUERY_90D).where(F.col("window_end") == F.lit(window_end)).groupBy(
        F.col("client_hash_id").alias("client_id"), F.col("content_hash_id").alias("content_id")).agg(
        relative_change(before, after).alias("_change"))
    direction = F.when(F.col("_change") <= -CHANGE, "down").when(F.col("_change") >= CHANGE, "up") \
        .when(F.col("_change").isNotNull(), "flat")
    return trends.select("client_id", "content_id", direction.alias("trend_direction"))


def trend_label_agreement(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                          cutoff: dt.date = dt.date(2026, 5, 29)) -> DataFrame:
    """Whether the trend of a page's search queries calls it declining as the label from daily facts does.

    The query window covers the label's future days, so the trend may only stand in for a label.
    """
    snap = snapshots(spark, root, params, CutoffGrid.single(cutoff)).where(
        lab.traffic_ok(params.labels) & lab.history_ok(params.labels))
    labelled = snap.select("client_id", "content_id", *lab.label_columns(params.labels)[1:])
    out = labelled.join(query_trends(spark, root), ["client_id", "content_id"], "left")
    fallback = lab.click_drop(params.labels, ["trend_direction"]).cast("int")
    return out.select("client_id", "content_id", "trend_direction", fallback.alias("fallback_label"),
                      "is_declining_label", (fallback == F.col("is_declining_label")).alias("agrees"))


# --- life of a page -------------------------------------------------------------------------

def content_decay_curve(spark: SparkSession, root: str, born_from: dt.date = FACTS_START, period_days: int = 28) -> DataFrame:
    """Mean traffic level by content type and age, each page relative to its own best period.

    Only pages created since ``born_from`` count, so that their whole life is in the facts.
    """
    pages = D.content_current_dimension(read_table(spark, root, DIM_CONTENT)) \
        .where(F.col("content_created_date") >= F.lit(born_from)) \
        .select("content_hash_id", "content_created_date", F.coalesce("content_type_norm", F.lit("unknown")).alias("content_type"))
    daily = daily_current_view(read_daily_fact(spark, root), [*PAGE, "report_date", "loaded_at", "gsc_clicks"])
    age = F.datediff("report_date", "content_created_date")
    levels = daily.join(pages, "content_hash_id").where(age >= 0).groupBy(
        "content_hash_id", "content_type", F.floor(age / period_days).cast("int").alias("age_period")).agg(
        F.avg(clean_count("gsc_clicks")).alias("level"))
    # A page has one row per period here, so its window is small.
    best = F.max("level").over(Window.partitionBy("content_hash_id"))
    return levels.withColumn("best", best).where("best > 0").groupBy("content_type", "age_period").agg(
        F.count(F.lit(1)).alias("pages"), F.avg(F.col("level") / F.col("best")).alias("mean_relative_level"))


def refresh_recovery(spark: SparkSession, root: str, last_day: dt.date = FACTS_END, span: int = 28) -> DataFrame:
    """Clicks in the ``span`` days before and after each page's last refresh, against the client's other pages.

    The other pages' clicks are the client's daily totals less those of all pages refreshed within ``span``
    days of this refresh. Both are summed per client, refresh day and report day before they meet the
    refresh days, so no page is ever paired with another page.
    """
    refreshed = read_table(spark, root, DIM_CONTENT).groupBy("content_hash_id").agg(
        F.max("last_optimized_date").alias("refresh_date")).where("refresh_date is not null")
    daily = daily_current_view(read_daily_fact(spark, root), [*PAGE, "report_date", "loaded_at", "gsc_clicks"]) \
        .select(*PAGE, "report_date", clean_count("gsc_clicks").alias("clicks")) \
        .join(refreshed, "content_hash_id", "left").checkpoint(eager=True)
    offset = F.datediff("report_date", "refresh_date")
    before, after = offset.between(-span, -1), offset.between(1, span)
    pages = daily.where("refresh_date is not null").groupBy(*PAGE, "refresh_date").agg(
        F.sum(F.when(before, F.col("clicks"))).alias("clicks_before"),
        F.sum(F.when(after, F.col("clicks"))).alias("clicks_after"))

    sums = daily.groupBy("client_hash_id", "refresh_date", "report_date").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("rows"))
    day, own = F.col("report_date"), F.col("refresh_date")
    totals = sums.groupBy("client_hash_id", "report_date").agg(F.sum("clicks").alias("clicks"), F.sum("rows").alias("rows")) \
        .select("client_hash_id", "report_date", "clicks", "rows",
                F.explode(F.sequence(F.date_sub(day, span), F.date_add(day, span))).alias("refresh_date"))
    first, last = F.date_sub(F.greatest(day, own), span), F.date_add(F.least(day, own), span)
    close = sums.where(own.isNotNull() & (first <= last)).select(
        "client_hash_id", "report_date", (-F.col("clicks")).alias("clicks"), (-F.col("rows")).alias("rows"),
        F.explode(F.sequence(first, last)).alias("refresh_date"))
    peers = totals.unionByName(close).groupBy("client_hash_id", "refresh_date").agg(*[
        F.sum(F.when(side, F.col(c))).alias(f"{c}_{name}")
        for name, side in (("0", before), ("1", after)) for c in ("clicks", "rows")])

    open_ = F.date_add("refresh_date", span) > F.lit(last_day)
    own_change = relative_change(F.col("clicks_before"), F.col("clicks_after"))
    peer_change = F.when((F.col("rows_0") > 0) & (F.col("rows_1") > 0), relative_change(F.col("clicks_0"), F.col("clicks_1")))
    out = pages.withColumn("clicks_after", F.when(~open_, F.col("clicks_after"))) \
        .join(peers, ["client_hash_id", "refresh_date"], "left").withColumn("click_change", own_change) \
        .withColumn("peer_change", F.when(F.col("click_change").isNotNull(), peer_change))
    change = F.col("click_change")
    outcome = F.when(open_, "OPEN").when(change.isNull(), "NO_DATA").when(change >= CHANGE, "RECOVERED") \
        .when(change <= -CHANGE, "DECLINED").otherwise("STABLE")
    return out.select(*PAGE, "refresh_date", "clicks_before", "clicks_after", "click_change", "peer_change",
                      (change - F.col("peer_change")).alias("excess_change"), outcome.alias("outcome"))


# --- reference SQL (DuckDB dialect) -----------------------------------------------------------

CURRENT_PAGES_SQL = """
SELECT * FROM dim_content QUALIFY row_number() OVER (
    PARTITION BY content_hash_id ORDER BY content_updated_date DESC NULLS LAST, word_count DESC NULLS LAST,
                                          client_hash_id, is_deleted) = 1"""

CANDIDATE_FEATURES_SQL = f"""
WITH {CURRENT_VIEW_CTE}, s AS ({WINDOW_SNAPSHOTS_SQL}), d AS ({CURRENT_PAGES_SQL}),
a AS (SELECT s.client_id, s.content_id, s.cutoff_date, sum(ga4_engaged_sessions) AS engaged, sum(ga4_sessions) AS sessions,
             sum(sessions_ai) AS ai
      FROM s JOIN cur ON cur.client_hash_id = s.client_id AND cur.content_hash_id = s.content_id
                     AND report_date BETWEEN cutoff_date - 28 AND cutoff_date GROUP BY 1, 2, 3)
SELECT s.client_id, s.content_id, s.cutoff_date,
       CAST(coalesce(engaged, 0) AS DOUBLE) / nullif(sessions, 0) AS engagement_rate_lookback,
       CAST(coalesce(ai, 0) AS DOUBLE) / nullif(sessions, 0) AS ai_referral_share,
       CASE WHEN content_created_date <= s.cutoff_date THEN CAST(s.cutoff_date - content_created_date AS DOUBLE) END
           AS content_age_days,
       CAST(clicks AS DOUBLE) / nullif(word_count, 0) AS clicks_per_word
FROM s LEFT JOIN a USING (client_id, content_id, cutoff_date) LEFT JOIN d ON d.content_hash_id = s.content_id
"""

DECLINE_SCOPE_SQL = f"""
WITH s AS ({WINDOW_SNAPSHOTS_SQL}), l AS ({LABELLED_FEATURES_SQL}),
p AS (SELECT a.client_id, a.content_id, a.cutoff_date,
             (sum(b.future_clicks) - sum(b.clicks)) / CAST(greatest(sum(b.clicks), 1) AS DOUBLE) AS client_change
      FROM s a JOIN s b ON a.client_id = b.client_id AND a.cutoff_date = b.cutoff_date AND a.content_id <> b.content_id
      WHERE b.future_clicks IS NOT NULL GROUP BY 1, 2, 3)
SELECT client_id, content_id, cutoff_date, is_declining_label,
       (future_clicks - greatest(clicks, 1)) / CAST(greatest(clicks, 1) AS DOUBLE) AS page_change, client_change,
       page_change - client_change AS excess_change,
       CASE WHEN is_declining_label = 1 THEN CASE WHEN client_change <= -0.2::DOUBLE THEN 'CLIENT_WIDE' ELSE 'PAGE' END END
           AS decline_scope
FROM s JOIN l USING (client_id, content_id, cutoff_date) LEFT JOIN p USING (client_id, content_id, cutoff_date)
WHERE is_eligible
"""

CLICK_LOSS_SQL = f"""
WITH q AS (SELECT client_hash_id, content_hash_id, query_hash_id,
                  sum(greatest(coalesce(impressions_prev30, 0), 0)) AS i0, sum(greatest(coalesce(clicks_prev30, 0), 0)) AS c0,
                  sum(greatest(coalesce(impressions_last30, 0), 0)) AS i1, sum(greatest(coalesce(clicks_last30, 0), 0)) AS c1
           FROM ({QUERY_CURRENT_WINDOW_SQL}) GROUP BY 1, 2, 3),
p AS (SELECT client_hash_id, content_hash_id, sum(c1 - c0) AS click_change,
             round(sum(CASE WHEN i0 > 0 THEN (i1 - i0) * CAST(c0 AS DOUBLE) / i0 ELSE 0 END), 6) AS demand_effect,
             count(*) FILTER (WHERE c1 < c0) AS losing_queries FROM q GROUP BY 1, 2),
t AS (SELECT client_hash_id, content_hash_id, query_hash_id AS top_loss_query, c1 - c0 AS top_loss_clicks FROM q
      WHERE c1 < c0 AND query_hash_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY client_hash_id, content_hash_id ORDER BY c1 - c0, query_hash_id) = 1)
SELECT *, click_change - demand_effect AS rate_effect
FROM p LEFT JOIN t USING (client_hash_id, content_hash_id) WHERE click_change < 0
"""

QUERY_TABLE_RANKING_SQL = f"""
WITH p AS (SELECT client_hash_id, content_hash_id, sum(greatest(coalesce(clicks_90d, 0), 0)) AS clicks,
                  sum(avg_position_90d * impressions_90d) FILTER (WHERE impressions_90d > 0)
                  / sum(impressions_90d) FILTER (WHERE impressions_90d > 0 AND avg_position_90d IS NOT NULL) AS position
           FROM ({QUERY_CURRENT_WINDOW_SQL}) GROUP BY 1, 2),
t AS (SELECT *, ln(1 + clicks) AS t, coalesce(position / 100, 0.5) AS d FROM p),
s AS (SELECT *, round(0.6 * t / coalesce(nullif(max(t) OVER (), 0), 1) + 0.4 * d / coalesce(nullif(max(d) OVER (), 0), 1), 4)
                AS priority_score FROM t)
SELECT client_hash_id, content_hash_id, clicks, position, priority_score,
       row_number() OVER (ORDER BY priority_score DESC, content_hash_id, client_hash_id) AS priority_rank FROM s
"""

TREND_AGREEMENT_SQL = f"""
WITH s AS ({WINDOW_SNAPSHOTS_SQL.replace("DATE '2025-02-24' + CAST(28 * k AS INTEGER)", "DATE '2026-05-29'").replace("range(17)", "range(1)")}),
l AS (SELECT *, {LABEL_EXPRESSIONS_SQL} FROM s WHERE impressions >= 100 AND clicks >= 10 AND active_days >= 14),
q AS (SELECT client_hash_id AS client_id, content_hash_id AS content_id,
             CAST(sum(coalesce(clicks_last30, 0)) - sum(coalesce(clicks_prev30, 0)) AS DOUBLE)
             / greatest(sum(coalesce(clicks_prev30, 0)), 1) AS x
      FROM content_query_90d WHERE window_end = DATE '2026-06-28' GROUP BY 1, 2)
SELECT client_id, content_id,
       CASE WHEN x <= -0.2::DOUBLE THEN 'down' WHEN x >= 0.2::DOUBLE THEN 'up' WHEN x IS NOT NULL THEN 'flat' END AS trend_direction,
       CASE WHEN x <= -0.2::DOUBLE THEN 1 ELSE 0 END AS fallback_label,
       CASE WHEN is_eligible THEN CASE WHEN _declining THEN 1 ELSE 0 END END AS is_declining_label,
       fallback_label = is_declining_label AS agrees
FROM l LEFT JOIN q USING (client_id, content_id)
"""

DECAY_CURVE_SQL = f"""
WITH {CURRENT_VIEW_CTE}, d AS ({CURRENT_PAGES_SQL}),
p AS (SELECT content_hash_id, coalesce(replace(lower(trim(content_type)), '-', '_'), 'unknown') AS content_type,
             (report_date - content_created_date) // 28 AS age_period, avg(greatest(coalesce(gsc_clicks, 0), 0)) AS level
      FROM cur JOIN d USING (content_hash_id)
      WHERE content_created_date >= DATE '2025-01-27' AND report_date >= content_created_date GROUP BY 1, 2, 3),
r AS (SELECT *, level / nullif(max(level) OVER (PARTITION BY content_hash_id), 0) AS relative FROM p)
SELECT content_type, age_period, count(*) AS pages, avg(relative) AS mean_relative_level
FROM r WHERE relative IS NOT NULL GROUP BY 1, 2
"""

REFRESH_RECOVERY_SQL = f"""
WITH {CURRENT_VIEW_CTE}, r AS (SELECT content_hash_id, max(last_optimized_date) AS r FROM dim_content GROUP BY 1),
c AS (SELECT client_hash_id, content_hash_id, report_date AS day, greatest(coalesce(gsc_clicks, 0), 0) AS clicks, r
      FROM cur LEFT JOIN r USING (content_hash_id)),
own AS (SELECT client_hash_id, content_hash_id, r AS refresh_date,
               sum(clicks) FILTER (WHERE day BETWEEN r - 28 AND r - 1) AS clicks_before,
               CASE WHEN r + 28 <= DATE '2026-06-30' THEN sum(clicks) FILTER (WHERE day BETWEEN r + 1 AND r + 28) END
                   AS clicks_after
        FROM c WHERE r IS NOT NULL GROUP BY 1, 2, 3),
peer AS (SELECT o.client_hash_id, o.refresh_date,
                sum(clicks) FILTER (WHERE day < refresh_date) AS b, sum(clicks) FILTER (WHERE day > refresh_date) AS a
         FROM (SELECT DISTINCT client_hash_id, refresh_date FROM own) o JOIN c ON c.client_hash_id = o.client_hash_id
              AND abs(day - refresh_date) BETWEEN 1 AND 28 AND (r IS NULL OR abs(r - refresh_date) > 28) GROUP BY 1, 2),
x AS (SELECT own.*, (clicks_after - clicks_before) / CAST(greatest(clicks_before, 1) AS DOUBLE) AS click_change,
             CASE WHEN clicks_after IS NOT NULL AND clicks_before IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
                  THEN (a - b) / CAST(greatest(b, 1) AS DOUBLE) END AS peer_change
      FROM own LEFT JOIN peer USING (client_hash_id, refresh_date))
SELECT *, click_change - peer_change AS excess_change,
       CASE WHEN refresh_date + 28 > DATE '2026-06-30' THEN 'OPEN' WHEN click_change IS NULL THEN 'NO_DATA'
            WHEN click_change >= 0.2::DOUBLE THEN 'RECOVERED' WHEN click_change <= -0.2::DOUBLE THEN 'DECLINED'
            ELSE 'STABLE' END AS outcome
FROM x
"""

LABEL_RATE_BY_TYPE_SQL = f"""
SELECT coalesce(replace(lower(trim(content_type)), '-', '_'), 'unknown') AS content_type, count(*) AS snapshots,
       count(*) FILTER (WHERE is_eligible) AS eligible, count(*) FILTER (WHERE is_declining_label = 1) AS positives,
       count(*) FILTER (WHERE is_declining_label = 0) AS negatives, round(positives / greatest(eligible, 1), 4) AS positive_rate
FROM ({LABELLED_FEATURES_SQL}) l LEFT JOIN ({CURRENT_PAGES_SQL}) d ON d.content_hash_id = l.content_id GROUP BY 1
"""

ENRICHED_QUEUE_SQL = f"""
SELECT q.*, replace(lower(trim(content_type)), '-', '_') AS content_type_norm, word_count, content_created_date, is_deleted,
       is_active, distinct_queries, click_change
FROM ({PRIORITY_QUEUE_SQL}) q LEFT JOIN ({CURRENT_PAGES_SQL}) d ON d.content_hash_id = source_content_id
LEFT JOIN dim_client_accounts a ON a.client_hash_id = source_client_id
LEFT JOIN ({PAGE_QUERY_SUMMARY_SQL}) s ON s.client_hash_id = source_client_id AND s.content_hash_id = source_content_id
"""
