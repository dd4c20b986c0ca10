"""Queue-level and label-level reports, temporal gates and model-ready features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..operators import dimensions as D
from ..operators import labels as lab
from ..operators.features import FEATURE_NAMES, with_features
from ..operators.privacy import assert_public_safe, output_privacy_gate
from ..operators.queue import ALLOWED_ACTIONS, action_for_rank, action_vocabulary_check, evidence_codes, \
    public_page_id
from ..operators.rankers import heuristic_score_by_cutoff
from ..operators.splits import chronological_split
from ..operators.stats import exact_quantiles, unpivot
from ..params import DEFAULT, RunParams
from ..session import work_path
from ..sources.warehouse import DIM_CLIENT, DIM_CONTENT, QUERY_90D, read_daily_fact, read_table
from .evaluation import population
from .snapshots import PRIORITY_QUEUE_SQL, REASON_CODES_SQL, labels_job, priority_queue_job, reason_codes_job, snapshots

PRIVATE_QUEUE_COLUMNS = ("source_client_id", "source_content_id")


class GateError(ValueError):
    """A strict run found a violation."""


def _fail_if(df: DataFrame, bad, message: str) -> DataFrame:
    rows = df.where(bad).limit(1).collect()
    if rows:
        raise GateError(f"{message}: {rows[0].asDict()}")
    return df


# --- queue checks --------------------------------------------------------------------------

def output_privacy_gate_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    gate = output_privacy_gate(priority_queue_job(spark, root, params), PRIVATE_QUEUE_COLUMNS)
    return gate.select("scanned_values", "violations", "passes")


def action_vocabulary_check_job(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                                strict: bool = False) -> DataFrame:
    out = action_vocabulary_check(priority_queue_job(spark, root, params), ALLOWED_ACTIONS)
    if strict:
        _fail_if(out, ~F.col("allowed"), "queue carries an action outside the allowed vocabulary")
    return out


def enriched_priority_queue_job(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                                out_path: str | None = None) -> DataFrame:
    """Queue rows with page type, size, client status and query signals; gated, then written.

    The queue has at most ``queue_size`` rows, so its keys are broadcast to cut the
    dimensions down before the left joins; queue rows are never dropped or repeated.
    """
    queue = priority_queue_job(spark, root, params).checkpoint(eager=True)
    pages = F.broadcast(queue.select(F.col("source_content_id").alias("content_hash_id")).distinct())
    clients = F.broadcast(queue.select(F.col("source_client_id").alias("client_hash_id")).distinct())
    dim = D.content_current_dimension(read_table(spark, root, DIM_CONTENT).join(pages, "content_hash_id",
                                                                                 "left_semi"))
    acc = read_table(spark, root, DIM_CLIENT).join(clients, "client_hash_id", "left_semi") \
        .groupBy("client_hash_id").agg(F.first("is_active").alias("is_active"))
    current_q = D.query_current_window(read_table(spark, root, QUERY_90D).join(pages, "content_hash_id", "left_semi"))
    qs = D.page_query_summary(current_q).select(
        F.col("client_hash_id").alias("source_client_id"), F.col("content_hash_id").alias("source_content_id"),
        "distinct_queries", "click_change")
    out = queue.join(dim.drop("client_hash_id").withColumnRenamed("content_hash_id", "source_content_id"),
                     "source_content_id", "left") \
        .join(acc.withColumnRenamed("client_hash_id", "source_client_id"), "source_client_id", "left") \
        .join(qs, ["source_client_id", "source_content_id"], "left")
    out = out.select(*queue.columns, "content_type_norm", "word_count", "content_created_date", "is_deleted",
                     "is_active", F.col("distinct_queries").cast("long").alias("distinct_queries"), "click_change")
    out = out.checkpoint(eager=True)
    assert_public_safe(output_privacy_gate(out, PRIVATE_QUEUE_COLUMNS), "enriched priority queue")
    path = out_path or work_path(spark, "enriched_priority_queue")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_priority_queue(spark: SparkSession, root: str, out_path: str | None = None,
                         params: RunParams = DEFAULT) -> DataFrame:
    """Write the rule-ranked queue after the output privacy gate, by default to a new folder, and read it back."""
    out_path = out_path or work_path(spark, "priority_queue")
    queue = priority_queue_job(spark, root, params).checkpoint(eager=True)
    assert_public_safe(output_privacy_gate(queue, PRIVATE_QUEUE_COLUMNS), "priority queue")
    queue.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def queues_at_all_cutoffs(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """The rule-ranked queue at every grid cutoff in one pass.

    Maxima are per cutoff (one row per cutoff, broadcast); the per-cutoff top-n is a
    ranked window with a rank filter, planned with a partial group limit so each
    task keeps only n rows per cutoff before the shuffle.
    """
    feats = with_features(snapshots(spark, root, params), params.windows.lookback_days)
    scored = heuristic_score_by_cutoff(feats, params.rank)
    ranked = scored.withColumn(
        "queue_priority_rank", F.row_number().over(Window.partitionBy("cutoff_date").orderBy(
            F.col("deterioration_risk_score").desc(), F.col("content_id").asc(), F.col("client_id").asc()))
        .cast("int")).where(F.col("queue_priority_rank") <= params.rank.queue_size)
    return ranked.select(
        "cutoff_date", "queue_priority_rank", public_page_id(F.col("queue_priority_rank")).alias("content_id"),
        "deterioration_risk_score", action_for_rank(F.col("queue_priority_rank")).alias("recommended_action"),
        evidence_codes().alias("observable_evidence_codes"),
        F.col("client_id").alias("source_client_id"), F.col("content_id").alias("source_content_id"))


def cutoff_queue_churn_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Kept, entered and left pages between the queues of consecutive cutoffs.

    Each queue row appears once as "current" at its cutoff and once as "previous"
    at the next cutoff (both from one pass over the queues); one group-by over
    (cutoff, page) then compares the two.
    """
    queues = queues_at_all_cutoffs(spark, root, params).select(
        "cutoff_date", "queue_priority_rank", "source_client_id", "source_content_id")
    dates = params.grid.dates()
    next_of = F.lit(None).cast("date")
    for a, b in zip(dates, dates[1:]):
        next_of = F.when(F.col("cutoff_date") == F.lit(a), F.lit(b)).otherwise(next_of)
    page = ["source_client_id", "source_content_id"]
    none = F.lit(None).cast("int")
    rank = F.col("queue_priority_rank")
    roles = F.array(
        F.struct(F.col("cutoff_date").alias("at"), rank.alias("_rc"), none.alias("_rp")),
        F.struct(next_of.alias("at"), none.alias("_rc"), rank.alias("_rp")))
    both = queues.select(*page, F.explode(roles).alias("r")) \
        .select(F.col("r.at").alias("cutoff_date"), *page, "r._rc", "r._rp") \
        .where(F.col("cutoff_date").isNotNull()) \
        .groupBy("cutoff_date", *page).agg(F.max("_rc").alias("_rc"), F.max("_rp").alias("_rp"))
    counts = both.groupBy("cutoff_date").agg(
        F.count(F.when(F.col("_rc").isNotNull() & F.col("_rp").isNotNull(), 1)).alias("kept"),
        F.count(F.when(F.col("_rc").isNotNull() & F.col("_rp").isNull(), 1)).alias("entered"),
        F.count(F.when(F.col("_rc").isNull() & F.col("_rp").isNotNull(), 1)).alias("left_queue"),
        F.count(F.when((F.col("_rc") <= 20) & (F.col("_rp") <= 20), 1)).alias("kept_top20"))
    pairs = spark.createDataFrame([(a, b) for a, b in zip(dates, dates[1:])], "previous_cutoff date, cutoff_date date")
    return pairs.join(counts, "cutoff_date", "left").select(
        "previous_cutoff", "cutoff_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                            for c in ("kept", "entered", "left_queue", "kept_top20")])


# --- label and code reports ----------------------------------------------------------------

def label_rate_by_client_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return lab.rate_by_group(labels_job(spark, root, params), "client_id", "client_id")


def label_rate_by_content_type_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    labelled = labels_job(spark, root, params)
    dim = D.content_current_dimension(read_table(spark, root, DIM_CONTENT)).select(
        F.col("content_hash_id").alias("content_id"), "content_type_norm")
    j = labelled.join(dim, "content_id", "left").withColumn(
        "_type", F.coalesce(F.col("content_type_norm"), F.lit("unknown")))
    return lab.rate_by_group(j, "_type", "content_type")


def reason_code_counts_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """How often each evidence code fires per cutoff. An empty code counts all snapshots in the same pass."""
    codes = F.concat(F.array(F.lit("")), F.split("evidence_codes", ";"))
    counts = reason_codes_job(spark, root, params).select("cutoff_date", F.explode(codes).alias("code")) \
        .groupBy("cutoff_date", "code").agg(F.count(F.lit(1)).alias("snapshots"))
    # A cutoff has one row per code here.
    total = F.max(F.when(F.col("code") == "", F.col("snapshots"))).over(Window.partitionBy("cutoff_date"))
    return counts.withColumn("_all", total).where("code != ''").select(
        "cutoff_date", "code", "snapshots", (F.col("snapshots") / F.col("_all")).alias("share"))


# --- temporal gates ------------------------------------------------------------------------

def feature_temporal_gate(fact: DataFrame, cutoffs: list[dt.date], leak_days: int = 7) -> DataFrame:
    """Per cutoff T over rows dated up to T + leak_days: latest date, rows after T, rows kept.

    Cutoffs are literals, so the whole report is one aggregate pass with conditional
    counts; no row is replicated per cutoff.
    """
    d = F.col("report_date")
    aggs = []
    for i, t in enumerate(cutoffs):
        hi = t + dt.timedelta(days=leak_days)
        aggs += [F.max(F.when(d <= F.lit(hi), d)).alias(f"m{i}"),
                 F.count(F.when((d > F.lit(t)) & (d <= F.lit(hi)), 1)).alias(f"v{i}"),
                 F.count(F.when(d <= F.lit(t), 1)).alias(f"k{i}")]
    one = fact.select("report_date").agg(*aggs)
    rows = [F.struct(F.lit(t).alias("cutoff_date"), F.col(f"m{i}").alias("max_report_date"),
                     F.col(f"v{i}").alias("violating_rows"), F.col(f"k{i}").alias("kept_rows"))
            for i, t in enumerate(cutoffs)]
    return one.select(F.inline(F.array(*rows))).withColumn("passes", F.col("violating_rows") == 0)


def label_temporal_gate(fact: DataFrame, cutoffs: list[dt.date], before_days: int = 6,
                        horizon_days: int = 28) -> DataFrame:
    d = F.col("report_date")
    aggs = []
    for i, t in enumerate(cutoffs):
        lo, hi = t - dt.timedelta(days=before_days), t + dt.timedelta(days=horizon_days)
        inside = (d >= F.lit(lo)) & (d <= F.lit(hi))
        aggs += [F.min(F.when(inside, d)).alias(f"m{i}"),
                 F.count(F.when(inside & (d <= F.lit(t)), 1)).alias(f"v{i}")]
    one = fact.select("report_date").agg(*aggs)
    rows = [F.struct(F.lit(t).alias("cutoff_date"), F.col(f"m{i}").alias("min_report_date"),
                     F.col(f"v{i}").alias("violating_rows")) for i, t in enumerate(cutoffs)]
    return one.select(F.inline(F.array(*rows))).withColumn("passes", F.col("violating_rows") == 0)


def feature_temporal_gate_job(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                              strict: bool = False) -> DataFrame:
    out = feature_temporal_gate(read_daily_fact(spark, root), params.grid.dates())
    if strict:
        _fail_if(out, ~F.col("passes"), "feature input lies after its cutoff")
    return out


def label_temporal_gate_job(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                            strict: bool = False) -> DataFrame:
    out = label_temporal_gate(read_daily_fact(spark, root), params.grid.dates())
    if strict:
        _fail_if(out, ~F.col("passes"), "label input does not lie strictly after its cutoff")
    return out


# --- model-ready features ------------------------------------------------------------------

def standardised_features_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Train-median filled, then z-scored with the train mean and population std."""
    split = chronological_split(population(spark, root, params), params.split).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    med_rows = exact_quantiles(unpivot(train, FEATURE_NAMES, "feature", "value"), "feature", "value", [0.5]).collect()
    medians = {f: 0.0 for f in FEATURE_NAMES}
    medians.update({r["feature"]: float(r["value"]) for r in med_rows if r["value"] is not None})
    filled = split.fillna(medians, subset=list(FEATURE_NAMES))
    moments = filled.where(F.col("split") == "train").agg(
        *[x for f in FEATURE_NAMES for x in (F.avg(f).alias(f"{f}__m"), F.stddev_pop(f).alias(f"{f}__s"))]).first()
    cols = []
    for f in FEATURE_NAMES:
        m = moments[f"{f}__m"] or 0.0
        s = moments[f"{f}__s"] or 0.0
        cols.append(((F.col(f) - F.lit(m)) / F.lit(s if s > 0 else 1.0)).alias(f))
    return filled.select("client_id", "content_id", "cutoff_date", "split", *cols)


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

_CUTOFFS_SQL = "SELECT DATE '2025-02-24' + CAST(28 * k AS INTEGER) AS cutoff_date FROM range(17) r(k)"

FEATURE_TEMPORAL_GATE_SQL = f"""
SELECT c.cutoff_date, max(f.report_date) AS max_report_date,
       count(f.report_date) FILTER (WHERE f.report_date > c.cutoff_date) AS violating_rows,
       count(f.report_date) FILTER (WHERE f.report_date <= c.cutoff_date) AS kept_rows,
       count(f.report_date) FILTER (WHERE f.report_date > c.cutoff_date) = 0 AS passes
FROM ({_CUTOFFS_SQL}) c LEFT JOIN content_daily_performance f ON f.report_date <= c.cutoff_date + 7
GROUP BY c.cutoff_date
"""

LABEL_TEMPORAL_GATE_SQL = f"""
SELECT c.cutoff_date, min(f.report_date) AS min_report_date,
       count(f.report_date) FILTER (WHERE f.report_date <= c.cutoff_date) AS violating_rows,
       count(f.report_date) FILTER (WHERE f.report_date <= c.cutoff_date) = 0 AS passes
FROM ({_CUTOFFS_SQL}) c LEFT JOIN content_daily_performance f
     ON f.report_date BETWEEN c.cutoff_date - 6 AND c.cutoff_date + 28
GROUP BY c.cutoff_date
"""


def _labels_sql() -> str:
    from .snapshots import LABELS_SQL

    return LABELS_SQL


LABEL_RATE_BY_CLIENT_SQL = f"""
SELECT client_id, count(*) AS snapshots, count(*) FILTER (WHERE is_eligible) AS eligible,
       count(*) FILTER (WHERE is_declining_label = 1) AS positives,
       count(*) FILTER (WHERE is_declining_label = 0) AS negatives,
       round(count(*) FILTER (WHERE is_declining_label = 1) / greatest(count(*) FILTER (WHERE is_eligible), 1), 4)
           AS positive_rate
FROM ({_labels_sql()}) GROUP BY client_id
"""

REASON_CODE_COUNTS_SQL = f"""
WITH r AS ({REASON_CODES_SQL}), n AS (SELECT cutoff_date, count(*) AS n FROM r GROUP BY 1)
SELECT cutoff_date, code, count(*) AS snapshots, count(*) / any_value(n) AS share
FROM (SELECT cutoff_date, unnest(string_split(evidence_codes, ';')) AS code FROM r) JOIN n USING (cutoff_date) GROUP BY 1, 2
"""

ACTION_VOCABULARY_SQL = f"""
SELECT recommended_action, count(*) AS rows,
       recommended_action IN ('REVIEW', 'REFRESH_REVIEW', 'MONITOR', 'INVESTIGATE', 'RECOVERY_REVIEW') AS allowed
FROM ({PRIORITY_QUEUE_SQL}) GROUP BY 1
"""
