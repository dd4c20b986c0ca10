"""Splits, rule-ranker evaluation and population reports over eligible snapshots.

The eligible population (features + label per snapshot) is written once per job
to the shared checkpoint folder, because each report reads it several times
(counts, boundary rows, scoring); re-deriving it would repeat the window shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..operators import splits as S
from ..operators.features import FEATURE_NAMES
from ..operators.rankers import heuristic_score
from ..operators.stats import exact_quantiles, stability_index, unpivot
from ..params import DEFAULT, RunParams
from .snapshots import LABELLED_FEATURES_SQL, eligible_population, labelled_features

KEY = ("client_id", "content_id", "cutoff_date")
REGIMES = ("chronological", "client_grouped")


def population(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Eligible snapshots with features and label, materialised once."""
    return eligible_population(spark, root, params).checkpoint(eager=True)


def chronological(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                  pop: DataFrame | None = None) -> DataFrame:
    pop = pop if pop is not None else population(spark, root, params)
    return S.chronological_split(pop, params.split)


def client_grouped(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                   pop: DataFrame | None = None) -> DataFrame:
    pop = pop if pop is not None else population(spark, root, params)
    return S.client_grouped_split(pop, params.split)


def test_populations(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> dict[str, DataFrame]:
    """Test rows of both regimes, keyed by evaluation name."""
    pop = population(spark, root, params)
    chrono = chronological(spark, root, params, pop).where(F.col("split") == "test")
    grouped = client_grouped(spark, root, params, pop).where(F.col("split") == "test")
    return {"chronological": chrono, "client_grouped": grouped}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- split reports -------------------------------------------------------------------------

def chronological_split_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return chronological(spark, root, params).select(*KEY, "split")


def split_ranges_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return S.split_ranges(chronological(spark, root, params))


def client_grouped_split_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return client_grouped(spark, root, params).select(*KEY, "split")


def client_overlap_job(spark: SparkSession, root: str, params: RunParams = DEFAULT, strict: bool = False) -> DataFrame:
    """Clients on both sides of the client-grouped split; a strict run fails on any."""
    overlap = S.client_overlap(client_grouped(spark, root, params))
    if strict:
        S.assert_no_overlap(overlap)
    return overlap


def grouped_kfold_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return S.grouped_kfold(population(spark, root, params), params.split).select(*KEY, "fold")


def class_weights_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    train = chronological(spark, root, params).where(F.col("split") == "train")
    return S.class_weights(train)


def train_medians(train: DataFrame) -> DataFrame:
    """Exact median and null count of each feature over the training rows (10 rows)."""
    long = unpivot(train, FEATURE_NAMES, "feature", "value")
    med = exact_quantiles(long, "feature", "value", [0.5]).select("feature", F.col("value").alias("median"))
    missing = train.agg(*[F.count(F.when(F.col(f).isNull(), 1)).alias(f) for f in FEATURE_NAMES])
    missing_long = missing.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("missing_rows")) for f in FEATURE_NAMES])))
    return missing_long.join(med, "feature", "left").select("feature", "median", "missing_rows")


def median_imputation_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    train = chronological(spark, root, params).where(F.col("split") == "train")
    return train_medians(train)


def population_facts_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    pops = test_populations(spark, root, params)
    return _union([M.population_stats(df).select(F.lit(name).alias("evaluation"), "n", "positives", "base_rate")
                   for name, df in pops.items()])


# --- rule ranker evaluation ---------------------------------------------------------------

def ranker_metrics_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    frames = []
    for name, pop in test_populations(spark, root, params).items():
        scored = heuristic_score(pop, params.rank)
        pr = M.precision_recall_at_k(scored, "heuristic_score", params.rank.k_values)
        frames.append(pr.select(F.lit(name).alias("evaluation"), "k", "precision_at_k", "recall_at_k", "base_rate"))
    return _union(frames)


def ranker_curves_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    frames = []
    for name, pop in test_populations(spark, root, params).items():
        scored = heuristic_score(pop, params.rank)
        frames.append(M.score_curves(scored, "heuristic_score").select(F.lit(name).alias("evaluation"), "*"))
    return _union(frames)


def heuristic_lift_by_decile_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    test = test_populations(spark, root, params)["chronological"]
    return M.lift_by_decile(heuristic_score(test, params.rank), "heuristic_score")


def heuristic_cutoff_backtest_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Rule-ranker precision / recall at K for each cutoff's eligible snapshots.

    Maxima and top-K are per cutoff. The per-cutoff top-K uses ``row_number`` with a
    rank filter, which Spark plans with a partial group limit before the shuffle, so
    no cutoff's rows ever gather in one task.
    """
    pop = population(spark, root, params)
    t = F.coalesce(F.col("log_clicks_lookback"), F.lit(0.0))
    d = F.coalesce(F.col("position_momentum_ratio"), F.lit(1.0))
    per_cutoff = pop.groupBy("cutoff_date").agg(
        F.max(t).alias("_mt"), F.max(d).alias("_md"), F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_declining_label") == 1, 1)).alias("positives"))
    w, wd = params.rank.traffic_weight, params.rank.decay_weight
    # One row per cutoff of the grid: a bounded broadcast side.
    scored = pop.join(F.broadcast(per_cutoff), "cutoff_date").withColumn(
        "heuristic_score",
        F.lit(w) * F.when(F.col("_mt") > 0, t / F.col("_mt")).otherwise(t)
        + F.lit(wd) * F.when(F.col("_md") > 0, d / F.col("_md")).otherwise(d))
    max_k = max(params.rank.k_values)
    order = [F.col("heuristic_score").desc(), F.col("client_id"), F.col("content_id")]
    top = scored.withColumn("_r", F.row_number().over(Window.partitionBy("cutoff_date").orderBy(*order))) \
        .where(F.col("_r") <= max_k)
    hits = top.groupBy("cutoff_date").agg(*[
        F.struct(F.lit(k).alias("k"), F.count(F.when(F.col("_r") <= k, 1)).alias("size"),
                 F.count(F.when((F.col("_r") <= k) & (F.col("is_declining_label") == 1), 1)).alias("hits"))
        .alias(f"k{k}") for k in params.rank.k_values])
    long = hits.select("cutoff_date", F.inline(F.array(*[F.col(f"k{k}") for k in params.rank.k_values])))
    out = long.join(F.broadcast(per_cutoff.select("cutoff_date", "n", "positives")), "cutoff_date")
    return out.select(
        "cutoff_date", F.col("k").cast("int").alias("k"), "n", "positives",
        F.when((F.col("k") > 0) & (F.col("size") > 0), F.col("hits") / F.col("size")).otherwise(0.0)
        .alias("precision_at_k"),
        F.when(F.col("positives") > 0, F.col("hits") / F.col("positives")).otherwise(0.0).alias("recall_at_k"),
    )


# --- label-rate reports ---------------------------------------------------------------------

def labelled(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return labelled_features(spark, root, params)


def feature_correlation_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return feature_correlation_for(eligible_population(spark, root, params))


def feature_correlation_for(pop: DataFrame) -> DataFrame:
    from ..operators.leakage import feature_label_correlation

    return feature_label_correlation(pop, FEATURE_NAMES, "is_declining_label")


def feature_drift_by_cutoff_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    from .snapshots import feature_table_job

    ft = feature_table_job(spark, root, params)
    long = ft.select("cutoff_date", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in FEATURE_NAMES])).alias("_kv")) \
        .select("cutoff_date", "_kv.feature", "_kv.v")
    # Integer-free features: std from the built-in sample std (order-dependent in the last bits).
    return long.groupBy("cutoff_date", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("null_count"),
        F.avg("v").alias("mean"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.stddev_samp("v").alias("std"),
    )


def feature_stability_index_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Population stability index of each model feature from the train rows to the test rows.

    The chronological split trains on earlier cutoffs and tests on later ones, so a
    feature whose distribution moved between them (level 'moderate' or 'shift') is
    drift the fitted model has not seen.
    """
    split = chronological(spark, root, params)
    return stability_index(split.where(F.col("split") == "train"), split.where(F.col("split") == "test"),
                           FEATURE_NAMES)


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

def _eligible_sql() -> str:
    from .snapshots import LABELLED_FEATURES_SQL

    return f"SELECT * FROM ({LABELLED_FEATURES_SQL}) WHERE is_eligible"


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH e AS ({_eligible_sql()}),
r AS (SELECT *, row_number() OVER (ORDER BY cutoff_date, client_id, content_id) - 1 AS pos,
             count(*) OVER () AS n FROM e)
SELECT client_id, content_id, cutoff_date,
       CASE WHEN pos < floor(0.6 * n) THEN 'train'
            WHEN pos < floor(0.6 * n) + floor(0.2 * n) THEN 'validation' ELSE 'test' END AS split
FROM r
"""

SPLIT_RANGES_SQL = f"""
WITH s AS ({CHRONOLOGICAL_SPLIT_SQL}),
g AS (SELECT split, count(*) AS rows, min(cutoff_date) AS min_cutoff, max(cutoff_date) AS max_cutoff
      FROM s GROUP BY split)
SELECT g.*, (SELECT coalesce(bool_and(a.max_cutoff <= b.min_cutoff), true) FROM g a, g b
             WHERE (a.split, b.split) IN (('train', 'validation'), ('validation', 'test'), ('train', 'test')))
            AS ordered
FROM g
"""

CLIENT_ORDER_SQL = f"""
SELECT client_id, row_number() OVER (ORDER BY md5('42|' || client_id), client_id) AS r, count(*) OVER () AS c
FROM (SELECT DISTINCT client_id FROM ({_eligible_sql()}))
"""

CLIENT_GROUPED_SPLIT_SQL = f"""
SELECT e.client_id, e.content_id, e.cutoff_date, CASE WHEN o.r <= ceil(0.2 * o.c) THEN 'test' ELSE 'train' END AS split
FROM ({_eligible_sql()}) e JOIN ({CLIENT_ORDER_SQL}) o USING (client_id)
"""

GROUPED_KFOLD_SQL = f"""
SELECT e.client_id, e.content_id, e.cutoff_date, CAST((o.r - 1) % 5 AS INTEGER) AS fold
FROM ({_eligible_sql()}) e JOIN ({CLIENT_ORDER_SQL}) o USING (client_id)
"""

TRAIN_ROWS_SQL = f"""
SELECT l.* FROM ({LABELLED_FEATURES_SQL}) l JOIN ({CHRONOLOGICAL_SPLIT_SQL}) s USING (client_id, content_id, cutoff_date)
WHERE split = 'train'"""

CLASS_WEIGHTS_SQL = f"""
SELECT is_declining_label AS label, count(*) AS rows, sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM ({TRAIN_ROWS_SQL}) GROUP BY 1
"""

POPULATION_FACTS_SQL = f"""
SELECT evaluation, count(*) AS n, sum(is_declining_label) AS positives, round(avg(is_declining_label), 4) AS base_rate
FROM (SELECT 'chronological' AS evaluation, * FROM ({CHRONOLOGICAL_SPLIT_SQL}) WHERE split = 'test'
      UNION ALL BY NAME SELECT 'client_grouped' AS evaluation, * FROM ({CLIENT_GROUPED_SPLIT_SQL}) WHERE split = 'test')
JOIN ({LABELLED_FEATURES_SQL}) USING (client_id, content_id, cutoff_date) GROUP BY 1
"""

FEATURE_CORRELATION_SQL = f"""
WITH r AS (SELECT feature, CASE WHEN min(v) < max(v) THEN corr(v, is_declining_label) END AS pearson_r
           FROM (UNPIVOT (SELECT * FROM ({LABELLED_FEATURES_SQL}) WHERE is_eligible) ON {", ".join(FEATURE_NAMES)}
                 INTO NAME feature VALUE v) GROUP BY 1)
SELECT *, coalesce(abs(pearson_r) > 0.95, false) AS blocked FROM r
"""
