"""Model jobs: scores of three classifiers, the two-regime comparison, importances,
grouped cross-validation, walk-forward backtest and the model-ranked queue."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..operators.features import FEATURE_NAMES
from ..operators.leakage import assert_no_leakage, gate_matrix
from ..operators.models import LABEL, FittedModel, fit_model
from ..operators.ordering import shuffled_position, with_position
from ..operators.privacy import assert_public_safe, output_privacy_gate
from ..operators.queue import build_queue
from ..operators.rankers import heuristic_score
from ..operators.splits import chronological_split, client_grouped_split, grouped_kfold
from ..params import DEFAULT, RunParams
from ..session import work_path
from ..sources.warehouse import FEATURE_REGISTRY, read_table
from .evaluation import population

KEY = ("client_id", "content_id", "cutoff_date")


def leakage_gate(spark: SparkSession, root: str, rows: DataFrame, features=FEATURE_NAMES) -> None:
    """Fail before any fit when a model feature is blocked by its name, the registry or its values in rows."""
    assert_no_leakage(gate_matrix(rows, features, read_table(spark, root, FEATURE_REGISTRY), LABEL))


class Regimes:
    """Train and test sides of both evaluation regimes over one materialised population that passed the gate."""

    def __init__(self, spark: SparkSession, root: str, params: RunParams = DEFAULT):
        self.spark, self.root, self.params = spark, root, params
        self.pop = population(spark, root, params)
        leakage_gate(spark, root, self.pop)
        self.chrono = chronological_split(self.pop, params.split).checkpoint(eager=True)
        self.grouped = client_grouped_split(self.pop, params.split)

    def train(self, evaluation: str) -> DataFrame:
        src = self.chrono if evaluation == "chronological" else self.grouped
        return src.where(F.col("split") == "train")

    def test(self, evaluation: str) -> DataFrame:
        src = self.chrono if evaluation == "chronological" else self.grouped
        return src.where(F.col("split") == "test")

    def validation(self) -> DataFrame:
        return self.chrono.where(F.col("split") == "validation")


def fitted(reg: Regimes, kind: str, evaluation: str = "chronological") -> FittedModel:
    return fit_model(reg.train(evaluation), FEATURE_NAMES, kind, reg.params.split.seed)


def scores_for(reg: Regimes, kind: str, out_col: str, save_to: str | None = None) -> DataFrame:
    """Test-row probabilities in both regimes; save_to keeps the chronological model."""
    frames = []
    for evaluation in ("chronological", "client_grouped"):
        model = fitted(reg, kind, evaluation)
        if save_to and evaluation == "chronological":
            model.save(save_to)
        scored = model.score(reg.test(evaluation), out_col)
        frames.append(scored.select(*KEY, F.lit(evaluation).alias("evaluation"), out_col))
    return frames[0].unionByName(frames[1])


def model_scores_job(kind: str, out_col: str, save_model: bool = False):
    def job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
        reg = Regimes(spark, root, params)
        return scores_for(reg, kind, out_col, work_path(spark, f"models/{kind}") if save_model else None)

    job.__name__ = f"model_scores_{kind}_job"
    job.__doc__ = f"Test-row probabilities of the {kind} model in both regimes."
    return job


model_scores_lr_job = model_scores_job("lr", "lr_score")
model_scores_rf_job = model_scores_job("rf", "rf_score", save_model=True)
model_scores_gbt_job = model_scores_job("gbt", "gbt_score")


def _both_scores(reg: Regimes, evaluation: str) -> DataFrame:
    """Test rows of one regime with rule score (maxima over them) and forest score."""
    model = fitted(reg, "rf", evaluation)
    scored = model.score(reg.test(evaluation), "rf_score")
    return heuristic_score(scored, reg.params.rank).checkpoint(eager=True)


def compare_rankers(both: DataFrame, evaluation: str, ks) -> DataFrame:
    """Precision, recall and lift per k, average precision and ROC AUC of the rules and of the forest on the same rows."""
    base = M.precision_recall_at_k(both, "heuristic_score", ks).select(
        "k", F.col("precision_at_k").alias("baseline_precision"), F.col("recall_at_k").alias("baseline_recall"))
    model = M.precision_recall_at_k(both, "rf_score", ks).select(
        "k", F.col("precision_at_k").alias("model_precision"), F.col("recall_at_k").alias("model_recall"))
    bc, mc = M.score_curves(both, "heuristic_score").first(), M.score_curves(both, "rf_score").first()
    return base.join(model, "k").select(
        F.lit(evaluation).alias("evaluation"), "k", "baseline_precision", "model_precision", "baseline_recall",
        "model_recall", M.lift(F.col("model_precision"), F.col("baseline_precision")).alias("lift"),
        F.lit(bc["average_precision"]).alias("baseline_average_precision"),
        F.lit(mc["average_precision"]).alias("model_average_precision"),
        F.lit(bc["roc_auc"]).alias("baseline_roc_auc"), F.lit(mc["roc_auc"]).alias("model_roc_auc"))


def evaluation_two_regimes_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    reg = Regimes(spark, root, params)
    first, second = (compare_rankers(_both_scores(reg, e), e, params.rank.k_values) for e in ("chronological", "client_grouped"))
    return first.unionByName(second)


def score_calibration_by_decile_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Forest probability against the observed positive rate per score decile, chronological test rows.

    A well calibrated queue has mean_score close to observed_rate in every decile;
    the gap tells readers how far to trust the probability scale itself.
    """
    reg = Regimes(spark, root, params)
    scored = fitted(reg, "rf").score(reg.test("chronological"), "rf_score")
    return M.calibration_by_decile(scored.select(*KEY, "rf_score", "is_declining_label"), "rf_score")


def ranker_precision_by_client_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Precision at each K of the rule ranker and the forest inside each client's test rows.

    Shows whether one client's pages dominate either queue: a client with high
    precision under one ranker and low under the other is where they disagree.
    """
    reg = Regimes(spark, root, params)
    frames = []
    for evaluation in ("chronological", "client_grouped"):
        both = _both_scores(reg, evaluation)
        per = M.precision_by_group(both, "client_id", ["heuristic_score", "rf_score"], params.rank.k_values)
        frames.append(per.select(
            F.lit(evaluation).alias("evaluation"), "client_id", "k", "rows", "positives", "top_size",
            F.col("heuristic_score_precision").alias("baseline_precision"),
            F.col("rf_score_precision").alias("model_precision")))
    return frames[0].unionByName(frames[1])


def queue_stability_by_seed_job(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                                seeds: tuple[int, ...] = (7, 1234, 2024)) -> DataFrame:
    """Top-K agreement of the forest refitted with other seeds against the run's seed.

    Every fit uses the same chronological train rows and scores the same test rows,
    so the only difference is the forest's randomness: low overlap at small K means
    the head of the model queue is partly seed noise.
    """
    reg = Regimes(spark, root, params)
    test = reg.test("chronological").checkpoint(eager=True)
    reference = params.split.seed
    base = fitted(reg, "rf").score(test, "_ref").select(*KEY, "_ref").checkpoint(eager=True)
    frames = []
    for seed in seeds:
        other = fit_model(reg.train("chronological"), FEATURE_NAMES, "rf", seed).score(test, "_alt") \
            .select(*KEY, "_alt")
        agree = M.top_k_agreement(base, "_ref", other, "_alt", params.rank.k_values)
        frames.append(agree.select(F.lit(seed).alias("seed"), F.lit(reference).alias("reference_seed"),
                                   "k", "overlap", "jaccard"))
    out = frames[0]
    for extra in frames[1:]:
        out = out.unionByName(extra)
    return out


def ranker_top_k_overlap_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    reg = Regimes(spark, root, params)
    frames = []
    max_k = max(params.rank.k_values)
    for evaluation in ("chronological", "client_grouped"):
        both = _both_scores(reg, evaluation)
        tops = []
        for score, tag in (("heuristic_score", "b"), ("rf_score", "m")):
            order = M.rank_order(score)
            # At most max(K) rows remain after the top-k, so the window is bounded.
            top = both.orderBy(*order).limit(max_k).withColumn(f"r_{tag}", F.row_number().over(Window.orderBy(*order)))
            tops.append(top.select(*KEY, f"r_{tag}", F.col("is_declining_label").alias(f"y_{tag}")))
        joined = tops[0].join(tops[1], list(KEY), "full_outer").select(
            *KEY, "r_b", "r_m", F.coalesce(F.col("y_b"), F.col("y_m")).alias("is_declining_label"))
        rows = []
        for k in params.rank.k_values:
            in_b = F.col("r_b") <= k
            in_m = F.col("r_m") <= k
            rows.append(F.struct(
                F.lit(k).alias("k"),
                F.count(F.when(in_b & in_m, 1)).alias("overlap"),
                F.count(F.when(F.coalesce(in_b, F.lit(False)) | F.coalesce(in_m, F.lit(False)), 1)).alias("union"),
                F.count(F.when(in_b & in_m & (F.col("is_declining_label") == 1), 1)).alias("positives_both")))
        agg = joined.agg(F.array(*rows).alias("a")).select(F.inline("a"))
        frames.append(agg.select(
            F.lit(evaluation).alias("evaluation"), F.col("k").cast("int").alias("k"), "overlap",
            F.when(F.col("union") > 0, F.col("overlap") / F.col("union")).otherwise(F.lit(0.0)).alias("jaccard"),
            "positives_both"))
    return frames[0].unionByName(frames[1])


def tree_importance_job(spark: SparkSession, root: str, params: RunParams = DEFAULT, kind: str = "rf") -> DataFrame:
    reg = Regimes(spark, root, params)
    imp = fitted(reg, kind).importances()
    schema = "feature string, importance double, rank int"
    if imp is None:
        return spark.createDataFrame([], schema)
    ordered = sorted(imp, key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ordered)], schema)


def permutation_importance_job(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                               repeats: int = 5) -> DataFrame:
    """Drop in validation average precision when one feature is permuted, mean and std over repeats.

    All (feature, repeat) variants are scored in one distributed transform. The validation rows are
    numbered once; a variant takes its feature's value from the row that a keyed one-to-one mapping
    of these numbers names.
    """
    reg = Regimes(spark, root, params)
    model = fitted(reg, "rf")
    labelled = reg.validation().where(F.col("is_declining_label").isNotNull()).select(*KEY, *FEATURE_NAMES, "is_declining_label")
    val = with_position(labelled, [F.col(k).asc() for k in KEY], "_i").checkpoint(eager=True)
    n = val.count()
    seed = params.split.seed
    unchanged = model.score(val, "_score").withColumn("g", F.lit(0))
    base_ap = M.grouped_average_precision(unchanged, "g", "_score").first()["average_precision"]
    variants = list(itertools.product(range(len(FEATURE_NAMES)), range(1, repeats + 1)))
    arr = F.array(*[F.struct(F.lit(g).alias("g"), F.lit(FEATURE_NAMES[fi]).alias("feature"), F.lit(r).alias("rep"))
                    for g, (fi, r) in enumerate(variants)])
    rep = val.select("*", F.explode(arr).alias("v")).select("*", "v.g", "v.feature", "v.rep").drop("v")
    taken = shuffled_position(F.col("_i"), n, F.lit(seed), F.col("feature"), F.col("rep"))
    values = val.select(F.col("_i").alias("_from"), F.struct(*FEATURE_NAMES).alias("_other"))
    permuted = rep.withColumn("_from", taken).join(values, "_from").select(*KEY, "g", "is_declining_label", *[
        F.when(F.col("feature") == f, F.col(f"_other.{f}")).otherwise(F.col(f)).alias(f) for f in FEATURE_NAMES])
    scored = model.score(permuted, "_score")
    ap = M.grouped_average_precision(scored, "g", "_score")
    names = spark.createDataFrame([(g, FEATURE_NAMES[fi], r) for g, (fi, r) in enumerate(variants)],
                                  "g int, feature string, rep int")
    drops = names.join(ap, "g").select("feature", (F.lit(base_ap) - F.col("average_precision")).alias("drop"))
    per = drops.groupBy("feature").agg(F.avg("drop").alias("importance_mean"),
                                       F.stddev_pop("drop").alias("importance_std")).collect()
    ordered = sorted(per, key=lambda r: (-r["importance_mean"], r["feature"]))
    return spark.createDataFrame([(r["feature"], float(r["importance_mean"]), float(r["importance_std"]), i + 1)
                                  for i, r in enumerate(ordered)],
                                 "feature string, importance_mean double, importance_std double, rank int")


def grouped_kfold_evaluation_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    pop = population(spark, root, params)
    leakage_gate(spark, root, pop)
    folds = grouped_kfold(pop, params.split).checkpoint(eager=True)
    rows = []
    for f in range(params.split.n_folds):
        held = folds.where(F.col("fold") == f)
        stats = M.population_stats(held).first()
        n, positives = int(stats["n"]), int(stats["positives"])
        if n == 0:
            rows.append((f, 0, 0, 0.0, 0.0, 0.0))
            continue
        model = fit_model(folds.where(F.col("fold") != f), FEATURE_NAMES, "rf", params.split.seed)
        scored = heuristic_score(model.score(held, "rf_score"), params.rank).checkpoint(eager=True)
        mp = M.precision_recall_at_k(scored, "rf_score", [50]).first()["precision_at_k"]
        bp = M.precision_recall_at_k(scored, "heuristic_score", [50]).first()["precision_at_k"]
        ap = M.score_curves(scored, "rf_score").first()["average_precision"]
        rows.append((f, n, positives, float(mp), float(ap), float(bp)))
    return spark.createDataFrame(rows, "fold int, n bigint, positives bigint, model_precision_at_50 double, "
                                       "model_average_precision double, baseline_precision_at_50 double")


def rolling_backtest_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Walk forward: for each cutoff T, fit the forest on all labelled snapshots of earlier
    cutoffs whose future window has closed by T, score T's eligible snapshots, and
    report precision at 50 of forest and rule ranker, and the forest's AP."""
    pop = population(spark, root, params)
    leakage_gate(spark, root, pop)
    horizon = params.windows.horizon_days
    cutoffs = sorted(r[0] for r in pop.select("cutoff_date").distinct().collect())
    rows = []
    for t in cutoffs:
        train = pop.where(F.date_add(F.col("cutoff_date"), horizon) <= F.lit(t))
        test = pop.where(F.col("cutoff_date") == F.lit(t))
        labels = {int(r[0]): int(r[1]) for r in train.groupBy("is_declining_label").count().collect()}
        if len(labels) < 2:
            continue
        model = fit_model(train, FEATURE_NAMES, "rf", params.split.seed)
        scored = heuristic_score(model.score(test, "rf_score"), params.rank).checkpoint(eager=True)
        stats = M.population_stats(scored).first()
        mp = M.precision_recall_at_k(scored, "rf_score", [50]).first()["precision_at_k"]
        bp = M.precision_recall_at_k(scored, "heuristic_score", [50]).first()["precision_at_k"]
        ap = M.score_curves(scored, "rf_score").first()["average_precision"]
        rows.append((t, sum(labels.values()), int(stats["n"]), int(stats["positives"]), float(mp), float(bp),
                     float(ap)))
    return spark.createDataFrame(rows, "cutoff_date date, train_rows bigint, n bigint, positives bigint, "
                                       "model_precision_at_50 double, baseline_precision_at_50 double, "
                                       "model_average_precision double")


def model_priority_queue_job(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                             out_path: str | None = None) -> DataFrame:
    """Top chronological test snapshots by forest probability, gated and written."""
    reg = Regimes(spark, root, params)
    scored = fitted(reg, "rf").score(reg.test("chronological"), "rf_score")
    queue = build_queue(
        scored, "rf_score",
        tie_break=("source_content_id", "source_client_id", "source_cutoff_date"),
        private_cols={"source_client_id": "client_id", "source_content_id": "content_id",
                      "source_cutoff_date": "cutoff_date"},
        size=params.rank.queue_size).checkpoint(eager=True)
    private = ("source_client_id", "source_content_id", "source_cutoff_date")
    assert_public_safe(output_privacy_gate(queue, private), "model priority queue")
    path = out_path or work_path(spark, "model_priority_queue")
    queue.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
