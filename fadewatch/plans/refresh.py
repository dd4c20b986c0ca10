"""Planning the refresh work: the calendar of all weeks, today's scored pages, the choice of the ranker,
and the gate on a whole feature matrix."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..operators import labels as lab
from ..operators import metrics as M
from ..operators.features import FEATURE_NAMES, with_features
from ..operators.leakage import assert_no_leakage, gate_matrix
from ..operators.models import LABEL, FittedModel, fit_model
from ..operators.ordering import with_position
from ..operators.privacy import assert_public_safe, output_privacy_gate
from ..operators.queue import action_for_rank, build_queue
from ..operators.rankers import heuristic_score, heuristic_score_by_cutoff
from ..operators.windows import SNAPSHOT_KEY
from ..params import DEFAULT, CutoffGrid, RunParams, WindowSpec
from ..session import work_path
from ..sources.warehouse import FEATURE_REGISTRY, read_table
from .evaluation import population
from .modeling import Regimes, fitted, leakage_gate
from .pages import CANDIDATE_FEATURES, FACTS_END, candidate_feature_table
from .reports import PRIVATE_QUEUE_COLUMNS
from .snapshots import snapshots

WEEKS = CutoffGrid(step_days=7, count=71)
RANKERS = ("rule", "lr", "rf", "gbt")  # ties go to the first
MATRIX_FEATURES = (*FEATURE_NAMES, *CANDIDATE_FEATURES, "active_days")


def refresh_calendar(spark: SparkSession, root: str, params: RunParams = DEFAULT, weeks: CutoffGrid = WEEKS,
                     rest_days: int = 90) -> DataFrame:
    """The pages to refresh each week: the best ``queue_size`` that were not planned in the last ``rest_days``.

    A week's plan depends on the weeks before it, but those can rule out only ``queue_size`` pages each.
    So every week keeps its best candidates up to that number more, and one task plans all weeks from these
    rows: their number depends on the parameters alone, not on the data.
    """
    size = params.rank.queue_size
    enough = size * -(-rest_days // weeks.step_days)
    past = WindowSpec(params.windows.lookback_days, params.windows.recent_days, horizon_days=0)
    snap = snapshots(spark, root, replace(params, windows=past), weeks).where(lab.traffic_ok(params.labels))
    scored = heuristic_score_by_cutoff(with_features(snap, past.lookback_days), params.rank)
    best = Window.partitionBy("cutoff_date").orderBy(F.col("deterioration_risk_score").desc(), "content_id", "client_id")
    candidates = scored.select(*SNAPSHOT_KEY, "deterioration_risk_score", F.row_number().over(best).alias("place")) \
        .where(F.col("place") <= enough)

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        planned: dict[tuple, dt.date] = {}
        out = []
        for row in rows.sort_values(["cutoff_date", "place"]).itertuples(index=False):
            day, page = row.cutoff_date, (row.client_id, row.content_id)
            before = planned.get(page)
            rank = out[-1][1] + 1 if out and out[-1][0] == day else 1
            if rank <= size and (before is None or (day - before).days >= rest_days):
                out.append((day, rank, *page, row.deterioration_risk_score, before))
                planned[page] = day
        return pd.DataFrame(out, columns=["cutoff_date", "queue_priority_rank", "client_id", "content_id",
                                          "deterioration_risk_score", "previous_plan_date"])

    calendar = candidates.groupBy().applyInPandas(
        plan, "cutoff_date date, queue_priority_rank int, client_id string, content_id string, "
              "deterioration_risk_score double, previous_plan_date date")
    return calendar.select("cutoff_date", "queue_priority_rank", "client_id", "content_id", "deterioration_risk_score",
                           action_for_rank(F.col("queue_priority_rank")).alias("recommended_action"), "previous_plan_date")


def current_page_scoring_run(spark: SparkSession, root: str, params: RunParams = DEFAULT, today: dt.date = FACTS_END,
                             out_path: str | None = None) -> DataFrame:
    """Score the pages as they stand today with a forest fitted on all snapshots whose outcome is known.

    Saves the model, writes the head of the ranking as the refresh queue behind the privacy gate, and
    returns every scored page with its rank.
    """
    grid = params.grid
    history = CutoffGrid(today - dt.timedelta(days=grid.step_days * grid.count), grid.step_days, grid.count)
    train = population(spark, root, replace(params, grid=history))
    leakage_gate(spark, root, train)
    model = fit_model(train, FEATURE_NAMES, "rf", params.split.seed)
    path = out_path or work_path(spark, "current_pages")
    model.save(f"{path}/model")
    now = snapshots(spark, root, params, CutoffGrid.single(today)).where(
        lab.traffic_ok(params.labels) & lab.history_ok(params.labels))
    scored = model.score(with_features(now, params.windows.lookback_days), "risk_score").checkpoint(eager=True)
    queue = build_queue(scored, "risk_score", tie_break=("source_content_id", "source_client_id"),
                        private_cols={"source_client_id": "client_id", "source_content_id": "content_id"},
                        size=params.rank.queue_size).checkpoint(eager=True)
    assert_public_safe(output_privacy_gate(queue, PRIVATE_QUEUE_COLUMNS), "refresh queue of current pages")
    queue.write.mode("overwrite").parquet(f"{path}/queue")
    order = [round_half_up(F.col("risk_score"), 4).desc(), F.col("content_id").asc(), F.col("client_id").asc()]
    rank = F.col("queue_priority_rank")
    return with_position(scored.select(*SNAPSHOT_KEY, "risk_score"), order, "_at") \
        .withColumn("queue_priority_rank", (F.col("_at") + 1).cast("int")).drop("_at") \
        .withColumn("recommended_action", F.when(rank <= params.rank.queue_size, action_for_rank(rank)))


def ranking_quality(scored: DataFrame, k: int = 50) -> tuple[float, float]:
    """Average precision and precision at k of column _score, unrounded."""
    curve = M.grouped_average_precision(scored.withColumn("_g", F.lit(0)), "_g", "_score").first()
    top = M.precision_recall_at_k(scored, "_score", [k]).first()
    return float(curve["average_precision"] or 0) if curve else 0.0, float(top["precision_at_k"])


def model_selection_run(spark: SparkSession, root: str, params: RunParams = DEFAULT, out_path: str | None = None) -> DataFrame:
    """Compare the rule and the three models on validation rows; save the best one and test it alone.

    The rule has no fitted state, so nothing is saved when it wins.
    """
    reg = Regimes(spark, root, params)
    models: dict[str, FittedModel] = {}

    def scored(ranker: str, rows: DataFrame) -> DataFrame:
        if ranker == "rule":
            return heuristic_score(rows, params.rank, "_score").checkpoint(eager=True)
        if ranker not in models:
            models[ranker] = fitted(reg, ranker)
        return models[ranker].score(rows, "_score").checkpoint(eager=True)

    size = M.population_stats(reg.validation()).first()
    validation = {r: ranking_quality(scored(r, reg.validation())) for r in RANKERS}
    winner = max(RANKERS, key=lambda r: validation[r][0])
    if winner in models:
        models[winner].save(out_path or work_path(spark, "selected_model"))
    test = ranking_quality(scored(winner, reg.test("chronological")))
    rows = [(r, int(size["n"]), int(size["positives"]), *validation[r], r == winner, *(test if r == winner else (None, None)))
            for r in RANKERS]
    return spark.createDataFrame(rows, "ranker string, n bigint, positives bigint, validation_average_precision double, "
                                       "validation_precision_at_50 double, selected boolean, test_average_precision double, "
                                       "test_precision_at_50 double")


def feature_matrix(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Eligible snapshots with the model's features, the candidate features, active days and the label."""
    snap = with_features(snapshots(spark, root, params), params.windows.lookback_days)
    eligible = snap.select(*SNAPSHOT_KEY, *FEATURE_NAMES, "active_days", *lab.label_columns(params.labels)).where("is_eligible")
    return eligible.drop("is_eligible").join(candidate_feature_table(spark, root, params), list(SNAPSHOT_KEY), "left")


def fit_on_matrix(matrix: DataFrame, features, registry: DataFrame, kind: str = "rf", seed: int = 42,
                  missing: str = "median") -> FittedModel:
    """Fit on the given columns; stops and names every blocked column with its rule."""
    assert_no_leakage(gate_matrix(matrix, features, registry, LABEL))
    return fit_model(matrix, features, kind, seed, missing=missing)
