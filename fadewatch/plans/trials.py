"""Trials before a model is published: which features, which tree depth and which class balance rank pages best.

All choices are made on validation rows. Test rows are scored only after the choice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..operators.features import FEATURE_NAMES
from ..operators.forest import BALANCES, Forest, fit_forest
from ..operators.leakage import gate_matrix
from ..operators.models import LABEL, FittedModel
from ..params import DEFAULT, RunParams
from ..session import work_path
from ..sources.warehouse import FEATURE_REGISTRY, read_table
from .modeling import KEY, Regimes
from .pages import candidate_feature_table
from .refresh import fit_on_matrix, ranking_quality

DEPTHS = (4, 8, 12)


def _scored(model: FittedModel | Forest, rows: DataFrame) -> tuple[float, float]:
    return ranking_quality(model.score(rows, "_score").checkpoint(eager=True))


def candidate_feature_trial(spark: SparkSession, root: str, params: RunParams = DEFAULT, at_once: int = 3) -> DataFrame:
    """Whether the proposed features help the boosted trees, which learn from missing values: one row per trial.

    Trials: none of the candidates, each one that the leakage gate lets through, and all of those. ``at_once``
    trials are fitted at the same time, as their jobs are small.
    """
    reg, registry = Regimes(spark, root, params), read_table(spark, root, FEATURE_REGISTRY)
    found = candidate_feature_table(spark, root, params)
    candidates = [c for c in found.columns if c not in KEY]
    rows = reg.chrono.join(found, list(KEY), "left").checkpoint(eager=True)
    gate = gate_matrix(rows, candidates, registry, LABEL).where("status = 'BLOCKED'").select("feature").collect()
    blocked = {r["feature"] for r in gate}
    trials = {"none": FEATURE_NAMES} | {c: (*FEATURE_NAMES, c) for c in candidates if c not in blocked}
    trials["all"] = (*FEATURE_NAMES, *(c for c in candidates if c not in blocked))
    train, validation, test = (rows.where(F.col("split") == part) for part in ("train", "validation", "test"))

    def fit(features: tuple[str, ...]) -> tuple[FittedModel, float]:
        model = fit_on_matrix(train, features, registry, "gbt", params.split.seed, missing="learn")
        return model, _scored(model, validation)[0]

    with ThreadPoolExecutor(at_once) as pool:
        fits = dict(zip(trials, pool.map(inheritable_thread_target(spark)(fit), trials.values()), strict=True))
    quality = {name: value for name, (_, value) in fits.items()}
    selected = min(trials, key=lambda t: (-quality[t], len(trials[t]), t))
    tested = {name: _scored(fits[name][0], test)[0] for name in {"none", selected}}
    out = [(name, False, len(features), quality[name], quality[name] - quality["none"], name == selected, tested.get(name))
           for name, features in trials.items()]
    out += [(name, True, None, None, None, False, None) for name in sorted(blocked)]
    return spark.createDataFrame(out, "trial string, blocked boolean, features int, validation_average_precision double, gain double, "
                                      "selected boolean, test_average_precision double")


def forest_tuning_run(spark: SparkSession, root: str, params: RunParams = DEFAULT, out_path: str | None = None,
                      trees: int = 150) -> DataFrame:
    """Tree depth and class balance of the forest, chosen on validation rows; saves the chosen forest and tests it alone.

    One forest per class balance is grown to the largest depth; the lower ones are its upper parts.
    """
    reg = Regimes(spark, root, params)
    size = M.population_stats(reg.validation()).first()
    forests = {}
    for balance in BALANCES:
        grown = fit_forest(reg.train("chronological"), FEATURE_NAMES, KEY, balance, trees, max(DEPTHS), seed=params.split.seed)
        forests |= {(depth, balance): grown.cut_at(depth) for depth in DEPTHS}
    quality = {setting: _scored(forest, reg.validation()) for setting, forest in forests.items()}
    selected = min(quality, key=lambda setting: (-quality[setting][0], *setting))
    forests[selected].save(reg.pop, out_path or work_path(spark, "tuned_forest"))
    tested = _scored(forests[selected], reg.test("chronological"))[0]
    out = [(*setting, int(size["n"]), int(size["positives"]), *measures, setting == selected, tested if setting == selected else None)
           for setting, measures in quality.items()]
    return spark.createDataFrame(out, "max_depth int, class_balance string, n bigint, positives bigint, validation_average_precision double, "
                                      "validation_precision_at_50 double, selected boolean, test_average_precision double")
