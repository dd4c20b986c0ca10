"""Classifiers on Spark ML: logistic regression, random forest, gradient-boosted trees.

Preparation mirrors a scikit-learn style pipeline with Spark's distributed pieces:
training medians (exact, distributed) fill missing values, balanced class weights
come from one aggregate, the linear model sees features standardised on the
training rows, and scores are the probability of class 1.

Trees can also learn what a missing value means (``missing="learn"``). A feature with
missing training values then enters twice, once with them below and once above all
values. Which copy a split takes decides the side that missing values go to, so the
training rows choose it anew at every split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stats import exact_quantiles, unpivot

LABEL = "is_declining_label"
WEIGHT = "_class_weight"
BEYOND_ALL = 1e30  # stands for a missing value on either side of all others

MODEL_ALIASES = {
    "lr": "lr", "logistic": "lr", "logistic_regression": "lr",
    "rf": "rf", "random_forest": "rf", "forest": "rf",
    "gbt": "gbt", "hgb": "gbt", "gradient_boosting": "gbt",
}


class ModelError(ValueError):
    """The model cannot be trained on the given rows."""


@dataclass(frozen=True)
class ModelInput:
    """A column that the learner sees: a feature with its missing values filled."""

    feature: str
    fill: float


@dataclass
class FittedModel:
    kind: str
    features: tuple[str, ...]
    inputs: tuple[ModelInput, ...]
    pipeline: PipelineModel
    train_rows: int
    class_counts: dict[int, int] = field(default_factory=dict)

    def prepare(self, df: DataFrame) -> DataFrame:
        return with_inputs(df, self.inputs)

    def score(self, df: DataFrame, out_col: str) -> DataFrame:
        """Append the probability of class 1, in [0, 1], never null."""
        scored = self.pipeline.transform(self.prepare(df))
        prob = vector_to_array(F.col("probability"))[1]
        drop = [c for c in ("_features", "_scaled", "rawPrediction", "probability", "prediction", *input_names(self.inputs))
                if c in scored.columns]
        return scored.withColumn(out_col, F.least(F.greatest(prob, F.lit(0.0)), F.lit(1.0))).drop(*drop)

    def importances(self) -> list[tuple[str, float]] | None:
        model = self.pipeline.stages[-1]
        if not hasattr(model, "featureImportances"):
            return None
        vec = model.featureImportances.toArray()
        return [(name, float(sum(v for v, i in zip(vec, self.inputs, strict=True) if i.feature == name))) for name in self.features]

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)


def input_names(inputs: Sequence[ModelInput]) -> list[str]:
    return [f"_input{k}" for k in range(len(inputs))]


def _present(feature: str) -> Column:
    """The feature as a number; an undefined one counts as missing."""
    return F.nanvl(F.col(feature).cast("double"), F.lit(None).cast("double"))


def with_inputs(df: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    filled = [F.coalesce(_present(i.feature), F.lit(i.fill)) for i in inputs]
    return df.withColumns(dict(zip(input_names(inputs), filled, strict=True)))


def training_inputs(train: DataFrame, features: Sequence[str], missing: str) -> tuple[ModelInput, ...]:
    """One input per feature, filled with its training median; to learn from missing values, two where there are any."""
    medians = training_medians(train, features)
    if missing == "median":
        return tuple(ModelInput(f, medians[f]) for f in features)
    if missing != "learn":
        raise ModelError(f"unknown treatment of missing values {missing!r}")
    present = train.agg(*(F.count(_present(f)).alias(f) for f in features), F.count(F.lit(1)).alias("_n")).first()
    return tuple(ModelInput(f, fill) for f in features
                 for fill in ((medians[f],) if present[f] == present["_n"] else (-BEYOND_ALL, BEYOND_ALL)))


def training_medians(train: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Exact training median per feature (0 when a feature has no training value)."""
    long = unpivot(train, features, "feature", "value")
    rows = exact_quantiles(long, "feature", "value", [0.5]).collect()
    found = {r["feature"]: float(r["value"]) for r in rows if r["value"] is not None}
    return {f: found.get(f, 0.0) for f in features}


def _estimator(kind: str, features_col: str, seed: int, weighted: bool, n_train: int):
    if kind == "lr":
        # sklearn's C·Σw·loss + ½‖β‖² equals Spark's mean-loss objective with regParam 1/(C·Σw);
        # balanced weights sum to the number of training rows.
        est = LogisticRegression(featuresCol=features_col, labelCol=LABEL, maxIter=1000, regParam=1.0 / max(n_train, 1),
                                 elasticNetParam=0.0, standardization=False, tol=1e-6)
    elif kind == "rf":
        est = RandomForestClassifier(featuresCol=features_col, labelCol=LABEL, numTrees=150, maxDepth=8,
                                     minInstancesPerNode=10, seed=seed, featureSubsetStrategy="sqrt",
                                     maxMemoryInMB=1024, cacheNodeIds=True)
    elif kind == "gbt":
        est = GBTClassifier(featuresCol=features_col, labelCol=LABEL, maxIter=100, maxDepth=6,
                            minInstancesPerNode=20, stepSize=0.05, seed=seed,
                            maxMemoryInMB=1024, cacheNodeIds=True)
    else:
        raise ModelError(f"unknown model type {kind!r}")
    if weighted:
        est = est.setWeightCol(WEIGHT)
    return est


def fit_model(train: DataFrame, features: Sequence[str], kind: str = "rf", seed: int = 42,
              balanced: bool | None = None, missing: str = "median") -> FittedModel:
    """Fit on labelled training rows; fails when the training rows hold one class.

    ``missing``: "median" fills missing values, "learn" (for trees) lets the splits place them.
    """
    kind = MODEL_ALIASES.get(kind.lower(), kind.lower())
    features = tuple(features)
    labelled = train.where(F.col(LABEL).isNotNull()).select(*features, F.col(LABEL).cast("double").alias(LABEL))
    counts = {int(r[0]): int(r[1]) for r in labelled.groupBy(LABEL).count().collect()}
    n = sum(counts.values())
    if len(counts) < 2:
        raise ModelError(f"training rows hold a single class: {counts}")
    if missing == "learn" and kind == "lr":
        raise ModelError("a linear model cannot place missing values")
    inputs = training_inputs(labelled, features, missing)
    weighted = balanced if balanced is not None else kind in ("lr", "rf")
    names = input_names(inputs)
    prepared = with_inputs(labelled, inputs).select(*names, LABEL)
    if weighted:
        w = F.lit(None).cast("double")
        for label, cnt in counts.items():
            w = F.when(F.col(LABEL) == float(label), F.lit(n / (2.0 * cnt))).otherwise(w)
        prepared = prepared.withColumn(WEIGHT, w)
    # Partitions sized to the data (about 200k rows each): iterative learners run one
    # job per tree level or boosting round, so empty or tiny tasks only add overhead.
    # Rows are placed and ordered by value, because samplers draw per partition: the model
    # is then the same on any cluster.
    parts = max(1, -(-n // 200_000))
    prepared = prepared.repartition(parts, *names).sortWithinPartitions(*names, LABEL)
    stages = [VectorAssembler(inputCols=names, outputCol="_features")]
    features_col = "_features"
    if kind == "lr":
        stages.append(StandardScaler(inputCol="_features", outputCol="_scaled", withMean=True, withStd=True))
        features_col = "_scaled"
    stages.append(_estimator(kind, features_col, seed, weighted, n))
    pipeline = Pipeline(stages=stages).fit(prepared)
    return FittedModel(kind, features, inputs, pipeline, n, counts)
