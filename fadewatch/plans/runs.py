"""End-to-end runs: the refresh-ranking run with its manifest, and the warehouse inspection run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels as lab
from ..operators import metrics as M
from ..operators import quality as Q
from ..operators.privacy import assert_public_safe, output_privacy_gate
from ..operators.rankers import heuristic_score
from ..operators.splits import assert_no_overlap, client_overlap
from ..params import DEFAULT, RunParams
from ..session import work_path
from ..sources.warehouse import DAILY_FACT, DIM_CONTENT, QUERY_90D, read_daily_fact, read_table
from . import inspection as I
from .modeling import Regimes, compare_rankers, fitted
from .reports import write_priority_queue
from .snapshots import labels_job


def _rows_array(df: DataFrame):
    """A scalar subquery holding a small report frame as a sorted array of row structs."""
    return df.select(F.array_sort(F.collect_list(F.struct(*df.columns)))).scalar()


def _json_rows(df: DataFrame):
    """The same array as JSON text."""
    return F.to_json(_rows_array(df))


def ranker_metrics_for(reg: Regimes) -> DataFrame:
    frames = []
    for evaluation in ("chronological", "client_grouped"):
        scored = heuristic_score(reg.test(evaluation), reg.params.rank)
        pr = M.precision_recall_at_k(scored, "heuristic_score", reg.params.rank.k_values)
        frames.append(pr.select(F.lit(evaluation).alias("evaluation"), "k", "precision_at_k", "recall_at_k",
                                "base_rate"))
    return frames[0].unionByName(frames[1]).checkpoint(eager=True)


def build_manifest(spark: SparkSession, labelled: DataFrame, metrics: DataFrame) -> DataFrame:
    diag = lab.label_diagnostics(labelled)
    primary = _json_rows(metrics.where(F.col("evaluation") == "chronological"))
    secondary = _json_rows(metrics.where(F.col("evaluation") == "client_grouped"))
    return diag.select(
        F.lit("COMPLETED").alias("execution_status"), F.current_timestamp().alias("run_timestamp"),
        F.col("total_population").alias("sample_size"), "eligible_population", "positive_count", "positive_rate",
        primary.alias("primary_evaluation"), secondary.alias("secondary_evaluation"))


def publish_manifest(manifest: DataFrame, path: str) -> DataFrame:
    """Write the manifest as JSON only when the privacy scan of its text finds nothing."""
    frozen = manifest.checkpoint(eager=True)
    assert_public_safe(output_privacy_gate(frozen), "run manifest")
    frozen.coalesce(1).write.mode("overwrite").json(path)
    return frozen


def run_manifest_job(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                     out_path: str | None = None) -> DataFrame:
    reg = Regimes(spark, root, params)
    manifest = build_manifest(spark, labels_job(spark, root, params), ranker_metrics_for(reg))
    return publish_manifest(manifest, out_path or work_path(spark, "run_manifest"))


def refresh_ranking_run(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                        out_dir: str | None = None) -> DataFrame:
    """Snapshots → labels → leakage gate → two splits → rule and forest scores → evaluation →
    importances → gated queue and manifest. Returns one row per written artifact."""
    out = out_dir or work_path(spark, "refresh_ranking_run")
    reg = Regimes(spark, root, params)
    assert_no_overlap(client_overlap(reg.grouped))
    written = []

    frames = []
    for evaluation in ("chronological", "client_grouped"):
        model = fitted(reg, "rf", evaluation)
        if evaluation == "chronological":
            model.save(f"{out}/model_rf")
            imp = model.importances() or []
            spark.createDataFrame(imp, "feature string, importance double") \
                .write.mode("overwrite").parquet(f"{out}/tree_importance")
            written.append(("tree_importance", f"{out}/tree_importance", len(imp)))
        both = heuristic_score(model.score(reg.test(evaluation), "rf_score"), params.rank).checkpoint(eager=True)
        frames.append(compare_rankers(both, evaluation, params.rank.k_values))
    evaluation_df = frames[0].unionByName(frames[1])
    evaluation_df.write.mode("overwrite").parquet(f"{out}/evaluation")
    written.append(("evaluation", f"{out}/evaluation", spark.read.parquet(f"{out}/evaluation").count()))

    queue = write_priority_queue(spark, root, f"{out}/priority_queue", params)
    written.append(("priority_queue", f"{out}/priority_queue", queue.count()))

    manifest = build_manifest(spark, labels_job(spark, root, params), ranker_metrics_for(reg))
    publish_manifest(manifest, f"{out}/run_manifest")
    written.append(("run_manifest", f"{out}/run_manifest", 1))
    return spark.createDataFrame(written, "artifact string, path string, rows bigint")


def warehouse_inspection_report(spark: SparkSession, root: str) -> DataFrame:
    """One nested row: source probes, identifiers, grain, column profiles, performance fields."""
    tables = I.warehouse(spark, root)
    sources = I.source_inventory(spark, root)
    ids = I.identifier_candidates_job(spark, root)
    fact = read_daily_fact(spark, root)
    grain = Q.grain_check(fact)
    id_diag = Q.identifier_diagnostics(fact)
    profile = Q.schema_profile(tables).drop("ordinal")
    perf = I.performance_fields_job(spark, root)
    grain_struct = grain.select(F.struct(*grain.columns)).scalar()
    return spark.range(1).select(
        F.current_timestamp().alias("inspected_at"),
        _rows_array(sources).alias("sources"),
        _rows_array(ids).alias("identifiers"),
        grain_struct.alias("grain"),
        _rows_array(id_diag).alias("identifier_diagnostics"),
        _rows_array(profile).alias("schema_profile"),
        _rows_array(perf).alias("performance_fields"))


def warehouse_inspection_run(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the inspection report as one JSON document and return it."""
    path = out_path or work_path(spark, "warehouse_inspection")
    report = warehouse_inspection_report(spark, root).checkpoint(eager=True)
    report.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.json(path)
