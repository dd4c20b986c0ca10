"""The end-to-end runs write what they report, and their parts agree."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fadewatch.operators.splits import chronological_split
from fadewatch.plans import runs


def _document(path):
    (file,) = Path(path).glob("part-*.json")
    return json.loads(file.read_text())


def test_ranking_run_writes_all_artifacts(spark, small_dir, tmp_path):
    written = {r.artifact: r for r in runs.refresh_ranking_run(spark, small_dir, out_dir=str(tmp_path)).collect()}
    assert set(written) == {"tree_importance", "evaluation", "priority_queue", "run_manifest"}
    for name in ("tree_importance", "evaluation", "priority_queue"):
        assert spark.read.parquet(written[name].path).count() == written[name].rows > 0
    importance = [r.importance for r in spark.read.parquet(written["tree_importance"].path).collect()]
    assert len(importance) == 10 and sum(importance) == pytest.approx(1) and min(importance) >= 0

    manifest = _document(written["run_manifest"].path)
    assert manifest["execution_status"] == "COMPLETED"
    assert manifest["positive_rate"] == pytest.approx(manifest["positive_count"] / manifest["eligible_population"], abs=1e-4)
    # the manifest and the evaluation judge the rules on the same rows
    rules = {(r.evaluation, r.k): r.baseline_precision for r in spark.read.parquet(written["evaluation"].path).collect()}
    told = json.loads(manifest["primary_evaluation"]) + json.loads(manifest["secondary_evaluation"])
    assert {(r["evaluation"], r["k"]): r["precision_at_k"] for r in told} == rules


def test_inspection_run_writes_one_document(spark, tiny_dir, tmp_path):
    report = runs.warehouse_inspection_run(spark, tiny_dir, str(tmp_path / "report"))
    assert report.count() == 1
    document = _document(tmp_path / "report")
    counts = {s["source"]: s["row_count"] for s in document["sources"]}
    for name, count in counts.items():
        assert spark.read.parquet(f"{tiny_dir}/{name}.parquet").count() == count
    assert document["schema_profile"] and document["identifiers"]


def test_manifest_with_an_address_is_not_written(spark, tmp_path):
    # made-up manifest that leaks an address
    leaking = spark.range(1).select(F.lit("see https://client.example.com/page").alias("note"))
    with pytest.raises(Exception, match="run manifest"):
        runs.publish_manifest(leaking, str(tmp_path / "manifest"))
    assert not (tmp_path / "manifest").exists()


def test_split_needs_its_date(spark):
    with pytest.raises(AnalysisException):
        chronological_split(spark.createDataFrame([("c", "p")], "client_id string, content_id string"))
