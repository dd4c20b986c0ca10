"""The shared data dictionary shows values of open columns only, and none that a privacy rule finds."""

from pyspark.sql import functions as F

from fadewatch.plans.dictionary import MASKED_VALUE, sample_values, shared_data_dictionary, without_findings
from fadewatch.sources.warehouse import WAREHOUSE_TABLES, read_table


def test_samples_are_distinct_and_findings_are_hidden(spark):
    # all addresses, tokens and keys here are made up for the test
    secret = "HF_TOKEN=hf_" + "abcdefghij" * 3
    rows = [("k1", 1, None, "see https://made-up.example/x", True), ("k2", 5, None, secret, False), ("k3", 5, None, "plain", None), ("k4", 3, None, None, True)]
    df = spark.createDataFrame(rows, "page_key string, clicks long, nothing string, notes string, flag boolean")
    found = without_findings(sample_values(df).select(F.lit("t").alias("source"), "*"))
    assert {r.column_name: r.sample_values for r in found.collect()} == {
        "page_key": [MASKED_VALUE], "clicks": ["1", "3", "5"], "nothing": [], "notes": ["[REDACTED]", "plain", "[REDACTED]"],
        "flag": ["false", "true"]}
    assert all(r.samples in ([], [MASKED_VALUE]) for r in sample_values(df.limit(0)).collect())


def test_every_column_of_every_source_is_described(spark, tiny_dir, tmp_path):
    rows = shared_data_dictionary(spark, tiny_dir, str(tmp_path / "out")).collect()
    tables = {name: read_table(spark, tiny_dir, name) for name in WAREHOUSE_TABLES}
    assert sorted((r.source, r.column_name) for r in rows) == sorted((n, c) for n, df in tables.items() for c in df.columns)
    by_name = {(r.source, r.column_name): r for r in rows}
    clicks = by_name["content_daily_performance", "gsc_clicks"]
    assert (clicks.canonical_role, clicks.missing_rule, len(set(clicks.sample_values))) == ("clicks", "zero_impute", 3)
    assert by_name["dim_content", "url_hash_id"].sample_values == [MASKED_VALUE]
    for (source, column), r in by_name.items():
        if r.sample_values and r.sample_values != [MASKED_VALUE]:
            values = {str(v[0]) for v in tables[source].select(F.col(column).cast("string")).distinct().collect()}
            assert set(r.sample_values) <= values | {"[REDACTED]"} and len(r.sample_values) == min(3, len(values - {"None"}))
