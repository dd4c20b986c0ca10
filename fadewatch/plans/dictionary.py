"""A data dictionary of all sources that colleagues without warehouse access may read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text_rules import MASK, count_secret_assignments
from ..operators.privacy import assert_public_safe, output_privacy_gate, union_all, with_privacy_findings
from ..operators.quality import is_masked
from ..session import work_path
from .inspection import warehouse

MASKED_VALUE = "[ANONYMIZED_KEY]"

# Role of a column, and how models treat its missing values.
COLUMN_RULES = {
    "client_hash_id": ("client_id", None),
    "content_hash_id": ("content_id", None),
    "report_date": ("report_date", None),
    "gsc_clicks": ("clicks", "zero_impute"),
    "gsc_impressions": ("impressions", "zero_impute"),
    "gsc_avg_position": ("position", "preserve_with_indicator"),
    "gsc_sum_position": ("gsc_sum_position", "preserve"),
    "ga4_pageviews": ("ga4_pageviews", "structural_absence_flag"),
    "ga4_sessions": ("ga4_sessions", "structural_absence_flag"),
    "ga4_users": ("ga4_users", "structural_absence_flag"),
    "ga4_engaged_sessions": ("ga4_engaged_sessions", "structural_absence_flag"),
}


def sample_values(df: DataFrame) -> DataFrame:
    """Per column of df: up to three different values as text; masked columns show none of theirs.

    They are the smallest, the largest and the smallest between those, so two narrow passes find them.
    """
    shown = [c for c in df.columns if not is_masked(c)]
    ends = df.agg(*(end(f"`{c}`").alias(f"{c}_{k}") for c in shown for k, end in enumerate((F.min, F.max))),
                  F.count(F.lit(1)).alias("_rows"))

    def between(c: str) -> Column:
        value, low, high = F.col(f"`{c}`"), F.col(f"`{c}_0`"), F.col(f"`{c}_1`")
        return F.min(F.when((value > low) & (value < high), value)).alias(c)

    inner = df.join(F.broadcast(ends)).agg(*map(between, shown), F.count(F.lit(1)).alias("_kept"))

    def samples(c: str) -> Column:
        if c not in shown:
            return F.array(F.lit(MASKED_VALUE))
        found = F.array(*(F.col(x).cast("string") for x in (f"`{c}_0`", f"`{c}`", f"`{c}_1`")))
        return F.array_distinct(F.array_compact(found))

    rows = [F.struct(F.lit(i).alias("at"), F.lit(c).alias("column_name"), samples(c).alias("samples")) for i, c in enumerate(df.columns)]
    return ends.join(inner).select(F.inline(F.array(*rows)))


def without_findings(samples: DataFrame) -> DataFrame:
    """Replace every sample in which a privacy or credential rule finds something."""
    single = samples.select("source", "at", "column_name", F.posexplode_outer("samples").alias("place", "value"))
    found = with_privacy_findings(single, "value", "findings").withColumn("secrets", count_secret_assignments(F.col("value")))
    unsafe = (F.size("findings") > 0) | (F.col("secrets") > 0)
    value = F.when(F.col("value").isNotNull(), F.when(unsafe, MASK).otherwise(F.col("value")))
    kept = F.sort_array(F.collect_list(F.when(value.isNotNull(), F.struct("place", value.alias("value")))))
    return found.groupBy("source", "at", "column_name").agg(kept["value"].alias("sample_values"))


def shared_data_dictionary(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Role, treatment of missing values and safe sample values of every source column; written after the privacy gate."""
    samples = union_all([sample_values(df).select(F.lit(name).alias("source"), "*") for name, df in warehouse(spark, root).items()])

    def rule(part: int) -> Column:
        known = [x for c, rules in COLUMN_RULES.items() if rules[part] for x in (F.lit(c), F.lit(rules[part]))]
        return F.try_element_at(F.create_map(*known), F.col("column_name"))

    out = without_findings(samples).select(
        "source", "column_name", rule(0).alias("canonical_role"), rule(1).alias("missing_rule"), "sample_values").checkpoint(eager=True)
    shown = out.select(F.explode("sample_values").alias("value"))
    assert_public_safe(output_privacy_gate(shown), "data dictionary")
    path = out_path or work_path(spark, "data_dictionary")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
