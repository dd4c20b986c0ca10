"""Page-level reports return what independent SQL returns, on regular and on odd rows."""

import pytest

from fadewatch.plans import evaluation as ev
from fadewatch.plans import inspection as ins
from fadewatch.plans import pages as pg
from fadewatch.plans import reports as rp

from .compare import assert_same

CASES = {
    "candidate_feature_table": (pg.candidate_feature_table, pg.CANDIDATE_FEATURES_SQL),
    "decline_scope": (pg.decline_scope, pg.DECLINE_SCOPE_SQL),
    "click_loss_attribution": (pg.click_loss_attribution, pg.CLICK_LOSS_SQL),
    "query_table_page_ranking": (pg.query_table_page_ranking, pg.QUERY_TABLE_RANKING_SQL),
    "trend_label_agreement": (pg.trend_label_agreement, pg.TREND_AGREEMENT_SQL),
    "content_decay_curve": (pg.content_decay_curve, pg.DECAY_CURVE_SQL),
    "refresh_recovery": (pg.refresh_recovery, pg.REFRESH_RECOVERY_SQL),
    "label_rate_by_content_type": (rp.label_rate_by_content_type_job, pg.LABEL_RATE_BY_TYPE_SQL),
    "enriched_priority_queue": (rp.enriched_priority_queue_job, pg.ENRICHED_QUEUE_SQL),
    "reason_code_counts": (rp.reason_code_counts_job, rp.REASON_CODE_COUNTS_SQL),
    "action_vocabulary_check": (rp.action_vocabulary_check_job, rp.ACTION_VOCABULARY_SQL),
    "class_weights": (ev.class_weights_job, ev.CLASS_WEIGHTS_SQL),
    "population_facts": (ev.population_facts_job, ev.POPULATION_FACTS_SQL),
    "feature_correlation": (ev.feature_correlation_job, ev.FEATURE_CORRELATION_SQL),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, name, folder):
    job, sql = CASES[name]
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_missing_values_equal_those_of_the_full_profile(spark, odd_dir):
    columns = ["source", "column_name", "null_count", "null_pct"]
    profile = ins.schema_profile_job(spark, odd_dir).where("null_count > 0").select(*columns)
    audit = ins.missingness_audit_job(spark, odd_dir).select(*columns)
    assert sorted(audit.collect()) == sorted(profile.collect())
