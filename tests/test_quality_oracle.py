"""Audits against their direct SQL formulation over the sf0.01 tables."""

import pytest

from conftest import assert_matches_sql, sf_dir
from touchline.operators import quality
from touchline.plans import audit

CASES = [
    (audit.cost_coverage, quality.COST_COVERAGE_SQL),
    (audit.campaign_cost_issues, quality.CAMPAIGN_COST_ISSUES_SQL),
    (audit.conversion_stability, quality.CONVERSION_STABILITY_SQL),
    (audit.conversion_patterns, quality.CONVERSION_PATTERNS_SQL),
    (audit.channel_stability, quality.CHANNEL_STABILITY_SQL),
    (audit.backend_row_diff, quality.BACKEND_ROW_DIFF_SQL),
    (audit.backend_field_diff, quality.BACKEND_FIELD_DIFF_SQL),
    (audit.attribution_sum_check, quality.ATTRIBUTION_SUM_CHECK_SQL),
    (audit.attribution_range_check, quality.ATTRIBUTION_RANGE_CHECK_SQL),
    (audit.orphan_check, quality.ORPHAN_CHECK_SQL),
    (audit.journey_validity_check, quality.JOURNEY_VALIDITY_CHECK_SQL),
    (audit.duplicate_key_check, quality.DUPLICATE_KEY_CHECK_SQL),
    (audit.constraint_check, quality.CONSTRAINT_CHECK_SQL),
    (audit.channel_mapping_check, quality.CHANNEL_MAPPING_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql(spark, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir("0.01")), duck, sql, tol=1e-9)


def test_audit_run_has_every_check(spark):
    findings = audit.data_quality_audit(spark, sf_dir("0.01"))
    names = {r[0] for r in findings.select("check_name").distinct().collect()}
    assert {"cost_coverage", "backend_field_diff", "attribution_sum_check",
            "orphan_check", "duplicate_key_check", "constraint_check"} <= names
