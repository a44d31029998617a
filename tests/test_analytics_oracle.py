"""Campaign and customer analytics against their direct SQL formulation."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows_of_duck, rows_of_spark, sf_dir
from touchline.operators import campaigns, customers
from touchline.plans import core
from touchline.plans import customers as jobs

CASES = [
    (jobs.engagement_phase_labels, campaigns.ENGAGEMENT_PHASE_SQL),
    (jobs.engagement_phase_from_scan, campaigns.ENGAGEMENT_PHASE_SQL),
    (jobs.campaign_performance_build, campaigns.CAMPAIGN_PERFORMANCE_SQL),
    (jobs.influenced_conversions, campaigns.INFLUENCED_CONVERSIONS_SQL),
    (jobs.kpi_rollup, campaigns.KPI_ROLLUP_SQL),
    (jobs.kpi_pivot, campaigns.KPI_PIVOT_SQL),
    (jobs.phase_profile, campaigns.PHASE_PROFILE_SQL),
    (jobs.campaign_kpis, campaigns.CAMPAIGN_KPIS_SQL),
    (jobs.top_channel_paths, campaigns.TOP_CHANNEL_PATHS_SQL),
    (jobs.period_overview, customers.PERIOD_OVERVIEW_SQL),
    (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    (jobs.customer_development, customers.CUSTOMER_DEVELOPMENT_SQL),
    (jobs.rfm_segments, customers.RFM_SEGMENTS_SQL),
    (jobs.revenue_histogram, customers.REVENUE_HISTOGRAM_SQL),
    (jobs.journey_statistics, customers.JOURNEY_STATISTICS_SQL),
    (jobs.channel_trend, customers.CHANNEL_TREND_SQL),
    (jobs.top_channels_per_user, customers.TOP_CHANNELS_PER_USER_SQL),
    (core.channel_credit_shares_job, customers.CHANNEL_CREDIT_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir("0.01")), duck, sql, tol=1e-9)


def test_approx_channel_reach_within_five_percent(spark, duck):
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of_spark(
        jobs.approx_channel_reach(spark, sf_dir("0.01")))}
    want = {(r[0], r[1]): (r[2], r[3]) for r in rows_of_duck(duck, customers.APPROX_CHANNEL_REACH_SQL)}
    assert got.keys() == want.keys()
    for k, (sessions, users) in want.items():
        assert got[k][0] == sessions
        assert abs(got[k][1] - users) <= 0.05 * users


def test_approx_journey_statistics(spark, duck):
    got = {r[0]: r for r in rows_of_spark(jobs.approx_journey_statistics(spark, sf_dir("0.01")))}
    exact = {r[0]: r for r in rows_of_duck(duck, customers.JOURNEY_STATISTICS_SQL)}
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        g = got[k]
        assert g[1] == e[1] and g[3] == e[3] and g[6] == e[6]
        assert abs(g[2] - e[2]) <= 1e-9 * max(1.0, abs(e[2]))


def test_quarantine_summary_sql(spark, duck):
    from touchline.operators import conform
    assert_matches_sql(core.quarantine_summary(spark, sf_dir("0.01")), duck,
                       conform.QUARANTINE_SUMMARY_SQL)


def test_vendor_model_gap_sql(spark, duck):
    assert_matches_sql(core.vendor_model_credit_gap(spark, sf_dir("0.01")), duck,
                       customers.VENDOR_MODEL_CREDIT_GAP_SQL, tol=1e-9)


def test_report_reconciliation_holds(spark):
    rows = {r["law"]: r for r in core.channel_report_reconciliation(spark, sf_dir("0.01")).collect()}
    assert set(rows) == {"total_cost", "total_ihc", "total_ihc_revenue"}
    assert all(r["holds"] for r in rows.values())
    assert rows["total_ihc"]["expected"] > 0


def test_rollup_counts_users_without_copying_ids_per_level(spark):
    """Sessions without a user or a campaign count as rows of their own; all rows are made up."""
    rows = [("a", "x", "1"), ("a", "x", "2"), ("a", "y", "1"), ("b", "x", "1"), ("b", "x", "1"), (None, "z", None),
            ("c", "x", None), ("a", None, None)]
    sessions = spark.createDataFrame([(*r, 1.0) for r in rows],
                                     "user_id string, channel_name string, campaign_name string, cost double")
    pairs = spark.createDataFrame([("x", "1", 1.0, 5.0)],
                                  "channel_name string, campaign_name string, ihc double, revenue double")
    got = campaigns.kpi_rollup(sessions, pairs)
    expected = {(2, None, None): (3, 8)}
    for channel, campaign in {r[1:] for r in rows}:
        for key, of in (((0, channel, campaign), [r for r in rows if r[1:] == (channel, campaign)]),
                        ((1, channel, None), [r for r in rows if r[1] == channel])):
            expected[key] = (len({r[0] for r in of} - {None}), len(of))
    assert {tuple(r)[:3]: (r.users, r.sessions) for r in got.collect()} == expected
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Expand" in line and "user_id" in line for line in plan.splitlines())


def test_reconciliation_conforms_each_table_once(spark, monkeypatch):
    from touchline.plans import attribution, common
    calls = []
    for module in (attribution, common):
        for name in ("conform_sessions", "conform_conversions"):
            monkeypatch.setattr(module, name, lambda raw, name=name, do=getattr(module, name): calls.append(name) or do(raw))
    assert core.channel_report_reconciliation(spark, sf_dir("0.001")).where("holds").count() == 3
    assert sorted(calls) == ["conform_conversions", "conform_sessions"]
