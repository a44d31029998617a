"""Journeys with a lookback against the rule written out, and ranged runs on a new store."""

import datetime as dt

import pytest

from conftest import assert_matches_sql, assert_same_rows, rows_of_spark, sf_dir
from touchline.operators import lookbacks
from touchline.operators.conform import conform_conversions, conform_sessions
from touchline.operators.journeys import journey_pairs
from touchline.plans import core
from touchline.plans.attribution import run_attribution
from touchline.plans.common import Conformed
from touchline.sources import store
from touchline.sources.tables import SCHEMAS, Tables

ARRIVED = dt.datetime(2024, 1, 5)


@pytest.fixture(scope="module")
def busy_buyer(spark):
    """Made-up visits and orders of one buyer, some exactly a day apart."""
    start = dt.datetime(2023, 5, 1)
    stamp = lambda t: (t.strftime("%Y-%m-%d"), t.strftime("%H:%M:%S"))
    visits = [(f"s{k:04d}", "u", *stamp(start + dt.timedelta(minutes=48 * k)), "ABC"[k % 3], "", "", "DE", "desktop",
               int(k % 4 == 0), int(k % 5 == 0), int(k % 7 < 5), ARRIVED) for k in range(240)]
    orders = [(f"c{k:03d}", "u", *stamp(start + dt.timedelta(minutes=480 * k)), "DE", 10.0 + k, ARRIVED)
              for k in range(40)]
    return (conform_sessions(spark.createDataFrame(visits, SCHEMAS["session_sources"])).rows,
            conform_conversions(spark.createDataFrame(orders, SCHEMAS["conversions"])).rows)


@pytest.mark.parametrize("days", [1, 3])
def test_credit_within_a_lookback(busy_buyer, days):
    sessions, conversions = busy_buyer
    found = {(r.conv_id, r.session_id): (r.position, r.journey_length, r.ihc)
             for r in journey_pairs(sessions, conversions, grid_chunk=7, lookback=days).collect()}
    visits = sorted(sessions.collect(), key=lambda r: (r.session_ts, r.session_id))
    expected = {}
    for order in conversions.collect():
        since = order.conv_ts - dt.timedelta(days=days)
        journey = [v for v in visits if since <= v.session_ts < order.conv_ts]
        holders = sum(v.holder_engagement for v in journey)
        seen = [i for i, v in enumerate(journey) if not v.impression_interaction]
        closing = [i for i in seen if journey[i].closer_engagement]
        last = (closing or seen or [len(journey) - 1])[-1]
        for i, v in enumerate(journey):
            holder = v.holder_engagement / holders if holders else 1 / len(journey)
            expected[order.conv_id, v.session_id] = (i + 1, len(journey), pytest.approx(((i == 0) + holder + (i == last)) / 3))
    assert found == expected


def test_lookback_comparison(spark, duck):
    inputs = Conformed(Tables(spark, sf_dir("0.01")))
    found = lookbacks.compare_lookbacks(inputs.sessions, inputs.conversions)
    assert_matches_sql(found, duck, lookbacks.LOOKBACK_COMPARISON_SQL)


def test_ranged_runs_on_a_new_store_add_up_to_one_full_run(spark, tmp_path):
    t = Tables(spark, sf_dir("0.001"))
    tables = (t.session_sources, t.session_costs, t.conversions)
    full = run_attribution(spark, *tables, f"{tmp_path}/full", export=False).tables
    for start, end in ((None, "2023-03-31"), ("2023-10-01", None), ("2023-04-01", "2023-09-30")):
        parts = run_attribution(spark, *tables, f"{tmp_path}/parts", start, end, export=False).tables
    assert_same_rows(rows_of_spark(store.read_channel_reporting(spark, parts)),
                     rows_of_spark(store.read_channel_reporting(spark, full)))


def test_reconciliation_notices_lost_credit_and_doubled_cost(spark):
    assert core.channel_report_reconciliation(spark, sf_dir("0.001")).where("not holds").isEmpty()
    inputs = Conformed(Tables(spark, sf_dir("0.001")))
    report = core.attribution_reporting_run(spark, sf_dir("0.001"))
    wrong = core.reconcile_report(report.selectExpr("cost * 2 as cost", "ihc * 0.99 as ihc", "ihc_revenue"), inputs)
    assert {r.law: r.holds for r in wrong.collect()} == {
        "total_cost": False, "total_ihc": False, "total_ihc_revenue": True}
