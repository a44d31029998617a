"""The report on true figures and the value of won customers: against SQL, their laws and small cases."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_matches_sql, sf_dir
from touchline.functions.parsing import strict_date
from touchline.operators import acquisition, true_figures
from touchline.plans import core
from touchline.sources.tables import Tables


def test_corrected_report_keeps_all_platform_cost(spark, duck):
    report = core.corrected_channel_report(spark, sf_dir()).cache()
    assert_matches_sql(report, duck, true_figures.CORRECTED_CHANNEL_REPORT_SQL)
    tracked = core.attribution_reporting_run(spark, sf_dir()).agg(F.sum("cost"), F.sum("ihc_revenue")).first()
    total = report.agg(F.sum("tracked_cost"), F.sum("tracked_ihc_revenue")).first()
    assert all(abs(a - b) < 1e-6 * b for a, b in zip(total, tracked))


def test_platform_cost_is_shared_by_sessions(spark):
    day = dt.date(2023, 5, 1)
    sessions = spark.createDataFrame(
        [(day, "c1", "search", 9.0), (day, "c1", "search", 9.0), (day, "c1", "social", 9.0), (day, None, "direct", 2.0)],
        "event_date date, campaign_id string, channel_name string, cost double")
    platform = spark.createDataFrame([(day, "c1", 4.0), (day, "c1", -1.0), (day, "gone", 5.0), (day, "", 1.0)],
                                     "day date, campaign_id string, cost double")
    found = {r.channel_name: (r.cost, r.tracked_cost)
             for r in true_figures.share_platform_cost(sessions, platform).collect()}
    assert found == {"search": (2.0, 18.0), "social": (1.0, 9.0), "direct": (2.0, 2.0), None: (6.0, 0.0)}


def test_backend_conversions_take_the_tracked_time_of_their_day(spark):
    backend = spark.createDataFrame([("a", "u", "2023-05-01", 1.0), ("b", "u", "2023-05-02", 2.0),
                                     ("c", "u", "2023-02-30", 3.0), ("d", "u", None, 3.0)],
                                    "conv_id string, user_id string, conv_date string, revenue double")
    at = dt.datetime(2023, 5, 1, 10)
    tracked = spark.createDataFrame([("a", at), ("b", at)], "conv_id string, conv_ts timestamp")
    dated = true_figures.with_valid_date(backend, "conv_date")
    found = true_figures.backend_conversions(dated.rows, tracked)
    assert {r.conv_id: r.ts for r in found.select("conv_id", F.col("conv_ts").cast("string").alias("ts")).collect()} == {
        "a": str(at), "b": "2023-05-03 00:00:00"}
    assert {r.conv_id for r in dated.quarantine.collect()} == {"c", "d"}


def test_value_of_won_customers_adds_up_to_all_revenue(spark, duck):
    value = core.acquisition_channel_value(spark, sf_dir()).cache()
    assert_matches_sql(value, duck, acquisition.ACQUISITION_CHANNEL_VALUE_SQL)
    at_end = value.groupBy("cohort", "channel_name").agg(F.max_by("revenue", "age").alias("r")).agg(F.sum("r")).first()[0]
    every = core.conformed_conversions(spark, sf_dir()).agg(F.sum("revenue")).first()[0]
    assert abs(at_end - every) < 1e-6 * every


def test_no_platform_cost_is_lost(spark):
    tables = Tables(spark, sf_dir())
    costs = tables.adwords_costs.where(strict_date("event_date").isNotNull())
    none = spark.createDataFrame([], "event_date date, campaign_id string, channel_name string, cost double")
    shared = true_figures.share_platform_cost(none, true_figures.with_valid_date(costs, "event_date").rows)
    assert abs(shared.agg(F.sum("cost")).first()[0] - costs.agg(F.sum("cost")).first()[0]) < 1e-6
