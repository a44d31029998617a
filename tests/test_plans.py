"""Physical plans of the attribution core stay free of the patterns that do not scale."""

from conftest import sf_dir
from touchline.operators.conform import conform_conversions, conform_sessions
from touchline.operators.journeys import journey_pairs
from touchline.operators.reporting import attach_costs, channel_report
from touchline.sources.tables import Tables


def _plan(df):
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _report(spark):
    t = Tables(spark, sf_dir("0.01"))
    s = conform_sessions(t.session_sources).rows
    c = conform_conversions(t.conversions).rows
    return channel_report(attach_costs(s, t.session_costs), journey_pairs(s, c))


def test_flagship_plan_shape(spark):
    plan = _plan(_report(spark))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython",
                "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan, bad
    assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark):
    t = Tables(spark, sf_dir("0.01"))
    plan = _plan(t.session_costs.join(t.session_sources.select("session_id"), "session_id"))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert any("struct<session_id:string>" in line for line in read)


def test_range_bound_reaches_the_scan(spark):
    from touchline.plans import core
    plan = _plan(core.conversions_in_range(spark, sf_dir("0.01")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("LessThanOrEqual(conv_date,2023-03-31)" in line for line in pushed)


def test_credit_does_not_depend_on_partitioning(spark):
    from conftest import assert_same_rows, rows_of_spark
    from touchline.operators.journeys import phase_credits
    t = Tables(spark, sf_dir("0.01"))
    s = conform_sessions(t.session_sources).rows
    c = conform_conversions(t.conversions).rows
    base = rows_of_spark(phase_credits(s, c))
    shuffled = rows_of_spark(phase_credits(s.repartition(3, "session_id"), c.repartition(5)))
    assert_same_rows(base, shuffled, tol=1e-12)
