"""Conforming, journeys and phase credit against the direct SQL formulation."""

from pyspark.sql import functions as F

from conftest import assert_matches_sql, sf_dir
from touchline.operators import conform, journeys
from touchline.sources.tables import Tables


def _inputs(spark):
    t = Tables(spark, sf_dir("0.01"))
    s = conform.conform_sessions(t.session_sources).rows
    c = conform.conform_conversions(t.conversions).rows
    return s, c


def test_session_conform(spark, duck):
    s, _ = _inputs(spark)
    assert_matches_sql(s, duck, conform.SESSION_CONFORM_SQL)


def test_conversion_conform(spark, duck):
    _, c = _inputs(spark)
    assert_matches_sql(c, duck, conform.CONVERSION_CONFORM_SQL)


def test_customer_journeys(spark, duck):
    s, c = _inputs(spark)
    assert_matches_sql(journeys.customer_journeys(s, c), duck, journeys.CUSTOMER_JOURNEYS_SQL)


def test_phase_credit(spark, duck):
    s, c = _inputs(spark)
    assert_matches_sql(journeys.phase_credits(s, c), duck, journeys.PHASE_CREDIT_SQL)


def test_phase_credit_small_grid_chunks(spark, duck):
    """Tiny chunks force heavy users across many join keys; results stay the same."""
    s, c = _inputs(spark)
    df = journeys.phase_credits(s, c, grid_chunk=3, segment="day")
    assert_matches_sql(df, duck, journeys.PHASE_CREDIT_SQL)


def test_unattributed(spark, duck):
    s, c = _inputs(spark)
    assert_matches_sql(journeys.unattributed_conversions(s, c), duck,
                       journeys.UNATTRIBUTED_CONVERSIONS_SQL)


def test_credit_laws(spark):
    s, c = _inputs(spark)
    p = journeys.phase_credits(s, c)
    sums = p.groupBy("conv_id").agg(*[F.sum(x).alias(x) for x in
                                      ["initializer", "holder", "closer", "ihc"]])
    bad = sums.where(" or ".join(f"abs({x} - 1) > 1e-9" for x in
                                 ["initializer", "holder", "closer", "ihc"]))
    assert bad.count() == 0
    assert p.where("ihc < 0 or ihc > 1").count() == 0
