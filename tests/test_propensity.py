"""Purchase propensity: better than the overall rate, and blind to what comes later."""

import datetime as dt
import math

from pyspark.sql import functions as F

from conftest import sf_dir
from touchline.operators import propensity
from touchline.plans import learning
from touchline.plans.common import Conformed
from touchline.sources.tables import Tables


def test_prediction_beats_the_overall_rate(spark):
    rows = learning.purchase_propensity_run(spark, sf_dir("0.1")).collect()
    assert len({r.user_id for r in rows}) == len(rows) and all(0 < r.probability < 1 for r in rows)
    share = sum(r.bought for r in rows) / len(rows)
    loss = lambda p, bought: -math.log(p if bought else 1 - p)
    assert sum(r.bought for r in rows) >= 30
    assert sum(loss(r.probability, r.bought) for r in rows) < sum(loss(share, r.bought) for r in rows)


def test_features_ignore_later_rows(spark):
    c = Conformed(Tables(spark, sf_dir()))
    day = dt.date(2023, 6, 1)
    start = F.lit(day).cast("timestamp")
    whole = propensity.snapshot(c.sessions, c.conversions, day)
    cut = propensity.snapshot(c.sessions.where(F.col("session_ts") < start), c.conversions.where(F.col("conv_ts") < start), day)
    assert whole.drop("bought").exceptAll(cut.drop("bought")).isEmpty()
    assert cut.where("bought").isEmpty() and not whole.where("bought").isEmpty()


def test_without_purchases_everybody_gets_the_same_chance(spark):
    c = Conformed(Tables(spark, sf_dir("0.001")))
    none = propensity.snapshot(c.sessions, c.conversions.limit(0), dt.date(2023, 6, 1))
    assert propensity.train([none, none]) is None
