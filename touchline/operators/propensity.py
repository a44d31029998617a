"""Which known users will buy within the next days: a model on what they did before a given day."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_DAYS = 30
#: Windows trained on; one more, the latest, validates.
TRAINED_WINDOWS = 3
#: Penalties tried; the largest leaves little but the overall rate.
PENALTIES = (0.001, 0.03, 10.0)
_LEAST = 1e-6
_NEVER = 8.0  # stands for the logarithm of some eight years
_FEATURES = ["sessions", "recent_sessions", "closers", "days_since_session", "days_since_first",
             "purchases", "recent_purchases", "days_since_purchase"]


class Propensity(NamedTuple):
    """The fitted model and its mean log loss on the validation window, next to that of the overall rate."""

    model: PipelineModel
    log_loss: float
    baseline: float


def snapshot(sessions: DataFrame, conversions: DataFrame, as_of: dt.date, window: int = WINDOW_DAYS) -> DataFrame:
    """One row per user with a session before `as_of`: features from before it, and whether they bought after.

    `bought` counts purchases from `as_of` up to, but not including, `window` days later.
    """
    start = F.lit(as_of).cast("timestamp")
    age = lambda ts: (F.unix_timestamp(start) - F.unix_timestamp(ts)) / 86400.0
    log = lambda c: F.log1p(c.cast("double"))
    seen = sessions.where(F.col("session_ts") < start).groupBy("user_id").agg(
        log(F.count("*")).alias("sessions"), log(F.count_if(age("session_ts") <= window)).alias("recent_sessions"),
        log(F.sum("closer_engagement")).alias("closers"), log(age(F.max("session_ts"))).alias("days_since_session"),
        log(age(F.min("session_ts"))).alias("days_since_first"))
    before = F.col("conv_ts") < start
    end = F.lit(as_of + dt.timedelta(days=window)).cast("timestamp")
    orders = conversions.where(F.col("conv_ts") < end).groupBy("user_id").agg(
        log(F.count_if(before)).alias("purchases"),
        log(F.count_if(before & (age("conv_ts") <= window))).alias("recent_purchases"),
        log(age(F.max(F.when(before, F.col("conv_ts"))))).alias("days_since_purchase"),
        F.max(~before).alias("bought"))
    return seen.join(orders, "user_id", "left").fillna(_NEVER, ["days_since_purchase"]).fillna(
        0.0, ["purchases", "recent_purchases"]).fillna(False, ["bought"])


def probability() -> F.Column:
    """Predicted chance to buy, strictly between 0 and 1."""
    return F.greatest(F.least(vector_to_array("probability")[1], F.lit(1 - _LEAST)), F.lit(_LEAST))


def _mean_log_loss(rows: DataFrame, p: F.Column) -> float:
    return rows.agg(F.avg(-F.log(F.when(F.col("bought"), p).otherwise(1 - p)))).first()[0]


def train(snapshots: list[DataFrame]) -> Propensity | None:
    """Fit on all snapshots but the last, which chooses the penalty; None if they can't tell buyers apart.

    Snapshots are in order of time.  A window without both kinds of users teaches nothing.
    """
    past = snapshots[0]
    for more in snapshots[1:-1]:
        past = past.unionByName(more)
    past, latest = [df.withColumn("label", F.col("bought").cast("double")) for df in (past, snapshots[-1])]
    rate = past.agg(F.avg("label")).first()[0]
    if not rate or rate == 1 or latest.isEmpty():
        return None
    fitted = []
    for penalty in PENALTIES:
        model = Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"),
                                 LogisticRegression(regParam=penalty)]).fit(past)
        fitted.append((_mean_log_loss(model.transform(latest), probability()), model))
    loss, model = min(fitted, key=lambda f: f[0])
    return Propensity(model, loss, _mean_log_loss(latest, F.lit(rate)))
