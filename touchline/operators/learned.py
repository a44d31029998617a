"""Learned channel weights per conversion type from sampled journeys.

A journey is exposed to a channel when it holds a touch of it.  A channel's
weight for a conversion type is the smoothed conversion rate of exposed
journeys, (converted + 1) / (exposed + 2) — a first-order form of the
probabilistic multi-touch model (Shao and Li, KDD 2011).  A journey's
prediction is the mean weight of its distinct channels.

Exposure is derived inside each journey row with array functions
(``array_distinct`` over the touch list), so the only shuffles are the
small grouped aggregates per (type, channel) and per journey.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.stats import exact_quantiles

CLIP = 1e-15


def flatten_touches(journeys: DataFrame) -> DataFrame:
    """One row per touch, position counted from 1 in the stored list order."""
    return journeys.select(
        "journey_id", "user_id", "conversion_type", "converted",
        F.posexplode("sessions").alias("pos", "t")
    ).select("journey_id", (F.col("pos") + 1).cast("int").alias("position"),
             "t.session_id", "t.session_ts", "t.channel_name", "t.holder_engagement",
             "t.closer_engagement", "t.impression_interaction",
             "user_id", "conversion_type", "converted")


def exposures(journeys: DataFrame) -> DataFrame:
    """Distinct (journey, channel) exposures, null channel names ignored."""
    chans = F.array_distinct(F.filter(F.transform("sessions", lambda s: s["channel_name"]),
                                      lambda c: c.isNotNull()))
    return journeys.select("journey_id", "user_id", "conversion_type", "converted",
                           F.explode(chans).alias("channel_name"))


def split_by_user(journeys: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Assign every journey to train or test, all journeys of a user on one side.

    Users are ordered by a seeded 64-bit hash of their id; the test side is
    the users up to the exact nearest-rank ``test_fraction`` quantile of that
    hash, so the test share of users equals the fraction up to one user and
    does not depend on partitioning.
    """
    place = F.xxhash64(F.lit(seed), "user_id")
    users = journeys.select("user_id").distinct().withColumn("h", place)
    cut = exact_quantiles(users.withColumn("g", F.lit(0)), "h", ["g"], [test_fraction])
    cut_value = [r["q"] for r in cut.collect()]
    if not cut_value or test_fraction <= 0:
        side = F.lit("train")
    else:
        side = F.when(place <= F.lit(cut_value[0]), "test").otherwise("train")
    return journeys.where(F.col("user_id").isNotNull()).select("journey_id", "user_id", side.alias("split"))


def channel_weights(journeys: DataFrame) -> DataFrame:
    """Smoothed conversion rate per (conversion_type, channel) over exposed journeys."""
    agg = exposures(journeys).groupBy("conversion_type", "channel_name").agg(
        F.count("*").alias("exposed"), F.sum("converted").cast("bigint").alias("converted"))
    return agg.withColumn("weight", (F.col("converted") + 1) / (F.col("exposed") + 2))


def type_rates(journeys: DataFrame) -> DataFrame:
    """Conversion rate and journey count per conversion type."""
    return journeys.groupBy("conversion_type").agg(
        F.avg("converted").alias("type_rate"), F.count("*").alias("journeys"))


def predict(journeys: DataFrame, weights: DataFrame, rates: DataFrame) -> DataFrame:
    """p per journey: mean weight of its weighted channels, else the type's training rate."""
    exp = exposures(journeys).join(weights.select("conversion_type", "channel_name", "weight"),
                                   ["conversion_type", "channel_name"])
    per = exp.groupBy("journey_id").agg(F.avg("weight").alias("p_w"))
    return (journeys.select("journey_id", "user_id", "conversion_type", "converted")
            .join(per, "journey_id", "left")
            .join(rates.select("conversion_type", "type_rate"), "conversion_type", "left")
            .withColumn("p", F.coalesce("p_w", "type_rate")))


def _log_loss(p: F.Column, y: F.Column) -> F.Column:
    q = F.least(F.greatest(p, F.lit(CLIP)), F.lit(1 - CLIP))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Per conversion type: journeys, base rate, Brier score and log loss."""
    y = F.col("converted").cast("double")
    return predictions.groupBy("conversion_type").agg(
        F.count("*").alias("journeys"), F.avg(y).alias("base_rate"),
        F.avg((F.col("p") - y) ** 2).alias("brier"),
        F.avg(_log_loss(F.col("p"), y)).alias("log_loss"))


def evaluate_with_baseline(predictions: DataFrame) -> DataFrame:
    """As ``evaluate`` plus the log loss of predicting the training rate everywhere."""
    y = F.col("converted").cast("double")
    return predictions.groupBy("conversion_type").agg(
        F.count("*").alias("test_journeys"),
        F.avg((F.col("p") - y) ** 2).alias("brier"),
        F.avg(_log_loss(F.col("p"), y)).alias("log_loss"),
        F.avg(_log_loss(F.coalesce("type_rate", F.lit(0.5)), y)).alias("baseline_log_loss"))


# ------------------------------------------------------- reference SQL (DuckDB)

JOURNEY_TOUCH_FLATTEN_SQL = """SELECT journey_id, CAST(pos AS INTEGER) AS position, t.session_id,
    t.session_ts, t.channel_name, t.holder_engagement, t.closer_engagement,
    t.impression_interaction, user_id, conversion_type, converted
FROM (SELECT journey_id, user_id, conversion_type, converted, unnest(sessions) AS t,
             unnest(generate_series(1, len(sessions))) AS pos FROM journey_samples)"""

_EXPOSURES = """
j AS (SELECT *, right(user_id, 1) IN ('0', '1', '2') AS held FROM journey_samples),
e AS (
    SELECT DISTINCT journey_id, conversion_type, converted, held, t.channel_name AS channel_name
    FROM (SELECT journey_id, conversion_type, converted, held, unnest(sessions) AS t FROM j)
    WHERE t.channel_name IS NOT NULL
)"""

CHANNEL_CONVERSION_WEIGHTS_SQL = f"WITH {_EXPOSURES}\n" + """SELECT conversion_type, channel_name,
    count(*) AS exposed, CAST(sum(converted) AS BIGINT) AS converted,
    (sum(converted) + 1) / (count(*) + 2) AS weight
FROM e GROUP BY 1, 2"""

ATTRIBUTION_MODEL_EVALUATION_SQL = f"WITH {_EXPOSURES},\n" + """w AS (
    SELECT conversion_type, channel_name, (sum(converted) + 1) / (count(*) + 2) AS weight
    FROM e WHERE NOT held GROUP BY 1, 2
),
r AS (SELECT conversion_type, avg(converted) AS rate FROM j WHERE NOT held GROUP BY 1),
pw AS (SELECT e.journey_id, avg(w.weight) AS p_w FROM e JOIN w USING (conversion_type, channel_name)
       WHERE e.held GROUP BY 1),
p AS (
    SELECT j.conversion_type, j.converted, least(greatest(coalesce(pw.p_w, r.rate), 1e-15), 1 - 1e-15) AS q,
           coalesce(pw.p_w, r.rate) AS p
    FROM j LEFT JOIN pw USING (journey_id) LEFT JOIN r USING (conversion_type) WHERE j.held
)
SELECT conversion_type, count(*) AS journeys, avg(converted) AS base_rate,
       avg(pow(p - converted, 2)) AS brier,
       avg(-(converted * ln(q) + (1 - converted) * ln(1 - q))) AS log_loss
FROM p GROUP BY 1"""
