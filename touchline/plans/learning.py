"""Named jobs that learn and evaluate channel weights from journey samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import clean_label
from touchline.operators import learned, propensity, removal
from touchline.operators.journeys import UNSEEN_WEIGHT, journey_pairs, phase_credits
from touchline.operators.reporting import attach_costs, channel_report
from touchline.plans.common import Conformed
from touchline.session import shared_dir
from touchline.sources import store
from touchline.sources.tables import Tables

HELD_OUT_DIGITS = ["0", "1", "2"]


def journey_touch_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey samples as one row per touch in stored order."""
    return learned.flatten_touches(Tables(spark, data_dir).journey_samples)


def journey_train_test_split(spark: SparkSession, data_dir: str,
                             test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Train or test per journey, split by user."""
    return learned.split_by_user(Tables(spark, data_dir).journey_samples, test_fraction, seed)


def channel_conversion_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed conversion rate per conversion type and channel over all journeys."""
    return learned.channel_weights(Tables(spark, data_dir).journey_samples)


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions that would go missing without each channel, by conversion type."""
    return removal.channel_removal_effect(Tables(spark, data_dir).journey_samples)


def learned_phase_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase credit whose holder part follows the channels' learned conversion rates.

    The rates come from all journey samples, whatever their conversion type,
    with channel names cleaned as those of sessions are.
    """
    t = Tables(spark, data_dir)
    samples = _with_clean_channels(t.journey_samples).withColumn("conversion_type", F.lit("all"))
    c = Conformed(t)
    return phase_credits(c.sessions, c.conversions, weights=learned.channel_weights(samples))


def _with_clean_channels(samples: DataFrame) -> DataFrame:
    return samples.withColumn("sessions", F.transform("sessions", lambda s: s.withField(
        "channel_name", clean_label(s["channel_name"]))))


def learned_attribution_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel report on credit whose holder part follows the channels' purchase rates.

    The weights are learned from all purchase journeys and stored, and so is the
    credit.  `weight` is the channel's; one never seen in a journey has UNSEEN_WEIGHT.
    """
    t = Tables(spark, data_dir)
    samples = _with_clean_channels(t.journey_samples.where("conversion_type = 'purchase'"))
    weights = store.stage(spark, learned.channel_weights(samples), "channel-weights").select("channel_name", "weight")
    c = Conformed(t)
    pairs = store.stage(spark, journey_pairs(c.sessions, c.conversions, weights=weights).select(
        "conv_id", "session_id", "ihc", "conv_date", "channel_name", "event_date", "revenue"), "journey-pairs")
    tables = store.create_result_tables(spark, shared_dir(spark, "learned-attribution"))
    store.upsert_attribution(spark, pairs, tables)
    report = channel_report(attach_costs(c.sessions, t.session_costs), pairs)
    return report.join(weights, "channel_name", "left").fillna(UNSEEN_WEIGHT, ["weight"])


def attribution_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights fitted on users not ending in 0-2, scored on those that do."""
    j = Tables(spark, data_dir).journey_samples
    held = F.substring("user_id", -1, 1).isin(*HELD_OUT_DIGITS)
    train, test = j.where(~held), j.where(held)
    preds = learned.predict(test, learned.channel_weights(train), learned.type_rates(train))
    return learned.evaluate(preds)


def conversion_type_training(spark: SparkSession, data_dir: str,
                             test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Split by user, learn and store weights per type, evaluate on held-out users.

    The learned weights are written under a fresh folder of the shared work
    area (``weights`` sub-folder) for reuse by scoring jobs.
    """
    j = Tables(spark, data_dir).journey_samples
    split = learned.split_by_user(j, test_fraction, seed).select("journey_id", "split")
    tagged = j.join(split, "journey_id")
    train, test = tagged.where(F.col("split") == "train"), tagged.where(F.col("split") == "test")
    path = shared_dir(spark, "channel-weights")
    learned.channel_weights(train).write.mode("overwrite").parquet(f"{path}/weights")
    weights = spark.read.parquet(f"{path}/weights")
    rates = learned.type_rates(train)
    scores = learned.evaluate_with_baseline(learned.predict(test, weights, rates))
    counts = tagged.groupBy("conversion_type").agg(
        F.count_if(F.col("split") == "train").alias("train_journeys"))
    return (counts.join(scores, "conversion_type", "left")
            .select("conversion_type", "train_journeys",
                    F.coalesce("test_journeys", F.lit(0)).alias("test_journeys"),
                    "brier", "log_loss", "baseline_log_loss"))


def purchase_propensity_run(spark: SparkSession, data_dir: str, as_of: str = "2023-10-01") -> DataFrame:
    """Chance of every known user to buy within 30 days from `as_of`, and whether they did.

    The model learns from earlier windows that were over by `as_of`, is validated
    on the latest of them and stored.  Without any purchase to learn from, every
    user gets the same small chance.
    """
    c = Conformed(Tables(spark, data_dir))
    day = dt.date.fromisoformat(as_of)
    past = [store.stage(spark, propensity.snapshot(
        c.sessions, c.conversions, day - dt.timedelta(days=k * propensity.WINDOW_DAYS)), "snapshot")
        for k in range(propensity.TRAINED_WINDOWS + 1, 0, -1)]
    now = propensity.snapshot(c.sessions, c.conversions, day)
    trained = propensity.train(past)
    if trained is None:
        return now.select("user_id", F.lit(0.01).alias("probability"), "bought")
    trained.model.write().save(shared_dir(spark, "propensity-model"))
    return trained.model.transform(now).select("user_id", propensity.probability().alias("probability"), "bought")
