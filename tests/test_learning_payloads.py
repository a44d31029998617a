"""Learned weights, user split, payload chunks and the external scorer hand-off."""

import math

from pyspark.sql import functions as F

from conftest import assert_matches_sql, assert_same_rows, rows_of_spark, sf_dir
from touchline.operators import learned
from touchline.plans import core, learning, payloads


def test_flatten_matches_sql(spark, duck):
    assert_matches_sql(learning.journey_touch_flatten(spark, sf_dir("0.01")), duck,
                       learned.JOURNEY_TOUCH_FLATTEN_SQL)


def test_weights_match_sql(spark, duck):
    assert_matches_sql(learning.channel_conversion_weights(spark, sf_dir("0.01")), duck,
                       learned.CHANNEL_CONVERSION_WEIGHTS_SQL)


def test_evaluation_matches_sql(spark, duck):
    assert_matches_sql(learning.attribution_model_evaluation(spark, sf_dir("0.01")), duck,
                       learned.ATTRIBUTION_MODEL_EVALUATION_SQL)


def test_split_by_user(spark):
    df = learning.journey_train_test_split(spark, sf_dir("0.1"), 0.2, 11)
    sides = df.groupBy("user_id").agg(F.count_distinct("split").alias("k"))
    assert sides.where("k > 1").count() == 0
    users = df.select("user_id", "split").distinct()
    n = users.count()
    share = users.where("split = 'test'").count() / n
    assert abs(share - 0.2) <= 0.02
    again = learning.journey_train_test_split(spark, sf_dir("0.1"), 0.2, 11).repartition(7)
    assert_same_rows(rows_of_spark(df), rows_of_spark(again))


def test_training_beats_baseline(spark):
    out = {r["conversion_type"]: r for r in
           learning.conversion_type_training(spark, sf_dir("0.1")).collect()}
    total = spark.read.parquet(f"{sf_dir('0.1')}/journey_samples.parquet").groupBy(
        "conversion_type").count().collect()
    for r in total:
        o = out[r["conversion_type"]]
        assert o["train_journeys"] + o["test_journeys"] == r["count"]
    purchase = out["purchase"]
    if purchase["train_journeys"] + purchase["test_journeys"] >= 5000:
        assert purchase["log_loss"] < purchase["baseline_log_loss"]


def test_chunks_respect_limits(spark):
    chunks = payloads.journey_payload_chunks(spark, sf_dir("0.01"), 50, 2000)
    per = chunks.groupBy("chunk_id").agg(F.count("*").alias("j"), F.sum("n_sessions").alias("s"),
                                         F.max(F.col("oversize").cast("int")).alias("o"))
    assert per.where("o = 0 and (j > 50 or s > 2000)").count() == 0
    assert per.where("o = 1 and j > 1").count() == 0
    stats = chunks.agg(F.count("*").alias("j"), F.sum("n_sessions").alias("s"),
                       F.count_if("oversize").alias("o")).first()
    bound = 2 * math.ceil(stats["s"] / 2000) + 2 * math.ceil(stats["j"] / 50) + 1 + stats["o"]
    assert per.count() <= bound
    # positions in each payload are 1..n in order
    bad = chunks.where(F.expr("transform(journey, t -> t.position) != sequence(1, n_sessions)"))
    assert bad.count() == 0


def test_tight_chunks(spark):
    chunks = payloads.journey_payload_chunks(spark, sf_dir("0.01"), 3, 40)
    per = chunks.groupBy("chunk_id").agg(F.count("*").alias("j"), F.sum("n_sessions").alias("s"),
                                         F.max(F.col("oversize").cast("int")).alias("o"))
    assert per.where("o = 0 and (j > 3 or s > 40)").count() == 0
    assert per.where("o = 1 and j > 1").count() == 0
    assert chunks.where("oversize").count() > 0


def test_external_scoring_round_trip(spark):
    scored = payloads.external_journey_scoring(spark, sf_dir("0.01"))
    direct = core.phase_credit_attribution(spark, sf_dir("0.01")).select("conv_id", "session_id", "ihc")
    assert_same_rows(rows_of_spark(scored), rows_of_spark(direct), tol=1e-9)
