"""Joins on hot keys: every row gets its value, and no task gets the rows of a hot key."""

import pytest
from pyspark.sql import functions as F

from touchline.llm import graph


@pytest.fixture
def plain_shuffles(spark):
    """Shuffles as written, so that rows per task can be counted."""
    own = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in own}
    for k, v in own.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_rows_of_hot_and_null_keys_are_spread(spark, plain_shuffles):
    key = F.when(F.col("id") % 10 < 6, 7).when(F.col("id") % 10 < 8, F.lit(None)).otherwise(F.col("id"))
    rows = spark.range(40_000).select(key.cast("long").alias("key"), F.col("id").alias("other"))
    table = rows.groupBy("key").agg(F.count("*").alias("n")).where("key is not null").withColumn("value", F.col("key") * 2)
    met = graph.attach(rows, "key", table, "value", 40_000, "other")
    assert met.columns == ["key", "other", "value"]
    assert met.count() == 40_000 and met.where("not (value <=> key * 2)").isEmpty()
    per_task = [r["n"] for r in met.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("value")).collect()]
    assert max(per_task) < 2 * 40_000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
