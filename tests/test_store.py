"""Keyed merges of the result store: replacement, idempotence, moved keys."""

import datetime as dt

from pyspark.sql import types as T

from touchline.session import shared_dir
from touchline.sources import store

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _credit(spark, rows):
    return spark.createDataFrame(rows, store.ATTRIBUTION_SCHEMA)


def test_upsert_replaces_and_is_idempotent(spark):
    tables = store.create_result_tables(spark, shared_dir(spark, "store-test"))
    store.upsert_attribution(spark, _credit(spark, [("a", "s1", 1.0, D1), ("b", "s2", 1.0, D1)]), tables)
    new = _credit(spark, [("a", "s1", 0.5, D1), ("a", "s3", 0.5, D1)])
    store.upsert_attribution(spark, new, tables)
    store.upsert_attribution(spark, new, tables)
    got = sorted(tuple(r) for r in store.read_attribution(spark, tables).collect())
    assert got == [("a", "s1", 0.5, D1), ("a", "s3", 0.5, D1), ("b", "s2", 1.0, D1)]


def test_moved_conversion_leaves_old_partition(spark):
    tables = store.create_result_tables(spark, shared_dir(spark, "store-test"))
    store.upsert_attribution(spark, _credit(spark, [("a", "s1", 1.0, D1)]), tables)
    store.upsert_attribution(spark, _credit(spark, [("a", "s1", 1.0, D2)]), tables)
    got = [tuple(r) for r in store.read_attribution(spark, tables).collect()]
    assert got == [("a", "s1", 1.0, D2)]


def test_winner_merge_keeps_earliest(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("ts", T.IntegerType()),
                           T.StructField("v", T.StringType()), T.StructField("day", T.IntegerType())])
    path = shared_dir(spark, "merge-test") + "/t"
    store.merge_keyed(spark, spark.createDataFrame([("x", 5, "late", 1)], schema), path, ["k"], "day",
                      schema, winner=["ts"])
    store.merge_keyed(spark, spark.createDataFrame([("x", 3, "early", 2), ("y", 1, "y", 1)], schema),
                      path, ["k"], "day", schema, winner=["ts"])
    store.merge_keyed(spark, spark.createDataFrame([("x", 9, "later", 1)], schema), path, ["k"], "day",
                      schema, winner=["ts"])
    got = sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect())
    assert got == [("x", 3, "early", 2), ("y", 1, "y", 1)]


def test_report_csv_round_trip(spark):
    rows = [("display", D1, 2.0, 2 / 3, 50.0, 3.0, 25.0), ('a "quoted", name', D2, 0.0, 0.1, 7.0, 0.0, None)]
    schema = "channel_name string, date date, cost double, ihc double, ihc_revenue double, CPO double, ROAS double"
    report = spark.createDataFrame(rows, schema)
    path = shared_dir(spark, "csv-test")
    store.export_report_csv(report, path)
    back = sorted(tuple(r) for r in store.read_report_csv(spark, path).collect())
    assert back == sorted(rows)


def test_staged_files_are_packed_densely(spark):
    rows = spark.range(5000).selectExpr("sha2(string(id), 256) AS session_id", "id % 7 AS n")
    staged = store.stage(spark, rows, "packed")
    assert all(".zstd." in name for name in staged.inputFiles())
    assert staged.exceptAll(rows).count() == rows.exceptAll(staged).count() == 0
