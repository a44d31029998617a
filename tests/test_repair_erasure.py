"""Repaired and learned credit against SQL and small cases; erasing users from stored tables."""

import os

from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows_of_spark, sf_dir
from touchline.operators import repair, reporting
from touchline.plans import core, learning
from touchline.sources import erasure


def test_repaired_credit_adds_up(spark, duck):
    found = core.vendor_credit_repair(spark, sf_dir())
    assert_matches_sql(found, duck, repair.VENDOR_CREDIT_REPAIR_SQL)
    sums = found.groupBy("conv_id").agg(F.sum("ihc").alias("s"), F.count_distinct("source").alias("k"))
    assert sums.where("abs(s - 1) > 1e-6 or k > 1").isEmpty()


def test_what_makes_vendor_credit_unusable(spark):
    sessions = {c: ["s1", "s2"] for c in ["good", "zero", "copied", "nan", "null", "outside", "low", "differs", "absent"]}
    pairs = spark.createDataFrame([(c, s, "2023-05-01", 0.5) for c, ss in sessions.items() for s in ss],
                                  "conv_id string, session_id string, conv_date string, ihc double")
    rows = [("good", "s1", 0.3), ("good", "s2", 0.7), ("zero", "s1", 1.0), ("zero", "s2", 0.0),
            ("copied", "s1", 1.0), ("copied", "s1", 1.0), ("nan", "s1", 1.0), ("nan", "s2", float("nan")),
            ("null", "s1", 1.0), ("null", "s2", None), ("outside", "s1", 0.5), ("outside", "s9", 0.5),
            ("low", "s1", 0.4), ("differs", "s1", 1.0), ("differs", "s1", 0.0), ("lone", "s1", 1.0)]
    vendor = spark.createDataFrame(rows, "conv_id string, session_id string, ihc double")
    fixed = repair.repair_credit(vendor, pairs)
    found = {(r.conv_id, r.session_id): (r.ihc, r.source) for r in fixed.rows.collect()}
    kept = {("good", "s1"): 0.3, ("good", "s2"): 0.7, ("zero", "s1"): 1.0, ("zero", "s2"): 0.0, ("copied", "s1"): 1.0}
    assert found == {k: (v, "vendor") for k, v in kept.items()} | {
        (c, s): (0.5, "computed") for c, ss in sessions.items() if c not in ("good", "zero", "copied") for s in ss}
    reasons = {(r.conv_id, r.session_id): r.reason for r in fixed.refused.collect()}
    assert reasons[("outside", "s9")] == "session outside the journey"
    assert reasons[("lone", "s1")] == "conversion without a journey"
    assert reasons[("null", "s2")] == reasons[("nan", "s2")] == "invalid credit"
    again = repair.repair_credit(fixed.rows.select("conv_id", "session_id", "ihc"), pairs).rows
    assert {(r.conv_id, r.session_id): r.ihc for r in again.collect()} == {k: v[0] for k, v in found.items()}


def test_credit_is_judged_from_one_dealing_of_its_rows(spark):
    """No table is joined, and a missing id equals no other; all rows are made up."""
    vendor = spark.createDataFrame([("a", "s1", 1.0), ("a", None, 0.0), (None, "s1", 1.0), ("b", "s1", 1.0)],
                                   "conv_id string, session_id string, ihc double")
    pairs = spark.createDataFrame([("a", "s1", 1, 0.5), ("a", None, 1, 0.5), ("b", "s1", 1, 1.0)],
                                  "conv_id string, session_id string, conv_date int, ihc double")
    fixed = repair.repair_credit(vendor, pairs)
    assert set(rows_of_spark(fixed.rows.drop("conv_date"))) == {
        ("a", "s1", 0.5, "computed"), ("a", None, 0.5, "computed"), ("b", "s1", 1.0, "vendor")}
    assert {tuple(r)[:3] for r in fixed.refused.collect()} == {("a", "s1", 1.0), ("a", None, 0.0)}
    assert "Join" not in fixed.rows._jdf.queryExecution().optimizedPlan().toString()


def test_learned_report(spark, duck):
    assert_matches_sql(learning.learned_attribution_run(spark, sf_dir()), duck, reporting.LEARNED_CHANNEL_REPORT_SQL)


def test_erasure_leaves_other_days_untouched(spark, tmp_path):
    def saved(name, rows, columns, part):
        return erasure.save(spark.createDataFrame(rows, columns), str(tmp_path / name), part)

    def files(table):
        return {os.path.join(d, f) for d, _, fs in os.walk(table.path) for f in fs if f.endswith(".parquet")}

    sessions = saved("s", [("u1", 1), ("u1", 2), ("u2", 2), ("U1", 3), (None, 3)], "user_id string, day int", "day")
    convs = saved("c", [("c1", "u1", 1), ("c2", "u2", 1), ("c3", "u2", 2)], "conv_id string, user_id string, day int", "day")
    credit = saved("a", [("c1", 5), ("c2", 5), ("c3", 6)], "conv_id string, day int", "day")
    empty = saved("e", [], "user_id string, day int", "day")
    before = files(sessions)
    users = spark.createDataFrame([("u1",), ("u1",), ("nobody",), (None,)], "user_id string")
    assert erasure.erase_users(users, convs, credit, [sessions, empty]) == {
        credit.path: [5], sessions.path: [1, 2], empty.path: [], convs.path: [1]}
    assert {f for f in before if "day=3" in f} <= files(sessions)
    assert set(rows_of_spark(sessions.read(spark))) == {("u2", 2), ("U1", 3), (None, 3)}
    assert set(rows_of_spark(convs.read(spark))) == {("c2", "u2", 1), ("c3", "u2", 2)}
    assert set(rows_of_spark(credit.read(spark))) == {("c2", 5), ("c3", 6)}
    assert not any(erasure.erase_users(users, convs, credit, [sessions, empty]).values())
