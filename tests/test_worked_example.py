"""A hand-computed journey, credit and report example, plus edge cases."""

import datetime as dt

import pytest

from touchline.operators.conform import conform_conversions, conform_sessions
from touchline.operators.journeys import journey_pairs, unattributed_conversions
from touchline.operators.reporting import attach_costs, channel_report
from touchline.sources.tables import SCHEMAS

ARRIVED = dt.datetime(2024, 1, 5)


def _session(sid, user, day, time, channel, h, c, i):
    return (sid, user, day, time, channel, "", "", "DE", "desktop", h, c, i, ARRIVED)


@pytest.fixture
def example(spark):
    # made-up sessions, costs and conversions for the test
    sessions = spark.createDataFrame([
        _session("s1", "u1", "2024-01-01", "09:00:00", "Display", 0, 0, 1),
        _session("s2", "u1", "2024-01-02", "09:00:00", "Email", 1, 1, 0),
        _session("s3", "u1", "2024-01-03", "12:00:00", "Paid Search", 1, 1, 0),
        _session("s4", "u2", "2024-01-01", "10:00:00", "Affiliate", 0, 0, 0),
    ], SCHEMAS["session_sources"])
    costs = spark.createDataFrame([("s1", 2.0), ("s2", None), ("s3", 3.0), ("s4", 4.0)],
                                  SCHEMAS["session_costs"])
    conversions = spark.createDataFrame([
        ("c1", "u1", "2024-01-03", "12:00:00", "DE", 90.0, ARRIVED),
        ("c2", "u1", "2024-01-04", "12:00:00", "DE", 60.0, ARRIVED),
        ("c3", "u3", "2024-01-02", "12:00:00", "DE", 50.0, ARRIVED),
    ], SCHEMAS["conversions"])
    s = conform_sessions(sessions).rows
    c = conform_conversions(conversions).rows
    return s, costs, c


def test_credit(example):
    s, _, c = example
    got = {(r["conv_id"], r["session_id"]): r["ihc"] for r in journey_pairs(s, c).collect()}
    want = {("c1", "s1"): 1 / 3, ("c1", "s2"): 2 / 3,
            ("c2", "s1"): 1 / 3, ("c2", "s2"): 1 / 6, ("c2", "s3"): 1 / 2}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def test_weighted_holder_credit(spark, example):
    s, _, c = example
    schema = "channel_name string, weight double"
    plain = {(r["conv_id"], r["session_id"]): r["ihc"] for r in journey_pairs(s, c).collect()}
    equal = spark.createDataFrame([(x, 0.3) for x in ("display", "email", "paid search")], schema)
    same = {(r["conv_id"], r["session_id"]): r["ihc"] for r in journey_pairs(s, c, weights=equal).collect()}
    assert same == pytest.approx(plain)
    # "paid search" isn't named, so it weighs 0.5 against 0.25
    few = spark.createDataFrame([("email", 0.25)], schema)
    got = {(r["conv_id"], r["session_id"]): r["holder"] for r in journey_pairs(s, c, weights=few).collect()}
    assert got == pytest.approx({("c1", "s1"): 0, ("c1", "s2"): 1,
                                 ("c2", "s1"): 0, ("c2", "s2"): 1 / 3, ("c2", "s3"): 2 / 3})


def test_report(example):
    s, costs, c = example
    rows = {r["channel_name"]: r for r in
            channel_report(attach_costs(s, costs), journey_pairs(s, c)).collect()}
    assert set(rows) == {"affiliate", "display", "email", "paid search"}
    aff, dis, ema, pai = rows["affiliate"], rows["display"], rows["email"], rows["paid search"]
    assert (aff["cost"], aff["ihc"], aff["ihc_revenue"], aff["CPO"], aff["ROAS"]) == (4, 0, 0, None, 0)
    assert abs(dis["ihc"] - 2 / 3) < 1e-12 and abs(dis["ihc_revenue"] - 50) < 1e-9
    assert abs(dis["CPO"] - 3) < 1e-9 and abs(dis["ROAS"] - 25) < 1e-9
    assert ema["cost"] == 0 and abs(ema["ihc"] - 5 / 6) < 1e-12 and ema["ROAS"] is None
    assert ema["CPO"] == 0 and abs(ema["ihc_revenue"] - 70) < 1e-9
    assert abs(pai["CPO"] - 6) < 1e-9 and abs(pai["ROAS"] - 10) < 1e-9
    assert str(dis["date"]) == "2024-01-01"


def test_unattributed(example):
    s, _, c = example
    assert [r["conv_id"] for r in unattributed_conversions(s, c).collect()] == ["c3"]


def test_heavy_user_matches_direct_rule(spark):
    """A made-up heavy user spread over many grid chunks gets the same credit as the rule."""
    sessions, convs = [], []
    base = dt.datetime(2024, 1, 1)
    for k in range(300):
        t = base + dt.timedelta(minutes=37 * k)
        sessions.append(_session(f"s{k:04d}", "hot", t.strftime("%Y-%m-%d"), t.strftime("%H:%M:%S"),
                                 ["A", "B", "C"][k % 3], k % 4 == 0, k % 5 == 0, k % 7 == 0))
    for k in range(40):
        t = base + dt.timedelta(minutes=37 * 7 * k + 11)
        convs.append((f"c{k:03d}", "hot", t.strftime("%Y-%m-%d"), t.strftime("%H:%M:%S"), "DE",
                      10.0, ARRIVED))
    s = conform_sessions(spark.createDataFrame(
        [tuple(int(x) if isinstance(x, bool) else x for x in r) for r in sessions],
        SCHEMAS["session_sources"])).rows
    c = conform_conversions(spark.createDataFrame(convs, SCHEMAS["conversions"])).rows
    got = {(r["conv_id"], r["session_id"]): r["ihc"] for r in
           journey_pairs(s, c, grid_chunk=5, segment="hour").collect()}
    srows = sorted(s.collect(), key=lambda r: (r["session_ts"], r["session_id"]))
    want = {}
    for conv in c.collect():
        j = [r for r in srows if r["session_ts"] < conv["conv_ts"]]
        n = len(j)
        if not n:
            continue
        hs = sum(r["holder_engagement"] for r in j)
        cand = [i for i, r in enumerate(j) if r["impression_interaction"] == 0 and r["closer_engagement"] == 1]
        cand = cand or [i for i, r in enumerate(j) if r["impression_interaction"] == 0]
        closer = cand[-1] if cand else n - 1
        for i, r in enumerate(j):
            holder = r["holder_engagement"] / hs if hs else 1 / n
            want[(conv["conv_id"], r["session_id"])] = ((i == 0) + holder + (i == closer)) / 3
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
