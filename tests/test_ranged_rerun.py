"""Runs over a range of conversion dates against stored credit."""

import datetime as dt

from touchline.plans import attribution
from touchline.sources import store


def test_a_ranged_rerun_reads_all_sessions_once_for_its_journeys(spark, make_df, tmp_path, monkeypatch):
    """Journeys get the sessions of the range's buyers; credit and report end as in a full run."""
    at = lambda day: dt.datetime(2024, 1, day)
    session = lambda sid, user, day: (sid, user, f"2024-01-0{day}", "09:00:00", "Email", "", "", "DE", None, 0, 1, 0, at(day))
    conversion = lambda cid, user, day: (cid, user, f"2024-01-0{day}", "12:00:00", "DE", 10.0, at(day))
    # made-up rows: c1 turns out to be u2's, c2 has no user, s3 neither buyer nor user
    sessions = make_df("session_sources", [session("s1", "u1", 1), session("s2", "u2", 2), session("s3", None, 3),
                                           session("s4", "u4", 1)])
    costs = make_df("session_costs", [("s1", 2.0), ("s2", None)])
    before = make_df("conversions", [conversion("c1", "u1", 5), conversion("c2", None, 5), conversion("c4", "u4", 2)])
    now = make_df("conversions", [conversion("c1", "u2", 5), conversion("c2", None, 5), conversion("c4", "u4", 2)])
    attribution.run_attribution(spark, sessions, costs, before, f"{tmp_path}/kept", export=False)
    want = attribution.run_attribution(spark, sessions, costs, now, f"{tmp_path}/full", export=False)

    seen = []
    pairs = attribution.journey_pairs
    monkeypatch.setattr(attribution, "journey_pairs", lambda s, c: seen.append(s) or pairs(s, c))
    got = attribution.rerun_attribution_range(spark, sessions, costs, now, f"{tmp_path}/kept", "2024-01-05", "2024-01-06")
    assert [r.session_id for r in seen[0].collect()] == ["s2"]
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(got.report) == rows(want.report)
    for read in (store.read_attribution, store.read_channel_reporting):
        assert rows(read(spark, got.tables)) == rows(read(spark, want.tables))
