"""Journeys from JSON files, and prices predicted for records as they land."""

import datetime as dt
import json
import math
from touchline.sources.journey_json import read_journeys_json
from touchline.sources.tables import SCHEMAS


def test_journeys_from_json(spark, tmp_path):
    # made-up journeys, some of them deliberately corrupted
    touch = {"session_ts": "2023-05-01 12:00:00.123456", "session_id": "s \"1\" \n é", "channel_name": None}
    good = [{"journey_id": "a", "converted": 1, "sessions": [touch, {"session_id": "s2"}]},
            {"sessions": [], "conv_ts": None, "journey_id": "b\\u00e9"}]
    broken = ['{"journey_id": "cut", "sessions": [{"session_id": "s', '{"journey_id": "text", "sessions": "none"}',
              '{"journey_id": "type", "sessions": [{"holder_engagement": "much"}]}', "no object", "[1, 2]"]
    (tmp_path / "one.json").write_text("\n".join([json.dumps(good[0]), *broken[:2], ""]))
    (tmp_path / "two.json").write_text("\n".join([*broken[2:], "", json.dumps(good[1], ensure_ascii=False)]))
    journeys, lines = read_journeys_json(spark, str(tmp_path))
    assert journeys.schema == SCHEMAS["journey_samples"]
    found = {r.journey_id: r for r in journeys.collect()}
    assert found.keys() == {"a", "b\\u00e9"} and found["b\\u00e9"].sessions == []
    first, second = found["a"].sessions
    assert first.session_id == touch["session_id"] and second.session_ts is None
    assert first.session_ts == dt.datetime(2023, 5, 1, 12, 0, 0, 123456)
    assert sorted(r.raw for r in lines.select("raw").collect()) == sorted(broken)
