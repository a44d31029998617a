"""Removal effects against walks followed step by step, on made-up journeys."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from conftest import sf_dir
from touchline.operators import removal
from touchline.plans import learning
from touchline.sources.tables import SCHEMAS, Tables

NOON = dt.datetime(2023, 5, 1, 12)


def journey(i, channels, converted, kind="lead"):
    touches = [(f"s{i}-{k}", NOON + dt.timedelta(hours=k), c, 0, 0, 0) for k, c in enumerate(channels)]
    return (f"j{i}", "u", kind, converted, None, None, touches[::-1])  # stored out of order


def followed(walks, without=None):
    """Chance to convert, by moving probability along the counted steps until it has settled."""
    steps = defaultdict(Counter)
    for channels, converted in walks:
        path = ["start", *channels, "+" if converted else "-"]
        for a, b in zip(path, path[1:]):
            steps[a][b] += 1
    here, won = {"start": 1.0}, 0.0
    for _ in range(3000):
        there = defaultdict(float)
        for state, p in here.items():
            for target, n in steps[state].items():
                moved = p * n / steps[state].total()
                if target == "+":
                    won += moved
                elif target not in ("-", without):
                    there[target] += moved
        here = there
    return won


def test_effects_equal_those_of_followed_walks(spark):
    rng = random.Random(3)
    walks = [([rng.choice("abcd") for _ in range(rng.randint(1, 6))], int(rng.random() < 0.3)) for _ in range(80)]
    rows = [journey(i, [f" {c.upper()} " for c in channels], converted) for i, (channels, converted) in enumerate(walks)]
    rows += [journey(900, [], 1), journey(901, [None], 1), journey(902, ["a"], 0, "signup")]
    found = removal.channel_removal_effect(spark.createDataFrame(rows, SCHEMAS["journey_samples"])).collect()

    leads = {r.channel_name: r for r in found if r.conversion_type == "lead"}
    rate, won = followed(walks), sum(converted for _, converted in walks)
    effects = {c: 1 - followed(walks, c) / rate for c in "abcd"}
    assert leads.keys() == effects.keys()
    for channel, effect in effects.items():
        row = leads[channel]
        assert row.conversion_rate == pytest.approx(rate) == pytest.approx(won / len(walks))
        assert row.removal_effect == pytest.approx(effect)
        assert row.attributed == pytest.approx(effect / sum(effects.values()) * won)
    assert [tuple(r) for r in found if r.conversion_type == "signup"] == [("signup", "a", 0.0, None, None, None)]


def test_rates_equal_the_converted_share_of_samples(spark):
    found = {r.conversion_type: r.conversion_rate
             for r in learning.channel_removal_effect(spark, sf_dir("0.01")).collect()}
    used = Tables(spark, sf_dir("0.01")).journey_samples.where(
        "exists(sessions, s -> s.channel_name is not null and s.session_ts is not null)")
    assert found == pytest.approx({r[0]: r[1] for r in used.groupBy("conversion_type").avg("converted").collect()})
