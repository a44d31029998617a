"""Comparisons that rounding or letter forms must not disturb."""

import datetime as dt
import math

import pytest

from touchline.operators.mailbox import keyword_search
from touchline.operators.quality import channel_stability


def test_constant_share_is_never_flagged(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(d) for d in range(20)]
    rows = [(day, "a" if i == 0 else "b") for day in days for i in range(10)]
    found = channel_stability(spark.createDataFrame(rows, "event_date date, channel_name string")).collect()
    assert len(found) == 40 and not any(r.share_flag or r.sessions_flag for r in found)


def test_capital_sigma_at_the_end_of_a_word_finds_itself(spark):
    mail = spark.createDataFrame([(1, "s", "ΟΔΟΣ", None, None)],
                                 "message_id long, sender string, subject string, body string, sent_at timestamp")
    assert keyword_search(mail, ["ΟΔΟΣ"]).count() == 1
