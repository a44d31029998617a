"""Keyword search and the upload gate against SQL and hand-built messages."""

import datetime as dt

from conftest import assert_matches_sql, sf_dir
from touchline.operators import mailbox
from touchline.plans import mail
from touchline.sources.tables import SCHEMAS


def test_search_sql(spark, duck):
    assert_matches_sql(mail.mailbox_keyword_search(spark, sf_dir("0.01")), duck,
                       mailbox.MAILBOX_KEYWORD_SEARCH_SQL)


def test_gate_sql(spark, duck):
    assert_matches_sql(mail.attachment_upload_gate(spark, sf_dir("0.01")), duck,
                       mailbox.ATTACHMENT_UPLOAD_GATE_SQL)


def _messages(spark):
    # made-up messages for the test
    t = dt.datetime(2023, 1, 1)
    att = [("a.bin", "application/octet-stream", b"x" * 999_999),
           ("b.bin", "application/octet-stream", b"x" * 1_000_000), ("c.bin", "x", None)]
    rows = [
        (1, "s", [], "ÜBERWEISUNG morgen", "nichts", t, [], att),
        (2, "s", [], None, "STRASSE und Invoice", t, [], []),
        (3, "s", [], "inv", "oice", t, [], []),
        (4, "s", [], "straße", "réunion invoice überweisung", t, [], []),
    ]
    return spark.createDataFrame(rows, SCHEMAS["mail_messages"])


def test_case_and_all(spark):
    m = _messages(spark)
    anyr = {r["message_id"]: r["matched"] for r in
            mailbox.keyword_search(m, ["invoice", "überweisung", "réunion"]).collect()}
    assert anyr == {1: ["überweisung"], 2: ["invoice"], 4: ["invoice", "überweisung", "réunion"]}
    allr = [r["message_id"] for r in
            mailbox.keyword_search(m, ["invoice", "überweisung", "réunion"], match="all").collect()]
    assert allr == [4]
    assert mailbox.keyword_search(m, ["straße"]).select("message_id").collect()[0][0] == 4


def test_gate_limits(spark):
    rows = {r["attachment_index"]: r for r in mailbox.upload_gate(_messages(spark)).collect()}
    assert rows[1]["accepted"] and not rows[2]["accepted"] and not rows[3]["accepted"]
    assert rows[3]["size_bytes"] is None
