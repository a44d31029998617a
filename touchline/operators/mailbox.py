"""Searching a team mailbox and gating attachment uploads.

Both stay on the JVM: keyword tests are ``contains`` on lower-cased text per
field (a keyword never matches across the subject/body boundary) and sizes
come from ``octet_length`` of the binary content.  Whole bodies are searched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPLOAD_LIMIT_BYTES = 1_000_000


def lower_chars(text: str) -> str:
    """Per-character Unicode lower-casing, the same rule applied to the searched text."""
    return "".join(ch.lower() for ch in text)


def keyword_search(messages: DataFrame, keywords: list[str],
                   fields: tuple[str, ...] = ("subject", "body"), match: str = "any") -> DataFrame:
    """Messages whose fields hold any (or all) keywords as literal substrings, ignoring case.

    ``matched`` lists the keywords found, in parameter order.  A null field
    is searched as empty text.
    """
    if match not in ("any", "all") or not fields:
        raise ValueError("match must be 'any' or 'all' and fields must not be empty")
    # Lower-casing a whole text gives a capital sigma at a word's end another form.
    texts = [F.lower(F.translate(F.coalesce(F.col(f), F.lit("")), "Σ", "σ")) for f in fields]
    found = [F.when(_any_contains(texts, lower_chars(k)), F.lit(k)) for k in keywords]
    matched = F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")
    out = messages.select("message_id", "sender", "subject", "sent_at", matched.alias("matched"))
    need = F.size("matched") > 0 if match == "any" else F.size("matched") == len(keywords)
    return out.where(need)


def _any_contains(texts: list[F.Column], needle: str) -> F.Column:
    cond = texts[0].contains(needle)
    for t in texts[1:]:
        cond = cond | t.contains(needle)
    return cond


def upload_gate(messages: DataFrame, max_bytes: int = UPLOAD_LIMIT_BYTES) -> DataFrame:
    """One row per attachment with its size and whether it is strictly under the limit."""
    a = messages.select("message_id", F.posexplode("attachments").alias("pos", "a"))
    size = F.octet_length("a.content").cast("bigint")
    return a.select("message_id", (F.col("pos") + 1).cast("int").alias("attachment_index"),
                    F.col("a.file_name").alias("file_name"), size.alias("size_bytes"),
                    F.coalesce(size < max_bytes, F.lit(False)).alias("accepted"))


# ------------------------------------------------------- reference SQL (DuckDB)

SEARCH_KEYWORDS = ["invoice", "überweisung", "réunion"]

MAILBOX_KEYWORD_SEARCH_SQL = """SELECT message_id, sender, subject, sent_at, matched FROM (
    SELECT *, list_filter([""" + ", ".join(
    f"CASE WHEN contains(lower(coalesce(subject, '')), '{k}') OR contains(lower(body), '{k}') "
    f"THEN '{k}' END" for k in SEARCH_KEYWORDS) + """], lambda x: x IS NOT NULL) AS matched
    FROM mail_messages)
WHERE len(matched) > 0"""

ATTACHMENT_UPLOAD_GATE_SQL = """SELECT message_id, CAST(i AS INTEGER) AS attachment_index,
    a.file_name, CAST(octet_length(a.content) AS BIGINT) AS size_bytes,
    coalesce(octet_length(a.content) < 1000000, false) AS accepted
FROM (SELECT message_id, unnest(attachments) AS a, unnest(generate_series(1, len(attachments))) AS i
      FROM mail_messages)"""
