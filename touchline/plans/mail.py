"""Named mailbox jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import mailbox
from touchline.sources.tables import Tables


def mailbox_keyword_search(spark: SparkSession, data_dir: str,
                           keywords: tuple[str, ...] = tuple(mailbox.SEARCH_KEYWORDS),
                           match: str = "any") -> DataFrame:
    """Messages mentioning any (or all) keywords in subject or body."""
    return mailbox.keyword_search(Tables(spark, data_dir).mail_messages, list(keywords),
                                  match=match)


def attachment_upload_gate(spark: SparkSession, data_dir: str,
                           max_bytes: int = mailbox.UPLOAD_LIMIT_BYTES) -> DataFrame:
    """Attachments with their size and whether they may be uploaded."""
    return mailbox.upload_gate(Tables(spark, data_dir).mail_messages, max_bytes)
