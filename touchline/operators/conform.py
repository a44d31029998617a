"""Conforming landed sessions and conversions into one typed row per id.

The landed tables carry re-sent rows, copies a day later, malformed dates and
case variants of channel names.  Conforming quarantines rows whose date or
time is not valid and collapses repeats of an id to the earliest valid row
(earliest instant, then earliest arrival).  The collapse is a ``min`` of a
struct per id, so Spark combines map-side before the shuffle and never sorts
a whole id group in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import (
    blank_to_null, clean_label, flag01, strict_date, strict_timestamp, valid_time)

SESSION_COLUMNS = [
    "session_id", "user_id", "session_ts", "event_date", "channel_name",
    "campaign_id", "campaign_name", "market", "device", "holder_engagement",
    "closer_engagement", "impression_interaction"]

CONVERSION_COLUMNS = ["conv_id", "user_id", "conv_ts", "conv_date", "market", "revenue"]


class Conformed(NamedTuple):
    """Valid rows, one per id, and the quarantined raw rows."""
    rows: DataFrame
    quarantine: DataFrame


def quarantine_reason(date_col: str, time_col: str) -> F.Column:
    """Why a landed row is quarantined: its date, its time or both are invalid."""
    bad_date = strict_date(date_col).isNull()
    bad_time = ~valid_time(time_col)
    return (F.when(bad_date & bad_time, "invalid date and time")
            .when(bad_date, "invalid date").otherwise("invalid time"))


def _earliest_per_id(df: DataFrame, id_col: str, order_cols: list[str],
                     keep: list[str]) -> DataFrame:
    rest = [c for c in keep if c not in order_cols and c != id_col]
    best = F.min(F.struct(*[F.col(c) for c in order_cols + rest])).alias("_best")
    return (df.groupBy(id_col).agg(best)
            .select(id_col, *[F.col(f"_best.{c}").alias(c) for c in order_cols + rest]))


def conform_sessions(raw: DataFrame, keep_arrival: bool = False) -> Conformed:
    """One typed row per session_id; rows with a bad date or time are quarantined.

    ``keep_arrival`` keeps the winning row's loaded_at, which incremental
    merges need to break ties across batches.
    """
    ts = strict_timestamp("event_date", "event_time")
    staged = raw.withColumn("_ts", ts)
    quarantine = (staged.where(F.col("_ts").isNull()).drop("_ts")
                  .withColumn("reason", quarantine_reason("event_date", "event_time")))
    valid = staged.where(F.col("_ts").isNotNull()).select(
        "session_id", "user_id",
        F.col("_ts").alias("session_ts"),
        F.col("loaded_at"),
        clean_label("channel_name").alias("channel_name"),
        blank_to_null("campaign_id").alias("campaign_id"),
        blank_to_null("campaign_name").alias("campaign_name"),
        "market", "device",
        flag01("holder_engagement").alias("holder_engagement"),
        flag01("closer_engagement").alias("closer_engagement"),
        flag01("impression_interaction").alias("impression_interaction"))
    keep = [c for c in SESSION_COLUMNS if c != "event_date"]
    rows = _earliest_per_id(valid, "session_id", ["session_ts", "loaded_at"], keep)
    extra = ["loaded_at"] if keep_arrival else []
    rows = rows.withColumn("event_date", F.to_date("session_ts")).select(*SESSION_COLUMNS, *extra)
    return Conformed(rows, quarantine)


def conform_conversions(raw: DataFrame, keep_arrival: bool = False) -> Conformed:
    """One typed row per conv_id; repeats collapse to the earliest valid row."""
    ts = strict_timestamp("conv_date", "conv_time")
    staged = raw.withColumn("_ts", ts)
    quarantine = (staged.where(F.col("_ts").isNull()).drop("_ts")
                  .withColumn("reason", quarantine_reason("conv_date", "conv_time")))
    valid = staged.where(F.col("_ts").isNotNull()).select(
        "conv_id", "user_id", F.col("_ts").alias("conv_ts"), "loaded_at",
        "market", "revenue")
    rows = _earliest_per_id(valid, "conv_id", ["conv_ts", "loaded_at"],
                            ["conv_id", "user_id", "market", "revenue"])
    extra = ["loaded_at"] if keep_arrival else []
    rows = rows.withColumn("conv_date", F.to_date("conv_ts")).select(*CONVERSION_COLUMNS, *extra)
    return Conformed(rows, quarantine)


def landed_up_to(raw: DataFrame, date_col: str, end=None) -> DataFrame:
    """Landed rows that can still conform to a date on or before ``end``.

    The earliest valid row of an id decides its date, and a row written
    after ``end`` can never be the earliest row of an id that conforms to
    ``end`` or before.  For ``yyyy-MM-dd`` text, text order is date order,
    so the test runs on the stored text and reaches the Parquet scan as a
    pushed filter.  Malformed dates never conform, so dropping them here
    loses nothing from a ranged result (a run's quarantine reads all rows).
    """
    if end is None:
        return raw
    return raw.where(F.col(date_col) <= F.lit(str(end)))


def filter_date_range(df: DataFrame, date_col: str, start=None, end=None) -> DataFrame:
    """Rows whose date lies in the inclusive range; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end).cast("date"))
    return df.where(cond)


# Reference SQL (DuckDB) for the two conforming steps, over the landed tables
# registered as views under their own names.  Other reference queries build
# on these common table expressions.
SESSIONS_CONFORMED_CTE = r"""
sessions_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              AND try_cast(event_date AS DATE) IS NOT NULL
             THEN try_cast(event_date || ' ' || event_time AS TIMESTAMP) END AS ts
    FROM session_sources
),
sessions_ranked AS (
    SELECT session_id, user_id, ts AS session_ts,
        lower(regexp_replace(channel_name, '^\s+|\s+$', '', 'g')) AS channel_name,
        CASE WHEN trim(regexp_replace(campaign_id, '\s', ' ', 'g')) <> '' THEN campaign_id END AS campaign_id,
        CASE WHEN trim(regexp_replace(campaign_name, '\s', ' ', 'g')) <> '' THEN campaign_name END AS campaign_name,
        market, device,
        CASE WHEN holder_engagement = 1 THEN 1 ELSE 0 END AS holder_engagement,
        CASE WHEN closer_engagement = 1 THEN 1 ELSE 0 END AS closer_engagement,
        CASE WHEN impression_interaction = 1 THEN 1 ELSE 0 END AS impression_interaction,
        row_number() OVER (PARTITION BY session_id ORDER BY ts, loaded_at, user_id,
            lower(regexp_replace(channel_name, '^\s+|\s+$', '', 'g')),
            CASE WHEN trim(regexp_replace(campaign_id, '\s', ' ', 'g')) <> '' THEN campaign_id END NULLS FIRST,
            CASE WHEN trim(regexp_replace(campaign_name, '\s', ' ', 'g')) <> '' THEN campaign_name END NULLS FIRST,
            market NULLS FIRST, device NULLS FIRST) AS rn
    FROM sessions_parsed WHERE ts IS NOT NULL
),
sessions_c AS (
    SELECT session_id, user_id, session_ts, CAST(session_ts AS DATE) AS event_date,
        channel_name, campaign_id, campaign_name, market, device,
        holder_engagement, closer_engagement, impression_interaction
    FROM sessions_ranked WHERE rn = 1
)"""

CONVERSIONS_CONFORMED_CTE = r"""
conversions_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(conv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND regexp_full_match(conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              AND try_cast(conv_date AS DATE) IS NOT NULL
             THEN try_cast(conv_date || ' ' || conv_time AS TIMESTAMP) END AS ts
    FROM conversions
),
conversions_ranked AS (
    SELECT conv_id, user_id, ts AS conv_ts, market, revenue,
        row_number() OVER (PARTITION BY conv_id ORDER BY ts, loaded_at, user_id,
            market NULLS FIRST, revenue NULLS FIRST) AS rn
    FROM conversions_parsed WHERE ts IS NOT NULL
),
conversions_c AS (
    SELECT conv_id, user_id, conv_ts, CAST(conv_ts AS DATE) AS conv_date, market, revenue
    FROM conversions_ranked WHERE rn = 1
)"""

SESSION_CONFORM_SQL = f"WITH {SESSIONS_CONFORMED_CTE}\nSELECT * FROM sessions_c"

CONVERSION_CONFORM_SQL = f"WITH {CONVERSIONS_CONFORMED_CTE}\nSELECT * FROM conversions_c"

CONVERSIONS_IN_RANGE_SQL = (
    f"WITH {CONVERSIONS_CONFORMED_CTE}\nSELECT * FROM conversions_c "
    "WHERE conv_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'")


def _quarantine_sql(table: str, date_col: str, time_col: str) -> str:
    bad_date = (f"NOT (regexp_full_match({date_col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_cast({date_col} AS DATE) IS NOT NULL)")
    bad_time = (f"NOT regexp_full_match({time_col}, "
                r"'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')")
    return (f"SELECT '{table}' AS table_name, CASE WHEN coalesce({bad_date}, true) AND "
            f"coalesce({bad_time}, true) THEN 'invalid date and time' WHEN coalesce({bad_date}, true) "
            f"THEN 'invalid date' ELSE 'invalid time' END AS reason, "
            f"CAST(loaded_at AS DATE) AS arrival_date FROM {table} "
            f"WHERE coalesce({bad_date}, true) OR coalesce({bad_time}, true)")


QUARANTINE_SUMMARY_SQL = ("SELECT table_name, reason, arrival_date, count(*) AS rows FROM (\n"
                          + _quarantine_sql("session_sources", "event_date", "event_time")
                          + "\nUNION ALL\n"
                          + _quarantine_sql("conversions", "conv_date", "conv_time")
                          + "\n) GROUP BY 1, 2, 3")
