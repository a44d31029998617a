"""Channel credit under different lookbacks, to choose how far journeys reach back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.conform import CONVERSIONS_CONFORMED_CTE, SESSIONS_CONFORMED_CTE
from touchline.operators.journeys import credited_pairs, scan_buyers


def compare_lookbacks(sessions: DataFrame, conversions: DataFrame, days: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Credit per channel and lookback: each number of days, and ``all`` without limit.

    One scan of the buyers' sessions serves every lookback.  ``conversions``
    counts those whose journey holds the channel; ``share`` is the channel's
    part of all credit at that lookback.
    """
    sessions = sessions.select("session_id", "user_id", "session_ts", "channel_name", "holder_engagement",
                               "closer_engagement", "impression_interaction")
    scanned = scan_buyers(sessions, conversions, lookbacks=days)
    pairs = reduce(DataFrame.unionByName, (
        credited_pairs(scanned, lookback=n).select(F.lit("all" if n is None else str(n)).alias("lookback"),
                                                   "channel_name", "conv_id", "ihc", "revenue")
        for n in (*days, None)))
    per_conversion = pairs.groupBy("lookback", "channel_name", "conv_id").agg(
        F.sum("ihc").alias("ihc"), F.sum(F.col("ihc") * F.col("revenue")).alias("ihc_revenue"))
    channels = per_conversion.groupBy("lookback", "channel_name").agg(
        F.count("*").alias("conversions"), F.sum("ihc").alias("ihc"), F.sum("ihc_revenue").alias("ihc_revenue"))
    return channels.withColumn("share", F.col("ihc") / F.sum("ihc").over(Window.partitionBy("lookback")))


# The direct way: one journey per conversion and lookback, with windows over each.
LOOKBACK_COMPARISON_SQL = f"""WITH {SESSIONS_CONFORMED_CTE},
{CONVERSIONS_CONFORMED_CTE},
lookbacks AS (SELECT * FROM (VALUES ('7', 168), ('30', 720), ('90', 2160), ('all', 100000000)) t(lookback, hours)),
journeys AS (
    SELECT l.lookback, c.conv_id, c.revenue, s.channel_name, s.holder_engagement AS h,
        s.impression_interaction = 0 AS seen, s.closer_engagement = 1 AS closing,
        row_number() OVER (PARTITION BY l.lookback, c.conv_id ORDER BY s.session_ts, s.session_id) AS position,
        count(*) OVER (PARTITION BY l.lookback, c.conv_id) AS n
    FROM conversions_c c JOIN sessions_c s ON s.user_id = c.user_id AND s.session_ts < c.conv_ts
    JOIN lookbacks l ON date_diff('microsecond', s.session_ts, c.conv_ts) <= l.hours * 3600000000
),
states AS (
    SELECT *, sum(h) OVER (PARTITION BY lookback, conv_id) AS holders,
        max(CASE WHEN seen AND closing THEN position END) OVER (PARTITION BY lookback, conv_id) AS closer,
        max(CASE WHEN seen THEN position END) OVER (PARTITION BY lookback, conv_id) AS last_seen
    FROM journeys
),
credit AS (
    SELECT *, (CASE WHEN position = 1 THEN 1.0 ELSE 0.0 END
               + CASE WHEN holders > 0 THEN h / holders ELSE 1.0 / n END
               + CASE WHEN position = coalesce(closer, last_seen, n) THEN 1.0 ELSE 0.0 END) / 3.0 AS ihc
    FROM states
)
SELECT lookback, channel_name, count(DISTINCT conv_id) AS conversions, sum(ihc) AS ihc,
    sum(ihc * revenue) AS ihc_revenue, sum(ihc) / sum(sum(ihc)) OVER (PARTITION BY lookback) AS share
FROM credit GROUP BY lookback, channel_name"""
