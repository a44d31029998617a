"""How much of a session day's credit is known after each number of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.conform import CONVERSIONS_CONFORMED_CTE, SESSIONS_CONFORMED_CTE
from touchline.operators.journeys import JOURNEY_CREDIT_CTE, journey_pairs

HORIZON_DAYS = 90


def credit_maturity(sessions: DataFrame, conversions: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Credit per channel that arrives up to each number of days after the session, from 0 to ``horizon``.

    Only sessions whose horizon is over by the latest conversion count, so late
    days aren't cut short.  ``maturity`` is the share of the credit at the
    horizon; it never falls, ends at 1 and is null without any credit.
    """
    latest = conversions.agg(F.max("conv_date")).first()[0]
    days = F.datediff("conv_date", "event_date")
    arrived = (journey_pairs(sessions.select("session_id", "user_id", "session_ts", "event_date", "channel_name",
                                             "holder_engagement", "closer_engagement", "impression_interaction"),
                             conversions)
               .where((F.datediff(F.lit(latest).cast("date"), "event_date") >= horizon) & (days <= horizon))
               .groupBy("channel_name", days.alias("days"))
               .agg(F.sum("ihc").alias("ihc"), F.sum(F.col("ihc") * F.col("revenue")).alias("ihc_revenue")))
    # an empty row per day fills the gaps; the channels are few by now
    every = arrived.select("channel_name").distinct().select(
        "channel_name", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("days"),
        F.lit(0.0).alias("ihc"), F.lit(0.0).alias("ihc_revenue"))
    per_day = arrived.unionByName(every).groupBy("channel_name", "days").agg(
        F.sum("ihc").alias("ihc"), F.sum("ihc_revenue").alias("ihc_revenue"))
    channel = Window.partitionBy("channel_name").orderBy("days")
    grown = per_day.select("channel_name", "days", F.sum("ihc").over(channel).alias("ihc"),
                           F.sum("ihc_revenue").over(channel).alias("ihc_revenue"))
    whole = channel.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return grown.withColumn("maturity", F.try_divide("ihc", F.last("ihc").over(whole)))


CREDIT_MATURITY_SQL = f"""WITH {SESSIONS_CONFORMED_CTE},
{CONVERSIONS_CONFORMED_CTE},
{JOURNEY_CREDIT_CTE},
mature AS (
    SELECT channel_name, ihc, revenue, date_diff('day', event_date, conv_date) AS delay FROM credit_ihc
    WHERE event_date <= (SELECT max(conv_date) FROM conversions_c) - {HORIZON_DAYS}
      AND date_diff('day', event_date, conv_date) <= {HORIZON_DAYS}
),
days AS (SELECT DISTINCT channel_name, CAST(d.days AS INTEGER) AS days
         FROM mature, (SELECT unnest(generate_series(0, {HORIZON_DAYS})) AS days) d),
grown AS (
    SELECT d.channel_name, d.days, coalesce(sum(m.ihc), 0.0) AS ihc, coalesce(sum(m.ihc * m.revenue), 0.0) AS ihc_revenue
    FROM days d LEFT JOIN mature m ON m.channel_name = d.channel_name AND m.delay <= d.days GROUP BY 1, 2
)
SELECT *, ihc / nullif(max(ihc) OVER (PARTITION BY channel_name), 0) AS maturity FROM grown"""
