"""The channel report on backend conversions and platform cost, next to the tracked one.

Tracking misses conversions and cost.  Here the shop's own conversions earn the
credit, and what an ad platform charged for a campaign on a day is shared by the
sessions of that campaign and day.  Cost nobody can be charged with stays
visible in rows without a channel, so the report holds all platform cost.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.kpis import cpo, roas
from touchline.functions.parsing import strict_date
from touchline.operators.conform import CONVERSIONS_CONFORMED_CTE, SESSIONS_CONFORMED_CTE
from touchline.operators.journeys import JOURNEY_CREDIT_CTE, journey_pairs


class Dated(NamedTuple):
    """Rows with a real date in the column `day`, and the others as they came."""
    rows: DataFrame
    quarantine: DataFrame


def with_valid_date(raw: DataFrame, date_col: str) -> Dated:
    """Parse a yyyy-MM-dd text column; rows without a real date are set aside."""
    day = strict_date(date_col)
    return Dated(raw.where(day.isNotNull()).withColumn("day", day),
                 raw.where(day.isNull()).withColumn("reason", F.lit("invalid date")))


def backend_conversions(backend: DataFrame, conversions: DataFrame) -> DataFrame:
    """Backend conversions (with `day`) at their tracked time, if that lies on the day, else at its end."""
    tracked = conversions.select("conv_id", F.col("conv_ts").alias("tracked_ts"))
    at = F.when(F.to_date("tracked_ts") == F.col("day"), F.col("tracked_ts")).otherwise(
        F.date_add("day", 1).cast("timestamp"))
    return backend.join(tracked, "conv_id", "left").select(
        "conv_id", "user_id", at.alias("conv_ts"), F.col("day").alias("conv_date"), "revenue")


def share_platform_cost(sessions_with_cost: DataFrame, platform: DataFrame) -> DataFrame:
    """(channel_name, date, cost, tracked_cost): platform cost replaces tracked cost where there is any.

    Sessions of a campaign and day share its cost equally.  That makes a channel's
    part its share of those sessions, so no session needs to meet a platform row:
    both sides are summed up first.  Cost without a session has no channel.
    """
    groups = sessions_with_cost.groupBy(
        F.col("event_date").alias("day"), "campaign_id", "channel_name").agg(
        F.count("*").alias("n"), F.sum("cost").alias("tracked"))
    part = F.col("n") / F.sum("n").over(Window.partitionBy("day", "campaign_id"))
    charged = platform.groupBy("day", "campaign_id").agg(F.sum("cost").alias("charged"))
    met = groups.withColumn("part", part).join(charged, ["day", "campaign_id"], "full")
    cost = F.coalesce(F.col("charged") * F.coalesce("part", F.lit(1.0)), "tracked")
    return met.groupBy("channel_name", F.col("day").alias("date")).agg(
        F.sum(cost).alias("cost"), F.coalesce(F.sum("tracked"), F.lit(0.0)).alias("tracked_cost"))


def corrected_report(sessions_with_cost: DataFrame, conversions: DataFrame, backend: DataFrame,
                     platform: DataFrame) -> DataFrame:
    """One row per (channel_name, date) with a session, and one per date with cost that found none.

    `backend` and `platform` carry their date in `day`.  Tracked figures are those
    of the report on tracked conversions and cost.
    """
    # credit depends on the conversion's own journey alone, so one scan of the users serves both kinds
    kinds = [("t", conversions.select("conv_id", "user_id", "conv_ts", "conv_date", "revenue")),
             ("b", backend_conversions(backend, conversions))]
    tracked, true = [df.withColumn("conv_id", F.concat(F.lit(kind), "conv_id")) for kind, df in kinds]
    pairs = journey_pairs(sessions_with_cost.drop("cost", "has_cost_row"), tracked.unionByName(true))
    is_true = F.col("conv_id").startswith("b")
    earned = F.col("ihc") * F.col("revenue")
    credit = pairs.groupBy(F.col("channel_name").alias("_channel"), F.col("event_date").alias("_date")).agg(
        F.sum(F.when(is_true, F.col("ihc"))).alias("ihc"),
        F.sum(F.when(is_true, earned)).alias("ihc_revenue"),
        F.sum(F.when(~is_true, earned)).alias("tracked_ihc_revenue"))
    report = share_platform_cost(sessions_with_cost, platform).join(
        credit, (F.col("channel_name") == F.col("_channel")) & (F.col("date") == F.col("_date")), "left")
    return report.fillna(0.0, ["ihc", "ihc_revenue", "tracked_ihc_revenue"]).select(
        "channel_name", "date", "cost", "ihc", "ihc_revenue", cpo("cost", "ihc").alias("CPO"),
        roas("ihc_revenue", "cost").alias("ROAS"), "tracked_cost", "tracked_ihc_revenue")


_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

_DIRECT_CREDIT = JOURNEY_CREDIT_CTE.replace("conversions_c", "all_conversions")

#: The same report written directly: cost is split session by session.
CORRECTED_CHANNEL_REPORT_SQL = f"""WITH {SESSIONS_CONFORMED_CTE},
{CONVERSIONS_CONFORMED_CTE},
all_conversions AS (
    SELECT 'tracked ' || conv_id AS conv_id, user_id, conv_ts, conv_date, revenue FROM conversions_c
    UNION ALL
    SELECT 'backend ' || b.conv_id, b.user_id,
           CASE WHEN c.conv_date = CAST(b.conv_date AS DATE) THEN c.conv_ts
                ELSE CAST(b.conv_date AS DATE) + INTERVAL 1 DAY END, CAST(b.conv_date AS DATE), b.revenue
    FROM (SELECT * FROM conversions_backend WHERE regexp_full_match(conv_date, {_ISO})
          AND try_cast(conv_date AS DATE) IS NOT NULL) b
    LEFT JOIN conversions_c c ON c.conv_id = b.conv_id
),
{_DIRECT_CREDIT},
platform AS (
    SELECT CAST(event_date AS DATE) AS day, campaign_id, sum(cost) AS charged FROM adwords_costs
    WHERE regexp_full_match(event_date, {_ISO}) AND try_cast(event_date AS DATE) IS NOT NULL GROUP BY 1, 2
),
own AS (SELECT session_id, sum(cost) AS cost FROM session_costs GROUP BY 1),
per_session AS (
    SELECT s.channel_name, s.event_date AS date, coalesce(o.cost, 0.0) AS tracked,
           coalesce(p.charged / count(*) OVER (PARTITION BY s.event_date, s.campaign_id), o.cost, 0.0) AS cost
    FROM sessions_c s LEFT JOIN own o ON o.session_id = s.session_id
    LEFT JOIN platform p ON p.day = s.event_date AND p.campaign_id = s.campaign_id
),
spent AS (
    SELECT channel_name, date, sum(cost) AS cost, sum(tracked) AS tracked_cost FROM per_session GROUP BY 1, 2
    UNION ALL
    SELECT NULL, day, sum(charged), 0.0 FROM platform p
    WHERE NOT EXISTS (SELECT 1 FROM sessions_c s WHERE s.event_date = p.day AND s.campaign_id = p.campaign_id)
    GROUP BY day
),
earned AS (
    SELECT channel_name, event_date AS date,
           coalesce(sum(ihc) FILTER (WHERE conv_id LIKE 'backend %'), 0.0) AS ihc,
           coalesce(sum(ihc * revenue) FILTER (WHERE conv_id LIKE 'backend %'), 0.0) AS ihc_revenue,
           coalesce(sum(ihc * revenue) FILTER (WHERE conv_id LIKE 'tracked %'), 0.0) AS tracked_ihc_revenue
    FROM credit_ihc GROUP BY 1, 2
)
SELECT s.channel_name, s.date, s.cost, coalesce(e.ihc, 0.0) AS ihc, coalesce(e.ihc_revenue, 0.0) AS ihc_revenue,
       s.cost / nullif(e.ihc, 0) AS CPO, coalesce(e.ihc_revenue, 0.0) / nullif(s.cost, 0) AS ROAS,
       s.tracked_cost, coalesce(e.tracked_ihc_revenue, 0.0) AS tracked_ihc_revenue
FROM spent s LEFT JOIN earned e ON e.channel_name = s.channel_name AND e.date = s.date"""
